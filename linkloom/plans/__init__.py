"""Query plan building blocks shared by the operators: materialization, salted joins, iteration and ranking."""
