"""Graph operators that take DataFrames or graphs from `linkloom.operators.graph` and return DataFrames."""
