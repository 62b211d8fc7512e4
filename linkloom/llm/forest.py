"""Random forests that score rows using native column expressions."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SPLIT_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)")


@dataclass(frozen=True)
class Forest:
    """A random forest whose trees are SQL expressions over the feature columns, so it can be serialized as text."""

    trees: tuple[str, ...]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        feature_cols: Sequence[str],
        n_trees: int,
        max_depth: int,
        seed: int,
    ) -> Forest:
        """Train on numeric features and a 0/1 `label`, using bootstrap samples and random feature subsets.

        With binary labels, a node's variance is half its Gini impurity and a leaf's mean is its positive rate.
        """
        assembled = VectorAssembler(
            inputCols=list(feature_cols), outputCol="features"
        ).transform(train_df)
        regressor = RandomForestRegressor(
            numTrees=n_trees,
            maxDepth=max_depth,
            featureSubsetStrategy="sqrt",
            seed=seed,
        )
        trees = regressor.fit(assembled.select("features", "label")).trees
        return cls(
            tuple(
                _subtree_to_sql(iter(tree.toDebugString.splitlines()[1:]), feature_cols)
                for tree in trees
            )
        )

    def probability(self) -> Column:
        """Return the positive-class probability, averaged over all trees."""
        return sum(map(F.expr, self.trees), F.lit(0.0)) / len(self.trees)


def _subtree_to_sql(lines: Iterator[str], feature_cols: Sequence[str]) -> str:
    """Convert the subtree starting at the next line of a tree's debug string to a SQL expression."""
    node = next(lines).strip()
    if not (split := _SPLIT_PATTERN.fullmatch(node)):
        return f"{float(node.removeprefix('Predict: '))}D"
    left_sql = _subtree_to_sql(lines, feature_cols)
    next(lines)
    return f"IF(`{feature_cols[int(split[1])]}` <= {split[2]}D, {left_sql}, {_subtree_to_sql(lines, feature_cols)})"
