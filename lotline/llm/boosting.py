"""Gradient-boosted trees for binary classification, trained and scored using only DataFrame operations.

Features are small integers. Each tree level requires one aggregation: a histogram of the logistic loss gradients and
Hessians per leaf, feature and value, whose size is independent of the row count (Chen and Guestrin 2016).
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, groupby, pairwise

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from lotline.runtime import materialize_with_metrics

# Sum gradients as decimals so that the trees do not depend on row order.
_EXACT_DECIMAL_TYPE = "decimal(24, 6)"


@dataclass(frozen=True)
class Tree:
    """Decision tree rooted at node 1. Node ``n`` routes a row to ``2n`` if feature <= threshold, else to ``2n + 1``."""

    splits: dict[int, tuple[int, int]]
    values: dict[int, float]

    def value_sql(self) -> str:
        return self._descend(
            1, {node: f"{value!r}D" for node, value in self.values.items()}
        )

    def leaf_sql(self) -> str:
        return self._descend(1, {node: str(node) for node in self.values})

    def _descend(self, node: int, leaf_exprs: dict[int, str]) -> str:
        if node not in self.splits:
            return leaf_exprs[node]
        feature, threshold = self.splits[node]
        left, right = (
            self._descend(child, leaf_exprs) for child in (2 * node, 2 * node + 1)
        )
        return f"if(features[{feature}] <= {threshold}, {left}, {right})"


@dataclass(frozen=True)
class BoostedTrees:
    bias: float
    trees: Sequence[Tree] = ()

    def probability(self) -> Column:
        """Return the positive-class probability for the ``features`` array column."""
        margin = " + ".join(
            [f"{self.bias!r}D", *(tree.value_sql() for tree in self.trees)]
        )
        return F.expr(f"1 / (1 + exp(-({margin})))")


@dataclass(frozen=True)
class Booster:
    """Boosted tree trainer. A split must reduce the loss by ``min_gain``; training stops early if no root can split."""

    n_trees: int = 10
    depth: int = 3
    learning_rate: float = 0.6
    l2: float = 1.0
    min_gain: float = 1.0

    def fit(self, train_df: DataFrame) -> BoostedTrees:
        """Fit on all rows of ``features`` (an array without nulls) and boolean ``label``. If empty, predict 0.5."""
        counts = train_df.groupBy("features").agg(
            F.count("label").alias("n"), F.count_if("label").alias("n_yes")
        )
        counts, metrics = materialize_with_metrics(
            counts, n_yes=F.sum("n_yes"), n_no=F.sum(F.col("n") - F.col("n_yes"))
        )
        model = BoostedTrees(
            math.log(((metrics["n_yes"] or 0) + 1) / ((metrics["n_no"] or 0) + 1))
        )
        while (
            len(model.trees) < self.n_trees
            and (tree := self._grow(counts, model)).splits
        ):
            model = BoostedTrees(model.bias, [*model.trees, tree])
        return model

    def _grow(self, counts: DataFrame, model: BoostedTrees) -> Tree:
        scored = counts.withColumn("p", model.probability())
        derivatives = (
            f"(n_yes - n * p)::{_EXACT_DECIMAL_TYPE} AS gradient",
            f"(n * p * (1 - p))::{_EXACT_DECIMAL_TYPE} AS curvature",
        )
        tree, frontier = Tree({}, {1: 0.0}), [1]
        while frontier and frontier[0] < 2**self.depth:
            assigned = scored.selectExpr(
                f"{tree.leaf_sql()} AS node", *derivatives, "features"
            )
            exploded = assigned.selectExpr(
                "*", "posexplode(features) AS (feature, value)"
            )
            exploded = exploded.filter(F.col("node").isin(frontier))
            sums = exploded.groupBy("node", "feature", "value").sum(
                "gradient", "curvature"
            )
            histograms = groupby(sorted(sums.collect()), key=lambda row: row.node)
            frontier = []
            for node, histogram in histograms:
                gain, split, leaf_values = max(
                    self._possible_splits(list(histogram)), default=(0, None, None)
                )
                if gain > self.min_gain:
                    children = [2 * node, 2 * node + 1]
                    tree.splits[node] = split
                    tree.values.update(zip(children, leaf_values, strict=True))
                    frontier += children
        return tree

    def _possible_splits(
        self, histogram: list[Row]
    ) -> Iterator[tuple[float, tuple[int, int], list[float]]]:
        """Yield ``(gain, split, leaf values)`` for one node, splitting midway between adjacent observed values."""

        def leaf_score(gradient: float, hessian: float) -> float:
            return gradient**2 / (hessian + self.l2) / 2

        for feature, rows in groupby(histogram, key=lambda row: row.feature):
            _, _, values, *derivatives = zip(*rows, strict=True)
            *prefix_sums, total = zip(
                *(map(float, accumulate(column)) for column in derivatives), strict=True
            )
            for (lower, upper), left in zip(pairwise(values), prefix_sums, strict=True):
                right = (total[0] - left[0], total[1] - left[1])
                weights = [
                    self.learning_rate * gradient / (hessian + self.l2)
                    for gradient, hessian in (left, right)
                ]
                yield leaf_score(*left) + leaf_score(*right) - leaf_score(*total), (
                    feature,
                    (lower + upper) // 2,
                ), weights
