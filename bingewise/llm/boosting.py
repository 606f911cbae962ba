"""Gradient-boosted trees as plain column expressions.

The trees are fitted by Spark ML and turned into nested conditions, so scoring
needs no vectors and also works inside the lambda of a higher-order function.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Node = float | tuple[int, float, "Node", "Node"]


@dataclass(frozen=True)
class BoostedTrees:
    """Weighted regression trees; a node is a value or (feature, threshold, low, high)."""

    trees: tuple[tuple[float, Node], ...]

    def probability(self, features: Column) -> Column:
        """Probability of label 1 for an array of features in training order."""
        total = sum((F.lit(weight) * _conditions(node, features) for weight, node in self.trees), F.lit(0.0))
        return 1 / (1 + F.exp(-2 * total))


def _conditions(node: Node, features: Column) -> Column:
    if isinstance(node, float):
        return F.lit(node)
    feature, threshold, low, high = node
    return F.when(features[feature] <= threshold, _conditions(low, features)).otherwise(_conditions(high, features))


def _read_node(lines: list[str]) -> Node:
    """Consume the printed form of one node from the front of ``lines``."""
    line = lines.pop(0)
    if found := re.match(r"\s*Predict: (\S+)", line):
        return float(found[1])
    feature, threshold = re.match(r"\s*If \(feature (\d+) <= (\S+)\)", line).groups()
    low = _read_node(lines)
    lines.pop(0)  # the matching Else
    return int(feature), float(threshold), low, _read_node(lines)


def fit_boosted_trees(
    rows: DataFrame, features: str, label: str, rounds: int = 20, depth: int = 3, seed: int = 7,
    weight: str | None = None,
) -> BoostedTrees | None:
    """Fit on an array column of finite numbers and a 0/1 label; ``weight`` says how often a row counts.

    None when the rows do not hold both labels, as there is nothing to tell apart.
    """
    if len(rows.select(F.col(label).cast("int")).distinct().limit(2).collect()) < 2:
        return None
    vectors = rows.select(
        array_to_vector(F.col(features)).alias("features"), F.col(label).cast("double").alias("label"),
        (F.col(weight) if weight else F.lit(1)).cast("double").alias("weight"),
    )
    model = GBTClassifier(maxIter=rounds, maxDepth=depth, stepSize=0.3, seed=seed, weightCol="weight").fit(vectors)
    trees = []
    lines = model.toDebugString.splitlines()[1:]
    while lines:
        head = lines.pop(0)
        if found := re.match(r"\s*Tree \d+ \(weight (\S+)\):", head):
            trees.append((float(found[1]), _read_node(lines)))
    return BoostedTrees(tuple(trees))
