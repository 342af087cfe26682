"""A trained decision tree as a table of its nodes, with the rows behind each."""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.ml.classification import DecisionTreeClassificationModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Split(NamedTuple):
    """Rows whose ``feature`` is above ``threshold`` go right, others left."""

    feature: int
    threshold: float


def tree_splits(model: DecisionTreeClassificationModel) -> dict[int, Split | None]:
    """Each node's split, None in leaves. The root is 1; node i's children are 2i and 2i + 1.

    Reads the model's printed form, in which every test is followed by its left
    branch, the opposite test and its right branch. All features must be continuous.
    """
    lines = iter(model.toDebugString.strip().splitlines()[1:])
    nodes: dict[int, Split | None] = {}

    def walk(node: int) -> None:
        line = next(lines).strip()
        if line.startswith("Predict:"):
            nodes[node] = None
            return
        test = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line)
        if not test:
            raise ValueError(f"not a test of a continuous feature: {line}")
        nodes[node] = Split(int(test[1]), float(test[2]))
        walk(2 * node)
        next(lines)
        walk(2 * node + 1)

    walk(1)
    return nodes


def leaf_of(nodes: dict[int, Split | None], features: str = "features", node: int = 1) -> Column:
    """The leaf that a row with an array of ``features`` reaches."""
    split = nodes[node]
    if split is None:
        return F.lit(node)
    right = F.get(F.col(features), split.feature) > split.threshold
    return F.when(right, leaf_of(nodes, features, 2 * node + 1)).otherwise(leaf_of(nodes, features, 2 * node))


def explain_tree(model: DecisionTreeClassificationModel, rows: DataFrame) -> DataFrame:
    """Per node: its split, how many of ``rows`` reach it, their commonest label and how many bear it.

    ``rows`` has ``label`` and an array of ``features``. Ties go to the smaller
    label, as in the model's own predictions. Nodes that no row reaches are left out.
    """
    nodes = tree_splits(model)
    splits = rows.sparkSession.createDataFrame(
        [(node, *(split or (None, None))) for node, split in nodes.items()], "node int, feature int, threshold double"
    )
    reached = rows.groupBy(leaf_of(nodes).alias("leaf"), "label").agg(F.count("*").alias("n"))
    above = F.expr("filter(transform(sequence(0, 30), up -> shiftright(leaf, up)), node -> node > 0)")
    counts = (
        reached.select(F.explode(above).alias("node"), "label", "n")
        .groupBy("node", "label")
        .agg(F.sum("n").alias("n"))
        .groupBy("node")
        .agg(
            F.max_by("label", F.struct("n", -F.col("label"))).alias("prediction"),
            F.sum("n").alias("n"),
            F.max("n").alias("correct"),
        )
    )
    return splits.join(counts, "node").select("node", "feature", "threshold", "prediction", "n", "correct")
