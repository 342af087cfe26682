"""Regression trees whose thresholds are refined where the tree splits.

A tree tries a fixed number of thresholds per feature, spread by quantiles. If
labels jump between two of them, the split misses the jump. Here the tree is
fitted again with the same number of thresholds, most of them around the splits
found before, until they hardly move.
"""

from __future__ import annotations

from bisect import bisect_left

from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quern.operators.tree_rules import tree_splits

#: Share of a feature's values that stay spread over all of its range.
SPREAD = 3


def finer_values(values: list[float], thresholds: list[float], spread: list[float], most: int) -> list[float]:
    """At most ``most`` values, whose midpoints are the next thresholds to try.

    The two ``values`` around each threshold stay. A third of the rest comes
    from ``spread``, and the others divide the gaps around the thresholds evenly.
    """
    gaps = sorted({(values[at - 1], values[at]) for t in thresholds if 0 < (at := bisect_left(values, t)) < len(values)})
    kept = {v for gap in gaps for v in gap}
    spare = most - len(kept)
    step = max(1, len(spread) * SPREAD // max(1, spare))
    kept |= set(spread[step // 2 :: step][: max(0, spare)])
    inside = (most - len(kept)) // max(1, len(gaps))
    return sorted(kept | {low + (high - low) * i / (inside + 1) for low, high in gaps for i in range(1, inside + 1)})[:most]


def nearest_value(x: Column, values: list[float]) -> Column:
    """The nearest of some sorted values, the lower one of a tie."""
    middles = F.array(*[F.lit((a + b) / 2) for a, b in zip(values, values[1:])]).cast("array<double>")
    return F.element_at(F.array(*map(F.lit, values)), F.size(F.filter(middles, lambda m: m < x)) + 1)


def fit_refined_tree(
    df: DataFrame, max_depth: int = 5, max_bins: int = 32, seed: int = 11, rounds: int = 4
) -> DecisionTreeRegressionModel:
    """A variance tree on ``label`` and the vectors ``features``, refitted ``rounds`` times with finer thresholds.

    No fit tries more than ``max_bins - 1`` thresholds per feature. The fit with
    the least squared error on ``df`` is returned. Features that no split uses
    keep their quantiles.
    """
    df = df.select("label", "features").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _refine(df, max_bins, rounds, DecisionTreeRegressor(impurity="variance", maxDepth=max_depth, maxBins=max_bins, seed=seed))
    finally:
        df.unpersist()


def _refine(df: DataFrame, max_bins: int, rounds: int, trainer: DecisionTreeRegressor) -> DecisionTreeRegressionModel:
    values: dict[int, list[float]] = {}
    spread: dict[int, list[float]] = {}
    best, least, data = None, float("inf"), df
    for _ in range(rounds + 1):
        model = trainer.fit(data)
        error = model.transform(df).agg(F.avg((F.col("label") - F.col("prediction")) ** 2)).first()[0]
        if best is None or error < least:
            best, least = model, error
        used: dict[int, list[float]] = {}
        for split in filter(None, tree_splits(model).values()):
            used.setdefault(split.feature, []).append(split.threshold)
        for f in sorted(used.keys() - spread.keys()):
            column = df.select(F.get(vector_to_array("features"), f).alias("x"))
            spread[f] = sorted(set(column.approxQuantile("x", [i / max_bins for i in range(max_bins + 1)], 0.002)))
            values[f] = spread[f]
        for f, thresholds in used.items():
            values[f] = finer_values(values[f], thresholds, spread[f], max_bins)

        def snapped(x: Column, place: Column) -> Column:
            out = x
            for f, v in values.items():
                out = F.when(place == f, nearest_value(x, v)).otherwise(out)
            return out

        data = df.withColumn("features", array_to_vector(F.transform(vector_to_array("features"), snapped)))
    return best
