"""Reproducible random splits.

Each row's part is decided by a hash of (seed, key columns) alone, so it
does not depend on partitioning, cluster size, row order or the label, and
it needs no shuffle. A different seed gives an independent assignment.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE = 1 << 31


def uniform_hash(seed: int, keys: Sequence[str]) -> F.Column:
    """A value in [0, 1) that is a deterministic hash of the seed and the keys."""
    h = F.xxhash64(F.lit(int(seed)), *[F.col(k) for k in keys])
    return F.pmod(h, F.lit(SCALE)).cast("double") / SCALE


def assign_split(
    df: DataFrame,
    weights: Sequence[float],
    names: Sequence[str],
    seed: int = 11,
    keys: Sequence[str] = ("path", "line_no"),
    col: str = "split",
) -> DataFrame:
    """Add ``col`` naming each row's part; parts get shares close to ``weights``."""
    if len(weights) != len(names) or not weights:
        raise ValueError("one name per weight is needed")
    total = float(sum(weights))
    if total <= 0 or any(w < 0 for w in weights):
        raise ValueError("weights must be non-negative with a positive sum")
    u = uniform_hash(seed, keys)
    bounds = []
    acc = 0.0
    for w in weights:
        acc += w / total
        bounds.append(acc)
    expr = F.lit(names[-1])
    for bound, name in reversed(list(zip(bounds[:-1], names[:-1]))):
        expr = F.when(u < bound, F.lit(name)).otherwise(expr)
    return df.withColumn(col, expr)


def split_train_test(df: DataFrame, train: float = 0.6, seed: int = 11, keys: Sequence[str] = ("path", "line_no")) -> DataFrame:
    return assign_split(df, [train, 1 - train], ["train", "test"], seed, keys)


def split_train_validation_test(
    df: DataFrame, weights: Sequence[float] = (0.8, 0.1, 0.1), seed: int = 11, keys: Sequence[str] = ("path", "line_no")
) -> DataFrame:
    return assign_split(df, weights, ["train", "validation", "test"], seed, keys)
