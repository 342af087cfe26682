"""Partitioning helpers for iterative work over a persisted table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spread(df: DataFrame, least: int = 8) -> DataFrame:
    """``df`` over at least ``least`` partitions.

    Iterative trainers scan the same persisted rows many times; a table read
    from a single file would otherwise be processed by one task on every pass.
    A one-off round-robin shuffle is cheap next to those passes, and inputs
    that already span enough partitions are left untouched. The number doesn't
    follow the session, so the layout is the same on every cluster.
    """
    return df if df.rdd.getNumPartitions() >= least else df.repartition(least)


def settled(df: DataFrame, rows_each: int = 1_000_000, least: int = 8) -> DataFrame:
    """``df`` in a layout that depends on its rows alone, not on how they arrived.

    Sampling by partition then draws the same rows every time. Rows are dealt out by a
    hash of all columns, so keep those that tell repeated examples apart, such as a
    line's path and number; otherwise all copies of a row meet in one partition.
    """
    parts = max(least, -(-df.count() // rows_each))
    key = F.xxhash64(*[F.col(name).cast("string") for name in sorted(df.columns)])
    return df.withColumn("_key", key).repartition(parts, "_key").sortWithinPartitions("_key").drop("_key")
