"""Connected components of an edge table, computed with joins and grouping only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quern.sinks.fs import ensure_checkpoint_dir


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())


def connected_components(edges: DataFrame, u: str = "u", v: str = "v") -> DataFrame:
    """``node, component`` for every node of an edge, where component is the smallest node reachable.

    Each pass hangs all larger neighbours of a node on its smallest neighbour,
    then does the same for the smaller ones, until every node hangs on the
    smallest of its component. The edge count never grows by more than the
    number of nodes, and long chains shrink geometrically. Edges with a null
    end and loops on one node are ignored. Every pass is checkpointed to the
    shared folder, so a lost executor costs one pass at most.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    now = (
        edges.filter(F.col(u) != F.col(v))
        .select(F.greatest(u, v).alias("u"), F.least(u, v).alias("v"))
        .distinct()
        .checkpoint()
    )
    before, state = None, _fingerprint(now)
    while state[0] and state != before:
        both = now.select("u", "v").union(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        roots = large.groupBy("u").agg(F.min("v").alias("m"))
        moved = large.join(roots, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        now = moved.union(roots.select("u", F.col("m").alias("v"))).filter("u > v").distinct().checkpoint()
        before, state = state, _fingerprint(now)
    return now.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        now.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )
