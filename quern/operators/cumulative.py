"""Running sums in score order without gathering a group into one task.

A window ordered over a whole group (say, every distinct margin of one
model) runs in a single task. Instead the scores of each group are cut into
buckets at approximate quantiles; bucket totals (a small table) give each
bucket's starting offset, and the running sum is only ordered within a
bucket. The result is exact: the quantiles only decide how work is split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quern.operators.joins import attach_small

DEFAULT_BUCKETS = 256


def bucket_index(score: Column, cuts: str, most: int) -> Column:
    """Number of cut points at or below the score; null without cut points.

    ``cuts`` names an array of at most ``most`` cut points in ascending order. It is
    searched in halves, as comparing every score with every cut point would take most of the work.
    """
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(most.bit_length()))])
    found = F.aggregate(steps, F.lit(0), lambda n, step: n + F.when(F.get(cuts, n + step - 1) <= score, step).otherwise(0))
    return F.when(F.col(cuts).isNotNull(), found)


def sums_below(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    value_cols: Sequence[str],
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """For each value column ``c`` add ``c_below``: the sum of ``c`` over rows of
    the same group with a strictly smaller ``order_col``.

    ``rows`` must hold one row per (group, order value), as after a groupBy.
    """
    group_cols = list(group_cols)
    fractions = [k / buckets for k in range(1, buckets)]
    cuts = rows.groupBy(*group_cols).agg(
        F.array_distinct(F.percentile_approx(order_col, fractions, 10_000)).alias("_cuts")
    )
    with_cuts = attach_small(rows, cuts, group_cols)
    bucketed = with_cuts.withColumn("_bucket", bucket_index(F.col(order_col), "_cuts", buckets - 1)).drop("_cuts")

    totals = bucketed.groupBy(*group_cols, "_bucket").agg(*[F.sum(c).alias(f"_t_{c}") for c in value_cols])
    earlier = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *group_cols,
        "_bucket",
        *[F.coalesce(F.sum(f"_t_{c}").over(earlier), F.lit(0)).alias(f"_o_{c}") for c in value_cols],
    )
    joined = attach_small(bucketed, offsets, group_cols + ["_bucket"])
    within = Window.partitionBy(*group_cols, "_bucket").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    out = joined
    for c in value_cols:
        out = out.withColumn(f"{c}_below", F.col(f"_o_{c}") + F.coalesce(F.sum(c).over(within), F.lit(0)))
    return out.drop("_bucket", *[f"_o_{c}" for c in value_cols])
