"""Global positions in a sort order without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here the rows are range-partitioned and sorted by Spark, materialised once
with ``checkpoint`` so partition contents are fixed, and each partition's
row count (one small row per partition) gives its starting offset. The
position is that offset plus the row's index inside its partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quern.operators.joins import attach_small
from quern.sinks.fs import ensure_checkpoint_dir

ROW_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def with_position(df: DataFrame, *order: Column, position_col: str = "position") -> DataFrame:
    """``df`` sorted by ``order`` with a 1-based ``position_col``, computed in parallel."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    tagged = (
        df.orderBy(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_rid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    starts = counts.select(
        "_pid",
        (F.sum("_n").over(_all_before()) - F.col("_n")).alias("_start"),
    )
    joined = attach_small(tagged, starts, ["_pid"], how="inner")
    local_index = F.col("_rid") - F.shiftleft(F.col("_pid").cast("long"), ROW_BITS)
    return joined.withColumn(position_col, F.col("_start") + local_index + 1).drop("_pid", "_rid", "_start")


def _all_before():
    from pyspark.sql import Window

    # One row per partition, so this window is tiny.
    return Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, 0)
