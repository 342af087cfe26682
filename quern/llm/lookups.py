"""Look values up by keys that any number of rows may share."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quern.sinks.fs import fresh_dir

#: A key used by more than one in this many rows is sent to every task; there are fewer such keys than this.
COMMON = 1000


def look_up(rows: DataFrame, table: DataFrame, on: Sequence[str], uses: str) -> DataFrame:
    """``rows`` with the other columns of ``table``, null where no entry has the row's key.

    ``table`` has one entry per key, and its column ``uses`` says how many rows
    look that entry up. The few entries that most rows could share are
    broadcast, and rows served by them are dealt out evenly, so no task gets
    all rows of one key. ``uses`` itself is not attached.
    """
    spark = rows.sparkSession
    path = fresh_dir(spark, "lookup")
    table.write.parquet(path)
    entries = spark.read.schema(table.schema).parquet(path)
    total = entries.agg(F.sum(uses)).first()[0] or 0
    values = [c for c in table.columns if c != uses and c not in on]
    held = F.struct(*values)
    common = entries.filter(F.col(uses) * COMMON > total).select(*on, held.alias("_common"))
    served = rows.join(F.broadcast(common), list(on), "left").withColumn(
        "_spread", F.when(F.col("_common").isNotNull(), F.xxhash64(*rows.columns)).otherwise(0)
    )
    others = entries.filter(F.col(uses) * COMMON <= total).select(*on, F.lit(0).cast("bigint").alias("_spread"), held.alias("_other"))
    found = F.coalesce("_common", "_other")
    return served.join(others, [*on, "_spread"], "left").select(
        *rows.columns, *[found[v].alias(v) for v in values]
    )
