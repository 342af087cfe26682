"""Readers for the tables the jobs start from.

Line tables hold text files one row per line (``path, line_no, value``);
``read_table`` opens any of them, or another Parquet table, by name under a
directory. ``read_text_lines`` turns raw text files into the same shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quern.operators.joins import attach_small
from quern.sinks.fs import ensure_checkpoint_dir

LINE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_lines_under(spark: SparkSession, data_dir: str, table: str, prefix: str) -> DataFrame:
    """Rows of a line table whose path starts with ``prefix`` (pushed to the scan)."""
    return read_table(spark, data_dir, table).filter(F.col("path").startswith(prefix))


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files under ``path`` as ``path, line_no, value``, large files read by many tasks.

    Lines end at ``\\n``, ``\\r\\n`` or a lone ``\\r``, which ``value`` leaves out. Spark
    deals out each file in splits. A line's number is its place in its split plus
    the lines of the file's earlier splits, so no line is shuffled. The lines
    are checkpointed first, as another scan could cut the files elsewhere.
    """
    ensure_checkpoint_dir(spark)
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_id"),
        "value",
    )
    lines = lines.checkpoint()
    splits = lines.groupBy("path", "_split").agg(F.min("_id").alias("_first"), F.count("*").alias("_lines"))
    earlier = Window.partitionBy("path").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_lines").over(earlier), F.lit(0))).drop("_lines")
    return attach_small(lines, splits, ["path", "_split"], how="inner").select(
        "path", (F.col("_before") + F.col("_id") - F.col("_first") + 1).alias("line_no"), "value"
    )


def lines_by_service(spark: SparkSession, path: str) -> DataFrame:
    """Numbered lines of log files kept as ``service=<name>/<file>`` under ``path``."""
    service = F.regexp_extract("path", "/service=([^/]+)/[^/]*$", 1)
    return read_text_lines(spark, path).select(service.alias("service"), "line_no", "value")
