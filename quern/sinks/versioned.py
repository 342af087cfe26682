"""Tables that are replaced by writing a new version next to the old one.

``<root>/v=000001/``, ``v=000002/`` … each hold a full copy; a
version counts once Spark's job commit has written its ``_SUCCESS`` marker.
Readers take the newest committed version, so a writer that dies half-way
leaves readers on the previous one, and a re-run simply writes the next
version. Nothing is ever deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quern.sinks import fs


def _versions(spark: SparkSession, root: str) -> list[tuple[int, bool]]:
    out = []
    for name in fs.list_names(spark, root):
        if name.startswith("v=") and name[2:].isdigit():
            out.append((int(name[2:]), fs.exists(spark, fs.join(root, name, "_SUCCESS"))))
    return sorted(out)


def _path(root: str, version: int) -> str:
    return fs.join(root, f"v={version:06d}")


def latest_path(spark: SparkSession, root: str) -> str | None:
    committed = [v for v, ok in _versions(spark, root) if ok]
    return _path(root, committed[-1]) if committed else None


def read_latest(spark: SparkSession, root: str) -> DataFrame | None:
    path = latest_path(spark, root)
    return spark.read.parquet(path) if path else None


def holds_only_versions(spark: SparkSession, root: str) -> bool:
    return len(_versions(spark, root)) == len(fs.list_names(spark, root))


def write_next(df: DataFrame, root: str, format: str = "parquet") -> str:
    """Write ``df`` as the next version (after any, even uncommitted, earlier one)."""
    spark = df.sparkSession
    versions = _versions(spark, root)
    nxt = (versions[-1][0] + 1) if versions else 1
    path = _path(root, nxt)
    df.write.mode("error").format(format).save(path)
    return path
