"""Batch ingest that is safe to re-run and to restart.

A target folder holds one sub-folder per table, each split into
``batch=<id>`` folders, plus ``_loaded/batch=<id>``: the keys (for example
the file paths) that batch loaded. A batch writes its tables first and its
``_loaded`` entry last; Spark's ``_SUCCESS`` marker on that entry commits
the batch. Readers only see committed batches, so a run that dies midway
leaves nothing visible, and the next run loads the same keys again under a
new batch id. Keys already committed are skipped, so re-running or
re-delivering input changes nothing. Nothing is deleted.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quern.sinks import fs

LOADED = "_loaded"


class CommitLog:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def committed(self) -> list[str]:
        base = fs.join(self.root, LOADED)
        out = []
        for name in fs.list_names(self.spark, base):
            if name.startswith("batch=") and fs.exists(self.spark, fs.join(base, name, "_SUCCESS")):
                out.append(name[len("batch=") :])
        return sorted(out)

    def new_batch(self) -> str:
        return f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"

    def table_path(self, table: str, batch: str) -> str:
        return fs.join(self.root, table, f"batch={batch}")

    def loaded_keys(self) -> DataFrame | None:
        return self.read(LOADED)

    def read(self, table: str) -> DataFrame | None:
        """Rows of ``table`` from committed batches only, or None when there are none."""
        batches = [b for b in self.committed() if fs.exists(self.spark, self.table_path(table, b))]
        if not batches:
            return None
        paths = [self.table_path(table, b) for b in batches]
        return self.spark.read.option("basePath", fs.join(self.root, table)).parquet(*paths).drop("batch")

    def write(self, table: str, batch: str, df: DataFrame) -> None:
        df.write.mode("error").parquet(self.table_path(table, batch))

    def commit(self, batch: str, keys: DataFrame) -> None:
        keys.write.mode("error").parquet(self.table_path(LOADED, batch))

    def unloaded(self, rows: DataFrame, key_cols: list[str]) -> DataFrame:
        """``rows`` whose key is not committed yet."""
        loaded = self.loaded_keys()
        if loaded is None:
            return rows
        return rows.join(loaded.select(*key_cols).distinct(), key_cols, "left_anti")


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (path, line_no); copies from re-delivered files collapse."""
    return lines.groupBy("path", "line_no").agg(F.min("value").alias("value"))
