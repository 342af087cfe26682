"""Structured Streaming versions of the profile, ingest, upsert, metric and
scoring jobs.

Every stream keeps its progress in a checkpoint folder, so a stop and a
restart resume where they left off. Sinks are exactly-once:

* aggregates run in ``complete`` mode and each micro-batch writes the whole
  (small) result as the next version of a versioned table;
* row outputs go through ``foreachBatch`` into a commit log keyed by the
  micro-batch id: a replayed micro-batch that was already committed is
  skipped, and a half-written one stays invisible;
* the current-ratings merge is a ``max`` per key, which a replay cannot change.

The ``(spark, data_dir)`` functions read a table as a stream, run it until
all available input is processed, and return the resulting table.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quern.operators import ratings as rops
from quern.operators.lines import profile_text
from quern.plans.linear import ENERGY_WIDTH, energy_least_squares
from quern.sinks import fs, versioned
from quern.sinks.commit_log import CommitLog
from quern.sources import ratings as rating_source
from quern.sources import vector_literals
from quern.sources.tables import table_path

# ---------------------------------------------------------------- sources


def read_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file or folder as a stream of its files (schema taken from the data)."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.is_dir(spark, path):
        return reader.parquet(path)
    # A single file: a one-file glob keeps its folder as the stream's base path.
    return reader.parquet(path[:-1] + "[" + path[-1] + "]")


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---------------------------------------------------------------- sinks


def versioned_sink(root: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch writer storing each batch's complete result as the next version."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        versioned.write_next(batch, root)

    return write


def commit_log_sink(root: str, outputs: Callable[[DataFrame], dict[str, DataFrame]]) -> Callable[[DataFrame, int], None]:
    """foreachBatch writer appending each micro-batch's tables exactly once."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        log = CommitLog(spark, root)
        prefix = f"{epoch_id:012d}-"
        if any(b.startswith(prefix) for b in log.committed()):
            return
        name = prefix + uuid.uuid4().hex[:8]
        cached = batch.persist()
        try:
            for table, df in outputs(cached).items():
                log.write(table, name, df)
            log.commit(name, spark.createDataFrame([(int(epoch_id),)], "epoch bigint"))
        finally:
            cached.unpersist()

    return write


def read_committed(spark: SparkSession, root: str, table: str, schema: str) -> DataFrame:
    df = CommitLog(spark, root).read(table)
    return df if df is not None else spark.createDataFrame([], schema)


# ---------------------------------------------------------------- streams


def start_line_profile(lines: DataFrame, out_root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    counts = lines.agg(
        F.count_if(F.col("value").contains("-")).alias("lines_with_minus"),
        F.count_if(F.col("value").contains("+")).alias("lines_with_plus"),
    ).select("lines_with_minus", "lines_with_plus", profile_text(F.col("lines_with_minus"), F.col("lines_with_plus")).alias("text"))
    return (
        counts.writeStream.outputMode("complete")
        .foreachBatch(versioned_sink(out_root))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def start_rating_ingest(lines: DataFrame, out_root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Each (path, line_no) once, even when a file is delivered again, into ``ratings`` and ``quarantine``."""
    once = lines.dropDuplicates(["path", "line_no"])

    def outputs(batch: DataFrame) -> dict[str, DataFrame]:
        c = rating_source.classify_rating_lines(batch)
        return {
            "ratings": c.filter(F.col("reason").isNull()).select(*rating_source.RATING_COLUMNS),
            "quarantine": c.filter(F.col("reason").isNotNull()).select("path", "line_no", "value", "reason"),
        }

    return (
        once.writeStream.foreachBatch(commit_log_sink(out_root, outputs))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def start_rating_upsert(log: DataFrame, table_root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Merge each micro-batch of the ratings log into the versioned current-ratings table."""

    def merge(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        current = versioned.read_latest(spark, table_root)
        versioned.write_next(rops.merge_current(current, batch), table_root)

    return (
        log.writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def start_model_metrics(scored: DataFrame, out_root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    metrics = scored.groupBy("model").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg(F.pow(F.col("label") - F.col("prediction"), 2)).alias("mse"),
    )
    return (
        metrics.writeStream.outputMode("complete")
        .foreachBatch(versioned_sink(out_root))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def start_vector_scoring(
    vectors: DataFrame, weights: list[float], out_root: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Score valid vectors of the weights' width; quarantine every other line."""
    from quern.operators.linear import LinearWeightsModel

    model = LinearWeightsModel(weights)
    width = len(weights)

    def outputs(batch: DataFrame) -> dict[str, DataFrame]:
        c = vector_literals.classify_vector_lines(batch)
        ok = F.col("valid") & (F.col("size") == width)
        scored = model.transform(c.filter(ok).select("path", "line_no", "indices", "values"))
        return {
            "predictions": scored.select("path", "line_no", "prediction"),
            "quarantine": c.filter(~ok).select("path", "line_no", "value"),
        }

    return (
        vectors.writeStream.foreachBatch(commit_log_sink(out_root, outputs))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def start_daily_counts(
    log: DataFrame, out_root: str, checkpoint: str, delay: str = "7 days", trigger: dict | None = None
) -> StreamingQuery:
    """Ratings per rated day; rows older than the watermark (latest rated_at − ``delay``) are dropped."""
    counts = (
        log.filter(F.col("rated_at").isNotNull())
        .withWatermark("rated_at", delay)
        .groupBy(F.window("rated_at", "1 day").alias("w"))
        .agg(F.count(F.lit(1)).alias("n_ratings"))
        .select(F.to_date(F.col("w.start")).alias("day"), "n_ratings")
    )

    def outputs(batch: DataFrame) -> dict[str, DataFrame]:
        return {"days": batch}

    return (
        counts.writeStream.outputMode("update")
        .foreachBatch(_with_epoch(commit_log_sink(out_root, outputs)))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def _with_epoch(sink):
    def write(batch: DataFrame, epoch_id: int) -> None:
        sink(batch.withColumn("epoch", F.lit(int(epoch_id))), epoch_id)

    return write


# ---------------------------------------------------------------- table-level runs


def _dirs(spark: SparkSession, label: str) -> tuple[str, str]:
    root = fs.fresh_dir(spark, label)
    return fs.join(root, "out"), fs.join(root, "checkpoint")


def stream_line_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = _dirs(spark, "stream-line-profile")
    _run(start_line_profile(read_stream(spark, table_path(data_dir, "log_lines")), out, ckpt))
    return versioned.read_latest(spark, out)


def stream_rating_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = _dirs(spark, "stream-rating-ingest")
    _run(start_rating_ingest(read_stream(spark, table_path(data_dir, "rating_lines")), out, ckpt))
    return read_committed(spark, out, "ratings", "path string, line_no bigint, user_id int, item_id int, rating double")


def stream_rating_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = _dirs(spark, "stream-rating-upsert")
    _run(start_rating_upsert(read_stream(spark, table_path(data_dir, "user_ratings")), out, ckpt))
    table = versioned.read_latest(spark, out)
    if table is None:
        return spark.createDataFrame(
            [], "user_id int, item_id int, rating double, rated_at timestamp, ingested_at timestamp"
        )
    return table.select(*rops.CURRENT_COLUMNS)


def stream_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = _dirs(spark, "stream-model-metrics")
    _run(start_model_metrics(read_stream(spark, table_path(data_dir, "scored_examples")), out, ckpt))
    return versioned.read_latest(spark, out).select("model", "n", "accuracy", "mse")


def stream_score_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    weights = energy_least_squares(spark, data_dir)
    if len(weights) != ENERGY_WIDTH:
        raise ValueError("energy weights must be 8 wide")
    out, ckpt = _dirs(spark, "stream-score-vectors")
    vectors = read_stream(spark, table_path(data_dir, "vector_lines")).filter(F.col("path").startswith("datasets/energy/"))
    _run(start_vector_scoring(vectors, weights, out, ckpt))
    return read_committed(spark, out, "predictions", "path string, line_no bigint, prediction double")


def stream_daily_ratings_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = _dirs(spark, "stream-daily-ratings")
    _run(start_daily_counts(read_stream(spark, table_path(data_dir, "user_ratings")), out, ckpt))
    days = read_committed(spark, out, "days", "day date, n_ratings bigint, epoch bigint")
    latest = days.groupBy("day").agg(F.max(F.struct("epoch", "n_ratings")).alias("_k"))
    return latest.select("day", F.col("_k.n_ratings").alias("n_ratings"))
