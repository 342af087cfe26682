"""Loading text files into typed tables, and the recommendation job on rating files.

``load_rating_files`` and ``load_example_files`` turn line tables into
typed tables plus a quarantine, once per file: files already committed are
skipped and re-delivered copies collapse, so running again, or restarting
after a crash, leaves the tables unchanged (see ``sinks.commit_log``).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quern.functions.text import dataset_of
from quern.operators import recommend
from quern.plans import parsing
from quern.sinks import fs
from quern.sinks.commit_log import CommitLog, distinct_lines
from quern.sinks.files import write_text_lines
from quern.sources import labelled, libsvm, ratings, target, vector_literals
from quern.sources.libsvm import with_dataset_size
from quern.sources.tables import read_table

RATINGS = "ratings"
QUARANTINE = "quarantine"


def load_rating_files(spark: SparkSession, lines: DataFrame, target_root: str, delimiter: str | None = None) -> None:
    """Load rating lines of files not yet committed into ``ratings`` and ``quarantine``."""
    log = CommitLog(spark, target_root)
    fresh = distinct_lines(log.unloaded(lines.select("path", "line_no", "value"), ["path"]))
    # Parsed once; the three outputs read the persisted batch.
    classified = ratings.classify_rating_lines(fresh, delimiter).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        batch = log.new_batch()
        log.write(RATINGS, batch, classified.filter(F.col("reason").isNull()).select(*ratings.RATING_COLUMNS))
        log.write(
            QUARANTINE, batch, classified.filter(F.col("reason").isNotNull()).select("path", "line_no", "value", "reason")
        )
        log.commit(batch, classified.select("path").distinct())
    finally:
        classified.unpersist()


def read_loaded(spark: SparkSession, target_root: str, table: str, schema: str) -> DataFrame:
    df = CommitLog(spark, target_root).read(table)
    return df if df is not None else spark.createDataFrame([], schema)


def rating_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed ratings, one row per valid (path, line_no), loaded once per file into a fresh target."""
    root = fs.fresh_dir(spark, "rating-ingest")
    load_rating_files(spark, read_table(spark, data_dir, "rating_lines"), root)
    return read_loaded(
        spark, root, RATINGS, "path string, line_no bigint, user_id int, item_id int, rating double"
    ).select(*ratings.RATING_COLUMNS)


EXAMPLE_TABLES = {
    "labelled_lines": "labelled",
    "target_lines": "target",
    "libsvm_lines": "libsvm",
    "vector_lines": "vectors",
}


def load_example_files(spark: SparkSession, tables: dict[str, DataFrame], target_root: str) -> None:
    """Load the four example line tables into one typed table per format and a shared quarantine.

    LibSVM comment and blank lines go nowhere. LibSVM sizes are not stored:
    they depend on every loaded line of a dataset, so they are computed on read.
    """
    log = CommitLog(spark, target_root)
    batch = log.new_batch()
    keys = []
    rejects = []
    cached = []
    for source, lines in tables.items():
        fresh = distinct_lines(
            log.unloaded(lines.select("path", "line_no", "value").withColumn("source", F.lit(source)), ["source", "path"])
            .drop("source")
        ).persist(StorageLevel.MEMORY_AND_DISK)
        cached.append(fresh)
        keys.append(fresh.select(F.lit(source).alias("source"), "path").distinct())
        with_ds = fresh.withColumn("dataset", dataset_of("path"))
        if source == "labelled_lines":
            c = labelled.classify_labelled_lines(with_ds)
            good = c.filter("valid").select("dataset", "path", "line_no", "label", "features")
            bad = c.filter(~F.col("valid"))
        elif source == "target_lines":
            c = target.classify_target_lines(with_ds)
            good = c.filter("valid").select("dataset", "path", "line_no", "label", "features")
            bad = c.filter(~F.col("valid"))
        elif source == "libsvm_lines":
            c = libsvm.classify_libsvm_lines(with_ds)
            good = c.filter(F.col("status") == "valid").select(
                "dataset", "path", "line_no", "label", "indices", "values", F.col("_max_index").alias("max_index")
            )
            bad = c.filter(F.col("status") == "rejected")
        else:
            c = vector_literals.classify_vector_lines(with_ds)
            good = c.filter("valid").select("dataset", "path", "line_no", "value", "size", "indices", "values")
            bad = c.filter(~F.col("valid"))
        log.write(EXAMPLE_TABLES[source], batch, good)
        rejects.append(bad.select(F.lit(source).alias("source"), "path", "line_no", "value"))
    quarantine = rejects[0]
    for r in rejects[1:]:
        quarantine = quarantine.unionByName(r)
    log.write(QUARANTINE, batch, quarantine)
    all_keys = keys[0]
    for k in keys[1:]:
        all_keys = all_keys.unionByName(k)
    log.commit(batch, all_keys)
    for df in cached:
        df.unpersist()


def read_libsvm_examples(spark: SparkSession, target_root: str) -> DataFrame:
    """Loaded LibSVM rows with ``size`` = the largest index over the dataset's loaded lines."""
    rows = CommitLog(spark, target_root).read("libsvm")
    if rows is None:
        return spark.createDataFrame(
            [], "dataset string, path string, line_no bigint, label double, size int, indices array<int>, values array<double>"
        )
    sized = with_dataset_size(rows.withColumnRenamed("max_index", "_max_index"))
    return sized.select("dataset", "path", "line_no", "label", "size", "indices", "values")


def example_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all four example line tables into a fresh target; return its LibSVM table."""
    root = fs.fresh_dir(spark, "example-ingest")
    tables = {name: read_table(spark, data_dir, name) for name in EXAMPLE_TABLES}
    load_example_files(spark, tables, root)
    return read_libsvm_examples(spark, root)


def recommend_run(
    spark: SparkSession,
    lines: DataFrame,
    result_path: str | None,
    n: int = 10,
    rank: int = 10,
    iterations: int = 10,
    delimiter: str | None = None,
    reg: float = 0.01,
    seed: int = 11,
    quarantine_path: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """ALS on every valid rating line (repeats kept) and each user's top-``n`` report.

    Invalid lines go to ``quarantine_path`` with path, line number and reason
    and do not stop the job. The report is written as text sorted by user id
    as text (user 10 before user 2).
    """
    classified = ratings.classify_rating_lines(lines, delimiter)
    if quarantine_path:
        classified = classified.persist(StorageLevel.MEMORY_AND_DISK)
    valid = classified.filter(F.col("reason").isNull()).select("user_id", "item_id", "rating")
    if quarantine_path:
        classified.filter(F.col("reason").isNotNull()).select("path", "line_no", "value", "reason").write.mode(
            "error"
        ).parquet(quarantine_path)
    try:
        model = recommend.train_als(valid, rank, iterations, reg, seed)
    finally:
        classified.unpersist()
    out = recommend.recommend_with_report(model, n)
    if result_path:
        # Rows are materialised once so ranking is not recomputed for the report.
        saved = fs.fresh_dir(spark, "recommend-rows")
        out.write.mode("error").parquet(saved)
        out = spark.read.parquet(saved)
        reports = out.filter(F.col("rank") == 1).select("user_id", "report")
        if single_file:
            ordered = reports.repartition(1).sortWithinPartitions(recommend.text_order("user_id"))
        else:
            ordered = reports.orderBy(recommend.text_order("user_id"))
        write_text_lines(ordered.select(F.col("report").alias("value")), result_path, single_file=single_file)
    return out.select("user_id", "rank", "item_id", "score", "report")


def recommend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-10 reports from ALS (rank 10, 10 iterations, λ 0.01, seed 11) over all rating files."""
    root = fs.fresh_dir(spark, "recommend-job")
    return recommend_run(
        spark,
        read_table(spark, data_dir, "rating_lines"),
        fs.join(root, "report"),
        quarantine_path=fs.join(root, "quarantine"),
    )


RATING_INGEST_JOB_SQL = f"""
SELECT DISTINCT path, line_no, user_id, item_id, rating FROM ({parsing.PARSE_RATING_LINES_SQL}) p
"""

EXAMPLE_INGEST_JOB_SQL = f"""
SELECT regexp_extract(path, '^(.*/)', 1) AS dataset, path, line_no, label, size, indices, "values"
FROM ({parsing.PARSE_LIBSVM_LINES_SQL}) p
"""


def recommend_from_files(
    spark: SparkSession,
    path: str,
    result_path: str,
    n: int = 10,
    rank: int = 10,
    iterations: int = 10,
    delimiter: str | None = None,
    quarantine_path: str | None = None,
) -> DataFrame:
    """The recommendation job over rating text files under ``path``."""
    from quern.sources.tables import read_text_lines

    return recommend_run(
        spark, read_text_lines(spark, path), result_path, n, rank, iterations, delimiter, quarantine_path=quarantine_path
    )
