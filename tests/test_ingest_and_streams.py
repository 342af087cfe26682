import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from quern.plans import ingest, logs
from quern.sinks.commit_log import CommitLog
from quern.streaming import jobs as streams
from tests.oracle import assert_same, duck, rows_of_spark


def _same(a, b):
    assert rows_of_spark(a) == rows_of_spark(b)


def test_rating_ingest_matches_sql(spark, data_root):
    for which in ("sf0.01", "odd"):
        d = f"{data_root}/{which}"
        assert_same(ingest.rating_ingest_job(spark, d), duck(d), ingest.RATING_INGEST_JOB_SQL)


def test_example_ingest_matches_sql(spark, data_root):
    for which in ("sf0.01", "odd"):
        d = f"{data_root}/{which}"
        assert_same(ingest.example_ingest_job(spark, d), duck(d), ingest.EXAMPLE_INGEST_JOB_SQL)


def test_rating_ingest_rerun_redelivery_and_crash(spark, odd, scratch_dir):
    lines = spark.read.parquet(f"{odd}/rating_lines.parquet")
    root = scratch_dir + "/ingest"
    # A crashed earlier attempt: data written, never committed.
    log = CommitLog(spark, root)
    log.write("ratings", log.new_batch(), spark.createDataFrame([("x", 1, 1, 1, 1.0)], "path string, line_no bigint, user_id int, item_id int, rating double"))
    first_paths = [r.path for r in lines.select("path").distinct().orderBy("path").limit(3).collect()]
    ingest.load_rating_files(spark, lines.filter(F.col("path").isin(first_paths)), root)
    ingest.load_rating_files(spark, lines, root)
    ingest.load_rating_files(spark, lines.unionAll(lines), root)  # everything re-delivered
    got = CommitLog(spark, root).read("ratings")
    quarantine = CommitLog(spark, root).read("quarantine")
    fresh = scratch_dir + "/once"
    ingest.load_rating_files(spark, lines, fresh)
    _same(got, CommitLog(spark, fresh).read("ratings"))
    _same(quarantine, CommitLog(spark, fresh).read("quarantine"))
    assert got.groupBy("path", "line_no").count().filter("count > 1").count() == 0
    n_keys = lines.select("path", "line_no").distinct().count()
    assert got.count() + quarantine.count() == n_keys


def test_example_ingest_places_each_row_once(spark, odd, scratch_dir):
    root = scratch_dir + "/examples"
    tables = {n: spark.read.parquet(f"{odd}/{n}.parquet") for n in ingest.EXAMPLE_TABLES}
    ingest.load_example_files(spark, tables, root)
    ingest.load_example_files(spark, tables, root)  # a re-run adds nothing
    log = CommitLog(spark, root)
    from quern.sources.libsvm import classify_libsvm_lines

    for source, table in ingest.EXAMPLE_TABLES.items():
        distinct = tables[source].select("path", "line_no").distinct().count()
        typed = log.read(table).count()
        rejected = log.read("quarantine").filter(F.col("source") == source).count()
        skipped = 0
        if source == "libsvm_lines":
            skipped = classify_libsvm_lines(tables[source].dropDuplicates(["path", "line_no"])).filter(
                F.col("status") == "skipped"
            ).count()
        assert typed + rejected + skipped == distinct


def _feed(spark, table_file, folder, parts):
    """Split a table into several files, as if they arrived one by one."""
    os.makedirs(folder, exist_ok=True)
    t = pq.read_table(table_file)
    step = max(1, -(-t.num_rows // parts))
    names = []
    for k in range(parts):
        chunk = t.slice(k * step, step)
        if chunk.num_rows:
            name = os.path.join(folder, f"part-{k:03d}.parquet")
            pq.write_table(chunk, name)
            names.append(name)
    return names


def _run_in_two_goes(spark, table_file, scratch, start, parts=4):
    """Stream half the files, stop, add the rest, restart from the same checkpoint."""
    staging = os.path.join(scratch, "staging")
    files = _feed(spark, table_file, staging, parts)
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    half = len(files) // 2
    for f in files[:half]:
        os.link(f, os.path.join(src, os.path.basename(f)))
    streams._run(start(streams.read_stream(spark, src, max_files_per_trigger=1), out, ckpt))
    for f in files[half:]:
        os.link(f, os.path.join(src, os.path.basename(f)))
    streams._run(start(streams.read_stream(spark, src, max_files_per_trigger=1), out, ckpt))
    streams._run(start(streams.read_stream(spark, src, max_files_per_trigger=1), out, ckpt))
    return out


def test_stream_line_profile_restart(spark, odd, scratch_dir):
    from quern.sinks import versioned

    out = _run_in_two_goes(spark, f"{odd}/log_lines.parquet", scratch_dir, streams.start_line_profile)
    _same(versioned.read_latest(spark, out), logs.line_profile_job(spark, odd))


def test_stream_rating_ingest_restart_and_redelivery(spark, odd, scratch_dir):
    src_file = f"{odd}/rating_lines.parquet"
    out = _run_in_two_goes(spark, src_file, scratch_dir, streams.start_rating_ingest)
    # The same files arrive again under new names: nothing changes.
    src = os.path.join(scratch_dir, "src")
    for name in sorted(os.listdir(src)):
        os.link(os.path.join(src, name), os.path.join(src, "again-" + name))
    ckpt = os.path.join(scratch_dir, "ckpt")
    streams._run(streams.start_rating_ingest(streams.read_stream(spark, src, max_files_per_trigger=2), out, ckpt))
    got = streams.read_committed(spark, out, "ratings", "path string, line_no bigint, user_id int, item_id int, rating double")
    _same(got, ingest.rating_ingest_job(spark, odd))


def test_stream_model_metrics_restart(spark, odd, scratch_dir):
    from quern.plans import evaluation
    from quern.sinks import versioned

    out = _run_in_two_goes(spark, f"{odd}/scored_examples.parquet", scratch_dir, streams.start_model_metrics)
    assert_same(versioned.read_latest(spark, out).select("model", "n", "accuracy", "mse"), duck(odd), evaluation.MODEL_STREAM_METRICS_SQL)
