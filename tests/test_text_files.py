import os

from quern.plans import ingest, jobs
from quern.sources.tables import read_text_lines


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_read_text_lines_numbers_lines(spark, scratch_dir):
    # Made-up log lines, with a trailing carriage return and no final newline.
    _write(f"{scratch_dir}/logs/a.log", "x - y\r\n+ z\n\nlast")
    rows = sorted((r.line_no, r.value) for r in read_text_lines(spark, f"{scratch_dir}/logs").collect())
    assert rows == [(1, "x - y"), (2, "+ z"), (3, ""), (4, "last")]
    prof = jobs.line_profile_from_files(spark, f"{scratch_dir}/logs").first()
    assert prof.text == "Lines with -: 1, Lines with +: 1"


def test_line_numbers_do_not_depend_on_splits(spark, scratch_dir):
    # Made-up lines with every kind of line end, blank lines and wide characters.
    ends = ["\n", "\r\n", "\r"]
    values = ["é" * (i % 7) + "x" * (i % 5) for i in range(400)]
    # a blank line after a lone \r would read as one \r\n
    text = "".join(v + ("\r\n" if i % 3 == 2 and not values[(i + 1) % 400] else ends[i % 3]) for i, v in enumerate(values))
    _write(f"{scratch_dir}/split/a.log", text)
    _write(f"{scratch_dir}/split/b.log", "one\n")
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        for size in ("53b", "64b", "1m"):
            for k in before:
                spark.conf.set(k, size)
            assert spark.read.text(f"{scratch_dir}/split/a.log").rdd.getNumPartitions() > 1 or size == "1m"
            rows = read_text_lines(spark, f"{scratch_dir}/split").collect()
            a = sorted((r.line_no, r.value) for r in rows if r.path.endswith("a.log"))
            assert a == list(enumerate(values, 1))
            assert [(r.line_no, r.value) for r in rows if r.path.endswith("b.log")] == [(1, "one")]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_numbering_lines_does_not_shuffle_them(spark, scratch_dir):
    _write(f"{scratch_dir}/some/a.log", "some line\n" * 50_000)
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "50kb")  # less than the lines, more than their splits
    try:
        plan = read_text_lines(spark, f"{scratch_dir}/some")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(threshold, before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_recommend_from_files_writes_sorted_report(spark, scratch_dir):
    # Made-up ratings: users 2 and 10 like different items; one malformed line.
    lines = []
    for u in (2, 10, 3):
        for i in range(1, 5):
            lines.append(f"{u},{i},{5.0 if (i % 2 == u % 2) else 1.0}")
    lines.append("bad line")
    _write(f"{scratch_dir}/ratings/r.csv", "\n".join(lines) + "\n")
    out = ingest.recommend_from_files(
        spark, f"{scratch_dir}/ratings", f"{scratch_dir}/report", n=2, rank=2, iterations=5,
        quarantine_path=f"{scratch_dir}/quarantine",
    ).collect()
    assert {r.user_id for r in out} == {2, 3, 10}
    assert all(r.rank in (1, 2) for r in out)
    report = [r.value for r in spark.read.text(f"{scratch_dir}/report").collect()]
    assert [line.split(",")[0] for line in report] == ["(用户10", "(用户2", "(用户3"]
    assert spark.read.parquet(f"{scratch_dir}/quarantine").count() == 1
