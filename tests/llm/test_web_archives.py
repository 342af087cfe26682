import base64
import gzip
import hashlib

import pytest

from quern.llm.web_archives import archive_pages, read_archived_pages, use_warc


def digest(data):
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


PAGES = [
    (1, "http://a/", "<p>one</p>"),
    (5, "http://b/\r\nWARC-Type: fake", "<p>one</p>"),
    (3, None, "<p>one</p>"),
    (5, "http://b/", "<p>one</p>"),  # the same id again
    (7, "http://c/", None),
    (8, "http://d/", ""),
    (9, "http://é/", "é\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n" * 3),
    (None, "http://e/", "no id"),
    (None, "http://f/", "<p>one</p>"),
    (10, "http://g/", "x" * 3_000_000),
]


def expected(rows, least=0):
    payloads = [(i, (html or "").encode()) for i, _, html in rows]
    out = []
    for i, data in payloads:
        first = max([j for j, other in payloads if other == data and j is not None], default=None)
        revisits = i is not None and len(data) >= least and i < first
        out.append((i, len(data), digest(data), "revisit" if revisits else "response", first if revisits else None))
    return sorted(out, key=str)


@pytest.mark.parametrize(("compression", "least"), [("none", 0), ("gzip", 5)])
def test_pages_come_back_as_written(spark, scratch_dir, compression, least):
    pages = spark.createDataFrame([(*p, "x") for p in PAGES], "page_id long, url string, html string, payload string")
    archive_pages(pages.repartition(3), f"file://{scratch_dir}/a", least, compression)
    got = read_archived_pages(spark, f"file://{scratch_dir}/a").collect()
    assert sorted(map(tuple, got), key=str) == expected(PAGES, least)


def test_an_empty_table_gives_an_empty_archive(spark, scratch_dir):
    archive_pages(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch_dir}/a")
    assert read_archived_pages(spark, f"{scratch_dir}/a").collect() == []


def test_header_filters_reach_the_reader_and_skip_payloads(spark, scratch_dir):
    use_warc(spark)
    record = "WARC/1.0\r\nWARC-Type: {}\r\nWARC-Record-ID: <urn:{}>\r\nfolded: a\r\n b\r\nContent-Length: {}\r\n\r\n{}\r\n\r\n"
    records = [record.format("warcinfo", 1, 4, "info"), record.format("resource", 2, 3, "abc"), record.format("metadata", 3, 0, "")]
    with open(f"{scratch_dir}/x.warc", "w", newline="") as out:
        out.write("".join(records))
    with gzip.open(f"{scratch_dir}/y.warc.gz", "wb") as out:
        out.write("".join(records).encode())
    with open(f"{scratch_dir}/_half.warc", "w") as out:
        out.write("not finished")
    everything = spark.read.format("warc").load(scratch_dir)
    assert everything.count() == 6
    some = everything.filter("record_type = 'resource' and record_id like 'urn:%' and payload_bytes > 2")
    assert [bytes(r["payload"]) for r in some.collect()] == [b"abc", b"abc"]
    plan = some._jdf.queryExecution().optimizedPlan().toString()
    assert "record_type" not in plan.split("RelationV2")[0]
    bare = spark.read.format("warc").option("payload", "false").load(scratch_dir)
    assert {(r["payload_bytes"], r["payload"]) for r in bare.collect()} == {(4, None), (3, None), (0, None)}


def test_a_file_that_is_no_archive_is_an_error(spark, scratch_dir):
    use_warc(spark)
    with open(f"{scratch_dir}/x.warc", "w") as out:
        out.write("hello\n")
    with pytest.raises(Exception, match="a record should begin"):
        spark.read.format("warc").load(scratch_dir).collect()
