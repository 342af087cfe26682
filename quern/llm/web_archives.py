"""Read and write web archives (WARC files) as a Spark data source, and archive pages without repeated payloads.

Reading plans one partition per large file or group of small ones. A record's
headers are parsed first; filters on them decide whether its payload is read at
all, and in files that aren't compressed an unwanted payload is skipped without
touching its bytes.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import string
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
    IsNotNull,
    IsNull,
    StringContains,
    StringEndsWith,
    StringStartsWith,
    WriterCommitMessage,
)

from quern.llm.lookups import look_up
from quern.sinks.fs import fresh_dir
from quern.sources.tables import read_table

#: Columns that hold a record's header of that name.
HEADERS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
}
SCHEMA = ", ".join([*(f"{name} string" for name in HEADERS), "payload_bytes long, payload binary"])
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Bytes of files read by one task, payload bytes per batch, and bytes after which a writer starts a new file.
_PARTITION, _BATCH, _FILE = 128 << 20, 8 << 20, 1 << 30

#: Filters that the reader decides by itself, on header values that are there; only IsNull holds for one that isn't.
_TESTS = {
    IsNull: lambda value, f: False,
    EqualTo: lambda value, f: value == f.value,
    In: lambda value, f: value in f.value,
    StringStartsWith: lambda value, f: value.startswith(f.value),
    StringEndsWith: lambda value, f: value.endswith(f.value),
    StringContains: lambda value, f: f.value in value,
    IsNotNull: lambda value, f: True,
}


@dataclass
class ArchiveFiles(InputPartition):
    paths: list[str]


@dataclass
class WrittenFiles(WriterCommitMessage):
    names: list[str]


class WarcSource(DataSource):
    """``format("warc")``: one row per record of the files under a path.

    Paths are those that Arrow's file systems open (local, ``file:``, ``hdfs:``,
    ``s3:``, ``gs:``), files end in ``.warc`` or ``.warc.gz``. Option
    ``payload`` ``false`` leaves all payloads unread. Option ``compression``
    ``gzip`` writes every record as a gzip member of its own.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return WarcReader(self.options["path"], self.options.get("payload", "true") == "true")

    def writer(self, schema, overwrite: bool) -> DataSourceArrowWriter:
        if overwrite:
            raise ValueError("archives are never overwritten; append to the folder or choose another")
        return WarcWriter(self.options["path"], self.options.get("compression", "none") == "gzip")


class WarcReader(DataSourceReader):
    def __init__(self, path: str, payloads: bool):
        self.path, self.payloads = path, payloads
        self.wanted: list[Filter] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for f in filters:
            if type(f) in _TESTS and f.attribute[0] in HEADERS:
                self.wanted.append(f)
            else:
                yield f

    def partitions(self) -> list[ArchiveFiles]:
        files, root = fs.FileSystem.from_uri(self.path)
        found = files.get_file_info(root)
        if found.type == fs.FileType.NotFound:
            raise FileNotFoundError(self.path)
        listed = [found] if found.is_file else files.get_file_info(fs.FileSelector(root, recursive=True))
        parts, held = [], _PARTITION
        for f in sorted(listed, key=lambda f: f.path):
            if f.is_file and f.base_name.endswith((".warc", ".warc.gz")) and f.base_name[0] not in "_.":
                if held + f.size > _PARTITION:
                    parts.append(ArchiveFiles([]))
                    held = 0
                parts[-1].paths.append(f.path)
                held += f.size
        return parts or [ArchiveFiles([])]

    def read(self, partition: ArchiveFiles) -> Iterator[pa.RecordBatch]:
        files, _ = fs.FileSystem.from_uri(self.path)
        rows, held = [], 0
        for path in partition.paths:
            with files.open_input_file(path) as raw:
                source = gzip.GzipFile(fileobj=raw) if path.endswith(".gz") else io.BufferedReader(raw, 1 << 16)
                for row in self._records(source, path):
                    rows.append(row)
                    held += 500 + len(row["payload"] or b"")
                    if held > _BATCH:
                        yield _batch(rows)
                        rows, held = [], 0
        if rows:
            yield _batch(rows)

    def _records(self, source: io.BufferedIOBase, path: str) -> Iterator[dict]:
        while version := source.readline():
            if not version.strip():
                continue
            if not version.startswith(b"WARC/"):
                raise ValueError(f"{path}: a record should begin at {version[:40]!r}")
            headers, _ = read_headers(source)
            left = int(headers["content-length"])
            row = {name: headers.get(header.lower()) for name, header in HEADERS.items()}
            row["record_id"], row["refers_to"] = (v and v.strip("<>") for v in (row["record_id"], row["refers_to"]))
            if not all(_fits(row[f.attribute[0]], f) for f in self.wanted):
                source.seek(left, io.SEEK_CUR)
                continue
            row |= {"payload": None, "payload_bytes": left}
            if headers.get("content-type", "").startswith("application/http"):
                left -= len(source.readline())
                http, size = read_headers(source)
                left -= size
                row["payload_bytes"] = int(http.get("content-length", 0)) if row["record_type"] == "revisit" else left
            if self.payloads and row["record_type"] != "revisit":
                row["payload"] = source.read(left)
                if len(row["payload"]) < left:
                    raise EOFError(f"{path} ends inside a record")
            else:
                source.seek(left, io.SEEK_CUR)
            yield row


def _fits(value: str | None, f: Filter) -> bool:
    return isinstance(f, IsNull) if value is None else _TESTS[type(f)](value, f)


def read_headers(source: io.BufferedIOBase) -> tuple[dict[str, str], int]:
    """Header lines up to the blank one, by lower-case name, and the bytes they took."""
    out: dict[str, str] = {}
    size, name = 0, ""
    while line := source.readline():
        size += len(line)
        text = line.decode("utf-8", "replace").rstrip("\r\n")
        if not text:
            break
        if text[0] in " \t" and name:  # a folded line
            out[name] += " " + text.strip()
        else:
            name, _, value = text.partition(":")
            name = name.strip().lower()
            out[name] = value.strip()
    return out, size


def _batch(rows: list[dict]) -> pa.RecordBatch:
    kinds = dict.fromkeys(HEADERS, pa.string()) | {"payload_bytes": pa.int64(), "payload": pa.binary()}
    return pa.RecordBatch.from_pylist(rows, pa.schema(list(kinds.items())))


class WarcWriter(DataSourceArrowWriter):
    """Writes files under hidden names, which only a finished job makes visible, so a lost task leaves no half archive."""

    def __init__(self, path: str, compressed: bool):
        self.path, self.compressed = path, compressed
        self.started = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFiles:
        files, root = fs.FileSystem.from_uri(self.path)
        files.create_dir(root, recursive=True)
        names, out = [], None
        try:
            for batch in iterator:
                for row in batch.to_pylist():
                    if out is None:
                        names.append(f"{uuid.uuid4().hex}.warc" + (".gz" if self.compressed else ""))
                        out = files.open_output_stream(f"{root}/_{names[-1]}", compression=None)
                    record = record_bytes(row, self.started)
                    out.write(gzip.compress(record, 6) if self.compressed else record)
                    if out.tell() > _FILE:
                        out.close()
                        out = None
        finally:
            if out is not None:
                out.close()
        return WrittenFiles(names)

    def commit(self, messages: list[WrittenFiles | None]) -> None:
        files, root = fs.FileSystem.from_uri(self.path)
        for name in (n for m in messages if m for n in m.names):
            files.move(f"{root}/_{name}", f"{root}/{name}")

    def abort(self, messages: list[WrittenFiles | None]) -> None:
        files, root = fs.FileSystem.from_uri(self.path)
        for name in (n for m in messages if m for n in m.names):
            files.delete_file(f"{root}/_{name}")


def record_bytes(row: dict, date: str) -> bytes:
    """One record. ``row`` may lack all but ``record_type``; HTTP headers are written around responses and revisits."""
    payload = row.get("payload") or b""
    kind = row["record_type"]
    values = {name: row.get(name) for name in HEADERS}
    values["record_id"] = f"<{values['record_id'] or uuid.uuid4().urn}>"
    values["refers_to"] = values["refers_to"] and f"<{values['refers_to']}>"
    values["date"] = values["date"] or date
    values["payload_digest"] = values["payload_digest"] or f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}"
    head = [f"{HEADERS[name]}: {_one_line(value)}" for name, value in values.items() if value is not None]
    block = payload
    if kind in ("response", "revisit"):
        size = row.get("payload_bytes") if kind == "revisit" else len(payload)
        http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size or 0}\r\n\r\n"
        block = http.encode() + (payload if kind == "response" else b"")
        head.append("Content-Type: application/http;msgtype=response")
    if kind == "revisit":
        head.append(f"WARC-Profile: {_SAME_PAYLOAD}")
    head.append(f"Content-Length: {len(block)}")
    return "\r\n".join(["WARC/1.1", *head, "", ""]).encode() + block + b"\r\n\r\n"


def _one_line(value: str) -> str:
    """Characters that would break a header, percent-encoded as in addresses."""
    return "".join(f"%{ord(c):02X}" if c < " " else c for c in value)


def use_warc(spark: SparkSession) -> None:
    """Make ``format("warc")`` known to a session, and let Spark hand filters to data sources written in Python."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def sha1_base32(data: Column) -> Column:
    """The SHA-1 of binary data in base 32, as archives write it."""
    digest = F.sha1(data)
    digits = [F.lpad(F.conv(F.substring(digest, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*digits), string.digits + string.ascii_uppercase[:22], string.ascii_uppercase + "234567")


def archive_pages(
    pages: DataFrame,
    path: str,
    least_bytes: int = 0,
    compression: str = "none",
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> None:
    """Write one record per page to new archives in the folder ``path``.

    Of pages with equal payloads of ``least_bytes`` or more, the one with the
    largest id is stored as a response, and the others revisit it without their
    payload; rows that share that id are all stored. Null texts are empty
    payloads, null ids are stored under a new name and revisit nothing, null
    addresses are left out. Other columns are ignored.
    """
    use_warc(pages.sparkSession)
    payload = F.coalesce(F.col(html_col).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("target_uri"), payload.alias("payload"))
    rows = rows.withColumn("payload_digest", sha1_base32(F.col("payload")))
    copies = (
        rows.filter(F.octet_length("payload") >= least_bytes)
        .groupBy("payload_digest")
        .agg(F.max("id").alias("original"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    revisit = F.coalesce(F.col("id") < F.col("original"), F.lit(False))
    look_up(rows, copies, ["payload_digest"], "copies").select(
        page_name(F.col("id")).alias("record_id"),
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        "target_uri",
        F.when(revisit, page_name(F.col("original"))).alias("refers_to"),
        F.concat(F.lit("sha1:"), "payload_digest").alias("payload_digest"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.when(~revisit, F.col("payload")).alias("payload"),
    ).write.format("warc").mode("append").option("compression", compression).save(path)


_PAGE = "urn:page:"


def page_name(page_id: Column) -> Column:
    """The name of a page's record; null without an id."""
    return F.concat(F.lit(_PAGE), page_id.cast("string"))


def read_archived_pages(spark: SparkSession, path: str, id_type: str = "long") -> DataFrame:
    """``page_id, payload_bytes, payload_digest, record_type, refers_to`` of archived pages.

    Digests of stored payloads are computed anew; a revisit's is the one it names.
    """
    use_warc(spark)

    def page(name: str) -> Column:
        return F.when(F.col(name).startswith(_PAGE), F.substring(name, len(_PAGE) + 1, 1000)).cast(id_type)

    stored = F.col("record_type") == "response"
    return (
        spark.read.format("warc").load(path)
        .filter(F.col("record_type").isin("response", "revisit"))
        .select(
            page("record_id").alias("page_id"),
            "payload_bytes",
            F.when(stored, sha1_base32(F.col("payload"))).otherwise(F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
            "record_type",
            page("refers_to").alias("refers_to"),
        )
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All crawled pages, written to web archives and read back."""
    path = fresh_dir(spark, "archives")
    archive_pages(read_table(spark, data_dir, "pages"), path)
    return read_archived_pages(spark, path)
