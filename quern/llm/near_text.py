"""Group near copies among documents by the words they share.

Each document's five-word shingles are sketched by the low bits of 32 minimum
hashes. Two sketches that differ in at most 15 places must, in one of eight
chunks of four, differ in at most one place; so every chunk is looked up four
times, each time leaving one place out, and no such pair can be missed. What
meets is compared on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quern.llm.components import connected_components
from quern.llm.textbytes import TextSlice, WORDS, mix, short_batches, sums_by_text, text_slices, tokens
from quern.operators.joins import attach_small
from quern.sinks.fs import ensure_checkpoint_dir
from quern.sources.tables import read_table

SHINGLE = 5
#: Texts are near copies if their shingle sets overlap by this percentage of their union.
LEAST_PERCENT = 85
#: Places of a sketch, places per chunk, and the distance up to which pairs are sure to meet.
#: Farther apart are 4 pairs in a million at 85 % overlap, and 1.4 in ten thousand at 80 %.
PLACES, CHUNK, MOST_APART = 32, 4, 15
#: Texts and shingles per block when what meets is compared; a task holds two blocks.
BLOCK_TEXTS, BLOCK_SHINGLES = 1_000, 4_000_000
#: What a task compares: the members of a bucket in two of its blocks.
CELL = ["key", "low", "high"]

_RNG = np.random.default_rng(17)
_FLIPS = _RNG.integers(0, 2**63, PLACES, dtype=np.uint64)
_FACTORS = _RNG.integers(0, 2**63, PLACES, dtype=np.uint64) | np.uint64(1)
_ORDER = _RNG.integers(0, 2**63, SHINGLE, dtype=np.uint64) | np.uint64(1)


def shingle_sets(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct shingles, sorted, and where each text's begin.

    A text of fewer than five words has one shingle, all of them; one without
    words has none.
    """
    words = tokens(part, WORDS)
    count = np.diff(words.bounds)
    h = np.append(words.hashes, np.zeros(SHINGLE, np.uint64))
    terms = [h[i : len(words.hashes) + i] * _ORDER[i] for i in range(SHINGLE)]
    left = np.repeat(words.bounds[1:], count) - np.arange(len(words.hashes))
    short = np.repeat((count > 0) & (count < SHINGLE), count)
    total = terms[0]
    for i in range(1, SHINGLE):
        total = total + np.where(left > i, terms[i], np.uint64(0))
    first = np.zeros(len(short), bool)
    first[words.bounds[:-1][count > 0]] = True
    values = mix(total)[(left >= SHINGLE) | (short & first)]
    bounds = np.append(0, np.cumsum(np.where(count > 0, np.maximum(count - SHINGLE + 1, 1), 0)))
    for a, b in zip(bounds.tolist(), bounds[1:].tolist(), strict=False):
        values[a:b].sort()
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    new[bounds[:-1][np.diff(bounds) > 0]] = True
    return values[new], np.append(0, np.cumsum(new))[bounds]


def sketches(sets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """(text, place) 16-bit symbols; equal places are as likely as the sets overlap."""
    out = np.zeros((len(bounds) - 1, PLACES), np.uint16)
    full = np.flatnonzero(np.diff(bounds))
    for i in range(PLACES) if len(full) else ():
        low = np.minimum.reduceat((sets ^ _FLIPS[i]) * _FACTORS[i], bounds[full])
        out[full, i] = mix(low) & np.uint64(0xFFFF)
    return out


def lookup_keys(sketch: np.ndarray) -> np.ndarray:
    """(text, key): each chunk with one of its places left out, numbered by which."""
    chunks = sketch.reshape(len(sketch), -1, CHUNK).astype(np.int64)
    keys = []
    for left_out in range(CHUNK):
        rest = np.delete(chunks, left_out, axis=2)
        value = (rest[:, :, 0] << 32) | (rest[:, :, 1] << 16) | rest[:, :, 2]
        keys.append(value | ((np.arange(chunks.shape[1]) * CHUNK + left_out) << 48))
    return np.concatenate(keys, axis=1)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch.column("text")):
            sets, bounds = shingle_sets(part)
            same = np.stack([sums_by_text(mix(sets ^ salt), bounds) for salt in _FLIPS[:2]], axis=1)
            rows = len(bounds) - 1
            yield pa.RecordBatch.from_pydict(
                {
                    "id": batch["id"].slice(part.first, rows),
                    "size": np.diff(bounds),
                    "same": pa.array(map(bytes, same), pa.binary()),
                    "sketch": pa.array(map(bytes, sketches(sets, bounds)), pa.binary()),
                }
            )


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sketch = np.frombuffer(b"".join(batch["sketch"].to_pylist()), np.uint16).reshape(-1, PLACES)
        keys = lookup_keys(sketch)
        ids = batch["id"].take(pa.array(np.repeat(np.arange(len(keys)), keys.shape[1])))
        yield pa.RecordBatch.from_pydict({"key": keys.ravel(), "id": ids})


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch.column("text")):
            sets, bounds = shingle_sets(part)
            cuts = zip(bounds.tolist(), bounds[1:].tolist(), strict=False)
            yield pa.RecordBatch.from_pydict(
                {
                    "id": batch["id"].slice(part.first, len(bounds) - 1),
                    "shingles": pa.array([sets[a:b].tobytes() for a, b in cuts], pa.binary()),
                }
            )


def _with_partner(percent: int):
    def with_partner(met: pa.Table) -> pa.Table:
        """The members that may be linked with a member of another group.

        Two members meet in every bucket whose key they share; only the first
        of these buckets counts the pair.
        """
        sketch = np.frombuffer(b"".join(met["sketch"].to_pylist()), np.uint16).reshape(-1, PLACES)
        size = met["size"].to_numpy()
        group = met["group"].combine_chunks().dictionary_encode().indices.to_numpy()
        chunk, left_out = divmod(met["key"][0].as_py() >> 48, CHUNK)
        equal = np.zeros((len(size), len(size)), np.uint8)
        good = group[:, None] != group
        good &= 100 * np.minimum(size[:, None], size) >= percent * np.maximum(size[:, None], size)
        for i in range(PLACES // CHUNK):
            here = np.zeros_like(equal)
            for place in sketch.T[i * CHUNK : (i + 1) * CHUNK]:
                here += place[:, None] == place
            equal += here
            if i < chunk:
                good &= here < CHUNK - 1
            elif i == chunk and left_out:
                good &= here < CHUNK
        good &= equal >= PLACES - MOST_APART
        return met.select([*CELL, "id"]).filter(pa.array(good.any(axis=1)))

    return with_partner


def overlaps(sets: list[np.ndarray], width: int = 4096) -> np.ndarray:
    """(text, text): how many shingles both have, counted over ``width`` shingles at a time."""
    text = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    text, column = text[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    text, column = text[order], column[order]
    both = np.zeros((len(sets), len(sets)))
    for start in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(column, [start, start + width])
        has = np.zeros((len(sets), width), np.float32)
        has[text[a:b], column[a:b] - start] = 1
        both += has @ has.T
    return both


def _links(percent: int):
    def links(met: pa.Table) -> pa.Table:
        """Each text with the first one that it is linked with, directly or through others."""
        sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in met["shingles"]]
        size, both = np.array([len(s) for s in sets]), overlaps(sets)
        linked = 100 * both >= percent * (size[:, None] + size - both)
        np.fill_diagonal(linked, True)
        first, before = np.arange(len(sets)), None
        while not np.array_equal(first, before):
            before, first = first, np.where(linked, first, len(sets)).min(axis=1)
        moved = np.flatnonzero(first != np.arange(len(sets)))
        return pa.table({"a": met["id"].take(pa.array(first[moved])), "b": met["id"].take(pa.array(moved))})

    return links


def _confirm(percent: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for a, b in zip(batch["a_set"], batch["b_set"], strict=True):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
                both = len(np.intersect1d(a, b, assume_unique=True))
                good.append(100 * both >= percent * (len(a) + len(b) - both))
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    return confirm


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = LEAST_PERCENT
) -> DataFrame:
    """Per row: id, ``n_shingles``, ``component_id`` and ``kept``.

    Rows are linked if their shingle sets overlap by ``percent`` of the union.
    ``component_id`` is the smallest id reachable over links, and ``kept`` marks
    the rows that bear it. Texts without words (null and empty ones included)
    are linked with nothing. Rows with the same id count as one document. A row
    without id is kept, with a null component. Other columns are ignored.

    Identical sets are joined first and compared as one. Every bucket then
    links its members to its smallest one. Where members are still apart, those
    outside the smallest one's group are compared with all others, in blocks of
    bounded size, and only links that join groups leave a task. So a large
    group of copies makes about as many rows as it has members.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    short_batches(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    described = rows.mapInArrow(_describe, f"id {kind}, size bigint, same binary, sketch binary").checkpoint()
    heads = (
        described.filter("size > 0 and id is not null")
        .groupBy("same")
        .agg(F.min("id").alias("id"), F.first("size").alias("size"), F.first("sketch").alias("sketch"))
    )
    heads = heads.checkpoint()
    keyed = heads.select("id", "sketch").mapInArrow(_keys, f"key bigint, id {kind}")
    shared = keyed.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high")).filter("low < high")
    met = keyed.join(shared.select("key", "low"), "key").checkpoint()

    def shingles_of(wanted: DataFrame) -> DataFrame:
        return rows.join(wanted.distinct(), "id", "left_semi").mapInArrow(_sets, f"id {kind}, shingles binary")

    a, b = (heads.select(F.col("id").alias(x), F.col("size").alias(f"{x}_size"), F.col("sketch").alias(f"{x}_sketch")) for x in "ab")
    distance = F.expr(
        f"size(filter(sequence(0, {PLACES - 1}), i -> substring(a_sketch, 2 * i + 1, 2) != substring(b_sketch, 2 * i + 1, 2)))"
    )
    close = (
        met.filter("id > low")
        .select(F.col("low").alias("a"), F.col("id").alias("b"))
        .distinct()
        .join(a, "a")
        .join(b, "b")
        .filter(100 * F.least("a_size", "b_size") >= percent * F.greatest("a_size", "b_size"))
        .filter(distance <= MOST_APART)
        .select("a", "b")
        .checkpoint()
    )
    sets = shingles_of(close.select(F.col("a").alias("id")).union(close.select("b")))
    links = (
        close.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("a_set")), "a")
        .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("b_set")), "b")
        .mapInArrow(_confirm(percent), f"a {kind}, b {kind}")
        .distinct()
        .checkpoint()
    )
    groups = connected_components(links, "a", "b")

    known = met.join(groups, met["id"] == groups["node"], "left").select("key", "id", F.coalesce("component", "id").alias("group"))
    mixed = known.groupBy("key").agg(F.min_by("group", "id").alias("main"), F.min("group").alias("g"), F.max("group").alias("h"))
    apart = known.join(mixed.filter("g < h").select("key", "main"), "key").join(heads.select("id", "size", "sketch"), "id")
    apart = apart.withColumn("in_main", F.col("group") == F.col("main")).checkpoint()

    def blocks(members: Column) -> Column:
        texts, shingles = F.count_if(members), F.sum(F.when(members, F.col("size")).otherwise(0))
        return F.ceil(F.greatest(texts / BLOCK_TEXTS, shingles / BLOCK_SHINGLES)).cast("int")

    counts = apart.groupBy("key").agg(blocks(F.col("in_main")).alias("mains"), blocks(~F.col("in_main")).alias("others"))
    # blocks are numbered from the others on; each of them meets every other block
    block = F.expr("int(if(in_main, others + pmod(xxhash64(id), mains), pmod(xxhash64(id), others)))")
    partners = F.expr("filter(sequence(0, others + mains - 1), i -> i != block and least(i, block) < others)")
    cells = (
        apart.join(counts, "key")
        .withColumn("block", block)
        .withColumn("partner", F.explode(partners))
        .withColumns({"low": F.least("block", "partner"), "high": F.greatest("block", "partner")})
        .select(*CELL, "id", "group", "size", "sketch")
    )
    likely = cells.groupBy(*CELL).applyInArrow(_with_partner(percent), f"key bigint, low int, high int, id {kind}").checkpoint()
    late = likely.join(shingles_of(likely.select("id")), "id").groupBy(*CELL).applyInArrow(_links(percent), f"a {kind}, b {kind}")
    late = late.distinct().checkpoint()
    if not late.isEmpty():
        groups = connected_components(links.union(late), "a", "b")

    classes = (
        heads.select("same", F.col("id").alias("head"))
        .join(groups, F.col("head") == F.col("node"), "left")
        .select("same", F.coalesce("component", "head").alias("component"))
    )
    return (
        described.select("id", "size", F.when(F.col("size") > 0, F.col("same")).alias("same"))
        .join(classes, "same", "left")
        .select(
            F.col("id").alias(id_col),
            F.col("size").alias("n_shingles"),
            F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True)))
    )


def keep_one_copy(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = LEAST_PERCENT) -> DataFrame:
    """The rows of ``docs`` that stand for their group of near copies, all columns as they are.

    Rows without id stay. Of rows equal in id and text one stays, and different
    texts under one id all stay or all go.
    """
    ids = near_duplicates(docs, id_col, text_col, percent).groupBy(id_col).agg(F.max("kept").alias("_kept"), F.count("*").alias("_rows"))
    # usually few ids, so that texts need not be shuffled
    marked = attach_small(docs, ids.filter("not _kept or _rows > 1"), [id_col]).filter("coalesce(_kept, true)")
    again = marked.filter("_rows > 1").select(docs.columns).dropDuplicates([id_col, text_col])
    return marked.filter("_rows is null").select(docs.columns).union(again)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near copies, and whether it is the one to keep."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
