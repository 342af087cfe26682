"""Remove text that has already occurred elsewhere, byte by byte.

Every place in every text begins a string of the threshold's length. Places are
not sorted by their bytes but grouped by a fingerprint, the 32 bytes with the
least hash within their 100: equal strings have equal fingerprints, and places
next to each other mostly share one and travel as one row. Rows of a group are
then told apart by a hash of all the bytes their places span. Those that still
differ are compared by those bytes or, where they are many, as single places by a
hash of the 100 bytes: the first place of each is found by aggregation. The code
calls what places are grouped by their digit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quern.llm.textbytes import TextSlice, gram_hashes, mix, text_slices
from quern.sinks.fs import ensure_checkpoint_dir
from quern.sources.tables import read_table

#: Bytes of a string that counts as repeated, and of the first digit within it.
LENGTH, DIGIT = 100, 32
#: First digits with more different surroundings than this are split by single places at once.
WIDE = 20_000
#: A string's places are dealt to this many groups before they are marked, however many there are.
SALTS = 64

_COUNT_BITS = 8
_POSITION = np.uint64((1 << 28) - 1)


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - (width - span)], values[width - span :]) if span < width else values


def place_runs(part: TextSlice, length: int, digit: int) -> tuple[np.ndarray, ...]:
    """Runs of places with the same first digit: ``text, start, count, digit, span``.

    ``digit`` and ``span`` are hashes: of the first digit, and of all bytes that
    strings from the run's places cover, with where the digit lies in them.
    """
    n = len(part.data)
    if n < length:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    grams = gram_hashes(part.data, np.arange(n - digit + 1), np.full(n - digit + 1, digit))
    places = np.arange(len(grams), dtype=np.uint64) & _POSITION
    least = _sliding_least((grams & ~_POSITION) | places, length - digit + 1)
    size = np.diff(part.offsets)
    left = np.repeat(part.offsets[1:], size)[: len(least)] - np.arange(len(least))
    start = np.flatnonzero(left >= length)
    at = start + ((least[start] - start.astype(np.uint64)) & _POSITION).astype(np.int64)
    text = np.searchsorted(part.offsets, start, "right") - 1
    first = np.flatnonzero(np.append(True, (at[1:] != at[:-1]) | (text[1:] != text[:-1]))[: len(at)])
    count = np.diff(np.append(first, len(at)))
    start, at, text = start[first], at[first], text[first]
    span = gram_hashes(part.data, start, count + length - 1)
    span = mix(span + (at - start).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return text, start - part.offsets[text], count, grams[at], span


def _runs(length: int, digit: int):
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("text")):
                text, start, count, first, span = place_runs(part, length, digit)
                yield pa.RecordBatch.from_pydict(
                    {
                        "digit": first.view(np.int64),
                        "span": span.view(np.int64),
                        "id": batch["id"].take(pa.array(part.first + text)),
                        "run": (start << _COUNT_BITS) | count,
                    }
                )

    return runs


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Where a row differs from the one before, in any column; the first row does."""
    out = np.zeros(len(columns[0]), bool)
    out[:1] = True
    for c in columns:
        out[1:] |= c[1:] != c[:-1]
    return out


def _by_group(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rows sorted by ``key`` as tables that hold whole groups."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.asarray(batch[key])
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut or (held and held[-1][key][-1].as_py() != keys[0]):
            if held and held[-1][key][-1].as_py() != keys[0]:
                yield pa.Table.from_batches(held)
                held = []
            if cut:
                yield pa.Table.from_batches([*held, batch.slice(0, cut)])
                held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def _sort_runs(batches: Iterator[pa.RecordBatch], wide: int) -> Iterator[pa.RecordBatch]:
    """Mark rows (sorted by digit, span, id, run) as repeated (0), or still to be compared as runs (1) or places (2)."""
    for rows in _by_group(batches, "digit"):
        digit, span, run = (rows[c].to_numpy() for c in ("digit", "span", "run"))
        ids = rows["id"].to_numpy()
        new_digit = _changes(digit)
        new_span = _changes(digit, span)
        group = np.cumsum(new_digit) - 1
        spans = np.bincount(group, new_span)[group]
        doubled = ~_changes(digit, span, ids, run)  # the same row of the input, given twice
        first = np.maximum.accumulate(np.where(new_span, np.arange(len(run)), 0))
        of_first = (ids == ids[first]) & (run == run[first])
        state = np.where(of_first, np.where(spans > wide, 2, 1), 0)
        wanted = ~doubled & ~(of_first & (spans < 2))
        yield from pa.table({"digit": digit, "id": rows["id"], "run": run, "state": state.astype(np.int32)}).filter(pa.array(wanted)).to_batches()


def _spread(length: int):
    """The bytes of runs still to be compared, under the digit they are compared by."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            digits, ids, starts, chars = [], [], [], []
            for row, (packed, runs) in enumerate(zip(batch["text"], batch["runs"].to_pylist(), strict=True)):
                data = unpack(packed.as_py())
                for run, digit in ((r["run"], r["digit"]) for r in runs):
                    start, count = run >> _COUNT_BITS, run & ((1 << _COUNT_BITS) - 1)
                    digits.append(digit)
                    ids.append(row)
                    starts.append(start)
                    chars.append(data[start : start + count + length - 1])
            yield pa.RecordBatch.from_pydict(
                {
                    "digit": pa.array(digits, pa.int64()),
                    "id": batch["id"].take(pa.array(ids, pa.int64())),
                    "start": pa.array(starts, pa.int64()),
                    "chars": pa.array(chars, pa.binary()),
                }
            )

    return spread


def _places(length: int):
    """Each place of the runs with a hash of the string that begins there, and as a run of its own."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            ids, hashes, each = ([np.zeros(0, np.int64)] for _ in range(3))
            for row, (packed, runs) in enumerate(zip(batch["text"], batch["runs"].to_pylist(), strict=True)):
                data = np.frombuffer(unpack(packed.as_py()), np.uint8)
                for run in (r["run"] for r in runs):
                    start = run >> _COUNT_BITS
                    # another text under the same id may end before the run does
                    count = max(0, min(run & ((1 << _COUNT_BITS) - 1), len(data) - start - length + 1))
                    own = gram_hashes(data[start : start + count + length - 1], np.arange(count), np.full(count, length))
                    ids.append(np.full(count, row))
                    hashes.append(own.view(np.int64))
                    each.append((start + np.arange(count)) << _COUNT_BITS | 1)
            ids, hashes, each = map(np.concatenate, (ids, hashes, each))
            yield pa.RecordBatch.from_pydict({"digit": hashes, "id": batch["id"].take(pa.array(ids)), "run": each})

    return places


def repeated_places(places: DataFrame) -> DataFrame:
    """``id, run`` of all places but the first of each digit.

    Places are combined before they are sent and marked in ``SALTS`` groups a
    digit, so no task gets all copies of a common string.
    """
    places = places.withColumn("salt", F.pmod(F.xxhash64("id", "run"), F.lit(SALTS))).checkpoint()
    salted = places.groupBy("digit", "salt").agg(F.min(F.struct("id", "run")).alias("first"), F.count("*").alias("places"))
    first = salted.groupBy("digit").agg(F.min("first").alias("first"), F.sum("places").alias("places")).filter("places > 1")
    known = salted.select("digit", "salt").join(first.select("digit", "first"), "digit")
    return places.join(known, ["digit", "salt"]).filter(F.struct("id", "run") != F.col("first")).select("id", "run")


def _sort_places(length: int):
    """Rows (sorted by digit, id, start) whose places repeat earlier ones, as ``id, run``."""

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _by_group(batches, "digit"):
            # a row of the input that was given twice comes twice here
            rows = rows.filter(pa.array(_changes(*(rows[c].to_numpy() for c in ("digit", "id", "start")))))
            size = pc.binary_length(rows["chars"]).to_numpy().astype(np.int64)
            data = np.frombuffer(b"".join(rows["chars"].to_pylist()), np.uint8)
            count = size - length + 1
            row = np.repeat(np.arange(len(size)), count)
            within = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            hashes = gram_hashes(data, (np.cumsum(size) - size)[row] + within, np.full(len(row), length))
            group = np.cumsum(_changes(rows["digit"].to_numpy()))[row].astype(np.uint64)
            _, first = np.unique(mix(hashes + group * np.uint64(0x9E3779B97F4A7C15)), return_index=True)
            again = np.ones(len(row), bool)
            again[first] = False
            row, within = row[again], within[again]
            begins = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (within[1:] != within[:-1] + 1))[: len(row)])
            runs = np.diff(np.append(begins, len(row)))
            row, within = row[begins], within[begins]
            made = (rows["start"].to_numpy()[row] + within) << _COUNT_BITS | runs
            yield from pa.table({"id": rows["id"].take(pa.array(row)), "run": made}).to_batches()

    return sort


def remove_spans(data: bytes, runs: np.ndarray, length: int) -> tuple[bytes, int]:
    """The bytes no run covers, and how many maximal stretches were removed."""
    if not len(runs):
        return data, 0
    start = np.sort(runs)
    end = (start >> _COUNT_BITS) + (start & ((1 << _COUNT_BITS) - 1)) + length - 1
    start >>= _COUNT_BITS
    end = np.maximum.accumulate(end)
    new = np.append(True, start[1:] > end[:-1])
    begins = start[new].tolist()
    ends = end[np.append(np.flatnonzero(new)[1:] - 1, len(end) - 1)].tolist()
    kept = [data[a:b] for a, b in zip([0, *ends], [*begins, len(data)], strict=True)]
    return b"".join(kept), len(begins)


def _cut(length: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            whole = [unpack(t) for t in batch["text"].to_pylist()]
            runs = [np.array(r or [], np.int64) for r in batch["runs"].to_pylist()]
            left = [remove_spans(t, r, length) for t, r in zip(whole, runs, strict=True)]
            yield pa.RecordBatch.from_pydict(
                {
                    "id": batch["id"],
                    "n_bytes": [len(t) for t in whole],
                    "n_spans": pa.array([n for _, n in left], pa.int64()),
                    "kept": pa.array([k for k, _ in left], pa.binary()),
                }
            )

    return cut


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pack = zstandard.ZstdCompressor(level=1).compress
    for batch in batches:
        texts = [pack(t.as_buffer() or b"" if t.is_valid else b"") for t in batch["text"]]
        yield pa.RecordBatch.from_pydict({"id": batch["id"], "text": pa.array(texts, pa.binary())})


def remove_repeats(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    length: int = LENGTH,
    digit: int = DIGIT,
    wide: int = WIDE,
) -> DataFrame:
    """Per row: id, ``n_bytes, n_spans, kept``, where ``kept`` holds the UTF-8 bytes left.

    A byte goes if a string of ``length`` bytes around it, within its text, also
    starts earlier: under a smaller (integer) id, or before in the same text.
    Null texts count as empty. A row given twice counts once, and both get the
    same result. Rows without an id, and those whose id has several different
    texts, keep all their bytes. Other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    several = (
        rows.groupBy("id")
        .agg(F.min(F.xxhash64("text")).alias("a"), F.max(F.xxhash64("text")).alias("b"))
        .filter("id is null or a != b")
        .select("id")
    )
    packed = rows.mapInArrow(_pack, "id bigint, text binary")
    runs = rows.filter("id is not null").mapInArrow(_runs(length, digit), "digit bigint, span bigint, id bigint, run bigint")
    judged = (
        runs.repartition("digit")
        .sortWithinPartitions("digit", "span", "id", "run")
        .mapInArrow(lambda batches: _sort_runs(batches, wide), "digit bigint, id bigint, run bigint, state int")
        .checkpoint()
    )

    def texts_with(state: int) -> DataFrame:
        runs = judged.filter(F.col("state") == state).groupBy("id").agg(F.collect_list(F.struct("run", "digit")).alias("runs"))
        return packed.join(runs, "id")

    late = (
        texts_with(1)
        .mapInArrow(_spread(length), "digit bigint, id bigint, start bigint, chars binary")
        .repartition("digit")
        .sortWithinPartitions("digit", "id", "start")
        .mapInArrow(_sort_places(length), "id bigint, run bigint")
    )
    if not judged.filter("state = 2").isEmpty():
        late = late.union(repeated_places(texts_with(2).mapInArrow(_places(length), "digit bigint, id bigint, run bigint")))
    found = (
        judged.filter("state = 0")
        .select("id", "run")
        .union(late)
        .join(several, "id", "left_anti")
        .groupBy("id")
        .agg(F.collect_list("run").alias("runs"))
    )
    out = packed.join(found, "id", "left").mapInArrow(_cut(length), "id bigint, n_bytes bigint, n_spans bigint, kept binary")
    return out.withColumnRenamed("id", id_col)


def repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document has occurred before, and a digest of what remains."""
    left = remove_repeats(read_table(spark, data_dir, "documents"))
    return left.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).cast("long").alias("n_removed"),
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )
