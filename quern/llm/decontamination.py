"""Find documents that contain benchmark passages, also reworded ones.

Passages and documents are compared by meaning first: windows of words, weighted
by how rare these are in the corpus, are projected onto the leading singular
vectors of the benchmark. Windows that point the same way as a part of a passage
are then read closely: enough of the passage's words must follow in the same
order, and its answer must be there. Texts that hold all of a passage's rarest
words are read closely as well, so that no exact copy depends on how much of a
large benchmark its singular vectors keep.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quern.llm.tables import summed
from quern.llm.textbytes import LETTER_RUNS, TextSlice, Tokens, short_batches, text_slices, tokens
from quern.sources.tables import read_table

#: Words are counted in this many buckets, by hash.
BUCKETS = 1 << 16
#: Singular vectors of the benchmark, and passes over it that sharpen them.
RANK, PASSES = 192, 3
#: Words in a part of a passage, about. A window could never point the same way as all of a long one.
PART = 48
#: A text with this many of a passage's rarest words, or all if there are fewer, is read closely.
RAREST = 4
#: Words in a window of a document, and how far apart windows start.
WINDOW, STRIDE = 24, 12
#: Least cosine of a window and a passage that are read closely.
LEAST_COSINE = 0.2
#: Least share of a passage's words found in order, and of its answer's words found at all.
LEAST_IN_ORDER, LEAST_ANSWER = 0.6, 0.5
#: Passages searched for at once; more are searched for in turns, so each turn's index has a bounded size.
PASSAGES_AT_ONCE = 10_000


class PassageIndex(NamedTuple):
    """Parts of passages in the space of the singular vectors, and the words of each passage and its answer.

    ``row[bucket]`` is a word's row of ``basis``; zeros stand for all words that no
    passage has. ``rare`` are the rarest words of passages, sorted; ``rare_of`` has
    the passage and the rank of each.
    """

    weight: np.ndarray
    row: np.ndarray
    basis: np.ndarray
    vectors: np.ndarray
    passage: np.ndarray
    ids: list
    words: list[list[int]]
    answers: list[list[int]]
    rare: np.ndarray
    rare_of: np.ndarray


def _buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(BUCKETS - 1)).astype(np.int64)


def _count_words(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    total = np.zeros(BUCKETS)
    for batch in batches:
        for part in text_slices(batch.column(0)):
            total += np.bincount(_buckets(tokens(part, LETTER_RUNS).hashes), minlength=BUCKETS)
    return total


def word_weights(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """A weight per word bucket from its count in all of ``docs``.

    Every word weighs something: a passage that many documents contain makes its own words common.
    """
    counts = summed(docs.select(text_col), _count_words) + 1
    return np.log(counts.sum() / counts)


def part_starts(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first word of each part, for texts of words ``bounds[i]:bounds[i + 1]``, and the text it is in."""
    size = np.diff(bounds)
    parts = np.where(size > 0, np.maximum(1, (size + PART // 2) // PART), 0)
    text = np.repeat(np.arange(len(parts)), parts)
    number = np.arange(len(text)) - np.repeat(np.cumsum(parts) - parts, parts)
    return bounds[text] + number * size[text] // parts[text], text


def singular_vectors(passages: DataFrame, weight: np.ndarray, row: np.ndarray, size: int, rank: int) -> np.ndarray:
    """The leading right singular vectors of all passages' weighted word counts, by randomised subspace iteration.

    Each pass multiplies the current vectors with the counts and their transpose on the executors.
    """
    found = np.random.default_rng(1).normal(size=(size, rank))
    for _ in range(PASSES):
        shared = passages.sparkSession.sparkContext.broadcast(np.linalg.qr(found)[0])

        def multiply(batches: Iterator[pa.RecordBatch], shared: Broadcast = shared) -> np.ndarray:
            vectors, total = shared.value, np.zeros((size, rank))
            for batch in batches:
                for part in text_slices(batch.column(0), 100_000):
                    words = tokens(part, LETTER_RUNS)
                    if not len(words.hashes):
                        continue
                    bucket = _buckets(words.hashes)
                    at, by = row[bucket], weight[bucket][:, None]
                    starts, _ = part_starts(words.bounds)
                    sums = np.add.reduceat(by * vectors[at], starts)
                    np.add.at(total, at, by * np.repeat(sums, np.diff(np.append(starts, len(at))), axis=0))
            return total

        found = summed(passages.select("text"), multiply).reshape(size, rank)
    return shared.value @ np.linalg.eigh(shared.value.T @ found)[1]


def build_index(passages: DataFrame, weight: np.ndarray) -> PassageIndex:
    """Index ``id, text, answer`` rows. Without an answer, the rarest quarter of the words takes its place."""
    ids, words, answers, rare = [], [], [], []
    for p in passages.orderBy("id").collect():
        own, asked = (tokens(next(text_slices(pa.array([p[c] or ""]))), LETTER_RUNS).hashes for c in ("text", "answer"))
        if not len(own):
            continue
        by_rarity = own[np.argsort(-weight[_buckets(own)], kind="stable")]
        rare += [(h, len(ids), rank) for rank, h in enumerate(list(dict.fromkeys(by_rarity.tolist()))[:RAREST])]
        ids.append(p["id"])
        words.append(own.tolist())
        answers.append((asked if len(asked) else by_rarity[: max(1, len(own) // 4)]).tolist())
    every = np.array([h for w in words for h in w], np.uint64)
    bucket = _buckets(every)
    used = np.unique(bucket)
    row = np.full(BUCKETS + 1, len(used), np.int32)
    row[used] = np.arange(len(used))
    starts, passage = part_starts(np.append(0, np.cumsum([len(w) for w in words], dtype=np.int64)))
    rank = min(RANK, len(starts), len(used))
    right = singular_vectors(passages, weight, row, len(used), rank) if rank else np.zeros((0, 0))
    basis = np.vstack([weight[used][:, None] * right, np.zeros(rank)])
    vectors = np.add.reduceat(basis[row[bucket]], starts) if rank else np.zeros((0, 0))
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    rare.sort()
    return PassageIndex(
        weight, row, basis.astype(np.float32), vectors.astype(np.float32), passage, ids, words, answers,
        np.array([r[0] for r in rare], np.uint64), np.array([r[1:] for r in rare], np.int64).reshape(-1, 2),
    )


def common_in_order(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence, a row of the table at a time as bits of one number."""
    where: dict[int, int] = {}
    for i, x in enumerate(a):
        where[x] = where.get(x, 0) | 1 << i
    every = (1 << len(a)) - 1
    row = every
    for x in b:
        hit = row & where.get(x, 0)
        row = ((row + hit) | (row - hit)) & every
    return len(a) - row.bit_count()


def texts_with_rare_words(found: Tokens, index: PassageIndex) -> Iterator[tuple[int, int, int]]:
    """Text, passage and place of the passage's rarest word, for texts that hold all of its rare ones."""
    maybe = np.zeros(BUCKETS, bool)
    maybe[_buckets(index.rare)] = True
    at = np.flatnonzero(maybe[_buckets(found.hashes)])
    first, last = (np.searchsorted(index.rare, found.hashes[at], side) for side in ("left", "right"))
    times = last - first
    place = np.repeat(at, times)
    entry = np.repeat(first - np.cumsum(times) + times, times) + np.arange(times.sum())
    passage, rank = index.rare_of[entry].T
    key = (np.searchsorted(found.bounds, place, "right") - 1) * len(index.ids) + passage
    needed = np.bincount(index.rare_of[:, 0], minlength=len(index.ids))
    keys, there = np.unique(np.unique(key * RAREST + rank) // RAREST, return_counts=True)
    whole = keys[there == needed[keys % max(1, len(index.ids))]]
    for i in np.flatnonzero((rank == 0) & np.isin(key, whole)).tolist():
        yield int(key[i]) // len(index.ids), int(passage[i]), int(place[i])


def find_in_slice(part: TextSlice, index: PassageIndex) -> dict[tuple[int, int], tuple[float, float]]:
    """For each text and passage that match: the best cosine, and the share of the passage's words in order."""
    found = tokens(part, LETTER_RUNS)
    out: dict[tuple[int, int], tuple[float, float]] = {}
    if not index.ids or not len(found.hashes):
        return out

    def read_closely(text: int, number: int, start: int, end: int, cosine: float) -> None:
        key, words = (text, number), index.words[number]
        if key in out and out[key][1] == 1:
            out[key] = max(out[key], (cosine, 1.0))
            return
        low, high = max(found.bounds[text], start - len(words)), min(found.bounds[text + 1], end + len(words))
        near = found.hashes[low:high].tolist()
        there = set(near)
        if sum(map(there.__contains__, words)) < LEAST_IN_ORDER * len(words):
            return
        share, answer = common_in_order(words, near) / len(words), index.answers[number]
        if share >= LEAST_IN_ORDER and sum(map(there.__contains__, answer)) >= LEAST_ANSWER * len(answer):
            out[key] = max(out.get(key, (0.0, 0.0)), (cosine, share), key=lambda x: x[::-1])

    bucket = np.append(_buckets(found.hashes), BUCKETS)  # the last stands for no word
    mass = np.append(0, np.cumsum(index.weight[bucket[:-1]] ** 2))
    # a window is two steps long, so each step is projected once for both windows it is in
    steps = -(-np.diff(found.bounds) // STRIDE)
    first_step = np.cumsum(steps) - steps
    step_text = np.repeat(np.arange(len(steps)), steps)
    step_start = found.bounds[step_text] + (np.arange(len(step_text)) - first_step[step_text]) * STRIDE
    step_end = np.minimum(step_start + STRIDE, found.bounds[step_text + 1])
    last = np.append(step_text[1:] != step_text[:-1], True)[: len(step_text)]
    windows = np.flatnonzero(~last | (steps[step_text] == 1))
    text, start = step_text[windows], step_start[windows]
    end = np.minimum(start + WINDOW, found.bounds[text + 1])
    size = np.sqrt(mass[end] - mass[start])
    for at in range(0, len(windows), 4096):
        some = np.arange(at, min(at + 4096, len(windows)))
        begin, stop = windows[some[0]], min(windows[some[-1]] + 2, len(step_text))
        inside = step_start[begin:stop] + np.arange(STRIDE)[:, None]
        rows = index.row[bucket[np.where(inside < step_end[begin:stop], inside, -1)]]
        sums = np.zeros((stop - begin + 1, index.basis.shape[1]), np.float32)
        for r in rows:
            sums[:-1] += index.basis[r]
        one = windows[some] - begin
        vectors = sums[one] + sums[np.where(last[windows[some]], -1, one + 1)]
        cosine = vectors @ index.vectors.T / size[some][:, None]
        for w, p in zip(*np.nonzero(cosine >= LEAST_COSINE), strict=True):
            read_closely(int(text[some[w]]), int(index.passage[p]), int(start[some[w]]), int(end[some[w]]), float(cosine[w, p]))
    for text_number, passage, place in texts_with_rare_words(found, index):
        read_closely(text_number, passage, place, place + 1, 0.0)
    return out


def passage_indexes(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id", answer_col: str | None = None
) -> Iterator[PassageIndex]:
    """Indexes that together hold the whole benchmark, each of bounded size, with word weights from all of ``docs``."""
    short_batches(docs.sparkSession)
    answer = F.col(answer_col) if answer_col else F.lit(None)
    passages = benchmark.select(F.col(item_col).alias("id"), "text", answer.cast("string").alias("answer"))
    weight = word_weights(docs, text_col)
    turns = max(1, -(-passages.count() // PASSAGES_AT_ONCE))
    for turn in range(turns):
        yield build_index(passages.filter(F.pmod(F.xxhash64("id", "text"), F.lit(turns)) == turn), weight)


def _search(docs: DataFrame, index: PassageIndex, names: list[str], schema: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("text")):
                if hits := find_in_slice(part, shared.value):
                    ids = batch["id"].take(pa.array([part.first + t for t, _ in hits], pa.int64()))
                    items = pa.array([shared.value.ids[p] for _, p in hits])
                    both = [pa.array([v[i] for v in hits.values()], pa.float64()) for i in range(2)]
                    yield pa.RecordBatch.from_arrays([ids, items, *both], names)

    return docs.mapInArrow(search, schema)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    answer_col: str | None = None,
) -> DataFrame:
    """One row per document and benchmark item it contains: ids, ``cosine`` and ``in_order``.

    ``benchmark`` has ``text`` and, where known, an answer. Null and empty texts
    on either side match nothing, and neither do items without a letter.
    Repeated rows give repeated results. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kinds = [rows.schema["id"].dataType.simpleString(), benchmark.schema[item_col].dataType.simpleString()]
    names = [id_col, item_col, "cosine", "in_order"]
    schema = ", ".join(f"{n} {k}" for n, k in zip(names, [*kinds, "double", "double"], strict=True))
    found = [_search(rows, index, names, schema) for index in passage_indexes(docs, benchmark, text_col, item_col, answer_col)]
    return reduce(DataFrame.union, found)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id") -> DataFrame:
    """The rows of ``docs``, all columns as they are, that contain no benchmark item."""
    out = docs
    for index in passage_indexes(docs, benchmark, text_col, item_col):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def clean(batches: Iterator[pa.RecordBatch], shared: Broadcast = shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(batch.num_rows, bool)
                for part in text_slices(batch.column(text_col)):
                    keep[[part.first + t for t, _ in find_in_slice(part, shared.value)]] = False
                yield batch.filter(pa.array(keep))

        out = out.mapInArrow(clean, docs.schema)
    return out


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that a document gives away."""
    return find_contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
