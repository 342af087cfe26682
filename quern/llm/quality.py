"""Score how well-formed documents are.

Words get vectors by random indexing: each word has a fixed sparse random
index vector, and its meaning is the sum of those of its neighbours over the
whole corpus. Pooled per document, they feed a two-layer network whose
probabilities are calibrated on labels it wasn't trained on.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quern.llm.labels import Adam, fit_temperature, fold, labelled_sample, sigmoid
from quern.llm.tables import summed
from quern.llm.textbytes import AS_WRITTEN, MIXED_RUNS, TextSlice, short_batches, sums_by_text, text_slices, tokens
from quern.sources.tables import read_table

#: Words share this many vectors, by hash; fixes the size of the table at any corpus size.
BUCKETS = 1 << 14
WIDTH = 32
#: Neighbours on either side that count as context.
REACH = 2
#: Most labelled documents the network is trained on.
MOST_LABELLED = 12_000
#: Documents that score less are taken for low quality.
KEEP_FROM = 0.3


class QualityModel(NamedTuple):
    vectors: np.ndarray
    center: np.ndarray
    spread: np.ndarray
    weights: dict[str, np.ndarray]
    temperature: float


def _buckets(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    found = tokens(part, MIXED_RUNS, AS_WRITTEN)
    return (found.hashes & np.uint64(BUCKETS - 1)).astype(np.int64), found.bounds


def _index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Two coordinates, with signs, that each word adds to the vectors of its neighbours."""
    rng = np.random.default_rng(11)
    return rng.integers(0, WIDTH, (BUCKETS, 2)), rng.choice([-1.0, 1.0], (BUCKETS, 2))


def word_vectors(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Random-indexing vectors, one row per word bucket, from every text of ``docs``.

    The table has the same size for any corpus.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        places, signs = _index_vectors()
        total = np.zeros(BUCKETS * WIDTH)
        for batch in batches:
            for part in text_slices(batch.column(0)):
                words, bounds = _buckets(part)
                text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
                for step in range(1, REACH + 1):
                    same = text[step:] == text[:-step]
                    left, right = words[:-step][same], words[step:][same]
                    for word, near in ((left, right), (right, left)):
                        for k in range(2):
                            total += np.bincount(word * WIDTH + places[near, k], signs[near, k], len(total))
        return total

    vectors = summed(docs.select(text_col), count).reshape(BUCKETS, WIDTH)
    size = np.linalg.norm(vectors, axis=1, keepdims=True)
    return (vectors / np.maximum(size, 1e-9)).astype(np.float32)


def pooled(part: TextSlice, vectors: np.ndarray) -> np.ndarray:
    """Per text: the mean vector of its words, that vector's length, how often a word equals
    the one or two places before, and the log of the word count."""
    words, bounds = _buckets(part)
    count = np.diff(bounds)[:, None]
    again = np.zeros((len(words), 2), np.float32)
    for step in (1, 2):
        again[step:, step - 1] = words[step:] == words[:-step]
    mean = sums_by_text(vectors[words], bounds) / np.maximum(count, 1)
    again = sums_by_text(again, bounds) / np.maximum(count, 1)
    return np.hstack([mean, np.linalg.norm(mean, axis=1, keepdims=True), again, np.log1p(count)]).astype(np.float32)


def _forward(x: np.ndarray, w: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.tanh(x @ w["in"] + w["in_bias"])
    return hidden, (hidden @ w["out"] + w["out_bias"])[:, 0]


def train_network(x: np.ndarray, y: np.ndarray, hidden: int = 32, passes: int = 60) -> tuple[dict[str, np.ndarray], float]:
    """Weights of a two-layer network, and its temperature from every fifth row, which it isn't trained on."""
    rng = np.random.default_rng(3)
    w = {
        "in": rng.normal(0, 1 / np.sqrt(x.shape[1]), (x.shape[1], hidden)),
        "in_bias": np.zeros(hidden),
        "out": rng.normal(0, 1 / np.sqrt(hidden), (hidden, 1)),
        "out_bias": np.zeros(1),
    }
    held_back = np.arange(len(x)) % 5 == 4
    train, steps = np.flatnonzero(~held_back), Adam(w, 0.005)
    for _ in range(passes):
        rng.shuffle(train)
        for at in range(0, len(train), 256):
            rows = train[at : at + 256]
            h, logit = _forward(x[rows], w)
            d = (sigmoid(logit) - y[rows])[:, None] / len(rows)
            back = d @ w["out"].T * (1 - h * h)
            steps.update(
                {
                    "in": x[rows].T @ back + 1e-4 * w["in"],
                    "in_bias": back.sum(0),
                    "out": h.T @ d + 1e-4 * w["out"],
                    "out_bias": d.sum(0),
                }
            )
    return w, fit_temperature(_forward(x[held_back], w)[1], y[held_back])


def fit_quality(docs: DataFrame, labels: DataFrame, most_labelled: int = MOST_LABELLED) -> QualityModel:
    """Learn from the texts of ``docs`` and the ``quality`` (1 good, 0 bad) of some of them.

    The word vectors cover all texts; the network sees at most
    ``most_labelled`` labelled ones. Without any labels every text scores 0.5.
    """
    short_batches(docs.sparkSession)
    vectors = word_vectors(docs)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("text")):
                rows = pooled(part, vectors)
                chosen = batch.slice(part.first, len(rows))
                yield pa.RecordBatch.from_pydict({"id": chosen["id"], "x": list(map(bytes, rows)), "y": chosen["label"]})

    sample = labelled_sample(docs, labels, "quality", most_labelled)
    id_type = sample.schema["id"].dataType.simpleString()
    rows = sorted(sample.mapInArrow(features, f"id {id_type}, x binary, y double").collect())
    if not rows:
        rows = [(0, bytes(4 * (WIDTH + 4)), y) for y in (0.0, 1.0)]
    x, y = np.stack([np.frombuffer(r[1], np.float32) for r in rows]), np.array([r[2] for r in rows])
    center, spread = x.mean(0), x.std(0) + 1e-3
    weights, temperature = train_network((x - center) / spread, y)
    return QualityModel(vectors, center, spread, {k: v.astype(np.float32) for k, v in weights.items()}, temperature)


def _probabilities(part: TextSlice, model: QualityModel) -> np.ndarray:
    x = (pooled(part, model.vectors) - model.center) / model.spread
    return sigmoid(_forward(x, model.weights)[1].astype(float) / model.temperature)


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, score``: the probability that each whole text is good. Null counts as an empty text,
    which gets a score like any other; repeated rows get equal scores."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("text")):
                p = _probabilities(part, shared.value)
                yield pa.RecordBatch.from_pydict({"id": batch["id"].slice(part.first, len(p)), "score": p})

    schema = f"id {rows.schema['id'].dataType.simpleString()}, score double"
    return rows.mapInArrow(score, schema).withColumnRenamed("id", id_col)


def drop_low_quality(docs: DataFrame, model: QualityModel, least: float = KEEP_FROM, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns as they are, whose text scores at least ``least``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [_probabilities(part, shared.value) for part in text_slices(batch.column(text_col))]
            if scores:
                yield batch.filter(pa.array(np.concatenate(scores) >= least))

    return docs.mapInArrow(keep, docs.schema)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality, learned from labels outside the held-out fifth."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").filter(fold("doc_id", 5) != 0)
    return score_quality(docs, fit_quality(docs, labels)).select(
        "doc_id",
        (fold("doc_id", 5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"),
    )
