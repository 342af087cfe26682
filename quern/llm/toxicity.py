"""Score how toxic documents are, with a small recurrent network trained in numpy.

The network reads overlapping windows of words in both directions with gated
units and pools its states by attention. Each word enters as itself, if it is
in the vocabulary, and through its characters. A document is as toxic as its
worst window, in training as in scoring.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quern.llm.labels import Adam, fold, labelled_sample, sigmoid
from quern.llm.textbytes import LETTER_RUNS, LOWER, TextSlice, mix, text_slices, tokens
from quern.sources.tables import read_table

#: Words in a window, and how far apart windows start.
WINDOW, STRIDE = 48, 40
#: Units in each direction.
UNITS = 8
#: Most labelled documents the network is trained on.
MOST_LABELLED = 4_000
#: A word is in the vocabulary if it is in at least so many of those documents, and its share of the
#: toxic and of the other ones differ by so many standard errors. Others would be learned by heart.
LEAST_DOCUMENTS, LEAST_DIFFERENCE = 5, 5.0

_GATES = 6 * UNITS
_SIGNS = np.random.default_rng(5).normal(0, 1, (4, 256)).astype(np.float32)
_SLOT_BITS = 20
#: Windows scored and trained on at a time.
_BATCH, _TOGETHER = 2048, 128


class ToxicityModel(NamedTuple):
    """``words`` are sorted vocabulary hashes; word ``i`` has row ``i + 1`` of the word weights."""

    words: np.ndarray
    weights: dict[str, np.ndarray]
    prior: float


class Windows(NamedTuple):
    """Windows of token numbers (-1 where a text ended), and the text each is from."""

    places: np.ndarray
    text: np.ndarray


def char_features(part: TextSlice, starts: np.ndarray) -> np.ndarray:
    """Per word: mean codes of its bytes. The codes are fixed; what they mean is learned."""
    if not len(starts):
        return np.zeros((0, 4), np.float32)
    data = LOWER[part.data]
    letter = LETTER_RUNS[data] > 0
    size = np.add.reduceat(letter, starts, dtype=np.int32)
    sums = [np.add.reduceat(codes[data] * letter, starts) / size for codes in _SIGNS]
    return np.stack(sums, axis=1).astype(np.float32)


def windows(bounds: np.ndarray) -> Windows:
    """Overlapping windows that together hold every token of every text."""
    count = np.diff(bounds)
    per_text = np.where(count > 0, 1 + np.maximum(0, -(-(count - WINDOW) // STRIDE)), 0)
    text = np.repeat(np.arange(len(count)), per_text)
    number = np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    places = (bounds[text] + number * STRIDE)[:, None] + np.arange(WINDOW)
    return Windows(np.where(places < bounds[text + 1][:, None], places, -1), text)


def lookup(hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Vocabulary numbers from 1; 0 for words outside it."""
    slots = np.zeros(1 << _SLOT_BITS, np.int32)
    mask = np.uint64(len(slots) - 1)
    slots[(words & mask).astype(np.int64)] = np.arange(1, len(words) + 1)
    number = slots[(hashes & mask).astype(np.int64)]
    return np.where(np.append(np.uint64(0), words)[number] == hashes, number, 0)


class _Run(NamedTuple):
    logit: np.ndarray
    pooled: np.ndarray
    share: np.ndarray
    states: np.ndarray
    steps: list


def _read(inputs: np.ndarray, valid: np.ndarray, w: dict[str, np.ndarray], keep: bool = False) -> _Run:
    """Run both directions over ``inputs`` (gate, step, window, unit) and pool the states."""
    length, n = valid.shape
    states = np.empty((2, length, n, UNITS), np.float32)
    steps = []
    for way in range(2):
        h = np.zeros((n, UNITS), np.float32)
        u = w["loop"][way]
        for t in range(length) if way == 0 else reversed(range(length)):
            z = sigmoid(inputs[3 * way, t] + h @ u[0])
            r = sigmoid(inputs[3 * way + 1, t] + h @ u[1])
            inner = h @ u[2]
            new = np.tanh(inputs[3 * way + 2, t] + r * inner)
            if keep:
                steps.append((way, t, h, z, r, inner, new))
            h = new + z * (h - new)
            states[way, t] = h
    share = np.exp(states[0] @ w["look"][:UNITS] + states[1] @ w["look"][UNITS:]) * valid
    share /= share.sum(0) + 1e-9
    pooled = np.concatenate([np.einsum("tn,tnu->nu", share, s) for s in states], axis=1)
    return _Run(pooled @ w["out"] + w["bias"], pooled, share, states, steps)


def _inputs(numbers: np.ndarray, chars: np.ndarray, places: np.ndarray, w: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """What the words add to each gate, as (gate, step, window, unit). A missing word keeps the state as it is."""
    valid = np.ascontiguousarray(places.T) >= 0
    steps = np.where(valid, places.T, len(numbers))
    out = np.empty((6, *steps.shape, UNITS), np.float32)
    per_word = np.empty((len(numbers) + 1, UNITS), np.float32)
    for g in range(6):
        columns = slice(g * UNITS, (g + 1) * UNITS)
        np.matmul(chars, np.ascontiguousarray(w["char"][:, columns]), out=per_word[:-1])
        per_word[:-1] += np.take(np.ascontiguousarray(w["word"][:, columns]), numbers, axis=0, mode="clip")
        per_word[-1] = 30.0 if g % 3 == 0 else 0.0
        np.take(per_word, steps, axis=0, out=out[g], mode="clip")
    return out, valid.astype(np.float32)


def window_logits(numbers: np.ndarray, chars: np.ndarray, places: np.ndarray, w: dict[str, np.ndarray]) -> np.ndarray:
    out = []
    for at in range(0, len(places), _BATCH):
        some = places[at : at + _BATCH]
        low, high = some[0, 0], some.max() + 1
        near = np.where(some >= 0, some - low, -1)
        out.append(_read(*_inputs(numbers[low:high], chars[low:high], near, w), w).logit)
    return np.concatenate(out) if out else np.zeros(0, np.float32)


def _gradients(numbers, chars, places, y, w) -> dict[str, np.ndarray]:
    inputs, valid = _inputs(numbers, chars, places, w)
    run = _read(inputs, valid, w, keep=True)
    d_logit = (sigmoid(run.logit) - y) / len(y)
    d_pooled = d_logit[:, None] * w["out"]
    states = np.concatenate([run.states[0], run.states[1]], axis=2)
    pull = run.share * (np.einsum("tnu,nu->tn", states, d_pooled) - np.einsum("nu,nu->n", run.pooled, d_pooled))
    d_states = run.share[:, :, None] * d_pooled + pull[:, :, None] * w["look"]
    d_inputs = np.zeros_like(inputs)
    d_loop = np.zeros_like(w["loop"])
    carry, before = None, None
    for way, t, h, z, r, inner, new in reversed(run.steps):
        if way != before:
            carry, before = np.zeros_like(h), way
        u = w["loop"][way]
        d = d_states[t, :, way * UNITS : (way + 1) * UNITS] + carry
        d_new = d * (1 - z) * (1 - new * new)
        d_r = d_new * inner * r * (1 - r)
        d_z = d * (h - new) * z * (1 - z)
        d_inner = d_new * r
        d_inputs[3 * way, t], d_inputs[3 * way + 1, t], d_inputs[3 * way + 2, t] = d_z, d_r, d_new
        d_loop[way] += np.stack([h.T @ d_z, h.T @ d_r, h.T @ d_inner])
        carry = d * z + d_z @ u[0].T + d_r @ u[1].T + d_inner @ u[2].T
    there = places.T >= 0
    rows = d_inputs.transpose(1, 2, 0, 3).reshape(*there.shape, _GATES)[there]
    at = places.T[there]
    d_word = np.zeros_like(w["word"])
    np.add.at(d_word, numbers[at], rows)
    return {
        "word": d_word + 1e-5 * w["word"],
        "char": chars[at].T @ rows,
        "loop": d_loop,
        "look": np.einsum("tn,tnu->u", pull, states),
        "out": run.pooled.T @ d_logit,
        "bias": d_logit.sum(keepdims=True),
    }


def _first_copies(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Which texts to learn from: of those with the same lowest hash of five words, most likely copies, the first."""
    five = mix(sum(hashes[i : len(hashes) - 4 + i] * np.uint64(2 * i + 3) for i in range(5))) if len(hashes) > 4 else hashes[:0]
    low = np.arange(len(bounds) - 1, dtype=np.uint64)
    for i, (a, b) in enumerate(zip(bounds, bounds[1:] - 4, strict=False)):
        if b > a:
            low[i] = five[a:b].min()
    once = np.zeros(len(low), bool)
    once[np.unique(low, return_index=True)[1]] = True
    return once


def train_network(hashes: np.ndarray, chars: np.ndarray, bounds: np.ndarray, y: np.ndarray, updates: int = 400) -> ToxicityModel:
    """Train on texts given as word hashes and character features; ``y`` is 1 for toxic texts."""
    once = _first_copies(hashes, bounds)
    text = np.repeat(np.arange(len(y)), np.diff(bounds))
    keep = once[text]
    hashes, chars, bounds = hashes[keep], chars[keep], np.append(0, np.cumsum(np.diff(bounds)[once]))
    y = y[once]
    text = np.repeat(np.arange(len(y)), np.diff(bounds))
    pairs = np.unique(np.stack([hashes, text.astype(np.uint64)], axis=1), axis=0)
    words, which, documents = np.unique(pairs[:, 0], return_inverse=True, return_counts=True)
    toxic, total = np.bincount(which, y[pairs[:, 1].astype(np.int64)], len(words)), max(1.0, y.sum())
    others, share = max(1.0, len(y) - y.sum()), documents / max(1, len(y))
    difference = toxic / total - (documents - toxic) / others
    error = np.sqrt(share * (1 - share) * (1 / total + 1 / others))
    words = words[(documents >= LEAST_DOCUMENTS) & (np.abs(difference) > LEAST_DIFFERENCE * error)]
    numbers = lookup(hashes, words)
    rng = np.random.default_rng(2)

    def start(*shape: int) -> np.ndarray:
        return rng.normal(0, 0.3, shape).astype(np.float32)

    w = {
        "word": 0.3 * start(len(words) + 1, _GATES),
        "char": 0.1 * start(4, _GATES),
        "loop": start(2, 3, UNITS, UNITS),
        "look": start(2 * UNITS),
        "out": start(2 * UNITS),
        "bias": np.full(1, -1.0, np.float32),
    }
    found = windows(bounds)
    steps = Adam(w, 0.01)
    passes = max(8, -(-updates * _TOGETHER // max(1, len(y))))
    for turn in range(passes):
        if turn < 2:  # before it can tell which window is worst: any
            rank = rng.random(len(found.text))
        elif turn % 3 == 2:
            rank = window_logits(numbers, chars, found.places, w)
        order = np.lexsort((rank, found.text))
        worst = order[np.append(np.diff(found.text[order]) > 0, True)] if len(order) else order
        rng.shuffle(worst)
        for at in range(0, len(worst), _TOGETHER):
            places = found.places[worst[at : at + _TOGETHER]]
            used = places[places >= 0]
            own = np.full(places.shape, -1)
            own[places >= 0] = np.arange(len(used))
            seen = np.where(rng.random(len(used)) < 0.05, 0, numbers[used])  # teaches the characters
            steps.update(_gradients(seen, chars[used], own, y[found.text[worst[at : at + _TOGETHER]]], w))
        steps.rate = 0.01 * (1 - (turn + 1) / (passes + 1))
    return ToxicityModel(words, w, float(y.mean()) if len(y) else 0.0)


def fit_toxicity(docs: DataFrame, labels: DataFrame, most_labelled: int = MOST_LABELLED) -> ToxicityModel:
    """Learn from at most ``most_labelled`` texts of ``docs`` whose ``toxic`` label (1 or 0) is known."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("text")):
                found = tokens(part, LETTER_RUNS)
                chars = char_features(part, found.starts)
                cuts = list(zip(found.bounds, found.bounds[1:], strict=False))
                chosen = batch.slice(part.first, len(cuts))
                yield pa.RecordBatch.from_pydict(
                    {
                        "id": chosen["id"],
                        "hashes": pa.array([found.hashes[a:b].tobytes() for a, b in cuts], pa.binary()),
                        "chars": pa.array([chars[a:b].tobytes() for a, b in cuts], pa.binary()),
                        "y": chosen["label"],
                    }
                )

    sample = labelled_sample(docs, labels, "toxic", most_labelled)
    id_type = sample.schema["id"].dataType.simpleString()
    rows = sorted(sample.mapInArrow(read, f"id {id_type}, hashes binary, chars binary, y double").collect())
    hashes = np.frombuffer(b"".join(bytes(r[1]) for r in rows), np.uint64)
    chars = np.frombuffer(b"".join(bytes(r[2]) for r in rows), np.float32).reshape(-1, 4)
    bounds = np.cumsum([0, *(len(r[1]) // 8 for r in rows)])
    return train_network(hashes, chars, bounds, np.array([r[3] for r in rows], np.float32))


def score_texts(part: TextSlice, model: ToxicityModel) -> np.ndarray:
    """The highest probability among each text's windows."""
    found = tokens(part, LETTER_RUNS)
    cut = windows(found.bounds)
    logits = window_logits(lookup(found.hashes, model.words), char_features(part, found.starts), cut.places, model.weights)
    out = np.full(len(part.offsets) - 1, model.prior)
    if len(logits):
        firsts = np.flatnonzero(np.append(True, np.diff(cut.text) > 0))
        out[cut.text[firsts]] = sigmoid(np.maximum.reduceat(logits, firsts).astype(float))
    return out


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, score`` per row: how likely its whole text is toxic.

    Null texts and those without a letter score the share of toxic documents
    among the labelled ones. Repeated rows get equal scores.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("text"), 1_000_000):
                p = score_texts(part, shared.value)
                yield pa.RecordBatch.from_pydict({"id": batch["id"].slice(part.first, len(p)), "score": p})

    schema = f"id {rows.schema['id'].dataType.simpleString()}, score double"
    return rows.mapInArrow(score, schema).withColumnRenamed("id", id_col)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity, learned from labels outside the held-out fifth."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").filter(fold("doc_id", 5) != 0)
    return score_toxicity(docs, fit_toxicity(docs, labels)).select(
        "doc_id",
        (fold("doc_id", 5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
