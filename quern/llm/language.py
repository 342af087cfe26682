"""Tell the language of documents by cross-parsing.

Each language is known by a suffix automaton of sample text: the automaton
follows any phrase that occurs in the sample. A document is cut greedily into
the longest such phrases, and the language that needs the fewest explains it
best.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quern.llm.labels import fold
from quern.llm.textbytes import LETTERS, LOWER, TextSlice, text_slices
from quern.sources.tables import read_table

#: Bytes of sample text per language, and documents they are taken from.
SAMPLE_BYTES = 24_000
SAMPLE_DOCUMENTS = 200
#: Documents are parsed in lanes of this many bytes, many at a time; a phrase ends where its lane does.
LANE = 512

_BREAK = 1 << 30
#: Bytes as the parser sees them: small letters as they are, all else a space.
_SEEN = np.where(np.isin(np.arange(256), list(LETTERS)), LOWER, 32).astype(np.uint8)


class LanguageModel(NamedTuple):
    """``steps[codes[byte], i, state]`` is the next state in language ``names[i]``; ``_BREAK`` marks a new phrase."""

    names: list[str]
    codes: np.ndarray
    steps: np.ndarray


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that reads exactly the substrings of ``text`` from state 0."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in text:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in moves[p]:
            moves[p][c] = new
            p = link[p]
        if p >= 0:
            q = moves[p][c]
            if length[p] + 1 == length[q]:
                link[new] = q
            else:
                copy = len(moves)
                moves.append(dict(moves[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p >= 0 and moves[p].get(c) == q:
                    moves[p][c] = copy
                    p = link[p]
                link[q] = link[new] = copy
        last = new
    return moves


def build_model(samples: dict[str, bytes]) -> LanguageModel:
    """One automaton per language over its sample, which is already in the parser's letters."""
    names = sorted(samples)
    known = sorted(set(b"".join(samples.values())) | {32})
    codes = np.full(257, len(known), np.int64)  # letters no sample has
    codes[known] = np.arange(len(known))
    codes[256] = len(known) + 1  # behind the end of a text
    automata = [suffix_automaton(samples[n]) for n in names]
    size = max(map(len, automata), default=1)
    steps = np.zeros((len(known) + 2, len(names), size), np.int32)
    steps[len(known)] = _BREAK
    for i, moves in enumerate(automata):
        for c in known:
            column = steps[codes[c], i]
            column[:] = moves[0].get(c, 0) | _BREAK
            for state, move in enumerate(moves):
                if c in move:
                    column[state] = move[c]
    return LanguageModel(names, codes, steps)


def count_phrases(part: TextSlice, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Phrases each text needs in each language (text, language), and the letters it has."""
    size = np.diff(part.offsets)
    seen = _SEEN[part.data]
    letters = np.append(0, np.cumsum(seen != 32))[part.offsets]
    lanes = -(-size // LANE)
    text = np.repeat(np.arange(len(size)), lanes)
    number = np.arange(len(text)) - np.repeat(np.cumsum(lanes) - lanes, lanes)
    start = part.offsets[text] + number * LANE
    left = np.minimum(part.offsets[text + 1] - start, LANE)
    coded = np.append(model.codes[seen], np.full(LANE, model.codes[256]))
    count = len(model.names)
    width = model.steps.shape[2]
    base = np.arange(count)[:, None] * width
    state = np.zeros((count, len(text)), np.int64)
    phrases = np.ones((count, len(text)), np.int64)
    flat = model.steps.reshape(len(model.steps), -1)
    for t in range(int(left.max(initial=0))):
        c = np.where(t < left, coded[start + t], model.codes[256])
        state = flat.ravel()[c * (count * width) + base + state]
        phrases += state >> 30
        state &= _BREAK - 1
    out = np.zeros((len(size), count), np.int64)
    np.add.at(out, text, phrases.T)
    return out, np.diff(letters)


def fit_languages(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", sample_bytes: int = SAMPLE_BYTES
) -> LanguageModel:
    """Learn every language that occurs in ``lang_col`` from a bounded sample of its documents.

    The sample is at most ``SAMPLE_DOCUMENTS`` texts by their hash, which together
    fill ``sample_bytes`` as far as they can: short texts are taken whole, longer
    ones share what is left, each with a piece from anywhere in it. Rows without
    text or language are ignored.
    """
    text, start = F.col(text_col), F.pmod(F.xxhash64(text_col, F.lit(1)), F.greatest(F.length(text_col) - sample_bytes + 1, F.lit(1)))
    shown = (
        docs.filter(F.col(lang_col).isNotNull() & (F.length(text) > 0))
        .select(F.col(lang_col).alias("lang"), F.xxhash64(text).alias("order"), F.substring(text, start + 1, F.lit(sample_bytes)).alias("text"))
        .groupBy("lang", (F.pmod("order", F.lit(SAMPLE_DOCUMENTS))).alias("slot"))
        .agg(F.min_by("text", F.struct("order", "text")).alias("text"), F.min("order").alias("order"))
    )
    # four times an equal share is enough to make up for shorter texts
    most = F.ceil(4 * sample_bytes / F.count("*").over(Window.partitionBy("lang"))).cast("int")
    start = F.pmod("order", F.greatest(F.length("text") - F.col("most") + 1, F.lit(1))).cast("int")
    shown = shown.withColumn("most", most).select("lang", F.substring("text", start + 1, F.col("most")).alias("text"))
    texts: dict[str, list[bytes]] = {}
    for row in shown.collect():
        data = np.frombuffer(row["text"].encode(), np.uint8)
        texts.setdefault(row["lang"], []).append(_squeeze(_SEEN[data]).tobytes())
    return build_model({name: fill(found, sample_bytes) for name, found in texts.items()})


def fill(texts: list[bytes], size: int) -> bytes:
    """Texts joined up to about ``size`` bytes in all; the shorter ones are whole, and the others equally long."""
    out = []
    for i, text in enumerate(sorted(texts, key=lambda t: (len(t), t))):
        out.append(text[: size // (len(texts) - i)])
        size -= len(out[-1])
    return b" ".join(out)


def _squeeze(seen: np.ndarray) -> np.ndarray:
    """Runs of spaces as one space."""
    return seen[np.append(True, (seen[1:] != 32) | (seen[:-1] != 32))] if len(seen) else seen


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, lang_pred, score`` per row, from its whole text.

    ``score`` is how much shorter the best parse is than the runner-up, between
    0 (a tie, which goes to the first name) and 1. Null texts and those without
    a letter of any script are ``und`` with score 0, as are all texts if no
    language was learned. Repeated rows give repeated results.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            for part in text_slices(batch.column("text")):
                phrases, letters = count_phrases(part, m)
                names = np.array([*m.names, "und"], object)
                best = phrases.argmin(1) if m.names else np.full(len(letters), -1)
                two = np.sort(np.hstack([phrases, np.full((len(letters), 2), 1 << 60)]), axis=1)[:, :2]
                score = 1 - two[:, 0] / np.maximum(two[:, 1], 1)
                for i in np.flatnonzero((letters < 1) | _no_ascii(part)).tolist():
                    text = part.data[part.offsets[i] : part.offsets[i + 1]].tobytes().decode()
                    if not any(map(str.isalpha, text)):
                        best[i] = -1
                score = np.where(best < 0, 0.0, score)
                yield pa.RecordBatch.from_pydict(
                    {
                        "id": batch["id"].slice(part.first, len(best)),
                        "lang_pred": pa.array(names[best], pa.string()),
                        "score": score,
                    }
                )

    schema = f"id {rows.schema['id'].dataType.simpleString()}, lang_pred string, score double"
    return rows.mapInArrow(identify, schema).withColumnRenamed("id", id_col)


def _no_ascii(part: TextSlice) -> np.ndarray:
    """Texts without an ASCII letter, whose other characters need a closer look."""
    letter = (_SEEN[part.data] > 32) & (part.data < 128)
    return np.diff(np.append(0, np.cumsum(letter))[part.offsets]) == 0


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, learned from those outside the held-out quarter."""
    docs = read_table(spark, data_dir, "documents")
    held_out = fold("doc_id", 4) == 2
    model = fit_languages(docs.filter(~held_out))
    return identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
