"""Pack token sequences of many documents into training windows of fixed length.

Overlong documents are first cut into full windows. The rest of each document
goes, longest first, into the open window that it fills best. What gaps remain
are closed by taking apart the emptiest windows, so next to no padding is left.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quern.llm.textbytes import WORDS, TextSlice, short_batches, text_slices, tokens
from quern.sources.tables import read_table

WINDOW = 4096
END_OF_DOCUMENT = 2
#: Tokens packed together; bounds a task's memory.
BLOCK_TOKENS = 8_000_000
#: Pieces handed on together, at most a window of tokens each.
_PIECES = 500


class Piece(NamedTuple):
    """Tokens ``start`` to ``start + length`` of one document, placed at ``offset`` of a sequence."""

    doc: int
    start: int
    length: int
    sequence: int
    offset: int


class RoomTree:
    """A segment tree over remaining room, finding the tightest window that still fits."""

    def __init__(self, window: int):
        self.size = 1 << window.bit_length()
        self.count = [0] * (2 * self.size)
        self.windows: list[list[int]] = [[] for _ in range(self.size)]

    def _change(self, room: int, by: int) -> None:
        node = room + self.size
        while node:
            self.count[node] += by
            node >>= 1

    def put(self, room: int, window: int) -> None:
        self.windows[room].append(window)
        self._change(room, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return ``(room, window)`` with the least room of at least ``need``."""
        node = need + self.size
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.size:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.size
        self._change(room, -1)
        return room, self.windows[room].pop()


def pack_lengths(lengths: list[int], window: int = WINDOW) -> list[Piece]:
    """Place documents of the given lengths (``doc`` is the index) into sequences.

    Every token lands in exactly one piece; offsets in a sequence have no gaps.
    All sequences are full, except that the last incomplete one is split into
    sequences whose lengths are powers of two, which need no padding either.
    Equal lengths are placed in input order; empty documents get no piece.
    """
    full: list[list[tuple[int, int, int]]] = []
    rests = []
    for doc, n in enumerate(lengths):
        whole = n // window
        full += [[(doc, i * window, window)] for i in range(whole)]
        if n % window:
            rests.append((doc, whole * window, n % window))
    rests.sort(key=lambda p: -p[2])
    tree, opened = RoomTree(window), []
    for piece in rests:
        found = tree.take(piece[2])
        if found is None:
            found = (window, len(opened))
            opened.append([])
        room, at = found
        opened[at].append(piece)
        if room > piece[2]:
            tree.put(room - piece[2], at)

    filled = [sum(p[2] for p in w) for w in opened]
    order = sorted(range(len(opened)), key=lambda w: -filled[w])
    low, high = 0, len(order) - 1
    while low < high:  # fill the fullest from the emptiest
        gap = window - filled[order[low]]
        if not gap:
            low += 1
            continue
        source = opened[order[high]]
        doc, start, n = source.pop()
        moved = min(n, gap)
        opened[order[low]].append((doc, start, moved))
        if moved < n:
            source.append((doc, start + moved, n - moved))
        filled[order[low]] += moved
        filled[order[high]] -= moved
        high -= not filled[order[high]]
    sequences = full + [opened[w] for w in order[: high + 1] if filled[w] == window]
    for w in order[: high + 1]:
        if filled[w] < window:
            sequences += _powers_of_two(opened[w], filled[w])
    out = []
    for number, pieces in enumerate(sequences):
        offset = 0
        for doc, start, n in pieces:
            out.append(Piece(doc, start, n, number, offset))
            offset += n
    return out


def _powers_of_two(pieces: list[tuple[int, int, int]], total: int) -> Iterator[list[tuple[int, int, int]]]:
    left = list(reversed(pieces))
    while total:
        need = size = 1 << (total.bit_length() - 1)
        part = []
        while need:
            doc, start, n = left.pop()
            moved = min(n, need)
            part.append((doc, start, moved))
            if moved < n:
                left.append((doc, start + moved, n - moved))
            need -= moved
        yield part
        total -= size


class WordTokenizer:
    """Ids of a lower-casing BPE vocabulary with word ends, for many texts at once.

    Plain Latin text, nearly all of the input, is cut at white space, and words
    met before are looked up by hash. New words are encoded together, through a
    faster BPE engine given the same vocabulary. Any text with other characters,
    or with what may be a special token, goes through the tokenizer itself. Both
    ways give the same ids.
    """

    _PIECES = re.compile(
        r"'s|'t|'re|'ve|'m|'ll|'d|[a-zªµºß-öø-ÿ]+|[0-9²³¹¼½¾]|[^\sa-zªµºß-öø-ÿ0-9²³¹¼½¾]+|\n"
    )
    _END = "\x01"
    _SLOTS = 1 << 21
    _MOST_IDS = 3 << 20

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.whole = Tokenizer.from_file(path)
        vocabulary = self.whole.get_vocab(with_added_tokens=False)
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in shown]
        byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        ranks = {}
        for token, number in vocabulary.items():
            if not token.startswith("<|"):
                chars = token.removesuffix("</w>") or token
                ranks[bytes(byte_of[c] for c in chars) + self._END.encode() * (chars != token)] = number
        self.words = tiktoken.Encoding(
            "words", pat_str=f"[^{self._END}]+{self._END}", mergeable_ranks=ranks, special_tokens={}
        )
        self.between = ranks[b"\n\x01"]
        self._forget()

    def _forget(self) -> None:
        self.seen = np.zeros(self._SLOTS, np.uint64)
        self.at = np.zeros((self._SLOTS, 2), np.int32)
        self.pool, self.used = np.zeros(1 << 20, np.uint32), 0

    def _encode_new(self, part: TextSlice, starts: np.ndarray) -> np.ndarray:
        """Encode the words at ``starts`` into the pool; returns where each one's ids lie."""
        raw, space = part.data.tobytes(), re.compile(rb"[\t-\r ]|\Z")
        ends = [space.search(raw, s).start() for s in starts.tolist()]
        ends = np.minimum(ends, part.offsets[np.searchsorted(part.offsets, starts, "right")])
        words = [raw[s:e] for s, e in zip(starts.tolist(), ends.tolist(), strict=True)]
        pieces = self._PIECES.findall(b"\n".join([*words, b""]).decode().lower())
        ids = self.words.encode_to_numpy(self._END.join(pieces) + self._END)
        while self.used + len(ids) > len(self.pool):
            self.pool = np.concatenate([self.pool, np.zeros_like(self.pool)])
        self.pool[self.used : self.used + len(ids)] = ids
        stops = np.flatnonzero(ids == self.between)
        begins = np.concatenate([[0], stops[:-1] + 1])
        places = np.stack([begins + self.used, stops - begins], axis=1)
        self.used += len(ids)
        return places

    def _plain(self, part: TextSlice) -> np.ndarray:
        """Per text: whether it has only printable ASCII, usual white space and Latin-1 letters and signs."""
        data, follows = part.data, np.append(part.data[1:], 0)
        odd = _ODD[data]
        odd |= (data == 0xC2) & (follows < 0xA1)
        odd |= (data == ord("<")) & (follows == ord("|"))
        plain = np.ones(len(part.offsets) - 1, bool)
        plain[np.searchsorted(part.offsets, np.flatnonzero(odd), "right") - 1] = False
        return plain

    def encode(self, part: TextSlice) -> list[bytes]:
        """Little-endian 32-bit ids of each text, without special tokens added."""
        if self.used > self._MOST_IDS:
            self._forget()
        plain = self._plain(part)
        found = tokens(part, WORDS)
        word = np.repeat(plain, np.diff(found.bounds))
        hashes, starts = found.hashes[word], found.starts[word]
        bounds = np.concatenate([[0], np.cumsum(np.where(plain, np.diff(found.bounds), 0))])
        slot = (hashes & np.uint64(self._SLOTS - 1)).astype(np.int64)
        places = self.at[slot].astype(np.int64)
        new = np.flatnonzero(self.seen[slot] != hashes)
        if len(new):
            distinct, first, back = np.unique(hashes[new], return_index=True, return_inverse=True)
            made = self._encode_new(part, starts[new[first]])
            places[new] = made[back]
            slot = slot[new[first]]
            self.seen[slot] = distinct
            self.at[slot] = made
        sizes = places[:, 1]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.pool[np.repeat(places[:, 0] - ends[:-1], sizes) + np.arange(ends[-1])].astype("<u4").tobytes()
        cuts = (4 * ends[bounds]).tolist()
        out = [ids[a:b] for a, b in zip(cuts, cuts[1:])]
        for i in np.flatnonzero(~plain).tolist():
            text = part.data[part.offsets[i] : part.offsets[i + 1]].tobytes().decode()
            out[i] = np.array(self.whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return out


#: Bytes that plain text doesn't hold: control characters and leads of characters beyond Latin-1.
_ODD = np.array([b < 9 or 13 < b < 32 or b == 127 or b > 0xC3 for b in range(256)])

_tokenizers: dict[str, WordTokenizer] = {}


def _tokenizer(path: str) -> WordTokenizer:
    if path not in _tokenizers:
        _tokenizers[path] = WordTokenizer(path)
    return _tokenizers[path]


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = WINDOW,
    end_token: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Packed pieces: id, ``start, length, ids, doc_tokens, sequence_id, offset``.

    ``ids`` holds the piece's token ids as little-endian 32-bit numbers. Each
    document is its tokens and then ``end_token``, so null and empty texts are
    packed as that token alone. Rows are packed per input partition, in blocks
    of bounded size, so nothing is shuffled; a repeated row is packed again.
    ``tokenizer_path`` must be readable on every executor.
    """
    short_batches(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
    end = int(end_token).to_bytes(4, "little")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _tokenizer(tokenizer_path).encode
        first = TaskContext.get().partitionId() << 40
        ids: list[bytes] = []
        keys: list = []
        held = 0

        def block() -> Iterator[pa.RecordBatch]:
            nonlocal first, held
            packed = pack_lengths([len(x) // 4 for x in ids], window)
            for at in range(0, len(packed), _PIECES):
                pieces = packed[at : at + _PIECES]
                yield pa.RecordBatch.from_pydict(
                    {
                        "id": pa.array([keys[p.doc] for p in pieces], key_type),
                        "start": pa.array([p.start for p in pieces], pa.int64()),
                        "length": pa.array([p.length for p in pieces], pa.int64()),
                        "ids": pa.array([ids[p.doc][4 * p.start : 4 * (p.start + p.length)] for p in pieces], pa.binary()),
                        "doc_tokens": pa.array([len(ids[p.doc]) // 4 for p in pieces], pa.int64()),
                        "sequence_id": pa.array([first + p.sequence for p in pieces], pa.int64()),
                        "offset": pa.array([p.offset for p in pieces], pa.int64()),
                    }
                )
            first += packed[-1].sequence + 1
            ids.clear()
            keys.clear()
            held = 0
            pa.default_memory_pool().release_unused()

        for batch in batches:
            key_type = batch.schema.field("id").type
            names = batch.column("id").to_pylist()
            for part in text_slices(batch.column("text")):
                encoded = encode(part)
                ids += [x + end for x in encoded]
                keys += names[part.first : part.first + len(encoded)]
                held += sum(map(len, encoded)) // 4
                if held >= BLOCK_TOKENS:
                    yield from block()
        if ids:
            yield from block()

    return rows.mapInArrow(pack, schema).withColumnRenamed("id", id_col)


def tokenizer_file(folder: str | None = None) -> str:
    """The word vocabulary in ``folder``, or in the folder ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every token of every document lies among the packed sequences, with a checksum per piece."""
    packed = pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file())
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
