"""Whole columns of text as flat byte arrays, cut into hashed tokens with numpy.

Arrow hands a string column over as one UTF-8 buffer plus offsets. The helpers
here walk that buffer in slices of bounded size (a single longer text is one
slice of its own) and hash every run of equal character class in a few array
passes, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

SLICE_BYTES = 2_000_000

#: The setting that limits the rows handed to Python at once by their size.
_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"

_STEP = 0x9E3779B97F4A7C15 | 1
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def byte_classes(**members: bytes | range) -> np.ndarray:
    """A 256-entry class table; class 0 (bytes not named) separates tokens."""
    table = np.zeros(256, np.uint8)
    for number, chars in enumerate(members.values(), start=1):
        table[list(chars)] = number
    return table


WHITE = b" \t\n\x0b\x0c\r"
LETTERS = bytes([*range(65, 91), *range(97, 123), *range(128, 256)])
DIGITS = bytes(range(48, 58))
#: Every run of bytes other than ASCII white space is one word.
WORDS = byte_classes(word=bytes(b for b in range(256) if b not in WHITE))
#: Runs of letters only.
LETTER_RUNS = byte_classes(letter=LETTERS)
#: Letters, digits and punctuation each form their own runs.
MIXED_RUNS = byte_classes(
    letter=LETTERS, digit=DIGITS, mark=bytes(b for b in range(256) if b not in WHITE + LETTERS + DIGITS)
)

AS_WRITTEN = np.arange(256, dtype=np.uint8)
LOWER = AS_WRITTEN.copy()
LOWER[65:91] += 32

_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)


class TextSlice(NamedTuple):
    """Some consecutive rows of a batch: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    first: int
    offsets: np.ndarray
    data: np.ndarray


class Tokens(NamedTuple):
    """Token hashes of a slice; text ``i`` holds tokens ``bounds[i]:bounds[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray


def short_batches(spark: SparkSession) -> None:
    """Let texts reach Python in batches of about four megabytes, unless the session has its own limit.

    A batch is held by Spark and by Python, in every task at once, and Spark's
    usual limit is 64 MB.
    """
    if spark.conf.get(_BATCH_LIMIT, None) is None:
        spark.conf.set(_BATCH_LIMIT, "4MB")


def text_slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Slices of at most ``most`` bytes, or one text if that is longer. Null counts as empty."""
    if not len(column):
        return
    column = column.cast(pa.large_string()).fill_null("")
    _, places, chars = column.buffers()
    places = np.frombuffer(places, np.int64)[column.offset : column.offset + len(column) + 1]
    chars = np.frombuffer(chars, np.uint8) if chars is not None and chars.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(places, places[first] + most, "right")) - 1)
        yield TextSlice(first, places[first : last + 1] - places[first], chars[places[first] : places[last]])
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the usual xor-shift-multiply finish)."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd step and of its inverse modulo 2**64, kept between slices."""
    global _powers, _inverses
    if n > SLICE_BYTES:
        return _progression(_STEP, n), _progression(pow(_STEP, -1, 2**64), n)
    if len(_powers) < n:
        size = min(SLICE_BYTES, max(n, 2 * len(_powers)))
        _powers, _inverses = _progression(_STEP, size), _progression(pow(_STEP, -1, 2**64), size)
    return _powers, _inverses


def _progression(step: int, n: int) -> np.ndarray:
    out = np.full(n, step, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def tokens(part: TextSlice, classes: np.ndarray, fold: np.ndarray = LOWER) -> Tokens:
    """Hash each run of one class; equal tokens get equal hashes wherever they stand."""
    data, offsets = part.data, part.offsets
    n = len(data)
    if not n:
        return Tokens(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64))
    kind = classes[data]
    edge = np.empty(n, bool)
    edge[0] = True
    np.not_equal(kind[1:], kind[:-1], out=edge[1:])
    edge[offsets[offsets < n]] = True
    starts = np.flatnonzero(edge)
    powers, inverses = _powers_to(n)
    values = _CODES[fold][data]
    values *= powers[:n]
    sums = np.add.reduceat(values, starts)
    inside = kind[starts] != 0
    starts = starts[inside]
    return Tokens(mix(sums[inside] * inverses[starts]), starts, np.searchsorted(starts, offsets))


def gram_hashes(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hashes of the strings of ``sizes`` bytes at ``starts``; equal strings get equal hashes."""
    powers, inverses = _powers_to(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * powers[: len(data)], out=sums[1:])
    return mix((sums[starts + sizes] - sums[starts]) * inverses[starts])


def sums_by_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Column sums of the rows of each text; texts without rows sum to zero."""
    out = np.zeros((len(bounds) - 1, *values.shape[1:]), values.dtype)
    full = np.flatnonzero(bounds[1:] > bounds[:-1])
    if len(full):
        out[full] = np.add.reduceat(values, bounds[full], axis=0)
    return out
