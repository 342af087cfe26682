"""Sums of arrays of fixed size over all partitions of a table."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_PARTS = 16
_SCHEMA = "part int, sums binary"


def summed(rows: DataFrame, count: Callable[[Iterator[pa.RecordBatch]], np.ndarray]) -> np.ndarray:
    """The sum of what ``count`` makes of each partition, flat.

    ``count`` must return equally long arrays for all partitions, an empty one
    included. They are cut into sixteen parts that are added up on the
    executors, so the driver receives a single array, however many partitions
    there are.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = np.array_split(np.asarray(count(batches), float).ravel(), _PARTS)
        yield pa.RecordBatch.from_pydict(
            {"part": pa.array(range(_PARTS), pa.int32()), "sums": pa.array(map(bytes, parts), pa.binary())}
        )

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, sums in zip(batch["part"].to_pylist(), batch["sums"].to_pylist(), strict=True):
                held[part] = held.get(part, 0) + np.frombuffer(sums)
        yield pa.RecordBatch.from_pydict(
            {"part": pa.array(held, pa.int32()), "sums": pa.array(map(bytes, held.values()), pa.binary())}
        )

    totals = rows.mapInArrow(counted, _SCHEMA).repartition(_PARTS, "part").mapInArrow(added, _SCHEMA).collect()
    parts = [np.frombuffer(r["sums"]) for r in sorted(totals, key=lambda r: r["part"])]
    return np.concatenate(parts) if parts else np.asarray(count(iter(())), float).ravel()
