"""Cluster vectors of 64 whole-number components around centroids, on their bits.

Bit ``i`` of all 64 components of a vector is one 64-bit word, its plane ``i``.
The dot product of two vectors is the sum of ``2^(i+j)`` times the set bits that
plane ``i`` of one shares with plane ``j`` of the other, so distances are exact
and need no multiplication per component. The highest plane holds the signs and
counts negatively, as in two's complement.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quern.sinks.fs import fresh_dir
from quern.sources.tables import read_table

WIDTH = 64
#: Largest size of a component for which every squared distance fits into 64 bits.
_LARGEST = 1 << 27


def whole_vectors(column: pa.Array, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows with 64 components, none null or non-finite, and these as ``floor(scale * x)``."""
    column = column.cast(pa.large_list(pa.float64()))
    sizes = column.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False)
    rows = np.flatnonzero(sizes == WIDTH)
    flat = column.take(pa.array(rows)).flatten()
    values = flat.fill_null(np.nan).to_numpy(zero_copy_only=False).reshape(-1, WIDTH)
    good = np.isfinite(values).all(axis=1)
    values = np.floor(values[good] * scale)
    if np.abs(values).max(initial=0) > _LARGEST:
        raise ValueError(f"a vector component is beyond {_LARGEST} after scaling by {scale}")
    return rows[good], values.astype(np.int64)


def pack_planes(vectors: np.ndarray) -> np.ndarray:
    """Bit planes (vector, plane) of whole-number vectors, as few as hold them all."""
    largest = int(np.maximum(vectors, ~vectors).max(initial=0))
    count = largest.bit_length() + 1
    bits = (vectors[:, None, :] >> np.arange(count)[:, None] & 1).astype(np.uint8)
    return np.packbits(bits, axis=2, bitorder="little").view(np.uint64)[:, :, 0]


def read_planes(column: pa.Array) -> np.ndarray:
    """Planes (plane, vector) of a binary column whose rows may hold different numbers of them."""
    column = column.cast(pa.large_binary())
    _, places, data = column.buffers()
    places = np.frombuffer(places, np.int64)[column.offset : column.offset + len(column) + 1] // 8
    counts = np.diff(places)
    # a missing high plane repeats the signs
    at = places[:-1] + np.minimum(np.arange(counts.max(initial=1))[:, None], counts - 1)
    return np.frombuffer(data, np.uint64)[at]


def plane_weights(count: int) -> np.ndarray:
    weights = np.int64(1) << np.arange(count, dtype=np.int64)
    weights[-1] *= -1
    return weights


def dot_products(planes: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Dot products of vectors with one other, both given as planes."""
    out = np.zeros(planes.shape[1:], np.int64)
    for plane, weight in zip(planes, plane_weights(len(planes)), strict=True):
        for second, by in zip(other, plane_weights(len(other)), strict=True):
            out += np.bitwise_count(plane & second) * (weight * by)
    return out


def squares(planes: np.ndarray) -> np.ndarray:
    """Dot product of each vector with itself."""
    return dot_products(planes, planes)


def nearest(planes: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid (the smaller one of a tie) and the squared distance to it."""
    own = squares(planes)
    packed = pack_planes(centroids)
    distances = [own - 2 * dot_products(planes, p) + int((c * c).sum()) for p, c in zip(packed, centroids, strict=True)]
    best = np.argmin(distances, axis=0)
    return best, np.min(distances, axis=0)


def _packed(vectors: DataFrame, path: str, id_col: str, vector_col: str, scale: float) -> DataFrame:
    """Write ``id, planes`` of the usable vectors, so every round reads a few bits per component."""
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, whole = whole_vectors(batch["vector"], scale)
            planes = pa.array([p.tobytes() for p in pack_planes(whole)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["id"].take(pa.array(at)), planes], ["id", "planes"])

    rows.mapInArrow(pack, f"id {rows.schema['id'].dataType.simpleString()}, planes binary").write.parquet(path)
    return vectors.sparkSession.read.parquet(path)


def _first_centroids(packed: DataFrame, count: int, seed: int) -> np.ndarray:
    order = F.sha2(F.concat_ws("", F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    return _unpack([r["planes"] for r in packed.orderBy(order, "planes").limit(count).collect()])


def _unpack(rows: list[bytes]) -> np.ndarray:
    out = np.zeros((len(rows), WIDTH), np.int64)
    for vector, planes in zip(out, rows, strict=True):
        bits = np.unpackbits(np.frombuffer(planes, np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        vector += plane_weights(len(bits)) @ bits.astype(np.int64)
    return out


def _moved(packed: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the rounded-down mean of the vectors nearest to it; without any, it stays."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centroids), WIDTH + 1), np.int64)
        for batch in batches:
            planes = read_planes(batch["planes"])
            best, _ = nearest(planes, centroids)
            bits = np.unpackbits(planes.view(np.uint8).reshape(*planes.shape, 8), axis=2, bitorder="little")
            for c in np.unique(best):
                set_bits = bits[:, best == c].sum(axis=1, dtype=np.int64)
                sums[c, :WIDTH] += plane_weights(len(planes)) @ set_bits
            sums[:, WIDTH] += np.bincount(best, minlength=len(centroids))
        cluster, place = np.indices(sums.shape)
        yield pa.RecordBatch.from_pydict({"cluster": cluster.ravel(), "place": place.ravel(), "total": sums.ravel()})

    moved = centroids.copy()
    totals = packed.mapInArrow(add_up, "cluster long, place long, total long").groupBy("cluster", "place").agg(F.sum("total"))
    sums = np.zeros((len(centroids), WIDTH + 1), object)
    for cluster, place, total in totals.collect():
        sums[cluster, place] = total
    full = sums[:, WIDTH] > 0
    moved[full] = sums[full, :WIDTH] // sums[full, WIDTH:]
    return moved


def cluster_vectors(
    vectors: DataFrame,
    count: int = 16,
    rounds: int = 3,
    scale: float = 64,
    seed: int = 1,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """``id, cluster, distance, cluster_inertia, inertia, centroid_sha256`` of every usable vector.

    Vectors with 64 components, none null or non-finite, are used, each
    component as ``floor(scale * component)``; others have no row. Centroids
    start at the ``count`` vectors whose ids have the smallest hashes, fewer if
    there are fewer vectors. They move ``rounds`` times to the rounded-down mean
    of their vectors. ``distance`` is squared; the inertias are its sums over
    the cluster and over all. Null ids hash as empty text, and rows of equal id
    and components count each. Other columns are ignored. Components whose
    distances would not fit into 64 bits are an error.
    """
    spark = vectors.sparkSession
    folder = fresh_dir(spark, "centroids")
    packed = _packed(vectors, f"{folder}/planes", id_col, vector_col, scale)
    centroids = _first_centroids(packed, count, seed)
    for _ in range(rounds if len(centroids) else 0):
        centroids = _moved(packed, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, distance = nearest(read_planes(batch["planes"]), centroids)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(best, pa.int32()), pa.array(distance, pa.int64())], ["id", "cluster", "distance"]
            )

    schema = f"id {packed.schema['id'].dataType.simpleString()}, cluster int, distance long"
    packed.mapInArrow(assign, schema).write.parquet(f"{folder}/assigned")
    assigned = spark.read.schema(schema).parquet(f"{folder}/assigned")
    inertia = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    clusters = [
        (c, inertia[c], sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest())
        for c in inertia
    ]
    report = spark.createDataFrame(clusters, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    # one row per centroid
    return assigned.join(F.broadcast(report), "cluster").select(
        F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings in sixteen clusters."""
    return cluster_vectors(read_table(spark, data_dir, "embeddings"))
