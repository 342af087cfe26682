"""Group embeddings that point almost the same way, by searching a proximity graph.

Vectors of one label are dealt to overlapping cells: each to every cell that a
vector within range of it could be closest to, so no pair is kept apart. In each cell, overlapping
shards get a robust-pruned neighbour graph each; the union of their adjacency
lists is searched from the shards' medoids. A search walks greedily to the
vector it is for, then spreads over everything within range.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quern.llm.components import connected_components
from quern.sinks.fs import ensure_checkpoint_dir
from quern.sources.tables import read_table

LEAST_COSINE = 0.93
#: Vectors per cell aimed at, and the most compared in one task; larger cells are dealt in blocks.
CELL, BLOCK = 2_500, 5_000
#: Vectors the cells' centres are fitted on, and the most centres per label.
SAMPLE, MOST_CELLS = 20_000, 256
#: Vectors per shard, most neighbours a shard gives a vector, and how much longer a detour may be.
SHARD, DEGREE, DETOUR = 256, 16, 1.2
#: How far below the range a search still spreads, and steps without progress before it counts as lost.
MARGIN, PATIENCE = 0.05, 12


def nearest_centres(x: np.ndarray, centres: np.ndarray, count: int = 2) -> np.ndarray:
    """The ``count`` centres (fewer if there are fewer) closest to each unit vector."""
    near = x @ centres.T
    count = min(count, len(centres))
    return np.sort(np.argpartition(-near, count - 1, axis=1)[:, :count], axis=1)


def fit_centres(x: np.ndarray, count: int, turns: int = 6) -> np.ndarray:
    """Spherical k-means from evenly spaced rows."""
    centres = x[np.linspace(0, len(x) - 1, min(count, len(x))).astype(int)]
    for _ in range(turns):
        own = (x @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, x)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(size > 0, sums / np.maximum(size, 1e-12), centres)
    return centres


def cells_in_reach(x: np.ndarray, centres: np.ndarray, least: float) -> np.ndarray:
    """(vector, centre): whether a vector with a cosine of at least ``least`` to this one can have that closest centre.

    Such a vector is nearer to centre c than to this one's own centre o only if
    this one's products with o and c differ by at most |o - c| times the sine of
    the widest angle in range.
    """
    near = x @ centres.T
    own = near.argmax(1)
    apart = np.sqrt(np.maximum(0, ((centres[:, None] - centres) ** 2).sum(2)))
    return near.max(1, keepdims=True) - near <= np.sqrt(1 - max(least, 0) ** 2) * apart[own] + 1e-9


def useful_centres(x: np.ndarray, count: int, least: float) -> np.ndarray:
    """Centres of cells for vectors like ``x``; only one if overlapping cells would take more comparisons than one."""
    centres = fit_centres(x, count)
    cells = np.mean([cells_in_reach(part, centres, least).sum(1).mean() for part in np.array_split(x, 1 + len(x) // 5_000)])
    return centres if cells**2 < len(centres) else centres[:1]


def pruned_neighbours(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges (from, to) of a robust-pruned graph over the rows of one shard.

    Every vector takes its closest neighbour, drops those that are reached
    about as well through it, and goes on with the rest.
    """
    n = len(x)
    apart = np.sqrt(np.maximum(0, 2 - 2 * (x @ x.T)))
    np.fill_diagonal(apart, np.inf)
    wide = min(n - 1, 4 * DEGREE)
    if wide < 1:
        return np.zeros(0, int), np.zeros(0, int)
    options = np.argpartition(apart, wide - 1, axis=1)[:, :wide]
    left = np.take_along_axis(apart, options, axis=1)
    rows, tails, heads = np.arange(n), [], []
    distance = left.copy()
    for _ in range(min(DEGREE, wide)):
        best = left.argmin(1)
        live = np.isfinite(left[rows, best])
        chosen = options[rows, best]
        tails.append(rows[live])
        heads.append(chosen[live])
        left[DETOUR * apart[chosen[:, None], options] <= distance] = np.inf
        left[rows, best] = np.inf
    return np.concatenate(tails), np.concatenate(heads)


class CellGraph:
    """The union of the shards' graphs over the vectors of one cell."""

    def __init__(self, x: np.ndarray):
        self.x = x
        centres = fit_centres(x, -(-len(x) // SHARD))
        near = nearest_centres(x, centres)
        edges, self.medoids = [np.zeros(0, np.int64)], []
        for c in range(len(centres)):
            for members in np.array_split(np.flatnonzero((near == c).any(1)), 1 + (near == c).any(1).sum() // (4 * SHARD)):
                if len(members):
                    a, b = pruned_neighbours(x[members])
                    a, b = members[a], members[b]
                    edges += [a * len(x) + b, b * len(x) + a]
                    self.medoids.append(members[(x[members] @ x[members].sum(0)).argmax()])
        self.tail, self.head = np.divmod(np.unique(np.concatenate(edges)), len(x))
        self.first = np.searchsorted(self.tail, np.arange(len(x) + 1))

    def within(self, queries: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (position in queries, vector) with a cosine of at least ``least``, the query itself included."""
        x, n = self.x, len(self.x)
        near = np.full((len(queries), n), -np.inf)
        ahead = near.copy()  # the same, without the vectors whose neighbours were looked at
        best = np.full(len(queries), -np.inf)

        def open_up(q: np.ndarray, v: np.ndarray) -> np.ndarray:
            """Look at the neighbours of vectors ``v`` on behalf of queries ``q``."""
            ahead[q, v] = -np.inf
            count = self.first[v + 1] - self.first[v]
            at = np.repeat(self.first[v] - np.cumsum(count) + count, count) + np.arange(count.sum())
            return look(np.repeat(q, count), self.head[at])

        def look(q: np.ndarray, v: np.ndarray) -> np.ndarray:
            """Pairs (query times n plus vector) seen for the first time that are near enough to spread from."""
            new = near[q, v] == -np.inf
            pairs, close = np.unique(q[new] * n + v[new]), [np.zeros(0, np.int64)]
            for some in np.array_split(pairs, 1 + len(pairs) // 200_000):
                a, b = np.divmod(some, n)
                cosine = np.einsum("ij,ij->i", x[queries[a]], x[b])
                near[a, b] = ahead[a, b] = cosine
                np.maximum.at(best, a, cosine)
                close.append(some[cosine >= least - MARGIN])
            return np.concatenate(close)

        every = np.arange(len(queries))
        look(np.repeat(every, len(self.medoids)), np.tile(self.medoids, len(queries)))
        waited = np.zeros(len(queries), int)
        active = every[near[every, queries] == -np.inf]
        while len(active):
            step, before = ahead[active].argmax(1), best[active]
            stuck = ahead[active, step] == -np.inf
            open_up(active[~stuck], step[~stuck])
            waited[active] = np.where(best[active] > before, 0, waited[active] + 1)
            active = active[(near[active, queries[active]] == -np.inf) & (waited[active] < PATIENCE) & ~stuck]
        lost = np.flatnonzero(near[every, queries] == -np.inf)
        near[lost] = x[queries[lost]] @ x.T  # a search that missed its own vector is answered in full
        ahead[lost] = -np.inf
        spread = np.flatnonzero(ahead >= least - MARGIN)
        while len(spread):
            spread = open_up(*np.divmod(spread, n))
        return np.nonzero(near >= least)


def links_in_cell(
    x: np.ndarray, least: float, asking: np.ndarray | None = None, batch: int = 256
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs (from, to) of different vectors within range, from the positions ``asking`` (default: all), some at a time.

    Every fiftieth query is also compared with the whole cell; if the graph
    missed anything there, the whole cell is compared directly.
    """
    graph = CellGraph(x)
    asking = np.arange(len(x)) if asking is None else asking
    audit = asking[::50]
    found = graph.within(audit, least)
    exact = len(found[0]) != (x[audit] @ x.T >= least).sum()
    for at in range(0, len(asking), batch):
        queries = asking[at : at + batch]
        q, v = np.nonzero(x[queries] @ x.T >= least) if exact else graph.within(queries, least)
        other = queries[q] != v
        yield queries[q[other]], v[other]


def smallest_reachable(ids: np.ndarray, parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Give both ends of each pair the smaller label until nothing changes; labels are positions in sorted ``ids``."""
    while True:
        low = np.minimum(parent[a], parent[b])
        before = parent.copy()
        np.minimum.at(parent, a, low)
        np.minimum.at(parent, b, low)
        parent = parent[parent]
        if (parent == before).all():
            return parent


def _vectors(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist())).reshape(len(column), -1)


def _clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unit vectors as bytes, with a fingerprint of label and vector; null where nothing can be linked."""
    for batch in batches:
        units, same = [], []
        for label, values in zip(batch["label"].to_pylist(), batch["vector"], strict=True):
            x = None
            if label is not None and values.is_valid and not values.values.null_count and len(values.values):
                x = values.values.to_numpy(zero_copy_only=False).astype(float)
                top = np.abs(x).max()
                x = x / top / np.linalg.norm(x / top) if np.isfinite(top) and top > 0 else None
            units.append(None if x is None else x.tobytes())
            same.append(None if x is None else hashlib.md5(f"{label}:".encode() + x.tobytes()).digest())
        labels = [None if u is None else f"{v}:{len(u) // 8}" for v, u in zip(batch["label"].to_pylist(), units, strict=True)]
        yield pa.RecordBatch.from_pydict(
            {"id": batch["id"], "label": pa.array(labels, pa.string()), "unit": pa.array(units, pa.binary()), "same": pa.array(same, pa.binary())}
        )


def _search(least: float):
    def search(rows: pa.Table) -> pa.Table:
        """Links a cell's vectors have here, weighted by copies, and the smallest id each reaches."""
        rows = rows.sort_by("id")
        x, ids, copies = _vectors(rows["unit"]), rows["id"].to_numpy(), rows["copies"].to_numpy()
        cell, asks, asked, blocks = (rows[c][0].as_py() for c in ("cell", "asks", "asked", "blocks"))
        cells = rows["cells"].to_pylist()
        earlier = np.zeros((len(ids), cell), bool)
        for own, row in zip(cells, earlier, strict=True):
            row[[c for c in own if c < cell]] = True
        earlier = np.packbits(earlier, axis=1)
        block = rows["block"].to_numpy()
        links, parent = np.zeros(len(ids), np.int64), np.arange(len(ids))
        for a, b in links_in_cell(x, least, np.flatnonzero(block == asks)):
            # a pair that shares several cells counts in the first of them only, and one within a block where it asks the next
            first, across = ~(earlier[a] & earlier[b]).any(1), block[a] != block[b]
            here = first & (across | (asked == (asks + 1) % blocks))
            links += np.bincount(a[here], copies[b[here]], len(ids)).astype(np.int64)
            back = first & across  # the other block doesn't ask here
            links += np.bincount(b[back], copies[a[back]], len(ids)).astype(np.int64)
            parent = smallest_reachable(ids, parent, a, b)
        return pa.table({"id": ids, "links": links, "low": ids[parent]})

    return search


def link_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    least: float = LEAST_COSINE,
) -> DataFrame:
    """Per row: id, ``n_links, component_id, kept``.

    Rows of equal, non-null label are linked if the cosine of their vectors, in
    double precision, is at least ``least``. ``n_links`` counts the rows linked
    directly, ``component_id`` is the smallest (integer) id reachable, and
    ``kept`` marks the rows that bear it. Vectors that are null, empty or zero,
    or hold null or non-finite numbers, are linked with nothing, and so are rows
    without id. Equal vectors are searched for once. Other columns are ignored.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector")
    )
    clean = rows.mapInArrow(_clean, "id bigint, label string, unit binary, same binary").checkpoint()
    heads = (
        clean.filter("same is not null and id is not null")
        .groupBy("same")
        .agg(F.min("id").alias("id"), F.first("label").alias("label"), F.first("unit").alias("unit"), F.count("*").alias("copies"))
        .checkpoint()
    )
    sizes = {r["label"]: r["count"] for r in heads.groupBy("label").count().collect()}
    sample: dict[str, list[bytes]] = {}
    for r in heads.orderBy("same").limit(SAMPLE).select("label", "unit").collect():
        sample.setdefault(r["label"], []).append(bytes(r["unit"]))
    centres = {
        label: useful_centres(np.stack([np.frombuffer(u) for u in units]), min(MOST_CELLS, -(-sizes[label] // CELL)), least)
        for label, units in sample.items()
    }
    shared = spark.sparkContext.broadcast(centres)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, cells = np.array(batch["label"].to_pylist(), object), np.full(batch.num_rows, None)
            for label in set(labels):
                rows, known = np.flatnonzero(labels == label), shared.value.get(label)
                x = _vectors(batch["unit"].take(pa.array(rows)))
                reach = np.ones((len(x), 1), bool) if known is None else cells_in_reach(x, known, least)
                for row, own in zip(rows, reach, strict=True):
                    cells[row] = np.flatnonzero(own).tolist()
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(cells.tolist(), pa.list_(pa.int64()))], [*batch.schema.names, "cells"]
            )

    dealt = (
        heads.select("id", "label", "unit", "copies")
        .mapInArrow(deal, "id bigint, label string, unit binary, copies bigint, cells array<bigint>")
        .withColumn("cell", F.explode("cells"))
        .checkpoint()
    )
    blocks = dealt.groupBy("label", "cell").agg(F.ceil(F.count("*") * 2 / BLOCK).alias("blocks"))
    blocks = blocks.withColumn("blocks", F.when(F.col("blocks") <= 2, 1).otherwise(F.col("blocks")))
    # each block asks the following half of the others, so any two of them meet once
    after = F.pmod(F.col("with") - F.col("block"), "blocks") * 2
    own_turn = (after < F.col("blocks")) | ((after == F.col("blocks")) & (F.col("block") < F.col("with")))
    tasks = (
        dealt.join(blocks, ["label", "cell"])
        .withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
        .withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .filter((F.col("with") != F.col("block")) | (F.col("blocks") == 1))
        .withColumn("asks", F.when(own_turn, F.col("block")).otherwise(F.col("with")))
        .withColumn("asked", F.when(own_turn, F.col("with")).otherwise(F.col("block")))
    )
    found = tasks.groupBy("label", "cell", "asks", "asked").applyInArrow(_search(least), "id bigint, links bigint, low bigint")
    found = found.checkpoint()
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("low").alias("b")), "a", "b")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    classes = (
        heads.select("same", "id", "copies")
        .join(links, "id")
        .join(groups, F.col("id") == F.col("node"), "left")
        .select("same", (F.col("links") + F.col("copies") - 1).alias("links"), F.coalesce("component", "id").alias("component"))
    )
    return (
        clean.select("id", F.when(F.col("id").isNotNull(), F.col("same")).alias("same"))
        .join(classes, "same", "left")
        .select(
            F.col("id").alias(id_col),
            F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True)))
    )


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's near copies of the same label, and whether it is the one to keep."""
    return link_vectors(read_table(spark, data_dir, "embeddings"))
