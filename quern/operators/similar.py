"""Cosine similarity of items by the ratings of the users who rated both.

Work follows the pairs of items that users have in common, not users times all
items. Items are dealt into blocks. Each user's ratings go to the blocks of
their items, where every item meets the more popular ones of the same user.
Popular items, which most users have, thereby meet few others.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quern.operators.joins import attach_small
from quern.sinks.fs import ensure_checkpoint_dir

#: Common pairs and items per block, about, and users summed at once; they bound a task's memory and don't affect the result.
BLOCK_PAIRS, BLOCK_ITEMS, SHARE_USERS = 8_000_000, 1_000, 100_000


def _sums(key: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys in order, with the sum of each of ``values``."""
    order = np.argsort(key)
    key = key[order]
    first = np.flatnonzero(np.diff(key, prepend=-1))
    return key[first], *(np.add.reduceat(v[order], first) for v in values)


def _common(block: pa.Table) -> tuple[np.ndarray, ...]:
    """All ids in order, then pairs of a block's items with more popular ones: both places in the ids, similarity, common users."""
    ids, item = np.unique(block["items"].combine_chunks().flatten().to_numpy(), return_inverse=True)
    weight = block["weights"].combine_chunks().flatten().to_numpy()
    own, lengths = block["own"].combine_chunks(), block["items"].combine_chunks().value_lengths().to_numpy()
    starts = np.cumsum(lengths, dtype=np.int64) - lengths
    parts = []
    for share in range(0, len(block), SHARE_USERS):
        places = own[share : share + SHARE_USERS]
        n = places.flatten().to_numpy().astype(np.int64)
        start = np.repeat(starts[share : share + SHARE_USERS], places.value_lengths())
        mine = np.repeat(start + n, n)
        other = np.arange(len(mine)) + np.repeat(start - np.cumsum(n) + n, n)
        parts.append(_sums(item[mine] * len(ids) + item[other], weight[mine] * weight[other], np.ones(len(mine), np.int64)))
    key, similarity, n_common = parts[0] if len(parts) == 1 else _sums(*map(np.concatenate, zip(*parts)))
    return ids, *np.divmod(key, len(ids)), similarity, n_common


def _best_of_block(top_n: int) -> Callable[[pa.Table], pa.Table]:
    def best(block: pa.Table) -> pa.Table:
        ids, a, b, similarity, n_common = _common(block)
        billionths = np.rint(similarity * 1e9).astype(np.int64)
        found = []
        for item, other in ((a, b), (b, a)):
            # pairs come in order of both items, so ties stay in order of the other one
            order = np.argsort((item << 31) - billionths, kind="stable")
            first = np.flatnonzero(np.diff(item[order], prepend=-1))
            rank = np.arange(len(order)) - np.repeat(first, np.diff(first, append=len(order)))
            kept = order[rank < top_n]
            columns = (ids[item[kept]], ids[other[kept]], billionths[kept], similarity[kept], n_common[kept])
            found.append(pa.table(columns, ["item_id", "similar_item_id", "billionths", "similarity", "n_common"]))
        return pa.concat_tables(found)

    return best


def similar_items(ratings: DataFrame, top_n: int = 10) -> DataFrame:
    """Each item's ``top_n`` most similar items: ``item_id, rank, similar_item_id, similarity, n_common``.

    ``ratings`` holds one row per ``user_id`` and ``item_id``, with a ``rating``
    above 0. Similarities that are equal to 9 decimals count as ties and go to
    the smaller id. An item without common users with any other has no row.
    """
    ensure_checkpoint_dir(ratings.sparkSession)
    ratings = ratings.select("user_id", "item_id", "rating").checkpoint()
    pairs = ratings.groupBy("user_id").count().agg(F.sum(F.col("count") * (F.col("count") - 1) / 2)).first()[0] or 0
    n_items = ratings.agg(F.approx_count_distinct("item_id")).first()[0]
    blocks = int(max(pairs // BLOCK_PAIRS, n_items // BLOCK_ITEMS)) + 1
    items = ratings.groupBy("item_id").agg(
        F.count("*").alias("raters"), F.sqrt(F.sum(F.col("rating") * F.col("rating"))).alias("length")
    )
    rated = attach_small(ratings, items, ["item_id"]).select(
        "user_id",
        F.struct(
            "raters",
            "item_id",
            (F.col("rating") / F.col("length")).alias("weight"),
            F.pmod(F.xxhash64("item_id"), F.lit(blocks)).cast("int").alias("block"),
        ).alias("rated"),
    )
    # the most popular item comes first, so an item's place is the number of those it meets
    baskets = rated.groupBy("user_id").agg(F.sort_array(F.collect_list("rated"), asc=False).alias("rated"))
    places = F.array_compact(F.transform("rated", lambda r, i: F.when(r["block"] == F.col("block"), i)))
    dealt = (
        baskets.filter(F.size("rated") > 1)
        .select("rated", F.explode(F.array_distinct("rated.block")).alias("block"))
        .withColumn("own", places)
        .withColumn("rated", F.slice("rated", 1, F.element_at("own", -1) + 1))
        .select("block", "own", F.col("rated.item_id").alias("items"), F.col("rated.weight").alias("weights"))
    )
    kind = ratings.schema["item_id"].dataType.simpleString()
    schema = f"item_id {kind}, similar_item_id {kind}, billionths bigint, similarity double, n_common bigint"
    best = Window.partitionBy("item_id").orderBy(F.desc("billionths"), "similar_item_id")
    return (
        dealt.groupBy("block")
        .applyInArrow(_best_of_block(top_n), schema)
        .withColumn("rank", F.row_number().over(best))
        .filter(F.col("rank") <= top_n)
        .select("item_id", "rank", "similar_item_id", "similarity", "n_common")
    )
