"""Groups of items that the same users like, and the users who belong to them."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def group_items(factors: DataFrame, groups: int, seed: int = 11, starts: int = 5) -> DataFrame:
    """``item_id, taste_group`` by the direction of each item's ``factors``.

    ``factors`` has ``item_id, factors, n``; items weigh by ``n``, their number of
    ratings. Clusters depend on where they start, so the tightest of several
    clusterings counts.
    """
    length = F.sqrt(F.aggregate("factors", F.lit(0.0), lambda total, x: total + x * x))
    unit = F.transform("factors", lambda x: F.when(F.col("length") > 0, x / F.col("length")).otherwise(0.0))
    points = factors.withColumn("length", length).select("item_id", "n", array_to_vector(unit).alias("features")).persist()
    try:
        tried = [
            KMeans(k=groups, seed=seed + i, weightCol="n", predictionCol="taste_group", maxIter=50).fit(points)
            for i in range(starts)
        ]
        best = min(tried, key=lambda model: model.summary.trainingCost)
    finally:
        points.unpersist()
    return best.transform(points).select("item_id", "taste_group")


def group_users(ratings: DataFrame, items: DataFrame, least: float = 4.0) -> DataFrame:
    """``user_id, taste_group, n``: the group with most of a user's ratings of ``least`` or higher.

    Ties go to the smaller group; users without such a rating have none. ``n`` counts
    all of the user's ``ratings`` (``user_id, item_id, rating``).
    """
    per_group = (
        ratings.join(items, "item_id")
        .groupBy("user_id", "taste_group")
        .agg(F.count("*").alias("n"), F.count_if(F.col("rating") >= least).alias("liked"))
    )
    favourite = F.max(F.when(F.col("liked") > 0, F.struct("liked", (-F.col("taste_group")).alias("group"))))
    return per_group.groupBy("user_id").agg(favourite.alias("best"), F.sum("n").alias("n")).select(
        "user_id", (-F.col("best.group")).alias("taste_group"), "n"
    )
