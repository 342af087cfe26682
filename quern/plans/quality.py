"""Data-quality and model-quality summaries for the ratings pipeline.

``rating_source_quality`` profiles the ratings log per landing app: how many
rows are usable for training, how many are exact re-deliveries and how many
arrived late. ``als_holdout_rmse`` measures the recommender on ratings it
did not see, which the training job alone never reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quern.operators import ratings as rops
from quern.operators.recommend import train_als
from quern.operators.split import assign_split
from quern.sources.tables import read_table

LATE_AFTER_SECONDS = 24 * 3600


def app_of(source: str = "source") -> F.Column:
    """The landing app: the file name of ``landing/ratings/<day>/<app>.csv`` without extension."""
    return F.regexp_extract(F.col(source), r"([^/]*?)(?:\.[^./]*)?\z", 1)


def rating_source_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing app: rows, usable and unusable rows, extra exact copies, rows landing over a day late."""
    log = read_table(spark, data_dir, "user_ratings")
    r = F.col("rating")
    is_usable = r.isNotNull() & ~F.isnan(r) & r.between(0.5, 5.0) & F.col("rated_at").isNotNull()
    late = (F.col("ingested_at").cast("double") - F.col("rated_at").cast("double")) > LATE_AFTER_SECONDS
    per_row = log.withColumn("app", app_of())
    copies = (
        per_row.groupBy("app", *log.columns)
        .agg(F.count(F.lit(1)).alias("_c"))
        .groupBy("app")
        .agg(F.sum(F.col("_c") - 1).cast("bigint").alias("n_repeated"))
    )
    counts = per_row.groupBy("app").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(is_usable).alias("n_usable"),
        F.count_if(~F.coalesce(is_usable, F.lit(False))).alias("n_unusable"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("n_late"),
        F.countDistinct("user_id").alias("n_users"),
    )
    return counts.join(copies, "app").select(
        "app", "n_rows", "n_usable", "n_unusable", "n_repeated", "n_late", "n_users"
    )


def als_holdout_rmse(
    spark: SparkSession, data_dir: str, rank: int = 10, iterations: int = 10, reg: float = 0.01, seed: int = 11
) -> DataFrame:
    """RMSE of ALS on a seeded 20% of the current ratings, trained on the other 80%.

    Held-out pairs whose user or item never appears in training are left out
    (they have no factors) and counted in ``n_cold``.
    """
    current = rops.current_ratings(read_table(spark, data_dir, "user_ratings")).select("user_id", "item_id", "rating")
    split = assign_split(current, (0.8, 0.2), ("train", "test"), seed, keys=("user_id", "item_id"))
    train = split.filter(F.col("split") == "train").select("user_id", "item_id", F.col("rating").cast("float").alias("rating"))
    test = split.filter(F.col("split") == "test").select("user_id", "item_id", "rating")
    model = train_als(train, rank, iterations, reg, seed)
    scored = model.transform(test)
    warm = ~F.isnan("prediction")
    return scored.agg(
        F.lit(rank).alias("rank"),
        F.lit(float(reg)).alias("reg_param"),
        F.count_if(warm).alias("n_test"),
        F.count_if(~warm).alias("n_cold"),
        F.sqrt(F.avg(F.when(warm, F.pow(F.col("rating") - F.col("prediction"), 2)))).alias("rmse"),
    )


RATING_SOURCE_QUALITY_SQL = r"""
WITH r AS (SELECT *, regexp_extract(source, '([^/]*?)(?:\.[^./]*)?$', 1) AS app FROM user_ratings),
c AS (
  SELECT app, CAST(count(*) AS BIGINT) AS n_rows,
         CAST(count(*) FILTER (WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 0.5 AND 5.0
                                     AND rated_at IS NOT NULL) AS BIGINT) AS n_usable,
         CAST(count(*) FILTER (WHERE NOT coalesce(rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 0.5 AND 5.0
                                     AND rated_at IS NOT NULL, false)) AS BIGINT) AS n_unusable,
         CAST(count(*) FILTER (WHERE epoch(ingested_at) - epoch(rated_at) > 86400) AS BIGINT) AS n_late,
         CAST(count(DISTINCT user_id) AS BIGINT) AS n_users
  FROM r GROUP BY app),
d AS (
  SELECT app, CAST(sum(k - 1) AS BIGINT) AS n_repeated FROM (
    SELECT app, count(*) AS k FROM r
    GROUP BY app, user_id, item_id, rating, rated_at, ingested_at, source) x GROUP BY app)
SELECT c.app, n_rows, n_usable, n_unusable, n_repeated, n_late, n_users FROM c JOIN d ON c.app = d.app
"""
