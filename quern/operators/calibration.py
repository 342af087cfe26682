"""Turn raw margins into probabilities learned from outcomes."""

from __future__ import annotations

from functools import reduce
from urllib.parse import quote

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quern.operators.evaluation import score_counts
from quern.sinks import fs
from quern.sinks.models import save_model

#: Margins further from 0 are fitted as this, as the regression takes no infinite ones.
FURTHEST = 1e300


def margin_probabilities(scored: DataFrame, curves_path: str, group: str = "model", score: str = "margin") -> DataFrame:
    """``n, n_pos, probability`` of each distinct margin of a model.

    A model's probabilities never fall as its margin rises, and of all such curves
    its own is nearest to the labels (0 or 1, others fail) in squares. Each curve is saved
    in ``curves_path`` under the model's name, percent-encoded, as a
    ``pyspark.ml`` isotonic regression for new margins.

    Rows without a margin (null or NaN) are left out. Labels are counted per
    margin first, so repeated margins cost nothing. Curves are fitted one
    model at a time, and of each the driver holds the steps, not the margins.
    """
    spark = scored.sparkSession
    path = fs.fresh_dir(spark, "margin-counts")
    counts = score_counts(scored.filter(~F.isnan(score)), [group], score)
    total = F.col("pos") + F.col("neg")
    counts.select(
        group,
        score,
        total.alias("n"),
        F.col("pos").alias("n_pos"),
        F.greatest(F.least(score, F.lit(FURTHEST)), F.lit(-FURTHEST)).alias("at"),
        (F.col("pos") / total).alias("share"),
        total.cast("double").alias("weight"),
    ).write.parquet(path)
    counts = spark.read.parquet(path)
    fit = IsotonicRegression(featuresCol="at", labelCol="share", weightCol="weight", predictionCol="probability")
    curves = [counts.withColumn("probability", F.lit(0.0)).limit(0)]
    for (name,) in counts.select(group).distinct().collect():
        rows = counts.filter(F.col(group) == name)
        curve = fit.fit(rows)
        save_model(spark, curve, fs.join(curves_path, quote(name, safe="")))
        curves.append(curve.transform(rows))
    return reduce(DataFrame.unionByName, curves).select(group, score, "n", "n_pos", "probability")
