"""Model evaluation over the scoring log (``scored_examples``): one row per
model for accuracy, mean squared error and AUC of raw margins, ROC curves,
their binned variants for plotting at scale, and a combined report.

Every row of the log counts, including examples scored more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quern.operators import evaluation as ev
from quern.operators.calibration import margin_probabilities
from quern.sinks.fs import fresh_dir
from quern.sources.tables import read_table


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scored_examples")


def model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.accuracy(_log(spark, data_dir), ["model"]).select("model", "n", "accuracy")


def model_mse(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.mean_squared_error(_log(spark, data_dir), ["model"]).select("model", "n", "mse")


def model_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    log = _log(spark, data_dir).select("model", "label", "margin")
    return ev.area_under_roc(log, ["model"], "margin").select("model", "n_pos", "n_neg", "auc")


def model_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    log = _log(spark, data_dir).select("model", "label", "margin")
    return ev.roc_curve(log, ["model"], "margin").select("model", "threshold", "fpr", "tpr")


def approx_auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    log = _log(spark, data_dir).select("model", "label", "margin")
    return ev.approx_area_under_roc(log, ["model"], "margin", max_bins=1000).select("model", "n_pos", "n_neg", "auc")


def approx_roc_curve_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    log = _log(spark, data_dir).select("model", "label", "margin")
    return ev.approx_roc_curve(log, ["model"], "margin", max_bins=1000).select("model", "threshold", "fpr", "tpr")


def margin_probability_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability of a positive label at each logged margin, per model that logs margins."""
    return margin_probabilities(_log(spark, data_dir), fresh_dir(spark, "margin-curves"))


def model_evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """n, accuracy, mse, margin AUC and extra re-scored copies per model."""
    log = _log(spark, data_dir).select("model", "example_id", "label", "prediction", "margin")
    base = log.groupBy("model").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg(F.pow(F.col("label") - F.col("prediction"), 2)).alias("mse"),
    )
    auc = ev.area_under_roc(log, ["model"], "margin").select("model", "auc")
    twice = ev.repeated_rows(log, ["model"], "example_id")
    return (
        base.join(auc, "model", "left")
        .join(twice, "model", "left")
        .select("model", "n", "accuracy", "mse", "auc", "n_scored_twice")
    )


def model_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 per class of each classifier, to see which classes it confuses."""
    return ev.class_report(_log(spark, data_dir).select("model", "label", "prediction"), "model")


def margin_cutoff_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The margin that best separates each model's classes, compared with cutting at zero."""
    return ev.best_cutoff(_log(spark, data_dir).select("model", "label", "margin"), "model")


MODEL_CLASS_REPORT_SQL = """
WITH ok AS (
  SELECT model FROM scored_examples GROUP BY model
  HAVING bool_and(label >= 0 AND label = floor(label) AND prediction >= 0 AND prediction = floor(prediction))),
sides AS (
  SELECT model, label AS class, 1 AS l, 0 AS p, CASE WHEN label = prediction THEN 1 ELSE 0 END AS c FROM scored_examples
  UNION ALL SELECT model, prediction, 0, 1, 0 FROM scored_examples)
SELECT model, class, CAST(sum(l) AS BIGINT) AS n_label, CAST(sum(p) AS BIGINT) AS n_predicted, CAST(sum(c) AS BIGINT) AS n_correct,
       sum(c) / nullif(sum(p), 0) AS precision, sum(c) / nullif(sum(l), 0) AS recall, 2 * sum(c) / (sum(l) + sum(p)) AS f1
FROM sides WHERE model IN (SELECT model FROM ok) GROUP BY model, class
"""

MODEL_ACCURACY_SQL = """
SELECT model, CAST(count(*) AS BIGINT) AS n, avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS accuracy
FROM scored_examples GROUP BY model
"""

MODEL_MSE_SQL = """
SELECT model, CAST(count(*) AS BIGINT) AS n, avg((label - prediction) * (label - prediction)) AS mse
FROM scored_examples GROUP BY model
"""

# Per distinct margin: positives and negatives, then negatives strictly below.
MARGIN_COUNTS_SQL = """
WITH c AS (
  SELECT model, margin,
         CAST(sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS BIGINT) AS pos,
         CAST(sum(CASE WHEN label = 0 THEN 1 ELSE 0 END) AS BIGINT) AS neg
  FROM scored_examples WHERE margin IS NOT NULL GROUP BY model, margin)
SELECT *,
  coalesce(sum(pos) OVER (PARTITION BY model ORDER BY margin ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS pos_below,
  coalesce(sum(neg) OVER (PARTITION BY model ORDER BY margin ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below,
  sum(pos) OVER (PARTITION BY model) AS n_pos,
  sum(neg) OVER (PARTITION BY model) AS n_neg
FROM c
"""

MODEL_AUC_SQL = f"""
SELECT model, CAST(sum(pos) AS BIGINT) AS n_pos, CAST(sum(neg) AS BIGINT) AS n_neg,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(pos * (neg_below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc
FROM ({MARGIN_COUNTS_SQL}) x GROUP BY model
"""

MARGIN_CUTOFF_REPORT_SQL = f"""
WITH points AS (
  SELECT model, margin, n_pos, n_pos - pos_below AS tp, n_neg - neg_below AS fp,
         2 * (n_pos - pos_below) / (2 * n_pos - pos_below + n_neg - neg_below) AS f1
  FROM ({MARGIN_COUNTS_SQL}) x),
best AS (SELECT * FROM points QUALIFY row_number() OVER (PARTITION BY model ORDER BY f1 DESC, margin DESC) = 1),
zero AS (
  SELECT model, 2 * count(*) FILTER (margin > 0 AND label = 1)
         / (count(*) FILTER (margin > 0) + count(*) FILTER (label = 1)) AS f1_at_zero
  FROM scored_examples WHERE margin IS NOT NULL GROUP BY model)
SELECT model, CASE WHEN n_pos > 0 THEN margin END AS cutoff, CASE WHEN n_pos > 0 THEN f1 END AS f1,
       CASE WHEN n_pos > 0 THEN tp / (tp + fp) END AS precision, CASE WHEN n_pos > 0 THEN tp / n_pos END AS recall,
       CASE WHEN n_pos > 0 THEN f1_at_zero END AS f1_at_zero
FROM best JOIN zero USING (model)
"""

MODEL_ROC_CURVE_SQL = f"""
SELECT model, CAST(margin AS DOUBLE) AS threshold,
       CASE WHEN n_pos > 0 AND n_neg > 0 THEN (n_neg - neg_below) / n_neg END AS fpr,
       CASE WHEN n_pos > 0 AND n_neg > 0 THEN (n_pos - pos_below) / n_pos END AS tpr
FROM ({MARGIN_COUNTS_SQL}) x
UNION ALL
SELECT model, 'Infinity'::DOUBLE, CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN 0.0 END,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN 0.0 END
FROM ({MARGIN_COUNTS_SQL}) y GROUP BY model
"""

MODEL_EVALUATION_REPORT_SQL = f"""
WITH base AS (
  SELECT model, CAST(count(*) AS BIGINT) AS n,
         avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS accuracy,
         avg((label - prediction) * (label - prediction)) AS mse,
         CAST(count(*) - count(DISTINCT example_id) AS BIGINT) AS n_scored_twice
  FROM scored_examples GROUP BY model),
auc AS ({MODEL_AUC_SQL})
SELECT base.model, n, accuracy, mse, auc.auc, n_scored_twice
FROM base LEFT JOIN auc ON base.model = auc.model
"""

MODEL_STREAM_METRICS_SQL = """
SELECT model, CAST(count(*) AS BIGINT) AS n,
       avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS accuracy,
       avg((label - prediction) * (label - prediction)) AS mse
FROM scored_examples GROUP BY model
"""


def model_calibration_bins(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Per margin model, margins cut at approximate quantiles into ``bins`` bins:
    rows, margin range and the observed share of positives in each bin.

    Models whose labels are not 0/1 among rows with margins fail the query.
    """
    from quern.operators.cumulative import bucket_index
    from quern.operators.joins import attach_small

    log = _log(spark, data_dir).select("model", "label", "margin").filter(F.col("margin").isNotNull())
    fractions = [k / bins for k in range(1, bins)]
    cuts = log.groupBy("model").agg(F.array_distinct(F.percentile_approx("margin", fractions, 10_000)).alias("_cuts"))
    binned = attach_small(log, cuts, ["model"]).withColumn(
        "bin", bucket_index(F.col("margin"), "_cuts", bins - 1).cast("int") + 1
    )
    return binned.groupBy("model", "bin").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("margin").alias("min_margin"),
        F.max("margin").alias("max_margin"),
        F.avg(ev.binary_label("label").cast("double")).alias("positive_rate"),
    )
