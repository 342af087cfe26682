"""Queries that train classifiers and regressors on the example datasets and
score rows with them: fault trees, churn forests, latency regression trees,
topic logistic regression, model save/reload, reproducible splits and the
candidate split thresholds a tree would bin features into.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quern.operators import models
from quern.operators.split import split_train_test as hash_split_train_test
from quern.operators.split import split_train_validation_test as hash_split_three
from quern.operators.tree_rules import explain_tree
from quern.sinks import fs
from quern.sinks.files import read_predictions, write_predictions
from quern.sinks.models import load_model, save_model
from quern.sources import labelled, libsvm, vector_literals
from quern.sources.tables import read_lines_under

FAULTS_TRAIN = "datasets/faults/train/"
FAULTS_SCORE = "datasets/faults/score/"
CHURN_TRAIN = "datasets/churn/train/"
LATENCY_TRAIN = "datasets/latency/train/"
LATENCY_SCORE = "datasets/latency/score/"
TOPICS_TRAIN = "datasets/topics/train/"
SPAM_TRAIN = "datasets/spam/train/"
SEED = 11


def fault_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled.parse_labelled_lines(read_lines_under(spark, data_dir, "labelled_lines", FAULTS_TRAIN))


def fault_score_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled.parse_score_rows(read_lines_under(spark, data_dir, "labelled_lines", FAULTS_SCORE))


def fault_tree(spark: SparkSession, data_dir: str):
    """Gini tree, depth 5, 32 bins, 3 classes, on every valid fault training row."""
    rows = models.with_vectors(fault_rows(spark, data_dir))
    return models.train_tree_classifier(rows, num_classes=3, impurity="gini", max_depth=5, max_bins=32, seed=SEED)


def tree_classifier_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """A class for every fault scoring row, written as Parquet and read back."""
    model = fault_tree(spark, data_dir)
    score = models.with_vectors(fault_score_rows(spark, data_dir), keep=("path", "line_no"))
    out = fs.fresh_dir(spark, "tree-predictions")
    write_predictions(models.predict(model, score).select("path", "line_no", "prediction"), out, format="parquet")
    return read_predictions(spark, out, "parquet")


def tree_explain_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nodes of the fault tree, with the training rows that reach each."""
    return explain_tree(fault_tree(spark, data_dir), fault_rows(spark, data_dir))


def forest_classifier_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 20-tree forest (sqrt features per node) trained on the churn rows, predicting the same rows."""
    rows = labelled.parse_labelled_lines(read_lines_under(spark, data_dir, "labelled_lines", CHURN_TRAIN))
    data = models.with_vectors(rows, keep=("path", "line_no"))
    model = models.train_forest_classifier(
        data, num_classes=2, num_trees=20, feature_subset_strategy="auto", impurity="gini", max_depth=5, max_bins=32, seed=SEED
    )
    return models.predict(model, data).select("path", "line_no", "label", "prediction")


def latency_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return libsvm.parse_libsvm_lines(read_lines_under(spark, data_dir, "libsvm_lines", LATENCY_TRAIN))


def tree_regressor_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """A variance tree (depth 5, 32 bins) on all latency rows, predicting every latency scoring vector."""
    model = models.train_tree_regressor(models.with_vectors(latency_rows(spark, data_dir)), 5, 32, SEED)
    vectors = vector_literals.parse_vector_lines(read_lines_under(spark, data_dir, "vector_lines", LATENCY_SCORE))
    score = models.with_vectors(vectors, width=model.numFeatures, keep=("path", "line_no"))
    return models.predict(model, score).select("path", "line_no", "prediction")


def topic_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return libsvm.parse_libsvm_lines(read_lines_under(spark, data_dir, "libsvm_lines", TOPICS_TRAIN))


def logistic_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpenalised 4-class logistic regression without intercept on the topic rows, predicting them."""
    data = models.with_vectors(topic_rows(spark, data_dir), keep=("path", "line_no"))
    model = models.train_logistic(data, num_classes=4, iterations=100)
    return models.predict(model, data).select("path", "line_no", "label", "prediction")


def model_save_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of the fault tree before saving and after loading it back, per scoring row."""
    from pyspark.ml.classification import DecisionTreeClassificationModel

    model = fault_tree(spark, data_dir)
    path = fs.fresh_dir(spark, "tree-model")
    save_model(spark, model, path)
    loaded = load_model(spark, DecisionTreeClassificationModel, path)
    score = models.with_vectors(fault_score_rows(spark, data_dir), keep=("path", "line_no"))
    before = models.predict(model, score).withColumnRenamed("prediction", "prediction_before")
    after = loaded.transform(before.select("path", "line_no", "features", "prediction_before"))
    return after.select("path", "line_no", "prediction_before", F.col("prediction").alias("prediction_after"))


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """60/40 split (seed 11) of the parsed spam rows, by a hash of path and line number."""
    rows = libsvm.parse_libsvm_lines(read_lines_under(spark, data_dir, "libsvm_lines", SPAM_TRAIN))
    return hash_split_train_test(rows.select("path", "line_no"), 0.6, SEED).select("path", "line_no", "split")


def split_train_validation_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """80/10/10 split (seed 11) of the parsed fault rows."""
    rows = fault_rows(spark, data_dir).select("path", "line_no")
    return hash_split_three(rows, (0.8, 0.1, 0.1), SEED).select("path", "line_no", "split")


def feature_bin_edges(spark: SparkSession, data_dir: str, bins: int = 32) -> DataFrame:
    """Up to ``bins − 1`` thresholds per fault feature, from approximate quantiles.

    A feature with fewer than ``bins`` distinct values is cut at the
    midpoints between consecutive values instead.
    """
    values = fault_rows(spark, data_dir).select(F.posexplode("features").alias("feature", "value"))
    values = values.withColumn("feature", F.col("feature").cast("int"))
    fractions = [k / bins for k in range(1, bins)]
    stats = values.groupBy("feature").agg(
        F.min("value").alias("lo"),
        F.max("value").alias("hi"),
        F.approx_count_distinct("value", 0.01).alias("approx_distinct"),
        F.percentile_approx("value", fractions, 100_000).alias("cuts"),
    )
    # Exact distinct values only for features that look discrete (bounded by 2·bins per feature).
    few = stats.filter(F.col("approx_distinct") < 2 * bins).select("feature")
    distinct = values.join(F.broadcast(few), "feature").groupBy("feature").agg(
        F.array_sort(F.collect_set("value")).alias("levels")
    )
    mids = distinct.filter(F.size("levels") < bins).select(
        "feature",
        F.zip_with(
            F.slice("levels", 1, F.size("levels") - 1), F.slice("levels", 2, F.size("levels") - 1), lambda a, b: (a + b) / 2
        ).alias("edges"),
    )
    quantile = stats.join(mids.select("feature"), "feature", "left_anti").select(
        "feature",
        F.filter(F.array_distinct(F.col("cuts")), lambda c: (c > F.col("lo")) & (c < F.col("hi"))).alias("edges"),
    )
    edges = mids.unionByName(quantile)
    return edges.select("feature", F.posexplode(F.array_sort("edges")).alias("pos", "threshold")).select(
        "feature", (F.col("pos") + 1).cast("int").alias("bin"), "threshold"
    )
