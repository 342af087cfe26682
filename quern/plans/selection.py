"""Choose learners and features by what they achieve on labelled rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quern.operators import evaluation as ev
from quern.operators import feature_choice, linear, models
from quern.operators.partitioning import spread
from quern.operators.sparse import sparse_columns
from quern.operators.split import split_train_validation_test
from quern.sinks import fs
from quern.sinks.models import save_model
from quern.sources import labelled, libsvm
from quern.sources.tables import read_lines_under

SEED = 11
RESULT_SCHEMA = (
    "dataset string, candidate string, n_validation bigint, validation_accuracy double, chosen boolean, "
    "n_test bigint, test_accuracy double"
)


def _train_svm(rows: DataFrame) -> linear.LinearWeightsModel:
    entries = rows.select("label", "entries.*")
    width = entries.agg(F.max("size")).first()[0] or 0
    trained = linear.fixed_step_train(entries.drop("size"), width, loss=linear.HINGE, reg=0.01)
    return linear.LinearWeightsModel(trained.weights, threshold=0.0)


#: Learners for classes 0 and 1.
TWO_CLASS: dict[str, Callable[[DataFrame], object]] = {
    "logistic": lambda rows: models.train_logistic(rows, 2),
    "svm": _train_svm,
    "tree-5": lambda rows: models.train_tree_classifier(rows, 2, max_depth=5, seed=SEED),
    "tree-8": lambda rows: models.train_tree_classifier(rows, 2, max_depth=8, seed=SEED),
    "forest": lambda rows: models.train_forest_classifier(rows, 2, seed=SEED),
}


def _accuracy(model, rows: DataFrame) -> float | None:
    if isinstance(model, linear.LinearWeightsModel):
        rows = rows.select("label", "entries.*")
    return ev.accuracy(models.predict(model, rows)).first()["accuracy"]


def select_model(
    examples: DataFrame,
    dataset: str,
    model_path: str,
    label_offset: float = 0.0,
    learners: dict[str, Callable[[DataFrame], object]] = TWO_CLASS,
    seed: int = SEED,
) -> DataFrame:
    """Train every learner on 80% of the rows, choose by the next tenth, and measure the choice on the last.

    ``examples`` are parsed rows, dense or sparse. Their labels must be 0 or 1 after
    adding ``label_offset``; others fail the job, and so do examples without a training
    row. The most accurate model is saved in ``model_path``, the first of those that tie.
    An accuracy over no rows is null and loses to any other.

    The rows are parsed and split once, and all learners share the result.
    """
    spark = examples.sparkSession
    rows = sparse_columns(examples).withColumn("label", F.col("label") + F.lit(float(label_offset)))
    rows = models.with_class_labels(rows, 2).withColumn("entries", F.struct("size", "indices", "values"))
    rows = models.with_vectors(split_train_validation_test(rows, seed=seed), keep=("split", "entries"))
    rows = spread(rows).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        part = {name: rows.filter(F.col("split") == name) for name in ("train", "validation", "test")}
        if part["train"].isEmpty():
            raise ValueError(f"no training rows in {dataset}")
        trained = {name: fit(part["train"]) for name, fit in learners.items()}
        reached = {name: _accuracy(model, part["validation"]) for name, model in trained.items()}
        best = max(reached, key=lambda name: -1.0 if reached[name] is None else reached[name])
        n_validation, n_test = part["validation"].count(), part["test"].count()
        final = _accuracy(trained[best], part["test"])
    finally:
        rows.unpersist()
    save_model(spark, trained[best], model_path)
    found = [
        (dataset, name, n_validation, value, name == best, n_test, final if name == best else None) for name, value in reached.items()
    ]
    return spark.createDataFrame(found, RESULT_SCHEMA)


def model_selection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best two-class learner for the churn and the species examples."""
    root = fs.fresh_dir(spark, "selected-models")
    churn = labelled.parse_labelled_lines(read_lines_under(spark, data_dir, "labelled_lines", "datasets/churn/train/"))
    species = libsvm.parse_libsvm_lines(read_lines_under(spark, data_dir, "libsvm_lines", "datasets/species/train/"))
    return select_model(churn, "churn", fs.join(root, "churn")).unionByName(
        select_model(species, "species", fs.join(root, "species"), label_offset=-1.0)
    )


def select_features(examples: DataFrame, files_path: str, most: int = 100) -> DataFrame:
    """Statistics of ``rank_features``, after writing LibSVM files with only the ``most`` best features.

    The files of each dataset are in ``files_path`` under ``dataset=<name>``.
    """
    spark = examples.sparkSession
    path = fs.fresh_dir(spark, "feature-ranks")
    feature_choice.rank_features(examples, most).write.parquet(path)
    ranked = spark.read.parquet(path)
    smaller = feature_choice.keep_features(examples, ranked)
    smaller.select("dataset", feature_choice.libsvm_line().alias("value")).write.partitionBy("dataset").text(files_path)
    return ranked


def feature_selection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 features that best tell the classes of the spam and the topic examples apart."""
    lines = read_lines_under(spark, data_dir, "libsvm_lines", "datasets/")
    lines = lines.filter(F.col("path").rlike("^datasets/(spam|topics)/train/"))
    examples = libsvm.parse_libsvm_lines(lines, keep_dataset=True)
    examples = examples.withColumn("dataset", F.split_part("dataset", F.lit("/"), F.lit(2)))
    ranked = select_features(examples, fs.fresh_dir(spark, "small-training-files"))
    return ranked.select("dataset", "feature", "n_present", "chi2", "new_feature")
