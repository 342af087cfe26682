"""End-to-end batch jobs: read → split → train → evaluate → save → score.

Each job takes line DataFrames (``path, line_no, value``) and output paths,
and returns one result row ``metric, value, n, model_path, prediction_path``.
Paths in the result are the caller's; when ``root`` is given they are
written under it. An empty or missing model or prediction path skips that
step. Predictions already at their path are only replaced with ``replace``.
Parsed training rows are persisted once and released when the job
ends; the metric is computed before release.

The ``*_job`` functions taking ``(spark, data_dir)`` run each job on the
bundled datasets with its standard parameters.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quern.operators import evaluation as ev
from quern.operators import linear, models
from quern.operators.lines import line_profile
from quern.operators.partitioning import spread
from quern.operators.split import assign_split
from quern.sinks import fs
from quern.sinks.files import write_predictions
from quern.sinks.models import save_model
from quern.sources import labelled, libsvm, target, vector_literals
from quern.sources.tables import read_lines_under, read_table

RESULT_SCHEMA = "metric string, value double, n bigint, model_path string, prediction_path string"
SEED = 11


def _physical(root: str | None, path: str | None) -> str | None:
    if not path:
        return None
    return fs.join(root, path) if root else path


def _result(spark: SparkSession, metric: str, value, n: int, model_path: str | None, prediction_path: str | None) -> DataFrame:
    row = (metric, None if value is None else float(value), int(n), model_path or "", prediction_path or "")
    return spark.createDataFrame([row], RESULT_SCHEMA)


def _split_fit_score(
    spark: SparkSession,
    parsed: DataFrame,
    weights: tuple[float, ...],
    names: tuple[str, ...],
    fit_on: str,
    eval_on: str,
    fit: Callable[[DataFrame], object],
    evaluate: Callable[[object, DataFrame], tuple[float, int]],
    seed: int,
):
    data = spread(assign_split(parsed, weights, names, seed)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = fit(data.filter(F.col("split") == fit_on))
        value, n = evaluate(model, data.filter(F.col("split") == eval_on))
        return model, value, n
    finally:
        data.unpersist()


def _accuracy_of(model, rows: DataFrame) -> tuple[float, int]:
    r = ev.accuracy(models.predict(model, rows)).first()
    return (r["accuracy"], int(r["n"]))


def _mse_of(model, rows: DataFrame) -> tuple[float, int]:
    r = ev.mean_squared_error(models.predict(model, rows)).first()
    return (r["mse"], int(r["n"]))


def tree_classifier_run(
    spark: SparkSession,
    train_lines: DataFrame,
    predict_lines: DataFrame | None,
    model_path: str | None,
    prediction_path: str | None,
    num_classes: int = 3,
    impurity: str = "gini",
    max_depth: int = 5,
    max_bins: int = 32,
    delimiter: str = ",",
    seed: int = SEED,
    forest: dict | None = None,
    root: str | None = None,
    replace: bool = False,
) -> DataFrame:
    """Decision tree (or forest, given ``forest`` parameters) on label-last lines.

    80/10/10 split; accuracy on the validation tenth. A malformed training or
    scoring line fails the job, quoting it. Scoring drops each row's last field.
    """
    parsed = models.with_vectors(
        labelled.require_labelled_lines(train_lines, delimiter), keep=("path", "line_no")
    )
    parsed = models.with_class_labels(parsed, num_classes)

    def fit(rows):
        if forest:
            return models.train_forest_classifier(
                rows, num_classes, forest.get("num_trees", 20), forest.get("feature_subset_strategy", "auto"),
                impurity, max_depth, max_bins, seed,
            )
        return models.train_tree_classifier(rows, num_classes, impurity, max_depth, max_bins, seed)

    model, value, n = _split_fit_score(
        spark, parsed, (0.8, 0.1, 0.1), ("train", "validation", "test"), "train", "validation", fit, _accuracy_of, seed
    )
    if model_path:
        save_model(spark, model, _physical(root, model_path))
    if prediction_path and predict_lines is not None:
        score = models.with_vectors(labelled.parse_score_rows(predict_lines, delimiter), keep=("path", "line_no"))
        write_predictions(models.predict(model, score), _physical(root, prediction_path), replace=replace)
    return _result(spark, "accuracy", value, n, model_path, prediction_path)


def svm_run(
    spark: SparkSession,
    train_lines: DataFrame,
    predict_lines: DataFrame | None,
    model_path: str | None,
    prediction_path: str | None,
    iterations: int = 100,
    step_size: float = 1.0,
    reg: float = 0.01,
    label_offset: float = 0.0,
    seed: int = SEED,
    root: str | None = None,
    replace: bool = False,
) -> DataFrame:
    """Linear SVM on LibSVM lines: 60/40 split, fixed-step hinge training on the 60%,
    exact AUC of raw margins on the 40%, and margins for every vector line.

    Labels must be 0 or 1 after adding ``label_offset``.
    """
    parsed = libsvm.require_libsvm_lines(train_lines).withColumn("label", F.col("label") + float(label_offset))
    data = spread(assign_split(parsed, (0.6, 0.4), ("train", "test"), seed)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        dim = int(data.agg(F.max("size")).first()[0] or 0)
        trained = linear.fixed_step_train(
            data.filter(F.col("split") == "train").select("label", "indices", "values"),
            dim, loss=linear.HINGE, iterations=iterations, step_size=step_size, reg=reg,
        )
        model = linear.LinearWeightsModel(trained.weights, threshold=0.0)
        test = model.transform(data.filter(F.col("split") == "test").select("label", "indices", "values"))
        r = ev.area_under_roc(test, (), "margin").first()
        value, n = r["auc"], int(r["n_pos"] + r["n_neg"])
    finally:
        data.unpersist()
    if model_path:
        save_model(spark, model, _physical(root, model_path))
    if prediction_path and predict_lines is not None:
        vectors = vector_literals.require_vector_lines(predict_lines)
        write_predictions(model.transform(vectors), _physical(root, prediction_path), replace=replace, column="margin")
    return _result(spark, "auc", value, n, model_path, prediction_path)


def logistic_run(
    spark: SparkSession,
    train_lines: DataFrame,
    predict_lines: DataFrame | None,
    model_path: str | None,
    prediction_path: str | None,
    num_classes: int = 4,
    iterations: int = 100,
    label_offset: float = 0.0,
    seed: int = SEED,
    root: str | None = None,
    replace: bool = False,
) -> DataFrame:
    """Multinomial logistic regression on LibSVM lines: 60/40 split, accuracy on the 40%."""
    parsed = libsvm.require_libsvm_lines(train_lines).withColumn("label", F.col("label") + float(label_offset))
    width = int(parsed.agg(F.max("size")).first()[0] or 0)
    rows = models.with_vectors(parsed, width=width, keep=("path", "line_no"))
    model, value, n = _split_fit_score(
        spark, rows, (0.6, 0.4), ("train", "test"), "train", "test",
        lambda r: models.train_logistic(r, num_classes, iterations), _accuracy_of, seed,
    )
    if model_path:
        save_model(spark, model, _physical(root, model_path))
    if prediction_path and predict_lines is not None:
        vectors = models.with_vectors(vector_literals.require_vector_lines(predict_lines), width=model.numFeatures)
        write_predictions(models.predict(model, vectors), _physical(root, prediction_path), replace=replace)
    return _result(spark, "accuracy", value, n, model_path, prediction_path)


def tree_regressor_run(
    spark: SparkSession,
    train_lines: DataFrame,
    predict_lines: DataFrame | None,
    model_path: str | None,
    prediction_path: str | None,
    max_depth: int = 5,
    max_bins: int = 32,
    seed: int = SEED,
    root: str | None = None,
    replace: bool = False,
) -> DataFrame:
    """Regression tree on LibSVM lines: 70/30 split, mean squared error on the 30%."""
    parsed = libsvm.require_libsvm_lines(train_lines)
    width = int(parsed.agg(F.max("size")).first()[0] or 0)
    rows = models.with_vectors(parsed, width=width, keep=("path", "line_no"))
    model, value, n = _split_fit_score(
        spark, rows, (0.7, 0.3), ("train", "test"), "train", "test",
        lambda r: models.train_tree_regressor(r, max_depth, max_bins, seed), _mse_of, seed,
    )
    if model_path:
        save_model(spark, model, _physical(root, model_path))
    if prediction_path and predict_lines is not None:
        vectors = models.with_vectors(vector_literals.require_vector_lines(predict_lines), width=model.numFeatures)
        write_predictions(models.predict(model, vectors), _physical(root, prediction_path), replace=replace)
    return _result(spark, "mse", value, n, model_path, prediction_path)


def linear_regression_run(
    spark: SparkSession,
    train_lines: DataFrame,
    predict_lines: DataFrame | None,
    model_path: str | None,
    prediction_path: str | None,
    iterations: int = 100,
    step_size: float = 1.0,
    delimiter: str = ",",
    root: str | None = None,
    replace: bool = False,
) -> DataFrame:
    """Least squares by fixed-step gradient descent on label-first lines; MSE on the training rows."""
    parsed = target.require_target_lines(train_lines, delimiter).select("label", "features")
    data = spread(parsed).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        width = int(data.agg(F.max(F.size("features"))).first()[0] or 0)
        trained = linear.fixed_step_train(data, width, loss=linear.SQUARED, iterations=iterations, step_size=step_size)
        model = linear.LinearWeightsModel(trained.weights)
        r = ev.mean_squared_error(model.transform(data)).first()
        value, n = r["mse"], int(r["n"])
    finally:
        data.unpersist()
    if model_path:
        save_model(spark, model, _physical(root, model_path))
    if prediction_path and predict_lines is not None:
        vectors = vector_literals.require_vector_lines(predict_lines, size=len(trained.weights))
        write_predictions(model.transform(vectors), _physical(root, prediction_path), replace=replace)
    return _result(spark, "mse", value, n, model_path, prediction_path)


def line_profile_run(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """Hyphen and plus line counts of a set of text lines, with the profile text."""
    return line_profile(lines)


# The bundled datasets with each job's standard parameters.


def tree_classifier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    train = read_lines_under(spark, data_dir, "labelled_lines", "datasets/faults/train/")
    score = read_lines_under(spark, data_dir, "labelled_lines", "datasets/faults/score/")
    return tree_classifier_run(
        spark, train, score, "/out/models/tree", "/out/predictions/tree", root=fs.fresh_dir(spark, "tree-job")
    )


def forest_classifier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    train = read_lines_under(spark, data_dir, "labelled_lines", "datasets/faults/train/")
    score = read_lines_under(spark, data_dir, "labelled_lines", "datasets/faults/score/")
    return tree_classifier_run(
        spark, train, score, "/out/models/forest", "/out/predictions/forest",
        forest={"num_trees": 20, "feature_subset_strategy": "auto"}, root=fs.fresh_dir(spark, "forest-job"),
    )


def svm_job(spark: SparkSession, data_dir: str) -> DataFrame:
    train = read_lines_under(spark, data_dir, "libsvm_lines", "datasets/spam/train/")
    score = read_lines_under(spark, data_dir, "vector_lines", "datasets/spam/score/")
    return svm_run(spark, train, score, "/out/models/svm", "/out/predictions/svm", root=fs.fresh_dir(spark, "svm-job"))


def svm_job_label_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    train = read_lines_under(spark, data_dir, "libsvm_lines", "datasets/species/train/")
    return svm_run(
        spark, train, None, "/out/models/svm_species", "", label_offset=-1.0, root=fs.fresh_dir(spark, "svm-species-job")
    )


def logistic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    train = read_lines_under(spark, data_dir, "libsvm_lines", "datasets/topics/train/")
    score = read_lines_under(spark, data_dir, "vector_lines", "datasets/topics/score/")
    return logistic_run(
        spark, train, score, "/out/models/logistic", "/out/predictions/logistic", root=fs.fresh_dir(spark, "logistic-job")
    )


def tree_regressor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    train = read_lines_under(spark, data_dir, "libsvm_lines", "datasets/latency/train/")
    score = read_lines_under(spark, data_dir, "vector_lines", "datasets/latency/score/")
    return tree_regressor_run(
        spark, train, score, "/out/models/tree_regressor", "/out/predictions/tree_regressor",
        root=fs.fresh_dir(spark, "tree-regressor-job"),
    )


def linear_regression_job(spark: SparkSession, data_dir: str) -> DataFrame:
    train = read_lines_under(spark, data_dir, "target_lines", "datasets/energy/train/")
    score = read_lines_under(spark, data_dir, "vector_lines", "datasets/energy/score/")
    return linear_regression_run(
        spark, train, score, "/out/models/linear", "/out/predictions/linear", root=fs.fresh_dir(spark, "linear-job")
    )


def line_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return line_profile_run(spark, read_table(spark, data_dir, "log_lines").select("value"))


# Entry points over raw text files, as a job server would call them.


def _lines_or_none(spark: SparkSession, path: str | None) -> DataFrame | None:
    from quern.sources.tables import read_text_lines

    return read_text_lines(spark, path) if path else None


def tree_classifier_from_files(
    spark: SparkSession,
    train_path: str,
    predict_path: str | None,
    model_path: str | None,
    result_path: str | None,
    num_classes: int = 3,
    impurity: str = "gini",
    max_depth: int = 5,
    max_bins: int = 32,
    delimiter: str = ",",
    num_trees: int | None = None,
    feature_subset_strategy: str = "auto",
    replace: bool = False,
) -> DataFrame:
    """Tree (or, with ``num_trees``, forest) job on label-last text files."""
    from quern.sources.tables import read_text_lines

    forest = {"num_trees": num_trees, "feature_subset_strategy": feature_subset_strategy} if num_trees else None
    return tree_classifier_run(
        spark, read_text_lines(spark, train_path), _lines_or_none(spark, predict_path), model_path, result_path,
        num_classes, impurity, max_depth, max_bins, delimiter, forest=forest,
        replace=replace,
    )


def svm_from_files(
    spark: SparkSession, train_path: str, predict_path: str | None, model_path: str | None, result_path: str | None,
    iterations: int = 100, label_offset: float = 0.0,
    replace: bool = False,
) -> DataFrame:
    from quern.sources.tables import read_text_lines

    return svm_run(
        spark, read_text_lines(spark, train_path), _lines_or_none(spark, predict_path), model_path, result_path,
        iterations=iterations, label_offset=label_offset,
        replace=replace,
    )


def logistic_from_files(
    spark: SparkSession, train_path: str, predict_path: str | None, model_path: str | None, result_path: str | None,
    num_classes: int = 2, iterations: int = 100,
    replace: bool = False,
) -> DataFrame:
    from quern.sources.tables import read_text_lines

    return logistic_run(
        spark, read_text_lines(spark, train_path), _lines_or_none(spark, predict_path), model_path, result_path,
        num_classes=num_classes, iterations=iterations,
        replace=replace,
    )


def tree_regressor_from_files(
    spark: SparkSession, train_path: str, predict_path: str | None, model_path: str | None, result_path: str | None,
    max_depth: int = 5, max_bins: int = 32,
    replace: bool = False,
) -> DataFrame:
    from quern.sources.tables import read_text_lines

    return tree_regressor_run(
        spark, read_text_lines(spark, train_path), _lines_or_none(spark, predict_path), model_path, result_path,
        max_depth=max_depth, max_bins=max_bins,
        replace=replace,
    )


def linear_regression_from_files(
    spark: SparkSession, train_path: str, predict_path: str | None, model_path: str | None, result_path: str | None,
    iterations: int = 100, delimiter: str = ",", step_size: float = 1.0,
    replace: bool = False,
) -> DataFrame:
    from quern.sources.tables import read_text_lines

    return linear_regression_run(
        spark, read_text_lines(spark, train_path), _lines_or_none(spark, predict_path), model_path, result_path,
        iterations=iterations, step_size=step_size, delimiter=delimiter,
        replace=replace,
    )


def line_profile_from_files(spark: SparkSession, path: str) -> DataFrame:
    from quern.sources.tables import read_text_lines

    return line_profile_run(spark, read_text_lines(spark, path).select("value"))
