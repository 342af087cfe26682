"""Run a list of training requests on text files, with one outcome for each.

Lines are parsed once. The examples are checked before training, so a request
on bad data fails early and with the line at fault. A failed request neither
stops the others nor touches the model saved by an earlier one.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quern.plans import jobs
from quern.sinks import fs
from quern.sources import labelled, libsvm, target
from quern.sources.tables import read_text_lines

OUTCOME_SCHEMA = "request int, job string, directory string, status string, metric string, value double, error string"


@dataclass(frozen=True)
class TrainingRequest:
    """Train ``job`` (a key of ``JOBS``) on the files in ``directory``.

    Classes are checked after adding ``label_offset``, and the number of features
    if ``width`` is given.
    """

    request: int
    job: str
    directory: str
    label_offset: float = 0.0
    width: int | None = None


@dataclass(frozen=True)
class Job:
    """A job's training function, the reader that judges its lines, and its number of classes."""

    train: Callable[..., DataFrame]
    classify: Callable[[DataFrame], DataFrame]
    classes: int | None = None
    takes_offset: bool = False


JOBS = {
    "tree_classifier_job": Job(jobs.tree_classifier_run, labelled.classify_labelled_lines, classes=3),
    "linear_regression_job": Job(jobs.linear_regression_run, target.classify_target_lines),
    "svm_job": Job(jobs.svm_run, libsvm.classify_libsvm_lines, classes=2, takes_offset=True),
    "logistic_job": Job(jobs.logistic_run, libsvm.classify_libsvm_lines, classes=4, takes_offset=True),
    "tree_regressor_job": Job(jobs.tree_regressor_run, libsvm.classify_libsvm_lines),
}


def find_fault(rows: DataFrame, request: TrainingRequest) -> str | None:
    """What keeps lines read by the job's ``classify`` from being trained on: the first bad one, or no example."""
    job = JOBS[request.job]
    if "status" in rows.columns:
        rows = rows.filter("status <> 'skipped'").withColumn("valid", F.col("status") == "valid")
        width: Column = F.col("_max_index")
        fits = width <= F.lit(request.width)
    else:
        width = F.size("features")
        fits = width == F.lit(request.width)
    good = F.col("valid")
    if job.classes:
        good &= (F.col("label") + F.lit(request.label_offset)).isin([float(c) for c in range(job.classes)])
    if request.width is not None:
        good &= fits
    bad = F.when(~F.coalesce(good, F.lit(False)), F.struct("path", "line_no", "value"))
    found = rows.agg(F.count("*").alias("examples"), F.min(bad).alias("bad")).first()
    if found["bad"] is not None:
        return f"unusable line: {found['bad']['value']}"
    return None if found["examples"] else f"no examples in {request.directory}"


def _outcome(spark: SparkSession, request: TrainingRequest, files_root: str, models_root: str) -> tuple:
    job = JOBS[request.job]
    folder = fs.join(files_root, request.directory)
    if not fs.list_names(spark, folder):
        return ("failed", None, None, f"no examples in {request.directory}")
    rows = fs.written_once(job.classify(read_text_lines(spark, folder)), "examples")
    fault = find_fault(rows, request)
    if fault:
        return ("failed", None, None, fault)
    options = {"label_offset": request.label_offset} if job.takes_offset else {}
    model_path = fs.join(models_root, request.job, request.directory)
    result = job.train(spark, rows, None, model_path, None, **options).first()
    return ("done", result["metric"], result["value"], None)


def run_requests(
    spark: SparkSession, requests: Sequence[TrainingRequest], files_root: str, models_root: str, at_once: int = 4
) -> DataFrame:
    """Run each request on its directory under ``files_root`` and report whether it is done or failed.

    Training takes many short steps, so ``at_once`` requests share the cluster. Models are
    saved under ``models_root`` by job and directory. A request that cannot be trained for
    another reason, such as too few examples to split, fails with that reason.
    """
    unknown = {r.job for r in requests} - set(JOBS)
    if unknown:
        raise ValueError(f"unknown jobs: {', '.join(sorted(unknown))}")

    def run(request: TrainingRequest) -> tuple:
        try:
            outcome = _outcome(spark, request, files_root, models_root)
        except (PySparkException, ValueError) as error:
            outcome = ("failed", None, None, f"{request.directory}: {error}")
        return (request.request, request.job, request.directory, *outcome)

    with ThreadPoolExecutor(at_once) as pool:
        return spark.createDataFrame(list(pool.map(run, requests)), OUTCOME_SCHEMA)
