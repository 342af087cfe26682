"""LibSVM lines: ``label i:v i:v …`` with 1-based, strictly ascending indices.

Blank lines and ``#`` comments are skipped. A dataset's vector size is the
largest index among its valid lines; it is found with one aggregate per
dataset directory and attached with a size-checked broadcast join, so no
window ever gathers a whole dataset into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quern.functions.text import DECIMAL, NATURAL, dataset_of, fail_unless, is_decimal, java_trim, to_double, try_cast
from quern.operators.joins import attach_small
from quern.sinks.fs import written_once

TOKEN_RE = rf"^{NATURAL}:{DECIMAL}\z"

LIBSVM_COLUMNS = ["path", "line_no", "label", "size", "indices", "values"]


def classify_libsvm_lines(lines: DataFrame) -> DataFrame:
    """Add ``status`` ('valid', 'skipped', 'rejected'), ``label``, ``indices`` and ``values``."""
    trimmed = java_trim("value")
    tokens = F.split(F.col("_trimmed"), " ")
    pairs = F.filter(F.slice(tokens, 2, F.greatest(F.size(tokens) - 1, F.lit(0))), lambda t: t != "")
    idx = F.transform(F.col("_pairs"), lambda t: try_cast(F.substring_index(t, ":", 1), "int"))
    vals = F.transform(F.col("_pairs"), lambda t: try_cast(F.substring_index(t, ":", -1), "double"))
    tokens_ok = F.forall(F.col("_pairs"), lambda t: t.rlike(TOKEN_RE))
    ascending = F.forall(F.col("_idx"), lambda i: i.isNotNull() & (i >= 1)) & (
        F.array_sort(F.array_distinct(F.col("_idx"))) == F.col("_idx")
    )
    valid = is_decimal(F.get(tokens, 0)) & tokens_ok & ascending
    skipped = (F.col("_trimmed") == "") | F.col("_trimmed").startswith("#")
    df = (
        lines.withColumn("_trimmed", trimmed)
        .withColumn("_pairs", pairs)
        .withColumn("_idx", F.when(tokens_ok, idx))
        .withColumn(
            "status",
            F.when(skipped, F.lit("skipped")).when(F.coalesce(valid, F.lit(False)), F.lit("valid")).otherwise(F.lit("rejected")),
        )
    )
    is_valid = F.col("status") == "valid"
    return (
        df.withColumn("label", F.when(is_valid, to_double(F.get(tokens, 0))))
        .withColumn("indices", F.when(is_valid, F.transform("_idx", lambda i: i - 1)))
        .withColumn("values", F.when(is_valid, vals))
        .withColumn("_max_index", F.when(is_valid, F.coalesce(F.array_max("_idx"), F.lit(0))))
        .drop("_trimmed", "_pairs", "_idx")
    )


def with_dataset_size(parsed: DataFrame) -> DataFrame:
    """Attach ``size`` = the largest 1-based index over each dataset's valid lines."""
    sizes = parsed.groupBy("dataset").agg(F.max("_max_index").cast("int").alias("size"))
    return attach_small(parsed, sizes, ["dataset"])


def parse_libsvm_lines(lines: DataFrame, keep_dataset: bool = False) -> DataFrame:
    """Valid LibSVM lines as ``path, line_no, label, size, indices, values``.

    ``indices`` are 0-based; labels are as written. ``size`` is per dataset
    directory, the largest 1-based index among its valid lines.
    """
    valid = (
        classify_libsvm_lines(lines)
        .filter(F.col("status") == "valid")
        .withColumn("dataset", dataset_of("path"))
        .select("dataset", "path", "line_no", "label", "indices", "values", "_max_index")
    )
    out = with_dataset_size(valid)
    cols = (["dataset"] if keep_dataset else []) + LIBSVM_COLUMNS
    return out.select(*cols)


def libsvm_line_rejects(lines: DataFrame) -> DataFrame:
    """LibSVM lines that are neither valid nor skippable, unchanged."""
    return classify_libsvm_lines(lines).filter(F.col("status") == "rejected").select("path", "line_no", "value")


def require_libsvm_lines(lines: DataFrame) -> DataFrame:
    """Parsed LibSVM lines with per-dataset size; the query fails, quoting the line, on a bad one.

    The sizes take a pass of their own, so the lines are parsed once and written. Those
    that ``classify_libsvm_lines`` has read already are taken as they are.
    """
    df = lines if "status" in lines.columns else written_once(classify_libsvm_lines(lines), "examples")
    checked = fail_unless(
        df.filter(F.col("status") != "skipped"), F.col("status") == "valid", F.concat(F.lit("malformed LibSVM line: "), F.col("value"))
    ).withColumn("dataset", dataset_of("path"))
    out = with_dataset_size(checked.select("dataset", "path", "line_no", "label", "indices", "values", "_max_index"))
    return out.select(*LIBSVM_COLUMNS)
