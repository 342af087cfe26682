"""Comma-separated examples with the class label in the last field.

Classes arrive 1-based and are shifted by ``label_offset`` (default -1) to
the 0-based classes the classifiers expect. Scoring files share the shape
but their last field is a placeholder that is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quern.functions.text import fail_unless, is_decimal, split_fields, strip_one_cr, to_double


def classify_labelled_lines(lines: DataFrame, delimiter: str = ",", label_offset: float = -1.0) -> DataFrame:
    """Add ``valid``, ``label`` and ``features`` (both null when invalid)."""
    fields = F.col("_fields")
    valid = (F.size(fields) >= 2) & F.forall(fields, lambda f: is_decimal(f))
    n = F.size(fields)
    return (
        lines.withColumn("_fields", split_fields(strip_one_cr("value"), delimiter))
        .withColumn("valid", F.coalesce(valid, F.lit(False)))
        .withColumn(
            "features",
            F.when(F.col("valid"), F.transform(F.slice(fields, 1, n - 1), lambda f: to_double(f))),
        )
        .withColumn("label", F.when(F.col("valid"), to_double(F.element_at(fields, -1)) + F.lit(float(label_offset))))
        .drop("_fields")
    )


def parse_labelled_lines(lines: DataFrame, delimiter: str = ",", label_offset: float = -1.0) -> DataFrame:
    """Valid label-last lines as ``path, line_no, label, features``; repeats kept."""
    return (
        classify_labelled_lines(lines, delimiter, label_offset)
        .filter("valid")
        .select("path", "line_no", "label", "features")
    )


def labelled_line_rejects(lines: DataFrame, delimiter: str = ",") -> DataFrame:
    """Label-last lines that do not parse, unchanged."""
    return classify_labelled_lines(lines, delimiter).filter(~F.col("valid")).select("path", "line_no", "value")


def require_labelled_lines(lines: DataFrame, delimiter: str = ",", label_offset: float = -1.0) -> DataFrame:
    """Parsed label-last lines; the query fails, quoting the line, on a bad one.

    Lines that ``classify_labelled_lines`` has read already are taken as they are.
    """
    df = lines if "valid" in lines.columns else classify_labelled_lines(lines, delimiter, label_offset)
    checked = fail_unless(df, F.col("valid"), F.concat(F.lit("malformed example line: "), F.col("value")))
    return checked.select("path", "line_no", "label", "features")


def parse_score_rows(lines: DataFrame, delimiter: str = ",", drop_last: bool = True) -> DataFrame:
    """Rows to score: the raw line plus its features.

    With ``drop_last`` the final field, a placeholder for the label, is
    dropped whatever it holds. A line that does not parse fails the query
    with an error quoting it.
    """
    fields = F.col("_fields")
    n = F.size(fields)
    ok = (n >= (2 if drop_last else 1)) & F.forall(fields, lambda f: is_decimal(f))
    kept = F.slice(fields, 1, n - 1) if drop_last else fields
    df = lines.withColumn("_fields", split_fields(strip_one_cr("value"), delimiter))
    checked = fail_unless(df, ok, F.concat(F.lit("malformed scoring line: "), F.col("value")))
    return checked.withColumn("features", F.transform(kept, lambda f: to_double(f))).select(
        "path", "line_no", "value", "features"
    )
