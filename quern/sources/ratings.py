"""Rating files: one ``user<d>item<d>rating`` line each.

The delimiter follows the file extension (``.csv`` a comma, ``.dat`` the two
characters ``::``, ``.tsv`` a tab). Each line is classified once; the valid
rows and the quarantine are two filters over the same classification, so
together they cover every input row exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quern.functions.text import (
    fail_unless,
    is_decimal,
    is_int32,
    java_trim,
    strip_one_cr,
    try_cast,
)

# File extension -> delimiter regex. All three match literally.
DELIMITERS = {"csv": ",", "dat": "::", "tsv": "\t"}

RATING_COLUMNS = ["path", "line_no", "user_id", "item_id", "rating"]


def _rating_value(text):
    """A rating field as a double: decimals, or NaN / Infinity with a sign."""
    t = java_trim(text)
    return (
        F.when(t.rlike(r"^[+-]?NaN\z"), F.lit(float("nan")))
        .when(t.rlike(r"^[+]?Infinity\z"), F.lit(float("inf")))
        .when(t.rlike(r"^-Infinity\z"), F.lit(float("-inf")))
        .when(is_decimal(t), try_cast(t, "double"))
    )


def classify_rating_lines(lines: DataFrame, delimiter: str | None = None) -> DataFrame:
    """Add ``user_id, item_id, rating`` and ``reason`` (null when the line is valid).

    ``delimiter`` forces one regex for every file; by default it is chosen
    from each path's extension. ``reason`` is ``'fields'`` when the line does
    not hold exactly three fields, else ``'number'`` when a field does not parse.
    """
    if delimiter is not None:
        regex = F.lit(delimiter)
    else:
        name = F.lower(F.col("path"))
        regex = F.lit(None).cast("string")
        for extension, d in DELIMITERS.items():
            regex = F.when(name.endswith("." + extension), F.lit(d)).otherwise(regex)
    # Generated rows are computed once; plain columns would split the text again wherever they are used.
    df = lines.select("*", F.explode(F.array(F.split(strip_one_cr("value"), regex))).alias("_fields"))
    f1, f2, f3 = (F.get(F.col("_fields"), F.lit(i)) for i in range(3))
    # Trailing empty fields don't count, so the third must be the last that isn't empty.
    three = (f3 != "") & F.forall(F.slice("_fields", 4, F.greatest(F.size("_fields"), F.lit(1))), lambda f: f == "")
    three = F.coalesce(three, F.lit(False))
    parsed = F.struct(
        F.when(three & is_int32(f1), try_cast(f1, "int")).alias("user_id"),
        F.when(three & is_int32(f2), try_cast(f2, "int")).alias("item_id"),
        F.when(three, _rating_value(f3)).alias("rating"),
        three.alias("_three"),
    )
    df = df.select(*lines.columns, F.inline(F.array(parsed)))
    numbers = F.col("user_id").isNotNull() & F.col("item_id").isNotNull() & F.col("rating").isNotNull()
    reason = F.when(~F.col("_three"), F.lit("fields")).when(~numbers, F.lit("number"))
    values = [F.when(numbers, F.col(c)).alias(c) for c in ("user_id", "item_id", "rating")]
    return df.select(*lines.columns, reason.alias("reason"), *values)


def parse_rating_lines(lines: DataFrame, delimiter: str | None = None) -> DataFrame:
    """Valid rating lines as ``path, line_no, user_id, item_id, rating``; repeats kept."""
    return classify_rating_lines(lines, delimiter).filter(F.col("reason").isNull()).select(*RATING_COLUMNS)


def rating_line_rejects(lines: DataFrame, delimiter: str | None = None) -> DataFrame:
    """Lines the rating parser rejects, with the stored text and the reason."""
    return (
        classify_rating_lines(lines, delimiter)
        .filter(F.col("reason").isNotNull())
        .select("path", "line_no", "value", "reason")
    )


def require_valid_ratings(lines: DataFrame, delimiter: str | None = None) -> DataFrame:
    """Parsed ratings that fail the query, quoting the line, on any bad line."""
    df = classify_rating_lines(lines, delimiter)
    checked = fail_unless(df, F.col("reason").isNull(), F.concat(F.lit("malformed rating line: "), F.col("value")))
    return checked.select(*RATING_COLUMNS)
