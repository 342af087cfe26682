"""Vector literals to score, one per line.

Dense: ``[v1,…,vn]`` with at least one number. Sparse:
``(size,[i1,…],[v1,…])`` with 0-based, strictly ascending indices inside
``[0, size)`` and as many values as indices. Only one trailing carriage
return is removed; any other padding makes the line invalid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quern.functions.text import DECIMAL, NATURAL, fail_unless, strip_one_cr, try_cast

# These match the brackets only. Items are split and checked one by one: a
# pattern for a whole list would recurse once per item in Java.
DENSE_RE = r"^\[([^\[\]]+)\]\z"
SPARSE_RE = rf"^\(({NATURAL}),\[([^\[\]]*)\],\[([^\[\]]*)\]\)\z"

VECTOR_COLUMNS = ["path", "line_no", "value", "size", "indices", "values"]


def _split_list(text, item: str, cast: str):
    """The items of a list as numbers; those that don't match ``item`` are null."""
    return F.when(text == "", F.array().cast(f"array<{cast}>")).otherwise(
        F.transform(F.split(text, ",", -1), lambda x: F.when(x.rlike(rf"^{item}\z"), try_cast(x, cast)))
    )


def classify_vector_lines(lines: DataFrame) -> DataFrame:
    """Add ``valid``, ``size``, ``indices`` and ``values`` (null when invalid)."""
    text = F.col("_text")
    is_dense = text.rlike(DENSE_RE)
    is_sparse = text.rlike(SPARSE_RE)
    dense_vals = _split_list(F.regexp_extract(text, DENSE_RE, 1), DECIMAL, "double")
    sparse_size = try_cast(F.regexp_extract(text, SPARSE_RE, 1), "int")
    sparse_idx = _split_list(F.regexp_extract(text, SPARSE_RE, 2), NATURAL, "int")
    sparse_vals = _split_list(F.regexp_extract(text, SPARSE_RE, 3), DECIMAL, "double")
    df = (
        lines.withColumn("_text", strip_one_cr("value"))
        .withColumn(
            "size",
            F.when(is_dense, F.size(dense_vals)).when(is_sparse, sparse_size),
        )
        .withColumn(
            "indices",
            F.when(is_dense, F.sequence(F.lit(0), F.size(dense_vals) - 1)).when(is_sparse, sparse_idx),
        )
        .withColumn("values", F.when(is_dense, dense_vals).when(is_sparse, sparse_vals))
    )
    idx = F.col("indices")
    valid = (
        F.col("size").isNotNull()
        & (F.size(idx) == F.size("values"))
        & F.forall("values", lambda v: v.isNotNull())
        & F.forall(idx, lambda i: i.isNotNull() & (i >= 0) & (i < F.col("size")))
        & (F.array_sort(F.array_distinct(idx)) == idx)
    )
    df = df.withColumn("valid", F.coalesce(valid, F.lit(False)))
    return (
        df.withColumn("size", F.when(F.col("valid"), F.col("size")))
        .withColumn("indices", F.when(F.col("valid"), F.col("indices")))
        .withColumn("values", F.when(F.col("valid"), F.col("values")))
        .drop("_text")
    )


def parse_vector_lines(lines: DataFrame) -> DataFrame:
    """Valid vector literals as ``path, line_no, value, size, indices, values``."""
    return classify_vector_lines(lines).filter("valid").select(*VECTOR_COLUMNS)


def vector_line_rejects(lines: DataFrame) -> DataFrame:
    """Vector literal lines that do not parse, unchanged."""
    return classify_vector_lines(lines).filter(~F.col("valid")).select("path", "line_no", "value")


def require_vector_lines(lines: DataFrame, size: int | None = None) -> DataFrame:
    """Parsed vectors; the query fails, quoting the line, on a bad one or a wrong size."""
    df = classify_vector_lines(lines)
    ok = F.col("valid")
    message = "malformed vector line: "
    if size is not None:
        ok = ok & (F.col("size") == size)
        message = f"vector line is not a valid vector of size {size}: "
    return fail_unless(df, ok, F.concat(F.lit(message), F.col("value"))).select(*VECTOR_COLUMNS)
