"""Column expressions for reading delimited text the way the JVM's string
routines do, kept entirely inside Spark SQL so they run in the executors'
generated code rather than in Python.

Three conventions recur across every line format:

* one trailing carriage return is removed from a line before it is split;
* a split drops trailing empty fields (``String.split`` with limit 0);
* a number field is judged after trimming spaces and control characters
  (everything at or below U+0020), and must be a plain decimal: optional
  sign, digits with an optional fraction, optional exponent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters String.trim() removes: U+0000 through U+0020.
CONTROL_AND_SPACE = "".join(chr(code) for code in range(0x21))

# A decimal number: optional sign, digits with optional fraction (or a bare
# fraction), optional exponent. Anchored with \z so a trailing newline never
# slips through the way it would with $.
DECIMAL = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
DECIMAL_RE = rf"^{DECIMAL}\z"
# Signed decimal integer, at most ten digits, so a range check on bigint is exact.
INT_RE = r"^[+-]?0*[0-9]{1,10}\z"
# Non-negative integer of at most ten digits (LibSVM indices, vector sizes).
NATURAL = r"0*[0-9]{1,10}"

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_one_cr(c: Column | str) -> Column:
    """The line without one trailing carriage return."""
    c = col_of(c)
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def java_trim(c: Column | str) -> Column:
    """Trim spaces and control characters from both ends."""
    return F.btrim(col_of(c), F.lit(CONTROL_AND_SPACE))


def split_fields(c: Column | str, delimiter_regex: str) -> Column:
    """Split on a regex delimiter and drop trailing empty fields.

    A line that is empty after dropping gives an empty array, never ``[""]``.
    """
    c = col_of(c)
    stripped = F.regexp_replace(c, f"(?:{delimiter_regex})+\\z", "")
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(
        F.split(stripped, delimiter_regex)
    )


def is_decimal(c: Column | str) -> Column:
    """True when the trimmed text is a plain decimal number."""
    return java_trim(c).rlike(DECIMAL_RE)


def to_double(c: Column | str) -> Column:
    """The trimmed text as a double; only call on text that passed is_decimal."""
    return try_cast(java_trim(c), "double")


def is_int32(c: Column | str) -> Column:
    """True for an optional sign and ASCII digits only, within the 32-bit range."""
    c = col_of(c)
    # Cast only text the pattern accepted: a failing cast is far slower than a regex.
    as_long = F.when(c.rlike(INT_RE), c.cast("bigint"))
    return F.coalesce(as_long.between(INT_MIN, INT_MAX), F.lit(False))


def dataset_of(path: Column | str) -> Column:
    """The directory part of a path, up to and including its last '/'."""
    return F.regexp_extract(col_of(path), r"^(.*/)", 1)


def try_cast(c: Column | str, type_name: str) -> Column:
    """Cast that yields null instead of failing, in any ANSI setting."""
    return col_of(c).try_cast(type_name)


def fail_unless(df, ok: Column, message: Column):
    """Rows of ``df``, failing the query on the first row where ``ok`` is not true.

    The check is a filter, so projections that drop columns cannot prune it away.
    """
    return df.filter(F.when(F.coalesce(ok, F.lit(False)), F.lit(True)).otherwise(F.raise_error(message)))
