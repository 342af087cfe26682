"""Substring filters and counts over text lines.

Needles are literal, case-sensitive substrings (``contains``), never
patterns, so ``+`` or ``.`` mean themselves. All counts for a set of needles
come from one aggregate, i.e. one scan of the lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quern.functions.text import strip_one_cr


def filter_contains(lines: DataFrame, needle: str, col: str = "value") -> DataFrame:
    """Rows whose ``col`` contains ``needle`` as literal text."""
    if needle == "":
        raise ValueError("needle must not be empty")
    return lines.filter(F.col(col).contains(needle))


def count_matching_lines(lines: DataFrame, needles: Sequence[str], col: str = "value") -> DataFrame:
    """One row per needle: ``needle, n_lines`` (lines, not occurrences), from a single scan."""
    if not needles:
        raise ValueError("at least one needle is needed")
    counts = lines.agg(
        *[F.count_if(F.col(col).contains(n)).alias(f"_n{i}") for i, n in enumerate(needles)]
    )
    pairs = F.array(
        *[F.struct(F.lit(n).alias("needle"), F.col(f"_n{i}").alias("n_lines")) for i, n in enumerate(needles)]
    )
    return counts.select(F.inline(pairs)).select("needle", F.col("n_lines").cast("bigint"))


def line_profile(lines: DataFrame, col: str = "value") -> DataFrame:
    """``lines_with_minus, lines_with_plus, text`` for ASCII '-' and '+', in one scan."""
    text = strip_one_cr(col)
    return lines.agg(
        F.count_if(text.contains("-")).alias("lines_with_minus"),
        F.count_if(text.contains("+")).alias("lines_with_plus"),
    ).select(
        "lines_with_minus",
        "lines_with_plus",
        profile_text(F.col("lines_with_minus"), F.col("lines_with_plus")).alias("text"),
    )


def profile_text(minus, plus):
    """``Lines with -: A, Lines with +: B`` with plain decimal counts."""
    return F.format_string("Lines with -: %d, Lines with +: %d", minus, plus)
