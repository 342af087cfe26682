"""Queries over service log lines (``log_lines``): substring filters, needle
counts and the one-line hyphen / plus profile.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quern.operators import lines as ops
from quern.sources.tables import read_table

# Needles counted by count_matching_lines, in output order.
DEFAULT_NEEDLES = ["-", "+", "ERROR", "retries=", "任务"]


def filter_lines_containing(spark: SparkSession, data_dir: str, needle: str = "+") -> DataFrame:
    """Log lines containing the literal ``needle``; path, line_no and value unchanged."""
    logs = read_table(spark, data_dir, "log_lines")
    return ops.filter_contains(logs, needle).select("path", "line_no", "value")


def count_matching_lines(spark: SparkSession, data_dir: str, needles: list[str] | None = None) -> DataFrame:
    """Per needle, the number of log lines that contain it, from one scan."""
    logs = read_table(spark, data_dir, "log_lines").select("value")
    return ops.count_matching_lines(logs, needles or DEFAULT_NEEDLES)


def line_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """``Lines with -: A, Lines with +: B`` over every log line, from one scan."""
    logs = read_table(spark, data_dir, "log_lines").select("value")
    return ops.line_profile(logs)


FILTER_LINES_CONTAINING_SQL = """
SELECT path, line_no, value FROM log_lines WHERE contains(value, '+')
"""

COUNT_MATCHING_LINES_SQL = """
SELECT n.needle, CAST(count(l.value) AS BIGINT) AS n_lines
FROM (VALUES ('-'), ('+'), ('ERROR'), ('retries='), ('任务')) n(needle)
LEFT JOIN log_lines l ON contains(l.value, n.needle)
GROUP BY n.needle
"""

LINE_PROFILE_JOB_SQL = """
SELECT CAST(count(*) FILTER (WHERE contains(value, '-')) AS BIGINT) AS lines_with_minus,
       CAST(count(*) FILTER (WHERE contains(value, '+')) AS BIGINT) AS lines_with_plus,
       'Lines with -: ' || count(*) FILTER (WHERE contains(value, '-'))
         || ', Lines with +: ' || count(*) FILTER (WHERE contains(value, '+')) AS text
FROM log_lines
"""
