import numpy as np
import pytest
from pyspark.sql import functions as F


def test_each_rating_line_is_split_once(spark, sf01):
    from quern.sources.ratings import parse_rating_lines
    from quern.sources.tables import read_table

    parsed = parse_rating_lines(read_table(spark, sf01, "rating_lines"))
    assert parsed._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1
