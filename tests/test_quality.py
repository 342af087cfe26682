import numpy as np
from quern.plans import quality
from tests.oracle import assert_same, duck


def test_rating_source_quality_matches_sql(spark, data_root):
    for which in ("sf0.01", "odd"):
        d = f"{data_root}/{which}"
        assert_same(quality.rating_source_quality(spark, d), duck(d), quality.RATING_SOURCE_QUALITY_SQL)
