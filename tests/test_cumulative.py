import math

import pytest
from pyspark.sql import functions as F

from quern.operators.cumulative import bucket_index, sums_below

CUTS = [-math.inf, -1.0, 0.0, 0.5, 0.75, 2.0, 7.0, 8.5, math.inf]


@pytest.mark.parametrize("n", range(len(CUTS) + 1))
def test_bucket_counts_the_cuts_up_to_a_score(spark, n):
    scores = [*CUTS, -3.0, -0.0, 0.6, 7.5, 1e300, math.nan]
    rows = spark.createDataFrame([(s, CUTS[:n]) for s in scores], "score double, cuts array<double>")
    got = [r[0] for r in rows.select(bucket_index(F.col("score"), "cuts", len(CUTS))).collect()]
    assert got == [sum(c <= s or math.isnan(s) for c in CUTS[:n]) for s in scores]


def test_bucket_of_missing_scores_and_cuts(spark):
    rows = spark.createDataFrame([(None, [1.0]), (1.0, None)], "score double, cuts array<double>")
    assert [r[0] for r in rows.select(bucket_index(F.col("score"), "cuts", 1)).collect()] == [0, None]


def test_a_score_is_not_compared_with_every_cut(spark):
    rows = spark.createDataFrame([("a", 1.0, 1)], "kind string, score double, n long")
    plan = sums_below(rows, ["kind"], "score", ["n"])._jdf.queryExecution().optimizedPlan().toString()
    assert "aggregate(" in plan and "filter(_cuts" not in plan


def test_sums_below_in_many_buckets(spark):
    rows = [("a", float(k * 7 % 1000), k % 5) for k in range(1000)] + [("b", 1.0, 4), ("b", None, 2), (None, 1.0, 3)]
    table = spark.createDataFrame(rows, "kind string, score double, n long")
    got = {(r.kind, r.score): r.n_below for r in sums_below(table, ["kind"], "score", ["n"]).collect()}
    below, so_far = {}, 0
    for _, score, n in sorted(rows[:1000], key=lambda r: r[1]):
        below["a", score], so_far = so_far, so_far + n
    assert got == below | {("b", None): 0, ("b", 1.0): 2, (None, 1.0): None}
