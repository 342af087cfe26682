import pytest

from quern.plans import evaluation, logs
from tests.oracle import assert_same, duck

CASES = [
    (logs.filter_lines_containing, logs.FILTER_LINES_CONTAINING_SQL),
    (logs.count_matching_lines, logs.COUNT_MATCHING_LINES_SQL),
    (logs.line_profile_job, logs.LINE_PROFILE_JOB_SQL),
    (evaluation.model_accuracy, evaluation.MODEL_ACCURACY_SQL),
    (evaluation.model_mse, evaluation.MODEL_MSE_SQL),
    (evaluation.model_auc, evaluation.MODEL_AUC_SQL),
    (evaluation.model_roc_curve, evaluation.MODEL_ROC_CURVE_SQL),
    (evaluation.model_evaluation_report, evaluation.MODEL_EVALUATION_REPORT_SQL),
    (evaluation.model_class_report, evaluation.MODEL_CLASS_REPORT_SQL),
    (evaluation.margin_cutoff_report, evaluation.MARGIN_CUTOFF_REPORT_SQL),
]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, which, query, sql):
    data_dir = f"{data_root}/{which}"
    assert_same(query(spark, data_dir), duck(data_dir), sql)


def _trapezoid(points):
    pts = sorted(points, key=lambda p: -p[0])
    area = 0.0
    for (t0, f0, r0), (t1, f1, r1) in zip(pts, pts[1:]):
        area += (f1 - f0) * (r0 + r1) / 2
    return area


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_roc_area_equals_auc(spark, data_root, which):
    data_dir = f"{data_root}/{which}"
    auc = {r.model: r.auc for r in evaluation.model_auc(spark, data_dir).collect()}
    curve = evaluation.model_roc_curve(spark, data_dir).collect()
    for model, value in auc.items():
        pts = [(r.threshold, r.fpr, r.tpr) for r in curve if r.model == model]
        assert abs(_trapezoid(pts) - value) < 1e-9


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_binned_auc_and_curve(spark, data_root, which):
    data_dir = f"{data_root}/{which}"
    exact = {r.model: r for r in evaluation.model_auc(spark, data_dir).collect()}
    approx = {r.model: r for r in evaluation.approx_auc_binned(spark, data_dir).collect()}
    assert exact.keys() == approx.keys()
    exact_curve = {(r.model, r.threshold): (r.fpr, r.tpr) for r in evaluation.model_roc_curve(spark, data_dir).collect()}
    curve = evaluation.approx_roc_curve_binned(spark, data_dir).collect()
    for model, e in exact.items():
        a = approx[model]
        assert (a.n_pos, a.n_neg) == (e.n_pos, e.n_neg)
        assert abs(a.auc - e.auc) <= 0.005
        pts = [(r.threshold, r.fpr, r.tpr) for r in curve if r.model == model]
        assert len(pts) <= 1002
        for t, f, r in pts:
            assert exact_curve[(model, t)] == pytest.approx((f, r))
        assert abs(_trapezoid(pts) - e.auc) <= 0.005


def test_binned_auc_with_many_distinct_scores(spark):
    # Made-up scores with far more than 1,000 distinct values.
    import random

    rng = random.Random(5)
    rows = [("m", float(i % 2), rng.gauss(i % 2, 1.0)) for i in range(20000)]
    df = spark.createDataFrame(rows, "model string, label double, margin double")
    from quern.operators import evaluation as ev

    exact = ev.area_under_roc(df, ["model"], "margin").first().auc
    approx = ev.approx_area_under_roc(df, ["model"], "margin").first().auc
    assert abs(exact - approx) <= 0.005
    pts = ev.approx_roc_curve(df, ["model"], "margin").collect()
    assert len(pts) <= 1002
    # brute force over all pairs on a sample-free basis: rank statistic
    pos = sorted(m for _, y, m in rows if y == 1)
    neg = sorted(m for _, y, m in rows if y == 0)
    import bisect

    wins = sum(bisect.bisect_left(neg, p) + 0.5 * (bisect.bisect_right(neg, p) - bisect.bisect_left(neg, p)) for p in pos)
    assert exact == pytest.approx(wins / (len(pos) * len(neg)), abs=1e-12)


def test_auc_rejects_other_labels(spark):
    df = spark.createDataFrame([("m", 2.0, 0.5), ("m", 0.0, 0.1)], "model string, label double, margin double")
    from quern.operators import evaluation as ev

    with pytest.raises(Exception, match="labels 0 and 1"):
        ev.area_under_roc(df, ["model"], "margin").collect()


def test_calibration_bins_cover_rows_and_match_labels(spark, sf01):
    import pyarrow.parquet as pq

    got = evaluation.model_calibration_bins(spark, sf01).collect()
    table = pq.read_table(f"{sf01}/scored_examples.parquet").to_pylist()
    rows = [r for r in table if r["margin"] is not None]
    by_model = {}
    for g in got:
        by_model.setdefault(g.model, []).append(g)
    assert set(by_model) == {r["model"] for r in rows}
    for model, bins in by_model.items():
        mine = [r for r in rows if r["model"] == model]
        bins.sort(key=lambda b: b.bin)
        assert sum(b.n for b in bins) == len(mine) and len(bins) <= 10
        for a, b in zip(bins, bins[1:]):
            assert a.max_margin < b.min_margin
        for b in bins:
            inside = [r for r in mine if b.min_margin <= r["margin"] <= b.max_margin]
            assert len(inside) == b.n
            assert b.positive_rate == pytest.approx(sum(r["label"] for r in inside) / b.n)
