import math

import pytest
from pyspark.sql import functions as F

from quern.operators import models as mops
from quern.operators.split import assign_split
from quern.plans import jobs, models


def test_tree_predictions_follow_planted_rule(spark, sf01):
    rows = models.fault_score_rows(spark, sf01).collect()
    preds = {(r.path, r.line_no): r.prediction for r in models.tree_classifier_predictions(spark, sf01).collect()}
    assert len(preds) == len({(r.path, r.line_no) for r in rows})

    def planted(f):
        return 0.0 if f[0] <= 0.2 else (1.0 if f[2] < -0.5 else 2.0)

    hits = sum(preds[(r.path, r.line_no)] == planted(r.features) for r in rows)
    assert hits / len(rows) >= 0.93


def test_forest_of_one_tree_equals_the_tree(spark, sf01):
    rows = mops.with_vectors(models.fault_rows(spark, sf01))
    tree = mops.train_tree_classifier(rows, 3)
    forest = mops.train_forest_classifier(rows, 3, num_trees=1, feature_subset_strategy="all")
    a = mops.predict(tree, rows).select("prediction").collect()
    b = mops.predict(forest, rows).select("prediction").collect()
    assert a == b


def test_forest_and_logistic_quality(spark, sf01):
    forest = models.forest_classifier_predictions(spark, sf01).collect()
    assert sum(r.prediction == r.label for r in forest) / len(forest) >= 0.75
    logit = models.logistic_predictions(spark, sf01).collect()
    assert sum(r.prediction == r.label for r in logit) / len(logit) >= 0.5


def test_regression_tree_in_label_range(spark, sf01):
    labels = [r.label for r in models.latency_rows(spark, sf01).collect()]
    preds = models.tree_regressor_predictions(spark, sf01).collect()
    assert preds and all(min(labels) <= r.prediction <= max(labels) for r in preds)


def test_class_out_of_range_fails(spark):
    df = spark.createDataFrame([(3.0, [1.0]), (0.0, [2.0])], "label double, features array<double>")
    with pytest.raises(Exception, match="class label outside"):
        mops.train_tree_classifier(mops.with_vectors(df), 3)


def test_splits_are_reproducible_and_proportional(spark, sf01):
    a = models.split_train_validation_test(spark, sf01)
    b = models.split_train_validation_test(spark, sf01).repartition(7)
    assert a.exceptAll(b).count() == 0
    rows = a.collect()
    n = len(rows)
    for name, w in (("train", 0.8), ("validation", 0.1), ("test", 0.1)):
        share = sum(r.split == name for r in rows) / n
        assert abs(share - w) <= 3 * math.sqrt(w * (1 - w) / n)
    other = assign_split(
        a.select("path", "line_no"), (0.8, 0.1, 0.1), ("train", "validation", "test"), seed=12, col="other"
    )
    assert other.join(a, ["path", "line_no"]).filter(F.col("split") != F.col("other")).count() > 0
    tt = models.split_train_test(spark, sf01).collect()
    share = sum(r.split == "train" for r in tt) / len(tt)
    assert abs(share - 0.6) <= 3 / math.sqrt(len(tt))


def test_bin_edges(spark, sf01):
    edges = models.feature_bin_edges(spark, sf01).collect()
    rows = [r.features for r in models.fault_rows(spark, sf01).collect()]
    by_feature = {}
    for e in edges:
        by_feature.setdefault(e.feature, []).append((e.bin, e.threshold))
    assert set(by_feature) == set(range(6))
    for f, pts in by_feature.items():
        pts.sort()
        vals = sorted(r[f] for r in rows)
        ths = [t for _, t in pts]
        assert ths == sorted(set(ths)) and len(ths) <= 31
        assert all(vals[0] <= t <= vals[-1] for t in ths)
        if len(set(vals)) >= 32:
            m = len(ths)
            for k, t in enumerate(ths, 1):
                share = sum(v <= t for v in vals) / len(vals)
                assert abs(share - k / (m + 1)) <= 0.02


def test_jobs_meet_quality(spark, sf01):
    tree = jobs.tree_classifier_job(spark, sf01).first()
    assert tree.metric == "accuracy" and tree.value >= 0.93 and tree.model_path == "/out/models/tree"
    reg = jobs.tree_regressor_job(spark, sf01).first()
    assert reg.metric == "mse" and reg.n > 0
    lin = jobs.linear_regression_job(spark, sf01).first()
    assert lin.metric == "mse" and 3 < lin.value < 5
    species = jobs.svm_job_label_offset(spark, sf01).first()
    assert species.metric == "auc" and species.value >= 0.97 and species.prediction_path == ""


def test_svm_job_without_offset_fails_on_label_two(spark, sf01, scratch_dir):
    from quern.sources.tables import read_lines_under

    train = read_lines_under(spark, sf01, "libsvm_lines", "datasets/species/train/")
    with pytest.raises(Exception, match="labels 0 and 1"):
        jobs.svm_run(spark, train, None, "", "", iterations=2, root=scratch_dir)


def test_tree_job_fails_on_malformed_line(spark, sf01, scratch_dir):
    from quern.sources.tables import read_lines_under

    broken = read_lines_under(spark, sf01, "labelled_lines", "datasets/faults/broken/")
    with pytest.raises(Exception, match="malformed example line"):
        jobs.tree_classifier_run(spark, broken, None, "", "", root=scratch_dir)


@pytest.mark.parametrize("seed", [11, 1])
def test_regression_tree_finds_the_jumps_between_quantiles(spark, data_root, seed):
    from quern.sources.tables import read_lines_under

    train = read_lines_under(spark, data_root + "/sf0.1", "libsvm_lines", "datasets/latency/train/")
    result = jobs.tree_regressor_run(spark, train, None, "", "", seed=seed).first()
    assert result.n >= 1000 and result.value <= 1500


def test_refined_tree_tries_no_more_values_than_bins():
    from quern.operators.tree_thresholds import finer_values

    spread = [float(i) for i in range(33)]
    values = spread
    for _ in range(9):
        values = finer_values(values, [7.3, 7.4, 20.1, 31.9], spread, 32)
        assert len(values) <= 32 and values == sorted(set(values))
    assert min(abs((a + b) / 2 - 7.3) for a, b in zip(values, values[1:])) < 0.1


def test_very_wide_rows_stay_sparse(spark):
    rows = [(float(i % 2), 1_000_000, [i % 7, 999_000 + i % 2], [1.0, 2.0]) for i in range(60)]
    df = spark.createDataFrame(rows, "label double, size int, indices array<int>, values array<double>")
    data = mops.with_vectors(df)
    first = data.first().features
    assert (first.size, type(first).__name__) == (1_000_000, "SparseVector")
    model = mops.train_logistic(data, num_classes=2, iterations=5)
    assert all(r.prediction == r.label for r in mops.predict(model, data).collect())
    assert mops.with_vectors(df, width=8).first().features.indices.tolist() == [0]
