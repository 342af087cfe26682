import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quern.operators.feature_choice import rank_features
from quern.plans import selection
from quern.sources.libsvm import parse_libsvm_lines

SPARSE = "dataset string, label double, size int, indices array<int>, values array<double>"


def chi2_by_hand(rows):
    out = {}
    for feature in {i for _, entries in rows for i, v in entries.items() if v}:
        table = Counter((bool(entries.get(feature)), label) for label, entries in rows)
        side, label_rows = Counter(), Counter()
        for (present, label), n in table.items():
            side[present] += n
            label_rows[label] += n
        expected = {(p, c): side[p] * label_rows[c] / len(rows) for p in (True, False) for c in label_rows}
        out[feature] = (side[True], sum((table[cell] - e) ** 2 / e for cell, e in expected.items() if e))
    return out


def test_features_equal_a_count_by_hand_and_files_hold_the_best(spark, scratch_dir):
    rng = random.Random(3)
    sets = {}
    for name, classes in (("a", 2), ("b", 4), ("one class", 1)):
        rows = []
        for _ in range(120):
            label = float(rng.randrange(classes))
            here = {i: rng.choice([0.0, 1.0, 2.5, -1.0]) for i in range(12) if rng.random() < 0.2 + 0.1 * ((i + label) % 4)}
            rows.append((label, here | {20: 1.0}))
        sets[name] = [*rows, (0.0, {}), (0.0, {}), *rows[:9]]
    data = [(name, label, 30, sorted(e), [e[i] for i in sorted(e)]) for name, rows in sets.items() for label, e in rows]
    examples = spark.createDataFrame(data, SPARSE).repartition(3)
    got = selection.select_features(examples, scratch_dir + "/files", most=5).collect()
    for name, rows in sets.items():
        expected = chi2_by_hand(rows)
        mine = {r.feature: r for r in got if r.dataset == name}
        assert {f: r.n_present for f, r in mine.items()} == {f: n for f, (n, _) in expected.items()}
        assert all(mine[f].chi2 == pytest.approx(chi2, abs=1e-9) for f, (_, chi2) in expected.items())
        best = sorted(sorted(mine, key=lambda f: (-round(mine[f].chi2, 9), f))[:5])
        assert {f: r.new_feature for f, r in mine.items() if r.new_feature is not None} == {f: i for i, f in enumerate(best)}
        lines = spark.read.text(f"{scratch_dir}/files/dataset={name}").select(F.lit("x/y").alias("path"), F.lit(1).alias("line_no"), "value")
        written = Counter((r.label, tuple(r.indices), tuple(r["values"])) for r in parse_libsvm_lines(lines).collect())
        smaller = [(label, [(best.index(i), e[i]) for i in sorted(e) if i in best]) for label, e in rows]
        assert written == Counter((label, tuple(i for i, _ in e), tuple(v for _, v in e)) for label, e in smaller)


def test_no_examples_have_no_features(spark):
    assert rank_features(spark.createDataFrame([], SPARSE)).collect() == []


def test_every_learner_does_well_on_the_tables(spark, data_root):
    got = selection.model_selection_job(spark, f"{data_root}/sf0.1").collect()
    assert len(got) == 10 and sum(r.chosen for r in got) == 2
    for r in got:
        if r.dataset == "species" and r.n_validation >= 150:
            assert r.validation_accuracy >= 0.97, r
        if r.dataset == "churn" and r.candidate == "logistic":
            assert r.validation_accuracy >= 0.84, r
        if r.dataset == "churn" and r.chosen:
            assert r.test_accuracy >= 0.84, r
