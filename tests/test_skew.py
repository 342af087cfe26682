import random

import pytest

from quern.operators.skew import feature_distances
from quern.plans.skew import scoring_skew_job

SCHEMA = "dataset string, scored boolean, size int, indices array<int>, values array<double>"


def by_hand(rows):
    out = {}
    for dataset in {r[0] for r in rows}:
        own = [r for r in rows if r[0] == dataset]
        for f in range(max(r[2] for r in own)):
            sides = [[dict(zip(r[3], r[4], strict=True)).get(f, 0.0) for r in own if r[1] == scored] for scored in (False, True)]
            means = [sum(s) / len(s) if s else None for s in sides]
            ks = None
            if all(sides):
                ks = max(abs(sum(v <= t for v in sides[0]) / len(sides[0]) - sum(v <= t for v in sides[1]) / len(sides[1])) for t in sides[0] + sides[1])
            out[dataset, f] = (len(sides[0]), len(sides[1]), *means, ks)
    return out


def test_distances_equal_a_full_comparison(spark):
    rng = random.Random(4)
    rows = []
    for dataset in ("a", "b"):
        for _ in range(150):
            places = sorted(rng.sample(range(6), rng.randrange(6)))
            values = [rng.choice([0.0, -1.0, 1.0, rng.gauss(0, 2)]) for _ in places]
            rows.append((dataset, rng.random() < 0.3, rng.choice([6, 8]), places, values))
    rows += [("only training", False, 2, [1], [5.0]), ("empty", True, 0, [], [])]
    got = {(r.dataset, r.feature): tuple(r)[2:] for r in feature_distances(spark.createDataFrame(rows, SCHEMA)).collect()}
    expected = by_hand(rows)
    assert got.keys() == expected.keys()
    for key, values in expected.items():
        assert got[key] == pytest.approx(values)


def test_every_dataset_is_compared(spark, odd):
    rows = scoring_skew_job(spark, odd).collect()
    assert {r.dataset for r in rows} == {"faults", "energy", "spam", "topics", "latency"}
    assert len({(r.dataset, r.feature) for r in rows}) == len(rows)
    assert all(0 <= r.ks <= 1 for r in rows)


def test_rows_are_read_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    rows = [("a", k % 3 == 0, 4, [k % 4], [float(k)]) for k in range(90)]
    found = feature_distances(spark.createDataFrame(rows, SCHEMA).mapInArrow(count, SCHEMA)).collect()
    assert len(found) == 4 and seen.value == len(rows)
