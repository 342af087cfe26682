import hashlib
import math

import numpy as np
import pytest

from quern.llm.centroids import cluster_vectors


def by_hand(rows, count=16, rounds=3):
    kept = [
        (i, [math.floor(64 * x) for x in v])
        for i, v in rows
        if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)
    ]

    def name(i):
        return hashlib.sha256(f"1:{'' if i is None else i}".encode()).hexdigest()

    centroids = [v for _, v in sorted(kept, key=lambda r: name(r[0]))[:count]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        near = [nearest(v)[1] for _, v in kept]
        for k in set(near):
            own = [v for (_, v), n in zip(kept, near, strict=True) if n == k]
            centroids[k] = [sum(column) // len(own) for column in zip(*own, strict=True)]
    found = [(i, *nearest(v)) for i, v in kept]
    return [
        (
            i, k, d, sum(e for _, e, m in found if m == k), sum(e for _, e, _ in found),
            hashlib.sha256(",".join(map(str, centroids[k])).encode()).hexdigest(),
        )
        for i, d, k in found
    ]


def table(spark, rows):
    return spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, cluster string")


def test_clusters_equal_plain_arithmetic(spark):
    rng = np.random.default_rng(3)
    rows = [(i, (rng.normal(size=64) * rng.choice([0.1, 1, 50])).tolist()) for i in range(120)]
    rows += rows[:4]  # repeated rows
    rows += [(200, [0.0] * 64), (None, [-1.0] * 64), (201, [1 / 64] * 64)]
    unusable = [(300, None), (301, []), (302, [1.0] * 63), (303, [None] + [1.0] * 63), (304, [math.nan] + [1.0] * 63), (305, [math.inf] * 64)]
    got = cluster_vectors(table(spark, rows + unusable).repartition(7)).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, by_hand(rows)))


def test_fewer_vectors_than_centroids_and_none(spark):
    rows = [(1, [0.5] * 64), (2, [0.5] * 64), (3, [-0.5] * 64)]
    assert sorted(map(tuple, cluster_vectors(table(spark, rows)).collect())) == sorted(by_hand(rows))
    assert cluster_vectors(table(spark, [])).collect() == []


def test_components_too_large_for_exact_distances_are_an_error(spark):
    with pytest.raises(Exception, match="vector component"):
        cluster_vectors(table(spark, [(1, [1e30] * 64)]))
