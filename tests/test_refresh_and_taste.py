import numpy as np
import pytest

from quern.operators import taste

RATED = "user_id int, item_id int, rating float"


@pytest.fixture(scope="module")
def small(spark):
    """Made-up factors of 12 items and ratings of 9 users; user 0 rated all but one item, item 99 is unknown."""
    random = np.random.default_rng(3)
    items = {i: random.normal(size=3) for i in range(12)}
    items[11] = items[10]  # equal predictions
    rated = {(u, int(i)): float(random.integers(1, 6)) for u in range(1, 8) for i in random.choice(12, 4, replace=False)}
    rated |= {(0, i): 3.0 for i in range(11)} | {(8, 99): 5.0, (1, 99): 5.0}
    factors = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in items.items()], "item_id int, factors array<double>")
    return items, rated, factors, spark.createDataFrame([(u, i, r) for (u, i), r in rated.items()], RATED)


def test_users_belong_to_what_they_like(spark):
    items = spark.createDataFrame([(1, 0), (2, 0), (3, 5), (4, 5)], "item_id int, taste_group int")
    rows = [(1, 1, 5.0), (1, 3, 4.0), (2, 1, 3.5), (2, 2, 3.5), (2, 4, 4.0), (3, 1, 3.9)]
    got = taste.group_users(spark.createDataFrame(rows, RATED), items).collect()
    assert sorted((r.user_id, r.taste_group, r.n) for r in got if r.user_id < 3) == [(1, 0, 2), (2, 5, 3)]
    assert [tuple(r) for r in got if r.user_id == 3] == [(3, None, 1)]
