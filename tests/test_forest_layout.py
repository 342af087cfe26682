import random

from quern.operators import models


def test_forest_ignores_how_rows_arrive(spark):
    numbers = random.Random(2)
    rows = []
    for line in range(400):
        x = [numbers.random() for _ in range(5)]
        rows.append((line, float(x[0] + x[1] * x[2] + numbers.random() / 2 > 1), x))
    columns = "line_no int, label double, features array<double>"
    trained = []
    for parts in (1, 7):
        numbers.shuffle(rows)
        data = models.with_vectors(spark.createDataFrame(rows, columns).repartition(parts), keep=("line_no",))
        trained.append(models.train_forest_classifier(data, 2, num_trees=5))
    assert trained[0].toDebugString.split("\n", 1)[1] == trained[1].toDebugString.split("\n", 1)[1]
    assert len({tree.toDebugString.split("\n", 1)[1] for tree in trained[0].trees}) == 5
