import pytest
from pyspark.sql import functions as F

from quern.operators import models as ops
from quern.operators import similar
from quern.operators.tree_rules import leaf_of, tree_splits
from quern.plans import models


def test_similar_items_without_common_users(spark):
    rows = spark.createDataFrame([(1, 5, 4.0), (2, 6, 3.0)], "user_id int, item_id int, rating double")
    assert similar.similar_items(rows).count() == 0
    assert similar.similar_items(rows.limit(0)).count() == 0


def test_similar_items_cost_follows_common_pairs(spark):
    # two ratings a user: comparing all items over all users would take hours
    user, n = F.col("id"), 60_000
    rows = spark.range(600_000).select(
        user.cast("int").alias("user_id"),
        F.explode(F.array((user % n).cast("int"), ((user + 1) % n).cast("int"))).alias("item_id"),
        F.lit(4.0).alias("rating"),
    )
    found = similar.similar_items(rows)
    step = F.abs(F.col("item_id") - F.col("similar_item_id"))
    right = step.isin(1, n - 1) & (F.round("similarity", 9) == 0.5) & (F.col("n_common") == 10)
    assert found.agg(F.count("*"), F.count_if(right), F.count_distinct("item_id")).first() == (2 * n, 2 * n, n)


def test_tree_nodes_hold_the_training_rows(spark, sf01):
    nodes = {r.node: r for r in models.tree_explain_job(spark, sf01).collect()}
    rows = models.fault_rows(spark, sf01)
    assert nodes[1].n == rows.count() and max(nodes) <= 63
    leaves = [r for r in nodes.values() if r.feature is None]
    for r in nodes.values():
        if r.feature is not None:
            assert r.n == nodes[2 * r.node].n + nodes[2 * r.node + 1].n
    assert sum(r.correct for r in leaves) >= 0.93 * nodes[1].n

    model = models.fault_tree(spark, sf01)
    predicted = ops.predict(model, rows.withColumns({"leaf": leaf_of(tree_splits(model)), "features": ops.to_ml_vector("features")}))
    found = predicted.groupBy("leaf").agg(F.collect_set("prediction").alias("p"), F.count("*").alias("n")).collect()
    assert {r.leaf: (r.p, r.n) for r in found} == {r.node: ([r.prediction], r.n) for r in leaves}
