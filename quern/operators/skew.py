"""How far apart two samples of sparse vectors are, feature by feature."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quern.operators.cumulative import sums_below
from quern.sinks.fs import fresh_dir

FEATURE = ["dataset", "feature"]
#: Stands for a row's size among its entries, so that rows and values are counted in one pass.
_SIZE = -1


def feature_distances(rows: DataFrame) -> DataFrame:
    """``dataset, feature, train_rows, score_rows, train_mean, score_mean, ks``.

    ``rows`` has ``dataset``, ``scored`` (false: training rows, true: rows to
    score), ``size``, ``indices`` and ``values``. An entry that a row doesn't list
    is zero. Zeros are never written out: their number is what a feature's other
    values leave of all rows. ``ks`` is the largest gap between the shares of both
    sides at or below any value. Means and ``ks`` are null where a side has no rows.
    """
    rows = rows.withColumn("side", F.when(F.col("scored"), "score").otherwise("train"))
    sides = ["train", "score"]
    entries = F.filter(F.arrays_zip("indices", "values"), lambda e: e["values"] != 0)
    entries = F.transform(entries, lambda e: F.struct(e["indices"].alias("feature"), e["values"].alias("value")))
    size = F.struct(F.lit(_SIZE).alias("feature"), F.col("size").cast("double").alias("value"))
    # equal values of a feature are counted before they are shuffled, and kept, as several steps need them
    found = (
        rows.select("dataset", "side", F.inline(F.concat(entries, F.array(size))))
        .groupBy(*FEATURE, "value")
        .agg(*[F.count_if(F.col("side") == s).alias(s) for s in sides])
    )
    path = fresh_dir(rows.sparkSession, "value-counts")
    found.write.parquet(path)
    found = rows.sparkSession.read.parquet(path)
    counts = found.filter(F.col("feature") != _SIZE)
    totals = found.filter(F.col("feature") == _SIZE).groupBy("dataset").agg(
        *[F.sum(s).alias(f"{s}_rows") for s in sides], F.max("value").cast("int").alias("width")
    )
    features = totals.filter("width > 0").withColumn("feature", F.explode(F.sequence(F.lit(0), F.col("width") - 1)))
    sums = counts.groupBy(*FEATURE).agg(
        *[F.sum(s).alias(f"{s}_listed") for s in sides], *[F.sum(F.col(s) * F.col("value")).alias(f"{s}_sum") for s in sides]
    )
    known = features.join(sums, FEATURE, "left").fillna(0)
    zeros = known.select(
        *FEATURE, F.lit(0.0).alias("value"), *[(F.col(f"{s}_rows") - F.col(f"{s}_listed")).alias(s) for s in sides]
    )
    upto = sums_below(counts.unionByName(zeros), FEATURE, "value", sides)
    share = {s: (F.col(f"{s}_below") + F.col(s)) / F.col(f"{s}_rows") for s in sides}
    gap = F.when((F.col("train_rows") > 0) & (F.col("score_rows") > 0), F.abs(share["train"] - share["score"]))
    gaps = upto.join(totals, "dataset").groupBy(*FEATURE).agg(F.max(gap).alias("ks"))
    means = [F.when(F.col(f"{s}_rows") > 0, F.col(f"{s}_sum") / F.col(f"{s}_rows")).alias(f"{s}_mean") for s in sides]
    return known.join(gaps, FEATURE).select(*FEATURE, "train_rows", "score_rows", *means, "ks")
