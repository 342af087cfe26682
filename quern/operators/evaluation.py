"""Evaluation metrics over scored rows: accuracy, mean squared error, area
under the ROC curve and ROC points, grouped by any key (a model name) or global.

All metrics are aggregates with map-side partial aggregation. ROC sums in
score order use the bucketed running sums of ``cumulative``; the binned
variants reduce each group to at most ``max_bins`` rows before any window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quern.operators.cumulative import bucket_index, sums_below
from quern.operators.joins import attach_small


def accuracy(scored: DataFrame, group_cols: Sequence[str] = (), label: str = "label", prediction: str = "prediction") -> DataFrame:
    """``n`` and ``accuracy``: share of rows whose prediction equals the label exactly."""
    hit = (F.col(prediction) == F.col(label)).cast("double")
    return scored.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("n"), F.avg(hit).alias("accuracy"))


def mean_squared_error(scored: DataFrame, group_cols: Sequence[str] = (), label: str = "label", prediction: str = "prediction") -> DataFrame:
    """``n`` and ``mse``: mean of (label − prediction)², without a root."""
    err = F.pow(F.col(label) - F.col(prediction), 2)
    return scored.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("n"), F.avg(err).alias("mse"))


ALL = "_all"


def _keyed(scored: DataFrame, group_cols: Sequence[str]) -> tuple[DataFrame, list[str], bool]:
    """Give ungrouped input a constant group key, so every path joins on keys."""
    if group_cols:
        return scored, list(group_cols), False
    return scored.withColumn(ALL, F.lit(0)), [ALL], True


def binary_label(label: str = "label") -> F.Column:
    """1 for label 1, 0 for label 0; any other label fails the query."""
    c = F.col(label)
    return (
        F.when(c == 1, F.lit(1))
        .when(c == 0, F.lit(0))
        .otherwise(F.raise_error(F.concat(F.lit("ROC needs labels 0 and 1, got: "), c.cast("string"))).cast("int"))
    )


def score_counts(scored: DataFrame, group_cols: Sequence[str], score: str, label: str = "label") -> DataFrame:
    """Positive and negative counts per (group, distinct score); null scores are left out."""
    y = binary_label(label)
    return (
        scored.filter(F.col(score).isNotNull())
        .groupBy(*group_cols, score)
        .agg(F.sum(y).cast("bigint").alias("pos"), F.sum(1 - y).cast("bigint").alias("neg"))
    )


def _class_totals(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return counts.groupBy(*group_cols).agg(
        F.sum("pos").cast("bigint").alias("n_pos"), F.sum("neg").cast("bigint").alias("n_neg")
    )


def _auc_from_counts(counts_below: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """AUC = Σ pos·(neg_below + neg/2) / (P·N), ties counting half."""
    return counts_below.groupBy(*group_cols).agg(
        F.sum("pos").cast("bigint").alias("n_pos"),
        F.sum("neg").cast("bigint").alias("n_neg"),
        F.sum(F.col("pos").cast("double") * (F.col("neg_below") + F.col("neg") / 2.0)).alias("_area"),
    ).select(
        *group_cols,
        "n_pos",
        "n_neg",
        F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), F.col("_area") / (F.col("n_pos") * F.col("n_neg"))).alias("auc"),
    )


def area_under_roc(scored: DataFrame, group_cols: Sequence[str] = (), score: str = "margin", label: str = "label") -> DataFrame:
    """Exact AUC per group: ``n_pos, n_neg, auc`` (auc null when a class is absent)."""
    scored, keys, synthetic = _keyed(scored, group_cols)
    counts = score_counts(scored, keys, score, label)
    below = sums_below(counts, keys, score, ["pos", "neg"])
    out = _auc_from_counts(below, keys)
    return out.drop(ALL) if synthetic else out


def roc_curve(scored: DataFrame, group_cols: Sequence[str] = (), score: str = "margin", label: str = "label") -> DataFrame:
    """ROC points at every distinct score, plus the origin at threshold +Infinity.

    fpr(t) and tpr(t) are the shares of negatives and positives scoring at or
    above t; both are null when the group lacks a class.
    """
    scored, group_cols, synthetic = _keyed(scored, group_cols)
    counts = score_counts(scored, group_cols, score, label)
    totals = _class_totals(counts, group_cols)
    below = sums_below(counts, group_cols, score, ["pos", "neg"])
    below = attach_small(below, totals, group_cols)
    both = (F.col("n_pos") > 0) & (F.col("n_neg") > 0)
    points = below.select(
        *group_cols,
        F.col(score).cast("double").alias("threshold"),
        F.when(both, (F.col("n_neg") - F.col("neg_below")) / F.col("n_neg")).alias("fpr"),
        F.when(both, (F.col("n_pos") - F.col("pos_below")) / F.col("n_pos")).alias("tpr"),
    )
    origin = totals.select(
        *group_cols,
        F.lit(float("inf")).alias("threshold"),
        F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), F.lit(0.0)).alias("fpr"),
        F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), F.lit(0.0)).alias("tpr"),
    )
    out = points.unionByName(origin)
    return out.drop(ALL) if synthetic else out


def binned_score_counts(
    scored: DataFrame, group_cols: Sequence[str], score: str, label: str = "label", max_bins: int = 1000
) -> DataFrame:
    """Per group at most ``max_bins`` bins of consecutive scores: ``threshold`` (the
    bin's lowest score), ``pos``, ``neg``.

    A group with at most ``max_bins`` distinct scores keeps one bin per score,
    so everything computed from the bins is exact there. Otherwise bins are cut
    at approximate row quantiles, which bounds each bin's share of rows.
    """
    group_cols = list(group_cols)
    counts = score_counts(scored, group_cols, score, label)
    fractions = [k / max_bins for k in range(1, max_bins)]
    stats = (
        counts.groupBy(*group_cols)
        .agg(F.count(F.lit(1)).alias("_distinct"))
        .join(
            scored.filter(F.col(score).isNotNull())
            .groupBy(*group_cols)
            .agg(F.array_distinct(F.percentile_approx(score, fractions, 10_000)).alias("_cuts")),
            group_cols,
        )
    )
    with_stats = attach_small(counts, stats, group_cols)
    binned = with_stats.withColumn(
        "_bin",
        F.when(F.col("_distinct") <= max_bins, F.col(score).cast("double")).otherwise(
            bucket_index(F.col(score), "_cuts", max_bins - 1).cast("double")
        ),
    )
    return binned.groupBy(*group_cols, "_bin").agg(
        F.min(score).cast("double").alias("threshold"),
        F.sum("pos").cast("bigint").alias("pos"),
        F.sum("neg").cast("bigint").alias("neg"),
    ).drop("_bin")


def _bins_below(bins: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    # At most max_bins rows per group, so one ordered window per group is small.
    w = Window.partitionBy(*group_cols).orderBy("threshold").rowsBetween(Window.unboundedPreceding, -1)
    return bins.withColumn("pos_below", F.coalesce(F.sum("pos").over(w), F.lit(0))).withColumn(
        "neg_below", F.coalesce(F.sum("neg").over(w), F.lit(0))
    )


def approx_area_under_roc(
    scored: DataFrame, group_cols: Sequence[str] = (), score: str = "margin", label: str = "label", max_bins: int = 1000
) -> DataFrame:
    """AUC from at most ``max_bins`` score bins per group; rows in a bin count as tied."""
    scored, keys, synthetic = _keyed(scored, group_cols)
    bins = binned_score_counts(scored, keys, score, label, max_bins)
    out = _auc_from_counts(_bins_below(bins, keys), keys)
    return out.drop(ALL) if synthetic else out


def approx_roc_curve(
    scored: DataFrame, group_cols: Sequence[str] = (), score: str = "margin", label: str = "label", max_bins: int = 1000
) -> DataFrame:
    """At most ``max_bins`` + 1 exact ROC points per group (each bin's lowest score) plus the origin.

    Groups without both classes are left out.
    """
    scored, group_cols, synthetic = _keyed(scored, group_cols)
    bins = _bins_below(binned_score_counts(scored, group_cols, score, label, max_bins), group_cols)
    w = Window.partitionBy(*group_cols)
    pts = (
        bins.withColumn("n_pos", F.sum("pos").over(w))
        .withColumn("n_neg", F.sum("neg").over(w))
        .filter((F.col("n_pos") > 0) & (F.col("n_neg") > 0))
    )
    curve = pts.select(
        *group_cols,
        "threshold",
        ((F.col("n_neg") - F.col("neg_below")) / F.col("n_neg")).alias("fpr"),
        ((F.col("n_pos") - F.col("pos_below")) / F.col("n_pos")).alias("tpr"),
    )
    origin = pts.select(*group_cols).distinct().select(
        *group_cols, F.lit(float("inf")).alias("threshold"), F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr")
    )
    out = curve.unionByName(origin)
    return out.drop(ALL) if synthetic else out


def class_report(scored: DataFrame, group: str, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Per group and class: ``n_label, n_predicted, n_correct, precision, recall, f1``.

    Groups with a label or prediction that is no whole number from 0 on are not
    classifiers and are left out. Ratios over no rows are null.
    """
    whole = [(F.col(c) >= 0) & (F.col(c) % 1 == 0) for c in (label, prediction)]
    classifiers = scored.groupBy(group).agg(F.every(F.coalesce(whole[0] & whole[1], F.lit(False))).alias("ok")).filter("ok")
    pairs = scored.join(classifiers, group, "left_semi").groupBy(group, label, prediction).agg(F.count("*").alias("n"))
    none, both = F.lit(0).cast("long"), F.when(F.col(label) == F.col(prediction), F.col("n")).otherwise(0)
    sides = F.stack(F.lit(2), F.col(label), F.col("n"), none, both, F.col(prediction), none, F.col("n"), none)
    counts = pairs.select(group, sides.alias("class", "n_label", "n_predicted", "n_correct")).groupBy(group, "class")
    return counts.agg(*[F.sum(c).alias(c) for c in ("n_label", "n_predicted", "n_correct")]).select(
        "*",
        F.try_divide("n_correct", "n_predicted").alias("precision"),
        F.try_divide("n_correct", "n_label").alias("recall"),
        (2 * F.col("n_correct") / (F.col("n_label") + F.col("n_predicted"))).alias("f1"),
    )


def best_cutoff(scored: DataFrame, group: str, score: str = "margin", label: str = "label") -> DataFrame:
    """Per group the logged score with the highest F1 if rows from it on are called positive.

    Ties go to the higher score. ``f1_at_zero`` calls rows above 0 positive. All
    columns are null for groups without positives; null scores are left out.
    """
    counts = score_counts(scored, [group], score, label)
    above = F.col(score) > 0
    totals = counts.groupBy(group).agg(
        F.sum("pos").alias("n_pos"),
        F.sum("neg").alias("n_neg"),
        F.sum(F.when(above, F.col("pos")).otherwise(0)).alias("pos_above"),
        F.sum(F.when(above, F.col("neg")).otherwise(0)).alias("neg_above"),
    )
    below = sums_below(counts, [group], score, ["pos", "neg"]).join(totals, group)
    hit, called = F.col("n_pos") - F.col("pos_below"), F.col("n_pos") + F.col("n_neg") - F.col("pos_below") - F.col("neg_below")
    choice = F.struct(
        (2 * hit / (called + F.col("n_pos"))).alias("f1"),
        F.col(score).alias("cutoff"),
        (hit / called).alias("precision"),
        (hit / F.col("n_pos")).alias("recall"),
    )
    at_zero = 2 * F.col("pos_above") / (F.col("pos_above") + F.col("neg_above") + F.col("n_pos"))
    best = below.groupBy(group).agg(
        F.max(F.when(F.col("n_pos") > 0, choice)).alias("best"), F.max(F.when(F.col("n_pos") > 0, at_zero)).alias("f1_at_zero")
    )
    return best.select(group, "best.cutoff", "best.f1", "best.precision", "best.recall", "f1_at_zero")


def repeated_rows(scored: DataFrame, group_cols: Sequence[str], key: str) -> DataFrame:
    """Per group, the rows beyond the first for each repeated ``key`` (extra copies)."""
    per_key = scored.groupBy(*group_cols, key).agg(F.count(F.lit(1)).alias("_c"))
    return per_key.groupBy(*group_cols).agg(F.sum(F.col("_c") - 1).cast("bigint").alias("n_scored_twice"))
