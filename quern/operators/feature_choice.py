"""Find the features that tell classes apart, and leave out the others."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quern.operators.joins import attach_small


def rank_features(examples: DataFrame, most: int = 100, group: str = "dataset") -> DataFrame:
    """Chi-squared of each feature's presence against the label: ``n_present, chi2, new_feature`` per ``group, feature``.

    ``examples`` has sparse rows ``label, indices, values``; a value of 0 counts as
    absent. ``new_feature`` numbers the ``most`` best features of a group from 0 in
    their old order and is null for the others. Statistics equal to nine decimals tie, and
    ties go to the smaller feature. Features that no row has are left out.
    """
    present = F.filter(F.arrays_zip("indices", "values"), lambda e: e["values"] != 0)
    uses = examples.select(group, "label", F.explode(present["indices"]).alias("feature"))
    classes = examples.groupBy(group, "label").agg(F.count("*").alias("rows"))
    totals = classes.groupBy(group).agg(F.sum("rows").alias("all_rows"))
    cells = uses.groupBy(group, "label", "feature").agg(F.count("*").alias("n"))
    cells = attach_small(cells, classes.join(totals, group), [group, "label"])
    features = cells.groupBy(group, "feature").agg(
        F.sum("n").alias("n_present"),
        F.first("all_rows").cast("double").alias("all_rows"),
        F.sum("rows").alias("rows_seen"),
        F.array_sort(F.collect_list(F.struct("rows", "n"))).alias("classes"),  # one for each class at most
    )
    # Summed over the classes, both rows of the table together come to (n·all - rows·present)² / (rows·present·absent);
    # classes that never have the feature add rows·present / absent.
    n_all, n_present = F.col("all_rows"), F.col("n_present").cast("double")
    apart = F.aggregate(
        "classes",
        F.lit(0.0),
        lambda total, c: total + F.pow(c["n"] * n_all - c["rows"] * n_present, F.lit(2)) / (c["rows"] * n_present),
    )
    unseen = (n_all - F.col("rows_seen")) * n_present
    chi2 = F.coalesce(F.try_divide(apart + unseen, n_all - n_present), F.lit(0.0))
    scores = features.select(group, "feature", "n_present", chi2.alias("chi2"))
    best = Window.partitionBy(group).orderBy(F.desc(F.round("chi2", 9)), "feature")
    chosen = scores.withColumn("place", F.row_number().over(best)).filter(F.col("place") <= most)
    in_order = F.row_number().over(Window.partitionBy(group).orderBy("feature")) - 1
    return scores.join(chosen.select(group, "feature", in_order.alias("new_feature")), [group, "feature"], "left")


def keep_features(examples: DataFrame, ranked: DataFrame, group: str = "dataset") -> DataFrame:
    """``examples`` with only the chosen features of ``rank_features``, under their new numbers.

    Rows that have none of them stay, without entries.
    """
    pairs = F.map_from_entries(F.collect_list(F.struct("feature", "new_feature")))
    chosen = ranked.filter("new_feature is not null").groupBy(group).agg(pairs.alias("_new"), F.count("*").alias("_size"))
    entries = F.transform(
        F.arrays_zip("indices", "values"),
        lambda e: F.struct(F.element_at("_new", e["indices"]).alias("indices"), e["values"].alias("values")),
    )
    kept = attach_small(examples, chosen, [group], how="left").withColumn(
        "_kept", F.filter(entries, lambda e: e["indices"].isNotNull())
    )
    new = {"size": F.coalesce("_size", F.lit(0)).cast("int"), "indices": F.col("_kept.indices"), "values": F.col("_kept.values")}
    return kept.withColumns(new).drop("_new", "_size", "_kept")


def libsvm_line() -> F.Column:
    """``label, indices, values`` as a LibSVM line."""
    pairs = F.zip_with("indices", "values", lambda i, v: F.concat((i + 1).cast("string"), F.lit(":"), v.cast("string")))
    return F.concat_ws(" ", F.col("label").cast("string"), pairs)
