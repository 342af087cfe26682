"""Tree, forest and logistic-regression trainers and scorers on ``pyspark.ml``.

Inputs carry ``label`` and either a dense ``features`` array or a sparse
``size, indices, values`` triple; vectors are built only at the estimator
boundary. All features are continuous. Every trainer takes an explicit seed
so the same input always yields the same model.
"""

from __future__ import annotations

from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quern.functions.text import fail_unless
from quern.functions.vectors import to_ml_vector
from quern.operators.partitioning import settled
from quern.operators.sparse import sparse_ml_vectors
from quern.operators.tree_thresholds import fit_refined_tree


def with_vectors(df: DataFrame, width: int | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """``label`` (when present), kept columns and an ML ``features`` vector.

    Sparse rows become sparse vectors and are written once, so what follows
    doesn't parse them again. With ``width``, entries from there on are left out.
    """
    cols = [c for c in keep if c in df.columns]
    if "label" in df.columns and "label" not in cols:
        cols.append("label")
    if "features" in df.columns:
        return df.select(*cols, to_ml_vector("features").alias("features"))
    return sparse_ml_vectors(df.select(*cols, "size", "indices", "values"), width)


def with_class_labels(df: DataFrame, num_classes: int) -> DataFrame:
    """Check labels are whole classes in [0, num_classes) and record the class count as metadata."""
    y = F.col("label")
    ok = (y >= 0) & (y < num_classes) & (y == F.floor(y))
    checked = fail_unless(df, ok, F.concat(F.lit(f"class label outside 0..{num_classes - 1}: "), y.cast("string")))
    meta = {"ml_attr": {"type": "nominal", "num_vals": int(num_classes), "name": "label"}}
    return checked.withColumn("label", y.alias("label", metadata=meta))


def train_tree_classifier(
    df: DataFrame, num_classes: int, impurity: str = "gini", max_depth: int = 5, max_bins: int = 32, seed: int = 11
):
    est = DecisionTreeClassifier(impurity=impurity, maxDepth=max_depth, maxBins=max_bins, seed=seed)
    return est.fit(with_class_labels(df, num_classes))


def train_forest_classifier(
    df: DataFrame,
    num_classes: int,
    num_trees: int = 20,
    feature_subset_strategy: str = "auto",
    impurity: str = "gini",
    max_depth: int = 5,
    max_bins: int = 32,
    seed: int = 11,
):
    """A random forest; one tree with all features uses no resampling, so it equals the single tree.

    Each tree's sample depends on the rows and the seed, not on their partitions.
    """
    est = RandomForestClassifier(
        numTrees=num_trees,
        featureSubsetStrategy=feature_subset_strategy,
        impurity=impurity,
        maxDepth=max_depth,
        maxBins=max_bins,
        seed=seed,
        bootstrap=num_trees > 1,
    )
    return est.fit(with_class_labels(settled(df), num_classes))


def train_tree_regressor(df: DataFrame, max_depth: int = 5, max_bins: int = 32, seed: int = 11):
    return fit_refined_tree(df, max_depth, max_bins, seed)


def train_logistic(df: DataFrame, num_classes: int | None = None, iterations: int = 100):
    """Unpenalised logistic regression without intercept; multinomial above two classes."""
    family = "multinomial" if (num_classes or 2) > 2 else "binomial"
    data = with_class_labels(df, num_classes) if num_classes else df
    est = LogisticRegression(
        family=family, fitIntercept=False, regParam=0.0, elasticNetParam=0.0, maxIter=iterations, tol=1e-6
    )
    return est.fit(data)


def predict(model, df: DataFrame) -> DataFrame:
    """``df`` plus ``prediction`` (a 0-based class or a value, as a double)."""
    out = model.transform(df)
    drop = [c for c in ("rawPrediction", "probability") if c in out.columns and c not in df.columns]
    return out.drop(*drop)
