"""Column expressions over feature vectors held as plain arrays.

Dense features are ``array<double>``; sparse ones are a size plus parallel
``indices array<int>`` (0-based, ascending) and ``values array<double>``.
Arrays keep the work in Spark SQL; ``pyspark.ml`` vectors are only built at
the boundary with an estimator.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column
from pyspark.sql import functions as F

from quern.functions.text import col_of


def weights_literal(weights: Sequence[float]) -> Column:
    """A weight vector as one ``array<double>`` constant shipped with the plan.

    It is written as JSON text and decoded by a foldable expression, so the
    optimizer turns it into a single literal however wide the vector is.
    """
    text = json.dumps([float(w) for w in weights])
    return F.from_json(F.lit(text), "array<double>")


def sparse_to_dense(size: Column | str, indices: Column | str, values: Column | str) -> Column:
    """A dense ``array<double>`` of the given size from sparse parts."""
    lookup = F.map_from_arrays(col_of(indices), col_of(values))
    n = col_of(size)
    return F.when(n <= 0, F.array().cast("array<double>")).otherwise(
        F.transform(
            F.sequence(F.lit(0), n - 1),
            lambda i: F.coalesce(F.element_at(lookup, i), F.lit(0.0)),
        )
    )


def to_ml_vector(dense: Column | str) -> Column:
    """A ``pyspark.ml`` dense vector for estimators."""
    return array_to_vector(col_of(dense))
