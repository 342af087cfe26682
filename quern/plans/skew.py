"""Compare what models were trained on with what they are asked to score."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quern.operators.skew import feature_distances
from quern.operators.sparse import sparse_columns
from quern.sources import labelled, libsvm, target, vector_literals
from quern.sources.tables import read_lines_under

#: Line table and parser of each dataset's training files.
TRAINING = {
    "faults": ("labelled_lines", labelled.parse_labelled_lines),
    "energy": ("target_lines", target.parse_target_lines),
    "spam": ("libsvm_lines", libsvm.parse_libsvm_lines),
    "topics": ("libsvm_lines", libsvm.parse_libsvm_lines),
    "latency": ("libsvm_lines", libsvm.parse_libsvm_lines),
}


def _side(rows: DataFrame, dataset: str, scored: bool) -> DataFrame:
    kind = [F.lit(dataset).alias("dataset"), F.lit(scored).alias("scored")]
    return sparse_columns(rows).select(*kind, "size", "indices", "values")


def scoring_skew_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dataset and feature, how far the rows to score are from the training rows."""
    sides = []
    for dataset, (table, parse) in TRAINING.items():
        sides.append(_side(parse(read_lines_under(spark, data_dir, table, f"datasets/{dataset}/train/")), dataset, False))
        score = (table, labelled.parse_score_rows) if dataset == "faults" else ("vector_lines", vector_literals.parse_vector_lines)
        sides.append(_side(score[1](read_lines_under(spark, data_dir, score[0], f"datasets/{dataset}/score/")), dataset, True))
    return feature_distances(reduce(DataFrame.unionByName, sides))
