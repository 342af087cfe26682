"""Sparse ``pyspark.ml`` vectors from parsed columns, without Python per row."""

from __future__ import annotations

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quern.sinks.fs import fresh_dir

#: How a vector column stores a sparse vector; 1 would be a dense one.
_SPARSE = 0


def sparse_columns(rows: DataFrame) -> DataFrame:
    """``rows`` with ``size, indices, values`` in place of a dense array ``features``, if they have one."""
    if "features" not in rows.columns:
        return rows
    places = F.transform("features", lambda _, i: i)
    dense = rows.withColumns({"size": F.size("features"), "indices": places, "values": F.col("features")})
    return dense.drop("features")


def sparse_ml_vectors(df: DataFrame, width: int | None = None) -> DataFrame:
    """``df`` with a sparse vector ``features`` in place of ``size, indices, values``.

    SQL can't build vectors, but a Parquet column with a vector's fields is read
    as one. Entries at or beyond ``width`` are left out; it defaults to each row's size.
    """
    size = F.lit(width) if width is not None else F.col("size")
    entries = F.filter(F.arrays_zip("indices", "values"), lambda e: e["indices"] < size)
    stored = F.struct(
        F.lit(_SPARSE).cast("tinyint").alias("type"),
        size.cast("int").alias("size"),
        entries["indices"].alias("indices"),
        entries["values"].alias("values"),
    )
    rows = df.drop("size", "indices", "values")
    path = fresh_dir(df.sparkSession, "vectors")
    df.select(*rows.columns, stored.alias("features")).write.parquet(path)
    schema = T.StructType([*rows.schema.fields, T.StructField("features", VectorUDT())])
    return df.sparkSession.read.schema(schema).parquet(path)
