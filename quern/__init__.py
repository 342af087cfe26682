"""quern: batch machine-learning jobs on Spark DataFrames.

Readers for line-oriented training files, reproducible splits, trainers
built on ``pyspark.ml`` and on DataFrame aggregates, evaluation metrics,
recommendation reports, idempotent ingest and streaming variants.
"""

__version__ = "0.1.0"
