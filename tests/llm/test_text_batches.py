import pyarrow as pa
from pyspark.sql import functions as F

from quern.llm.personal_data import mask_personal_data


def test_long_texts_reach_python_in_short_batches(spark):
    docs = spark.range(0, 24, 1, 1).select("id", F.repeat(F.lit("plain words "), 100_000).alias("text"))
    mask_personal_data(docs)

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"rows": [batch.num_rows], "bytes": [batch.nbytes]})

    found = docs.mapInArrow(sizes, "rows bigint, bytes bigint").collect()
    assert sum(r["rows"] for r in found) == 24
    assert max(r["bytes"] for r in found) < 8_000_000
