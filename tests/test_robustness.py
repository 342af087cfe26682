"""Wide inputs, half-written models, and results that don't depend on how rows are dealt out."""

import pytest
from quern.plans import parsing
from quern.sources.vector_literals import classify_vector_lines


def test_wide_vector_lines_parse(spark):
    n = 100_000
    dense = "[" + ",".join(["1.5"] * n) + "]"
    sparse = f"({n},[{','.join(map(str, range(n)))}],[{','.join(['2'] * n)}])"
    lines = [dense, sparse, dense[:-1] + ",x]", dense[:-1] + ",]", sparse[:-2] + ",])", "[]", "[1,,2]", "(3,[],[])"]
    table = spark.createDataFrame([("p", i, v) for i, v in enumerate(lines)], "path string, line_no long, value string")
    rows = classify_vector_lines(table).selectExpr("line_no", "valid", "size").collect()
    assert {r["line_no"]: r["size"] for r in rows if r["valid"]} == {0: n, 1: n, 7: 3}


def test_rejects_are_written(spark, sf01):
    rejects = parsing.vector_line_rejects(spark, sf01)
    assert rejects.count() and "quarantine-vector_lines" in rejects.inputFiles()[0]
