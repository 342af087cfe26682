"""Parser edge cases on small made-up lines."""

import pytest

from quern.sources import libsvm, ratings, vector_literals

SCHEMA = "path string, line_no bigint, value string"


def _lines(spark, path, values):
    return spark.createDataFrame([(path, i + 1, v) for i, v in enumerate(values)], SCHEMA)


def test_rating_fields_and_numbers(spark):
    # Made-up rating lines covering the malformed shapes.
    df = _lines(spark, "in/r.csv", ["7,42,3.5", "7,42,3.5,,", "7,42", "7,42,3,9", "user_id,item_id,rating", "", "1.0,2,3", "5,6,NaN", " 5,6,3", "99999999999,1,2"])
    got = {r.line_no: (r.user_id, r.item_id, r.rating, r.reason) for r in ratings.classify_rating_lines(df).collect()}
    assert got[1][:3] == (7, 42, 3.5) and got[1][3] is None
    assert got[2][:3] == (7, 42, 3.5)
    assert [got[k][3] for k in (3, 4, 6)] == ["fields", "fields", "fields"]
    assert [got[k][3] for k in (5, 7, 9, 10)] == ["number", "number", "number", "number"]
    assert got[8][3] is None and got[8][2] != got[8][2]  # NaN parses


def test_rating_delimiters_by_extension_and_regex(spark):
    df = spark.createDataFrame(
        [("a.dat", 1, "1::2::4.5"), ("b.tsv", 2, "3\t4\t5"), ("c.csv", 3, "1::2::4.5")], SCHEMA
    )
    got = {r.path: r.reason for r in ratings.classify_rating_lines(df).collect()}
    assert got == {"a.dat": None, "b.tsv": None, "c.csv": "fields"}
    spaced = _lines(spark, "x.txt", ["1   2 3.0"])
    assert ratings.parse_rating_lines(spaced, delimiter=r"\s+").first().rating == 3.0


def test_strict_rating_reader_quotes_the_line(spark):
    df = _lines(spark, "in/r.csv", ["1,2,3", "oops"])
    with pytest.raises(Exception, match="malformed rating line: oops"):
        ratings.require_valid_ratings(df).collect()


def test_libsvm_skip_and_reject(spark):
    df = _lines(spark, "d/s.svm", ["1 1:2.0 3:1.0", "", "  # note", "0 0:1", "0 3:1 2:1", "0 1:1 1:2", "x 1:1", "1\t1:2", "2"])
    c = {r.line_no: r.status for r in libsvm.classify_libsvm_lines(df).collect()}
    assert c == {1: "valid", 2: "skipped", 3: "skipped", 4: "rejected", 5: "rejected", 6: "rejected",
                 7: "rejected", 8: "rejected", 9: "valid"}
    rows = {r.line_no: r for r in libsvm.parse_libsvm_lines(df).collect()}
    assert rows[1].indices == [0, 2] and rows[1].size == 3 and rows[9].indices == []


def test_vector_literals(spark):
    df = _lines(spark, "v/x.vec", ["[1.0,2.0]", "(3,[0,2],[1.0,3.0])", "[]", "[1.0,,2.0]", "(3,[3],[1.0])",
                                   "(3,[2,0],[1.0,2.0])", "(3,[0],[1.0,2.0])", "(4,[],[])", "1.0,2.0", ""])
    got = {r.line_no: (r.size, r.indices, r["values"]) for r in vector_literals.parse_vector_lines(df).collect()}
    assert got == {1: (2, [0, 1], [1.0, 2.0]), 2: (3, [0, 2], [1.0, 3.0]), 8: (4, [], [])}
