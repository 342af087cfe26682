import random

import pytest
from pyspark.sql import functions as F

from quern.llm import language, near_text, url_filter


@pytest.mark.parametrize(
    ("target", "whole"),
    [
        ("z.html", "http://a.test/b/z.html"),
        ("./z", "http://a.test/b/z"),
        ("../z?q=../x", "http://a.test/z?q=../x"),
        ("../../../z", "http://a.test/z"),
        ("/z#top", "http://a.test/z#top"),
        ("?q=1", "http://a.test/b/c?q=1"),
        ("//other.test/z", "http://other.test/z"),
        ("https://other.test/z", "https://other.test/z"),
        ("mailto:someone", None),
    ],
)
def test_links_are_resolved_against_their_page(spark, target, whole):
    row = spark.createDataFrame([(target, "http://a.test/b/c?x=1")], "target string, url string")
    assert row.select(url_filter.whole_address(F.col("target"), F.col("url"))).first()[0] == whole


def test_rules_match_plain_python(spark):
    rules = url_filter.SITE_POLICY
    hosts = ["org", "a.org", "example.org", "x.example.org", "notexample.org", "com", "a.com", "net", "org.net"]
    paths = ["", "/", "/es/", "/es", "/en/1", "/en/12/a", "/en/2", "/fr/x", "/de/x"]
    pages = [(i, f"http://{h}{p}", None) for i, (h, p) in enumerate((h, p) for h in hosts for p in paths)]

    def fitting(url):
        host, _, path = url[7:].partition("/")
        path = "/" + path if "/" in url[7:] else ""
        fits = [r for r in rules if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
        return max(fits, key=lambda r: len(r.host + r.path), default=None)

    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    for r in url_filter.filter_urls(table, url_filter.page_links(table), rules).collect():
        rule = fitting(pages[r["page_id"]][1])
        assert (r["rule"], r["verdict"]) == ((rule.host + rule.path, rule.verdict) if rule else (None, "allow"))


def test_different_texts_under_one_id_both_stay(spark):
    rows = [(1, " ".join(f"a{i}" for i in range(40))), (1, " ".join(f"b{i}" for i in range(40))), (2, "c d e f g h")]
    docs = spark.createDataFrame([*rows, rows[0], (None, "x"), (3, "C d e f g h")], "doc_id long, text string")
    kept = [tuple(r) for r in near_text.keep_one_copy(docs).collect()]
    assert sorted(kept, key=str) == sorted([*rows, (None, "x")], key=str)


def test_a_language_of_short_and_few_texts_is_learned(spark):
    rng = random.Random(2)

    def text(letters, count):
        return " ".join("".join(rng.choices(letters, k=4)) for _ in range(count))

    long_texts = [("a", text("abcde", 3000)) for _ in range(30)]
    short_texts = [("b", text("cdefg", 7)) for _ in range(200)]
    model = language.fit_languages(spark.createDataFrame([*long_texts, *short_texts, ("c", None)], "lang string, text string"))
    assert model.names == ["a", "b"]
    asked = spark.createDataFrame([(i, text("abcde" if i % 2 else "cdefg", 60)) for i in range(60)], "doc_id long, text string")
    assert all(r["lang_pred"] == "ba"[r["doc_id"] % 2] for r in language.identify_languages(asked, model).collect())


def test_samples_are_filled_from_longer_texts_where_others_are_short():
    assert [len(t) for t in language.fill([b"x" * 9, b"yy", b"z" * 50], 30).split(b" ")] == [2, 9, 19]
