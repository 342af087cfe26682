"""Text operators against brute force, on small rows made up for the tests."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from quern.llm import decontamination, language, near_text, packing, personal_data, quality, repeats, toxicity, url_filter
from quern.llm.components import connected_components
from quern.llm.textbytes import text_slices

DOCS = "doc_id long, text string, id string, key int"  # the last two clash with internal names


def words(seed, count, prefix="w"):
    rng = random.Random(seed)
    return [f"{prefix}{rng.randrange(5000)}" for _ in range(count)]


@pytest.fixture(scope="module")
def odd_docs(spark):
    base = words(1, 80)
    edited = base[:40] + ["changed"] + base[41:]
    far = base[:20] + words(2, 60)
    texts = [
        (1, " ".join(base)),
        (2, " ".join(edited)),
        (3, " ".join(base).upper()),
        (4, " ".join(far)),
        (5, None),
        (6, ""),
        (7, "a b c"),
        (8, "A\tb c"),
        (9, " ".join(words(3, 30_000))),
        (9, " ".join(words(3, 30_000))),
        (None, " ".join(base)),
    ]
    return texts, spark.createDataFrame([(i, t, "x", 1) for i, t in texts], DOCS)


def shingle_set(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, 100 + i) for i in range(1, 9)] + [(7, 7), (None, 3)]
    got = connected_components(spark.createDataFrame(edges, "u long, v long")).collect()
    assert {r["node"]: r["component"] for r in got} == {i: 0 for i in range(21)} | {i: 100 for i in range(100, 109)}
    assert connected_components(spark.createDataFrame([], "u long, v long")).count() == 0


def test_near_copies_match_brute_force(spark, odd_docs):
    texts, docs = odd_docs
    got = near_text.near_duplicates(docs).collect()
    assert len(got) == len(texts)
    by_id = {r["doc_id"]: r for r in got}
    assert {i: by_id[i]["component_id"] for i in range(1, 10)} == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 7, 8: 7, 9: 9}
    assert all(by_id[i]["n_shingles"] == len(shingle_set(t)) for i, t in texts)
    assert by_id[None]["kept"] and by_id[None]["component_id"] is None
    assert sorted(r["doc_id"] or 0 for r in near_text.keep_one_copy(docs).collect()) == [0, 1, 4, 5, 6, 7, 9]


def test_pipeline_drops_copies_that_share_four_fifths(spark):
    base = words(7, 100)
    edited = [*base[:30], "changed", *base[31:60], "again", *base[61:]]
    a, b = shingle_set(" ".join(base)), shingle_set(" ".join(edited))
    assert 0.8 <= len(a & b) / len(a | b) < 0.85
    docs = spark.createDataFrame([(1, " ".join(base)), (2, " ".join(edited))], "doc_id long, text string")
    assert [r["doc_id"] for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()] == [1]


@pytest.mark.parametrize("block_texts", [1_000, 7])
def test_copies_of_copies_are_all_compared(spark, monkeypatch, block_texts):
    monkeypatch.setattr(near_text, "BLOCK_TEXTS", block_texts)
    base, rng, texts = words(4, 100), random.Random(5), []
    for i in range(60):
        own = list(base)
        for _ in range(i % 6):
            own[rng.randrange(100)] = f"new{rng.randrange(4)}"
        texts.append((i, " ".join(own)))
    sets, group = [shingle_set(t) for _, t in texts], list(range(60))
    for _ in range(60):
        for a in range(60):
            for b in range(a):
                if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = near_text.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == dict(enumerate(group))


def test_overlaps_count_shared_shingles_across_widths():
    rng = np.random.default_rng(3)
    sets = [np.unique(rng.integers(0, 60, n)).astype(np.uint64) for n in (0, 5, 30, 80, 80)]
    expected = [[len(np.intersect1d(a, b)) for b in sets] for a in sets]
    got = near_text.overlaps(sets, width=7)
    np.fill_diagonal(got, [len(s) for s in sets])
    assert got.tolist() == expected


def left_over(texts, length):
    seen, out = set(), {}
    for i, text in sorted(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - length + 1):
            part = data[p : p + length]
            if part in seen:
                gone[p : p + length] = b"\x01" * length
            seen.add(part)
        out[i] = bytes(c for c, g in zip(data, gone, strict=True) if not g)
    return out


@pytest.mark.parametrize("wide", [1, 20_000])
def test_repeats_match_brute_force(spark, wide):
    shared, rng = " ".join(words(6, 30)), random.Random(8)
    texts = [(i, f"{' '.join(words(i + 10, rng.randrange(40)))} é {shared[rng.randrange(20) :]} {i}") for i in range(25)]
    texts += [(30, None), (31, ""), (32, "x" * 1000), (33, texts[3][1]), (34, "short")]
    docs = spark.createDataFrame(texts + texts[:2], "doc_id long, text string")
    got = repeats.remove_repeats(docs, wide=wide).collect()
    assert len(got) == len(texts) + 2
    assert {r["doc_id"]: bytes(r["kept"]) for r in got} == left_over(texts, 100)


def test_copies_of_a_common_line_never_meet_whole(spark, monkeypatch):
    sort_places = repeats._sort_places

    def bounded(length):
        sort = sort_places(length)

        def checked(batches):
            batches = list(batches)
            digits = [d for b in batches for d in b["digit"].to_pylist()]
            assert max(map(digits.count, set(digits)), default=0) <= 50
            return sort(iter(batches))

        return checked

    monkeypatch.setattr(repeats, "_sort_places", bounded)
    line = " ".join(words(11, 30))
    texts = [(i, f"{' '.join(words(i + 50, 20))} {line} {' '.join(words(i + 500, 20))}") for i in range(200)]
    got = repeats.remove_repeats(spark.createDataFrame(texts, "doc_id long, text string"), wide=50).collect()
    assert {r["doc_id"]: bytes(r["kept"]) for r in got} == left_over(texts, 100)


def test_rows_whose_id_has_several_texts_stay_whole(spark):
    text = " ".join(words(9, 60))
    docs = spark.createDataFrame([(1, text), (2, text), (2, text + "!"), (None, text)], "doc_id long, text string")
    got = {(r["doc_id"], len(r["kept"])) for r in repeats.remove_repeats(docs).collect()}
    assert got == {(1, len(text)), (2, len(text)), (2, len(text) + 1), (None, len(text))}


def test_packing_is_a_round_trip(spark, odd_docs):
    texts, docs = odd_docs
    path = packing.tokenizer_file()
    rows = packing.pack_documents(docs.coalesce(1), path, window=512).collect()
    whole = packing.WordTokenizer(path).whole
    got, sequences = {}, {}
    for r in sorted(rows, key=lambda r: r["start"]):
        got.setdefault(r["doc_id"], b"")
        got[r["doc_id"]] += bytes(r["ids"])
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for i, text in texts:
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 2]
        assert got[i] == np.array(ids * (2 if i == 9 else 1), "<u4").tobytes() or i == 9
        assert len(got[i]) == 4 * len(ids) * (2 if i == 9 else 1)
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end == 512 or end & (end - 1) == 0


def test_fast_and_plain_tokenizing_agree():
    texts = ["<|endoftext|> x", "naïve ÀÉ Ωσς İx", "don't I'M a\xa0b", "x" * 3000, "日本", "a\x1cb", "ªº²³ ×÷ 12.5", " \n", "`a <b> |"]
    tokenizer = packing.WordTokenizer(packing.tokenizer_file())
    for _ in range(2):  # new words, then known ones
        got = [ids for part in text_slices(pa.array(texts)) for ids in tokenizer.encode(part)]
        want = [tokenizer.whole.encode(t, add_special_tokens=False).ids for t in texts]
        assert [np.frombuffer(g, "<u4").tolist() for g in got] == want


def test_personal_data_spans():
    # made-up addresses and numbers
    text = "Mail a.b@c-d.org, @x, 1.2.3.256 10.0.0.1.5 card 4111-1111 11111111, 4111111111111112, +1 (555) 010-9999 GB82 WEST 1234 5698 7654 32"
    found = [(s.kind, text[s.start : s.end]) for s in personal_data.find_spans(text)]
    assert found == [
        ("email", "a.b@c-d.org"),
        ("ip", "10.0.0.1"),
        ("card", "4111-1111 11111111"),
        ("phone", "+1 (555) 010-9999"),
        ("iban", "GB82 WEST 1234 5698 7654 32"),
    ]
    assert personal_data.find_spans(None) == [] == personal_data.find_spans("9" * 100_000)
    assert personal_data.mask_spans("to a@b.cd!", personal_data.find_spans("to a@b.cd!")) == "to <EMAIL>!"


def test_emails_match_the_plain_pattern():
    rng = random.Random(3)
    for _ in range(2000):
        text = "".join(rng.choice("ab.@- 1") for _ in range(20))
        assert list(personal_data._emails(text)) == [m.span() for m in personal_data._EMAIL.finditer(text)]


def test_url_decisions_reach_aliases(spark):
    pages = [
        (1, "https://www.bad.test/x", None),
        (2, "http://other.test/y", '<link rel="canonical" href="http://bad.test/x">'),
        (3, "http://third.test", '<meta http-equiv="refresh" content="0; url=http://other.test/y">'),
        (4, "http://sub.good.test/a", '<link href="http://bad.test/x" rel=canonical>'),
        (5, None, None),
        (6, "no scheme", ""),
        (7, "http://free.test/#://", None),
    ]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    rules = (url_filter.Rule("block", "bad.test", "/"),)
    got = {r["page_id"]: r["verdict"] for r in url_filter.filter_urls(table, url_filter.page_links(table), rules).collect()}
    assert got == {1: "block", 2: "block", 3: "block", 4: "block", 5: "allow", 6: "allow", 7: "allow"}
    rules += (url_filter.Rule("allow", "good.test", "/"),)
    got = {r["page_id"]: r["verdict"] for r in url_filter.filter_urls(table, url_filter.page_links(table), rules).collect()}
    assert got[1] == "block" and got[2] == got[3] == got[4] == "allow"


def test_reworded_passages_are_found(spark):
    item = words(20, 40)
    moved = item[:15] + ["and"] + item[16:]
    filler = [" ".join(words(i, 300)) for i in range(30, 60)]
    docs = [(i, t) for i, t in enumerate(filler)] + [(90, filler[0] + " " + " ".join(moved) + " " + filler[1]), (91, None), (92, "")]
    letters = str.maketrans("0123456789", "abcdefghij")
    docs = spark.createDataFrame([(i, t and t.translate(letters)) for i, t in docs], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, " ".join(item).translate(letters)), (2, None), (3, "?")], "item_id long, text string")
    assert [(r["doc_id"], r["item_id"]) for r in decontamination.find_contamination(docs, benchmark).collect()] == [(90, 1)]
    assert decontamination.drop_contaminated(docs, benchmark).count() == 32


def test_passages_that_many_documents_contain_are_found(spark):
    letters = str.maketrans("0123456789", "abcdefghij")
    item = " ".join(words(21, 40, "v"))
    docs = [(i, " ".join(words(i + 100, 300)) + (" " + item if i % 3 == 0 else "")) for i in range(60)]
    docs = spark.createDataFrame([(i, t.translate(letters)) for i, t in docs], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item.translate(letters))], "item_id long, text string")
    found = decontamination.find_contamination(docs, benchmark).collect()
    assert sorted(r["doc_id"] for r in found) == list(range(0, 60, 3))


def test_verbatim_passages_of_a_large_benchmark_are_found(spark):
    letters = str.maketrans("0123456789", "abcdefghij")
    items = [(i, " ".join(words(i + 1000, 150)).translate(letters)) for i in range(3000)]
    docs = [(i, f"{' '.join(words(i + 10_000, 100)).translate(letters)} {text}") for i, text in items[::30]]
    found = decontamination.find_contamination(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    )
    assert sorted((r["doc_id"], r["item_id"]) for r in found.collect()) == [(i, i) for i, _ in docs]


def test_classifiers_on_held_out_documents(spark, sf01):
    for query, label in ((quality.quality_scores, "quality"), (toxicity.toxicity_scores, "toxic")):
        rows = query(spark, sf01).join(spark.read.parquet(f"{sf01}/labels.parquet"), "doc_id").filter("held_out").collect()
        right = sum(r["predicted"] == r[label] for r in rows) / len(rows)
        assert right >= 0.9, (label, right)
        assert all(0 <= r["score"] <= 1 for r in rows)


def test_languages_of_held_out_documents(spark, sf01, odd):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang")
    rows = language.document_languages(spark, sf01).join(docs, "doc_id").filter("held_out and lang is not null").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in rows) >= 0.98 * len(rows)
    odd_rows = spark.read.parquet(f"{odd}/documents.parquet").filter("text is null")
    model = language.build_model({"a": b"some text", "b": b"other words"})
    assert {r["lang_pred"] for r in language.identify_languages(odd_rows, model).collect()} == {"und"}


def test_automaton_reads_exactly_the_substrings():
    text = b"abcbcabba"
    moves = language.suffix_automaton(text)

    def reads(part):
        state = 0
        for c in part:
            if c not in moves[state]:
                return False
            state = moves[state][c]
        return True

    rng = random.Random(1)
    for _ in range(500):
        part = bytes(rng.choice(b"abc") for _ in range(rng.randrange(1, 6)))
        assert reads(part) == (part in text)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    assert near_text.near_duplicates(docs).count() == 0
    assert repeats.remove_repeats(docs).count() == 0
    assert packing.pack_documents(docs, packing.tokenizer_file()).count() == 0
    assert personal_data.find_personal_data(docs).count() == 0
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert quality.score_quality(docs, quality.fit_quality(docs, labels)).count() == 0
    assert toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).count() == 0
    assert language.identify_languages(docs, language.fit_languages(docs, lang_col="id")).count() == 0
    assert decontamination.find_contamination(docs, docs, item_col="id").count() == 0
