import random

import pytest

from quern.llm.decontamination import find_contamination


def words(rng, count):
    return ["".join(rng.choices("abcdefghijklmnop", k=7)) for _ in range(count)]


@pytest.mark.parametrize("size", [30, 650, 1000])
def test_exact_copies_of_passages_of_different_words_are_found(spark, size):
    rng = random.Random(size)
    passages = [" ".join(words(rng, size)) for _ in range(12)]
    filler = words(rng, 400)
    docs = [(i, " ".join([*rng.choices(filler, k=300), p, *rng.choices(filler, k=300)])) for i, p in enumerate(passages)]
    docs += [(100 + i, " ".join(rng.choices(filler, k=600))) for i in range(20)]
    found = find_contamination(
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame(list(enumerate(passages)), "item_id long, text string"),
    ).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(i, i) for i in range(12)]
    assert all(r["in_order"] == 1 for r in found)


def test_found_passages_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(8)
    vocabulary = words(rng, 900)
    passages = [rng.sample(vocabulary, rng.randrange(8, 120)) for _ in range(60)]
    docs = []
    for i in range(150):
        text = rng.choices(vocabulary, k=rng.randrange(0, 200))
        if i % 3 == 0:  # a copy with some words changed
            passage = [w if rng.random() > 0.01 * (i % 30) else rng.choice(vocabulary) for w in rng.choice(passages)]
            text[50:50] = passage
        docs.append(text)

    def in_order(a, b):
        row = [0] * (len(b) + 1)
        for x in a:
            diagonal = 0
            for j, y in enumerate(b, 1):
                diagonal, row[j] = row[j], diagonal + 1 if x == y else max(row[j], row[j - 1])
        return row[-1] / len(a)

    got = find_contamination(
        spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(docs)], "doc_id long, text string"),
        spark.createDataFrame([(i, " ".join(p)) for i, p in enumerate(passages)], "item_id long, text string"),
    ).collect()
    found = {(r["doc_id"], r["item_id"]) for r in got}
    alike = {(i, j) for i, t in enumerate(docs) for j, p in enumerate(passages) if t and len(set(t) & set(p)) >= 0.6 * len(p) and in_order(p, t) >= 0.6}
    assert len(alike) >= 50 and found == alike
