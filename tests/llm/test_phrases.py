import re
from collections import Counter

from quern.llm.phrases import mine_phrases


def by_hand(rows, longest=3, least=10, absorbed=50, most=2000):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lower):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                for i in range(len(words) - size + 1):
                    counts[lang, tuple(words[i : i + size])] += 1
    found = {key: a for key, a in counts.items() if len(key[1]) > 1 and a >= least}
    out = {}
    for (lang, words), a in found.items():
        if any(
            lang == other and len(long) > len(words) and 100 * b >= absorbed * a
            and any(long[i : i + len(words)] == words for i in range(len(long)))
            for (other, long), b in found.items()
        ):
            continue
        cuts = [(counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words))]
        score, _, (l, r) = min((10**6 * a * a // (l * r), k, (l, r)) for k, (l, r) in enumerate(cuts))
        out.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), l, r))
    return [
        (lang, rank, phrase.decode(), -a, l, r, totals[lang], -score)
        for lang, some in out.items()
        for rank, (score, a, phrase, l, r) in enumerate(sorted(some)[:most], 1)
    ]


def test_phrases_equal_a_count_by_hand(spark):
    import random

    rng = random.Random(5)
    vocabulary = ["The", "the", "of", "New", "new york", "new york city", "é", "ÉÉ", "a\tb", "x.", "end!", "\n", "zß", "\x0b", "of the"]
    rows = [
        (rng.choice(["en", "fr", None, "und"]), " ".join(rng.choices(vocabulary, k=rng.randrange(60)))) for _ in range(150)
    ]
    rows += [("en", None), (None, ""), ("fr", " ,. "), *rows[:10]]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, count int").repartition(5)
    for options in ({}, {"least": 3, "longest": 4, "most": 17}, {"absorbed": 101, "longest": 2}):
        got = [tuple(r) for r in mine_phrases(docs, **options).collect()]
        assert sorted(got) == sorted(by_hand(rows, **options))
        assert got


def test_no_documents_have_no_phrases(spark):
    assert mine_phrases(spark.createDataFrame([], "text string, lang string")).collect() == []
