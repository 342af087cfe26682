"""Find fixed phrases: words that stand together far more often than their parts would suggest.

Only the longest windows are counted: every word with those that follow it in
its piece of text, padded where the piece ends. Each occurrence of a shorter
phrase is the beginning of exactly one such window, so a rollup over the
window's words gives the counts of all phrases at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quern.llm.lookups import look_up
from quern.llm.textbytes import LOWER, TextSlice, byte_classes, gram_hashes, text_slices
from quern.sinks.fs import fresh_dir
from quern.sources.tables import read_table

_BLANK, _BREAK = 1, 2
#: Spaces and tabs part words, and these marks and line ends also part pieces.
_KINDS = byte_classes(blank=b" \t", break_=b".,;:!?\n\x0b\x0c\r")
#: Text counted at once inside a task, and text for each bundle in which windows travel; a row for each window would
#: take several times the space.
_SLICE = 4_000_000
#: Text hashed at once.
_HASHED = 1_000_000
#: Phrases of a language are ranked in this many groups first, then the best of each together.
_GROUPS = 256


def windows_of(part: TextSlice, langs: pa.Array, longest: int) -> pa.Table:
    """``lang, phrase, count`` of each distinct window: a word and what follows it in its piece, ``longest`` words at most."""
    data = LOWER[part.data]
    kind = _KINDS[data]
    word = kind == 0
    new_text = np.zeros(len(data) + 1, bool)
    new_text[part.offsets] = True
    at = np.flatnonzero(word & (np.append(True, ~word[:-1]) | new_text[:-1])[: len(word)])
    piece = np.cumsum((kind == _BREAK) | new_text[:-1], dtype=np.int32)[at]
    ends = np.append(np.cumsum(word, dtype=np.int32)[at] - 1, word.sum()).astype(np.int32)
    words = pa.StringArray.from_buffers(len(at), pa.py_buffer(ends), pa.py_buffer(data[word])).dictionary_encode()
    number = words.indices.to_numpy()
    columns = {"lang": langs.take(pa.array(np.searchsorted(part.offsets, at, "right") - 1)).dictionary_encode(), "w0": number}
    for step in range(1, longest):
        following = np.full(len(at), len(words.dictionary), number.dtype)  # a pad
        same = piece[step:] == piece[:-step]
        following[: len(at) - step][same] = number[step:][same]
        columns[f"w{step}"] = following
    counts = pa.table(columns).group_by(list(columns), use_threads=False).aggregate([([], "count_all")]).combine_chunks()
    names = pa.concat_arrays([words.dictionary, pa.array([""])])
    phrases = pc.binary_join_element_wise(*[names.take(counts[w].combine_chunks()) for w in columns if w != "lang"], " ")
    phrases = pc.ascii_rtrim_whitespace(phrases)
    return pa.table({"lang": counts["lang"].cast(pa.string()), "phrase": phrases, "count": counts["count_all"]})


def beginnings(phrases: pa.Array, size: int) -> pa.Array:
    """The first ``size`` words of each phrase, or all if there are fewer."""
    if not size:
        return pa.array([""] * len(phrases))
    return pc.binary_join(pc.list_slice(pc.split_pattern(phrases, " "), 0, size), " ")


def bundle(table: pa.Table, keys: pa.Array, bundles: int) -> pa.RecordBatch:
    """``bundle, langs, lines``: phrases with equal keys in the same bundle.

    ``lines`` has a text for each of ``langs``, with a line for each phrase and its count.
    """
    table = table.combine_chunks()
    # hashing takes some fifty bytes of memory for each of text, so it goes over the keys in parts
    hashes = [gram_hashes(part.data, part.offsets[:-1], np.diff(part.offsets)) for part in text_slices(keys, _HASHED)]
    number = (np.concatenate([np.zeros(0, np.uint64), *hashes]) % np.uint64(bundles)).astype(np.int32)
    langs = table["lang"].combine_chunks().dictionary_encode()
    lang = langs.indices.to_numpy()
    order = np.lexsort((lang, number))
    number, lang = number[order], lang[order]
    counts = table["count"].combine_chunks().cast(pa.string())
    lines = pc.binary_join_element_wise(table["phrase"].combine_chunks(), counts, "\t").take(pa.array(order))
    first = _changes(number, lang)
    lines = pc.binary_join(pa.ListArray.from_arrays(pa.array(np.append(first, len(number)), pa.int32()), lines), "\n")
    number, named = number[first], langs.dictionary.take(pa.array(lang[first]))
    first = _changes(number)
    at = pa.array(np.append(first, len(number)), pa.int32())
    rows = [pa.array(number[first]), pa.ListArray.from_arrays(at, named), pa.ListArray.from_arrays(at, lines)]
    return pa.RecordBatch.from_arrays(rows, ["bundle", "langs", "lines"])


def _changes(*keys: np.ndarray) -> np.ndarray:
    """Places where a run of equal keys begins."""
    new = np.any([k[1:] != k[:-1] for k in keys], axis=0)
    return np.flatnonzero(np.append(True, new)[: len(keys[0])])


def unbundle(rows: pa.Table) -> pa.Table:
    """``lang, phrase, count`` of bundled rows."""
    lists = pc.split_pattern(rows["lines"].combine_chunks().flatten(), "\n")
    pairs = pc.split_pattern(lists.flatten(), "\t")
    lang = rows["langs"].combine_chunks().flatten().dictionary_encode().take(pc.list_parent_indices(lists))
    return pa.table({"lang": lang.cast(pa.string()), "phrase": pc.list_element(pairs, 0), "count": pc.list_element(pairs, 1).cast(pa.int64())})


def added_up(tables: list[pa.Table]) -> pa.Table:
    """Equal phrases of a language as one row."""
    sums = pa.concat_tables(tables).group_by(["lang", "phrase"], use_threads=False).aggregate([("count", "sum")])
    return sums.rename_columns(["lang", "phrase", "count"])


def whole_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Counts of one or more whole bundles at a time, from rows sorted by bundle.

    Rows are added up as they come, so memory holds little more than the distinct phrases of a bundle.
    """
    sums, rows, size, last = [], [], 0, None
    for batch in batches:
        numbers = batch["bundle"].to_pylist()
        starts = batch["lines"].offsets
        bytes_to = np.append(0, np.cumsum(pc.binary_length(batch["lines"].flatten()).to_numpy()))
        bytes_to = bytes_to[starts.to_numpy() - starts[0].as_py()]
        for i, number in enumerate(numbers):
            if size > _SLICE:
                sums.append(unbundle(pa.Table.from_batches(rows)))
                rows, size = [], 0
                if number != last:
                    yield added_up(sums)
                    sums = []
                elif len(sums) > 1 and sum(map(len, sums[1:])) > len(sums[0]):
                    sums = [added_up(sums)]
            last = number
            rows.append(batch.slice(i, 1))
            size += int(bytes_to[i + 1] - bytes_to[i])
    if rows:
        yield added_up([*sums, unbundle(pa.Table.from_batches(rows))])


def cut_rare(counts: pa.Table, size: int, least: int) -> pa.Table:
    """Phrases lose all from word ``size`` on if their first ``size`` words occur fewer than ``least`` times."""
    counts = counts.combine_chunks()
    phrases = counts["phrase"].combine_chunks()
    langs = counts["lang"].combine_chunks().dictionary_encode()
    begin = beginnings(phrases, size).dictionary_encode()
    key = begin.indices.to_numpy().astype(np.int64) * len(langs.dictionary) + langs.indices.to_numpy()
    total = np.bincount(key, counts["count"].to_numpy())[key]  # exact below 2^53
    shorter = pc.if_else(pa.array(total >= least), phrases, beginnings(phrases, size - 1))
    return pa.table({"lang": counts["lang"], "phrase": shorter, "count": counts["count"]})


def count_phrases(docs: DataFrame, longest: int, least: int, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``lang, phrase, words, count`` of all phrases of up to ``longest`` words that occur ``least`` times.

    A row without a phrase holds the number of all words of its language. Before
    the rollup, windows are cut short where their beginning is rare, from the
    longest on. That leaves all counts of frequent phrases as they are, and few
    different windows to sum.
    """
    spark = docs.sparkSession
    rows = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    bundles = 1 + (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // _SLICE
    schema = "bundle int, langs array<string>, lines array<string>"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch["text"], _SLICE):
                found = windows_of(part, batch["lang"].slice(part.first, len(part.offsets) - 1), longest)
                yield bundle(found, found["phrase"].combine_chunks(), bundles)

    def cut(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
        for counts in whole_bundles(batches):
            found = added_up([cut_rare(counts, size, least)])
            yield bundle(found, beginnings(found["phrase"].combine_chunks(), size - 1), bundles)
            pa.default_memory_pool().release_unused()

    windows = rows.mapInArrow(count, schema)
    for size in range(longest, 0, -1):
        dealt = windows.repartition(bundles, "bundle").sortWithinPartitions("bundle")
        windows = dealt.mapInArrow(partial(cut, size=size), schema)
    names = [f"w{i}" for i in range(longest)]
    line = F.split("line", "\t")
    word = F.split(F.get(line, F.lit(0)), " ")
    windows = windows.select(F.explode(F.arrays_zip("langs", "lines")).alias("of"))
    windows = windows.select("of.langs", F.explode(F.split("of.lines", "\n")).alias("line")).select(
        F.col("langs").alias("lang"), F.get(line, F.lit(1)).cast("long").alias("count"), *[F.coalesce(F.get(word, F.lit(i)), F.lit("")).alias(n) for i, n in enumerate(names)]
    )
    sums = spark.sql(
        f"""select lang, concat_ws(' ', {", ".join(names)}) phrase,
                   {" + ".join(f"int({n} is not null)" for n in names)} words, sum(count) count
            from {{windows}} group by lang, rollup({", ".join(names)})""",
        windows=windows,
    )
    # what ends in a pad is a shorter phrase where nothing frequent follows it
    return sums.filter(((F.col("count") >= least) & (F.col("phrase") != "") & ~F.col("phrase").endswith(" ")) | (F.col("words") == 0))


def mine_phrases(
    docs: DataFrame,
    longest: int = 3,
    least: int = 10,
    absorbed: int = 50,
    most: int = 2000,
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """The ``most`` best phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` is how often the phrase occurs, ``l`` and ``r`` how often its two parts
    do at the cut where they hold together least, and ``n`` counts the
    language's words. ``score`` is a million times a²/(l·r), rounded down, in
    exact arithmetic for counts below 10^16. Phrases that occur fewer than
    ``least`` times are left out, and so are those found inside a longer phrase
    in ``absorbed`` percent of their places or more.

    Texts without a language count as ``und``, and null texts as empty.
    Repeated rows count again. Ties in score go to the more frequent phrase,
    then to the first in byte order. Other columns are ignored.
    """
    spark = docs.sparkSession
    path = fresh_dir(spark, "phrases")
    count_phrases(docs, longest, least, text_col, lang_col).write.parquet(path)
    counts = spark.read.parquet(path)
    found = counts.filter("words >= 2").select("lang", "phrase", "words", F.col("count").alias("a"))

    word = F.split("phrase", " ")
    cut = found.select("lang", "phrase", "a", word.alias("word"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cut = cut.select(
        "lang", "phrase", "a", "k",
        F.array_join(F.slice("word", 1, F.col("k")), " ").alias("left"),
        F.array_join(F.slice("word", F.col("k") + 1, F.size("word")), " ").alias("right"),
    )
    for side, name in (("left", "l"), ("right", "r")):
        uses = cut.groupBy("lang", side).agg(F.count("*").alias("uses"))
        parts = counts.select("lang", F.col("phrase").alias(side), F.col("count").alias(name)).join(uses, ["lang", side])
        cut = look_up(cut, parts, ["lang", side], "uses")
    a, l, r = (F.col(c).cast("decimal(19,0)") for c in "alr")
    score = F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * (a * a), l * r)
    scored = cut.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inside = F.flatten(
        F.transform(
            F.sequence(F.lit(2), F.col("words") - 1),
            lambda size: F.transform(
                F.sequence(F.lit(1), F.col("words") - size + 1), lambda at: F.array_join(F.slice(word, at, size), " ")
            ),
        )
    )
    longer = (
        found.filter("words > 2")
        .select("lang", F.explode(inside).alias("phrase"), F.col("a").alias("longer"))
        .groupBy("lang", "phrase")
        .agg(F.max("longer").alias("longer"))
    )
    free = F.coalesce(100 * F.col("longer") < absorbed * F.col("a"), F.lit(True))
    total = counts.filter("words = 0").select("lang", F.col("count").alias("n"))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    group = F.pmod(F.xxhash64("phrase"), F.lit(_GROUPS))
    return (
        scored.join(longer, ["lang", "phrase"], "left")
        .filter(free)
        .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
        .withColumn("rank", F.row_number().over(Window.partitionBy("lang", group).orderBy(*order)))
        .filter(F.col("rank") <= most)
        .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("bigint"))
        .filter(F.col("rank") <= most)
        .join(total, "lang")
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )


def fixed_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 best phrases of two and three words in each language of the documents."""
    return mine_phrases(read_table(spark, data_dir, "documents"))
