"""Phrases whose words belong together, from stripes of next-word counts.

For each prefix of one to three words a *stripe* counts the words that follow it.  Tasks count in stripes,
which then meet by prefix and add up word by word; those of very frequent words are split by the next word.
Merged stripes hold the count of every phrase, so the parts of a phrase, and the longer phrases around
it, are found in them too.

Lengths are counted one after another.  A phrase can't be more frequent than the pairs in it, so a text is
only searched where all of them are frequent enough.  Tasks know the frequent ones by a bit table of fixed
size; one that is full lets more phrases be counted but never loses one.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakewatch.llm.common import stored
from lakewatch.llm.word_hashes import LOWER, Words, chunks, ended, found_words, mixed, not_bytes, runs, texts_at
from lakewatch.session import ship_package
from lakewatch.sources.tables import read_table

LEAST_TIMES = 30
LONGEST = 4
#: Phrases of each language that are reported.
MOST = 2000
#: A longer phrase takes the place of one in it if it has this share of its occurrences.
SUBSUMED = 0.8
NO_LANGUAGE = "und"

#: Bits of the table of frequent words or pairs.
TABLE_BITS = 26
#: Words with a greater share of all occurrences have their stripes split in ``PARTS``.
HOT_SHARE = 1 / 1000
PARTS = 64
#: Groups of languages' phrases among which the best are chosen first.
GROUPS = 64
#: Entries that a task gathers before it hands on its stripes.
HELD = 1 << 20

_INSIDE = not_bytes(" \t.,;:!?\n\x0b\x0c\r")
_BREAKS = ~not_bytes(".,;:!?\n\x0b\x0c\r")
_COUNTED = "lang string, prefix array<long>, part int, next array<long>, n array<long>"


def pieces(data: np.ndarray, bounds: np.ndarray) -> tuple[Words, np.ndarray]:
    """The words of some texts, and which of them have a next word in the same piece."""
    words = found_words(data, bounds, _INSIDE[data])
    broken = np.cumsum(_BREAKS[data], dtype=np.int32)[words.start]
    joined = np.zeros(len(words.start), bool)
    joined[:-1] = (words.owner[1:] == words.owner[:-1]) & (broken[1:] == broken[:-1])
    return words, joined


def _languages(column: pa.Array) -> tuple[np.ndarray, dict[int, str]]:
    """A number for the language of each row, and the name of each number."""
    names = column.fill_null(NO_LANGUAGE).dictionary_encode()
    known = [zlib.crc32(x.encode()) for x in names.dictionary.to_pylist()]
    return np.array(known, np.uint64)[names.indices.to_numpy()], dict(zip(known, names.dictionary.to_pylist()))


def table_place(lang: Column, words: list[Column]) -> Column:
    """The place of a word, or pair, of a language in the bit table."""
    place = F.crc32(lang.cast("binary")).bitwiseXOR(words[0])
    return (place.bitwiseXOR(F.shiftrightunsigned(words[1], 7)) if len(words) > 1 else place).bitwiseAND((1 << TABLE_BITS) - 1)


def bit_table(phrases: DataFrame, place: Column) -> np.ndarray:
    """The table with a bit for each of ``phrases``."""
    cells = phrases.select(place.alias("p")).groupBy(F.shiftright("p", 6).alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, cast(p & 63 as int))")).alias("bits")).toArrow()
    table = np.zeros(1 << (TABLE_BITS - 6), np.uint64)
    table[cells["at"].to_numpy()] = cells["bits"].to_numpy().view(np.uint64)
    return table


def _marked(table: np.ndarray, places: np.ndarray) -> np.ndarray:
    places = places & np.uint64((1 << TABLE_BITS) - 1)
    return (table[(places >> np.uint64(6)).astype(np.int64)] >> (places & np.uint64(63))) & np.uint64(1) > 0


def _added(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One place of each distinct key, and its sum."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate((np.ones(min(1, len(keys)), bool), keys[1:] != keys[:-1])))
    return order[first], np.add.reduceat(n[order], first) if len(first) else n[:0]


def stripe_batch(langs: np.ndarray, names: dict[int, str], words: np.ndarray, n: np.ndarray, hot: np.ndarray) -> pa.RecordBatch:
    """Counted phrases of one length, as a matrix of word hashes, in stripes by their prefix."""
    kept, n = _added(runs_of_rows(words, langs), n)
    langs, words = langs[kept], words[kept]
    part = np.where(np.isin(words[:, -2], hot), words[:, -1] % np.uint64(PARTS), np.uint64(0))
    keys = runs_of_rows(words[:, :-1], langs ^ (part << np.uint64(40)))
    order = np.argsort(keys)
    keys, size = keys[order], words.shape[1] - 1
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    ends = pa.array(np.append(first, len(keys)).astype(np.int32))
    heads = order[first]
    prefix = pa.ListArray.from_arrays(pa.array(np.arange(len(heads) + 1, dtype=np.int32) * size), pa.array(words[heads, :-1].ravel().view(np.int64)))
    lists = [pa.ListArray.from_arrays(ends, pa.array(x)) for x in (words[order, -1].view(np.int64), n[order])]
    spelt = pa.array([names[k] for k in langs[heads].tolist()], pa.string())
    return pa.RecordBatch.from_arrays([spelt, prefix, pa.array(part[heads].astype(np.int32)), *lists], ["lang", "prefix", "part", "next", "n"])


def runs_of_rows(words: np.ndarray, langs: np.ndarray) -> np.ndarray:
    """A hash of each row of a matrix of word hashes and its language."""
    total = langs.copy()
    for k in range(words.shape[1]):
        total = mixed(total + words[:, k])
    return total


def counted_words(documents: DataFrame) -> DataFrame:
    """Rows ``lang, word, text, n`` of every word, by its hash; the row without text has the number of all words."""

    def batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            of_row, names = _languages(batch.column(1))
            for first, data, bounds in chunks(batch.column(0)):
                words, _ = pieces(data, bounds)
                if not len(words.start):
                    continue
                langs = of_row[first:][words.owner]
                one, n = _added(mixed(words.hash + langs), np.ones(len(langs), np.int64))
                own, all_n = np.unique(langs, return_counts=True)
                size = ended(_INSIDE[data], bounds) - words.start
                texts = pa.concat_arrays([texts_at(LOWER[data], words.start[one], size[one]), pa.nulls(len(own), pa.string())])
                spelt = pa.array([names[k] for k in [*langs[one].tolist(), *own.tolist()]], pa.string())
                hashes = np.concatenate((words.hash[one].view(np.int64), np.zeros(len(own), np.int64)))
                yield pa.RecordBatch.from_arrays([spelt, pa.array(hashes), texts, pa.array(np.concatenate((n, all_n)))], ["lang", "word", "text", "n"])

    rows = documents.select("text", "lang").mapInArrow(batches, "lang string, word long, text string, n long")
    return rows.groupBy("lang", "word", "text").agg(F.sum("n").alias("n"))


def counted_phrases(spark: SparkSession, documents: DataFrame, sizes: list[int], table: np.ndarray, hot: np.ndarray) -> DataFrame:
    """Rows ``lang, words, n`` of the phrases of these lengths that occur often enough.

    ``table`` marks the frequent words if pairs are counted, and else the frequent pairs.
    """
    shared = spark.sparkContext.broadcast((table, hot))

    def batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, hot = shared.value
        held: dict[int, list[tuple[np.ndarray, np.ndarray, np.ndarray]]] = {k: [] for k in sizes}
        names: dict[int, str] = {}

        def handed_on(size: int) -> pa.RecordBatch:
            langs, words, n = (np.concatenate(x) for x in zip(*held[size]))
            held[size] = []
            return stripe_batch(langs, names, words, n, hot)

        for batch in batches:
            of_row, more = _languages(batch.column(1))
            names |= more
            for first, data, bounds in chunks(batch.column(0)):
                words, joined = pieces(data, bounds)
                if len(words.start) < 2:
                    continue
                langs, own = of_row[first:][words.owner], words.hash
                if sizes == [2]:
                    known = _marked(table, langs ^ own)
                    joined[:-1] &= known[:-1] & known[1:]
                else:
                    joined[:-1] &= _marked(table, langs[:-1] ^ own[:-1] ^ (own[1:] >> np.uint64(7)))
                for size in sizes:
                    if len(own) < size:
                        continue
                    whole = np.logical_and.reduce([joined[k:len(own) - size + 1 + k] for k in range(size - 1)])
                    at = np.flatnonzero(whole)
                    if not len(at):
                        continue
                    found = np.stack([own[at + k] for k in range(size)], axis=1)
                    one, n = _added(runs_of_rows(found, langs[at]), np.ones(len(at), np.int64))
                    held[size].append((langs[at][one], found[one], n))
                    if sum(len(x[2]) for x in held[size]) >= HELD:
                        yield handed_on(size)
        for size in sizes:
            if held[size]:
                yield handed_on(size)

    stripes = documents.select("text", "lang").mapInArrow(batches, _COUNTED).repartition("lang", "prefix", "part")
    merged = stripes.select("lang", "prefix", "part", F.inline(F.arrays_zip("next", "n"))).groupBy("lang", "prefix", "part", "next").agg(F.sum("n").alias("n"))
    return merged.where(F.col("n") >= LEAST_TIMES).select("lang", F.array_append("prefix", F.col("next")).alias("words"), "n")


def scored(phrases: DataFrame) -> DataFrame:
    """Rows ``lang, words, a, l, r, score`` of the phrases of two words and more that no longer one takes the place of."""
    longer = phrases.where(F.size("words") > 2)
    around = longer.select("lang", F.explode(F.array(F.slice("words", 1, F.size("words") - 1), F.slice("words", 2, LONGEST))).alias("words"), "n")
    around = around.groupBy("lang", "words").agg(F.max("n").alias("around"))
    left = phrases.where(F.size("words") > 1).withColumnRenamed("n", "a").join(around, ["lang", "words"], "left")
    left = left.where(f"around is null or 100 * around < {round(100 * SUBSUMED)} * a")
    cuts = left.select("lang", "words", "a", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.withColumns({"head": F.slice("words", F.lit(1), F.col("k")), "tail": F.slice("words", F.col("k") + 1, F.lit(LONGEST))})
    heads, tails = (phrases.select("lang", F.col("words").alias(x), F.col("n").alias(y)) for x, y in (("head", "l"), ("tail", "r")))
    # In decimals, as the product may pass 64 bits.
    score = F.expr("cast(a as decimal(19, 0)) * 2000000 div (cast(l as decimal(19, 0)) + r)").alias("score")
    cuts = cuts.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"]).select("lang", "words", "a", F.struct(score, "k", "l", "r").alias("cut"))
    return cuts.groupBy("lang", "words", "a").agg(F.min("cut").alias("cut")).select("lang", "words", "a", "cut.l", "cut.r", "cut.score")


def best(phrases: DataFrame, words: DataFrame, most: int) -> DataFrame:
    """The first ``most`` phrases of each language with their texts and ranks; ``words`` has ``lang, word, text``."""
    order = [F.desc("score"), F.desc("a")]
    group = F.pmod(F.xxhash64("words"), F.lit(GROUPS))
    found = phrases.withColumn("place", F.rank().over(Window.partitionBy("lang", group).orderBy(*order))).where(F.col("place") <= most)
    each = found.select("lang", "words", F.posexplode("words").alias("at", "word")).join(words, ["lang", "word"])
    texts = each.groupBy("lang", "words").agg(F.sort_array(F.collect_list(F.struct("at", "text"))).alias("texts"))
    found = found.join(texts.select("lang", "words", F.array_join("texts.text", " ").alias("phrase")), ["lang", "words"])
    for part in ([group], []):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy("lang", *part).orderBy(*order, "phrase"))).where(F.col("rank") <= most)
    return found


def collocations(spark: SparkSession, documents: DataFrame, most: int = MOST) -> DataFrame:
    """The first ``most`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``a``, ``l`` and ``r`` count the phrase and its two parts at the weakest cut, ``n`` all words of the language.
    NULL texts have no words, and a NULL language is ``und``.  Repeated rows count as often as they are there.
    """
    ship_package(spark)
    counted = counted_words(documents)
    totals = F.col("text").isNull()
    counted = stored(spark, counted.where(totals | (F.col("n") >= LEAST_TIMES)), "frequent-words")
    total, words = counted.where(totals).select("lang", F.col("n").alias("all_n")), counted.where(~totals)
    hot = words.join(F.broadcast(total), "lang").where(F.col("n") > F.col("all_n") * HOT_SHARE).select("word").distinct().toArrow()["word"].to_numpy().view(np.uint64)
    lang = F.col("lang")
    pairs = stored(spark, counted_phrases(spark, documents, [2], bit_table(words, table_place(lang, [F.col("word")])), hot), "frequent-pairs")
    marks = bit_table(pairs, table_place(lang, [F.get("words", F.lit(0)), F.get("words", F.lit(1))]))
    longer = stored(spark, counted_phrases(spark, documents, [*range(3, LONGEST + 1)], marks, hot), "frequent-phrases")
    phrases = words.select("lang", F.array("word").alias("words"), "n").unionByName(pairs).unionByName(longer)
    found = best(stored(spark, scored(phrases), "scored-phrases"), words.drop("n"), most).join(F.broadcast(total), "lang")
    return found.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("all_n").alias("n"), F.col("score").cast("long").alias("score"))


def document_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The phrases of each language of the documents."""
    return collocations(spark, read_table(spark, tables, "documents"))
