"""Spelling variants: frequent words and the rarer ones that differ from them by one character.

*Counting.*  Runs of Latin letters of all texts are counted.  A small share of the occurrences, chosen by
a hash of document and word, loses a letter first: misspellings that are known, against which the grouping can be measured.

*Index.*  A word, with a mark at either end, is cut into one gram for each place: the shortest that isn't
frequent among all words, ``SHORTEST`` characters at least and half the word at most.  Which gram a place has
depends on the gram's own characters alone, so one edit changes no more grams than those that cover
one place.  The greatest number of grams over any place bounds the affected ones of the word.

*Merging.*  Two words at one edit from each other share all grams but the affected ones.  So they
share one of their rarest ``affected + 1`` grams, and only those lists are merged.  Lists are kept apart by length of the word
and place of the gram, which one edit moves by one at most.  What meets in a list is verified by its edit distance.

*Groups.*  A word's form is its most frequent near word, if that is ``TIMES`` times as frequent; its root is the last of that chain.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewatch.llm.common import stored
from lakewatch.llm.word_hashes import LOWER, Words, chunks, ended, found_words, texts_at
from lakewatch.session import ship_package
from lakewatch.sources.tables import read_table

#: One in so many occurrences loses a letter.
MISSPELT = 199
LEAST_LETTERS = 6
LEAST_TIMES = 5
#: How many times as frequent as the word its form must be.
TIMES = 5
#: Lengths of grams.
SHORTEST, LONGEST = 2, 8
#: Greatest number of frequent grams of each length that the dictionary holds; it goes to every executor.
FREQUENT_GRAMS = 20_000

_TWO_BYTES = 0xC3  # begins each of the letters from U+00C0 to U+00FF in UTF-8
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), _TWO_BYTES]] = True
#: What a byte adds to a CRC-32, by the last byte of the sum so far.
_CRC = np.array([zlib.crc32(bytes([k ^ 0xFF])) ^ 0xFF000000 for k in range(256)], np.uint32)


def checksums(words: Words, size: np.ndarray, heads: list[bytes]) -> np.ndarray:
    """CRC-32 of each word, in lower case, behind its row's ``heads``: all words at once, letter by letter."""
    begun = np.array([zlib.crc32(h) for h in heads], np.uint32) ^ np.uint32(0xFFFFFFFF)
    order = np.argsort(-size, kind="stable")
    state, start, longest = begun[words.owner[order]], words.start[order], size[order]
    low = LOWER[words.data]
    usual = int(np.searchsorted(-longest, -64))  # the few longer ones go first in order
    for k in range(usual):
        own = low[start[k]:start[k] + longest[k]].tobytes()
        state[k] = zlib.crc32(own, int(state[k]) ^ 0xFFFFFFFF) ^ 0xFFFFFFFF
    for k in range(int(longest[usual]) if usual < len(longest) else 0):
        live = slice(usual, int(np.searchsorted(-longest, -k)))
        now = state[live]
        state[live] = _CRC[(now ^ low[start[live] + k]) & np.uint32(255)] ^ (now >> np.uint32(8))
    out = np.empty_like(state)
    out[order] = state ^ np.uint32(0xFFFFFFFF)
    return out


def letter_runs(data: np.ndarray, bounds: np.ndarray) -> tuple[Words, np.ndarray, np.ndarray]:
    """The runs of Latin letters, with their sizes in bytes and in characters."""
    inside = _LETTER[data]
    inside[1:] |= data[:-1] == _TWO_BYTES
    words = found_words(data, bounds, inside)
    ends = ended(inside, bounds)
    pairs = np.concatenate(([0], np.cumsum(data == _TWO_BYTES)))
    size = ends - words.start
    return words, size, size - (pairs[ends] - pairs[words.start])


def word_counts(documents: DataFrame) -> DataFrame:
    """Rows ``word, n`` of the words with enough letters that occur often enough in all texts."""

    def batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spelt, counts = [], []
            for first, data, bounds in chunks(batch.column(1)):
                words, size, letters = letter_runs(data, bounds)
                if not len(size):
                    continue
                ids = batch.column(0).slice(first, words.rows).to_pylist()
                sums = checksums(words, size, [b"%s:" % ("" if i is None else str(i)).encode() for i in ids])
                changed = sums % MISSPELT == 0
                low = LOWER[data]
                for k in np.flatnonzero(changed & (letters > LEAST_LETTERS)):
                    word = low[words.start[k]:words.start[k] + size[k]].tobytes().decode()
                    gone = int(sums[k]) % len(word)
                    spelt.append(pa.array([word[:gone] + word[gone + 1:]]))
                    counts.append(np.ones(1, np.int64))
                plain = np.flatnonzero(~changed & (letters >= LEAST_LETTERS))
                _, one, times = np.unique(words.hash[plain], return_index=True, return_counts=True)
                spelt.append(texts_at(low, words.start[plain[one]], size[plain[one]]))
                counts.append(times)
            if spelt:
                table = pa.table({"word": pa.concat_arrays(spelt), "n": np.concatenate(counts)}).group_by("word").aggregate([("n", "sum")])
                yield from table.select(["word", "n_sum"]).rename_columns(["word", "n"]).to_batches()

    found = documents.select("doc_id", "text").mapInArrow(batches, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_TIMES)


def longest_gram(length: int) -> int:
    """The longest gram where words of up to this length meet."""
    return min(LONGEST, max(4, length // 2))


def frequent_grams(words: DataFrame) -> dict[str, int]:
    """The grams that more than one in ``FREQUENT_GRAMS`` places of all words begin with, and how often."""

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            counts: Counter = Counter()
            for word in frame["word"]:
                marked = f"^{word}$"
                counts[""] += len(marked)
                for q in range(SHORTEST, longest_gram(len(word) + 1) + 1):
                    counts.update([marked[p:p + q] for p in range(len(marked) - q + 1)])
            yield pd.DataFrame(counts.items(), columns=["gram", "n"])

    counts = words.select("word").mapInPandas(batches, "gram string, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    places = F.max(F.when(F.col("gram") == "", F.col("n")))
    bound = counts.where("gram = ''").agg((places / FREQUENT_GRAMS).alias("bound"))
    return {r.gram: r.n for r in counts.where("gram != ''").join(F.broadcast(bound), F.col("n") > F.col("bound")).collect()}


def rarest_grams(word: str, longest: int, frequent: dict[str, int]) -> list[tuple[int, str]]:
    """Place and text of the grams of a word whose lists are merged: the affected ones and one more, from the rarest on."""
    marked = f"^{word}$"
    grams, over = [], [0] * (len(marked) + 1)
    for p in range(len(marked) - 1):
        q = SHORTEST
        while q < longest and p + q < len(marked) and marked[p:p + q] in frequent:
            q += 1
        gram = marked[p:p + q]
        grams.append((frequent.get(gram, 0), gram, p))
        over[p] += 1
        over[min(p + q, len(marked))] -= 1
    affected = covering = 0
    for step in over:
        covering += step
        affected = max(affected, covering)
    return [(p, gram) for _, gram, p in sorted(grams)[:affected + 1]]


def near_words(spark: SparkSession, words: DataFrame) -> DataFrame:
    """Rows ``word, n, near, near_n``: each word with every word at one edit from it; ``words`` has ``word, n``."""
    frequent = spark.sparkContext.broadcast(frequent_grams(words))

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for word, n in zip(frame["word"], frame["n"]):
                size = len(word)
                own = rarest_grams(word, longest_gram(size), frequent.value)
                rows += [(size, p, gram, False, word, n) for p, gram in own]
                if longest_gram(size + 1) != longest_gram(size):
                    own = rarest_grams(word, longest_gram(size + 1), frequent.value)
                rows += [(size + 1, p + k, gram, True, word, n) for p, gram in own for k in (0, 1)]
            yield pd.DataFrame(rows, columns=["size", "place", "gram", "shorter", "word", "n"])

    lists = stored(spark, words.mapInPandas(batches, "size int, place int, gram string, shorter boolean, word string, n long"), "gram-lists")
    full = lists.where("not shorter").select("size", "place", "gram", F.col("word").alias("near"), F.col("n").alias("near_n"))
    pairs = lists.join(full, ["size", "place", "gram"]).where((F.col("shorter") | (F.col("word") < F.col("near"))) & (F.levenshtein("word", "near", 1) == 1))
    pairs = pairs.select("word", "n", "near", "near_n")
    return pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))).distinct()


def roots(spark: SparkSession, forms: DataFrame) -> DataFrame:
    """Rows ``word, root`` for ``word, form``: the end of each chain of forms, by doubling the steps."""
    known = stored(spark, forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        further = known.select(F.col("word").alias("root"), F.col("root").alias("next"))
        known = stored(spark, known.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        moved = known.where("moved").limit(1).count()
        known = known.drop("moved")
        if not moved:
            return known


def spelling_variants(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """One row per word: ``word, form, root, n, n_near, form_n``.

    NULL and empty texts have no words; a row without an id counts as one with an empty id.  Without documents there are no rows.
    """
    ship_package(spark)
    words = stored(spark, word_counts(documents), "word-counts")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    found = near_words(spark, words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"), F.first("n").alias("own"))
    fits = -F.col("best.less") >= TIMES * F.col("own")
    found = stored(spark, found.select("word", "n_near", F.when(fits, F.col("best.near")).alias("form"), F.when(fits, -F.col("best.less")).alias("form_n")), "near-words")
    out = words.join(found, "word", "left").join(roots(spark, found.where("form is not null")), "word", "left")
    return out.select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")


def document_spelling_variants(spark: SparkSession, tables: str) -> DataFrame:
    """The words of all documents, grouped by spelling."""
    return spelling_variants(spark, read_table(spark, tables, "documents"))
