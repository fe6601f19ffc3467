"""Benchmark decontamination: a prefix-filtered set join of documents with benchmark items.

An item counts as present where a window of its consecutive words occurs in a document.
Both sides are cut into short word shingles.  Only shingles that occur in the benchmark
are kept from the documents, which gives each shingle's frequency over the whole corpus.
A window can only occur where its rarest shingle does, so that one shingle (the prefix of
the window in order of rarity) is joined; candidates that would overhang the document are
dropped, and the rest are verified shingle by shingle over the length of the window.

Everything runs as DataFrame expressions.  Only the benchmark's shingles are broadcast, and
only up to a stated number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakewatch.llm.common import NOT_ALPHANUMERIC, lookup, same_row, shingles, stored, with_identity, without, words
from lakewatch.sources.tables import read_table

WINDOW_WORDS = 13
SHINGLE_WORDS = 5
#: A document is contaminated if at least one in so many of its words lies in benchmark windows.
CONTAMINATED_ONE_IN = 20

def benchmark_shingles(benchmark: DataFrame, window: int, size: int) -> DataFrame:
    """Rows ``item_id, _item, at, h, q, span``: the shingles of each item; ``span`` is the item's window length."""
    items = benchmark.select("item_id", F.xxhash64("item_id", "text").alias("_item"), words(F.col("text"), NOT_ALPHANUMERIC).alias("w")).where(F.size("w") > 0).distinct()
    items = items.withColumns({"q": F.least(F.size("w"), F.lit(min(size, window))), "span": F.least(F.size("w"), F.lit(window))})
    by_size = F.lit(None).cast("array<bigint>")
    for q in range(1, size + 1):
        by_size = F.when(F.col("q") == q, shingles("w", q)).otherwise(by_size)
    return items.select("item_id", "_item", "q", "span", F.posexplode(by_size).alias("at", "h"))


def overlaps(spark: SparkSession, documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, size: int = SHINGLE_WORDS) -> DataFrame:
    """Every occurrence of a benchmark window: ``_id, _text_hash, item_id, start, span`` (word positions).

    Documents and items without words have none.  An item shorter than the window is one
    window of its own length.  Repeated rows of either table give the same occurrences once.
    """
    ours = stored(spark, benchmark_shingles(benchmark, window, size), "benchmark-shingles")
    rows = ours.count()
    sizes = [r.q for r in ours.select("q").distinct().collect()]  # at most ``size`` values
    known = ours.select("h", "q").distinct()
    docs = documents.where(F.col("text").isNotNull()).select(*with_identity(documents), words(documents["text"], NOT_ALPHANUMERIC).alias("w"))
    found = None
    for q in sizes or [size]:
        runs = docs.select("_id", "_text_hash", F.size("w").alias("n"), F.posexplode(shingles("w", q)).alias("pos", "h"))
        part = runs.join(lookup(known.where(F.col("q") == q).select("h"), rows), "h")
        found = part if found is None else found.unionByName(part)
    found = stored(spark, found.distinct(), "shingle-matches")

    frequency = found.groupBy("h").count()
    ranked = ours.join(lookup(frequency, rows), "h", "left")
    # The frame holds the shingles of the window that starts at a row; it is cut short at the item's end.
    over = Window.partitionBy("_item").orderBy("at").rowsBetween(0, window - min(size, window))
    rarest = F.min(F.struct("count", "h", "at")).over(over)
    complete = F.count("count").over(over) == F.col("span") - F.col("q") + 1
    hashes = F.collect_list("h").over(over)
    windows = ranked.select("item_id", "_item", "q", "span", "at", rarest.alias("key"), complete.alias("complete"), hashes.alias("hs")).where("complete")
    prefixes = windows.select("item_id", "q", "span", "hs", F.col("key.h").alias("h"), (F.col("key.at") - F.col("at")).alias("ahead"))

    maybe = found.join(lookup(prefixes, rows), "h").withColumn("start", F.col("pos") - F.col("ahead"))
    maybe = maybe.where((F.col("start") >= 0) & (F.col("start") + F.col("span") <= F.col("n")))
    # Shingles that together cover the window: every q-th, and the last.
    cover = F.array_distinct(F.concat(F.sequence(F.lit(0), F.col("span") - F.col("q"), F.col("q")), F.array(F.col("span") - F.col("q"))))
    keys = ["_id", "_text_hash", "item_id", "start", "span"]
    needed = maybe.select(*keys, F.size(cover).alias("needs"), F.explode(F.transform(cover, lambda k: F.struct((F.col("start") + k).alias("pos"), F.get("hs", k).alias("h")))).alias("x"))
    needed = needed.select(*keys, "needs", "x.pos", "x.h").distinct()
    there = found.select(F.col("_id").alias("_i"), F.col("_text_hash").alias("_t"), F.col("pos").alias("_p"), F.col("h").alias("_h"))
    sure = needed.join(there, F.col("_id").eqNullSafe(F.col("_i")) & (F.col("_text_hash") == F.col("_t")) & (F.col("pos") == F.col("_p")) & (F.col("h") == F.col("_h")), "left_semi")
    return sure.groupBy(*keys, "needs").count().where("count = needs").select(*keys)


def contamination(spark: SparkSession, documents: DataFrame, benchmark: DataFrame, one_in: int = CONTAMINATED_ONE_IN, **how: int) -> DataFrame:
    """One row per document row with its benchmark hits and verdict, plus the identity columns.

    ``n_words``; ``n_hit``, the words inside any occurring window; ``n_items`` and
    ``items_sha256``, the distinct items found (items without an id hit words but are not
    listed); ``contaminated``.  A document without words or text is clean.
    """
    spans = overlaps(spark, documents, benchmark, **how)
    inside = F.array_distinct(F.flatten(F.transform(F.collect_set(F.struct("start", "span")), lambda s: F.sequence(s["start"], s["start"] + s["span"] - 1))))
    hits = spans.groupBy("_id", "_text_hash").agg(F.size(inside).cast("long").alias("n_hit"), F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    docs = documents.select(*with_identity(documents), F.greatest(F.size(words(documents["text"], NOT_ALPHANUMERIC)), F.lit(0)).cast("long").alias("n_words"))
    out = docs.join(hits, same_row(docs, hits), "left").select(
        docs["_id"], docs["_text_hash"], "n_words",
        F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )
    return out.select(
        "_id", "_text_hash", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (F.col("n_hit") * one_in >= F.col("n_words"))).alias("contaminated"),
    )


def drop_contaminated(spark: SparkSession, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with all their columns."""
    bad = contamination(spark, documents, benchmark).where("contaminated").select("_id", "_text_hash").distinct()
    return without(documents, bad)


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark hits of every document."""
    found = contamination(spark, read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
    return found.select(F.col("_id").alias("doc_id"), "n_words", "n_hit", "n_items", "items_sha256", "contaminated")
