"""Near-duplicate documents by HyperMinHash: small sketches find candidates, whole sets decide.

A document is its set of two-word shingles.  The first bits of a shingle's hash choose one of
``BUCKETS`` buckets; each bucket keeps of its least hash only the number of leading zeros and
``MANTISSA`` bits after them, 15 bits in all.  An empty bucket borrows from a random other one, the
same for every document, so short texts have full sketches too.

*Banding.*  ``BAND`` registers together are a key; documents that share a key are candidates.  A pair with a
Jaccard similarity of 0.8 shares none of the ``BUCKETS // BAND`` keys once in 600 million times.

*Candidates.*  Documents with one key aren't paired all with all.  One of them is the key's centre, and the
rest are compared with it; whoever is near joins its component.  This recurs with new centres.  What different
components still share a key is compared in blocks, inside tasks that hand on only the links they find.

*Verification.*  Equal registers estimate the similarity, less those expected to agree by accident.  Pairs
far below the limit go; all others are measured on the whole sets.  Equal sets are one class throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewatch.llm.common import SPACES, lookup, stored
from lakewatch.llm.components import components
from lakewatch.llm.word_hashes import chunks, distinct_runs, found_words, not_bytes, runs
from lakewatch.session import ship_package, work_root
from lakewatch.sources.tables import read_table

SHINGLE_WORDS = 2
BUCKET_BITS = 8
BUCKETS = 1 << BUCKET_BITS
MANTISSA = 9
BAND = 5
#: Pairs with a lower estimate aren't measured: six standard errors below 0.8.
LEAST_ESTIMATE = 0.65
#: How often documents are compared with the centres of their keys before the rest is paired.
ROUNDS = 3
#: Sets that a task compares with as many others.
BLOCK = 1000

#: The other buckets in the order in which an empty one asks them.
_ASKED = np.stack([np.random.default_rng(k).permutation(BUCKETS) for k in range(BUCKETS)])


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """The sketch of each sorted set of hashes, none of them empty, as a row of ``BUCKETS`` 16-bit numbers."""
    every = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    bucket = owner * BUCKETS + (every >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    least = np.flatnonzero(np.concatenate(([True], bucket[1:] != bucket[:-1])))  # sorted, so the first of a bucket
    rest = np.maximum(every[least] << np.uint64(BUCKET_BITS), np.uint64(1))
    # As a floating-point number its exponent tells the leading zeros, and the mantissa follows.
    packed = (rest.astype(np.float64).view(np.int64) >> (52 - MANTISSA)) - (1023 << MANTISSA)
    out = np.full(len(sets) * BUCKETS, -1, np.int16)
    out[bucket[least]] = packed
    out = out.reshape(-1, BUCKETS)
    given, open_rows = out.copy(), np.flatnonzero((out < 0).any(axis=1))
    for k in range(BUCKETS):
        if not len(open_rows):
            break
        own, asked = out[open_rows], given[open_rows][:, _ASKED[:, k]]
        own = np.where(own < 0, asked, own)
        out[open_rows] = own
        open_rows = open_rows[(own < 0).any(axis=1)]
    return out


def sketched(documents: DataFrame) -> DataFrame:
    """Rows ``doc_id, text_hash, n, set_id, sketch``: the number of shingles of each text, a hash of them all, and their registers."""
    inside = not_bytes(SPACES)

    def batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, bounds in chunks(batch.column(2)):
                sets = list(distinct_runs(found_words(data, bounds, inside[data]), SHINGLE_WORDS))
                sizes = np.array([len(s) for s in sets], np.int32)
                full = np.flatnonzero(sizes)
                ids, lists = np.zeros(len(sets), np.int64), np.full(len(sets), None, object)
                if len(full):
                    for row, sketch in zip(full, registers([sets[k] for k in full])):
                        lists[row] = sketch
                        ids[row] = runs(np.array([sets[row].sum(), len(sets[row])], np.uint64), 2).view(np.int64)[0]
                own = batch.slice(first, len(sets))
                yield pa.RecordBatch.from_arrays(
                    [own.column(0), own.column(1), pa.array(sizes), pa.array(ids), pa.array(lists, pa.list_(pa.int16()))],
                    ["doc_id", "text_hash", "n", "set_id", "sketch"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")
    return rows.mapInArrow(batches, "doc_id long, text_hash long, n int, set_id long, sketch array<short>")


def whole_sets(documents: DataFrame) -> DataFrame:
    """Rows ``text_hash, shingles`` of documents that have words."""
    inside = not_bytes(SPACES)

    def batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, bounds in chunks(batch.column(1)):
                sets = [s.view(np.int64) for s in distinct_runs(found_words(data, bounds, inside[data]), SHINGLE_WORDS)]
                ends = np.concatenate(([0], np.cumsum([len(s) for s in sets]))).astype(np.int32)
                yield pa.RecordBatch.from_arrays([batch.slice(first, len(sets)).column(0), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(sets)))], ["text_hash", "shingles"])

    return documents.select("text_hash", "text").mapInArrow(batches, "text_hash long, shingles array<long>")


def band_keys(sets: DataFrame) -> DataFrame:
    """Rows ``set_id, band, key`` for each band of each sketch."""
    bands = [F.xxhash64(F.lit(k), *[F.get("sketch", F.lit(k * BAND + i)) for i in range(BAND)]) for k in range(BUCKETS // BAND)]
    return sets.select("set_id", F.posexplode(F.array(*bands)).alias("band", "key"))


def estimate(equal, n_a, n_b):
    """The Jaccard similarity by the share of equal registers, less those that agree by accident; for columns or arrays."""
    ratio = n_a / n_b
    accident = 0.169919 * 4 * ratio / ((1 + ratio) * (1 + ratio)) / (1 << MANTISSA)
    return (equal - accident) / (1 - accident)


def near(pairs: DataFrame, sets: DataFrame, known: DataFrame) -> DataFrame:
    """Of pairs ``a, b`` those at a similarity of 0.8 or more: first by their sketches, then by their whole sets."""
    one, two = (sets.select(F.col("set_id").alias(x), F.col("n").alias(f"n_{x}"), F.col("sketch").alias(f"sketch_{x}")) for x in "ab")
    close = pairs.join(one, "a").join(two, "b")
    equal = F.aggregate(F.zip_with("sketch_a", "sketch_b", lambda x, y: (x == y).cast("int")), F.lit(0), lambda total, x: total + x) / BUCKETS
    close = close.where(estimate(equal, F.col("n_a"), F.col("n_b")) >= LEAST_ESTIMATE).select("a", "b")
    one, two = (known.select(F.col("set_id").alias(x), F.col("shingles").alias(f"_{x}")) for x in "ab")
    both = close.join(one, "a").join(two, "b").withColumn("shared", F.size(F.array_intersect("_a", "_b")))
    return both.where("shared * 100 >= (size(_a) + size(_b) - shared) * 80").select("a", "b")


def linked_sets(spark: SparkSession, documents: DataFrame, placed: DataFrame) -> DataFrame:
    """The components of near sets as ``node, root``; ``placed`` is what ``sketched`` gives."""
    sets = placed.where("n > 0").groupBy("set_id").agg(F.first(F.struct("n", "text_hash", "sketch")).alias("one")).select("set_id", "one.*")
    keys = band_keys(sets)
    shared = keys.groupBy("key").agg(F.min("set_id").alias("low"), F.max("set_id").alias("high")).where("low != high").select("key")
    keys = stored(spark, keys.join(shared, "key"), "shared-bands")

    # Sketches and whole sets of those that share a key with another one.
    sets = stored(spark, sets.join(keys.select("set_id").distinct(), "set_id", "left_semi"), "sketches")
    texts = sets.select("set_id", "text_hash")
    texts = lookup(texts, texts.count())
    wanted = documents.select("text", F.xxhash64("text").alias("text_hash")).join(texts, "text_hash", "left_semi").dropDuplicates(["text_hash"])
    known = stored(spark, whole_sets(wanted).join(texts, "text_hash").select("set_id", "shingles"), "whole-sets")

    links, roots = None, None
    for k in range(ROUNDS):
        members = _with_roots(keys, roots)
        mixed = members.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.min_by(F.struct("set_id", "root"), F.xxhash64("set_id", F.lit(k))).alias("centre")).where("low != high")
        met = members.join(mixed.select("key", "centre"), "key").where("root != centre.root").groupBy(F.col("set_id").alias("a"), F.col("centre.set_id").alias("b")).count()
        # Of the centres that a set meets, the one it shares most keys with.
        nearest = met.groupBy("a").agg(F.max_by("b", F.struct("count", "b")).alias("b"))
        found = stored(spark, near(nearest, sets, known), "near-centres")
        links = found if links is None else links.unionByName(found)
        roots = components(links)
    return components(links.unionByName(links_left(_with_roots(keys, roots), known)))


def links_left(members: DataFrame, known: DataFrame) -> DataFrame:
    """Links ``a, b`` between the components that share a key; ``members`` has ``key, band, set_id, root``.

    The sets of a key are dealt out in blocks, and each task compares two blocks.  It hands on only links that join
    components, so a group whose members are nearly similar makes no table of pairs.
    """
    mixed = members.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.ceil(F.count("*") / BLOCK).alias("blocks")).where("low != high")
    blocks = members.join(mixed.select("key", "blocks"), "key").withColumn("block", F.pmod(F.xxhash64("set_id"), "blocks"))
    blocks = blocks.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).withColumns({"one": F.least("block", "other"), "two": F.greatest("block", "other")})

    def compared(table: pa.Table) -> pa.Table:
        ids, group, block = (table[c].to_numpy().copy() for c in ("set_id", "root", "block"))
        sets = [x.view(np.uint64) for x in table["shingles"].to_numpy()]
        sizes, sketches, band = np.array([len(x) for x in sets]), registers(sets), table["band"][0].as_py()
        across, links = table["one"][0].as_py() != table["two"][0].as_py(), []
        for k in range(len(ids) - 1):
            rest = slice(k + 1, None)
            open_pairs = (group[rest] != group[k]) & (5 * np.minimum(sizes[rest], sizes[k]) >= 4 * np.maximum(sizes[rest], sizes[k]))
            if across:
                open_pairs &= block[rest] != block[k]
            at = np.flatnonzero(open_pairs) + k + 1
            equal = sketches[at] == sketches[k]
            # A pair that shares several keys is compared for the first of them only.
            first = equal[:, :BUCKETS // BAND * BAND].reshape(len(at), BUCKETS // BAND, BAND).all(axis=2).argmax(axis=1) == band
            for j in at[first & (estimate(equal.mean(axis=1), sizes[at], sizes[k]) >= LEAST_ESTIMATE)]:
                if group[j] != group[k]:
                    shared = len(np.intersect1d(sets[j], sets[k], assume_unique=True))
                    if shared * 100 >= (sizes[j] + sizes[k] - shared) * 80:
                        links.append((ids[k], ids[j]))
                        group[group == group[j]] = group[k]
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"a": a, "b": b})

    return blocks.join(known, "set_id").select("key", "band", "one", "two", "block", "set_id", "root", "shingles").groupBy("key", "one", "two").applyInArrow(compared, "a long, b long")


def _with_roots(keys: DataFrame, roots: DataFrame | None) -> DataFrame:
    """Adds to ``key, band, set_id`` the component that a set is in so far."""
    if roots is None:
        return keys.withColumn("root", F.col("set_id"))
    return keys.join(roots, keys.set_id == roots.node, "left").select("key", "band", "set_id", F.coalesce("root", "set_id").alias("root"))


def near_duplicates(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """One row per document row: ``doc_id, text_hash, n_shingles, component_id, kept``.

    ``component_id`` is the smallest ``doc_id`` that links lead to, its own included, and ``kept`` tells
    whether it is the document's own.  A text without words, or NULL, has an empty set and links with nothing.
    A row without an id links like others but names no component: one of such rows alone has NULL and isn't kept.
    """
    spark.sparkContext.setCheckpointDir(work_root(spark))
    ship_package(spark)
    placed = stored(spark, sketched(documents), "sketched")
    roots = linked_sets(spark, documents, placed)
    least = placed.where("n > 0").groupBy("set_id").agg(F.min("doc_id").alias("least")).join(roots, F.col("set_id") == roots.node, "left")
    least = least.select("set_id", "least", F.coalesce("root", "set_id").alias("root"))
    least = least.join(least.groupBy("root").agg(F.min("least").alias("component")), "root").select("set_id", "component")
    component = F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("doc_id"))
    rows = placed.drop("sketch").join(least, "set_id", "left").withColumn("component_id", component)
    return rows.select("doc_id", "text_hash", F.col("n").cast("long").alias("n_shingles"), "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)).alias("kept"))


def document_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Shingle count and near-duplicate component of every document, by two-word shingles."""
    return near_duplicates(spark, read_table(spark, tables, "documents")).drop("text_hash")
