"""Near-duplicate documents: an exact join in the metric space of Jaccard distance.

A document is its set of five-word shingles; two documents link at a distance of at most 0.2.
Unrelated documents all lie at distance 1 from each other, so whole documents make poor
pivots for a first division: everything would fall on the boundary.  The space is divided in two steps.

*Regions.*  The first pivots are single shingles.  A document lies nearest to the pivots it
contains; among those the order of hashes decides.  A neighbour within 0.2 lacks at most a
fifth of a document's shingles, so by the triangle inequality the two share some of their first
``first_shingles(n)``, and a document is copied to just these regions.  Documents that share
too few of them with anyone are alone.  The rest is divided again by all its shingles: who shares less
than four fifths is alone too, and the others need only the regions of their rarest ones, so
a passage that very many documents quote makes no crowded region.

*Joining regions.*  Each region takes a document as pivot.  Members within 0.2 of it link to it
and are then one component, within which nothing has to be compared.  This recurs with new
pivots.  What is left are pairs of different components in one region; sizes and distances to a
common pivot rule some of them out, and the rest are measured.

Equal sets are one class throughout, so copies cost a row each and no pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewatch.llm.common import SPACES, identified, lookup, same_row, shingles, stored, without, words
from lakewatch.llm.components import components
from lakewatch.session import work_root
from lakewatch.sources.tables import read_table

SHINGLE_WORDS = 5
#: How often regions are divided by new documents, and by how many regions of each document.
PIVOT_ROUNDS = 2
PIVOT_REGIONS = 8


def _extra(n: Column) -> Column:
    return F.floor(n / 20) + 1


def first_shingles(n: Column) -> Column:
    """How many of its ``n`` shingles place a document in regions: a fifth may be missing, and ``_extra`` more."""
    return (F.floor(n / 5) + _extra(n)).cast("int")


def least_shared(n: Column) -> Column:
    """How many of those a document of ``n`` shingles shares at least with any neighbour, which has 0.8 n or more."""
    return _extra(F.ceil(n * 4 / 5)).cast("int")


def with_sets(texts: DataFrame, *keep: str) -> DataFrame:
    """Adds ``shingles``, the sorted distinct shingle hashes of column ``text``; fewer words than a shingle are one."""
    table = texts.select(*keep, words(F.coalesce("text", F.lit("")), SPACES).alias("w"))
    grams = F.when(F.size("w") >= SHINGLE_WORDS, F.array_distinct(shingles("w", SHINGLE_WORDS))).when(F.size("w") > 0, F.array(F.xxhash64("w")))
    return table.select(*keep, F.sort_array(F.coalesce(grams, F.array().cast("array<bigint>"))).alias("shingles"))


def measured(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Adds ``shared`` and ``total``, the sizes of intersection and union, to pairs ``a, b``."""
    one, two = (sets.select(F.col("set_id").alias(x), F.col("shingles").alias(f"_{x}")) for x in "ab")
    both = pairs.join(one, "a").join(two, "b").withColumn("shared", F.size(F.array_intersect("_a", "_b")))
    return both.withColumn("total", F.size("_a") + F.size("_b") - F.col("shared")).drop("_a", "_b")


def shared_pivots(sets: DataFrame, pivots: str) -> DataFrame:
    """Rows ``set_id, pivots``: of each set those of its pivots that others have too, from rare to frequent."""
    placed = sets.select("set_id", F.explode(pivots).alias("pivot"))
    frequency = placed.groupBy("pivot").agg(F.count("*").alias("times")).where("times > 1")
    found = placed.join(frequency, "pivot").groupBy("set_id").agg(F.sort_array(F.collect_list(F.struct("times", "pivot"))).alias("pivots"))
    return found.select("set_id", F.col("pivots.pivot").alias("pivots"))


def links_between(spark: SparkSession, documents: DataFrame, sets: DataFrame) -> DataFrame:
    """All components of linked sets as ``node, root``; ``sets`` has ``set_id, n, _text_hash, first``."""
    sizes = sets.where("n >= 4").groupBy("set_id").agg(F.any_value("n").alias("n"), F.any_value("_text_hash").alias("_text_hash"))
    maybe = shared_pivots(sets.where("n >= 4").groupBy("set_id").agg(F.any_value("first").alias("first")), "first").join(sizes, "set_id")
    maybe = stored(spark, maybe.where(F.size("pivots") >= least_shared(F.col("n"))).select("set_id", "_text_hash"), "maybe-near")

    # The same among those that are left, with all their shingles: a neighbour shares four fifths of them.
    texts = lookup(maybe.select("_text_hash").distinct(), maybe.count())
    wanted = documents.select("text", F.xxhash64("text").alias("_text_hash")).join(texts, "_text_hash", "left_semi").dropDuplicates(["_text_hash"])
    known = stored(spark, with_sets(wanted, "_text_hash").join(maybe, "_text_hash").select("set_id", "shingles"), "shingle-sets")
    near = shared_pivots(known, "shingles").join(known.select("set_id", F.size("shingles").alias("n")), "set_id")
    near = stored(spark, near.where(F.size("pivots") * 5 >= F.col("n") * 4), "near-sets")
    close = "shared * 100 >= total * 80"

    # For a division by documents a few regions of each set do: those first in the order of hashes.
    # The best pivot has few shingles of its own: the text that its copies were made of.
    own = (F.col("n") - F.size("pivots")) / F.col("n")
    some = near.select("set_id", own.alias("own"), F.explode(F.slice(F.sort_array("pivots"), 1, PIVOT_REGIONS)).alias("region"))
    measured_pairs, group = None, None
    for k in range(PIVOT_ROUNDS):
        members = some.withColumn("root", F.col("set_id")) if group is None else some.join(group, some.set_id == group.node, "left").select("set_id", "own", "region", F.coalesce("root", "set_id").alias("root"))
        centres = members.groupBy("region").agg(F.min_by(F.struct("set_id", "root"), F.struct(F.col("own") if k == 0 else F.lit(0), F.xxhash64("set_id", F.lit(k)))).alias("centre"))
        met = members.join(centres, "region").where(F.col("root") != F.col("centre.root")).groupBy("set_id", "centre.set_id").count().toDF("a", "b", "count")
        # Of the pivots that a document meets, the one it shares most regions with.
        nearest = met.groupBy("a").agg(F.max_by("b", F.struct("count", "b")).alias("b"))
        seen = measured(nearest, known).checkpoint()
        measured_pairs = seen if measured_pairs is None else measured_pairs.unionByName(seen)
        group = components(measured_pairs.where(close))

    # Of its shared pivots a set has at least 0.8 n in common with a neighbour, so one of the rarest must be among them.
    rare = F.slice("pivots", 1, F.size("pivots") - F.ceil(F.col("n") * 4 / 5).cast("int") + 1)
    member = near.select("set_id", "n", F.size("pivots").alias("most"), F.posexplode(rare).alias("at", "region")).withColumn("most", F.col("most") - F.col("at")).join(group, F.col("set_id") == group.node, "left").select("set_id", "n", "most", "region", F.coalesce("root", "set_id").alias("root"))
    mixed = member.groupBy("region").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high").select("region")
    member = member.join(mixed, "region")
    x, y = (member.select("region", *[F.col(c).alias(f"{c}_{s}") for c in ("set_id", "n", "most", "root")]) for s in "ab")
    # Neighbours share four ninths of their sizes together, and no more than the shared pivots from their first common one on.
    pairs = x.join(y, "region").where("root_a != root_b and n_a * 5 >= n_b * 4 and (n_a < n_b or n_a = n_b and set_id_a < set_id_b) and least(most_a, most_b) * 9 >= (n_a + n_b) * 4")
    pairs = pairs.select(F.col("set_id_a").alias("a"), F.col("set_id_b").alias("b")).distinct()
    # Triangle inequality: neighbours lie at distances from a common pivot that differ by 0.2 at most.
    away = measured_pairs.select(F.col("a").alias("node"), F.col("b").alias("centre"), (1 - F.col("shared") / F.col("total")).alias("d"))
    apart = pairs.join(away.select(F.col("node").alias("a"), "centre", F.col("d").alias("d_a")), "a").join(away.select(F.col("node").alias("b"), "centre", F.col("d").alias("d_b")), ["b", "centre"])
    pairs = pairs.join(apart.where("abs(d_a - d_b) > 0.2000001").select("a", "b").distinct(), ["a", "b"], "left_anti")
    return components(measured_pairs.where(close).select("a", "b").unionByName(measured(pairs, known).where(close).select("a", "b")))


def placed_documents(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """One row per document row: ``doc_id, _text_hash, n, root``, its number of shingles and its component."""
    spark.sparkContext.setCheckpointDir(work_root(spark))
    docs = with_sets(documents.select("doc_id", "text", F.xxhash64("text").alias("_text_hash")), "doc_id", "_text_hash").withColumn("n", F.size("shingles"))
    docs = docs.select("doc_id", "_text_hash", "n", F.xxhash64("shingles").alias("set_id"), F.slice("shingles", 1, first_shingles(F.col("n"))).alias("first"))
    docs = stored(spark, docs, "first-shingles")
    roots = links_between(spark, documents, docs)
    placed = docs.select("doc_id", "_text_hash", "n", "set_id").join(roots, docs.set_id == roots.node, "left").withColumn("root", F.coalesce("root", "set_id"))
    return placed.select("doc_id", "_text_hash", "n", "root")


def near_duplicates(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """One row per document row: ``doc_id, _text_hash, n_shingles, component_id``.

    ``component_id`` is the smallest ``doc_id`` that links lead to, its own included.  A text without
    words, or NULL, has an empty set and links with nothing, not even another empty one.
    """
    placed = placed_documents(spark, documents)
    least = placed.where("n > 0").groupBy("root").agg(F.min("doc_id").alias("least"))
    return placed.join(least, "root", "left").select(
        "doc_id", "_text_hash", F.col("n").cast("long").alias("n_shingles"), F.when(F.col("n") > 0, F.col("least")).otherwise(F.col("doc_id")).alias("component_id"))


def keep_one_each(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """The documents without near-duplicates, with all their columns: of each component one row with the smallest id stays.

    Of different texts under that id the one with the least hash stays.  Texts without words all stay.
    """
    placed = stored(spark, placed_documents(spark, documents).where("n > 0"), "placed")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_text_hash")
    judged = placed.groupBy("root", "doc_id", "_text_hash").count().join(placed.groupBy("root").agg(F.min(place).alias("best")), "root")
    stays = place.eqNullSafe(F.col("best"))
    identity = [F.col("doc_id").alias("_id"), "_text_hash"]
    repeated = stored(spark, judged.where(stays & (F.col("count") > 1)).select(*identity), "repeated-rows")
    single = without(documents, judged.where(~stays | (F.col("count") > 1)).select(*identity))
    rows = identified(documents)
    repeated = lookup(repeated, repeated.count())
    return single.unionByName(rows.join(repeated, same_row(rows, repeated), "left_semi").dropDuplicates(["_id", "_text_hash"]).select("row.*"))


def document_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Shingle count and near-duplicate component of every document."""
    return near_duplicates(spark, read_table(spark, tables, "documents")).drop("_text_hash")
