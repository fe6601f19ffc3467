"""Licence scan: entire texts are looked up by digest among known licences.

A text is normalised first: copyright notices go, letter case and punctuation are levelled,
and equivalent spellings are written alike.  Whole texts are known with and without a title line.  The digest of the result is joined with the
digests of known licence texts and notices, made by the same expressions.  Both a whole
document and each of its lines count as a text, so a notice at the foot of a page is found too.

There is no similarity threshold: a text that differs from a licence in one more word is
not that licence.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewatch.llm.common import LOWER, NOT_ALPHANUMERIC, UPPER, lookup, same_row, with_identity
from lakewatch.llm.known_licenses import RESTRICTED, TEXTS, long_texts, notices
from lakewatch.sources.tables import read_table

#: Spellings that mean the same in a licence; longer ones first.
EQUIVALENT = {
    " licence ": " license ", " licences ": " licenses ", " licenced ": " licensed ", " sub license ": " sublicense ",
    " non commercial ": " noncommercial ", " v 2 ": " version 2 ", " v 3 ": " version 3 ", " v2 ": " version 2 ", " v3 ": " version 3 ",
    " acknowledgement ": " acknowledgment ", " organisation ": " organization ", " merchantibility ": " merchantability ",
    " per cent ": " percent ", " copyright owner ": " copyright holder ", " copyright owners ": " copyright holders ", " noninfringement ": " non infringement ",
}
_MARKS = NOT_ALPHANUMERIC.replace("\n", "")


#: Copyright notices anywhere, and those that name someone at once, which only count at the start of a paragraph.
_NOTICE = r"^((c|©) )?copyright (c|©|\d{4})( |$)|^(c|©) \d{4}( |$)|^all rights reserved$"
_NAMED_NOTICE = r"^copyright (?!(holders?|owners?|notices?|laws?|licen[sc]es?|statements?|interests?|and|or|in|is|to|of)( |$))"
_TITLE = r"^(the )?(mit|expat|isc|zlib|0bsd|((new|modified|revised|simplified|original) )?bsd|bsd [0-4] clause)( [a-z]+){0,4} licen[sc]e( (mit|expat|isc|x11|zlib|bsd|bsd [0-4] clause))?$"


def _lines(text: Column) -> Column:
    """Normalised lines without copyright notices; words are separated by single spaces."""
    flat = F.translate(F.concat(F.lit(" "), F.replace(text, F.lit("\n"), F.lit(" \n ")), F.lit(" ")), _MARKS + UPPER, " " * len(_MARKS) + LOWER)
    lines = F.transform(F.split(flat, "\n"), lambda x: F.array_join(F.array_remove(F.split(x, " "), ""), " "))
    marked = F.transform(F.arrays_zip(lines.alias("x"), F.concat(F.array(F.lit("")), lines).alias("before")), lambda p: F.when(
        p["x"].startswith("copyright ") & (p["before"] == "") & p["x"].rlike(_NAMED_NOTICE), "").otherwise(p["x"]))
    return F.filter(marked, lambda x: F.coalesce(x != "", F.lit(False)) & ~x.rlike(_NOTICE))


def _alike(text: Column) -> Column:
    padded = F.concat(F.lit(" "), text, F.lit(" "))
    return F.trim(reduce(lambda t, pair: F.replace(t, F.lit(pair[0]), F.lit(pair[1])), EQUIVALENT.items(), padded))


def digests(text: Column) -> Column:
    """Digests of the whole text (at position 0), of what follows its title (at 1, NULL without one) and of each of its lines."""
    whole = lambda lines: F.array_join(lines, " ")
    texts = F.transform(F.array(_lines(text)), lambda x: F.concat(
        F.array(whole(x), F.when((F.size(x) > 1) & F.get(x, F.lit(0)).rlike(_TITLE), whole(F.slice(x, 2, F.greatest(F.size(x), F.lit(1)))))), x))
    return F.transform(texts[0], lambda x: F.md5(_alike(x)))


def known_digests(spark: SparkSession, licenses: list[tuple[str, str]]) -> DataFrame:
    """Rows ``license, digest`` of ``(SPDX identifier, text)`` pairs; of equal texts the first identifier counts."""
    table = spark.createDataFrame(licenses, "license string, text string")
    whole = table.select("license", F.explode(F.slice(digests(F.col("text")), 1, 2)).alias("digest")).where("digest is not null")
    return whole.groupBy("digest").agg(F.min("license").alias("license"))


def scan(spark: SparkSession, documents: DataFrame, licenses: list[tuple[str, str]] | None = None) -> DataFrame:
    """One row per document row: ``doc_id, license, notices, n_notice_lines, restricted``.

    ``license`` is set where the whole text is that licence; ``notices`` lists the licences
    that single lines name.  Empty and NULL texts have neither.
    """
    licenses = [*TEXTS, *long_texts(), *notices()] if licenses is None else licenses
    known = lookup(known_digests(spark, licenses), 2 * len(licenses))
    texts = documents.where(F.col("text").isNotNull()).select(*with_identity(documents), F.posexplode(digests(documents["text"])).alias("at", "digest"))
    hits = texts.join(known, "digest").groupBy("_id", "_text_hash").agg(
        F.max(F.when(F.col("at") <= 1, F.col("license"))).alias("license"),
        F.sort_array(F.collect_set(F.when(F.col("at") > 1, F.col("license")))).alias("notices"),
        F.countDistinct(F.when(F.col("at") > 1, F.col("at"))).alias("n_notice_lines"),
    )
    docs = documents.select(*with_identity(documents))
    named = F.coalesce("notices", F.array().cast("array<string>"))
    return docs.join(hits, same_row(docs, hits), "left").select(
        docs["_id"].alias("doc_id"), "license", named.alias("notices"), F.coalesce("n_notice_lines", F.lit(0)).alias("n_notice_lines"),
        F.coalesce(F.arrays_overlap(F.concat(named, F.array(F.coalesce("license", F.lit("")))), F.array(*map(F.lit, RESTRICTED))), F.lit(False)).alias("restricted"),
    )


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Licences and licence notices of every document."""
    return scan(spark, read_table(spark, tables, "documents"))
