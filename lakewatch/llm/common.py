"""Helpers shared by the corpus operators: row identity, stored intermediate tables and size-checked broadcasts.

A document row is identified by its ``doc_id`` together with a hash of its text, so
rows without an id, or with an id that occurs twice, keep results of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewatch.sources.lake import stored

#: Greatest number of rows of a lookup table that is sent to every executor.
BROADCAST_ROWS = 1_000_000

#: The characters between words: white space, or all of ASCII but letters and digits.
SPACES = " \t\n\x0b\x0c\r"
NOT_ALPHANUMERIC = "".join(c for c in map(chr, range(128)) if not c.isalnum())

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(text: Column) -> Column:
    """Lower-cases A-Z only."""
    return F.translate(text, UPPER, LOWER)


def words(text: Column, between: str, fold: bool = True) -> Column:
    """Runs of characters outside ``between``; ``fold`` lower-cases A-Z.

    One ``translate`` and a split at single spaces take a tenth of the time of a regular expression.
    """
    return F.array_remove(F.split(F.translate(text, between + UPPER * fold, " " * len(between) + LOWER * fold), " "), "")


def shingles(of: str, size: int) -> Column:
    """Hashes of every run of ``size`` words of array column ``of``, by position."""
    n = F.size(of)
    at = F.when(n >= size, F.sequence(F.lit(0), n - size)).otherwise(F.array().cast("array<int>"))
    return F.transform(at, lambda i: F.xxhash64(*[F.get(F.col(of), i + k) for k in range(size)]))


def lookup(df: DataFrame, rows: int) -> DataFrame:
    """Marks a lookup table of ``rows`` rows for broadcast if that is within the bound; else Spark shuffles it."""
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df


def same_row(a: DataFrame, b: DataFrame) -> Column:
    """Join condition on the identity columns ``_id`` and ``_text_hash`` of two tables."""
    return a["_id"].eqNullSafe(b["_id"]) & a["_text_hash"].eqNullSafe(b["_text_hash"])


def with_identity(documents: DataFrame) -> list[Column]:
    """The identity columns of each document row."""
    return [documents["doc_id"].alias("_id"), F.xxhash64(documents["text"]).alias("_text_hash")]


def identified(documents: DataFrame) -> DataFrame:
    """Each document row as a struct ``row`` beside its identity, so none of its own columns can clash."""
    return documents.select(F.struct("*").alias("row"), *with_identity(documents))


def without(documents: DataFrame, gone: DataFrame) -> DataFrame:
    """The document rows whose identity isn't in ``gone``, with their own columns."""
    rows = identified(documents)
    return rows.join(gone, same_row(rows, gone), "left_anti").select("row.*")
