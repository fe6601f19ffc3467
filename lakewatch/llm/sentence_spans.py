"""Repeated passages: runs of words that occur before are removed, piece by piece.

Each text is cut after its sentences and lines, so that the pieces joined give the text again.  A long
sentence is cut further before words with the least hash of some ``WINDOW`` neighbours.  That depends on the
words around a cut only, so a passage is cut alike wherever it stands, and no piece gets long.

The shortest runs of pieces with ``LEAST_WORDS`` words are hashed without case and punctuation, and
the hashes of all documents are joined.  Any ``PASSAGE`` words in common hold such a run.  Of each run the
first occurrence, by document id and place, stays; pieces covered by any other occurrence go.  A
longer passage is covered run by run.  A text with fewer words is one run.

Runs are counted by their hashes alone first, and places are compared only of those that repeat.  A run that very
many documents share is reduced to its first place before the join, and Spark splits its rows over tasks there.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructType

from lakewatch.llm.common import NOT_ALPHANUMERIC, SPACES, same_row, stored, with_identity
from lakewatch.session import ship_package
from lakewatch.sources.tables import read_table

#: Shorter runs repeat by chance.
LEAST_WORDS = 13
#: Sentences with more words are cut further, at least once in every WINDOW words.
LONG, WINDOW = 18, 10
#: At most LONG words lie before the first common cut, LEAST_WORDS - 1 + WINDOW in a run, and WINDOW behind it.
PASSAGE = LONG + LEAST_WORDS - 1 + WINDOW + WINDOW
#: Bytes of text that are worked on at once.
GROUP = 1 << 20

_SPACE, _END = (np.isin(np.arange(256), list(marks.encode())) for marks in (SPACES, ".!?"))
_IN_WORD = ~np.isin(np.arange(256), list(NOT_ALPHANUMERIC.encode()))
_VALUE = np.array([int.from_bytes(hashlib.blake2b(bytes([c]).lower(), digest_size=8).digest(), "big") for c in range(256)], np.uint64) * _IN_WORD
_BASE = 0x9E3779B97F4A7C15


@lru_cache(1)
def _powers(bits: int) -> list[np.ndarray]:
    """The powers of the hash base and of its inverse, modulo 2^64."""
    return [np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full((1 << bits) - 1, x, np.uint64)])) for x in (_BASE, pow(_BASE, -1, 1 << 64))]


class Pieces:
    """Texts that stand one after another in ``data``, from ``edges[i]`` to ``edges[i + 1]``, cut into pieces."""

    def __init__(self, data: np.ndarray, edges: np.ndarray):
        self.data, self.edges = data, edges
        self.powers, self.inverse = _powers(max(20, len(data).bit_length()))
        inside = _IN_WORD[data]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        at = edges[edges < len(data)]
        begins[at] = inside[at]
        self.starts = np.flatnonzero(begins)
        self.first_word = np.searchsorted(self.starts, edges)
        self.hashes = self._word_hashes()
        self.cuts = self._cuts()
        self.text = np.searchsorted(edges, self.starts[self.cuts], "right") - 1

    def _word_hashes(self) -> np.ndarray:
        if not len(self.starts):
            return np.zeros(0, np.uint64)
        h = np.add.reduceat(_VALUE[self.data] * self.powers[:len(self.data)], self.starts) * self.inverse[self.starts]
        h = (h ^ h >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
        return h ^ h >> np.uint64(32)

    def _cuts(self) -> np.ndarray:
        """The numbers of the words that begin a piece."""
        n, h = len(self.starts), self.hashes
        ends = _END[self.data]
        ends[:-1] &= _SPACE[self.data[1:]]
        cut = np.zeros(n + 1, bool)
        cut[np.searchsorted(self.starts, np.flatnonzero(ends | (self.data == 10)))] = True
        cut[self.first_word] = True
        sizes = np.diff(np.append(np.flatnonzero(cut[:n]), n))
        sentence, long = np.repeat(np.arange(len(sizes)), sizes), np.repeat(sizes > LONG, sizes)
        windows = n - WINDOW + 1
        if windows > 0:
            least = h[:windows].copy()
            for k in range(1, WINDOW):
                np.minimum(least, h[k:k + windows], out=least)
            whole = long[:windows] & (sentence[:windows] == sentence[WINDOW - 1:])
            for k in range(WINDOW):
                cut[k:k + windows] |= whole & (h[k:k + windows] == least)
        return np.flatnonzero(cut[:n])

    def runs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Text, first and last piece and hash of the shortest runs from each piece on and up to each piece."""
        bounds = np.append(self.cuts, len(self.starts))
        begin, end = self.first_word[self.text], self.first_word[self.text + 1]
        number = np.arange(len(self.cuts))
        enough = np.minimum(bounds[:-1] + LEAST_WORDS, np.where(bounds[:-1] == begin, end, len(self.starts) + LEAST_WORDS))
        last = np.searchsorted(bounds, enough) - 1
        on = (enough <= end) & (bounds[np.minimum(last + 1, len(number))] <= end)
        first = np.searchsorted(bounds, bounds[1:] - LEAST_WORDS, "right") - 1
        up = (bounds[1:] - LEAST_WORDS >= begin) & (last[first] != number)
        a, b = np.concatenate([number[on], first[up]]), np.concatenate([last[on], number[up]])
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.hashes * self.powers[:len(self.hashes)])])
        h = (sums[bounds[b + 1]] - sums[bounds[a]]) * self.inverse[bounds[a]]
        zero = np.searchsorted(self.cuts, begin)[a]
        return self.text[a], a - zero, b - zero, h.view(np.int64)

    def places(self) -> tuple[np.ndarray, np.ndarray]:
        """Text and first byte of every piece; a text without words is one piece."""
        inner = self.cuts != self.first_word[self.text]
        word = self.cuts[inner]
        at, before = self.starts[word], self.starts[word - 1]
        for marks in (np.flatnonzero(_SPACE[self.data]), np.flatnonzero(self.data == 10)):
            behind = np.append(0, marks + 1)[np.searchsorted(marks, self.starts[word])]
            at = np.where(behind > before, behind, at)
        text = np.concatenate([np.arange(len(self.edges) - 1), self.text[inner]])
        at = np.concatenate([self.edges[:-1], at])
        order = np.lexsort((at, text))
        return text[order], at[order]


def groups(texts: pa.Array) -> Iterator[tuple[int, Pieces]]:
    """The pieces of some texts at a time, with the number of the first text."""
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    edges = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(edges, edges[i] + GROUP, "right")) - 1)
        yield i, Pieces(data[edges[i]:edges[j]], edges[i:j + 1] - edges[i])
        i = j


def runs(documents: DataFrame) -> DataFrame:
    """Rows ``_id, _text_hash, first, last, h``: the runs of each document, by the numbers of their pieces."""
    ship_package(documents.sparkSession)
    table = documents.where(F.col("text").isNotNull()).select(*with_identity(documents), "text")
    schema = StructType(table.schema.fields[:2]).add("first", IntegerType()).add("last", IntegerType()).add("h", LongType())

    def batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, pieces in groups(batch.column(2)):
                text, first, last, h = pieces.runs()
                rows = pa.array(text + i)
                columns = [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(first.astype(np.int32)), pa.array(last.astype(np.int32)), pa.array(h)]
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    return table.mapInArrow(batches, schema)


def repeated_runs(documents: DataFrame) -> DataFrame:
    """The runs that occur earlier too: ``_id, _text_hash, first, last``, without pieces of the earlier occurrence."""
    spans = runs(documents)
    often = spans.groupBy("h").count().where("count > 1").select("h")
    spans = stored(documents.sparkSession, spans.join(often, "h", "left_semi"), "repeated-runs")
    place = F.struct("_id", "_text_hash", "first", "last")
    again = spans.join(spans.groupBy("h").agg(F.min(place).alias("origin")), "h").where(~place.eqNullSafe(F.col("origin")))
    same_text = F.col("_id").eqNullSafe(F.col("origin._id")) & (F.col("_text_hash") == F.col("origin._text_hash"))
    first = F.when(same_text, F.greatest("first", F.col("origin.last") + 1)).otherwise(F.col("first"))
    return again.select("_id", "_text_hash", first.alias("first"), "last").where("first <= last")


def remove_repeats(documents: DataFrame) -> DataFrame:
    """One row per document row: ``doc_id``, ``text`` without repeated passages, ``n_sentences`` and ``removed``.

    ``n_sentences`` counts the pieces, ``removed`` lists the numbers of the removed ones.  NULL texts stay NULL.
    Rows equal in id and text count as one document and lose the same pieces.
    """
    covered = F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.sequence("first", "last")))))
    gone = repeated_runs(documents).groupBy("_id", "_text_hash").agg(covered.alias("gone"))
    docs = documents.select(*with_identity(documents), "text")
    out = docs.join(gone, same_row(docs, gone), "left").select(docs["_id"].alias("doc_id"), "text", F.coalesce("gone", F.array().cast("array<int>")).alias("removed"))
    schema = StructType(out.schema.fields[:2]).add("n_sentences", IntegerType()).add("removed", ArrayType(IntegerType()))

    def batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, pieces in groups(batch.column(1)):
                text, at = pieces.places()
                n = len(pieces.edges) - 1
                rows = batch.slice(i, n)
                removed = rows.column(2)
                keep = np.ones(len(at), bool)
                keep[np.repeat(np.searchsorted(text, np.arange(n)), removed.value_lengths().to_numpy()) + removed.flatten().to_numpy()] = False
                sizes = np.diff(np.append(at, len(pieces.data)))
                ends = np.append(0, np.cumsum(np.bincount(text, sizes * keep, n))).astype(np.int32)
                left = pa.Array.from_buffers(pa.string(), n, [None, pa.py_buffer(ends), pa.py_buffer(pieces.data[np.repeat(keep, sizes)])])
                there = rows.column(1).is_valid()
                counts = pa.array(np.bincount(text, minlength=n).astype(np.int32))
                none = pa.scalar(None, pa.string()), pa.scalar(None, pa.int32())
                yield pa.RecordBatch.from_arrays([rows.column(0), pc.if_else(there, left, none[0]), pc.if_else(there, counts, none[1]), removed], schema.names)

    return out.mapInArrow(batches, schema)


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without the passages that repeat an earlier one."""
    return remove_repeats(read_table(spark, tables, "documents"))
