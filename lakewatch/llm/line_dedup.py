"""Line deduplication: an exact set-similarity join of lines by their words.

A line is removed if an earlier one has the same words, or a Jaccard similarity of at least 0.8
with it, however few words it has.  Earlier means a smaller ``doc_id``, then a smaller line number.
Words are ordered by rarity; two similar lines must share one of their rarest words (the prefix),
so only those that do are compared, and length, position of the shared word and a summary
of the words rule out nearly all of them.  The summary tells for 64 to 256 groups of words whether a
line has an odd number of them, so it differs in no more places than the lines do in words.

One earlier match is enough to remove a line.  So each line is measured only against the closest
earlier line under each of its prefix words.  What has no match then is measured against its other
candidates, of which up to ``LISTED`` under each word are kept in a list.  Only where a line without a
match had more of them are the lines under that word gathered again, to be compared inside tasks.
No table of all pairs is made, however many lines are alike.

Word counts are kept by hash in a table of fixed size.  They only decide the order of words and how
many blocks the lines under a frequent word are dealt into; any counts give right results.  Words
are known by 32-bit hashes.  Many numbers of one row are stored and shuffled as bytes, which Spark copies at
once where it would go through an array number by number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ByteType, IntegerType, LongType, ShortType

from lakewatch.llm.common import SPACES, lookup, stored
from lakewatch.llm.word_hashes import chunks, found_words, mixed, not_bytes
from lakewatch.session import ship_package
from lakewatch.sources.tables import read_table

#: From these sizes on a summary has 128 and 256 bits, else long lines would look alike.
LONG, LONGEST = 80, 200
#: Places of the table of word counts, and how many of them are added up together.
COUNTERS, SLICE = 1 << 18, 1 << 10
#: One set in so many is looked at to tell how many lines come together under a word.
COUNTED = 16
#: Lines under one word that a task compares with as many others.
BLOCK = 4_000
#: Candidates that are kept for a line under each word; those of lines with more are found again if need be.
LISTED = 32
#: Prefix words that a task works on, about.
BUCKET_ROWS = 100_000
#: Pairs of lines looked at together, about.
PAIRS = 1 << 18

_PREFIX = "word int, cell int, block int, set_id long, place long, line int, n int, at int, bits long, bits_2 long, bits_3 long, bits_4 long"
_FIELDS = [field.split() for field in _PREFIX.split(", ")]
_KINDS = {"int": np.int32, "long": np.int64}


def _packed(numbers: np.ndarray, ends: np.ndarray) -> pa.Array:
    """A column of bytes that holds ``numbers``, cut at ``ends``, of which the first is 0."""
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer((ends * numbers.itemsize).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(numbers))])


def _unpacked(column: pa.Array, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The numbers in a column that ``_packed`` made, and how many each row has."""
    column = column.cast(pa.large_binary())
    if not len(column):
        return np.zeros(0, kind), np.zeros(0, np.int64)
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    size = np.dtype(kind).itemsize
    return np.frombuffer(column.buffers()[2], kind, (ends[-1] - ends[0]) // size, ends[0]), np.diff(ends) // size


def placed(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """Each document row as a struct ``row`` beside ``_place``, a number in order of ``doc_id``, and ``_text_hash``."""
    rows = documents.select(F.struct("*").alias("row"), F.xxhash64(documents["text"]).alias("_text_hash"))
    lowest = F.lit(-(1 << 63))
    if isinstance(documents.schema["doc_id"].dataType, (ByteType, ShortType, IntegerType, LongType)):
        return rows.withColumn("_place", F.coalesce(F.col("row.doc_id").cast("long"), lowest))
    ids = documents.select(documents["doc_id"].alias("_id")).where("_id is not null").distinct().orderBy("_id")
    ids = stored(spark, ids.select("_id", F.monotonically_increasing_id().alias("_place")), "document-order")
    return rows.join(ids, F.col("row.doc_id") == ids["_id"], "left").select("row", "_text_hash", F.coalesce("_place", lowest).alias("_place"))


def line_sets(rows: DataFrame) -> DataFrame:
    """Rows ``place, text_hash, line, set_id, tokens``: each line with words as a sorted set of word hashes, in bytes."""
    inside = not_bytes(SPACES)

    def batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, bounds in chunks(batch.column(2)):
                breaks = np.flatnonzero(data == 10)
                cuts = np.unique(np.concatenate((bounds, breaks + 1)))
                found = found_words(data, cuts, inside[data])
                if not len(found.start):
                    continue
                keys = np.sort((found.owner.astype(np.uint64) << np.uint64(32)) | (found.hash >> np.uint64(32)))
                keys = keys[np.concatenate(([True], keys[1:] != keys[:-1]))]
                owner, tokens = (keys >> np.uint64(32)).astype(np.int64), keys.astype(np.uint32)
                starts = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
                ends = np.append(starts, len(owner))
                ids = mixed(np.add.reduceat(mixed(tokens.astype(np.uint64) + np.uint64(1)), starts) + np.diff(ends).astype(np.uint64))
                begin = cuts[owner[starts]]
                row = np.searchsorted(bounds, begin, "right") - 1
                line = np.searchsorted(breaks, begin) - np.searchsorted(breaks, bounds[row])
                own = pa.array(row + first)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(own), batch.column(1).take(own), pa.array(line.astype(np.int32)), pa.array(ids.view(np.int64)),
                     _packed(tokens, ends)],
                    ["place", "text_hash", "line", "set_id", "tokens"])

    texts = rows.select("_place", "_text_hash", F.col("row.text").alias("text"))
    return texts.mapInArrow(batches, "place long, text_hash long, line int, set_id long, tokens binary")


def _total(rows: DataFrame, words: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]]) -> np.ndarray:
    """How often each place of the table of counts occurs among the ``words`` of all batches of ``rows``."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        for some in words(batches):
            counts += np.bincount(some & (COUNTERS - 1), minlength=COUNTERS)
        slices = np.flatnonzero(counts.reshape(-1, SLICE).any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(slices), _packed(counts.reshape(-1, SLICE)[slices].ravel(), np.arange(len(slices) + 1) * SLICE)], ["slice", "counts"])

    def added(table: pa.Table) -> pa.Table:
        counts, _ = _unpacked(table["counts"].combine_chunks(), np.int64)
        return pa.table({"slice": table["slice"][:1], "counts": _packed(counts.reshape(-1, SLICE).sum(axis=0), np.array([0, SLICE]))})

    total = np.zeros((COUNTERS // SLICE, SLICE), np.int64)
    for row in rows.mapInArrow(counted, "slice long, counts binary").groupBy("slice").applyInArrow(added, "slice long, counts binary").collect():
        total[row["slice"]] = np.frombuffer(row["counts"], np.int64)
    return total.ravel()


def word_counts(sets: DataFrame) -> np.ndarray:
    """How many lines hold the words of each place in the table of counts."""
    return _total(sets.select("tokens"), lambda batches: (_unpacked(batch.column(0), np.uint32)[0] for batch in batches))


def _rarest(batches: Iterator[pa.RecordBatch], rank: np.ndarray) -> Iterator[dict[str, np.ndarray]]:
    """The prefix of each set in batches of ``set_id, place, line, tokens``, as arrays by column; copies of a set that come later are left out."""
    seen: dict[int, list[int]] = {}
    for whole in batches:
        for first in range(0, whole.num_rows, 1 << 13):
            batch = whole.slice(first, 1 << 13)
            fresh = []
            for k, (one, *place) in enumerate(zip(*(batch.column(c).to_pylist() for c in range(3)))):
                if one not in seen or place < seen[one]:
                    seen[one] = place
                    fresh.append(k)
            if not fresh:
                continue
            batch = batch.take(pa.array(fresh))
            tokens, n = _unpacked(batch.column(3), np.uint32)
            tokens = tokens.astype(np.uint64)
            starts, owner = np.cumsum(n) - n, np.repeat(np.arange(len(n)), n)
            bit = np.uint64(1) << (tokens & np.uint64(63))
            bits = np.zeros((4, len(n)), np.uint64)
            bits[0] = np.bitwise_xor.reduceat(bit, starts)
            if len(long := np.flatnonzero(n >= LONG)):
                inside = (n >= LONG)[owner]
                part = np.repeat(np.where(n[long] < LONGEST, 1, 3).astype(np.uint64), n[long]) & (tokens[inside] >> np.uint64(6))
                for k in range(1, 4):
                    bits[k, long] = np.bitwise_xor.reduceat(np.where(part == k, bit[inside], np.uint64(0)), np.cumsum(n[long]) - n[long])
                    bits[0] ^= bits[k]
            bits = bits.view(np.int64)
            # One number orders by set, then rarity, then word.
            keys = np.sort((owner.astype(np.uint64) << np.uint64(50)) | (rank[tokens & np.uint64(COUNTERS - 1)] << np.uint64(32)) | tokens)
            size = n // 5 + 1
            own = np.repeat(np.arange(len(n)), size)
            at = np.arange(len(own)) - (np.cumsum(size) - size)[own]
            chosen = starts[own] + at
            ids, place, line = (batch.column(k).to_numpy()[own] for k in range(3))
            yield {"word": keys[chosen].astype(np.uint32).view(np.int32), "set_id": ids, "place": place, "line": line,
                   "n": n[own].astype(np.int32), "at": at.astype(np.int32), "bits": bits[0][own], "bits_2": bits[1][own], "bits_3": bits[2][own], "bits_4": bits[3][own]}


class Prefixes:
    """The rarest words of every set, by an order of words that all tasks share."""

    def __init__(self, sets: DataFrame):
        self.sets = sets.select("set_id", "place", "line", "tokens")
        counts = word_counts(sets)
        rank = np.argsort(np.argsort(counts, kind="stable"), kind="stable").astype(np.uint64)
        self.rank = shared = sets.sparkSession.sparkContext.broadcast(rank)

        some = self.sets.where(F.pmod("set_id", F.lit(COUNTED)) == 0)
        together = _total(some, lambda batches: (rows["word"] for rows in _rarest(batches, shared.value))) * COUNTED
        self.blocks = sets.sparkSession.sparkContext.broadcast((together // BLOCK + 1).astype(np.int32))
        self.buckets = int(together.sum() // BUCKET_ROWS + 1)

    def _dealt(self):
        """A function from batches of sets to prefix rows; under a frequent word each line goes to a cell for every pair of blocks with its own."""
        rank, blocks = self.rank, self.blocks

        def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, np.ndarray]]:
            for rows in _rarest(batches, rank.value):
                many = blocks.value[rows["word"] & (COUNTERS - 1)]
                again = np.repeat(np.arange(len(many)), many)
                other = np.arange(len(again)) - np.repeat(np.cumsum(many) - many, many)
                rows, many = {name: column[again] for name, column in rows.items()}, many[again]
                block = (rows["set_id"].view(np.uint64) % many.astype(np.uint64)).astype(np.int64)
                rows["cell"] = (np.minimum(block, other) * many + np.maximum(block, other)).astype(np.int32)
                rows["block"] = block.astype(np.int32)
                yield rows

        return dealt

    def rows(self, sets: DataFrame, places: np.ndarray) -> DataFrame:
        """One row for each prefix word of the given sets whose place in the table of counts is marked."""
        dealt, marked = self._dealt(), sets.sparkSession.sparkContext.broadcast(places)

        def holding(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                tokens, n = _unpacked(batch.column(3), np.uint32)
                owner = np.repeat(np.arange(len(n)), n)
                yield batch.take(pa.array(np.unique(owner[marked.value[tokens & (COUNTERS - 1)]])))

        def batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows in dealt(holding(batches)):
                chosen = marked.value[rows["word"] & (COUNTERS - 1)]
                yield pa.RecordBatch.from_arrays([pa.array(rows[name][chosen]) for name, _ in _FIELDS], [name for name, _ in _FIELDS])

        return sets.select("set_id", "place", "line", "tokens").mapInArrow(batches, _PREFIX)

    def packed(self) -> DataFrame:
        """The prefix words of all sets in bytes, one row for each ``bucket`` of words and batch, which takes far less to shuffle."""
        dealt, buckets = self._dealt(), self.buckets

        def batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows in dealt(batches):
                bucket = (mixed(rows["word"].astype(np.uint64) + (rows["cell"].astype(np.uint64) << np.uint64(32))) % np.uint64(buckets)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                bucket = bucket[order]
                starts = np.flatnonzero(np.concatenate(([True], bucket[1:] != bucket[:-1])))
                ends = np.append(starts, len(bucket))
                yield pa.RecordBatch.from_arrays([pa.array(bucket[starts]), *(_packed(rows[name][order], ends) for name, _ in _FIELDS)], ["bucket", *[name for name, _ in _FIELDS]])

        return self.sets.mapInArrow(batches, "bucket long, " + ", ".join(f"{name} binary" for name, _ in _FIELDS))


def _could_be_similar(rows: dict[str, np.ndarray], a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the pairs ``a, b`` of rows under one word pass the length, position and summary filters, and in how many bits they differ."""
    n, rest = rows["n"], rows["n"] - rows["at"]
    total = n[a] + n[b]
    # At a similarity of 0.8 the symmetric difference is a ninth of both sizes, and the overlap four ninths.
    apart = np.bitwise_count(rows["folded"][a] ^ rows["folded"][b]).astype(np.int64)
    kept = np.flatnonzero((apart * 9 <= total) & (9 * np.minimum(rest[a], rest[b]) >= 4 * total) & (rows["inner"][a] | (rows["block"][a] != rows["block"][b])))
    apart, total, a, b = apart[kept], total[kept], a[kept], b[kept]
    shorter = np.minimum(n[a], n[b])
    if len(kept) and shorter.max() >= LONG:
        one, two, three, four = (rows[name][a] ^ rows[name][b] for name in ("bits", "bits_2", "bits_3", "bits_4"))
        halves = _ones(one ^ three) + _ones(two ^ four)
        apart = np.where(shorter < LONG, apart, np.where(shorter < LONGEST, halves, _ones(one) + _ones(two) + _ones(three) + _ones(four)))
    passed = (apart * 9 <= total) & (5 * shorter >= 4 * (total - shorter))
    return kept[passed], apart[passed]


def _ones(bits: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bits.view(np.uint64)).astype(np.int64)


def _by_size(rows: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Rows by word and cell, then size; of copies of a set only the first."""
    group = (rows["word"].astype(np.int64) << 32) | rows["cell"]
    key = mixed(rows["set_id"].view(np.uint64) + mixed(group.view(np.uint64)))
    order = np.argsort(key)
    fresh = np.concatenate(([True], key[order][1:] != key[order][:-1]))
    copies = ~fresh | np.append(~fresh[1:], False)
    some = order[copies]
    order[copies] = some[np.lexsort((rows["line"][some], rows["place"][some], key[some]))]
    order = order[fresh]
    order = order[np.argsort(group[order])]
    number = np.cumsum(np.concatenate(([0], group[order][1:] != group[order][:-1])))
    key = (number << 32) | rows["n"][order]
    inside = np.argsort(key)
    rows = {name: column[order[inside]] for name, column in rows.items()} | {"key": key[inside]}
    # In a cell of one block all lines are compared, in others only those of different blocks.
    starts = np.flatnonzero(np.concatenate(([True], number[1:] != number[:-1])))
    several = np.minimum.reduceat(rows["block"], starts) != np.maximum.reduceat(rows["block"], starts)
    rows["inner"] = ~several[number]
    rows["folded"] = (rows["bits"] ^ rows["bits_2"] ^ rows["bits_3"] ^ rows["bits_4"]).view(np.uint64)
    return rows


def _candidates(rows: dict[str, np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Pairs of rows from ``_by_size`` that may be similar, a part at a time: the later line, the earlier one and in how many bits they differ.

    The shorter line of such a pair has four fifths of the longer one's size or more, and the shared word is in its first ninth.
    """
    n = rows["n"].astype(np.int64)
    shorter = np.flatnonzero(9 * rows["at"].astype(np.int64) <= n)
    low = np.searchsorted(rows["key"][shorter], rows["key"] - n + (4 * n + 4) // 5)
    many = np.maximum(np.searchsorted(shorter, np.arange(len(n))) - low, 0)
    total, folded = np.cumsum(many), rows["folded"][shorter]
    most = np.minimum(2 * n // 9, 64).astype(np.uint8)
    cuts = np.unique(np.append(np.searchsorted(total, np.arange(0, total[-1], PAIRS), "right"), len(n)))
    for first, last in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
        size = many[first:last]
        one = np.arange(size.sum()) + np.repeat(low[first:last] - np.cumsum(size) + size, size)
        near = np.flatnonzero(np.bitwise_count(folded[one] ^ np.repeat(rows["folded"][first:last], size)) <= np.repeat(most[first:last], size))
        a, b = shorter[one[near]], first + np.searchsorted(np.cumsum(size), near, "right")
        kept, apart = _could_be_similar(rows, a, b)
        a, b = a[kept], b[kept]
        if len(a):
            place, line, ids = (rows[name] for name in ("place", "line", "set_id"))
            after = (place[a] > place[b]) | ((place[a] == place[b]) & ((line[a] > line[b]) | ((line[a] == line[b]) & (ids[a] > ids[b]))))
            yield np.where(after, a, b), np.where(after, b, a), apart


def _closest(table: pa.Table) -> pa.Table:
    """For each line under each word of a bucket the closest earlier candidate, a list if there are others, and whether that lacks some."""
    rows = _by_size({name: _unpacked(table[name].combine_chunks(), _KINDS[kind])[0] for name, kind in _FIELDS})
    total = len(rows["n"])
    best, partner, found = np.full(total, 1 << 20), np.zeros(total, np.int64), np.zeros(total, np.int64)
    listed = [np.zeros((2, 0), np.int64)]
    for later, earlier, apart in _candidates(rows):
        order = np.argsort((later << 32) | apart)
        later, earlier, apart = later[order], earlier[order], apart[order]
        starts = np.flatnonzero(np.concatenate(([True], later[1:] != later[:-1])))
        size, line = np.diff(np.append(starts, len(later))), later[starts]
        few = np.arange(len(later)) - np.repeat(starts - found[line], size) < LISTED
        listed.append(np.stack((later[few], earlier[few])))
        found[line] += size
        closer = apart[starts] < best[line]
        best[line[closer]], partner[line[closer]] = apart[starts[closer]], earlier[starts[closer]]
    at = np.flatnonzero(found)
    line, earlier = np.concatenate(listed, axis=1)
    several = found[line] > 1
    others = earlier[several][np.argsort(line[several], kind="stable")]
    ends = np.cumsum(np.concatenate(([0], np.where(found[at] > 1, np.minimum(found[at], LISTED), 0))))
    return pa.table({
        "word": rows["word"][at], "cell": rows["cell"][at], "later": rows["set_id"][at], "earlier": rows["set_id"][partner[at]],
        "others": pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(rows["set_id"][others])), "more": found[at] > LISTED})


def _tokens_of(spark: SparkSession, sets: DataFrame, wanted: DataFrame) -> DataFrame:
    """``set_id, tokens`` of the wanted sets."""
    wanted = stored(spark, wanted.distinct(), "lines-wanted")
    some = sets.select("set_id", "tokens").join(lookup(wanted, wanted.count()), "set_id", "left_semi")
    return stored(spark, some.dropDuplicates(["set_id"]), "line-words")


def _open_cell(table: pa.Table) -> dict[str, np.ndarray]:
    return _by_size({name: table[name].to_numpy() for name in [*(name for name, _ in _FIELDS), "open"]} | {"row": np.arange(len(table))})


def _candidates_of_open(table: pa.Table) -> pa.Table:
    """The open lines of a cell and the earlier lines that may be similar to them."""
    rows = _open_cell(table)
    kept = np.zeros(len(rows["row"]), bool)
    for later, earlier, _ in _candidates(rows):
        wanted = rows["open"][later]
        kept[later[wanted]] = kept[earlier[wanted]] = True
    return table.take(pa.array(rows["row"][kept]))


def _matched_in_tasks(table: pa.Table) -> pa.Table:
    """The open lines of a cell that are similar to an earlier one, measured on their whole sets."""
    rows = _open_cell(table)
    sets, left = table["tokens"].to_pylist(), rows["open"].copy()
    words = lambda k: np.frombuffer(sets[rows["row"][k]], np.uint32)
    for later, earlier, apart in _candidates(rows):
        for k in np.argsort(apart, kind="stable"):
            if left[later[k]]:
                mine, other = words(later[k]), words(earlier[k])
                left[later[k]] = 9 * len(np.intersect1d(mine, other, assume_unique=True)) < 4 * (len(mine) + len(other))
    return pa.table({"set_id": rows["set_id"][rows["open"] & ~left]})


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whether the two sets in each row of ``set_id, one, two`` are similar."""
    for batch in batches:
        (one, n), (two, m) = (_unpacked(batch.column(k), np.uint32) for k in (1, 2))
        row = np.arange(batch.num_rows, dtype=np.uint64) << np.uint64(32)
        words = np.sort(np.concatenate((np.repeat(row, n) | one, np.repeat(row, m) | two)))
        shared = np.bincount((words[1:][words[1:] == words[:-1]] >> np.uint64(32)).astype(np.int64), minlength=batch.num_rows)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(9 * shared >= 4 * (n + m))], ["set_id", "matched"])


def _measured(spark: SparkSession, sets: DataFrame, pairs: DataFrame) -> DataFrame:
    """For each line in column ``later`` whether one of its partners in ``earlier`` is similar, as ``set_id, matched``."""
    known = _tokens_of(spark, sets, pairs.select(F.col("later").alias("set_id")).union(pairs.select("earlier")))
    one, two = (known.select(F.col("set_id").alias(x), F.col("tokens").alias(f"_{x}")) for x in ("later", "earlier"))
    measured = pairs.distinct().join(one, "later").join(two, "earlier").select("later", "_later", "_earlier").mapInArrow(_similar, "set_id long, matched boolean")
    return stored(spark, measured.groupBy("set_id").agg(F.max("matched").alias("matched")), "line-matches")


def matched_earlier(spark: SparkSession, sets: DataFrame) -> DataFrame:
    """The ``set_id`` of every set that is similar to one with an earlier first line."""
    prefixes = Prefixes(sets)
    closest = prefixes.packed().groupBy("bucket").applyInArrow(_closest, "word int, cell int, later long, earlier long, others array<long>, more boolean")
    closest = stored(spark, closest, "closest-lines")
    measured = _measured(spark, sets, closest.select("later", "earlier"))
    matched = measured.where("matched").select("set_id")

    # The other candidates of lines without a match.
    rest = measured.where("not matched")
    others = closest.where(F.size("others") > 0).join(lookup(rest, rest.count()), F.col("later") == F.col("set_id"), "left_semi")
    others = stored(spark, others.select("word", "cell", "later", "others", "more"), "other-lines")
    measured = _measured(spark, sets, others.select("later", F.explode("others").alias("earlier")))
    matched = matched.union(measured.where("matched").select("set_id"))

    # All lines under the words where a line still without a match has more candidates than were listed.
    unlisted = others.where("more").join(measured.where("not matched"), F.col("later") == F.col("set_id"), "left_semi")
    unlisted = stored(spark, unlisted.select("word", "cell", F.col("later").alias("set_id")), "open-words")
    n_open = unlisted.count()
    if not n_open:
        return matched
    cells, rest = unlisted.select("word", "cell").distinct(), unlisted.select("set_id", F.lit(True).alias("open")).distinct()
    places = _total(cells.select("word"), lambda batches: (batch.column(0).to_numpy() for batch in batches)) > 0
    rows = prefixes.rows(sets, places).join(lookup(cells, n_open), ["word", "cell"], "left_semi")
    rows = rows.join(lookup(rest, n_open), "set_id", "left").withColumn("open", F.coalesce("open", F.lit(False)))
    rows = rows.select(*(name for name, _ in _FIELDS), "open").groupBy("word", "cell").applyInArrow(_candidates_of_open, _PREFIX + ", open boolean")
    rows = stored(spark, rows, "open-lines")
    rows = rows.join(_tokens_of(spark, sets, rows.select("set_id")), "set_id")
    return matched.union(rows.groupBy("word", "cell").applyInArrow(_matched_in_tasks, "set_id long").distinct())


def later_matches(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """The lines to remove from what ``placed`` gives: ``place, text_hash, line``."""
    ship_package(spark)
    sets = stored(spark, line_sets(rows), "line-sets")
    where = F.struct("place", "line", "text_hash")
    first = sets.groupBy("set_id").agg(F.min(where).alias("first"), F.max(where).alias("last"))
    matched = matched_earlier(spark, sets).withColumn("matched", F.lit(True))
    repeated = first.join(matched, "set_id", "left").where("first != last or matched").select("set_id", "first", "matched")
    again = F.coalesce("matched", F.lit(False)) | (where > F.col("first"))
    return sets.select("place", "text_hash", "line", "set_id").join(repeated, "set_id").where(again).select("place", "text_hash", "line")


def without_repeated_lines(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """Every document row with all its columns, ``text`` without later matches, and ``_removed``, the numbers of those lines.

    NULL texts stay NULL, and lines without words stay.  Rows equal in id and text count as one document and lose
    the same lines.  Rows without an id come first.
    """
    docs = placed(spark, documents)
    gone = later_matches(spark, docs).groupBy(F.col("place").alias("_place"), F.col("text_hash").alias("_text_hash")).agg(F.collect_set("line").alias("_removed"))
    out = docs.join(gone, ["_place", "_text_hash"], "left").select("row.*", "_removed")
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda x, i: ~F.array_contains("_removed", i)), "\n")
    out = out.withColumn("text", F.when(F.col("_removed").isNotNull(), kept).otherwise(F.col("text")))
    return out.withColumn("_removed", F.coalesce("_removed", F.array().cast("array<int>")))


def documents_without_repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without lines that match an earlier one."""
    done = without_repeated_lines(spark, read_table(spark, tables, "documents"))
    return done.select("doc_id", "text", F.array_sort("_removed").alias("removed"))
