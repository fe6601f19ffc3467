"""Per-key throttle: pass a key's first event, then only events strictly more than
``silence_s`` seconds after the last event that passed.

Each decision depends on the last *passed* event, so neither ``lag`` nor a session
window computes it.  Of a key's events in one second only the first can pass, so the
others go before anything else; a key then has at most 86,400 events a day, however
much traffic it sends.  The rest stays exact and parallel for a busy key:

1. Events are grouped by (key, chunk), a chunk being ``chunk_s`` seconds of event
   time.  For each chunk a vectorised pass computes a *transfer table*: for every
   possible entry threshold (last passed time + silence, which is always before the
   chunk start + silence) the last time that passes inside the chunk.  Chains from
   different entry points merge quickly, so the table has few rows.
2. Per key, the small transfer tables are folded in chunk order, giving each chunk's
   actual entry threshold.
3. Each (key, chunk) is replayed from its threshold and emits the passed events.

No group ever holds more than one chunk of one key.  All groups of a batch are worked on at
once, so many keys with few events each cost no more than one key with as many.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakewatch.session import ship_package

_NONE = np.iinfo(np.int64).min


def _begins(table: pa.Table, keys: list[str]) -> np.ndarray:
    """Which rows of a sorted table differ from the row before in one of ``keys``; the first does."""
    begins = np.zeros(len(table), bool)
    begins[0] = True
    for column in (table[k] for k in keys):
        begins[1:] |= pc.not_equal(column.slice(1), column.slice(0, len(table) - 1)).to_numpy()
    return begins


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Sorted batches cut anew so that no (key, chunk) is divided, with the rows at which one begins."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        table = table if held is None else pa.concat_tables([held, table]).combine_chunks()
        starts = np.flatnonzero(_begins(table, ["_thr_k", "_thr_c"]))
        held = table.slice(starts[-1])
        if len(starts) > 1:
            yield table.slice(0, starts[-1]), starts[:-1]
    if held is not None:
        yield held, np.zeros(1, np.int64)


class _Chains:
    """The chains of passing events in whole groups.

    Times count from the start of each chunk, and groups lie further apart than the silence, so that one search finds
    every event's successor.
    """

    def __init__(self, table: pa.Table, starts: np.ndarray, silence_s: int, chunk_s: int):
        n = len(table)
        self.starts, self.ends = starts, np.append(starts[1:], n)
        self.group = np.repeat(np.arange(len(starts)), self.ends - starts)
        self.t = table["_thr_t"].to_numpy()
        self.chunk_start = table["_thr_c"].to_numpy() * chunk_s
        self.offset = self.t - self.chunk_start
        self.width = chunk_s + silence_s + 1
        self.at = self.group * self.width + self.offset
        self.next = np.searchsorted(self.at, self.at + silence_s, side="right")
        self.goes_on = self.next < self.ends[self.group]

    def last(self) -> np.ndarray:
        """For each event the last one of the chain that starts with it."""
        f = np.where(self.goes_on, self.next, np.arange(len(self.t)))
        while True:
            g = f[f]
            if np.array_equal(g, f):
                return f
            f = g

    def passed(self, entry: np.ndarray) -> np.ndarray:
        """Which events pass if each group's first one must come after the time in ``entry``."""
        after = np.maximum(entry, self.chunk_start[self.starts] - 1) - self.chunk_start[self.starts]
        now = np.searchsorted(self.at, np.arange(len(self.starts)) * self.width + after, side="right")
        now = now[now < self.ends]
        passed = np.zeros(len(self.t), bool)
        while len(now):
            passed[now] = True
            now = self.next[now[self.goes_on[now]]]
        return passed


def _transfers(batches: Iterator[pa.RecordBatch], silence_s: int, chunk_s: int) -> Iterator[pa.RecordBatch]:
    """Rows ``lo, exit_t`` of each group: after an entry threshold from ``lo`` on, up to the next row's, the last event to pass is at ``exit_t``."""
    for table, starts in _whole_groups(batches):
        chains = _Chains(table, starts, silence_s, chunk_s)
        exits = chains.t[chains.last()]
        first = np.zeros(len(table), bool)
        first[starts] = True
        before = np.concatenate(([0], chains.t[:-1]))
        entered = first.copy()
        entered[1:] |= (chains.offset[:-1] < silence_s) & (exits[1:] != exits[:-1])
        rows = np.flatnonzero(entered)
        # A threshold at or after a group's last event lets nothing pass.
        ends = chains.ends - 1
        ends = ends[chains.offset[ends] < silence_s]
        keys = table.select(["_thr_k", "_thr_c"]).take(pa.array(np.concatenate((rows, ends)))).combine_chunks()
        lo = pa.array(np.concatenate((before[rows], chains.t[ends])), mask=np.concatenate((first[rows], np.zeros(len(ends), bool))))
        exit_t = pa.array(np.concatenate((exits[rows], chains.t[ends])), mask=np.arange(len(rows) + len(ends)) >= len(rows))
        yield from keys.append_column("lo", lo).append_column("exit_t", exit_t).to_batches()


def _entries(batches: Iterator[pa.RecordBatch], silence_s: int) -> Iterator[pa.RecordBatch]:
    """The entry threshold ``_thr_tau`` of each group, from transfer rows in order of key, chunk and ``lo``."""
    before, last, tau, leaves = None, _NONE, _NONE, _NONE
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch]).select(["_thr_k", "_thr_c"])
        joined = table if before is None else pa.concat_tables([before, table])
        new_key, new_group = (_begins(joined, keys)[len(joined) - len(table):] for keys in (["_thr_k"], ["_thr_k", "_thr_c"]))
        before = table.slice(len(table) - 1)
        lo, exit_t = (pc.fill_null(batch.column(name), _NONE).to_pylist() for name in ("lo", "exit_t"))
        taus = []
        for key_begins, group_begins, low, leaving in zip(new_key.tolist(), new_group.tolist(), lo, exit_t):
            if group_begins:
                last = _NONE if key_begins else last if leaves == _NONE else leaves
                tau = _NONE if last == _NONE else last + silence_s
                taus.append(tau)
            if low <= tau:
                leaves = leaving
        found = table.filter(pa.array(new_group)).combine_chunks()
        yield from found.append_column("_thr_tau", pa.array(taus, pa.int64())).to_batches()


def _replayed(batches: Iterator[pa.RecordBatch], silence_s: int, chunk_s: int) -> Iterator[pa.RecordBatch]:
    """The events that pass, each group starting from its entry threshold."""
    for table, starts in _whole_groups(batches):
        passed = _Chains(table, starts, silence_s, chunk_s).passed(table["_thr_tau"].to_numpy()[starts])
        yield from table.drop_columns(["_thr_tau"]).filter(pa.array(passed)).combine_chunks().to_batches()


def throttle(df: DataFrame, key: str, ts: str, silence_s: int = 600, order: tuple[str, ...] = (),
             chunk_s: int = 86400) -> DataFrame:
    """Rows of ``df`` that pass the throttle, per ``key`` in (ts, *order) order.

    Rows with a NULL ``ts`` never pass.  ``order`` breaks ties between equal times.
    Each pass hash-partitions on (key, chunk) or key and sorts within partitions, and
    a vectorised scan walks the sorted groups of a partition batch by batch.  ``df`` is read
    twice, for the times alone and for the rows that pass, so store or persist what is dear to compute.
    """
    order = list(order)
    ship_package(df.sparkSession)
    ev = df.filter(F.col(ts).isNotNull() & F.col(key).isNotNull())
    ev = ev.groupBy(F.col(key).alias("_thr_k"), F.unix_seconds(F.col(ts)).alias("_thr_t")).agg(
        F.min_by(F.struct(*df.columns), F.struct(ts, *order)).alias("_first")
    ).select("_thr_k", "_thr_t", "_first.*")
    ev = ev.withColumn("_thr_c", F.floor(F.col("_thr_t") / chunk_s).cast("long"))
    key_type = df.schema[key].dataType

    transfer_schema = T.StructType([
        T.StructField("_thr_k", key_type), T.StructField("_thr_c", T.LongType()),
        T.StructField("lo", T.LongType()), T.StructField("exit_t", T.LongType()),
    ])
    times = ev.select("_thr_k", "_thr_c", "_thr_t").repartition("_thr_k", "_thr_c")
    transfers = times.sortWithinPartitions("_thr_k", "_thr_c", "_thr_t").mapInArrow(lambda it: _transfers(it, silence_s, chunk_s), transfer_schema)
    entry_schema = T.StructType([
        T.StructField("_thr_k", key_type), T.StructField("_thr_c", T.LongType()), T.StructField("_thr_tau", T.LongType()),
    ])
    entries = (
        transfers.repartition("_thr_k")
        .sortWithinPartitions("_thr_k", "_thr_c", F.col("lo").asc_nulls_first())
        .mapInArrow(lambda it: _entries(it, silence_s), entry_schema)
    )
    joined = ev.repartition("_thr_k", "_thr_c").join(entries, ["_thr_k", "_thr_c"], "inner")
    out_schema = T.StructType([f for f in joined.schema.fields if f.name != "_thr_tau"])
    passed = joined.sortWithinPartitions("_thr_k", "_thr_c", "_thr_t").mapInArrow(lambda it: _replayed(it, silence_s, chunk_s), out_schema)
    return passed.drop("_thr_k", "_thr_c", "_thr_t")
