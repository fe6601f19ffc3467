"""Order-dependent steps split so that one busy key never lands in a single task.

Per-key scans (gaps between consecutive events, running maxima) are computed inside
(key, chunk) partitions, where a chunk is a fixed span of time or of line numbers.
Each chunk's boundary value comes from a small per-chunk summary, so a key holding a
third of all rows is still spread over as many tasks as it has chunks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def utc_floor(ts: Column, seconds: int) -> Column:
    """Truncates a timestamp to a multiple of ``seconds`` since the epoch."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / seconds) * seconds)


def sessionize(df: DataFrame, key: str, ts: str, gap_s: int, chunk_s: int = 86400,
               tie_cols: tuple[str, ...] = ()) -> DataFrame:
    """Adds ``session_no`` (1, 2, ... per key in time order).

    A session starts at a key's first event and at every event more than ``gap_s``
    seconds after the previous event of the same key.  Rows need non-NULL key and ts.
    """
    t = "_sess_t"
    c = "_sess_c"
    ev = df.withColumn(t, F.unix_seconds(F.col(ts))).withColumn(c, F.floor(F.col(t) / chunk_s))
    order = [F.col(t)] + [F.col(x) for x in tie_cols]
    in_chunk = Window.partitionBy(key, c).orderBy(*order)
    ev = ev.withColumn("_sess_prev", F.lag(t).over(in_chunk))

    chunks = ev.groupBy(key, c).agg(F.max(t).alias("_sess_cmax"))
    by_key = Window.partitionBy(key).orderBy(c)
    chunks = chunks.withColumn("_sess_before", F.lag("_sess_cmax").over(by_key)).drop("_sess_cmax")

    ev = ev.join(chunks, [key, c], "inner")
    prev = F.coalesce(F.col("_sess_prev"), F.col("_sess_before"))
    ev = ev.withColumn("_sess_start", F.when(prev.isNull() | (F.col(t) - prev > gap_s), 1).otherwise(0))
    running = in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ev = ev.withColumn("_sess_local", F.sum("_sess_start").over(running))

    starts = ev.groupBy(key, c).agg(F.sum("_sess_start").alias("_sess_n"))
    earlier = by_key.rowsBetween(Window.unboundedPreceding, -1)
    starts = starts.withColumn("_sess_base", F.coalesce(F.sum("_sess_n").over(earlier), F.lit(0))).drop("_sess_n")
    ev = ev.join(starts, [key, c], "inner")
    return ev.withColumn("session_no", (F.col("_sess_base") + F.col("_sess_local")).cast("int")).drop(
        t, c, "_sess_prev", "_sess_before", "_sess_start", "_sess_local", "_sess_base"
    )


def running_max(df: DataFrame, part: str, order: str, value: str, out: str,
                chunk_width: int = 65536, inclusive: bool = False) -> DataFrame:
    """Adds ``out`` = greatest ``value`` over rows of the same ``part`` that come earlier by ``order``.

    ``inclusive`` also counts the row itself.  ``order`` is numeric; rows are chunked by
    ``order // chunk_width`` and each chunk adds the maximum carried in from the chunks
    before it, so a huge ``part`` is processed by many tasks.
    """
    c = "_rm_c"
    ev = df.withColumn(c, F.floor(F.col(order) / chunk_width))
    upper = Window.currentRow if inclusive else -1
    within = Window.partitionBy(part, c).orderBy(order).rowsBetween(Window.unboundedPreceding, upper)
    ev = ev.withColumn("_rm_in", F.max(value).over(within))
    chunks = ev.groupBy(part, c).agg(F.max(value).alias("_rm_cmax"))
    earlier = Window.partitionBy(part).orderBy(c).rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.withColumn("_rm_prefix", F.max("_rm_cmax").over(earlier)).drop("_rm_cmax")
    ev = ev.join(chunks, [part, c], "inner")
    return ev.withColumn(out, F.greatest(F.col("_rm_in"), F.col("_rm_prefix"))).drop(c, "_rm_in", "_rm_prefix")


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` (a total order), numbered 1..k.

    ``orderBy().limit()`` plans a TakeOrderedAndProject: each task keeps its own k best
    rows, so only k rows per task reach the final ranking.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group; Spark pushes the limit below the window shuffle."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).filter(F.col(rank_col) <= k)
