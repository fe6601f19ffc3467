"""Joining points to closed numeric ranges (IPv4 address to CIDR block) without a nested loop.

Spark plans a bare ``BETWEEN`` join as a nested loop over both sides.  Here every
range is repeated for each fixed-width bucket it touches (``n >> SHIFT``) and each
point gets its single bucket, so the join is an equi-join on the bucket plus the
range test as a residual condition.  A point has one bucket, so no pair repeats, and
a left join keeps points with no range.

Neither join carries a hint: Spark broadcasts the ranges if their size in bytes is within
``spark.sql.autoBroadcastJoinThreshold``, and else shuffles both sides on the bucket, where
adaptive execution splits busy buckets.  Ranges stored with their buckets have a known size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHIFT = 16
BUCKET = "range_bucket"


def bucketed_ranges(ranges: DataFrame, start: str, end: str) -> DataFrame:
    """One row per range and bucket touched, numbered in ``range_bucket``. A /8 block touches 256."""
    return ranges.withColumn(BUCKET, F.explode(F.sequence(F.shiftright(F.col(start), SHIFT), F.shiftright(F.col(end), SHIFT))))


def range_join(points: DataFrame, point: str, ranges: DataFrame, start: str, end: str, how: str = "left") -> DataFrame:
    """Rows of ``points`` joined to every range with ``start <= point <= end``.

    ``how`` is 'left' (unmatched points kept once with NULL range columns) or 'inner'.
    The result has the columns of both sides; range column names must not clash.
    ``ranges`` may already come from :func:`bucketed_ranges`.
    """
    right = ranges if BUCKET in ranges.columns else bucketed_ranges(ranges, start, end)
    inside = (F.shiftright(F.col(point), SHIFT) == F.col(BUCKET)) & F.col(point).between(F.col(start), F.col(end))
    return points.join(right, inside, how).drop(BUCKET)


def overlap_join(left: DataFrame, lstart: str, lend: str, right: DataFrame, rstart: str, rend: str) -> DataFrame:
    """Pairs of ranges from both sides sharing at least one point, each pair once.

    Both sides are bucketed; a pair meets in every bucket both touch, so it is kept
    only in the bucket holding the start of the overlap.
    """
    one = bucketed_ranges(left, lstart, lend).withColumnRenamed(BUCKET, "_left_bucket")
    two = bucketed_ranges(right, rstart, rend)
    first = F.greatest(F.col(lstart), F.col(rstart))
    meet = (F.col(lstart) <= F.col(rend)) & (F.col(rstart) <= F.col(lend)) & (F.shiftright(first, SHIFT) == F.col(BUCKET))
    return one.join(two, (F.col("_left_bucket") == F.col(BUCKET)) & meet).drop("_left_bucket", BUCKET)
