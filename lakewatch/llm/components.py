"""Connected components of a link table, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """Rows ``node, root`` for every node of the links ``a, b``; ``root`` is the smallest node it is connected with.

    Each round hangs every node, and the root it had, below the smallest root among its neighbours,
    then halves the paths; the number of rounds grows with the logarithm of the longest path.
    """
    both = links.select("a", "b").where("a != b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")).where("a != b")).distinct().checkpoint()
    roots = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("root")).checkpoint()
    while True:
        near = both.join(roots.select(F.col("node").alias("b"), F.col("root").alias("near")), "b").groupBy(F.col("a").alias("node")).agg(F.min("near").alias("near"))
        lower = roots.join(near, "node").select("node", "root", F.least("root", "near").alias("low"))
        hung = lower.select("node", "low").unionByName(lower.select(F.col("root").alias("node"), "low")).groupBy("node").agg(F.min("low").alias("low"))
        up = hung.select(F.col("node").alias("low"), F.col("low").alias("top"))
        moved = hung.join(up, "low", "left").select("node", F.least("low", F.coalesce("top", "low")).alias("root")).checkpoint()
        changed = moved.join(roots.withColumnRenamed("root", "old"), "node").where("root != old").limit(1).count()
        roots = moved
        if not changed:
            return roots
