"""Matching the same product across the two retailers to compare their prices.

Names are normalised (case, accents, punctuation and spacing removed) and each
retailer's daily prices are first reduced to one price per (name key, day), so the
cross-retailer join is one-to-one per key and day and never pairs up all of a key's
rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewatch.plans.prices import daily_prices

# Accented letters and their plain forms, position by position.
ACCENTED = "áàâäãéèêëíìîïóòôöõúùûüñç"
PLAIN = "aaaaaeeeeiiiiooooouuuunc"


def name_key(name: Column) -> Column:
    """Lower-case name without accents, punctuation or repeated spaces; letters of every script stay."""
    plain = F.regexp_replace(F.translate(F.lower(name), ACCENTED, PLAIN), r"[\u0300-\u036F]+", "")
    return F.trim(F.regexp_replace(plain, r"[^\p{L}\p{M}\p{N}]+", " "))


def cross_retailer_matches(spark: SparkSession, root: str, left: str = "marvela", right: str = "dulce") -> DataFrame:
    """Per matched name and day seen at both retailers: each one's least price and the gap.

    Names without any letter or digit match nothing.
    """
    d = daily_prices(spark, root).withColumn("name_key", name_key(F.col("product"))).filter("name_key != ''")
    per = d.groupBy("retailer", "name_key", "day").agg(F.min("price").alias("price"), F.min("product").alias("product"))
    a = per.filter(F.col("retailer") == left).select(
        "name_key", "day", F.col("product").alias(f"{left}_product"), F.col("price").alias(f"{left}_price")
    )
    b = per.filter(F.col("retailer") == right).select(
        "name_key", "day", F.col("product").alias(f"{right}_product"), F.col("price").alias(f"{right}_price")
    )
    m = a.join(b, ["name_key", "day"], "inner")
    gap = F.when(
        F.col(f"{right}_price") != 0,
        (F.col(f"{left}_price") - F.col(f"{right}_price")).cast("double") / F.col(f"{right}_price").cast("double") * 100.0,
    )
    return m.withColumn("gap_pct", gap)
