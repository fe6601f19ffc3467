"""Reports over the gold access table: connections by country, ISP, day and city.

Each report aggregates the gold rows of :func:`lakewatch.plans.geo.gold_access`;
the aggregations are partial on the map side, so only one row per group and task
is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakewatch.operators.range_join import range_join
from lakewatch.plans.access import access_requests
from lakewatch.plans.geo import geo_ranges, gold_access
from lakewatch.sources.lake import SENTINEL_COUNTRIES

TRAFFIC_PANELS = ["country", "isp", "day", "city"]


def requests_by_country_day(spark: SparkSession, root: str) -> DataFrame:
    """Gold rows per (day, country)."""
    g = gold_access(spark, root)
    return g.filter(F.col("fecha").isNotNull() & F.col("country").isNotNull()).groupBy("fecha", "country").agg(
        F.count(F.lit(1)).alias("connections")
    )


def isp_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Gold rows per (country, isp) and their share of the country's rows."""
    g = gold_access(spark, root).filter(F.col("country").isNotNull())
    per = g.groupBy("country", "isp").agg(F.count(F.lit(1)).alias("connections"))
    # The divisor includes the NULL-isp group; one country's groups are few.
    total = F.sum("connections").over(Window.partitionBy("country"))
    return per.withColumn("share", F.col("connections") / total).filter(F.col("isp").isNotNull())


def bytes_by_isp(spark: SparkSession, root: str) -> DataFrame:
    """Gold rows and bytes served per network owner."""
    g = gold_access(spark, root, extra=("bytes",)).filter(F.col("isp").isNotNull())
    return g.groupBy("isp").agg(
        F.count(F.lit(1)).alias("connections"), F.coalesce(F.sum("bytes"), F.lit(0)).cast("long").alias("bytes")
    )


def geo_coverage_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per day: requests, IPv4 requests, requests reaching silver and reaching gold.

    Each address is looked up once a day, with the number of its requests, so busy
    clients cost no more than others.
    """
    once = access_requests(spark, root, "fecha", "ip_number").filter(F.col("fecha").isNotNull())
    once = once.groupBy("fecha", "ip_number").agg(F.count(F.lit(1)).alias("n"))
    hits = range_join(once, "ip_number", geo_ranges(spark, root).located, "ip_start", "ip_end", "left")
    found = hits.groupBy("fecha", "ip_number", "n").agg(
        F.count("network").alias("_silver"), F.count(F.when(~F.col("country").isin(SENTINEL_COUNTRIES), 1)).alias("_gold")
    )

    def requests(which: Column) -> Column:
        return F.sum(F.when(which, F.col("n")).otherwise(0))

    return found.groupBy("fecha").agg(
        F.sum("n").alias("requests"),
        requests(F.col("ip_number").isNotNull()).alias("ipv4_requests"),
        requests(F.col("_silver") > 0).alias("located_requests"),
        requests(F.col("_gold") > 0).alias("in_gold"),
    ).withColumn("coverage", F.col("located_requests") / F.col("requests"))


def traffic_report(spark: SparkSession, root: str, top_cities: int = 10) -> DataFrame:
    """The four report panels as (panel, key, subkey, connections, position).

    One grouping-sets aggregation computes the country, ISP, day and city counts in a
    single pass over gold.
    """
    g = gold_access(spark, root).withColumn("day", F.date_format("fecha", "yyyy-MM-dd"))
    counts = g.groupingSets(
        [["country"], ["isp"], ["day"], ["country", "city"]], "country", "isp", "day", "city"
    ).agg(F.count("ip").alias("connections"), F.grouping_id().alias("_gid"))
    # grouping_id bits follow the column order (country, isp, day, city).
    panel = (
        F.when(F.col("_gid") == 0b0111, "country")
        .when(F.col("_gid") == 0b1011, "isp")
        .when(F.col("_gid") == 0b1101, "day")
        .when(F.col("_gid") == 0b0110, "city")
    )
    key = (
        F.when(F.col("panel") == "isp", F.col("isp"))
        .when(F.col("panel") == "day", F.col("day"))
        .otherwise(F.col("country"))
    )
    subkey = F.when(F.col("panel") == "city", F.col("city"))
    rows = counts.withColumn("panel", panel).select("panel", key.alias("key"), subkey.alias("subkey"), "connections")
    rows = rows.filter(F.col("key").isNotNull() & ((F.col("panel") != "city") | F.col("subkey").isNotNull()))
    by_count = Window.partitionBy("panel").orderBy(F.desc("connections"), F.asc("key"), F.asc("subkey"))
    by_day = Window.partitionBy("panel").orderBy(F.asc("key"))
    pos = F.when(F.col("panel") == "day", F.row_number().over(by_day)).otherwise(F.row_number().over(by_count))
    ranked = rows.withColumn("position", pos.cast("int"))
    return ranked.filter((F.col("panel") != "city") | (F.col("position") <= top_cities))


def country_rank_colors(spark: SparkSession, root: str, top_cities: int = 10) -> DataFrame:
    """The busiest cities with the rank of their country by connections (the chart colour key)."""
    g = gold_access(spark, root)
    countries = g.filter(F.col("country").isNotNull()).groupBy("country").agg(F.count(F.lit(1)).alias("_n"))
    ranks = countries.withColumn(
        "country_rank", F.row_number().over(Window.orderBy(F.desc("_n"), F.asc("country"))).cast("int")
    ).drop("_n")
    cities = g.filter(F.col("country").isNotNull() & F.col("city").isNotNull()).groupBy("country", "city").agg(
        F.count(F.lit(1)).alias("connections")
    )
    top = cities.orderBy(F.desc("connections"), F.asc("country"), F.asc("city")).limit(top_cities)
    return top.join(ranks, "country", "left").select("country", "city", "connections", "country_rank")


# Reference SQL (DuckDB dialect): gold rows are requests joined to every located city
# range holding their address, then to every ASN range (or none).
GOLD_SQL_CTE = """
silver AS (
  SELECT c.country, c.city_name AS city, c.network AS ip, a.isp, r.fecha, r.bytes
  FROM requests r JOIN located c ON r.ip_number BETWEEN c.ip_start AND c.ip_end
  LEFT JOIN asn a ON r.ip_number BETWEEN a.asn_start AND a.asn_end),
gold AS (SELECT * FROM silver WHERE country IS NOT NULL AND country NOT IN ('local', 'err'))
"""


def _with_gold(body: str) -> str:
    from lakewatch.plans.access import REQUESTS_SQL_CTE
    from lakewatch.plans.geo import RANGES_SQL_CTE

    return f"WITH {REQUESTS_SQL_CTE}, {RANGES_SQL_CTE}, {GOLD_SQL_CTE} {body}"


GEOLOCATE_ACCESS_SQL = _with_gold("SELECT country, city, ip, isp, fecha FROM gold")

REQUESTS_BY_COUNTRY_DAY_SQL = _with_gold(
    "SELECT fecha, country, count(*) AS connections FROM gold WHERE fecha IS NOT NULL GROUP BY fecha, country"
)

ISP_BY_COUNTRY_SQL = _with_gold("""
SELECT country, isp, connections, share FROM (
  SELECT country, isp, count(*) AS connections,
         count(*) / sum(count(*)) OVER (PARTITION BY country) AS share
  FROM gold GROUP BY country, isp) t
WHERE isp IS NOT NULL""")

BYTES_BY_ISP_SQL = _with_gold(
    "SELECT isp, count(*) AS connections, coalesce(sum(bytes), 0) AS bytes FROM gold WHERE isp IS NOT NULL GROUP BY isp"
)

COUNTRY_RANK_COLORS_SQL = _with_gold("""
SELECT c.country, c.city, c.connections, CAST(k.country_rank AS INT) AS country_rank
FROM (SELECT country, city, count(*) AS connections FROM gold WHERE city IS NOT NULL
      GROUP BY country, city ORDER BY connections DESC, country, city LIMIT 10) c
JOIN (SELECT country, row_number() OVER (ORDER BY count(*) DESC, country) AS country_rank FROM gold GROUP BY country) k
  USING (country)""")

TRAFFIC_REPORT_SQL = _with_gold("""
SELECT panel, key, subkey, connections, CAST(position AS INT) AS position FROM (
  SELECT 'country' AS panel, country AS key, NULL AS subkey, count(ip) AS connections,
         row_number() OVER (ORDER BY count(ip) DESC, country) AS position FROM gold GROUP BY country
  UNION ALL
  SELECT 'isp', isp, NULL, count(ip), row_number() OVER (ORDER BY count(ip) DESC, isp)
  FROM gold WHERE isp IS NOT NULL GROUP BY isp
  UNION ALL
  SELECT 'day', strftime(fecha, '%Y-%m-%d'), NULL, count(ip), row_number() OVER (ORDER BY fecha)
  FROM gold WHERE fecha IS NOT NULL GROUP BY fecha
  UNION ALL
  SELECT 'city', country, city, count(ip), row_number() OVER (ORDER BY count(ip) DESC, country, city)
  FROM gold WHERE city IS NOT NULL GROUP BY country, city) t
WHERE panel <> 'city' OR position <= 10""")
