"""Geolocation: CIDR tables to numeric ranges, address lookup, and silver/gold access.

City blocks are validated, given numeric bounds and joined to their location and
country once; requests are then located with bucketed range joins against those
prepared ranges (see :mod:`lakewatch.operators.range_join`).
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewatch.functions.ipv4 import ip_number, with_network_range
from lakewatch.operators.ordered import running_max
from lakewatch.operators.range_join import bucketed_ranges, overlap_join, range_join
from lakewatch.plans.access import access_requests, parse_access_log
from lakewatch.session import new_work_dir
from lakewatch.sources import lake as L
from lakewatch.sources.tables import (
    GEO_ASN_BLOCKS,
    GEO_CITY_BLOCKS,
    GEO_CITY_LOCATIONS,
    GEO_COUNTRIES,
    read_table,
)


def city_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Valid city blocks with ip_start, ip_end and mask."""
    b = read_table(spark, root, GEO_CITY_BLOCKS).select("network", "geoname_id")
    return with_network_range(b).filter(F.col("ip_start").isNotNull())


def asn_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Valid ASN blocks as (asn_network, asn_start, asn_end, asn_mask, isp)."""
    b = read_table(spark, root, GEO_ASN_BLOCKS).select(
        F.col("network").alias("asn_network"), F.col("autonomous_system_organization").alias("isp")
    )
    b = with_network_range(b, "asn_network", "asn_")
    return b.filter(F.col("asn_start").isNotNull()).withColumnRenamed("mask", "asn_mask")


def city_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Valid city blocks joined to their location (geoname_id compared as text)."""
    loc = read_table(spark, root, GEO_CITY_LOCATIONS).select("geoname_id", "city_name", "country_iso_code")
    return city_blocks(spark, root).join(loc, "geoname_id", "inner").select(
        "network", "ip_start", "ip_end", "mask", "geoname_id", "city_name", "country_iso_code"
    )


def located_ranges(spark: SparkSession, root: str) -> DataFrame:
    """City ranges whose location's country code is a known country, with its name."""
    countries = read_table(spark, root, GEO_COUNTRIES).select("country_iso_code", F.col("country_name").alias("country"))
    return city_ranges(spark, root).join(countries, "country_iso_code", "inner")


def invalid_network_rows(spark: SparkSession, root: str) -> DataFrame:
    """Block rows of either table whose network is not a valid IPv4 CIDR."""
    out = None
    for name in (GEO_CITY_BLOCKS, GEO_ASN_BLOCKS):
        b = with_network_range(read_table(spark, root, name).select("network"))
        bad = b.filter(F.col("ip_start").isNull()).select(F.lit(name).alias("source"), "network")
        out = bad if out is None else out.unionByName(bad)
    return out


class GeoRanges(NamedTuple):
    """City ranges with their country, and ranges of network owners, both stored with their join buckets."""

    located: DataFrame
    asn: DataFrame


def store_ranges(spark: SparkSession, root: str, folder: str) -> GeoRanges:
    """Prepares the ranges that requests are located by and writes them below ``folder``."""
    bucketed_ranges(located_ranges(spark, root), "ip_start", "ip_end").write.mode("overwrite").parquet(f"{folder}/located_ranges")
    bucketed_ranges(asn_ranges(spark, root), "asn_start", "asn_end").write.mode("overwrite").parquet(f"{folder}/owner_ranges")
    return stored_ranges(spark, folder)


def stored_ranges(spark: SparkSession, folder: str) -> GeoRanges:
    """Ranges written earlier by :func:`store_ranges` or :func:`refresh_geo_ranges`."""
    return GeoRanges(spark.read.parquet(f"{folder}/located_ranges"), spark.read.parquet(f"{folder}/owner_ranges"))


def geo_ranges(spark: SparkSession, root: str) -> GeoRanges:
    """The ranges of the tables under ``root``, prepared once for a job in a folder of its own."""
    return store_ranges(spark, root, new_work_dir(spark, "geo"))


def refresh_geo_ranges(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Validates the geo tables and stores prepared city and owner ranges plus rejects.

    Writes below ``lake/geo`` and returns the stored city ranges.  Jobs that locate
    addresses can take the folder through :func:`stored_ranges`.
    """
    lake = lake or new_work_dir(spark, "lake")
    base = f"{lake.rstrip('/')}/geo"
    city_ranges(spark, root).write.mode("overwrite").parquet(f"{base}/city_ranges")
    store_ranges(spark, root, base)
    invalid_network_rows(spark, root).write.mode("overwrite").parquet(f"{base}/rejects")
    return spark.read.parquet(f"{base}/city_ranges")


def locate_points(points: DataFrame, n: str, ranges: GeoRanges, how: str) -> DataFrame:
    """City ranges (with country) then owner ranges for each point; owners only for located rows."""
    located = range_join(points, n, ranges.located, "ip_start", "ip_end", how)
    asn_point = F.when(F.col("network").isNotNull(), F.col(n))
    return range_join(located.withColumn("_asn_n", asn_point), "_asn_n", ranges.asn, "asn_start", "asn_end", "left").drop("_asn_n")


def locate_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct client text resolved to its city blocks, countries and owners."""
    clients = parse_access_log(spark, root).select("client").filter(F.col("client").isNotNull()).distinct()
    clients = clients.withColumn("ip_number", ip_number(F.col("client")))
    rows = locate_points(clients, "ip_number", geo_ranges(spark, root), "left")
    return rows.select("client", "ip_number", "network", F.col("city_name").alias("city"), "country", "isp")


def approx_unique_clients_by_country(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct clients per located country."""
    rows = locate_addresses(spark, root).filter(F.col("country").isNotNull())
    return rows.groupBy("country").agg(F.approx_count_distinct("client", rsd).alias("est_clients"))


def located_requests(spark: SparkSession, root: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Silver rows: each request once per matching city range and ASN range.

    Requests with no city range of a known country vanish (an inner join).
    """
    req = access_requests(spark, root, "fecha", "ip_number", *extra)
    rows = locate_points(req, "ip_number", geo_ranges(spark, root), "inner")
    return rows.select(
        "country", F.col("city_name").alias("city"), F.col("network").alias("ip"), "isp", "fecha", *extra
    )


def gold_access(spark: SparkSession, root: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Gold rows computed directly (no lake write): silver minus sentinel and NULL countries."""
    silver = located_requests(spark, root, extra)
    return silver.filter(F.col("country").isNotNull() & ~F.col("country").isin(L.SENTINEL_COUNTRIES))


def geolocate_access(spark: SparkSession, root: str, lake: str | None = None, load_id: str = "full") -> DataFrame:
    """Locates all requests, appends them to silver as one load, refreshes touched gold dates.

    Returns the gold rows of the dates this load touched, read back from the lake.
    """
    lake = lake or new_work_dir(spark, "lake")
    L.refresh_gold(spark, lake, L.append_silver(located_requests(spark, root), lake, load_id))
    loaded = L.read_silver(spark, lake).filter(F.col("load_id") == load_id)
    # The load's gold rows; rows without a date are reported but have no gold partition.
    return loaded.filter(F.col("country").isNotNull() & ~F.col("country").isin(L.SENTINEL_COUNTRIES)).select(
        "country", "city", "ip", "isp", "fecha"
    )


def refresh_gold_dates(spark: SparkSession, root: str, dates: list | None = None, lake: str | None = None) -> DataFrame:
    """Builds silver from all requests, then rebuilds gold for ``dates`` (default: every date)."""
    lake = lake or new_work_dir(spark, "lake")
    wanted = L.append_silver(located_requests(spark, root), lake, "full")
    if dates is not None:
        wanted = spark.createDataFrame([(d,) for d in dates], "fecha date")
    L.refresh_gold(spark, lake, wanted)
    return L.read_gold(spark, lake).join(F.broadcast(wanted), "fecha", "left_semi").select(
        "country", "city", "ip", "isp", "fecha"
    )


def invalid_geo_blocks(spark: SparkSession, root: str) -> DataFrame:
    """City and ASN block rows whose network text is not a valid IPv4 CIDR."""
    return invalid_network_rows(spark, root)


def geo_block_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of valid city blocks sharing addresses, with the number shared."""
    b = city_blocks(spark, root).select("network", "ip_start", "ip_end")
    a = b.select(*[F.col(c).alias(f"a_{c}") for c in b.columns])
    c = b.select(*[F.col(x).alias(f"b_{x}") for x in b.columns])
    pairs = overlap_join(a, "a_ip_start", "a_ip_end", c, "b_ip_start", "b_ip_end")
    # a precedes b: smaller start, then the larger range, then network text.
    a_first = (F.col("a_ip_start") < F.col("b_ip_start")) | (
        (F.col("a_ip_start") == F.col("b_ip_start"))
        & (
            (F.col("a_ip_end") > F.col("b_ip_end"))
            | ((F.col("a_ip_end") == F.col("b_ip_end")) & (F.col("a_network") < F.col("b_network")))
        )
    )
    overlap = F.least("a_ip_end", "b_ip_end") - F.greatest("a_ip_start", "b_ip_start") + 1
    return pairs.filter(a_first).select(
        F.col("a_network").alias("network_a"), F.col("b_network").alias("network_b"), overlap.alias("overlap")
    )


def orphan_city_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Valid city blocks that can never locate a request, with the reason."""
    blocks = city_blocks(spark, root)
    loc = read_table(spark, root, GEO_CITY_LOCATIONS).select(
        "geoname_id", F.lit(True).alias("_has_loc"), "country_iso_code"
    )
    countries = read_table(spark, root, GEO_COUNTRIES).select("country_iso_code", F.lit(True).alias("_has_country"))
    rows = blocks.join(loc, "geoname_id", "left").join(countries, "country_iso_code", "left")
    reason = (
        F.when(F.col("geoname_id").isNull(), "no_geoname")
        .when(F.col("_has_loc").isNull(), "unknown_geoname")
        .when(F.col("_has_country").isNull(), "no_country")
    )
    return rows.select(
        "network", "geoname_id", reason.alias("reason"), (F.col("ip_end") - F.col("ip_start") + 1).alias("addresses")
    ).filter(F.col("reason").isNotNull())


def namesake_cities(spark: SparkSession, root: str) -> DataFrame:
    """City names held by locations in two or more countries."""
    loc = read_table(spark, root, GEO_CITY_LOCATIONS).filter(
        F.col("city_name").isNotNull() & F.col("country_iso_code").isNotNull()
    )
    return loc.groupBy("city_name").agg(
        F.count_distinct("country_iso_code").alias("countries"), F.count(F.lit(1)).alias("locations")
    ).filter(F.col("countries") >= 2)


def asn_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per valid city block: its size, addresses covered by some ASN range, distinct owners."""
    blocks = city_blocks(spark, root).select("network", "ip_start", "ip_end")
    asn = asn_ranges(spark, root).select("asn_start", "asn_end", "isp")
    pairs = overlap_join(blocks, "ip_start", "ip_end", asn, "asn_start", "asn_end")
    seg = pairs.select(
        "network",
        F.greatest("ip_start", "asn_start").alias("s"),
        F.least("ip_end", "asn_end").alias("e"),
    )
    # Union of the covered segments per block: a segment opens a new run when it
    # starts past the furthest end seen before it.  One segment a start makes the order total.
    seg = seg.groupBy("network", "s").agg(F.max("e").alias("e"))
    seg = running_max(seg, "network", "s", "e", "_prev_end", chunk_width=1 << 24, inclusive=False)
    seg = seg.withColumn("_open", F.col("_prev_end").isNull() | (F.col("s") > F.col("_prev_end") + 1))
    seg = seg.withColumn("_run_s", F.when(F.col("_open"), F.col("s")))
    seg = running_max(seg, "network", "s", "_run_s", "_run", chunk_width=1 << 24, inclusive=True)
    runs = seg.groupBy("network", "_run").agg(F.max("e").alias("_run_e"))
    covered = runs.groupBy("network").agg(F.sum(F.col("_run_e") - F.col("_run") + 1).alias("covered"))
    owners = pairs.groupBy("network").agg(F.count_distinct("isp").alias("owners"))
    out = blocks.join(covered, "network", "left").join(owners, "network", "left")
    return out.select(
        "network",
        (F.col("ip_end") - F.col("ip_start") + 1).alias("addresses"),
        F.coalesce("covered", F.lit(0)).cast("long").alias("covered"),
        F.coalesce("owners", F.lit(0)).cast("long").alias("owners"),
    )


def collapse_geo_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Maximal runs of overlapping or touching ranges per location."""
    return merged_ranges(city_ranges(spark, root))


def merged_ranges(ranges: DataFrame) -> DataFrame:
    """Runs of ranges ``geoname_id, ip_start, ip_end`` and the number of blocks in each.

    Ranges with the same start become one first, so their order is total.
    """
    r = ranges.groupBy("geoname_id", "ip_start").agg(F.max("ip_end").alias("ip_end"), F.count(F.lit(1)).alias("n"))
    r = running_max(r, "geoname_id", "ip_start", "ip_end", "_prev_end", chunk_width=1 << 24, inclusive=False)
    r = r.withColumn("_run_s", F.when(F.col("_prev_end").isNull() | (F.col("ip_start") > F.col("_prev_end") + 1), F.col("ip_start")))
    r = running_max(r, "geoname_id", "ip_start", "_run_s", "range_start", chunk_width=1 << 24, inclusive=True)
    return r.groupBy("geoname_id", "range_start").agg(
        F.max("ip_end").alias("range_end"), F.sum("n").alias("blocks")
    )


def most_specific_location(ranges: GeoRanges, addresses: DataFrame, col: str) -> DataFrame:
    """For distinct address texts, the most specific located city range (largest mask, then network text)."""
    pts = addresses.select(col).filter(F.col(col).isNotNull()).distinct().withColumn("_n", ip_number(F.col(col)))
    hits = range_join(pts, "_n", ranges.located, "ip_start", "ip_end", "inner")
    best = hits.groupBy(col).agg(
        F.min_by(F.struct("country", "country_iso_code"), F.struct(-F.col("mask"), F.col("network"))).alias("_best")
    )
    return best.select(col, F.col("_best.country").alias("country"), F.col("_best.country_iso_code").alias("country_code"))


def most_specific_owner(ranges: GeoRanges, addresses: DataFrame, col: str) -> DataFrame:
    """For distinct address texts, the organisation of the most specific ASN range holding them."""
    pts = addresses.select(col).filter(F.col(col).isNotNull()).distinct().withColumn("_n", ip_number(F.col(col)))
    hits = range_join(pts, "_n", ranges.asn, "asn_start", "asn_end", "inner")
    best = hits.groupBy(col).agg(F.min_by("isp", F.struct(-F.col("asn_mask"), F.col("asn_network"))).alias("owner"))
    return best


# Reference SQL (DuckDB dialect) for the geolocation queries.
RANGES_SQL_CTE = r"""
nets AS (
  SELECT 'geo_city_blocks' AS source, network, geoname_id, NULL AS isp FROM geo_city_blocks
  UNION ALL SELECT 'geo_asn_blocks', network, NULL, autonomous_system_organization FROM geo_asn_blocks),
parsed_nets AS (
  SELECT *, string_split(split_part(network, '/', 1), '.') AS o, TRY_CAST(split_part(network, '/', 2) AS INT) AS m,
    regexp_matches(network, '^\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}/\d{1,2}$') AS shaped
  FROM nets),
valid_nets AS (
  SELECT source, network, geoname_id, isp, m AS mask,
    CAST(o[1] AS BIGINT) * 16777216 + CAST(o[2] AS BIGINT) * 65536 + CAST(o[3] AS BIGINT) * 256 + CAST(o[4] AS BIGINT) AS ip_start
  FROM parsed_nets
  WHERE shaped AND m <= 32 AND list_bool_and(list_transform(o, lambda x: CAST(x AS INT) <= 255))),
ranges AS (SELECT *, ip_start + (CAST(1 AS BIGINT) << (32 - mask)) - 1 AS ip_end FROM valid_nets),
city AS (
  SELECT r.network, r.ip_start, r.ip_end, r.mask, r.geoname_id, l.city_name, l.country_iso_code
  FROM ranges r JOIN geo_city_locations l ON r.geoname_id = l.geoname_id WHERE r.source = 'geo_city_blocks'),
located AS (SELECT c.*, k.country_name AS country FROM city c JOIN geo_countries k ON c.country_iso_code = k.country_iso_code),
asn AS (SELECT network AS asn_network, ip_start AS asn_start, ip_end AS asn_end, mask AS asn_mask, isp FROM ranges
        WHERE source = 'geo_asn_blocks')
"""

INVALID_GEO_BLOCKS_SQL = f"""WITH {RANGES_SQL_CTE}
SELECT source, network FROM nets EXCEPT ALL SELECT source, network FROM ranges"""

NAMESAKE_CITIES_SQL = """SELECT city_name, count(DISTINCT country_iso_code) AS countries, count(*) AS locations
FROM geo_city_locations WHERE city_name IS NOT NULL AND country_iso_code IS NOT NULL
GROUP BY city_name HAVING count(DISTINCT country_iso_code) >= 2"""

ORPHAN_CITY_BLOCKS_SQL = f"""WITH {RANGES_SQL_CTE},
b AS (SELECT r.network, r.geoname_id, r.ip_end - r.ip_start + 1 AS addresses,
             l.geoname_id AS lid, k.country_iso_code AS kc
      FROM ranges r LEFT JOIN geo_city_locations l ON r.geoname_id = l.geoname_id
      LEFT JOIN geo_countries k ON l.country_iso_code = k.country_iso_code
      WHERE r.source = 'geo_city_blocks')
SELECT network, geoname_id,
  CASE WHEN geoname_id IS NULL THEN 'no_geoname' WHEN lid IS NULL THEN 'unknown_geoname' ELSE 'no_country' END AS reason,
  addresses
FROM b WHERE geoname_id IS NULL OR lid IS NULL OR kc IS NULL"""

REFRESH_GEO_RANGES_SQL = f"""WITH {RANGES_SQL_CTE}
SELECT network, ip_start, ip_end, mask, geoname_id, city_name, country_iso_code FROM city"""
