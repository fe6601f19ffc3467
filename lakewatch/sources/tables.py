"""Input tables of the lake, one Parquet file or folder per table under a root path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ACCESS_LINES = "access_lines"
TIMED_LINES = "timed_lines"
GEO_CITY_BLOCKS = "geo_city_blocks"
GEO_CITY_LOCATIONS = "geo_city_locations"
GEO_COUNTRIES = "geo_countries"
GEO_ASN_BLOCKS = "geo_asn_blocks"
CATALOG_PAYLOADS = "catalog_payloads"
WIDE_SNAPSHOTS = "wide_snapshots"
NARROW_SNAPSHOTS = "narrow_snapshots"
AUDIT_EVENTS = "audit_events"
AUDIT_LINES = "audit_lines"
LEDGER_LINES = "ledger_lines"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one input table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(root, name))
