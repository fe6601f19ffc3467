"""Building the whole lake and exposing it to SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakewatch.plans.geo import geolocate_access
from lakewatch.plans.prices import build_bronze
from lakewatch.session import new_work_dir
from lakewatch.sources import lake as L
from lakewatch.sources.catalog import register_table, table_counts


def register_lake(spark: SparkSession, root: str, lake: str | None = None, database: str = "lake") -> DataFrame:
    """Builds bronze, silver and gold from the input tables and registers them by name.

    Returns each registered table with its row count, read through SQL.
    """
    lake = lake or new_work_dir(spark, "lake")
    build_bronze(spark, root, lake=lake)
    geolocate_access(spark, root, lake=lake)
    tables = {
        "bronze_wide_snapshots": (f"{lake}/bronze/wide_snapshots", False),
        "bronze_narrow_snapshots": (f"{lake}/bronze/narrow_snapshots", False),
        "bronze_audit_ledger": (f"{lake}/bronze/audit_ledger", False),
        "silver_access": (L.silver_access_path(lake), True),
        "gold_access": (L.gold_access_path(lake), True),
    }
    for name, (path, partitioned) in tables.items():
        register_table(spark, database, name, path, partitioned)
    return table_counts(spark, database, list(tables))
