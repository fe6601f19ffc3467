"""Exposing lake tables to SQL by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def register_table(spark: SparkSession, database: str, name: str, path: str, partitioned: bool) -> None:
    """(Re)registers an external Parquet table and recovers its partitions from the folder layout."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    spark.sql(f"DROP TABLE IF EXISTS {database}.{name}")
    spark.catalog.createTable(f"{database}.{name}", path=path, source="parquet")
    if partitioned:
        spark.sql(f"ALTER TABLE {database}.{name} RECOVER PARTITIONS")


def table_counts(spark: SparkSession, database: str, names: list[str]) -> DataFrame:
    """Row count of each registered table, through SQL."""
    parts = [f"SELECT '{n}' AS table_name, count(*) AS row_count FROM {database}.{n}" for n in names]
    return spark.sql(" UNION ALL ".join(parts)).withColumn("row_count", F.col("row_count").cast("long"))
