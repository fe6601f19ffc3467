"""Lake layers: bronze, silver and gold tables written as partitioned Parquet.

Silver holds one folder per load, which a retried load replaces as a whole.  Gold is
written with dynamic partition overwrite, so a refresh rewrites only the dates it is
given.  Before a partitioned write the rows are rebalanced on the
partition columns, which lets adaptive execution split a busy date over several
files instead of one task.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakewatch.session import work_root

ACCESS_SCHEMA = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("ip", T.StringType()),
        T.StructField("isp", T.StringType()),
        T.StructField("fecha", T.DateType()),
    ]
)
SILVER_SCHEMA = T.StructType(ACCESS_SCHEMA.fields + [T.StructField("load_id", T.StringType())])

# Countries that stand for private and broken address space; never reported in gold.
SENTINEL_COUNTRIES = ["local", "err"]

#: Spark's setting to drop shuffle files once a query ends.
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def silver_access_path(lake: str) -> str:
    return f"{lake.rstrip('/')}/silver/access"


def gold_access_path(lake: str) -> str:
    return f"{lake.rstrip('/')}/gold/access"


def write_partitioned(df: DataFrame, path: str, by: list[str], fmt: str = "parquet") -> None:
    """Overwrites only the partitions present in ``df``."""
    (
        df.hint("rebalance", *by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*by)
        .format(fmt)
        .save(path)
    )


def written_table(spark: SparkSession, path: str, columns: str, by: str = "batch_id long") -> DataFrame:
    """Reads a table that repeated jobs or micro-batches write; it has no rows until one has written some."""
    schema = f"{columns}, {by}"
    parts = [part.split()[0] for part in by.split(",")]
    spark.createDataFrame([], schema).write.mode("ignore").partitionBy(*parts).parquet(path)
    return spark.read.schema(schema).parquet(path)


def stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Writes a table to the shared work folder and reads it back, which cuts its lineage.

    The files outlive lost executors.  They stay until the work folder is cleaned.  Spark drops the shuffle
    files of the write at its end, as nothing reads them again.
    """
    path = f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    before = spark.conf.get(DROP_SHUFFLES, "false")
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(DROP_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def append_silver(df: DataFrame, lake: str, load_id: str) -> DataFrame:
    """Writes one load of located requests in place of any earlier try of the same load.

    Returns the dates that the load holds now or held before (column ``fecha``), which are
    those to refresh in gold.  They are recorded, so a stop before the refresh loses none.
    """
    spark = df.sparkSession
    rows = df.select(*[f.name for f in ACCESS_SCHEMA.fields])
    (
        rows.hint("rebalance", "fecha")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("fecha")
        .parquet(f"{silver_access_path(lake)}/load_id={load_id}")
    )
    record = f"{lake.rstrip('/')}/silver/access_load_dates"
    now = read_silver(spark, lake).filter((F.col("load_id") == load_id) & F.col("fecha").isNotNull())
    now.select("fecha", "load_id").distinct().write.mode("append").partitionBy("load_id").parquet(record)
    ever = spark.read.schema("fecha date, load_id string").parquet(record)
    return ever.filter(F.col("load_id") == load_id).select("fecha").distinct()


def read_silver(spark: SparkSession, lake: str) -> DataFrame:
    return spark.read.schema(SILVER_SCHEMA).parquet(silver_access_path(lake))


def read_gold(spark: SparkSession, lake: str) -> DataFrame:
    return spark.read.schema(ACCESS_SCHEMA).parquet(gold_access_path(lake))


def gold_rows(silver: DataFrame) -> DataFrame:
    """Silver rows that belong in gold: a date and a real country."""
    return silver.filter(
        F.col("fecha").isNotNull() & F.col("country").isNotNull() & ~F.col("country").isin(SENTINEL_COUNTRIES)
    ).select(*[f.name for f in ACCESS_SCHEMA.fields])


def refresh_gold(spark: SparkSession, lake: str, dates: DataFrame | None = None) -> None:
    """Rebuilds gold for ``dates`` (a DataFrame with column ``fecha``; all dates if None).

    Each date is recomputed from all of its silver rows, so repeated or overlapping
    refreshes never duplicate data.  Silver is partitioned by date, so the semi-join's
    dates prune the scan.
    """

    def wanted(df: DataFrame) -> DataFrame:
        return df if dates is None else df.join(F.broadcast(dates.select("fecha").distinct()), "fecha", "left_semi")

    rows = gold_rows(wanted(read_silver(spark, lake)))
    write_partitioned(rows, gold_access_path(lake), ["fecha"])
    # A date that has lost its last row gets no partition from the write above, so its old one is emptied.
    written = wanted(read_gold(spark, lake).select("fecha").distinct())
    empty = spark.createDataFrame([], T.StructType([f for f in ACCESS_SCHEMA.fields if f.name != "fecha"]))
    for gone in written.join(rows.select("fecha").distinct(), "fecha", "left_anti").collect():
        empty.write.mode("overwrite").parquet(f"{gold_access_path(lake)}/fecha={gone.fecha}")
