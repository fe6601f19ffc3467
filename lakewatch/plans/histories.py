"""The raw price histories over time: appended, loaded day by day, and rebuilt from their text files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakewatch.plans.audit import digest_message
from lakewatch.plans.catalogs import ENVELOPE, NARROW_COLUMNS, WIDE_COLUMNS, category_products, checked_payloads, listing_products
from lakewatch.plans.prices import NUMBERS, PRICE_DATASETS, clean_into_bronze, clean_snapshots, save_partitioned_table, typed_snapshots
from lakewatch.session import new_work_dir
from lakewatch.sources.lake import write_partitioned, written_table
from lakewatch.sources.raw_text import append_raw, landing_datasets, read_raw
from lakewatch.sources.tables import NARROW_SNAPSHOTS, WIDE_SNAPSHOTS, read_table

SILVER_COLUMNS = ["nombre", "categoria", "subcategoria", "precio", "unidades", "comercio", "fecha", "year", "month"]
LEDGER = "dataset string, rows_initial long, rows_final long, rows_removed long"


def combine_raw_histories(spark: SparkSession, root: str, history: str | None = None) -> DataFrame:
    """Appends every day's snapshot of both retailers to one raw history and returns all of it.

    Each snapshot is stored in files with its own columns.  Reading matches them by name, so a column that
    appears, disappears or moves leaves the rows already stored as they are.
    """
    history = history or f"{new_work_dir(spark, 'raw')}/history"
    for name in PRICE_DATASETS:
        append_raw(read_table(spark, root, name).withColumn("snapshot", F.col("fecha")), history, by="snapshot")
    return read_raw(spark, history).select(*[c for c in WIDE_COLUMNS if c != "fecha"], "peso", "precio_unidad", "fecha")


def rebuild_from_raw(spark: SparkSession, landing: str, lake: str | None = None, database: str = "rebuilt_silver") -> DataFrame:
    """Rebuilds bronze and silver from the raw text files of a landing folder alone, into an empty lake.

    Every dataset found there becomes a bronze table with an entry in a new audit ledger; the retailers' histories
    become silver tables too.  Returns the columns that these have in common, with the name of the dataset.
    """
    lake = lake or new_work_dir(spark, "rebuilt")
    datasets = {name: read_raw(spark, path) for name, path in landing_datasets(spark, landing).items()}
    clean_into_bronze(spark, datasets, lake)
    out = None
    for name in sorted(datasets.keys() & NUMBERS.keys()):
        typed = typed_snapshots(spark.read.parquet(f"{lake}/bronze/{name}"), name)
        silver = save_partitioned_table(spark, typed, database, name, f"{lake}/silver/products", ["year", "month"])
        rows = silver.select(F.lit(name).alias("dataset"), *SILVER_COLUMNS)
        out = rows if out is None else out.unionByName(rows)
    if out is None:
        raise FileNotFoundError(f"no price history in {landing}")
    return out


def load_price_days(spark: SparkSession, payloads: DataFrame, lake: str) -> None:
    """Loads days of catalog payloads, one or a backlog of many, as if each had been loaded by itself.

    ``payloads`` are checked envelope rows of days after the last one loaded.  A row belongs to the first day on which it
    appears, so each day's counts are the ones before plus what is new, and no earlier day is cleaned again.
    Everything is written under its day: a load that was stopped and runs again replaces what it wrote.
    """
    payloads = payloads.withColumn("run_date", F.col("fecha")).cache()
    days = payloads.select("run_date").distinct()
    known = [r.run_date for r in days.orderBy("run_date").collect()]
    if not known:
        return
    write_partitioned(payloads.filter("doc is null").select(*ENVELOPE, "run_date"), f"{lake}/raw/payload_rejects", ["run_date"])
    ledger = written_table(spark, f"{lake}/bronze/daily_ledger", LEDGER, "run_date date").filter(F.col("run_date") < known[0])
    counts = None
    for name, rows, columns in (
        (WIDE_SNAPSHOTS, category_products(payloads.filter("retailer = 'marvela'")), WIDE_COLUMNS),
        (NARROW_SNAPSHOTS, listing_products(payloads.filter("retailer = 'dulce'")), NARROW_COLUMNS),
    ):
        text = ", ".join(f"{c} string" for c in columns)
        raw = f"{lake}/raw/{name}"
        write_partitioned(rows.select(*columns, F.to_date("fecha").alias("run_date")), raw, ["run_date"])
        raw = written_table(spark, raw, text, "run_date date").filter(F.col("run_date") >= known[0])
        first = clean_snapshots(raw.groupBy(*columns).agg(F.min("run_date").alias("run_date")))
        bronze = written_table(spark, f"{lake}/bronze/{name}", text, "run_date date")
        # Equal rows name the same day, so files of other days are skipped by their statistics.
        named = [r.fecha for r in first.select("fecha").distinct().collect()]
        before = bronze.filter((F.col("run_date") < known[0]) & F.col("fecha").isin(named))
        new = first.join(before, [first[c].eqNullSafe(before[c]) for c in columns], "left_anti")
        write_partitioned(new, f"{lake}/bronze/{name}", ["run_date"])
        written = written_table(spark, f"{lake}/bronze/{name}", text, "run_date date").filter(F.col("run_date") >= known[0])
        added = [t.groupBy("run_date").agg(F.count(F.lit(1)).alias(c)) for t, c in ((raw, "rows_initial"), (written, "rows_final"))]
        each = days.join(added[0], "run_date", "left").join(added[1], "run_date", "left").withColumn("dataset", F.lit(name))
        counts = each if counts is None else counts.unionByName(each)
    last = ledger.groupBy("dataset").agg(*[F.max(c).alias(f"{c}_before") for c in ("rows_initial", "rows_final")])
    so_far = Window.partitionBy("dataset").orderBy("run_date")
    totals = {c: F.sum(F.coalesce(c, F.lit(0))).over(so_far) + F.coalesce(f"{c}_before", F.lit(0)) for c in ("rows_initial", "rows_final")}
    entries = counts.join(last, "dataset", "left").withColumns(totals).withColumn("rows_removed", F.col("rows_initial") - F.col("rows_final"))
    write_partitioned(entries.select("dataset", "rows_initial", "rows_final", "rows_removed", "run_date"), f"{lake}/bronze/daily_ledger", ["run_date"])
    written = written_table(spark, f"{lake}/bronze/daily_ledger", LEDGER, "run_date date").filter(F.col("run_date") >= known[0])
    digest = written.groupBy("run_date").agg(F.array_sort(F.collect_list(F.struct(F.upper("dataset").alias("dataset"), "rows_final"))).alias("entries"))
    message = digest_message(F.col("run_date").cast("string"), F.col("entries"))
    write_partitioned(digest.select(F.lit("audit_digest").alias("kind"), message.alias("message"), "run_date"), f"{lake}/outbox/digest", ["run_date"])
    payloads.unpersist()


def daily_price_run(spark: SparkSession, root: str, lake: str | None = None, until: dt.date | None = None) -> DataFrame:
    """Loads every day of catalog payloads that the lake lacks, up to ``until``, and returns the ledger of all runs.

    Days up to the last one loaded are closed: payloads that arrive for them later are left out.
    """
    lake = lake or new_work_dir(spark, "lake")
    ledger = written_table(spark, f"{lake}/bronze/daily_ledger", LEDGER, "run_date date")
    payloads, last = checked_payloads(spark, root), ledger.agg(F.max("run_date")).first()[0]
    if last:
        payloads = payloads.filter(F.col("fecha") > F.lit(last))
    if until:
        payloads = payloads.filter(F.col("fecha") <= F.lit(until))
    load_price_days(spark, payloads, lake)
    return written_table(spark, f"{lake}/bronze/daily_ledger", LEDGER, "run_date date").select("run_date", "dataset", "rows_initial", "rows_final", "rows_removed")
