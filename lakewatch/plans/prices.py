"""Product price histories: bronze cleaning, typed silver, and daily price analytics.

Two retailers deliver raw snapshots with different columns.  Both are cleaned the
same way, then reduced to *daily prices*: one price per product and day (the least
seen that day), which every price report builds on.  Per-product steps are windows
partitioned by product; a product has at most one row per day, so no window
partition grows with the number of snapshot rows.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakewatch.functions.values import strip_space, to_calendar_day, to_price
from lakewatch.operators.ordered import top_k_per_group
from lakewatch.session import new_work_dir
from lakewatch.sources.lake import stored, write_partitioned, written_table
from lakewatch.sources.tables import NARROW_SNAPSHOTS, WIDE_SNAPSHOTS, read_table

PRICE_DATASETS = [WIDE_SNAPSHOTS, NARROW_SNAPSHOTS]
PRODUCT_KEY = ["retailer", "categoria", "subcategoria", "product"]
PRODUCT_COLUMNS = "retailer string, categoria string, subcategoria string, product string"
#: The columns of each history that hold numbers.
NUMBERS = {
    WIDE_SNAPSHOTS: ["tamano", "precio", "iva", "cantidad", "bulk_precio", "peso_seco"],
    NARROW_SNAPSHOTS: ["peso", "precio", "precio_unidad"],
}


def clean_snapshots(raw: DataFrame, first_col: str = "nombre") -> DataFrame:
    """Bronze cleaning, in order: drop NULL comercio, drop whole-row copies, drop quoted names."""
    kept = raw.filter(F.col("comercio").isNotNull()).dropDuplicates()
    return kept.filter(F.col(first_col).isNotNull() & ~F.col(first_col).startswith('"'))


def clean_into_bronze(spark: SparkSession, datasets: dict[str, DataFrame], lake: str, run_date: str | None = None) -> DataFrame:
    """Cleans raw histories into bronze tables of the same names and appends their row counts to the audit ledger.

    The rows that are left are counted in the written table, so a task that runs twice counts once.
    """
    rows = []
    for name, raw in datasets.items():
        clean_snapshots(raw, raw.columns[0]).write.mode("overwrite").parquet(f"{lake}/bronze/{name}")
        n_in, n_out = raw.count(), spark.read.parquet(f"{lake}/bronze/{name}").count()
        rows.append((name, n_in, n_out, n_in - n_out, run_date or dt.date.today().isoformat()))
    audit = spark.createDataFrame(
        rows, "dataset string, rows_initial long, rows_final long, rows_removed long, run_date string"
    ).withColumn("run_date", F.to_date("run_date"))
    run_id = int(dt.datetime.now(dt.timezone.utc).timestamp() * 1_000_000)
    audit.withColumn("run_id", F.lit(run_id)).write.mode("append").parquet(f"{lake}/bronze/audit_ledger")
    return spark.read.parquet(f"{lake}/bronze/audit_ledger").filter(F.col("run_id") == run_id).drop("run_id")


def build_bronze(spark: SparkSession, root: str, run_date: str | None = None, lake: str | None = None) -> DataFrame:
    """Cleans each raw price dataset into bronze; returns one audit row per dataset."""
    datasets = {name: read_table(spark, root, name) for name in PRICE_DATASETS}
    return clean_into_bronze(spark, datasets, lake or new_work_dir(spark, "lake"), run_date)


def price_rows(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned rows of both retailers as (retailer, categoria, subcategoria, product, day, price)."""
    out = None
    for name in PRICE_DATASETS:
        clean = clean_snapshots(read_table(spark, root, name))
        rows = clean.select(
            F.lower("comercio").alias("retailer"),
            "categoria",
            "subcategoria",
            strip_space(F.col("nombre")).alias("product"),
            to_calendar_day(F.col("fecha")).alias("day"),
            to_price(F.col("precio")).alias("price"),
        ).filter(F.col("price").isNotNull() & F.col("day").isNotNull())
        out = rows if out is None else out.unionByName(rows)
    return out


def daily_prices(spark: SparkSession, root: str) -> DataFrame:
    """One row per product and day: the least price seen that day."""
    return price_rows(spark, root).groupBy(*PRODUCT_KEY, "day").agg(F.min("price").alias("price"))


def latest_prices(spark: SparkSession, root: str) -> DataFrame:
    """Each product's first and last day seen and its price on the last day."""
    d = daily_prices(spark, root)
    return d.groupBy(*PRODUCT_KEY).agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.max_by("price", "day").alias("price")
    )


def _by_product():
    return Window.partitionBy(*PRODUCT_KEY).orderBy("day")


def price_changes(spark: SparkSession, root: str) -> DataFrame:
    """Every change of a product's daily price from its previous priced day."""
    d = daily_prices(spark, root)
    w = _by_product()
    d = d.withColumn("previous_day", F.lag("day").over(w)).withColumn("old_price", F.lag("price").over(w))
    changed = d.filter(F.col("old_price").isNotNull() & (F.col("price") != F.col("old_price")))
    pct = F.when(
        F.col("old_price") != 0,
        (F.col("price") - F.col("old_price")).cast("double") / F.col("old_price").cast("double") * 100.0,
    )
    return changed.select(
        *PRODUCT_KEY, "day", "previous_day", "old_price", F.col("price").alias("new_price"), pct.alias("change_pct")
    )


def price_history_intervals(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Validity intervals per product and run of equal daily prices (a slowly changing history).

    Brings the stored history up to the last day of the price tables: first to the day
    before it, if that is still missing, then by the last day alone, as a daily run does.
    """
    work = new_work_dir(spark, "prices")
    daily_prices(spark, root).write.parquet(f"{work}/daily")
    daily = spark.read.schema(f"{PRODUCT_COLUMNS}, day date, price decimal(10,2)").parquet(f"{work}/daily")
    table = table or f"{work}/history"
    last = daily.agg(F.max("day")).first()[0]
    for days in (F.col("day") < F.lit(last), F.col("day") == F.lit(last)):
        extend_price_history(spark, table, daily.filter(days))
    return price_history(spark, table)


def _stored_history(spark: SparkSession, table: str) -> DataFrame:
    return written_table(
        spark, table, f"{PRODUCT_COLUMNS}, valid_from date, valid_to date, price decimal(10,2), days_seen long", "loaded_to date"
    )


def price_history(spark: SparkSession, table: str) -> DataFrame:
    """The history stored at ``table``: the closed intervals of all loads and the open ones of the last."""
    rows = _stored_history(spark, table)
    last = rows.agg(F.max("loaded_to")).first()[0]
    return rows.filter(F.col("valid_to").isNotNull() | (F.col("loaded_to") == F.lit(last))).drop("loaded_to")


def extend_price_history(spark: SparkSession, table: str, daily: DataFrame) -> None:
    """Adds those daily prices to the stored history that are later than its last day.

    Closed intervals never change.  The open ones, one per product, go on, or are closed
    and followed by new ones, and are written as the partition of the new last day.
    """
    stored = _stored_history(spark, table)
    before = stored.agg(F.max("loaded_to")).first()[0]
    if before is not None:
        daily = daily.filter(F.col("day") > F.lit(before))
    last = daily.agg(F.max("day")).first()[0]
    if last is None:
        return
    still_open = stored.filter((F.col("loaded_to") == F.lit(before)) & F.col("valid_to").isNull())
    new = daily.select(*PRODUCT_KEY, F.col("day").alias("valid_from"), "price", F.lit(1).cast("long").alias("days_seen"))
    runs = price_runs(still_open.select(*new.columns).unionByName(new))
    write_partitioned(runs.withColumn("loaded_to", F.lit(last)), table, ["loaded_to"])


def price_runs(rows: DataFrame) -> DataFrame:
    """Joins each product's neighbouring rows of equal price, in order of ``valid_from``, and dates their ends."""
    w = Window.partitionBy(*PRODUCT_KEY).orderBy("valid_from")
    rows = rows.withColumn("_new", F.when(F.lag("price").over(w).eqNullSafe(F.col("price")), 0).otherwise(1))
    rows = rows.withColumn("_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    runs = rows.groupBy(*PRODUCT_KEY, "_run").agg(
        F.min("valid_from").alias("valid_from"), F.first("price").alias("price"), F.sum("days_seen").alias("days_seen")
    )
    return runs.select(*PRODUCT_KEY, "valid_from", F.date_sub(F.lead("valid_from").over(w), 1).alias("valid_to"), "price", "days_seen")


def price_drop_alerts(spark: SparkSession, root: str, threshold_pct: float = 10, outbox: str | None = None) -> DataFrame:
    """Products whose daily price fell by more than ``threshold_pct`` percent since the day priced before.

    Alerts land in the outbox by day; a repeated run replaces those of its days.
    """
    outbox = outbox or f"{new_work_dir(spark, 'alerts')}/price_drops"
    changes = price_changes(spark, root).filter(F.col("old_price") > 0)
    fall = F.col("old_price") - F.col("new_price")
    drops = changes.filter(fall * 100 > F.col("old_price") * F.lit(Decimal(str(threshold_pct))))  # exact, in decimals
    pct = fall.cast("double") / F.col("old_price").cast("double") * 100.0
    write_partitioned(drops.select(*PRODUCT_KEY, "day", "previous_day", "old_price", "new_price", pct.alias("drop_pct")), outbox, ["day"])
    columns = f"{PRODUCT_COLUMNS}, previous_day date, old_price decimal(10,2), new_price decimal(10,2), drop_pct double"
    stored = written_table(spark, outbox, columns, "day date")
    return stored.select(*PRODUCT_KEY, "day", "previous_day", "old_price", "new_price", "drop_pct")


def price_volatility(spark: SparkSession, root: str) -> DataFrame:
    """Per product with two or more priced days: range, deviation and number of changes."""
    d = daily_prices(spark, root)
    w = _by_product()
    d = d.withColumn("_chg", F.when(F.lag("price").over(w) != F.col("price"), 1).otherwise(0))
    return d.groupBy(*PRODUCT_KEY).agg(
        F.count(F.lit(1)).alias("days"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.stddev_samp(F.col("price").cast("double")).alias("stddev"),
        F.sum("_chg").cast("long").alias("changes"),
    ).filter(F.col("days") >= 2)


def products_added_removed(spark: SparkSession, root: str) -> DataFrame:
    """Per retailer and collection day: products present, newly added and removed since the previous day."""
    d = daily_prices(spark, root).select(*PRODUCT_KEY, "day")
    days = d.select("retailer", "day").distinct()
    wr = Window.partitionBy("retailer").orderBy("day")
    days = days.withColumn("previous_day", F.lag("day").over(wr)).withColumn("next_day", F.lead("day").over(wr))
    w = _by_product()
    d = d.withColumn("_prev", F.lag("day").over(w)).withColumn("_next", F.lead("day").over(w))
    d = d.join(days, ["retailer", "day"], "inner")
    added = d.groupBy("retailer", "day").agg(
        F.count(F.lit(1)).alias("present"),
        F.count(F.when(F.col("_prev").isNull() | (F.col("_prev") != F.col("previous_day")), 1)).alias("added"),
    )
    # A product priced on day x and not on the retailer's next collection day is removed then.
    removed = (
        d.filter(F.col("next_day").isNotNull() & (F.col("_next").isNull() | (F.col("_next") != F.col("next_day"))))
        .groupBy("retailer", F.col("next_day").alias("day"))
        .agg(F.count(F.lit(1)).alias("removed"))
    )
    out = days.filter(F.col("previous_day").isNotNull()).join(added, ["retailer", "day"], "left").join(
        removed, ["retailer", "day"], "left"
    )
    return out.select(
        "retailer",
        "day",
        "previous_day",
        F.coalesce("present", F.lit(0)).alias("present"),
        F.coalesce("added", F.lit(0)).alias("added"),
        F.coalesce("removed", F.lit(0)).alias("removed"),
    )


def category_price_index(spark: SparkSession, root: str) -> DataFrame:
    """Daily mean price and a chained-free index relative to each category's first day."""
    d = daily_prices(spark, root).filter(F.col("categoria").isNotNull())
    base_day = d.groupBy("retailer", "categoria").agg(F.min("day").alias("base_day"))
    base = d.join(base_day, ["retailer", "categoria"]).filter(F.col("day") == F.col("base_day")).select(
        *[F.col(c).alias(f"b_{c}") for c in PRODUCT_KEY], F.col("price").alias("base_price")
    ).filter(F.col("base_price") != 0)
    cond = [F.col(c).eqNullSafe(F.col(f"b_{c}")) for c in PRODUCT_KEY]
    joined = d.join(base, cond, "left")
    rel = F.when(F.col("base_price").isNotNull(), F.col("price").cast("double") / F.col("base_price").cast("double"))
    return joined.groupBy("retailer", "categoria", "day").agg(
        F.count(F.lit(1)).alias("products"),
        F.avg(F.col("price").cast("double")).alias("mean_price"),
        (F.avg(rel) * 100.0).alias("index"),
    )


def cheapest_in_subcategory(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The k cheapest products of each subcategory at their latest price."""
    lp = latest_prices(spark, root)
    ranked = top_k_per_group(lp, ["retailer", "categoria", "subcategoria"], [F.asc("price"), F.asc("product")], k)
    return ranked.select("retailer", "categoria", "subcategoria", "product", "rank", "price", "last_day")


def product_counts_by_category_day(spark: SparkSession, root: str) -> DataFrame:
    """Priced products and raw price rows per retailer, category and day."""
    rows = price_rows(spark, root)
    products = (
        rows.groupBy(*PRODUCT_KEY, "day").agg(F.count(F.lit(1)).alias("_rows"))
        .groupBy("retailer", "categoria", "day")
        .agg(F.count(F.lit(1)).alias("products"), F.sum("_rows").cast("long").alias("price_rows"))
    )
    return products


def price_quantiles_by_category(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of daily prices per retailer and category."""
    d = daily_prices(spark, root).filter(F.col("categoria").isNotNull())
    q = F.percentile_approx("price", [0.5, 0.9], accuracy)
    return d.groupBy("retailer", "categoria").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "retailer", "categoria", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


def price_outliers(spark: SparkSession, root: str, factor: float = 5.0) -> DataFrame:
    """Daily prices more than ``factor`` times above or below their category's lower median that day."""
    d = daily_prices(spark, root).filter(F.col("categoria").isNotNull())
    g = ["retailer", "categoria", "day"]
    w = Window.partitionBy(*g).orderBy("price")
    d = d.withColumn("_pos", F.row_number().over(w)).withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*g)))
    med = d.filter(F.col("_pos") == F.ceil(F.col("_n") / 2)).select(*g, F.col("price").alias("median"))
    j = d.join(med, g).filter(F.col("median") > 0)
    ratio = F.col("price").cast("double") / F.col("median").cast("double")
    times = F.lit(Decimal(str(factor)))  # in decimals, so a price of exactly that factor is no outlier
    return j.filter((F.col("price") > F.col("median") * times) | (F.col("price") * times < F.col("median"))).select(
        "retailer", "categoria", "subcategoria", "product", "day", "price", "median", ratio.alias("ratio")
    )


def typed_snapshots(clean: DataFrame, name: str) -> DataFrame:
    """A cleaned history with decimals and dates, and the year and month of each date.

    A value that does not convert is NULL and its row stays.  The narrow history spells its retailer in two ways, which become one.
    """
    typed = clean.withColumns({c: to_price(F.col(c)) for c in NUMBERS[name]} | {"fecha": to_calendar_day(F.col("fecha"))})
    if name == NARROW_SNAPSHOTS:
        typed = typed.withColumn("comercio", F.lower("comercio"))
    return typed.withColumns({"year": F.year("fecha"), "month": F.month("fecha")})


def price_typing_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Raw values that become NULL in the silver tables, with the number of rows they affect."""
    out = None
    for name, numbers in NUMBERS.items():
        typed = {c: to_price(F.col(c)) for c in numbers} | {"fecha": to_calendar_day(F.col("fecha"))}
        lost = [F.when(F.col(c).isNotNull() & value.isNull(), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value"))) for c, value in typed.items()]
        rows = clean_snapshots(read_table(spark, root, name)).select(F.explode(F.array_compact(F.array(*lost))).alias("lost"))
        counts = rows.groupBy(F.lit(name).alias("dataset"), "lost.column_name", "lost.raw_value").agg(F.count(F.lit(1)).alias("affected_rows"))
        out = counts if out is None else out.unionByName(counts)
    return out


def save_partitioned_table(spark: SparkSession, df: DataFrame, database: str, table: str, location: str,
                           by: list[str], fmt: str = "parquet") -> DataFrame:
    """Creates the namespace if missing and replaces an external catalog table partitioned by ``by``."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    (
        df.hint("rebalance", *by)
        .write.mode("overwrite")
        .format(fmt)
        .partitionBy(*by)
        .option("path", f"{location.rstrip('/')}/{table}")
        .saveAsTable(f"{database}.{table}")
    )
    return spark.table(f"{database}.{table}")


def build_silver_listing(spark: SparkSession, root: str, lake: str | None = None,
                         database: str = "lake_silver", table: str = "listing") -> DataFrame:
    """Writes the typed narrow history as a catalog table partitioned by year and month."""
    lake = lake or new_work_dir(spark, "lake")
    typed = typed_snapshots(clean_snapshots(read_table(spark, root, NARROW_SNAPSHOTS)), NARROW_SNAPSHOTS)
    return save_partitioned_table(spark, typed, database, table, f"{lake}/silver/products", ["year", "month"])


def build_silver_products(spark: SparkSession, root: str, lake: str | None = None,
                          database: str = "lake_silver", table: str = "products") -> DataFrame:
    """Writes the typed wide history as a catalog table partitioned by year and month."""
    lake = lake or new_work_dir(spark, "lake")
    typed = typed_snapshots(clean_snapshots(read_table(spark, root, WIDE_SNAPSHOTS)), WIDE_SNAPSHOTS)
    return save_partitioned_table(spark, typed, database, table, f"{lake}/silver/products", ["year", "month"])


def merge_daily_prices(spark: SparkSession, target: str, load: DataFrame) -> None:
    """Merges a load of daily prices into the keyed table at ``target`` (partitioned by day).

    Only the days present in the load are rewritten: each such day keeps its existing
    keys that the load lacks and takes the load's rows for the rest.  The merged days
    are checkpointed before the overwrite, so the job never reads a partition while
    replacing it.  Repeating a load leaves the table unchanged.
    """
    load = load.select(*PRODUCT_KEY, "day", "price")
    current = written_table(spark, target, f"{PRODUCT_COLUMNS}, price decimal(10,2)", "day date")
    existing = current.join(F.broadcast(load.select("day").distinct()), "day", "left_semi").select(*load.columns)
    # Compressed files of prices look small enough to broadcast long after their rows are too many for one machine.
    kept = existing.join(load.hint("merge"), [existing[c].eqNullSafe(load[c]) for c in load.columns if c != "price"], "left_anti")
    write_partitioned(kept.unionByName(load).checkpoint(), target, ["day"])


def upsert_daily_prices(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Loads every day's prices into a keyed daily table, twice, and returns the table.

    The second load repeats the first, which must leave the table as it was.
    """
    target = target or f"{new_work_dir(spark, 'lake')}/daily_prices"
    daily = stored(spark, daily_prices(spark, root), "daily-prices")
    merge_daily_prices(spark, target, daily)
    merge_daily_prices(spark, target, daily)
    return spark.read.parquet(target).select(*PRODUCT_KEY, "day", "price")


# Reference SQL (DuckDB dialect): cleaned price rows of both retailers and daily prices.
PRICES_SQL_CTE = r"""
clean AS (
  SELECT DISTINCT nombre, categoria, subcategoria, precio, comercio, fecha, 'w' AS src,
         tamano, iva, cantidad, bulk_precio, unidades, embalaje, peso_seco, NULL AS peso, NULL AS precio_unidad
  FROM wide_snapshots WHERE comercio IS NOT NULL
  UNION ALL
  SELECT DISTINCT nombre, categoria, subcategoria, precio, comercio, fecha, 'n',
         NULL, NULL, NULL, NULL, unidades, NULL, NULL, peso, precio_unidad
  FROM narrow_snapshots WHERE comercio IS NOT NULL),
price_rows AS (
  SELECT lower(comercio) AS retailer, categoria, subcategoria,
         regexp_replace(nombre, '^\s+|\s+$', '', 'g') AS product,
         TRY_CAST(regexp_replace(regexp_replace(regexp_extract(fecha, '^\s*(\d{4}(-\d{1,2}){0,2})([T ].*|\s*)$', 1),
                                 '^(\d{4})$', '\1-1'), '^(\d{4}-\d+)$', '\1-1') AS DATE) AS day,
         TRY_CAST(precio AS DECIMAL(10,2)) AS price
  FROM clean WHERE nombre IS NOT NULL AND NOT starts_with(nombre, '"')),
priced AS (SELECT * FROM price_rows WHERE price IS NOT NULL AND day IS NOT NULL),
daily AS (SELECT retailer, categoria, subcategoria, product, day, min(price) AS price FROM priced
          GROUP BY ALL)
"""

LATEST_PRICES_SQL = f"""WITH {PRICES_SQL_CTE}
SELECT retailer, categoria, subcategoria, product, min(day) AS first_day, max(day) AS last_day, arg_max(price, day) AS price
FROM daily GROUP BY retailer, categoria, subcategoria, product"""

PRICE_CHANGES_SQL = f"""WITH {PRICES_SQL_CTE},
l AS (SELECT *, lag(day) OVER w AS previous_day, lag(price) OVER w AS old_price FROM daily
      WINDOW w AS (PARTITION BY retailer, categoria, subcategoria, product ORDER BY day))
SELECT retailer, categoria, subcategoria, product, day, previous_day, old_price, price AS new_price,
       CASE WHEN old_price <> 0 THEN (CAST(price AS DOUBLE) - CAST(old_price AS DOUBLE)) / CAST(old_price AS DOUBLE) * 100 END AS change_pct
FROM l WHERE old_price IS NOT NULL AND price <> old_price"""

PRODUCT_COUNTS_BY_CATEGORY_DAY_SQL = f"""WITH {PRICES_SQL_CTE}
SELECT retailer, categoria, day, count(DISTINCT (subcategoria, product)) AS products, count(*) AS price_rows
FROM priced GROUP BY retailer, categoria, day"""
