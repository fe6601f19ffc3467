"""Requests and distinct clients of any span of days, from small daily figures that each load adds to.

A load stores, for each day and country it has lines of, a count and a sketch of the clients.  Counts add up and
sketches merge, so spans are answered without reading the log or gold again, in whatever order lines arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakewatch.functions.weblog import parse_access_lines
from lakewatch.plans.geo import geo_ranges, locate_points
from lakewatch.session import new_work_dir
from lakewatch.sources.lake import SENTINEL_COUNTRIES, written_table
from lakewatch.sources.tables import ACCESS_LINES
from lakewatch.streaming.common import MAX_FILES, run_lines_once, stream_table, write_batch

FIGURES = "country string, day date, requests long, clients binary"
SPANS = (1, 7, 30)
#: Logarithm of a sketch's registers: a standard error of about 1%.
SKETCH_BITS = 13


def daily_figures(requests: DataFrame, ranges) -> DataFrame:
    """``FIGURES`` of parsed lines; the row without a country has all lines of a day.  A client counts once in each of its countries."""
    counts = requests.filter("fecha is not null and client is not null").groupBy("fecha", "client", "ip_number").agg(F.count(F.lit(1)).alias("n"))
    located = locate_points(counts, "ip_number", ranges, "inner").select("country", "fecha", "client", "n").distinct()
    located = located.filter(F.col("country").isNotNull() & ~F.col("country").isin(SENTINEL_COUNTRIES))
    rows = located.unionByName(counts.select(F.lit(None).cast("string").alias("country"), "fecha", "client", "n"))
    return rows.groupBy("country", F.col("fecha").alias("day")).agg(F.sum("n").alias("requests"), F.hll_sketch_agg("client", SKETCH_BITS).alias("clients"))


def spans_of_days(figures: DataFrame, spans: tuple[int, ...] = SPANS) -> DataFrame:
    """For each country, day with any line, and span that ends with it: requests and estimated clients."""
    merged = figures.groupBy("country", "day").agg(F.sum("requests").alias("requests"), F.hll_union_agg("clients").alias("clients"))
    days = [F.lit(r.day) for r in figures.select("day").distinct().orderBy("day").collect()]  # calendar days, so a short list
    countries = figures.select("country").filter("country is not null").distinct()
    grid = countries.select("country", F.explode(F.array(*days).cast("array<date>")).alias("day")).join(merged, ["country", "day"], "left")
    grid = grid.withColumn("_at", F.unix_date("day"))
    out = None
    for span in spans:
        window = Window.partitionBy("country").orderBy("_at").rangeBetween(1 - span, 0)
        rows = grid.select("country", "day", F.lit(span).alias("span_days"), F.sum("requests").over(window).alias("requests"), F.hll_union_agg("clients").over(window).alias("clients"))
        out = rows if out is None else out.unionByName(rows)
    return out.filter("requests > 0").select("country", "day", "span_days", "requests", F.hll_sketch_estimate("clients").alias("est_clients"))


def active_clients(spark: SparkSession, root: str, work: str | None = None, max_files: int = MAX_FILES) -> DataFrame:
    """Adds newly arrived log lines to the daily figures, each once, and answers all spans from the figures alone."""
    work = work or new_work_dir(spark, "active")
    ranges = geo_ranges(spark, root)

    def batch(lines: DataFrame, batch_id: int) -> None:
        write_batch(daily_figures(parse_access_lines(lines), ranges), f"{work}/figures", batch_id)

    run_lines_once(stream_table(spark, root, ACCESS_LINES, max_files), work, batch)
    return spans_of_days(written_table(spark, f"{work}/figures", FIGURES))
