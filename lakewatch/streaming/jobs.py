"""Streaming jobs over the access log and the CI security audit.

Each public job takes ``(spark, root)`` plus an optional ``work`` folder; a run
against the same folder resumes from its checkpoint, and the job returns the
accumulated result read back from its output tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewatch.functions.weblog import is_error_status, parse_access_lines
from lakewatch.operators.ordered import utc_floor
from lakewatch.operators.throttle import throttle
from lakewatch.plans import audit as AU
from lakewatch.plans.alerts import SILENCE_S, access_messages, alert_candidates, enrich_alerts, login_messages
from lakewatch.plans.geo import geo_ranges, locate_points
from lakewatch.session import new_work_dir
from lakewatch.sources import lake as L
from lakewatch.sources.lake import written_table
from lakewatch.sources.tables import ACCESS_LINES, AUDIT_EVENTS, AUDIT_LINES
from lakewatch.streaming.common import MAX_FILES, POSITION, run_available, run_lines_once, stream_table, write_batch

ACCESS_ALERT = (
    "segment string, line_no long, client string, time_text string, status string, url string, "
    "is_error boolean, country_code string, flag string, owner string"
)
LOGIN_ALERT = "segment string, line_no long, login_time string, ip string, user string"
MESSAGE = "kind string, segment string, line_no long, title string, body string"


def dedup_log_stream(spark: SparkSession, root: str, work: str | None = None, max_files: int = MAX_FILES) -> DataFrame:
    """Each (segment, line_no) of the access log once, however often it is delivered."""
    work = work or new_work_dir(spark, "dedup")
    out = f"{work}/lines"

    def batch(lines: DataFrame, batch_id: int) -> None:
        write_batch(lines.select("segment", "line_no", "line"), out, batch_id)

    run_lines_once(stream_table(spark, root, ACCESS_LINES, max_files), work, batch)
    return written_table(spark, out, "segment string, line_no long, line string").drop("batch_id")


def load_new_logs(spark: SparkSession, root: str, lake: str | None = None, max_files: int = MAX_FILES) -> DataFrame:
    """Loads newly arrived log lines exactly once into silver, refreshing the gold dates touched.

    Per micro-batch: positions not loaded before are located and written to silver as
    load ``batch-N``, and gold is rebuilt for the dates the batch touched from all
    silver rows of those dates.
    """
    lake = lake or new_work_dir(spark, "lake")
    ranges = geo_ranges(spark, root)

    def batch(lines: DataFrame, batch_id: int) -> None:
        parsed = parse_access_lines(lines).select("segment", "line_no", "fecha", "ip_number")
        located = locate_points(parsed, "ip_number", ranges, "inner").select(
            "country", F.col("city_name").alias("city"), F.col("network").alias("ip"), "isp", "fecha"
        )
        L.refresh_gold(spark, lake, L.append_silver(located, lake, f"batch-{batch_id}"))

    run_lines_once(stream_table(spark, root, ACCESS_LINES, max_files), f"{lake}/load_new_logs", batch)
    return L.read_silver(spark, lake).select("country", "city", "ip", "isp", "fecha")


def access_alerts(spark: SparkSession, root: str, work: str | None = None, max_files: int = MAX_FILES,
                  silence_s: int = SILENCE_S) -> DataFrame:
    """Live access alerts: every error, and other requests throttled per client.

    A client's last alerted time is all that a batch needs to know of earlier ones: lines
    within the silence after it are dropped, and the rest is throttled as in a batch job.
    These times are kept in two partitions written in turn (Spark numbers batches without
    gaps), so a replayed batch still finds the times it started from.
    """
    work = work or new_work_dir(spark, "alerts")
    outbox, times = f"{work}/outbox", f"{work}/last_alerts"
    ranges = geo_ranges(spark, root)

    def batch(lines: DataFrame, batch_id: int) -> None:
        before = written_table(spark, times, "client string, last_alert long", "turn int")
        before = before.filter(F.col("turn") == (batch_id + 1) % 2).drop("turn")
        found = alert_candidates(lines).persist()
        others = found.filter(~F.col("is_error")).join(before, "client", "left").filter(
            F.col("last_alert").isNull() | (F.unix_seconds("event_ts") > F.col("last_alert") + silence_s)
        ).select(*found.columns)
        passed = throttle(others, "client", "event_ts", silence_s, order=tuple(POSITION))
        alerts = found.filter(F.col("is_error")).unionByName(passed).persist()
        write_batch(enrich_alerts(ranges, alerts), outbox, batch_id)
        written = written_table(spark, outbox, ACCESS_ALERT).filter(F.col("batch_id") == batch_id)
        write_batch(access_messages(written), f"{work}/messages", batch_id)
        latest = alerts.filter(~F.col("is_error")).select("client", F.unix_seconds("event_ts").alias("last_alert"))
        latest = before.unionByName(latest).groupBy("client").agg(F.max("last_alert").alias("last_alert"))
        L.write_partitioned(latest.withColumn("turn", F.lit(batch_id % 2)), times, ["turn"])
        alerts.unpersist()
        found.unpersist()

    run_lines_once(stream_table(spark, root, ACCESS_LINES, max_files), work, batch)
    return written_table(spark, outbox, ACCESS_ALERT).drop("batch_id")


def login_alerts(spark: SparkSession, root: str, work: str | None = None, max_files: int = MAX_FILES) -> DataFrame:
    """One alert per successful login line of the audit log stream, each position once."""
    work = work or new_work_dir(spark, "logins")
    outbox = f"{work}/outbox"

    def batch(lines: DataFrame, batch_id: int) -> None:
        logins = AU.login_lines(lines).select(
            "segment", "line_no", "login_time", AU.relabel_internal(F.col("raw_ip")).alias("ip"), "user"
        )
        write_batch(logins, outbox, batch_id)
        write_batch(login_messages(logins), f"{work}/messages", batch_id)

    run_lines_once(stream_table(spark, root, AUDIT_LINES, max_files), work, batch)
    return written_table(spark, outbox, LOGIN_ALERT).drop("batch_id")


def alert_messages(spark: SparkSession, root: str, work: str | None = None, max_files: int = MAX_FILES) -> DataFrame:
    """The message sent to the operator for every access alert and every login alert."""
    work = work or new_work_dir(spark, "messages")
    access_alerts(spark, root, f"{work}/access", max_files)
    login_alerts(spark, root, f"{work}/logins", max_files)
    access, logins = (written_table(spark, f"{work}/{kind}/messages", MESSAGE) for kind in ("access", "logins"))
    return access.unionByName(logins).drop("batch_id")


def windowed_error_counts(spark: SparkSession, root: str, work: str | None = None, max_files: int = MAX_FILES,
                          window_s: int = 300) -> DataFrame:
    """Error and request counts per client and tumbling five-minute event-time window.

    Each micro-batch appends partial counts of its new positions; the result sums them,
    so a line counts in its window however late it arrives, and no state sits in memory.
    """
    work = work or new_work_dir(spark, "errors")
    partial = f"{work}/partial"

    def batch(lines: DataFrame, batch_id: int) -> None:
        p = parse_access_lines(lines).filter(F.col("client").isNotNull() & F.col("event_ts").isNotNull())
        counts = p.groupBy(utc_floor(F.col("event_ts"), window_s).alias("window_start"), "client").agg(
            F.count(F.when(is_error_status(F.col("status")), 1)).alias("errors"), F.count(F.lit(1)).alias("requests")
        )
        write_batch(counts, partial, batch_id)

    run_lines_once(stream_table(spark, root, ACCESS_LINES, max_files), work, batch)
    counts = written_table(spark, partial, "window_start timestamp, client string, errors long, requests long")
    totals = counts.groupBy("window_start", "client").agg(F.sum("errors").alias("errors"), F.sum("requests").alias("requests"))
    return totals.filter(F.col("errors") > 0)


def brute_force_alerts(spark: SparkSession, root: str, work: str | None = None, max_files: int = MAX_FILES,
                       min_failures: int = 5, window_s: int = 600, slide_s: int = 60) -> DataFrame:
    """Clients with at least ``min_failures`` 401 responses in a sliding ten-minute window.

    Partial failure counts per (client, window) are appended per micro-batch; after each
    batch the windows it touched are re-totalled and those newly at the threshold are
    written to the outbox.  Returns the windows at or above the threshold.
    """
    work = work or new_work_dir(spark, "bruteforce")
    partial, outbox = f"{work}/partial", f"{work}/outbox"
    window, columns = ["client", "window_start"], "client string, window_start timestamp, failures long"

    def batch(lines: DataFrame, batch_id: int) -> None:
        p = parse_access_lines(lines).filter(
            F.col("client").isNotNull() & F.col("event_ts").isNotNull() & (F.col("status") == "401")
        )
        w = F.window("event_ts", f"{window_s} seconds", f"{slide_s} seconds")
        write_batch(p.groupBy("client", w.start.alias("window_start")).agg(F.count(F.lit(1)).alias("failures")), partial, batch_id)
        counts = written_table(spark, partial, columns)
        touched = counts.filter(F.col("batch_id") == batch_id).select(*window)
        totals = counts.join(touched, window, "left_semi").groupBy(*window).agg(F.sum("failures").alias("failures"))
        before = written_table(spark, outbox, columns).filter(F.col("batch_id") != batch_id).select(*window)
        write_batch(totals.filter(F.col("failures") >= min_failures).join(before, window, "left_anti"), outbox, batch_id)

    run_lines_once(stream_table(spark, root, ACCESS_LINES, max_files), work, batch)
    totals = written_table(spark, partial, columns).groupBy(*window).agg(F.sum("failures").alias("failures"))
    return totals.filter(F.col("failures") >= min_failures)


def failed_login_bursts(spark: SparkSession, root: str, work: str | None = None, max_files: int = MAX_FILES,
                        min_failures: int = 3, window_s: int = 900) -> DataFrame:
    """Users with at least ``min_failures`` failed CI logins in a tumbling fifteen-minute window.

    Partial counts are kept per (user, window, client), so distinct clients stay exact
    when batches are summed.
    """
    work = work or new_work_dir(spark, "loginbursts")
    partial = f"{work}/partial"

    def batch(df: DataFrame, batch_id: int) -> None:
        e = df.withColumn("client", AU.event_client(F.col("forwarded_for"), F.col("remote_addr")))
        fails = e.filter(F.col("message").startswith(AU.FAILED_LOGIN_PREFIX)).withColumn(
            "user", AU.strip_space(F.substring(F.col("message"), len(AU.FAILED_LOGIN_PREFIX) + 1, 1 << 30))
        )
        counts = fails.groupBy("user", utc_floor(F.col("ts"), window_s).alias("window_start"), "client").agg(
            F.count(F.lit(1)).alias("failures")
        )
        write_batch(counts, partial, batch_id)

    run_available(stream_table(spark, root, AUDIT_EVENTS, max_files), work, batch)
    counts = written_table(spark, partial, "user string, window_start timestamp, client string, failures long")
    return counts.groupBy("user", "window_start").agg(
        F.sum("failures").alias("failures"), F.count_distinct("client").alias("distinct_clients")
    ).filter(F.col("failures") >= min_failures)
