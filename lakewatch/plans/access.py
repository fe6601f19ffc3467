"""Access-log parsing and traffic reports that need no geolocation.

All reports start from :func:`access_requests`: each delivered (segment, line_no)
position once, parsed.  The parse runs before the de-duplication, so the shuffle that
removes re-delivered rows carries only the parsed columns a report names, never the
raw multi-kilobyte line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakewatch.functions.weblog import (
    is_client_or_server_error,
    is_error_status,
    is_server_error,
    log_fields,
    parse_access_lines,
    path_without_query,
    STRICT_LOG_TIME_RE,
    strip_cr,
    wall_seconds,
)
from lakewatch.operators.ordered import running_max, sessionize, top_k, utc_date, utc_floor
from lakewatch.sources.lake import stored
from lakewatch.sources.tables import ACCESS_LINES, TIMED_LINES, read_table

# Self-declared automated agents contain one of these words, ignoring case.
AUTOMATED_AGENT_WORDS = ["bot", "crawl", "spider", "scan"]


def access_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, ACCESS_LINES)


def parse_access_log(spark: SparkSession, root: str) -> DataFrame:
    """Every access-log row (repeats included) as typed request fields."""
    return parse_access_lines(access_lines(spark, root))


def access_requests(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """Each (segment, line_no) once with the named parsed columns.

    Re-delivered rows are identical copies, so ``distinct`` removes them by hashing, without a sort.
    """
    return parse_access_log(spark, root).select("segment", "line_no", *columns).distinct()


def requests_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Requests, server errors and bytes per UTC hour of event time."""
    r = access_requests(spark, root, "event_ts", "status", "bytes").filter(F.col("event_ts").isNotNull())
    return r.groupBy(utc_floor(F.col("event_ts"), 3600).alias("hour")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(is_server_error(F.col("status")), 1)).alias("server_errors"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("long").alias("bytes"),
    )


def status_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Requests per day and status text (a NULL status is its own group)."""
    r = access_requests(spark, root, "fecha", "status").filter(F.col("fecha").isNotNull())
    return r.groupBy("fecha", "status").agg(F.count(F.lit(1)).alias("requests"))


def _paths(r: DataFrame) -> DataFrame:
    return r.withColumn("path", path_without_query(F.col("path")))


def top_paths(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The k most requested paths (query strings removed) with distinct clients."""
    r = _paths(access_requests(spark, root, "path", "client")).filter(F.col("path").isNotNull())
    counts = r.groupBy("path").agg(
        F.count(F.lit(1)).alias("requests"), F.count_distinct("client").alias("distinct_clients")
    )
    ranked = top_k(counts, [F.desc("requests"), F.asc("path")], k)
    return ranked.select("rank", "path", "requests", "distinct_clients")


def top_clients(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The k busiest client texts with error counts and first and last request times."""
    r = access_requests(spark, root, "client", "status", "event_ts").filter(F.col("client").isNotNull())
    counts = r.groupBy("client").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(is_error_status(F.col("status")), 1)).alias("errors"),
        F.min("event_ts").alias("first_seen"),
        F.max("event_ts").alias("last_seen"),
    )
    ranked = top_k(counts, [F.desc("requests"), F.asc("client")], k)
    return ranked.select("rank", "client", "requests", "errors", "first_seen", "last_seen")


def unique_clients_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Requests and exact distinct client texts per day."""
    r = access_requests(spark, root, "fecha", "client").filter(F.col("fecha").isNotNull())
    return r.groupBy("fecha").agg(
        F.count(F.lit(1)).alias("requests"), F.count_distinct("client").alias("distinct_clients")
    )


def approx_unique_clients_by_day(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Requests and a HyperLogLog++ estimate of distinct clients per day.

    Each task merges fixed-size sketches, so memory per day does not grow with traffic.
    """
    r = access_requests(spark, root, "fecha", "client").filter(F.col("fecha").isNotNull())
    return r.groupBy("fecha").agg(
        F.count(F.lit(1)).alias("requests"), F.approx_count_distinct("client", rsd).alias("est_clients")
    )


def error_rate_by_path(spark: SparkSession, root: str, min_requests: int = 10) -> DataFrame:
    """Share of 4xx/5xx responses per path, for paths with at least ``min_requests`` lines."""
    r = _paths(access_requests(spark, root, "path", "status")).filter(F.col("path").isNotNull())
    counts = r.groupBy("path").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(is_client_or_server_error(F.col("status")), 1)).alias("errors"),
    )
    return counts.filter(F.col("requests") >= min_requests).withColumn(
        "error_rate", F.col("errors") / F.col("requests")
    )


def scanner_clients(spark: SparkSession, root: str, min_paths: int = 10) -> DataFrame:
    """Clients that got 404 on at least ``min_paths`` distinct paths in a day."""
    r = _paths(access_requests(spark, root, "fecha", "client", "path", "status")).filter(F.col("fecha").isNotNull() & F.col("client").isNotNull())
    is404 = F.col("status") == "404"
    counts = r.groupBy("fecha", "client").agg(
        F.count_distinct(F.when(is404, F.col("path"))).alias("distinct_404_paths"),
        F.count(F.when(is404, 1)).alias("requests_404"),
        F.count(F.lit(1)).alias("requests"),
    )
    return counts.filter(F.col("distinct_404_paths") >= min_paths)


def client_sessions(spark: SparkSession, root: str, gap_s: int = 1800) -> DataFrame:
    """Per-client sessions split by more than ``gap_s`` seconds of inactivity."""
    # Sessions take several passes over the requests; stored, the log is parsed for the first alone.
    r = stored(spark, _paths(access_requests(spark, root, "client", "event_ts", "path")), "session-requests")
    r = r.filter(F.col("client").isNotNull() & F.col("event_ts").isNotNull()).select("client", "event_ts", "path", "segment", "line_no")
    numbered = sessionize(r, "client", "event_ts", gap_s, tie_cols=("segment", "line_no"))
    return numbered.groupBy("client", "session_no").agg(
        F.min("event_ts").alias("session_start"),
        F.max("event_ts").alias("session_end"),
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("path").alias("distinct_paths"),
    )


def session_stats_by_day(spark: SparkSession, root: str, gap_s: int = 1800) -> DataFrame:
    """Sessions, requests per session and mean duration by UTC day of session start."""
    s = client_sessions(spark, root, gap_s)
    dur = F.unix_seconds("session_end") - F.unix_seconds("session_start")
    return s.groupBy(utc_date(F.col("session_start")).alias("day")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("requests").cast("long").alias("requests"),
        (F.sum("requests") / F.count(F.lit(1))).alias("mean_requests"),
        F.avg(dur.cast("double")).alias("mean_duration_s"),
    )


def first_seen_clients(spark: SparkSession, root: str) -> DataFrame:
    """Clients seen for the first time per UTC day, with that day's requests."""
    r = access_requests(spark, root, "client", "event_ts").filter(F.col("client").isNotNull() & F.col("event_ts").isNotNull())
    firsts = (
        r.groupBy("client").agg(F.min("event_ts").alias("first"))
        .groupBy(utc_date(F.col("first")).alias("day")).agg(F.count(F.lit(1)).alias("new_clients"))
    )
    per_day = r.groupBy(utc_date(F.col("event_ts")).alias("day")).agg(F.count(F.lit(1)).alias("requests"))
    return firsts.join(per_day, "day", "left").select("day", "new_clients", "requests")


def bot_share_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Share of requests per day whose agent declares itself automated."""
    r = access_requests(spark, root, "fecha", "agent").filter(F.col("fecha").isNotNull())
    pattern = "|".join(AUTOMATED_AGENT_WORDS)
    automated = F.lower(F.col("agent")).rlike(pattern) & (F.col("agent") != "-")
    return r.groupBy("fecha").agg(
        F.count(F.lit(1)).alias("requests"), F.count(F.when(automated, 1)).alias("automated")
    ).withColumn("share", F.col("automated") / F.col("requests"))


def referrer_hosts(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The k referring hosts (lower-cased, from 'scheme://host') sending most requests."""
    r = access_requests(spark, root, "referrer")
    host = F.lower(F.regexp_extract(F.col("referrer"), r"://([^/?#:]*)", 1))
    hosts = r.filter(F.col("referrer").contains("://")).select(host.alias("host")).filter(F.col("host") != "")
    counts = hosts.groupBy("host").agg(F.count(F.lit(1)).alias("requests"))
    return top_k(counts, [F.desc("requests"), F.asc("host")], k).select("rank", "host", "requests")


def method_mix_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Requests per day and HTTP method as written (NULL method is its own group)."""
    r = access_requests(spark, root, "fecha", "method").filter(F.col("fecha").isNotNull())
    return r.groupBy("fecha", "method").agg(F.count(F.lit(1)).alias("requests"))


def heavy_hitter_paths(spark: SparkSession, root: str, phi: float = 0.01, eps: float = 0.001) -> DataFrame:
    """Paths holding more than ``phi`` of all requests with a path.

    Counts are exact, which meets any error bound ``eps``.  The total is the sum of the
    counts per path; both uses of the counts share one shuffle of the log.
    """
    r = _paths(access_requests(spark, root, "path")).filter(F.col("path").isNotNull())
    counts = r.groupBy("path").agg(F.count(F.lit(1)).alias("est_requests"))
    total = counts.select(F.sum("est_requests")).scalar()
    return counts.filter(F.col("est_requests") > F.lit(phi) * total)


def response_bytes_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Per day, the count of byte values and approximate 50th, 90th and 99th percentiles."""
    r = access_requests(spark, root, "fecha", "bytes").filter(F.col("fecha").isNotNull() & F.col("bytes").isNotNull())
    q = F.percentile_approx("bytes", [0.5, 0.9, 0.99], accuracy)
    return r.groupBy("fecha").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "fecha", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def duplicate_log_lines(spark: SparkSession, root: str) -> DataFrame:
    """Line texts found at two or more distinct positions, with their first position."""
    lines = access_lines(spark, root).dropDuplicates(["segment", "line_no"])
    return lines.groupBy("line").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("segment", "line_no")).alias("_first")
    ).filter(F.col("copies") >= 2).select(
        "line", "copies", F.col("_first.segment").alias("first_segment"), F.col("_first.line_no").alias("first_line_no")
    )


def malformed_log_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines that do not follow the combined format, for quarantine."""
    lines = access_lines(spark, root).dropDuplicates(["segment", "line_no"])
    text = F.nullif(strip_cr(F.col("line")), F.lit(""))
    raw = F.regexp_extract_all(F.concat(F.lit(" "), text), F.lit(r' ("[^"]*"?|[^ "][^ ]*|)'), 1)
    f = log_fields(F.col("line"))
    unclosed = F.exists(raw, lambda x: x.startswith('"') & ((F.length(x) == 1) | ~x.endswith('"')))
    well = (
        (F.coalesce(F.size(f), F.lit(0)) == 10)
        & ~F.coalesce(unclosed, F.lit(False))
        & F.coalesce(F.get(f, 3).rlike(STRICT_LOG_TIME_RE), F.lit(False))
        & F.get(f, 3).isNotNull()
        & F.coalesce(F.get(f, 4).rlike(r"^[+-]\d{4}\]$"), F.lit(False))
        & F.coalesce(F.get(f, 6).rlike(r"^\d{3}$"), F.lit(False))
        & F.coalesce(F.get(f, 7).rlike(r"^\d+$"), F.lit(False))
    )
    valid_time = wall_seconds(F.get(f, 3), strict=True).isNotNull()
    return lines.filter(~(well & F.coalesce(valid_time, F.lit(False)))).select("segment", "line_no", "line")


def late_lines(spark: SparkSession, root: str, slack_s: int = 600) -> DataFrame:
    """Lines whose event time is more than ``slack_s`` before the latest earlier line of their file."""
    r = access_requests(spark, root, "event_ts")
    r = r.withColumn("_t", F.unix_seconds("event_ts"))
    r = running_max(r, "segment", "line_no", "_t", "_before")
    late = r.filter(F.col("_t").isNotNull() & (F.col("_before") - F.col("_t") > slack_s))
    return late.select("segment", "line_no", "event_ts", (F.col("_before") - F.col("_t")).alias("lateness_s"))


def error_spike_days(spark: SparkSession, root: str, min_errors: int = 10, sigmas: float = 3.0) -> DataFrame:
    """Days whose 5xx count exceeds the previous seven days' mean by ``sigmas`` deviations."""
    r = access_requests(spark, root, "fecha", "status").filter(F.col("fecha").isNotNull())
    daily = r.groupBy("fecha").agg(F.count(F.when(is_server_error(F.col("status")), 1)).alias("errors"))
    span = daily.agg(F.min("fecha").alias("lo"), F.max("fecha").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("fecha"))
    series = days.join(daily, "fecha", "left").select("fecha", F.coalesce("errors", F.lit(0)).alias("errors"))
    w = Window.orderBy("fecha").rowsBetween(-7, -1)
    stats = series.select(
        "fecha",
        "errors",
        F.count(F.lit(1)).over(w).alias("_n"),
        F.avg("errors").over(w).alias("mean"),
        F.stddev_samp("errors").over(w).alias("stddev"),
    )
    return stats.filter(
        (F.col("_n") == 7) & (F.col("errors") > F.col("mean") + sigmas * F.col("stddev")) & (F.col("errors") >= min_errors)
    ).select("fecha", "errors", "mean", "stddev")


def slow_paths_by_day(spark: SparkSession, root: str, slow_ms: int = 1000) -> DataFrame:
    """Paths whose 95th percentile of request durations on a day is at least ``slow_ms``.

    Percentiles are observed values, found by counting requests per millisecond, so a busy
    path holds no more rows than it has different durations.
    """
    r = _paths(parse_access_lines(read_table(spark, root, TIMED_LINES), duration=10))
    r = r.select("segment", "line_no", "fecha", "path", "duration").distinct().filter(
        F.col("fecha").isNotNull() & F.col("path").isNotNull() & F.col("duration").rlike(r"^\d+\.\d{3}\z")
    )
    ms = F.replace("duration", F.lit("."), F.lit("")).try_cast("long")
    counts = r.groupBy("fecha", "path", ms.alias("ms")).agg(F.count(F.lit(1)).alias("n"))
    path = Window.partitionBy("fecha", "path")
    counts = counts.withColumn("_upto", F.sum("n").over(path.orderBy("ms"))).withColumn("_all", F.sum("n").over(path))

    def percentile(p: int) -> Column:
        return F.min(F.when(F.col("_upto") * 100 >= F.col("_all") * p, F.col("ms")))

    return counts.groupBy("fecha", "path").agg(
        F.sum("n").alias("requests"), percentile(50).alias("p50_ms"), percentile(95).alias("p95_ms"), F.max("ms").alias("max_ms")
    ).filter(F.col("p95_ms") >= slow_ms)


# Reference SQL (DuckDB dialect) stating what the reports above return, used to test
# them.  ``requests`` holds each (segment, line_no) once with the parsed fields.
REQUESTS_SQL_CTE = r"""
src AS (SELECT DISTINCT segment, line_no, line FROM access_lines),
fields AS (
  SELECT segment, line_no,
    list_transform(
      regexp_extract_all(' ' || nullif(regexp_replace(line, '\r$', ''), ''), ' ("[^"]*"?|[^ "][^ ]*|)', 1),
      lambda x: CASE WHEN starts_with(x, '"') THEN regexp_replace(x, '^"|"$', '', 'g') ELSE x END) AS f
  FROM src),
raw AS (
  SELECT segment, line_no, f[1] AS client, f[3] AS "user", f[4] AS t3, f[5] AS t4, f[6] AS req, f[7] AS status,
         TRY_CAST(f[8] AS BIGINT) AS bytes, f[9] AS referrer, f[10] AS agent
  FROM fields),
timed AS (
  SELECT *,
    CASE WHEN regexp_matches(t3, '^\[?(\d{2})/([A-Za-z]{3})/(\d{4}):([01]\d|2[0-3]):([0-5]\d):([0-5]\d)$')
         THEN try_strptime(regexp_replace(t3, '^\[', ''), '%d/%b/%Y:%H:%M:%S') END AS wall,
    CASE WHEN regexp_matches(t4, '^[+-]\d{4}\]?$')
         THEN (CASE WHEN t4[1] = '-' THEN -1 ELSE 1 END) * (CAST(t4[2:3] AS INT) * 3600 + CAST(t4[4:5] AS INT) * 60) END AS off
  FROM raw),
requests AS (
  SELECT segment, line_no, client, "user", CAST(wall AS DATE) AS fecha, wall - to_seconds(off) AS event_ts,
    CASE WHEN regexp_matches(req, '^([^ ]*) (.*) ([^ ]*)$') THEN regexp_extract(req, '^([^ ]*) (.*) ([^ ]*)$', 1) END AS method,
    CASE WHEN regexp_matches(req, '^([^ ]*) (.*) ([^ ]*)$') THEN regexp_extract(req, '^([^ ]*) (.*) ([^ ]*)$', 2) END AS path,
    status, bytes, referrer, agent,
    CASE WHEN regexp_matches(client, '^\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}$')
          AND list_bool_and(list_transform(string_split(client, '.'), lambda o: CAST(o AS INT) <= 255))
         THEN CAST(string_split(client, '.')[1] AS BIGINT) * 16777216 + CAST(string_split(client, '.')[2] AS BIGINT) * 65536
            + CAST(string_split(client, '.')[3] AS BIGINT) * 256 + CAST(string_split(client, '.')[4] AS BIGINT) END AS ip_number
  FROM timed)
"""

STATUS_BY_DAY_SQL = f"""WITH {REQUESTS_SQL_CTE}
SELECT fecha, status, count(*) AS requests FROM requests WHERE fecha IS NOT NULL GROUP BY fecha, status"""

REQUESTS_BY_HOUR_SQL = f"""WITH {REQUESTS_SQL_CTE}
SELECT date_trunc('hour', event_ts) AS hour, count(*) AS requests,
       count(*) FILTER (WHERE regexp_matches(status, '^5\\d\\d$')) AS server_errors,
       coalesce(sum(bytes), 0) AS bytes
FROM requests WHERE event_ts IS NOT NULL GROUP BY 1"""

TOP_PATHS_SQL = f"""WITH {REQUESTS_SQL_CTE},
p AS (SELECT regexp_replace(path, '\\?.*$', '') AS path, client FROM requests WHERE path IS NOT NULL),
c AS (SELECT path, count(*) AS requests, count(DISTINCT client) AS distinct_clients FROM p GROUP BY path)
SELECT CAST(row_number() OVER (ORDER BY requests DESC, path) AS INT) AS rank, path, requests, distinct_clients
FROM c ORDER BY requests DESC, path LIMIT 20"""

TOP_CLIENTS_SQL = f"""WITH {REQUESTS_SQL_CTE},
c AS (SELECT client, count(*) AS requests,
             count(*) FILTER (WHERE status IN ('401','403','404','500','502','503')) AS errors,
             min(event_ts) AS first_seen, max(event_ts) AS last_seen
      FROM requests WHERE client IS NOT NULL GROUP BY client)
SELECT CAST(row_number() OVER (ORDER BY requests DESC, client) AS INT) AS rank, client, requests, errors, first_seen, last_seen
FROM c ORDER BY requests DESC, client LIMIT 20"""

UNIQUE_CLIENTS_BY_DAY_SQL = f"""WITH {REQUESTS_SQL_CTE}
SELECT fecha, count(*) AS requests, count(DISTINCT client) AS distinct_clients
FROM requests WHERE fecha IS NOT NULL GROUP BY fecha"""

ERROR_RATE_BY_PATH_SQL = f"""WITH {REQUESTS_SQL_CTE},
p AS (SELECT regexp_replace(path, '\\?.*$', '') AS path, status FROM requests WHERE path IS NOT NULL),
c AS (SELECT path, count(*) AS requests, count(*) FILTER (WHERE regexp_matches(status, '^[45]\\d\\d$')) AS errors
      FROM p GROUP BY path)
SELECT path, requests, errors, errors / requests AS error_rate FROM c WHERE requests >= 10"""

METHOD_MIX_BY_DAY_SQL = f"""WITH {REQUESTS_SQL_CTE}
SELECT fecha, method, count(*) AS requests FROM requests WHERE fecha IS NOT NULL GROUP BY fecha, method"""

BOT_SHARE_BY_DAY_SQL = f"""WITH {REQUESTS_SQL_CTE},
c AS (SELECT fecha, count(*) AS requests,
             count(*) FILTER (WHERE agent <> '-' AND regexp_matches(lower(agent), 'bot|crawl|spider|scan')) AS automated
      FROM requests WHERE fecha IS NOT NULL GROUP BY fecha)
SELECT fecha, requests, automated, automated / requests AS share FROM c"""

REFERRER_HOSTS_SQL = f"""WITH {REQUESTS_SQL_CTE},
h AS (SELECT lower(regexp_extract(referrer, '://([^/?#:]*)', 1)) AS host FROM requests WHERE contains(referrer, '://')),
c AS (SELECT host, count(*) AS requests FROM h WHERE host <> '' GROUP BY host)
SELECT CAST(row_number() OVER (ORDER BY requests DESC, host) AS INT) AS rank, host, requests
FROM c ORDER BY requests DESC, host LIMIT 20"""

SCANNER_CLIENTS_SQL = f"""WITH {REQUESTS_SQL_CTE},
p AS (SELECT fecha, client, regexp_replace(path, '\\?.*$', '') AS path, status FROM requests
      WHERE fecha IS NOT NULL AND client IS NOT NULL),
c AS (SELECT fecha, client, count(DISTINCT path) FILTER (WHERE status = '404') AS distinct_404_paths,
             count(*) FILTER (WHERE status = '404') AS requests_404, count(*) AS requests
      FROM p GROUP BY fecha, client)
SELECT * FROM c WHERE distinct_404_paths >= 10"""

DUPLICATE_LOG_LINES_SQL = """WITH src AS (SELECT DISTINCT segment, line_no, line FROM access_lines)
SELECT line, count(*) AS copies, arg_min(segment, (segment, line_no)) AS first_segment,
       arg_min(line_no, (segment, line_no)) AS first_line_no
FROM src GROUP BY line HAVING count(*) >= 2"""

FIRST_SEEN_CLIENTS_SQL = f"""WITH {REQUESTS_SQL_CTE},
r AS (SELECT client, event_ts FROM requests WHERE client IS NOT NULL AND event_ts IS NOT NULL),
f AS (SELECT CAST(min(event_ts) AS DATE) AS day FROM r GROUP BY client),
n AS (SELECT day, count(*) AS new_clients FROM f GROUP BY day),
d AS (SELECT CAST(event_ts AS DATE) AS day, count(*) AS requests FROM r GROUP BY 1)
SELECT n.day, n.new_clients, d.requests FROM n LEFT JOIN d USING (day)"""

LATE_LINES_SQL = f"""WITH {REQUESTS_SQL_CTE},
m AS (SELECT segment, line_no, event_ts,
             max(event_ts) OVER (PARTITION BY segment ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
      FROM requests)
SELECT segment, line_no, event_ts, CAST(epoch(before) - epoch(event_ts) AS BIGINT) AS lateness_s
FROM m WHERE event_ts IS NOT NULL AND epoch(before) - epoch(event_ts) > 600"""

CLIENT_SESSIONS_SQL = f"""WITH {REQUESTS_SQL_CTE},
r AS (SELECT client, event_ts, regexp_replace(path, '\\?.*$', '') AS path, segment, line_no FROM requests
      WHERE client IS NOT NULL AND event_ts IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(event_ts) OVER w IS NULL OR epoch(event_ts) - epoch(lag(event_ts) OVER w) > 1800 THEN 1 ELSE 0 END AS s
      FROM r WINDOW w AS (PARTITION BY client ORDER BY event_ts, segment, line_no)),
n AS (SELECT *, sum(s) OVER (PARTITION BY client ORDER BY event_ts, segment, line_no ROWS UNBOUNDED PRECEDING) AS session_no FROM g)
SELECT client, CAST(session_no AS INT) AS session_no, min(event_ts) AS session_start, max(event_ts) AS session_end,
       count(*) AS requests, count(DISTINCT path) AS distinct_paths
FROM n GROUP BY client, session_no"""
