"""Access alerts in batch form: every error response, other requests throttled per client.

Lines are split on single spaces with quotes ignored, as the live watcher does:
tokens 0, 3, 6 and 8 are the client, time, URL and status.  Static assets are
dropped first (so a missing asset never alerts), then the operator's own address.
Errors always alert and never move the throttle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewatch.functions.values import strip_space
from lakewatch.functions.weblog import OWN_ADDRESSES, event_time, is_asset, is_error_status, wall_seconds, written_date
from lakewatch.operators.throttle import throttle
from lakewatch.plans.audit import relabel_internal
from lakewatch.plans.geo import GeoRanges, geo_ranges, most_specific_location, most_specific_owner
from lakewatch.sources.lake import stored
from lakewatch.sources.tables import ACCESS_LINES, read_table

SILENCE_S = 600
UNKNOWN_COUNTRY = "UN"
UNKNOWN_OWNER = "Unknown"
# Shown for an unknown country: the pirate flag (black flag, zero-width joiner, skull and crossbones).
PIRATE_FLAG = "\U0001F3F4‍☠️"
_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Regional indicator symbols: each capital letter's code point plus 127397.
_INDICATORS = "".join(chr(ord(c) + 127397) for c in _LETTERS)


def alert_candidates(lines: DataFrame) -> DataFrame:
    """Tokenised lines of 9+ tokens, assets and own addresses removed, with is_error and event_ts."""
    # As output of a generator the tokens are made once a line; filters moved down to the scan would each make them again.
    tok = lines.select("segment", "line_no", F.explode(F.array(F.split(F.col("line"), " "))).alias("_tok"))
    tok = tok.filter(F.size("_tok") >= 9)

    def t(i: int) -> Column:
        return strip_space(F.get(F.col("_tok"), i))

    values = F.struct(
        t(0).alias("client"), t(3).alias("time_text"), t(6).alias("url"), t(8).alias("status"), t(4).alias("_offset")
    )
    c = tok.select("segment", "line_no", F.inline(F.array(values)))
    c = c.filter(~is_asset(F.col("url")) & ~F.col("client").isin(OWN_ADDRESSES))
    c = c.withColumn("is_error", is_error_status(F.col("status"))).withColumn("_wall", wall_seconds(F.col("time_text")))
    return c.withColumn("event_ts", event_time(F.col("_wall"), F.col("_offset"))).drop("_offset", "_wall")


def throttle_requests(spark: SparkSession, root: str, silence_s: int = SILENCE_S) -> DataFrame:
    """Non-error requests that pass the per-client throttle, which also removes re-delivered lines."""
    cand = alert_candidates(read_table(spark, root, ACCESS_LINES)).filter(~F.col("is_error"))
    cand = stored(spark, cand.select("segment", "line_no", "client", "event_ts"), "throttle-candidates")
    passed = throttle(cand, "client", "event_ts", silence_s, order=("segment", "line_no"))
    return passed.select("segment", "line_no", "client", "event_ts")


def country_flag(code: Column) -> Column:
    """Two-letter code as a flag of regional indicators; NULL, empty or UN give the pirate flag."""
    unknown = code.isNull() | (code == "") | (code == UNKNOWN_COUNTRY)
    return F.when(unknown, F.lit(PIRATE_FLAG)).otherwise(F.translate(code, _LETTERS, _INDICATORS))


def enrich_alerts(ranges: GeoRanges, alerts: DataFrame) -> DataFrame:
    """Adds country code, flag and network owner per client, each with its own fallback."""
    where = most_specific_location(ranges, alerts, "client").select("client", "country_code")
    owner = most_specific_owner(ranges, alerts, "client")
    out = alerts.join(where, "client", "left").join(owner, "client", "left")
    out = out.withColumn("country_code", F.coalesce("country_code", F.lit(UNKNOWN_COUNTRY)))
    out = out.withColumn("owner", F.coalesce("owner", F.lit(UNKNOWN_OWNER)))
    return out.withColumn("flag", country_flag(F.col("country_code"))).select(
        "segment", "line_no", "client", "time_text", "status", "url", "is_error", "country_code", "flag", "owner"
    )


def _messages(alerts: DataFrame, kind: str, title: Column, lines: list[Column]) -> DataFrame:
    return alerts.select(F.lit(kind).alias("kind"), "segment", "line_no", title.alias("title"), F.concat_ws("\n", *lines).alias("body"))


def access_messages(alerts: DataFrame) -> DataFrame:
    """One message per access alert, a labelled line for each value."""
    values = {
        "IP": relabel_internal(F.col("client")), "Fecha": F.col("time_text"), "Tipo": F.col("status"), "URL": F.col("url"),
        "Pais": F.concat("country_code", "flag"), "Org": F.col("owner"),
    }
    title = F.when(F.col("is_error"), "Error de acceso").otherwise("Acceso")
    return _messages(alerts, "access", title, [F.concat(F.lit(f"{label}: "), value) for label, value in values.items()])


def login_messages(logins: DataFrame) -> DataFrame:
    """One message per login alert."""
    lines = [F.concat(F.lit("Usuario: "), "user"), F.concat(F.lit("IP: "), "ip"), F.col("login_time")]
    return _messages(logins, "login", F.lit("Inicio de sesion"), lines)


def batch_access_alerts(spark: SparkSession, root: str, silence_s: int = SILENCE_S) -> DataFrame:
    """All alerts of the access log computed in one batch."""
    cand = stored(spark, alert_candidates(read_table(spark, root, ACCESS_LINES)), "alert-candidates")
    errors = cand.filter(F.col("is_error")).distinct()
    passed = throttle(cand.filter(~F.col("is_error")), "client", "event_ts", silence_s, order=("segment", "line_no"))
    alerts = stored(spark, errors.unionByName(passed), "alerts")
    return enrich_alerts(geo_ranges(spark, root), alerts)


def alert_volume_by_day(spark: SparkSession, root: str, silence_s: int = SILENCE_S) -> DataFrame:
    """Error and throttled alerts per day (as written in the log) and country code."""
    a = batch_access_alerts(spark, root, silence_s).withColumn("day", written_date(wall_seconds(F.col("time_text"))))
    return a.filter(F.col("day").isNotNull()).groupBy("day", "country_code").agg(
        F.count(F.when(F.col("is_error"), 1)).alias("error_alerts"),
        F.count(F.when(~F.col("is_error"), 1)).alias("other_alerts"),
    )
