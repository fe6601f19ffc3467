"""Parsing the proxy's combined access-log format with built-in column expressions.

A line ``IP - USER [dd/Mon/yyyy:HH:mm:ss +zzzz] "METHOD PATH PROTO" STATUS BYTES "REF" "AGENT"``
is cut into fields on single spaces, except that a field opening with a double quote
runs to the next double quote (or the end of the line) and loses its quotes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewatch.functions.ipv4 import ip_number

# Every field, quoted or not, is preceded by exactly one space once a space is put
# in front of the line; the empty alternative keeps empty fields between two spaces.
FIELD_RE = r' ("[^"]*"?|[^ "][^ ]*|)'

# English month abbreviations, in calendar order.
MONTHS = ["JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC"]

LOG_TIME_RE = r"^\[?(\d{2})/([A-Za-z]{3})/(\d{4}):([01]\d|2[0-3]):([0-5]\d):([0-5]\d)\z"
STRICT_LOG_TIME_RE = r"^\[(\d{2})/([A-Za-z]{3})/(\d{4}):([01]\d|2[0-3]):([0-5]\d):([0-5]\d)\z"
OFFSET_RE = r"^[+-]\d{4}\]?\z"

# Statuses that always raise an alert and count as errors in client reports.
ERROR_STATUSES = ["401", "403", "404", "500", "502", "503"]

# Static asset suffixes that never raise an alert; compared case-sensitively.
ASSET_SUFFIXES = [".css", ".js", ".png", ".jpg", ".jpeg", ".gif", ".ico", ".svg", ".woff", ".woff2", ".map", ".ttf"]

# The operator's own address, never alerted on.
OWN_ADDRESSES = ["172.24.0.1"]


def strip_cr(line: Column) -> Column:
    """Drops one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def log_fields(line: Column) -> Column:
    """array<string> of the line's fields; NULL for an empty line."""
    text = F.nullif(strip_cr(line), F.lit(""))
    raw = F.regexp_extract_all(F.concat(F.lit(" "), text), F.lit(FIELD_RE), 1)
    return F.transform(
        raw, lambda f: F.when(f.startswith('"'), F.regexp_replace(f, r'^"|"\z', "")).otherwise(f)
    )


def _month_number(name: Column) -> Column:
    return F.array_position(F.array(*[F.lit(m) for m in MONTHS]), F.upper(name)).cast("int")


def _once(text: Column, fn) -> Column:
    """``fn(text)`` with ``text`` worked out once a row, also where Spark moves the whole expression into a filter."""
    return F.get(F.transform(F.array(text), fn), 0)


def wall_seconds(text: Column, strict: bool = False) -> Column:
    """``[dd/Mon/yyyy:HH:mm:ss`` as seconds since 1970 on the clock it was written by, NULL when invalid.

    One pattern checks the text; its parts then stand at fixed places.
    """

    def seconds(text: Column) -> Column:
        clock = F.right(text, F.lit(20))
        year, day, hour, minute, second = (F.substring(clock, at, n).try_cast("int") for at, n in ((8, 4), (1, 2), (13, 2), (16, 2), (19, 2)))
        wall = F.try_make_timestamp(year, _month_number(F.substring(clock, 4, 3)), day, hour, minute, second, F.lit("UTC"))
        return F.when(text.rlike(STRICT_LOG_TIME_RE if strict else LOG_TIME_RE), F.unix_seconds(wall))

    return _once(text, seconds)


def written_date(wall: Column) -> Column:
    """The day of :func:`wall_seconds`: as written, the zone offset is not applied."""
    return F.date_from_unix_date(F.floor(wall / 86400).cast("int"))


def offset_seconds(text: Column) -> Column:
    """``+hhmm``/``-hhmm`` (optional trailing ']') as signed seconds east of UTC."""

    def seconds(text: Column) -> Column:
        sign = F.when(text.startswith("-"), F.lit(-1)).otherwise(F.lit(1))
        hours, minutes = F.substring(text, 2, 2).try_cast("int"), F.substring(text, 4, 2).try_cast("int")
        return F.when(text.rlike(OFFSET_RE), sign * (hours * 3600 + minutes * 60))

    return _once(text, seconds)


def event_time(wall: Column, offset_text: Column) -> Column:
    """The instant of :func:`wall_seconds`: local time minus its offset, as TIMESTAMP."""
    return F.timestamp_seconds(wall - offset_seconds(offset_text))


def parse_access_lines(lines: DataFrame, **more: int) -> DataFrame:
    """Typed request fields for each (segment, line_no, line) row.

    Columns: segment, line_no, client, user, fecha, event_ts, method, path, protocol,
    status, bytes, referrer, agent, ip_number.  Missing or unparseable parts are NULL.
    ``more`` names further fields by their place in the line, for logs that append some.
    """
    # As output of a generator the fields are cut once a line; filters moved down to the scan would each cut them again.
    fields = lines.select("segment", "line_no", F.explode(F.array(log_fields(F.col("line")))).alias("_f"))
    fields = fields.withColumn("_wall", wall_seconds(F.get(F.col("_f"), 3)))

    def f(i: int) -> Column:
        return F.get(F.col("_f"), i)

    request = f(5)
    has_parts = request.like("% % %")
    method, protocol = F.substring_index(request, " ", 1), F.substring_index(request, " ", -1)

    def middle(text: Column) -> Column:
        start = F.length(F.substring_index(text, " ", 1)) + 2
        return F.when(text.like("% % %"), F.substring(text, start, F.length(text) - start - F.length(F.substring_index(text, " ", -1))))

    return fields.select(
        "segment",
        "line_no",
        f(0).alias("client"),
        f(2).alias("user"),
        written_date(F.col("_wall")).alias("fecha"),
        event_time(F.col("_wall"), f(4)).alias("event_ts"),
        F.when(has_parts, method).alias("method"),
        _once(request, middle).alias("path"),
        F.when(has_parts, protocol).alias("protocol"),
        f(6).alias("status"),
        f(7).try_cast("long").alias("bytes"),
        f(8).alias("referrer"),
        f(9).alias("agent"),
        ip_number(f(0)).alias("ip_number"),
        *[f(place).alias(name) for name, place in more.items()],
    )


def path_without_query(path: Column) -> Column:
    """The path with everything from the first '?' removed."""
    return F.regexp_replace(path, r"(?s)\?.*\z", "")


def is_error_status(status: Column) -> Column:
    return status.isin(ERROR_STATUSES)


def is_server_error(status: Column) -> Column:
    return status.rlike(r"^5\d\d\z")


def is_client_or_server_error(status: Column) -> Column:
    return status.rlike(r"^[45]\d\d\z")


def is_asset(url: Column) -> Column:
    cond = F.lit(False)
    for suffix in ASSET_SUFFIXES:
        cond = cond | url.endswith(suffix)
    return cond
