"""Order-insensitive comparison of a Spark result with rows from DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = [
    "access_lines", "geo_city_blocks", "geo_city_locations", "geo_countries", "geo_asn_blocks", "catalog_payloads",
    "wide_snapshots", "narrow_snapshots", "audit_events", "audit_lines", "ledger_lines",
]


def duckdb_rows(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def assert_same_rows(spark_rows: list[tuple], duck_rows: list[tuple], rel: float = 1e-9) -> None:
    a = sorted([tuple(_norm(v) for v in r) for r in spark_rows], key=_key)
    b = sorted([tuple(_norm(v) for v in r) for r in duck_rows], key=_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs reference {len(b)}"
    for ra, rb in zip(a, b):
        assert len(ra) == len(rb)
        for x, y in zip(ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None and math.isclose(x, y, rel_tol=rel, abs_tol=1e-9), (ra, rb)
            else:
                assert x == y, (ra, rb)
