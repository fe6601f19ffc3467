"""Logs and messages are read and worked out once, however many steps use them; the lines are made up for the tests."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lakewatch.functions.weblog import parse_access_lines
from lakewatch.operators.throttle import _entries, _replayed, _transfers
from lakewatch.plans import access, alerts, prices
from lakewatch.streaming import jobs

LINE = '16.0.0.{} - - [05/Jan/2026:0{}:00:00 +0000] "GET /a HTTP/1.1" 200 5 "-" "-"'
LINES = "segment string, line_no long, line string"


@pytest.fixture
def log(write_tables):
    """A folder with a short log and the tables that locate its clients."""
    return write_tables(
        access_lines=([("s", k, LINE.format(k % 2, k)) for k in range(6)], LINES),
        geo_city_blocks=([("16.0.0.0/24", "1")], "network string, geoname_id string"),
        geo_city_locations=([("1", "Town", "ES")], "geoname_id string, city_name string, country_iso_code string"),
        geo_countries=([("ES", "Spain")], "country_iso_code string, country_name string"),
        geo_asn_blocks=([("16.0.0.0/24", "Net")], "network string, autonomous_system_organization string"),
    )


def test_throttle_works_on_all_keys_of_a_batch_at_once():
    n = 20_000
    keys = pa.array([f"k{i:05}" for i in range(n)])
    events = pa.RecordBatch.from_arrays([keys, pa.array([0] * n), pa.array([5] * n)], ["_thr_k", "_thr_c", "_thr_t"])
    transfers = list(_transfers(iter([events]), 600, 86400))
    assert sum(b.num_rows for b in transfers) == 2 * n and len(transfers) <= 2
    ordered = pa.Table.from_batches(transfers).sort_by([("_thr_k", "ascending"), ("exit_t", "ascending")]).combine_chunks().to_batches()
    entries = pa.Table.from_batches(_entries(iter(ordered), 600))
    assert entries["_thr_k"].to_pylist() == keys.to_pylist()
    joined = pa.Table.from_batches([events]).append_column("_thr_tau", entries["_thr_tau"]).combine_chunks().to_batches()
    passed = list(_replayed(iter(joined), 600, 86400))
    assert sum(b.num_rows for b in passed) == n and len(passed) <= 2


def reads(df, table):
    return any(table in name for name in df.inputFiles())


@pytest.mark.parametrize("job", [alerts.throttle_requests, alerts.batch_access_alerts])
def test_alerts_read_the_log_once(spark, log, job):
    passed = job(spark, log)
    assert not reads(passed, "access_lines") and passed.count() == 6


def test_filters_do_not_split_alert_lines_again(spark):
    found = alerts.alert_candidates(spark.createDataFrame([("s", 1, LINE.format(1, 1))], LINES).cache())
    plan = found.filter(~F.col("is_error") & F.col("event_ts").isNotNull())._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(line") == 1


def test_alert_stream_keeps_its_candidates(spark, log, monkeypatch):
    kept = []

    def throttled(others, *args, **more):
        kept.append("split(" not in others._jdf.queryExecution().withCachedData().toString().split("InMemoryRelation")[0])
        return throttle(others, *args, **more)

    throttle = jobs.throttle
    monkeypatch.setattr(jobs, "throttle", throttled)
    assert jobs.access_alerts(spark, log).count() == 6
    assert kept and all(kept)


def test_merging_prices_does_not_broadcast_them(spark, tmp_path, monkeypatch):
    plans = []
    join = type(spark.range(1)).join

    def joined(left, right, on=None, how=None):
        out = join(left, right, on, how)
        if how == "left_anti":
            plans.append(out._jdf.queryExecution().sparkPlan().toString())
        return out

    monkeypatch.setattr(type(spark.range(1)), "join", joined)
    spark.sparkContext.setCheckpointDir(f"{tmp_path}/checkpoints")
    load = spark.sql("SELECT 'r' retailer, 'c' categoria, 's' subcategoria, 'p' product, DATE'2026-01-05' day, CAST(1 AS DECIMAL(10,2)) price")
    for _ in range(2):
        prices.merge_daily_prices(spark, f"{tmp_path}/prices", load)
    assert spark.read.parquet(f"{tmp_path}/prices").count() == 1
    assert len(plans) == 2 and all("SortMergeJoin" in plan for plan in plans)


def test_sessions_read_the_log_once(spark, log):
    sessions = access.client_sessions(spark, log)
    assert not reads(sessions, "access_lines")
    assert sorted((r.client, r.session_no) for r in sessions.collect()) == [(f"16.0.0.{c}", n) for c in (0, 1) for n in (1, 2, 3)]


def test_filters_do_not_parse_log_lines_again(spark):
    parsed = parse_access_lines(spark.createDataFrame([("s", 1, LINE.format(1, 1))], LINES).cache())
    plan = parsed.filter(F.col("client").isNotNull() & F.col("event_ts").isNotNull())._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all(") == 1
