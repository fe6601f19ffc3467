"""Operators against brute-force versions on small hand-made rows, odd rows included."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from lakewatch.functions.ipv4 import ip_number, with_network_range
from lakewatch.functions.weblog import parse_access_lines
from lakewatch.operators.ordered import running_max, sessionize
from lakewatch.operators.range_join import bucketed_ranges, overlap_join, range_join
from lakewatch.operators.throttle import throttle
from lakewatch.plans.geo import merged_ranges

EPOCH = dt.datetime(2026, 1, 1)


def brute_throttle(rows, silence):
    out, last = [], {}
    for key, t, seq in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        if key not in last or t > last[key] + silence:
            out.append((key, t, seq))
            last[key] = t
    return sorted(out)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_throttle_matches_loop(spark, seed):
    rnd = random.Random(seed)
    rows = []
    for seq in range(3000):
        key = "hot" if rnd.random() < 0.4 else f"k{rnd.randint(0, 30)}"
        rows.append((key, rnd.randint(0, 5 * 86400), seq))
    rows += [("hot", 86400, 99999), ("hot", 86400 + 600, 100000), ("hot", 86400 + 601, 100001)]
    df = spark.createDataFrame(
        [(k, EPOCH + dt.timedelta(seconds=t), s) for k, t, s in rows], "k string, ts timestamp, seq long"
    )
    got = throttle(df, "k", "ts", 600, order=("seq",), chunk_s=7200).collect()
    got = sorted((r.k, int((r.ts - EPOCH).total_seconds()), r.seq) for r in got)
    assert got == brute_throttle(rows, 600)


def test_throttle_example_and_nulls(spark):
    df = spark.createDataFrame(
        [("a", EPOCH + dt.timedelta(seconds=s), i) for i, s in enumerate([0, 400, 800, 1401])]
        + [("a", None, 9), (None, EPOCH, 10)],
        "k string, ts timestamp, seq long",
    )
    got = sorted(r.seq for r in throttle(df, "k", "ts", 600, order=("seq",)).collect())
    assert got == [0, 2, 3]


def test_range_join_equals_between(spark):
    rnd = random.Random(7)
    ranges = []
    for i in range(300):
        mask = rnd.choice([8, 12, 16, 20, 24, 28, 32])
        start = rnd.randint(0, 2**32 - 1) >> (32 - mask) << (32 - mask)
        ranges.append((i, start, start + (1 << (32 - mask)) - 1))
    ranges.append((1000, 0, 2**32 - 1))
    points = [(j, rnd.choice([rnd.randint(0, 2**32 - 1), ranges[j % 300][1], ranges[j % 300][2]])) for j in range(500)]
    points.append((9999, None))
    r = spark.createDataFrame(ranges, "rid long, s long, e long")
    p = spark.createDataFrame(points, "pid long, n long")
    got = sorted((x.pid, x.rid) for x in range_join(p, "n", r, "s", "e", "left").collect())
    want = []
    for pid, n in points:
        hits = [rid for rid, s, e in ranges if n is not None and s <= n <= e]
        want += [(pid, h) for h in hits] or [(pid, None)]
    assert got == sorted(want, key=lambda t: (t[0], -1 if t[1] is None else t[1]))


def test_range_join_is_the_same_broadcast_or_shuffled(spark, tmp_path):
    ranges = spark.createDataFrame([(i, i * 1000, i * 1000 + 1500) for i in range(500)], "rid long, s long, e long")
    bucketed_ranges(ranges, "s", "e").write.parquet(f"{tmp_path}/ranges")
    ranges = spark.read.parquet(f"{tmp_path}/ranges")
    points = spark.createDataFrame([(j, j * 37) for j in range(5000)] + [(-1, None)], "pid long, n long")
    results = []
    for limit in ("100MB", "-1"):
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
        joined = range_join(points, "n", ranges, "s", "e", "left")
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert ("BroadcastHashJoin" in plan) == (limit != "-1")
        results.append(sorted((r.pid, r.rid or -1) for r in joined.collect()))
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert results[0] == results[1]


def test_ranges_with_equal_starts_merge_alike_in_any_order(spark):
    rows = [("g", 10, 10 + i) for i in range(50)] + [("g", 61, 70), ("g", 80, 90), ("h", 10, 12)]
    for seed in range(3):
        random.Random(seed).shuffle(rows)
        runs = merged_ranges(spark.createDataFrame(rows, "geoname_id string, ip_start long, ip_end long").repartition(5))
        got = sorted((r.geoname_id, r.range_start, r.range_end, r.blocks) for r in runs.collect())
        assert got == [("g", 10, 59, 50), ("g", 61, 70, 1), ("g", 80, 90, 1), ("h", 10, 12, 1)]


def test_throttle_with_many_events_a_second(spark):
    rnd = random.Random(4)
    rows = [("hot" if i % 3 == 0 else f"k{i % 50}", rnd.randint(0, 2000), i) for i in range(6000)]
    df = spark.createDataFrame([(k, EPOCH + dt.timedelta(seconds=t), s) for k, t, s in rows * 2], "k string, ts timestamp, seq long")
    got = sorted((r.k, int((r.ts - EPOCH).total_seconds()), r.seq) for r in throttle(df, "k", "ts", 600, order=("seq",)).collect())
    assert got == brute_throttle(rows, 600)


def test_overlap_join_each_pair_once(spark):
    ranges = [(1, 0, 2**20), (2, 2**16 - 5, 2**16 + 5), (3, 2**17, 2**18), (4, 2**19, 2**19), (5, 2**21, 2**22)]
    a = spark.createDataFrame(ranges, "a long, as_ long, ae long")
    b = spark.createDataFrame(ranges, "b long, bs long, be long")
    got = sorted((x.a, x.b) for x in overlap_join(a, "as_", "ae", b, "bs", "be").collect() if x.a < x.b)
    want = sorted((x[0], y[0]) for x in ranges for y in ranges if x[0] < y[0] and x[1] <= y[2] and y[1] <= x[2])
    assert got == want


def test_sessions_match_loop(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice(["a", "b", "hot"]), rnd.randint(0, 4 * 86400), i) for i in range(800)]
    df = spark.createDataFrame([(k, EPOCH + dt.timedelta(seconds=t), i) for k, t, i in rows], "k string, ts timestamp, i long")
    got = {r.i: r.session_no for r in sessionize(df, "k", "ts", 1800, chunk_s=3600, tie_cols=("i",)).collect()}
    want, last, no = {}, {}, {}
    for k, t, i in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        if k not in last or t - last[k] > 1800:
            no[k] = no.get(k, 0) + 1
        last[k] = t
        want[i] = no[k]
    assert got == want


def test_running_max_matches_loop(spark):
    rnd = random.Random(5)
    rows = [("s" + str(rnd.randint(0, 2)), i, rnd.choice([None, rnd.randint(0, 100)])) for i in range(400)]
    df = spark.createDataFrame(rows, "p string, o long, v long")
    got = {(r.p, r.o): r.m for r in running_max(df, "p", "o", "v", "m", chunk_width=37).collect()}
    for p, o, _ in rows:
        earlier = [v for q, oo, v in rows if q == p and oo < o and v is not None]
        assert got[(p, o)] == (max(earlier) if earlier else None)


def test_ip_numbers_and_networks(spark):
    df = spark.createDataFrame(
        [("192.0.2.1",), ("255.255.255.255",), ("2001:db8::1",), ("1.2.3",), ("1.2.3.999",), ("-",), (None,)], "a string"
    )
    assert [r[0] for r in df.select(ip_number(F.col("a"))).collect()] == [3221225985, 4294967295, None, None, None, None, None]
    nets = spark.createDataFrame(
        [("192.0.2.0/25",), ("0.0.0.0/0",), ("10.0.0.7/32",), ("1.2.3.0/33",), ("1.2.3.0",), ("1.2.3.5/24",)], "network string"
    )
    got = [(r.ip_start, r.ip_end) for r in with_network_range(nets).collect()]
    assert got == [(3221225984, 3221226111), (0, 4294967295), (167772167, 167772167), (None, None), (None, None),
                   (16909061, 16909061 + 255)]


def test_parse_combined_line(spark):
    line = '192.0.2.1 - - [07/Jan/2026:23:30:00 -0500] "GET /home HTTP/1.1" 200 512 "-" "agent/1.0 (test)"\r'
    df = spark.createDataFrame([("s", 1, line), ("s", 2, ""), ("s", 3, '1.2.3.4 - u [07/Jan/2026:23:30:00 +0000] "GET /a b')],
                               "segment string, line_no long, line string")
    rows = {r.line_no: r for r in parse_access_lines(df).collect()}
    r = rows[1]
    assert (r.client, r.fecha, r.event_ts, r.method, r.path, r.protocol, r.status, r.bytes, r.agent, r.ip_number) == (
        "192.0.2.1", dt.date(2026, 1, 7), dt.datetime(2026, 1, 8, 4, 30), "GET", "/home", "HTTP/1.1", "200", 512,
        "agent/1.0 (test)", 3221225985,
    )
    assert rows[2].client is None and rows[2].fecha is None
    assert (rows[3].method, rows[3].path, rows[3].protocol, rows[3].status, rows[3].user) == ("GET", "/a", "b", None, "u")
