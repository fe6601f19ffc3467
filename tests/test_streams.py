"""Streaming jobs give one result however their input is cut into batches, stopped and delivered again."""

import datetime as dt

import pytest

from lakewatch.streaming import active_clients, jobs

LINES = "segment string, line_no long, line string"
GEO = {
    "geo_city_blocks": ([("192.0.2.0/24", "1"), ("10.0.0.0/8", "2")], "network string, geoname_id string"),
    "geo_city_locations": ([("1", "Lugo", "ES"), ("2", None, "ZL")], "geoname_id string, city_name string, country_iso_code string"),
    "geo_countries": ([("ES", "Spain"), ("ZL", "local")], "country_iso_code string, country_name string"),
    "geo_asn_blocks": ([("192.0.2.0/25", "Net, S.A.")], "network string, autonomous_system_organization string"),
}


def line(client, seconds, status=200, path="/a"):
    """An access-log line made up for the test."""
    time = (dt.datetime(2026, 1, 7) + dt.timedelta(seconds=seconds)).strftime("%d/%b/%Y:%H:%M:%S")
    return f'{client} - - [{time} +0000] "GET {path} HTTP/1.1" {status} 5 "-" "agent"'


FIRST = [("s1", 1, line("192.0.2.1", 0)), ("s1", 2, line("192.0.2.1", 400)), ("s1", 3, line("10.1.1.1", 5, 404)), ("s1", 3, line("10.1.1.1", 5, 404))]
SECOND = [("s1", 1, line("192.0.2.1", 0)), ("s2", 1, line("192.0.2.1", 600)), ("s2", 2, line("192.0.2.1", 601)), ("s2", 3, ""), ("s2", 4, line("192.0.2.1", 86400 + 700))]
THIRD = [("s3", n, line("203.0.113.9", 10 * n, 401)) for n in range(1, 7)] + [("s3", 9, line("192.0.2.1", 1000)), ("s3", 10, line("192.0.2.1", 100, 200, "/a.css"))]
JOBS = ["dedup_log_stream", "load_new_logs", "access_alerts", "windowed_error_counts", "brute_force_alerts"]


def rows(df):
    return sorted(map(repr, df.collect()))


@pytest.mark.parametrize("name", JOBS + ["alert_messages"])
def test_nothing_to_report(spark, write_tables, name):
    root = write_tables(access_lines=([("s", 1, "")], LINES), audit_lines=([("s", 1, "")], LINES), **GEO)
    assert getattr(jobs, name)(spark, root).count() == (name == "dedup_log_stream")


def test_messages(spark, write_tables):
    login = "2026-01-07 10:00:00 | System/Internal | logged in: ana maria\r"  # made up for the test
    root = write_tables(access_lines=(FIRST[:1] + [("s", 9, line("8.8.8.8", 1, 500))], LINES), audit_lines=([("a", 1, login)], LINES), **GEO)
    got = {(r.kind, r.line_no): r.body for r in jobs.alert_messages(spark, root).collect()}
    assert got == {
        ("access", 1): "IP: 192.0.2.1\nFecha: [07/Jan/2026:00:00:00\nTipo: 200\nURL: /a\nPais: ES\U0001F1EA\U0001F1F8\nOrg: Net, S.A.",
        ("access", 9): "IP: 8.8.8.8\nFecha: [07/Jan/2026:00:00:01\nTipo: 500\nURL: /a\nPais: UN\U0001F3F4\u200d\u2620\ufe0f\nOrg: Unknown",
        ("login", 1): "Usuario: ana maria\nIP: Interna/Docker\n2026-01-07 10:00:00",
    }


def test_active_clients_of_any_span(spark, write_tables, tmp_path_factory):
    work = str(tmp_path_factory.mktemp("work"))
    root = write_tables(access_lines=(FIRST + [("s4", 1, "")], LINES), **GEO)
    assert {tuple(r)[2:] for r in active_clients.active_clients(spark, root, work).collect()} == {(1, 2, 1), (7, 2, 1), (30, 2, 1)}
    late = [("s5", 1, line("192.0.2.7", -86400)), ("s5", 2, line("8.8.8.8", 3 * 86400)), ("s1", 1, line("192.0.2.1", 0))]
    write_tables(access_lines=(late, LINES))
    got = {(r.country, r.day.day, r.span_days): (r.requests, r.est_clients) for r in active_clients.active_clients(spark, root, work).collect()}
    assert got == {("Spain", 6, s): (1, 1) for s in (1, 7, 30)} | {("Spain", 7, 1): (2, 1)} | {("Spain", d, s): (3, 2) for d in (7, 10) for s in (7, 30)}
    assert got == {(r.country, r.day.day, r.span_days): (r.requests, r.est_clients) for r in active_clients.active_clients(spark, root).collect()}
