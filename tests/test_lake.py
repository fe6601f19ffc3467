"""Lake writes: retried loads replace themselves and gold refreshes never duplicate rows."""

import datetime as dt
import tempfile

from lakewatch.sources import lake as L


def test_retried_load_and_overlapping_refresh(spark):
    lake = tempfile.mkdtemp(prefix="lake-test-")
    d1, d2 = dt.date(2026, 1, 7), dt.date(2026, 1, 8)
    schema = "country string, city string, ip string, isp string, fecha date"
    first = spark.createDataFrame([("A", "x", "1.0.0.0/24", None, d1), ("local", "y", "10.0.0.0/8", None, d1)], schema)
    second = spark.createDataFrame([("A", "x", "1.0.0.0/24", "isp", d1), ("B", None, "2.0.0.0/24", None, d2),
                                    ("C", "z", "3.0.0.0/24", None, None)], schema)
    for load_id, rows in (("a", first), ("b", second), ("b", second)):
        L.append_silver(rows, lake, load_id)
        touched = L.read_silver(spark, lake).filter(f"load_id = '{load_id}' AND fecha IS NOT NULL").select("fecha").distinct()
        L.refresh_gold(spark, lake, touched)
    L.refresh_gold(spark, lake)
    silver = L.read_silver(spark, lake).drop("load_id").collect()
    assert len(silver) == 5
    gold = sorted((r.country, r.fecha) for r in L.read_gold(spark, lake).collect())
    assert gold == [("A", d1), ("A", d1), ("B", d2)]


def test_retried_load_drops_dates_it_no_longer_has(spark, tmp_path):
    lake = str(tmp_path)
    days = [dt.date(2026, 1, d) for d in (7, 8, 9)]
    schema = "country string, city string, ip string, isp string, fecha date"

    def load(load_id, rows):
        L.refresh_gold(spark, lake, L.append_silver(spark.createDataFrame(rows, schema), lake, load_id))
        return sorted((r.country, r.fecha.day) for r in L.read_gold(spark, lake).collect())

    assert load("a", [("A", None, "n", None, d) for d in days]) == [("A", 7), ("A", 8), ("A", 9)]
    assert load("b", [("B", None, "n", None, days[0])]) == [("A", 7), ("A", 8), ("A", 9), ("B", 7)]
    # The retry lacks the ninth, and all its requests of the eighth turn out to be local.
    assert load("a", [("A", None, "n", None, days[0]), ("local", None, "n", None, days[1])]) == [("A", 7), ("B", 7)]
    assert L.read_silver(spark, lake).count() == 3
    assert load("a", []) == [("B", 7)]
