"""Price, catalog, audit and latency jobs on hand-made rows with results worked out by hand."""

import datetime as dt
import json
from decimal import Decimal

from lakewatch.plans import access, prices


def wide(name, price, day, category="c", size="1", shop="Marvela"):
    return (name, category, "s", size, price, "10", "1", "1", "kg", shop, "box", None, day)


def day(n):
    return dt.date(2026, 1, n)


def test_daily_loads_in_any_order(spark, tmp_path):
    spark.sparkContext.setCheckpointDir(str(tmp_path / "checkpoints"))
    schema = f"{prices.PRODUCT_COLUMNS}, day date, price decimal(10,2)"
    for rows in ([("a", 2, 5), (None, 2, 7)], [("a", 1, 4)], [("a", 2, 6)], [("a", 2, 6)]):
        load = spark.createDataFrame([("m", "c", None, p, day(d), Decimal(price)) for p, d, price in rows], schema)
        prices.merge_daily_prices(spark, f"{tmp_path}/daily", load)
    got = {(r.product, r.day.day): int(r.price) for r in spark.read.parquet(f"{tmp_path}/daily").collect()}
    assert got == {("a", 1): 4, ("a", 2): 6, (None, 2): 7}


def test_slow_paths(spark, write_tables):
    def timed(path, duration):
        return f'1.2.3.4 - - [07/Jan/2026:10:00:00 +0000] "GET {path} HTTP/1.1" 200 5 "-" "agent" {duration}'

    texts = [timed("/a?x", f"{n}.000") for n in range(1, 21)] + [timed("/b", "0.999"), timed("/c", "-"), timed("/d", "1.5"), timed("/e", "1.000\r")]
    rows = [("s", n, text) for n, text in enumerate(texts)]
    root = write_tables(timed_lines=(rows + rows[:5], "segment string, line_no long, line string"))
    got = sorted(tuple(r)[1:] for r in access.slow_paths_by_day(spark, root).collect())
    assert got == [("/a", 20, 10000, 19000, 20000), ("/e", 1, 1000, 1000, 1000)]
