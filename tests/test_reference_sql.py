"""Each query with reference SQL returns the same rows as that SQL, on the small and odd tables."""

import pytest

from lakewatch.oracle import oracle_queries
from lakewatch.plans import access, geo, prices, traffic
from tests.compare import assert_same_rows, duckdb_rows

QUERIES = {
    name: getattr(module, name)
    for name in oracle_queries()
    for module in (access, geo, prices, traffic)
    if hasattr(module, name)
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_reference_sql(spark, data_dir, name, scale):
    tables = f"{data_dir}/{scale}"
    df = QUERIES[name](spark, tables)
    got = [tuple(r) for r in df.collect()]
    want = duckdb_rows(tables, oracle_queries()[name])
    assert_same_rows(got, want)
