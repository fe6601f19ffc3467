"""Messages are offered until they are accepted, and never again; the messages are made up for the tests."""
from lakewatch.streaming.delivery import  deliver


def test_an_empty_outbox_offers_nothing(spark, tmp_path):
    assert deliver(spark, f"{tmp_path}/outbox", f"{tmp_path}/record", None) == 0
