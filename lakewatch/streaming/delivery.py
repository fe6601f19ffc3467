"""Delivering messages from an outbox table: refused ones are offered again, accepted ones never.

Every offer is recorded with its answer.  Once all messages of an outbox are accepted, a cursor
moves behind its last batch, so later runs read only what has been added since.  A run that is stopped goes on
from the record; only a message that was sent while its answer wasn't recorded yet is sent twice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewatch.session import ship_package
from lakewatch.sources.lake import stored, write_partitioned, written_table

MESSAGE = "kind string, segment string, line_no long, title string, body string"
KEY = ["kind", "segment", "line_no"]
OFFER = "kind string, segment string, line_no long, offers int, accepted boolean"


def sender(send: Callable[[str, str], bool]) -> Callable[[DataFrame], DataFrame]:
    """Offers messages by calling ``send(title, body)`` for each in Spark tasks; False or an exception is a refusal."""

    def accepted(title: str, body: str) -> bool:
        try:
            return bool(send(title, body))
        except Exception:
            return False

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame[KEY + ["offers"]].assign(accepted=[accepted(t, b) for t, b in zip(frame["title"], frame["body"])])

    def offered(messages: DataFrame) -> DataFrame:
        ship_package(messages.sparkSession)
        return messages.mapInPandas(batches, OFFER)

    return offered


def deliver(spark: SparkSession, outbox: str, record: str, send: Callable[[DataFrame], DataFrame], most_rounds: int = 10) -> int:
    """Offers what is pending in ``outbox``, round by round, until all is accepted or ``most_rounds`` are over.

    ``send`` gets messages with ``offers``, the number of this offer, and returns rows of ``OFFER``.  Returns
    how many messages are still pending.  A refusal holds back no other message.
    """
    cursor = written_table(spark, f"{record}/cursor", "kind string", "batch_id long").agg(F.max("batch_id")).first()[0]
    messages = written_table(spark, outbox, MESSAGE).filter(F.col("batch_id") > (-1 if cursor is None else cursor))
    last = messages.agg(F.max("batch_id")).first()[0]
    if last is None:
        return 0
    left = 0
    for k in range(most_rounds + 1):
        made = written_table(spark, f"{record}/offers", OFFER, "since long, round long").filter(F.col("since") == (cursor or 0))
        state = made.groupBy(*KEY).agg(F.max("offers").alias("made"), F.bool_or("accepted").alias("done"))
        pending = messages.join(state, KEY, "left").filter(~F.coalesce("done", F.lit(False)))
        # Stored, what is pending is worked out once a round, however often it is read for counting and sending.
        offers = stored(spark, pending.select(*KEY, "title", "body", (F.coalesce("made", F.lit(0)) + 1).cast("int").alias("offers")), "offers")
        left = offers.count()
        if not left or k == most_rounds:
            break
        number = (made.agg(F.max("round")).first()[0] or 0) + 1
        write_partitioned(send(offers).withColumns({"since": F.lit(cursor or 0).cast("long"), "round": F.lit(number).cast("long")}), f"{record}/offers", ["since", "round"])
    if not left:
        write_partitioned(spark.createDataFrame([("outbox", last)], "kind string, batch_id long"), f"{record}/cursor", ["batch_id"])
    return left
