"""Mixing sources to target weights: raking, then sampling by calibrated probabilities.

Documents fall into cells of source, language and topic.  Iterative proportional fitting
scales the cells' token weights in turn to the targets of each dimension until all hold.  No
cell may ask for more tokens than it has, so the fit runs below those bounds.  A document
is then kept with the probability of its cell, decided by a hash of its id and text: the same
rows give the same sample on any cluster and in any order.

A dimension without given targets gets one for every level in the data: its share of tokens, tempered so that
large levels give way to small ones.  Elsewhere levels without a target of their own count as ``OTHER``.

Only the table of cells comes to the driver, a row for each combination of source, language and topic.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewatch.llm.common import SPACES, lookup
from lakewatch.sources.tables import read_table

OTHER = "other"
#: Target shares of tokens by dimension; each sums to 1.  None stands for tempered shares.
TARGETS = {
    "source": None,
    "lang": {"en": 0.6, "de": 0.14, "fr": 0.14, "es": 0.1, OTHER: 0.02},
    "topic": {"legal": 0.03, "contact": 0.04, "table": 0.03, OTHER: 0.9},
}
#: Topics by a pattern of their texts; the first that fits counts.
TOPICS = {"legal": r"(?i)\blicen[sc]ed? |copyright", "contact": r"@|\+\d", "table": r" \| .* \| "}
#: Power of a level's tokens that its tempered share is in proportion to: 1 leaves the shares, 0 makes them equal.
TEMPER = 0.5
#: Share of all tokens to keep.
KEEP = 0.6
ROUNDS = 200


def n_words(text: Column) -> Column:
    """Number of words, by white space; 0 for NULL."""
    return F.coalesce(F.size(F.array_remove(F.split(F.translate(text, SPACES, " " * len(SPACES)), " "), "")), F.lit(0)).cast("long")


def topic_of(text: Column, topics: dict[str, str] = TOPICS) -> Column:
    """The topic of a text by its patterns; NULL without one."""
    return reduce(lambda rest, t: F.when(text.rlike(t[1]), F.lit(t[0])).otherwise(rest), reversed(topics.items()), F.lit(None).cast("string"))


def rake(tokens: np.ndarray, targets: list[np.ndarray], keep: float, rounds: int = ROUNDS) -> np.ndarray:
    """Share of its tokens that each cell keeps.

    ``tokens`` has one axis a dimension.  Each step scales one dimension's slices to their
    targets and cuts cells back to what they hold.  Targets of slices without tokens are
    spread over the others.  Where the bounds rule the targets out, the fit ends as near as they let it.
    """
    if not tokens.sum():
        return np.zeros(tokens.shape)
    weights = tokens * keep
    for _ in range(rounds):
        for axis, target in enumerate(targets):
            rest = tuple(i for i in range(tokens.ndim) if i != axis)
            there = tokens.sum(axis=rest) > 0
            goal = np.where(there, target, 0.0)
            goal = (goal / goal.sum() if goal.sum() else there / there.sum()) * keep * tokens.sum()
            now = weights.sum(axis=rest)
            factor = np.divide(goal, now, out=np.zeros(len(goal)), where=now > 0)
            weights = np.minimum(weights * np.expand_dims(factor, rest), tokens)
    return np.divide(weights, tokens, out=np.zeros(tokens.shape), where=tokens > 0)


def tempered(tokens: np.ndarray, axis: int) -> np.ndarray:
    """Target shares of the levels on one axis, by their tokens."""
    sums = tokens.sum(axis=tuple(i for i in range(tokens.ndim) if i != axis))
    shares = np.where(sums > 0, sums**TEMPER, 0.0)
    return shares / (shares.sum() or 1)


def with_cells(documents: DataFrame, targets: dict[str, dict[str, float] | None]) -> DataFrame:
    """Adds ``_tokens`` and the level of each dimension as ``_cell``."""
    values = {"source": F.col("source"), "lang": F.col("lang"), "topic": topic_of(F.col("text"))}
    known = lambda d, t: values[d].isNotNull() if t is None else values[d].isin([x for x in t if x != OTHER])
    levels = [F.when(known(d, t), values[d]).otherwise(F.lit(OTHER)).alias(d) for d, t in targets.items()]
    return documents.withColumns({"_tokens": n_words(F.col("text")), "_cell": F.struct(*levels)})


def with_probability(documents: DataFrame, targets: dict[str, dict[str, float] | None] = TARGETS, keep: float = KEEP) -> DataFrame:
    """Every document row with ``_tokens``, ``_cell``, ``_probability`` and the decision ``_sampled``.

    A document without words adds nothing to the mixture and is not sampled.  Equal rows share one decision.
    """
    cells = with_cells(documents, targets)
    sums = cells.groupBy("_cell").agg(F.sum("_tokens").alias("n")).collect()
    names = [sorted({r["_cell"][d] for r in sums}) if t is None else list(dict.fromkeys([*t, OTHER])) for d, t in targets.items()]
    at = [{level: i for i, level in enumerate(n)} for n in names]
    places = [tuple(i[level] for i, level in zip(at, r["_cell"])) for r in sums]
    tokens = np.zeros([len(n) for n in names])
    for place, r in zip(places, sums):
        tokens[place] = r["n"]
    goals = [tempered(tokens, axis) if t is None else np.array([t.get(level, 0.0) for level in n]) for axis, (t, n) in enumerate(zip(targets.values(), names))]
    kept = rake(tokens, goals, keep)
    chances = documents.sparkSession.createDataFrame([(tuple(r["_cell"]), float(kept[place])) for place, r in zip(places, sums)], f"_cell {cells.schema['_cell'].dataType.simpleString()}, _probability double")
    cells = cells.join(lookup(chances, len(sums)), "_cell", "left").select(*cells.columns, "_probability")
    draw = F.pmod(F.xxhash64("doc_id", "text", F.lit("mixing")), F.lit(1_000_003)) / 1_000_003.0
    return cells.withColumn("_sampled", (F.col("_tokens") > 0) & (draw < F.col("_probability")))


def sample_mixture(documents: DataFrame, targets: dict[str, dict[str, float] | None] = TARGETS, keep: float = KEEP) -> DataFrame:
    """The sampled documents, with their own columns only."""
    rows = documents.select("doc_id", "text", "lang", "source", F.struct("*").alias("row"))
    return with_probability(rows, targets, keep).where("_sampled").select("row.*")


def mixture_weights(spark: SparkSession, tables: str) -> DataFrame:
    """Cell, tokens, sampling probability and decision of every document."""
    judged = with_probability(read_table(spark, tables, "documents"))
    return judged.select("doc_id", F.col("_cell.*"), F.col("_tokens").alias("n_tokens"), F.col("_probability").alias("probability"), F.col("_sampled").alias("sampled"))
