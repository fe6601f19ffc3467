"""Toxicity: every passage whose words lean significantly towards toxic documents.

Learning: for each word, and each beginning of a word (inflected and compounded forms share
it), the log-odds between toxic and clean labelled documents are taken with an informative
Dirichlet prior, which pulls rare words towards no difference.  The significant ones form the
lexicon; any other word counts as slightly clean.

Scoring: one linear scan finds all maximal-scoring segments of a text.  For clean text the best
segment follows an extreme-value distribution, so each segment gets the chance that clean text
of that length would hold one as good.  A logistic curve, fitted on documents that the
scoring lexicon had not seen, turns the evidence of a document into a probability.

Only ``TRAIN_DOCUMENTS`` labelled documents are learnt from, so the lexicon is bounded and can go
to every executor.  All documents are scored in full.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewatch.llm.common import stored
from lakewatch.session import ship_package
from lakewatch.sources.tables import read_table

#: Greatest number of labelled documents to learn from.
TRAIN_DOCUMENTS = 10_000
#: Weight of the prior, as a share of the documents counted; least z-score and log-odds of a word in the lexicon.
PRIOR_SHARE = 0.05
LEAST_Z = 3.5
LEAST_ODDS = 2.5
SHORTEST, LONGEST = 3, 8
#: Greatest chance of a passage in clean text.
SIGNIFICANT = 0.01
TOXIC_FROM = 0.3

_WORD = re.compile(r"[^\W\d_]+")


def word_features(word: str) -> list[str]:
    """The word itself and its beginnings."""
    return [f"{word}$", *(word[:k] for k in range(SHORTEST, min(LONGEST, len(word)) + 1))]


def segments(hits: list[tuple[int, float]], background: float) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments ``(first word, last word, score)``, best first (Ruzzo and Tompa's problem).

    ``hits`` holds position and score of the words that score above 0; every other word scores ``background`` < 0.
    A stack keeps the candidates; each is merged at most once, so time is linear in the hits.
    """
    stack: list[tuple[int, int, float, float]] = []  # first, last, total before it, total after it
    total, at = 0.0, -1
    for i, score in hits:
        total += (i - at - 1) * background
        first, before = i, total
        total += score
        at = i
        while stack:
            # The nearest earlier candidate that begins lower; those above it can't join a longer one.
            k = len(stack) - 1
            while k >= 0 and stack[k][2] >= before:
                k -= 1
            if k < 0 or stack[k][3] >= total:
                break
            first, before = stack[k][0], stack[k][2]
            del stack[k:]
        stack.append((first, i, before, total))
    return sorted(((a, b, after - before) for a, b, before, after in stack), key=lambda s: (-s[2], s[0]))


@dataclass
class Lexicon:
    """Log-odds of toxic words, with the parameters of the best score in clean text."""

    scores: dict[str, float]
    background: float
    decay: float
    rate: float

    def passages(self, text: str | None) -> tuple[int, list[tuple[int, int, float]]]:
        """Number of words and all maximal segments of a text."""
        heads, hits = self.heads, []
        found = _WORD.findall((text or "").lower())
        for i, word in enumerate(found):
            if word[:SHORTEST] in heads:
                score = max((self.scores.get(f, 0.0) for f in word_features(word)))
                if score > 0:
                    hits.append((i, score))
        return len(found), segments(hits, self.background)

    def __post_init__(self) -> None:
        self.heads = {f.rstrip("$")[:SHORTEST] for f in self.scores}

    def chance(self, score: float, n_words: int) -> float:
        """Natural logarithm of the chance that clean text of this length holds a segment of this score."""
        expected = math.log(self.rate * max(n_words, 1)) - self.decay * score
        return math.log(-math.expm1(-math.exp(expected))) if expected > -30 else expected

    def evidence(self, n_words: int, found: list[tuple[int, int, float]]) -> float:
        """Evidence of all significant passages, on a logarithmic scale from 0."""
        return math.log1p(sum(-x for _, _, s in found if (x := self.chance(s, n_words)) <= math.log(SIGNIFICANT)))


def training_texts(spark: SparkSession, documents: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """At most ``most`` labelled texts ``text, toxic, fold``, chosen by a hash of their id."""
    known = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = known.withColumn("place", F.xxhash64("doc_id", F.lit("toxicity"))).orderBy("place", "doc_id").limit(most)
    texts = documents.where(F.col("text").isNotNull()).select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    texts = texts.dropDuplicates(["text"])  # copies would make their own words look significant
    return stored(spark, texts.select("text", F.col("toxic").cast("int").alias("toxic"), F.pmod("place", F.lit(2)).cast("int").alias("fold")), "toxicity-sample")


def count_features(texts: DataFrame) -> DataFrame:
    """Rows ``feature, fold, clean, toxic``: in how many texts each feature occurs; feature '' counts all texts' features."""

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            counts: Counter = Counter()
            for text, toxic, fold in zip(frame["text"], frame["toxic"], frame["fold"]):
                seen = {f for w in set(_WORD.findall(text.lower())) for f in word_features(w)}
                counts.update((f, fold, toxic) for f in seen)
                counts["", fold, toxic] += len(seen)
            yield pd.DataFrame([(*k, n) for k, n in counts.items()], columns=["feature", "fold", "toxic", "n"])

    rows = texts.mapInPandas(batches, "feature string, fold int, toxic int, n long")
    one = F.col("toxic") > 0
    return rows.groupBy("feature", "fold").agg(F.sum(F.when(~one, F.col("n")).otherwise(0)).alias("clean"), F.sum(F.when(one, F.col("n")).otherwise(0)).alias("toxic"))


def log_odds(counts: pd.DataFrame, total: pd.Series) -> dict[str, float]:
    """Significant log-odds by feature; ``counts`` has feature, clean and toxic."""
    counts = counts[counts.clean + counts.toxic > 0]
    prior = PRIOR_SHARE * (counts.clean + counts.toxic)
    strength = PRIOR_SHARE * (total.clean + total.toxic)
    odds = [np.log((counts[c] + prior) / (total[c] + strength - counts[c] - prior)) for c in ("toxic", "clean")]
    delta = odds[0] - odds[1]
    z = delta / np.sqrt(1 / (counts.toxic + prior) + 1 / (counts.clean + prior))
    kept = (z >= LEAST_Z) & (delta >= LEAST_ODDS)
    return dict(zip(counts.feature[kept], delta[kept].astype(float)))


def _scan(texts: DataFrame, lexicons: dict[int, tuple[dict[str, float], float]]) -> pd.DataFrame:
    """Words, hits, sum of hit scores and best segment of each text, by the lexicon of the other fold."""

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        models = {k: Lexicon(s, b, 1.0, 1.0) for k, (s, b) in lexicons.items()}
        for frame in frames:
            rows = []
            for text, toxic, fold in zip(frame["text"], frame["toxic"], frame["fold"]):
                n, found = models[1 - fold].passages(text)
                rows.append((toxic, fold, n, [s for _, _, s in found]))
            yield pd.DataFrame(rows, columns=["toxic", "fold", "n_words", "scores"])

    return texts.mapInPandas(batches, "toxic int, fold int, n_words int, scores array<double>").toPandas()


def fit(spark: SparkSession, documents: DataFrame, labels: DataFrame, most: int = TRAIN_DOCUMENTS) -> tuple[Lexicon, float, float]:
    """The lexicon, and offset and slope of the logistic curve over its evidence.

    Without labels of both kinds the lexicon is empty and every text gets the share of toxic labels.
    """
    ship_package(spark)
    texts = training_texts(spark, documents, labels, most)
    counted = stored(spark, count_features(texts), "toxicity-counts")
    total = counted.where("feature = ''").toPandas().set_index("fold")[["clean", "toxic"]].reindex([0, 1], fill_value=0)
    # Fewer toxic texts can't reach the least z-score.
    counts = counted.where("feature != ''").groupBy("feature").agg(*[F.sum(F.when(F.col("fold") == k, F.col(c)).otherwise(0)).alias(f"{c}{k}") for k in (0, 1) for c in ("clean", "toxic")])
    counts = counts.where("toxic0 + toxic1 >= 3").toPandas()
    both = [pd.DataFrame({"feature": counts.feature, **{c: sum(counts[f"{c}{k}"] for k in folds) for c in ("clean", "toxic")}}) for folds in ((0,), (1,), (0, 1))]
    lexicons = {k: log_odds(both[k], total.loc[k]) for k in (0, 1)}
    scores = log_odds(both[2], total.sum())

    # A word outside the lexicon speaks for clean text by as much as toxic texts have fewer of them.
    background = -0.02
    seen = _scan(texts, {k: (s, background) for k, s in lexicons.items()})
    clean = seen[seen.toxic == 0]
    least = min(scores.values(), default=1.0)
    exceeding = sum(max(s, default=0) >= least for s in clean.scores) + 0.5
    words = max(1, int(clean.n_words.sum()))
    share = exceeding / words
    # The decay solves: share * exp(decay * typical score) + (1 - share) * exp(decay * background) = 1.
    typical = float(np.median(list(scores.values()))) if scores else 1.0
    low, high = 0.0, 50.0 / typical
    for _ in range(60):
        mid = (low + high) / 2
        over = share * math.exp(mid * typical) + (1 - share) * math.exp(mid * background) > 1
        low, high = (low, mid) if over else (mid, high)
    decay = max(low, 0.05)
    lexicon = Lexicon(scores, background, decay, share * math.exp(decay * least))

    x = np.array([lexicon.evidence(n, [(0, 0, s) for s in ss]) for n, ss in zip(seen.n_words, seen.scores)])
    return lexicon, *logistic(x, seen.toxic.to_numpy(float))


def logistic(x: np.ndarray, y: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Offset and slope of the logistic curve of ``y`` over ``x``, by Newton steps with a weak ridge."""
    design, beta = np.column_stack([np.ones(len(x)), x]), np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        hessian = design.T @ (design * (p * (1 - p))[:, None]) + np.diag([0.1, 0.1])
        beta += np.linalg.solve(hessian, design.T @ (y - p) - 0.1 * beta)
    return float(beta[0]), float(max(0.0, beta[1]))


def score(documents: DataFrame, lexicon: Lexicon, offset: float, slope: float) -> DataFrame:
    """One row per document row: ``doc_id, _text_hash, score, predicted, passages``.

    ``passages`` lists the significant toxic passages by first and last word.  Empty and NULL
    texts have none and get the score of a text without evidence.
    """
    ship_package(documents.sparkSession)
    kind = documents.schema["doc_id"].dataType.simpleString()

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            scores, passages = [], []
            for text in frame["text"]:
                n, found = lexicon.passages(text)
                scores.append(1 / (1 + math.exp(-offset - slope * lexicon.evidence(n, found))))
                passages.append([{"first": a, "last": b, "score": s} for a, b, s in found if lexicon.chance(s, n) <= math.log(SIGNIFICANT)])
            yield frame.drop(columns="text").assign(score=scores, passages=passages)

    texts = documents.select("doc_id", F.xxhash64("text").alias("_text_hash"), "text")
    schema = f"doc_id {kind}, _text_hash long, score double, passages array<struct<first:int,last:int,score:double>>"
    return texts.mapInPandas(batches, schema).withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of the documents, by a checksum of the id, from whose labels nothing is learnt."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document, by a model of the labels outside the held-out quarter."""
    documents = read_table(spark, tables, "documents")
    model = fit(spark, documents, read_table(spark, tables, "labels").where(~held_out()))
    return score(documents, *model).select("doc_id", held_out().alias("held_out"), "score", "predicted", "passages")


def drop_toxic(spark: SparkSession, documents: DataFrame, examples: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are not toxic, with all their columns; the model learns from the labelled ``examples``."""
    ship_package(spark)
    lexicon, offset, slope = fit(spark, examples, labels.where(~held_out()))

    @F.pandas_udf("double")
    def toxic(texts: pd.Series) -> pd.Series:
        return pd.Series([1 / (1 + math.exp(-offset - slope * lexicon.evidence(*lexicon.passages(t)))) for t in texts], dtype=float)

    return documents.where(toxic("text") < TOXIC_FROM)
