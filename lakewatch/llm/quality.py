"""Quality rules: repetition and length limits, then divergence from the usual shape of each language.

Every document is described by two histograms: how its characters fall into classes, and
how often it uses the common words of the known languages.  The mean histograms of all
documents of a language are that language's reference.  A document whose Jensen-Shannon
distance to the nearest reference is large (text in capitals, symbol noise, tables, word
salad without function words) is rejected.  Short documents have unsteady histograms and
are not judged by distance.

Texts are read once; the counts are stored, and references and verdicts come from them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewatch.llm.common import LOWER, NOT_ALPHANUMERIC, SPACES, UPPER, shingles, stored, words
from lakewatch.sources.tables import read_table

#: The ten most common words of each language.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "a", "in", "is", "that", "for", "it"],
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "ist"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "que"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "se", "del"],
}
SYMBOLS = "#*$%&|<>"
CHARACTER_CLASSES = {"lower": LOWER, "upper": UPPER, "digit": "0123456789", "space": SPACES, "mark": ".,;:!?'\"()-", "symbol": SYMBOLS + "=+/\\@^_~`{}[]"}

MIN_WORDS = 10
REPEAT_WORDS = 5
MAX_REPEAT_PERCENT = 20
#: Documents with fewer words are not judged by distance.
MIN_WORDS_FOR_DISTANCE = 80
#: Greatest sum of the two Jensen-Shannon distances (each 0 to 1) to the nearest references.
MAX_DISTANCE = 0.4


def _without(text: Column, characters: str) -> Column:
    return F.length(F.translate(text, characters, ""))


def _repeated_words(ordered: str, size: int) -> Column:
    """Words inside windows that occur twice or more; ``ordered`` holds (hash, position) in order if there are any."""
    s = F.col(ordered)
    twin = lambda x, i: F.coalesce(F.get(s, i - 1)["h"] == x["h"], F.lit(False)) | F.coalesce(F.get(s, i + 1)["h"] == x["h"], F.lit(False))
    inside = F.flatten(F.transform(F.filter(s, twin), lambda x: F.sequence(x["i"], x["i"] + size - 1)))
    return F.coalesce(F.size(F.array_distinct(inside)), F.lit(0))


def text_counts(documents: DataFrame) -> DataFrame:
    """One row per document row with its counts; a NULL text counts as empty."""
    text = F.coalesce(documents["text"], F.lit(""))
    known = sorted({w for ws in COMMON_WORDS.values() for w in ws})
    lines = F.filter(F.split(text, "\n"), lambda x: F.trim(x, F.lit(SPACES)) != "")
    base = documents.select(
        "doc_id", "lang",
        words(text, SPACES, fold=False).alias("w"),
        words(text, NOT_ALPHANUMERIC).alias("t"),
        lines.alias("lines"),
        F.length(text).alias("n_characters"),
        _without(text, SPACES).cast("long").alias("word_chars"),
        (F.length(text) - _without(text, SYMBOLS)).cast("long").alias("n_symbols"),
        *[(F.length(text) - _without(text, c)).alias(f"c_{k}") for k, c in CHARACTER_CLASSES.items()],
    )
    base = base.withColumns({"common": F.filter("t", lambda w: w.isin(known)), "n_tokens": F.size("t")}).drop("t")
    kept = ["doc_id", "lang", "n_tokens", "n_characters", "word_chars", "n_symbols", *[f"c_{k}" for k in CHARACTER_CLASSES]]
    base = base.select(
        *kept,
        F.size("w").cast("long").alias("n_words"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        *[(F.size("common") - F.size(F.array_remove("common", w))).alias(f"w_{w}") for w in known],
        shingles("w", REPEAT_WORDS).alias("grams"),
    )
    pairs = F.transform("grams", lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    base = base.withColumn("ordered", F.when(F.size(F.array_distinct("grams")) < F.size("grams"), F.sort_array(pairs)))
    return base.withColumn("n_repeat_words", _repeated_words("ordered", REPEAT_WORDS).cast("long")).drop("grams", "ordered")


def _with_shares(counts: DataFrame) -> DataFrame:
    """Adds the two histograms as arrays of shares; the last bin holds the rest."""
    for kind, total in (("c_", "n_characters"), ("w_", "n_tokens")):
        bins = F.array(*[F.col(f"`{c}`") for c in counts.columns if c.startswith(kind)])
        rest = F.col(total) - F.aggregate(bins, F.lit(0), lambda a, x: a + x)
        shares = F.transform(F.concat(bins, F.array(rest)), lambda x: F.coalesce(F.try_divide(x, F.col(total)), F.lit(0.0)))
        counts = counts.withColumn(f"{kind}shares", shares)
    return counts


def language_references(shares: DataFrame) -> dict[str, list[list[float]]]:
    """Mean histograms of each known language; at most one row a language and histogram comes to the driver."""
    known = shares.where(F.col("lang").isin(list(COMMON_WORDS)) & (F.col("n_words") >= MIN_WORDS_FOR_DISTANCE))
    out = {}
    for kind in ("c_shares", "w_shares"):
        means = known.select("lang", F.posexplode(kind).alias("bin", "share")).groupBy("lang", "bin").agg(F.avg("share").alias("share"))
        rows = means.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("bin", "share"))).alias("bins")).orderBy("lang").collect()
        out[kind] = [[b.share for b in r.bins] for r in rows]
    return out


def jensen_shannon(p: Column, q: list[float]) -> Column:
    """Distance between two distributions: the root of their divergence in bits, 0 to 1."""

    def part(x: Column, y: Column) -> Column:
        return F.when(x > 0, x * F.log2(x * 2 / (x + y))).otherwise(0.0)

    terms = F.zip_with(p, F.array(*map(F.lit, q)), lambda x, y: part(x, y) + part(y, x))
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(terms, F.lit(0.0), lambda a, t: a + t) / 2))


def judge(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """Counts, distances and verdict of each document row.

    Empty and NULL texts have no words and fail the length rule.  Where no document has a
    known language there is no reference, and only the other rules count.
    """
    counts = stored(spark, text_counts(documents), "text-counts")
    counts = _with_shares(counts)
    references = language_references(counts)
    nearest = {}
    for kind, rows in references.items():
        each = [jensen_shannon(F.col(kind), r) for r in rows]
        nearest[kind] = F.least(*each) if len(each) > 1 else each[0] if each else F.lit(0.0)
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEAT_PERCENT)
    judged = counts.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        nearest["c_shares"].alias("character_distance"), nearest["w_shares"].alias("word_distance"),
    )
    far = F.col("character_distance") + F.col("word_distance") > MAX_DISTANCE
    return judged.withColumn("kept", ~F.col("base_failed") & ~((F.col("n_words") >= MIN_WORDS_FOR_DISTANCE) & far))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return judge(spark, read_table(spark, tables, "documents"))
