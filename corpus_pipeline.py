"""Makes a training corpus of raw documents, stage by stage.

Each stage takes ``(spark, documents, tables)`` and returns documents with the same columns.
``run`` writes each stage's result as Parquet in the session's shared work folder and goes on from
the files, so a lost executor costs at most the tasks of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewatch.llm import decontamination, jaccard_join, line_dedup, mixing, toxicity
from lakewatch.llm.common import stored
from lakewatch.sources.tables import read_table


def remove_toxic(spark: SparkSession, documents: DataFrame, tables: str) -> DataFrame:
    """Toxic documents go; the model learns from the labelled ones."""
    return toxicity.drop_toxic(spark, documents, read_table(spark, tables, "documents"), read_table(spark, tables, "labels"))


def remove_repeated_lines(spark: SparkSession, documents: DataFrame, tables: str) -> DataFrame:
    """Lines that match an earlier line go; a document that only repeats others stays with an empty text."""
    done = line_dedup.without_repeated_lines(spark, documents)
    return done.withColumn("n_chars", F.when(F.size("_removed") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(documents.schema["n_chars"].dataType)).select(*documents.columns)


def remove_near_duplicates(spark: SparkSession, documents: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near-duplicates stays."""
    return jaccard_join.keep_one_each(spark, documents)


def remove_contaminated(spark: SparkSession, documents: DataFrame, tables: str) -> DataFrame:
    """Documents with benchmark passages go."""
    return decontamination.drop_contaminated(spark, documents, read_table(spark, tables, "benchmark"))


def mix(spark: SparkSession, documents: DataFrame, tables: str) -> DataFrame:
    """A sample of the documents with the target shares of sources, languages and topics."""
    return mixing.sample_mixture(documents)


STAGES = [
    ("toxicity", remove_toxic),
    ("line dedup", remove_repeated_lines),
    ("near duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixture", mix),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the table of documents."""
    documents = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        documents = stored(spark, stage(spark, documents, tables), f"corpus-{name.replace(' ', '-')}")
    return documents
