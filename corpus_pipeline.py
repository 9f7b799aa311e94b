"""Turns the table of raw documents into packed training sequences.

Each stage takes the documents that its predecessor kept and returns a table that
is written as Parquet before the next stage reads it, so a lost executor never
costs more than the stage it was working on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.language import UNKNOWN, learn_profiles, with_language
from tessera.llm.near_duplicates import near_duplicates
from tessera.llm.packing import pack_table
from tessera.llm.quality import ngram_ratios, quality_measures, trusted_documents
from tessera.llm.repeated_lines import without_repeated_lines
from tessera.session import run_folder
from tessera.sources.tables import read_table

# Texts whose n-grams fit no language's profile better than this are rejected.
LEAST_LANGUAGE_SCORE = 0.15


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the base rules and read more like the trusted ones than the threshold asks."""
    ratios = ngram_ratios(docs.select("doc_id", "text"), trusted_documents(spark, sf_dir))
    # A filter would be pushed below the measures with all of their expressions written out in it.
    once = F.when(F.col("kept"), F.array(F.lit(1))).otherwise(F.array().cast("array<int>"))
    return quality_measures(docs, ratios).select(*docs.columns, F.explode(once).alias("__kept")).drop("__kept")


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents written in one of the languages that the labelled ones teach."""
    found = with_language(docs, learn_profiles(docs))
    return found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE)).select(*docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages that occur earlier; n_chars follows the text."""
    shorter = without_repeated_lines(docs, removed_col="n_removed_lines")
    return shorter.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates (five-word shingles, similarity 0.8 or more)."""
    copies = near_duplicates(docs).where("NOT kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' pieces and their places in training sequences."""
    return pack_table(docs)


STAGES = [
    ("quality rules", good_quality),
    ("language", known_language),
    ("repeated lines", without_repeats),
    ("near duplicates", one_of_each),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder; returns what the last one does."""
    folder, docs = run_folder(spark, "corpus"), read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/stage={number}")
        docs = spark.read.parquet(f"{folder}/stage={number}")
    return docs
