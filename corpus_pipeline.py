"""From raw documents to token ids: five stages, each over all that the one before it kept.

Every stage takes ``(spark, docs, data_dir)`` and returns a DataFrame; all but the last return the columns of
``docs``. ``run`` writes each stage's rows as Parquet and reads them back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.llm import decontamination, language, near_duplicates, quality, word_table
from candela.llm.text import corpus_table, stored

#: Mean probability of the predicted language below which a text is no readable language.
MIN_LANGUAGE_SCORE = 0.4
#: Words that a benchmark item needs to count as a passage; shorter ones, such as "yes", stand in many clean texts.
MIN_PASSAGE_WORDS = 5


def _beside(docs: DataFrame, *columns: str) -> DataFrame:
    """The named columns and all of ``docs`` as one column ``row``, so that no name can clash with a stage's own."""
    return docs.select(*columns, F.struct(*docs.columns).alias("row"))


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in one of the languages that the corpus labels; texts without a letter go."""
    corpus_table(spark, data_dir, "documents")
    found = language.predict_languages(_beside(docs, "doc_id", "text", "lang")).where(F.col("language.lang_pred") != language.UNDETERMINED)
    return found.where(F.col("language.score") >= MIN_LANGUAGE_SCORE).select("row.*")


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the count rules and read like the trusted ones."""
    judged = quality.judge(_beside(docs, "doc_id", "text"), corpus_table(spark, data_dir, "labels"))
    return judged.where("kept").select("row.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group of near-duplicates, the one with the smallest id."""
    dropped = near_duplicates.near_duplicate_groups(docs).where("NOT kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def no_benchmark_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str, min_words: int = MIN_PASSAGE_WORDS
) -> DataFrame:
    """Documents without a benchmark item of at least ``min_words`` words."""
    found = decontamination.leaked_items(_beside(docs, "text"), corpus_table(spark, data_dir, "benchmark"))
    return found.where(~F.exists("leaks", lambda leak: leak["item_words"] >= min_words)).select("row.*")


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The ids of every document that is left, and checksums that prove they decode to its text."""
    return word_table.round_trips(docs)


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near_duplicates", one_of_each_group),
    ("decontamination", no_benchmark_passages),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir`` and return the result of the last."""
    docs = corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
