"""Text corpus pipeline: from raw documents to token ids, one written table for each stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm import decontaminate, langid, linededup, sentencepiece, simhash
from courtside.sources.tables import read_table
from courtside.storage import staged


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents in no language: those without a letter, and those the classifier can't place."""
    model = langid.train_language_model(docs, F.lit(True))
    placed = langid.with_language(spark, docs.select(F.struct("*").alias("row")), model, text_col="row.text")
    known = (F.col("prediction.lang_pred") != langid.UNDETERMINED) & (F.col("prediction.score") >= 0.4)
    return placed.filter(known).select("row.*")


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Takes lines out of the texts that repeat an earlier line of the corpus."""
    return linededup.without_repeated_lines(spark, docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return simhash.without_near_duplicates(spark, docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark."""
    return decontaminate.decontaminated(spark, docs, read_table(spark, data_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Piece ids of every text that is left."""
    return sentencepiece.encoded(spark, docs, sentencepiece.read_model())


STAGES = [
    ("language ID", identify_language),
    ("line dedup", remove_repeated_lines),
    ("near dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the stored documents; each reads the table that the one before it wrote."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(spark, stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
