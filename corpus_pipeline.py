"""Prepare a corpus for training: filter, de-duplicate, protect and pack documents.

Each stage takes the session, the documents that are left and the folder of the
tables.  Its result is written and read again before the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaflow.llm import length_buckets, line_quality, near_duplicates, pseudonyms, texts, web_quality

#: Documents with this part of their runs of words in common are near duplicates.
SIMILAR_PERCENT = 80


def drop_poor_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or mostly boilerplate lines."""
    model = line_quality.train(docs, texts.read(spark, tables_dir, "labels"))
    return docs.where(line_quality.verdict(model)["kept"])


def drop_low_scores(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality model scores below its threshold."""
    model = web_quality.train(docs, texts.read(spark, tables_dir, "labels"))
    return docs.where(web_quality.quality_score(model) >= web_quality.THRESHOLD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id.

    Of rows that repeat both id and text, one stays.
    """
    groups = near_duplicates.near_duplicates(docs, SIMILAR_PERCENT)
    dropped = groups.where(~F.col("kept")).select(F.col("doc_id").alias("_dropped")).distinct()
    return docs.join(dropped, F.col("doc_id") == F.col("_dropped"), "left_anti").dropDuplicates(["doc_id", "text"])


def hide_personal_values(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put pseudonyms in place of personal numbers, dates and addresses."""
    return docs.withColumn("text", pseudonyms.pseudonymise("text", pseudonyms.DEFAULT_KEY))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut documents into training sequences of power-of-two lengths."""
    return length_buckets.piece_digests(docs)


STAGES = [
    ("quality rules", drop_poor_lines),
    ("quality classifier", drop_low_scores),
    ("near duplicates", drop_near_duplicates),
    ("personal data", hide_personal_values),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table of documents."""
    docs = texts.read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = texts.saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
