"""A training corpus from raw documents: five stages, each a function of (spark, docs, tables_dir).

Every stage's result is written and read again before the next, so that a lost executor
costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm.language import UNKNOWN, identify_languages, train_languages
from sensorflow.llm.near_texts import near_texts
from sensorflow.llm.packing import pack_texts
from sensorflow.llm.passages import without_passages
from sensorflow.llm.toxicity import score_toxicity, train_toxicity
from sensorflow.session import written
from sensorflow.sources.tables import read_table

#: Shingles by which documents are near-duplicates, and words of a passage that may stand once only.
SHINGLE, PASSAGE = 5, 50


def in_known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a language that can be told; those without any letter go.

    If no document states its language, all that have a letter stay.
    """
    model = train_languages(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    told = identify_languages(docs, "text", docs.columns, model, ("__language", "__sure"))
    return told.where(F.col("__language") != UNKNOWN).select(*docs.columns)


def not_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are more likely harmless than toxic; all, if the labels do not tell toxic texts from others."""
    model = train_toxicity(docs, read_table(spark, tables_dir, "labels"))
    if not len(model.marks):
        return docs
    return score_toxicity(docs, "text", docs.columns, model, "__toxic").where(F.col("__toxic") < 0.5).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the least id of each group of near-duplicates."""
    _, groups = near_texts(docs, words=SHINGLE)
    return docs.join(groups.select(F.col("node").alias("doc_id")), "doc_id", "left_anti").select(*docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents less the passages that an earlier one has."""
    return without_passages(docs, window=PASSAGE).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of the documents with their places in training sequences."""
    return pack_texts(docs)


STAGES = [
    ("language", in_known_language),
    ("toxicity", not_toxic),
    ("near duplicates", without_near_duplicates),
    ("repeated passages", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), "pipeline", name)
    return docs
