"""From raw documents to encoded training text, in five stages.

Poor documents go first, then lines that recur across documents, near
duplicates, and documents with benchmark passages; what is left is encoded. Each
stage works on all that the one before it kept. Its result is written to the
shared work folder and read again, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evfleet.llm import decontaminate, jaccard_join, line_templates, piece_dropout, quality_classifier
from evfleet.llm.folds import read_table
from evfleet.llm.work import WorkTables


def drop_poor(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the classifier, fitted to ``labels``, does not reject."""
    return quality_classifier.keep_good(docs, quality_classifier.train(docs, read_table(spark, root, "labels")))


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the lines that others had before them."""
    left = line_templates.without_recurring_lines(docs)
    return left.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else left


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return jaccard_join.one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no passage of ``benchmark``."""
    return decontaminate.without_leaks(docs, read_table(spark, root, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """``doc_id, pieces, restored`` of every document left."""
    return piece_dropout.encode(docs)


STAGES = [
    ("quality classifier", drop_poor),
    ("line dedup", drop_recurring_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("subword encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    tables = WorkTables(spark, "corpus_pipeline")
    docs = read_table(spark, root, "documents")
    for _, stage in STAGES:
        docs = tables.keep(stage(spark, docs, root))
    return docs
