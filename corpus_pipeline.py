"""Prepares a document corpus for language-model training, from raw documents to packed sequences.

Five stages, each on what the one before kept: drop documents of low quality, keep one document
of each group of near duplicates, cut out passages that an earlier document has, drop documents
that contain benchmark items, and pack the rest into training sequences.  ``run`` writes every
stage as Parquet under ``spark.checkpoint.dir`` and reads it again, so that a stage never
repeats the work of earlier ones.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlake.llm import contamination, packing, quality, repeats, simhash
from learnlake.llm.tables import bound_batches, text_table
from learnlake.session import ensure_checkpoint_dir


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.good_quality(docs, text_table(spark, sf_dir, "labels"))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    bound_batches(spark)
    return simhash.without_near_duplicates(docs)


def distinct_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages that earlier ones have."""
    bound_batches(spark)
    return repeats.remaining_texts(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def clean_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not contaminated with benchmark items."""
    return contamination.without_contaminated(docs, text_table(spark, sf_dir, "benchmark"))


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A place in a training sequence for every document."""
    bound_batches(spark)
    return packing.pack(docs)


STAGES = [
    ("quality classifier", good_documents),
    ("near-duplicate removal", distinct_documents),
    ("repeated-passage removal", distinct_passages),
    ("benchmark decontamination", clean_documents),
    ("sequence packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the documents table through all stages; returns where each remaining document was packed."""
    folder = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid4().hex}"
    docs = text_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
