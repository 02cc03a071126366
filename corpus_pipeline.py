"""Cleaning and encoding of a document table in stages, each working on what the last one kept.

Every stage takes (spark, docs, data folder) and returns a DataFrame. It is written as Parquet
and read back before the next stage, so that a stage starts from files and not from a long
lineage. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from downpour.llm.decontamination import benchmark_overlaps
from downpour.llm.exact_duplicates import exact_duplicates
from downpour.llm.jobs import good_labels, tokenizer_file
from downpour.llm.near_duplicates import near_duplicates
from downpour.llm.quality import classify_quality
from downpour.llm.storage import stored
from downpour.llm.word_pieces import encode_texts


def _kept(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    return docs.join(decisions.where("kept").select("doc_id"), "doc_id", "left_semi")


def drop_poor_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents stay that the quality classifier, trained on the table ``labels``, accepts."""
    return _kept(docs, classify_quality(docs, good_labels(spark, data_dir)))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document stays of each group of texts that are equal but for white space."""
    return _kept(docs, exact_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document stays of each group of near duplicates."""
    return _kept(docs, near_duplicates(docs))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents stay that hold no item of the table ``benchmark``."""
    found = benchmark_overlaps(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti")


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of each document, packed as little-endian 32-bit numbers."""
    return encode_texts(docs, tokenizer_file())


STAGES = [
    ("quality", drop_poor_documents),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_benchmark_passages),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
