"""Corpus jobs: each reads its tables from a folder and returns one row per document or page."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession, functions as F

from downpour.llm.decontamination import benchmark_overlaps
from downpour.llm.divergence import source_divergence
from downpour.llm.exact_duplicates import exact_duplicates, one_spaced
from downpour.llm.licenses import scan_licenses
from downpour.llm.line_quality import judge_lines
from downpour.llm.near_duplicates import near_duplicates
from downpour.llm.quality import classify_quality
from downpour.llm.repeated_passages import remove_repeated_passages
from downpour.llm.url_reputation import judge_urls, url_path
from downpour.llm.web_archive import archive_pages
from downpour.llm.word_pieces import decode_ids, encode_texts

# Parts of the web that are let in or kept out whatever their pages are like.
URL_RULES = (
    ("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"),
    ("com/fr/", "allow"), ("com/de/", "block"),
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts, with the digest of every text."""
    docs = _table(spark, data_dir, "documents")
    digests = docs.select("doc_id", F.sha2(one_spaced(F.col("text")), 256).alias("text_sha256"))
    return exact_duplicates(docs).join(digests, "doc_id")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents, and the document of each that stays."""
    return near_duplicates(_table(spark, data_dir, "documents"))


def unrepeated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in repeated passages, and the digest of the rest."""
    texts = remove_repeated_passages(_table(spark, data_dir, "documents"))
    return texts.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the number of words that were edited."""
    return benchmark_overlaps(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def good_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled documents, good where the quality is and the text isn't toxic."""
    return _table(spark, data_dir, "labels").select("doc_id", F.expr("quality = 1 and toxic = 0").alias("good"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that each document is good, and whether it stays."""
    return classify_quality(_table(spark, data_dir, "documents"), good_labels(spark, data_dir))


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """The content of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of each document, with digests of its ids and of the text decoded from them."""
    tokenizer = tokenizer_file()
    decoded = decode_ids(encode_texts(_table(spark, data_dir, "documents"), tokenizer), tokenizer)
    return decoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's record as read back from the WARC archives, by URL and time."""
    return archive_pages(_table(spark, data_dir, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured"
    )


def page_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The url of each page that shows a labelled document, and whether that is good.

    A page's path ends in the id of its document, which a slash or a file ending may follow.
    """
    shown = F.regexp_extract(url_path(F.col("url")), r"/(\d{1,18})(?:/|\.[A-Za-z]+)?$", 1)
    labelled = _table(spark, data_dir, "pages").select("url", shown.try_cast("bigint").alias("doc_id"))
    return labelled.join(good_labels(spark, data_dir), "doc_id")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's url is let in, by rule or by its host's reputation."""
    return judge_urls(_table(spark, data_dir, "pages"), URL_RULES, page_outcomes(spark, data_dir))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's licence, where a source is a directory with one below it per language."""
    docs = _table(spark, data_dir, "documents")
    return scan_licenses(docs.withColumn("path", F.concat_ws("/", "source", "lang", "doc_id")))


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Figures of each document's words and lines, its common lines, and whether it stays."""
    return judge_lines(_table(spark, data_dir, "documents"))


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ, and the terms by which each stands out."""
    return source_divergence(_table(spark, data_dir, "documents"))
