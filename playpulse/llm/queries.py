"""Runnable jobs over a folder of corpus tables: each takes (spark, source_dir).

The folder holds documents, pages, embeddings and labels as `<name>.parquet`. The
vocabulary files are read from the folder named by TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from playpulse.llm import (
    chunk_encoding,
    exact_dedup,
    near_dedup,
    packing,
    phrase_mining,
    quality,
    repeated_passages,
    secret_scan,
    shared_windows,
    url_filter,
    vector_dedup,
    warc,
)
from playpulse.sources.tables import table_path

#: Hosts and paths with a fixed verdict; the longest fitting rule decides.
URL_RULES = (
    ("net/", "block"),
    ("example.net/en/", "allow"),
    ("example.com/de/", "block"),
    ("org/fr/", "allow"),
)
SEQUENCE_TOKENS = 4096


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, name))


def packing_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Place of every piece of every document in sequences of 4096 tokens."""
    return packing.pack_documents(_table(spark, source_dir, "documents"), packing_tokenizer(), SEQUENCE_TOKENS)


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Perplexity of every document under trusted text of its language, and whether it is kept."""
    return quality.judge_quality(_table(spark, source_dir, "documents"), _table(spark, source_dir, "labels"))


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group of near-duplicate texts of every document."""
    return near_dedup.near_duplicates(_table(spark, source_dir, "documents"))


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each page's URL is blocked, by rule or by its characters."""
    return url_filter.judge_urls(_table(spark, source_dir, "pages"), URL_RULES)


def encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Byte-level token counts and digests of every document, with the decoded text's digest."""
    ranks = chunk_encoding.default_ranks(os.environ["TOKENIZER_DIR"])
    return chunk_encoding.encode_documents(_table(spark, source_dir, "documents"), ranks)


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every page as read back from freshly written WARC archives."""
    return warc.archive_round_trip(_table(spark, source_dir, "pages"))


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Places of secrets in every document."""
    return secret_scan.secret_report(_table(spark, source_dir, "documents"))


def exact_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group of equal texts of every document, with the digest of its normalised text."""
    return exact_dedup.duplicate_groups(_table(spark, source_dir, "documents"), digest_all=True)


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document repeats earlier passages of the corpus, and a digest of the rest."""
    return repeated_passages.without_repeats(_table(spark, source_dir, "documents"))


def similar_vector_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links and group of every embedding by cosine."""
    return vector_dedup.similar_vectors(_table(spark, source_dir, "embeddings"))


def phrase_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2000 phrases of two or three words that hold together best, for each language."""
    return phrase_mining.collocations(_table(spark, source_dir, "documents"), longest=3, least=10, top=2000)


def documents_without_shared_windows(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of every document lie in windows of 35 words that occur elsewhere, and a digest of the rest."""
    return shared_windows.without_shared_windows(_table(spark, source_dir, "documents"), window=35)
