"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, source_dir) and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents. All stages but
the last return the columns of the documents. A stage expects unique document ids;
missing texts count as empty, and an empty table passes through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playpulse.llm import exact_dedup, near_dedup, packing, quality, queries, secret_scan
from playpulse.llm.membership import others
from playpulse.llm.storage import stage_scratch, stored
from playpulse.sources.tables import table_path


def _without(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The documents but for those that `verdicts` (doc_id, kept) rejects."""
    return others(docs, "doc_id", stored(verdicts.where("NOT kept").select("doc_id"), "dropped"))


def keep_good_text(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that read unlike the trusted text of their language."""
    return _without(docs, quality.judge_quality(docs, spark.read.parquet(table_path(source_dir, "labels"))))


def drop_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.without_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicate texts."""
    return _without(docs, near_dedup.near_duplicates(docs))


def mask_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace secrets in the texts; every document stays."""
    masked = secret_scan.redact(docs, secret_scan.train(secret_scan.labelled_samples(docs)))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of every document and their place in training sequences."""
    return packing.pack_documents(docs, queries.packing_tokenizer(), queries.SEQUENCE_TOKENS, ids=True)


# Each stage starts by removing the intermediate tables of the one before, whose result is written by then.
STAGES = [
    ("quality classifier", stage_scratch(keep_good_text)),
    ("exact dedup", stage_scratch(drop_copies)),
    ("near dedup", stage_scratch(drop_near_copies)),
    ("secret scan", stage_scratch(mask_secrets)),
    ("packing", stage_scratch(pack_sequences)),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of `source_dir`."""
    docs = spark.read.parquet(table_path(source_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
