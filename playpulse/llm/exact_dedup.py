"""Exact duplicates by progressive refinement: length, then a prefix hash, then the full hash.

Texts are equal when they agree after each run of ASCII white space is
replaced by one space. Missing texts count as empty.

The first scan keeps only a length and a prefix hash per row. The groups that
hold more than one row are marked in a bitmap of fixed size, which is small
enough to send to every task whatever the input. The second scan hashes the
full content of just the rows whose group is marked. A row marked by a
collision costs one hash and nothing else, since only full hashes decide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playpulse.llm.membership import marked, others, slot
from playpulse.llm.storage import stored, whole_text

PREFIX_CHARS = 256


def normalised(text: Column) -> Column:
    return F.regexp_replace(text, r"[\x20\x09-\x0D]+", " ")


def duplicate_groups(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", digest_all: bool = False
) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Of equal texts the smallest id stays. `text_sha256` is the digest of the
    normalised text; rows without a possible partner have none unless
    `digest_all` asks for every digest. A repeated id counts once per row, and all
    of its rows are kept if it is the smallest. An empty table gives no rows.
    """
    text = normalised(whole_text(text_column))
    rows = docs.select(F.col(id_column).alias("doc_id"), text.alias("body")).select(
        "doc_id", "body", F.length("body").alias("size"), F.xxhash64(F.substring("body", 1, PREFIX_CHARS)).alias("head")
    )
    place = slot("size", "head")
    shared = rows.groupBy("size", "head").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    marked_rows = marked(rows, place, shared, place)
    digest = F.sha2("body", 256)
    hashed = stored(
        marked_rows.select(
            "doc_id",
            F.col("marked").alias("shared"),
            (digest if digest_all else F.when(F.col("marked"), digest)).alias("digest"),
        ),
        "text-digests",
    )
    groups = stored(
        hashed.where("shared")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")),
        "text-groups",
    )
    alone = hashed.where("NOT shared").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"), "digest"
    )
    together = hashed.where("shared").join(groups, "digest").select("doc_id", "keep_id", "group_size", "digest")
    return alone.unionByName(together).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def without_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents with one row of each group of equal texts, all columns kept."""
    dropped = duplicate_groups(docs, id_column, text_column).where("NOT kept").select("doc_id")
    return others(docs, id_column, stored(dropped, "dropped-copies"))
