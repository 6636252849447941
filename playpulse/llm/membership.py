"""Telling most rows apart from a set of keys without shuffling them.

The keys are marked in a bitmap of fixed size, which every task can hold whatever the
number of keys. A row whose bit is not set is surely no member, so only the rest
need an exact join. With very many keys more rows need it, and results stay the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of a bitmap: 4 MB, in rows of 32,768 bits.
SLOTS = 1 << 25


def slot(*columns: str) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(SLOTS)) + 1


def unused(name: str, *tables: DataFrame) -> str:
    """`name`, with more underscores before it if a table has such a column already."""
    taken = {column.lower() for table in tables for column in table.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def marked(rows: DataFrame, place: Column, keys: DataFrame, key_place: Column, name: str = "marked") -> DataFrame:
    """`rows` with the new column `name`: false where no key shares the row's bit."""
    bucket, content = unused("_bucket", rows), unused("_bits", rows)
    bits = (
        keys.select(F.bitmap_bucket_number(key_place).alias(bucket), F.bitmap_bit_position(key_place).alias("_position"))
        .groupBy(bucket)
        .agg(F.bitmap_construct_agg("_position").alias(content))
    )
    position = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring(content, F.floor(position / 8).cast("int") + 1, F.lit(1))), 16, 10)
    found = F.coalesce(F.getbit(byte.cast("bigint"), (position % 8).cast("int")) == 1, F.lit(False))
    joined = rows.withColumn(bucket, F.bitmap_bucket_number(place)).join(F.broadcast(bits), bucket, "left")
    return joined.select(*rows.columns, found.alias(name))


def _split(rows: DataFrame, column: str, ids: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, str]:
    """Surely no members, possible members, and the ids with the name of their column, which `rows` doesn't have."""
    flag, key = unused("marked", rows), unused("_key", rows)
    keys = ids.toDF(key)
    split = marked(rows, slot(column), keys, slot(key), flag)
    return split.where(~F.col(flag)).drop(flag), split.where(flag).drop(flag), keys, key


def possible_members(rows: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """The rows whose `column` may be among `ids` (one column), and few others."""
    return _split(rows, column, ids)[1]


def members(rows: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """The rows whose `column` is among `ids` (one column)."""
    _, possible, keys, key = _split(rows, column, ids)
    return possible.join(keys, F.col(column) == F.col(key), "left_semi")


def others(rows: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """The rows whose `column` is not among `ids` (one column), missing values included."""
    rest, possible, keys, key = _split(rows, column, ids)
    return rest.unionByName(possible.join(keys, F.col(column) == F.col(key), "left_anti"))


def with_membership(rows: DataFrame, column: str, ids: DataFrame, name: str) -> DataFrame:
    """`rows` with the new column `name`: whether `column` is among `ids` (one column, no value twice)."""
    rest, possible, keys, key = _split(rows, column, ids)
    found = possible.join(keys, F.col(column) == F.col(key), "left").select(*rows.columns, F.col(key).isNotNull().alias(name))
    return rest.withColumn(name, F.lit(False)).unionByName(found)
