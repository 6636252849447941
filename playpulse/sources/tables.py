"""Reading the source tables and guarding their keys."""

from __future__ import annotations

import os
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playpulse.sources.schemas import LOOKUP_KEYS, SCHEMAS


class SchemaMismatch(ValueError):
    """A source table lacks a declared column or stores it with another type."""


@dataclass(frozen=True)
class Sources:
    accounts: DataFrame
    sessions: DataFrame
    checkouts: DataFrame
    credit_prices: DataFrame
    first_purchases: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)


class LazySources:
    """The five source tables of a folder, each read and checked on first use.

    A report that needs two tables reads only those two footers.
    """

    def __init__(self, spark: SparkSession, location: str | Mapping[str, str]):
        self._spark = spark
        self._location = location
        self._tables: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = read_table(self._spark, self._location, name)
        return self._tables[name]

    accounts = property(lambda self: self.table("accounts"))
    sessions = property(lambda self: self.table("sessions"))
    checkouts = property(lambda self: self.table("checkouts"))
    credit_prices = property(lambda self: self.table("credit_prices"))
    first_purchases = property(lambda self: self.table("first_purchases"))


def _type_text(t: T.DataType) -> str:
    # simpleString ignores nullability, which Parquet files do not carry reliably.
    return t.simpleString()


def check_schema(df: DataFrame, declared: T.StructType, table: str) -> DataFrame:
    """Fail on a missing column or a type mismatch; return the declared columns."""
    stored = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif _type_text(stored[field.name]) != _type_text(field.dataType):
            problems.append(
                f"column {field.name} is {_type_text(stored[field.name])}, "
                f"declared {_type_text(field.dataType)}"
            )
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))
    return df.select(*[field.name for field in declared.fields])


def table_path(location: str | Mapping[str, str], name: str) -> str:
    if isinstance(location, Mapping):
        return location[name]
    return os.path.join(location, f"{name}.parquet")


def read_table(spark: SparkSession, location: str | Mapping[str, str], name: str) -> DataFrame:
    """Read one source table from Parquet and check it against its declared schema."""
    df = spark.read.parquet(table_path(location, name))
    return check_schema(df, SCHEMAS[name], name)


def read_sources(spark: SparkSession, location: str | Mapping[str, str]) -> LazySources:
    """The five source tables of a folder, read with their declared schemas.

    `location` is a folder holding `<name>.parquet` for each table, or a mapping
    from table name to path. Each table's schema is read and checked the
    first time the table is used; rows are read only when a job runs.
    """
    return LazySources(spark, location)


def sources_from_frames(frames: Mapping[str, DataFrame]) -> Sources:
    """Wrap DataFrames already in memory (catalog tables, test rows) as Sources."""
    return Sources(**{name: check_schema(frames[name], SCHEMAS[name], name) for name in SCHEMAS})


def unique_by_key(df: DataFrame, key: str, table: str) -> DataFrame:
    """Collapse `df` to one row per key and fail the job if any key repeats or is NULL.

    The check rides on the aggregation by key, which a following join on that
    key needs anyway, so it adds no job and no shuffle of its own.
    """
    others = [c for c in df.columns if c != key]
    grouped = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("_key_rows"), *[F.max(c).alias(c) for c in others]
    )
    guard = F.when(
        (F.col("_key_rows") > 1) | F.col(key).isNull(),
        F.raise_error(F.lit(f"{table}.{key} must be unique and not NULL")),
    ).otherwise(F.lit(True))
    return grouped.where(guard).select(key, *others)


def key_report(df: DataFrame, table: str, key: str) -> DataFrame:
    """rows, NULL keys and repeated key values of one table, as a single row."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_keys"),
        F.count_if(F.col(key).isNotNull() & (F.col("n") > 1)).cast("bigint").alias("duplicate_keys"),
    ).select(
        F.lit(table).alias("table_name"),
        F.lit(key).alias("key_column"),
        "rows",
        "null_keys",
        "duplicate_keys",
    )


def validate_sources(sources: Sources | LazySources) -> DataFrame:
    """One row per key check of the lookup tables (accounts, credit_prices, first_purchases).

    A check passes when null_keys and duplicate_keys are both 0. All five
    tables are read and their schemas checked first, so a missing column or a
    changed type fails here too.
    """
    for name in SCHEMAS:
        sources.table(name)
    reports = [key_report(sources.table(t), t, k) for t, k in LOOKUP_KEYS]
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out
