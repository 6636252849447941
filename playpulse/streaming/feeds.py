"""Reading the session and checkout feeds, and reducing each arriving batch.

A batch is cut to what the reports need of it before it is stored: which
account-days it has sessions on, and how many accepted checkouts of each credit
amount fall on an account-day. These partial results can be combined in any order, so
rows of any age count, in whatever order files land, and an account with very many rows
sends few of them through a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playpulse.functions.checkout_rules import passes_checkout_rules
from playpulse.functions.dates import date_in_range, utc_date_of_millis, utc_date_of_timestamp
from playpulse.operators import cleaning as C
from playpulse.params import ReportRange

SESSION_DAYS = T.StructType([T.StructField("account_id", T.LongType()), T.StructField("metric_date", T.DateType())])
CHECKOUT_COUNTS = T.StructType(
    [
        T.StructField("account_id", T.LongType()),
        T.StructField("metric_date", T.DateType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("credit_amount", T.LongType()),
        T.StructField("transactions", T.LongType()),
    ]
)


def stream_location(location: str) -> str:
    """A location a file stream can watch: a folder, a glob, or a single Parquet file.

    A single file is turned into a one-file glob, because the file source
    treats a plain path as the partition base and needs it to be a folder.
    """
    if location.endswith(".parquet") and not any(ch in location for ch in "*?[{"):
        return location[:-1] + "[" + location[-1] + "]"
    return location


def read_feed(
    spark: SparkSession, location: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read a feed of Parquet files as a stream with its declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_location(location))


def session_days(sessions: DataFrame) -> DataFrame:
    """Account-days of arriving sessions, of all accounts and dates."""
    started = sessions.where(F.col("session_start").isNotNull())
    return started.select("account_id", utc_date_of_timestamp("session_start").alias("metric_date")).distinct()


def new_session_days(days: DataFrame, known: DataFrame) -> DataFrame:
    """The account-days that `known` does not hold yet. `days` is read twice."""
    dates = [r["metric_date"] for r in days.select("metric_date").distinct().collect()]  # bounded by the calendar
    return days.join(known.where(F.col("metric_date").isin(dates)), ["account_id", "metric_date"], "left_anti")


def checkout_counts(checkouts: DataFrame) -> DataFrame:
    """Accepted checkouts per account-day, landing date and credit amount, of all accounts and dates."""
    return (
        checkouts.where(passes_checkout_rules())
        .groupBy(
            "account_id",
            utc_date_of_millis("event_timestamp").alias("metric_date"),
            "event_date",
            F.coalesce(F.col("premium_credit"), F.lit(0)).cast("bigint").alias("credit_amount"),
        )
        .agg(F.count(F.lit(1)).alias("transactions"))
    )


def payments(counts: DataFrame, eligible: DataFrame, credit_prices: DataFrame, rng: ReportRange) -> DataFrame:
    """Revenue and transactions per account-day from stored checkout counts."""
    landed = C.restrict_to_eligible(counts.where(date_in_range("event_date", rng.start, rng.end)), eligible)
    prices = C.price_lookup(credit_prices).withColumnRenamed("premium_credit", "credit_amount")
    worth = F.coalesce(F.col("dollar_amount"), F.lit(0).cast("decimal(18,2)")) * F.col("transactions")
    return (
        landed.join(prices, "credit_amount", "left")
        .groupBy("account_id", "metric_date")
        .agg(F.sum(worth).cast("decimal(28,2)").alias("revenue"), F.sum("transactions").alias("transactions"))
    )
