"""Runnable streaming jobs: take in every feed file that is new, then report on all rows so far.

Each feed has one checkpoint and one store of partial results under the shared
folder named by the session's `spark.checkpoint.dir`, keyed by the source
location. All jobs use the same stores, and the reporting range and the account tables are applied
on read. So the next run, on the next day or for another range, reads only files that have
landed since, and late or backfilled rows count like any others. Run the jobs of
one source one after another: a feed's checkpoint serves one query at a time.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playpulse.functions.dates import date_in_range, month_start
from playpulse.operators import cleaning as C
from playpulse.operators import panel as P
from playpulse.params import ReportRange
from playpulse.sources.schemas import CHECKOUTS, SESSIONS
from playpulse.sources.sinks import shared_folder
from playpulse.sources.tables import read_sources, table_path
from playpulse.streaming import feeds
from playpulse.streaming.results import MonthlyTable
from playpulse.streaming.sinks import BatchStore

# Bumped whenever the layout of a store changes, so that a job never resumes
# from one written by an incompatible version.
STATE_VERSION = 2


def feed_folder(spark: SparkSession, source_dir: str, feed: str) -> str:
    key = hashlib.sha256(source_dir.encode()).hexdigest()[:16]
    return f"{shared_folder(spark)}/playpulse/streams-v{STATE_VERSION}/{key}/{feed}"


def _take_in(stream: DataFrame, folder: str, handle) -> None:
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", f"{folder}/checkpoint")
    writer.trigger(availableNow=True).start().awaitTermination()


def session_day_store(spark: SparkSession, source_dir: str) -> BatchStore:
    """Every account-day with a session, each written once, after taking in new session files."""
    folder = feed_folder(spark, source_dir, "sessions")
    store = BatchStore(f"{folder}/days", feeds.SESSION_DAYS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        days = feeds.session_days(batch).persist()
        try:
            store.add(feeds.new_session_days(days, store.read(batch.sparkSession)), batch_id)
        finally:
            days.unpersist()

    _take_in(feeds.read_feed(spark, table_path(source_dir, "sessions"), SESSIONS), folder, handle)
    return store


def checkout_count_store(spark: SparkSession, source_dir: str) -> BatchStore:
    """Accepted checkouts per account-day and credit amount, after taking in new checkout files."""
    folder = feed_folder(spark, source_dir, "checkouts")
    store = BatchStore(f"{folder}/counts", feeds.CHECKOUT_COUNTS, total=True)

    def handle(batch: DataFrame, batch_id: int) -> None:
        store.add(feeds.checkout_counts(batch), batch_id)

    _take_in(feeds.read_feed(spark, table_path(source_dir, "checkouts"), CHECKOUTS), folder, handle)
    return store


def streaming_session_days(spark: SparkSession, source_dir: str, start=None, end=None) -> DataFrame:
    """Eligible account-days maintained from the session feed."""
    rng = ReportRange.of(start, end)
    eligible = C.checked_eligible_accounts(read_sources(spark, source_dir).accounts)
    days = session_day_store(spark, source_dir).read(spark).where(date_in_range("metric_date", rng.start, rng.end))
    return C.restrict_to_eligible(days, eligible)


def streaming_daily_actives(spark: SparkSession, source_dir: str, start=None, end=None) -> DataFrame:
    """Daily active users from the session feed; late sessions raise their own date's count."""
    days = streaming_session_days(spark, source_dir, start, end)
    return days.groupBy("metric_date").agg(F.count(F.lit(1)).alias("daily_active_users"))


def streaming_daily_payments(spark: SparkSession, source_dir: str, start=None, end=None) -> DataFrame:
    """Revenue and transactions per account-day from the checkout feed."""
    sources = read_sources(spark, source_dir)
    eligible = C.checked_eligible_accounts(sources.accounts)
    counts = checkout_count_store(spark, source_dir).read(spark)
    return feeds.payments(counts, eligible, sources.credit_prices, ReportRange.of(start, end))


def streaming_daily_revenue(spark: SparkSession, source_dir: str, start=None, end=None) -> DataFrame:
    """Revenue and accepted checkouts per purchase date from the checkout feed."""
    return (
        streaming_daily_payments(spark, source_dir, start, end)
        .groupBy("metric_date")
        .agg(
            F.sum("revenue").cast("decimal(38,2)").alias("daily_revenue"),
            F.sum("transactions").alias("daily_transactions"),
        )
    )


PANEL = T.StructType(
    [
        T.StructField("account_id", T.LongType()),
        T.StructField("metric_date", T.DateType()),
        T.StructField("first_login_dt", T.DateType()),
        T.StructField("first_purchase_date", T.DateType()),
        T.StructField("daily_revenue", T.DecimalType(28, 2)),
        T.StructField("daily_transactions", T.LongType()),
        T.StructField("is_active_today", T.BooleanType()),
        T.StructField("paid_today", T.BooleanType()),
        T.StructField("is_active_customer_today", T.BooleanType()),
    ]
)


def _fingerprint(table: DataFrame) -> str:
    """Changes when any row of a table does, whatever their order."""
    rows, total = table.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*table.columns).cast("decimal(20,0)"))).first()
    return f"{rows}:{total}"


def streaming_account_day_panel(spark: SparkSession, source_dir: str, start=None, end=None) -> DataFrame:
    """The account-day panel maintained from both feeds, in a table with one current row per account and date.

    A run takes in what has landed, and replaces the months on which new rows fall. Each reporting range
    has a table of its own, and a change of the account, purchase or price tables starts a new one, since it may alter any row.
    """
    rng, sources = ReportRange.of(start, end), read_sources(spark, source_dir)
    eligible = C.checked_eligible_accounts(sources.accounts)
    milestones = C.account_milestones(eligible, sources.first_purchases)
    stores = [session_day_store(spark, source_dir), checkout_count_store(spark, source_dir)]
    basis = f"{rng.start} {rng.end} {_fingerprint(milestones)} {_fingerprint(sources.credit_prices)}"
    key = hashlib.sha256(basis.encode()).hexdigest()[:16]
    table = MonthlyTable(f"{feed_folder(spark, source_dir, 'panel')}/{key}", PANEL)

    seen = [int(batch) for batch in (table.seen(spark) or "-1 -1").split()]
    now = [store.last_batch(spark) for store in stores]
    if now != seen:
        month = month_start("metric_date")
        new = [store.added_since(spark, batch).select(month.alias("month")) for store, batch in zip(stores, seen)]
        months = [r["month"] for r in new[0].union(new[1]).distinct().collect() if r["month"]]  # bounded by the calendar
        days, counts = (store.read(spark).where(month.isin(months)) for store in stores)
        payments = feeds.payments(counts, eligible, sources.credit_prices, rng)
        panel = P.account_day_panel(days.where(date_in_range("metric_date", rng.start, rng.end)), payments, milestones)
        table.replace(panel, months, " ".join(map(str, now)))
    return table.read(spark)
