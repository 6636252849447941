"""Data-quality audits of the purchase feed and the lifetime tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playpulse.functions.checkout_rules import (
    accepted_state,
    allowed_provider,
    has_blocked_environment,
    has_player_header,
)
from playpulse.params import ReportRange
from playpulse.sources.tables import unique_by_key

# Reasons a checkout row is not counted, in the order they are tested; the
# first that applies is reported. 'accepted' means no rule rejected the row.
REJECTION_REASONS = (
    "unknown_account",
    "not_player",
    "out_of_range",
    "bad_state",
    "no_player_header",
    "test_environment",
    "test_provider",
    "accepted",
)


def _distinct_accounts_by(df: DataFrame, key: str) -> DataFrame:
    """Rows and distinct accounts per key, via a partial aggregate on (key, account).

    Aggregating by key and account first lets every task collapse a heavy buyer's
    repeated rows before the shuffle.
    """
    per_account = df.groupBy(key, "account_id").agg(F.count(F.lit(1)).alias("_rows"))
    return per_account.groupBy(key).agg(
        F.sum("_rows").alias("checkouts"), F.count(F.lit(1)).alias("accounts")
    )


def checkout_filter_breakdown(checkouts: DataFrame, accounts: DataFrame, rng: ReportRange) -> DataFrame:
    """Checkout rows and accounts by the first rule that rejects them; all eight reasons present.

    The row-level rules are evaluated first and the rows reduced to one count
    per account and reason (aggregated within each task before the shuffle),
    so the join with the accounts sees a few rows per account even when one
    account owns a large share of the feed. The account rules then take
    precedence over the row-level reason.
    """
    in_range = F.col("event_date").between(F.lit(rng.start), F.lit(rng.end))
    row_reason = (
        F.when(~F.coalesce(in_range, F.lit(False)), "out_of_range")
        .when(~F.coalesce(accepted_state(), F.lit(False)), "bad_state")
        .when(~F.coalesce(has_player_header(), F.lit(False)), "no_player_header")
        .when(F.coalesce(has_blocked_environment(), F.lit(True)), "test_environment")
        .when(~F.coalesce(allowed_provider(), F.lit(False)), "test_provider")
        .otherwise("accepted")
    )
    per_account = checkouts.groupBy("account_id", row_reason.alias("row_reason")).agg(
        F.count(F.lit(1)).alias("_rows")
    )
    known = unique_by_key(accounts.select("account_id", "is_player"), "account_id", "accounts").select(
        "account_id", F.lit(True).alias("_known"), F.coalesce(F.col("is_player"), F.lit(True)).alias("_player")
    )
    reason = (
        F.when(F.col("_known").isNull(), "unknown_account")
        .when(~F.col("_player"), "not_player")
        .otherwise(F.col("row_reason"))
    )
    tagged = per_account.join(known, "account_id", "left").select("account_id", reason.alias("reason"), "_rows")
    counts = (
        tagged.groupBy("reason", "account_id")
        .agg(F.sum("_rows").alias("_rows"))
        .groupBy("reason")
        .agg(F.sum("_rows").alias("checkouts"), F.count(F.lit(1)).alias("accounts"))
    )
    spark = checkouts.sparkSession
    reasons = spark.createDataFrame(
        [(r,) for r in REJECTION_REASONS], T.StructType([T.StructField("reason", T.StringType(), False)])
    )
    zero = F.lit(0).cast("bigint")
    return F.broadcast(reasons).join(counts, "reason", "left").select(
        "reason",
        F.coalesce(F.col("checkouts"), zero).alias("checkouts"),
        F.coalesce(F.col("accounts"), zero).alias("accounts"),
    )


def unpriced_credit_amounts(priced: DataFrame, prices: DataFrame) -> DataFrame:
    """Credit amounts on accepted checkouts with no price: checkouts and accounts affected."""
    unpriced = priced.join(
        prices.select(F.col("premium_credit").alias("credit_amount")), "credit_amount", "left_anti"
    )
    return _distinct_accounts_by(unpriced, "credit_amount")


def out_of_range_payments(priced: DataFrame, rng: ReportRange) -> DataFrame:
    """Purchase dates outside S..E reached by checkouts that landed inside it."""
    outside = priced.where(
        (F.col("metric_date") < F.lit(rng.start)) | (F.col("metric_date") > F.lit(rng.end))
    )
    per_account = outside.groupBy("metric_date", "account_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("dollar_amount").alias("_revenue")
    )
    return per_account.groupBy("metric_date").agg(
        F.sum("_rows").alias("checkouts"),
        F.count(F.lit(1)).alias("accounts"),
        F.sum("_revenue").cast("decimal(28,2)").alias("revenue"),
    )


def first_purchase_mismatches(milestones: DataFrame, payments: DataFrame) -> DataFrame:
    """Eligible accounts whose lifetime first-purchase date differs from their first paid day.

    Payments of ineligible accounts may be passed in; the join from the
    milestones drops them.
    """
    first_paid = (
        payments.where(F.col("revenue") > 0)
        .groupBy("account_id")
        .agg(F.min("metric_date").alias("first_paid_date"))
    )
    joined = milestones.select("account_id", "first_purchase_date").join(first_paid, "account_id", "left")
    lifetime, paid = F.col("first_purchase_date"), F.col("first_paid_date")
    kind = (
        F.when(lifetime.isNull() & paid.isNotNull(), "no_lifetime_date")
        .when(lifetime.isNotNull() & paid.isNull(), "no_paid_date")
        .when(lifetime < paid, "lifetime_earlier")
        .when(lifetime > paid, "lifetime_later")
    )
    return joined.select("account_id", "first_purchase_date", "first_paid_date", kind.alias("kind")).where(
        F.col("kind").isNotNull()
    )
