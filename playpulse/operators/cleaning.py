"""From raw source rows to clean account-days, payments and milestones.

Sessions and checkouts are reduced to one row per account and date as early as
possible, so even an account with a session every few minutes reaches the joins by
account with one row per date. `parts` is the number from `spreading.parts_for`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playpulse.functions.checkout_rules import passes_checkout_rules
from playpulse.functions.dates import date_in_range, timestamp_on_utc_dates, utc_date_of_millis, utc_date_of_timestamp
from playpulse.operators.spreading import spread
from playpulse.params import ReportRange
from playpulse.sources.tables import unique_by_key

def eligible_accounts(accounts: DataFrame) -> DataFrame:
    """Accounts that count as real players. An unknown (NULL) flag counts as a player."""
    return accounts.where(F.coalesce(F.col("is_player"), F.lit(True))).select(
        "account_id", "firstplay_date"
    )


def checked_eligible_accounts(accounts: DataFrame) -> DataFrame:
    """Eligible accounts, failing the job if any account key repeats or is NULL.

    The key check runs over the whole accounts table, inside the aggregation
    by account that the joins on account need anyway.
    """
    checked = unique_by_key(accounts.select("account_id", "is_player", "firstplay_date"), "account_id", "accounts")
    return eligible_accounts(checked)


def restrict_to_eligible(df: DataFrame, eligible: DataFrame, parts: int | None = None) -> DataFrame:
    """Rows of eligible accounts only (a semi-join: no columns added, no rows repeated)."""
    accounts = spread(eligible.select("account_id"), parts, "account_id")
    return spread(df, parts, "account_id").join(accounts, "account_id", "left_semi")


def session_day_candidates(sessions: DataFrame, rng: ReportRange, parts: int | None = None) -> DataFrame:
    """Distinct (account_id, metric_date) of sessions starting from S to E, all accounts."""
    days = sessions.where(timestamp_on_utc_dates("session_start", rng.start, rng.end)).select(
        "account_id", utc_date_of_timestamp("session_start").alias("metric_date")
    )
    return spread(days, parts, "account_id", "metric_date").distinct()


def session_days(sessions: DataFrame, eligible: DataFrame, rng: ReportRange, parts: int | None = None) -> DataFrame:
    """Distinct account-days on which an eligible account started a session, from S to E."""
    return restrict_to_eligible(session_day_candidates(sessions, rng, parts), eligible, parts)


def accepted_checkout_candidates(checkouts: DataFrame, rng: ReportRange) -> DataFrame:
    """Checkout rows passing the date, state, header and provider rules, all accounts."""
    return checkouts.where(date_in_range("event_date", rng.start, rng.end) & passes_checkout_rules())


def accepted_checkouts(checkouts: DataFrame, eligible: DataFrame, rng: ReportRange) -> DataFrame:
    """Checkout rows that are real, successful player purchases. Repeats are kept.

    `eligible` may repeat accounts, since a semi-join multiplies no rows. Pass it without
    an aggregation on top, so that adaptive execution can split an account with very many rows.
    """
    return restrict_to_eligible(accepted_checkout_candidates(checkouts, rng), eligible)


def price_lookup(credit_prices: DataFrame) -> DataFrame:
    """The price list keyed by credit amount; a repeated amount fails the job."""
    return unique_by_key(credit_prices.select("premium_credit", "dollar_amount"), "premium_credit", "credit_prices")


def priced_checkouts(accepted: DataFrame, credit_prices: DataFrame, prices: DataFrame | None = None) -> DataFrame:
    """Accepted checkouts with purchase date (UTC date of event_timestamp) and dollar value.

    A NULL credit amount looks up 0. An amount with no price is worth 0.00 and
    the row is kept.
    """
    lookup = prices if prices is not None else price_lookup(credit_prices)
    rows = accepted.select(
        "request_id",
        "account_id",
        "event_timestamp",
        "event_date",
        utc_date_of_millis("event_timestamp").alias("metric_date"),
        F.coalesce(F.col("premium_credit"), F.lit(0)).cast("bigint").alias("credit_amount"),
    )
    joined = rows.join(lookup.withColumnRenamed("premium_credit", "credit_amount"), "credit_amount", "left")
    return joined.select(
        "request_id",
        "account_id",
        "event_timestamp",
        "event_date",
        "metric_date",
        "credit_amount",
        F.coalesce(F.col("dollar_amount"), F.lit(0).cast("decimal(18,2)")).alias("dollar_amount"),
    )


def daily_payments(priced: DataFrame) -> DataFrame:
    """Revenue (exact decimal) and checkout count per account and purchase date.

    Account and purchase date are never NULL; stating it keeps every use of
    this table the same plan, so Spark can reuse one shuffle for all of them.
    """
    keyed = priced.where(F.col("account_id").isNotNull() & F.col("metric_date").isNotNull())
    return keyed.groupBy("account_id", "metric_date").agg(
        F.sum("dollar_amount").alias("revenue"),
        F.count(F.lit(1)).alias("transactions"),
    )


def account_milestones(eligible: DataFrame, first_purchases: DataFrame) -> DataFrame:
    """Lifetime first-play and first-purchase dates of each eligible account.

    `eligible` must have unique keys (see `checked_eligible_accounts`); a
    repeated first-purchase key fails the job rather than multiplying rows.
    """
    players = eligible.select("account_id", "firstplay_date")
    purchases = unique_by_key(
        first_purchases.select("account_id", "first_spend_dt"), "account_id", "first_purchases"
    )
    return players.join(purchases, "account_id", "left").select(
        "account_id",
        F.col("firstplay_date").alias("first_login_dt"),
        F.col("first_spend_dt").alias("first_purchase_date"),
    )
