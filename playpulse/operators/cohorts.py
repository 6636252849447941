"""First-play cohorts: conversion to payer and revenue within fixed horizons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playpulse.functions.counting import count_accounts
from playpulse.functions.dates import date_in_range
from playpulse.params import COHORT_HORIZONS, ReportRange


def _zero_money() -> Column:
    return F.lit(0).cast("decimal(28,2)")


def _in_horizon(n: int) -> Column:
    """Purchase date within days 0 .. n-1 of the cohort date (D1 is the first-play day)."""
    return F.col("metric_date").between(F.col("cohort_date"), F.date_add(F.col("cohort_date"), n - 1))


def horizon_value_exprs(horizons: tuple[int, ...] = COHORT_HORIZONS) -> list[Column]:
    """Per-account paid flags (0/1) and revenue for each horizon, over payment rows."""
    revenue = F.coalesce(F.col("revenue"), _zero_money())
    paid = [
        F.max(F.when(_in_horizon(n) & (revenue > 0), F.lit(1)).otherwise(F.lit(0))).alias(f"d{n}_paid")
        for n in horizons
    ]
    rev = [F.sum(F.when(_in_horizon(n), revenue).otherwise(_zero_money())).alias(f"d{n}_rev") for n in horizons]
    return paid + rev


def cohort_accounts(milestones: DataFrame, rng: ReportRange) -> DataFrame:
    """Eligible accounts whose first play falls from S to E, with that date as cohort."""
    return milestones.where(date_in_range("first_login_dt", rng.start, rng.end)).select(
        "account_id", F.col("first_login_dt").alias("cohort_date")
    )


def cohort_account_value(
    milestones: DataFrame,
    payments: DataFrame,
    rng: ReportRange,
    horizons: tuple[int, ...] = COHORT_HORIZONS,
) -> DataFrame:
    """Per cohort account: paid within, and revenue within, each horizon. Non-payers get zeros.

    Payments of ineligible accounts may be passed in; the join from the
    cohort members drops them.
    """
    members = cohort_accounts(milestones, rng)
    joined = members.join(payments.select("account_id", "metric_date", "revenue"), "account_id", "left")
    return joined.groupBy("account_id", "cohort_date").agg(*horizon_value_exprs(horizons))


def cohort_rollup_from_payments(
    payments: DataFrame,
    milestones: DataFrame,
    rng: ReportRange,
    approx: bool = False,
    horizons: tuple[int, ...] = COHORT_HORIZONS,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """The cohort rollup without a row per non-paying account.

    Only payment account-days inside the longest horizon are joined to the
    cohort members, and sizes are counted from the members directly, since
    most cohort accounts never pay. Same result as
    `cohort_rollup(cohort_account_value(...))`, with far fewer rows shuffled.
    Payments of ineligible accounts may be passed in; the join drops them.
    `sizes` (cohort_date, cohort_size) may be passed when already computed,
    for instance as the new-user counts, which are the same numbers.
    """
    members = cohort_accounts(milestones, rng)
    longest = max(horizons)
    # Every payments row has at least one checkout; saying so keeps this read
    # of the payments identical to the panel's, so Spark shares one shuffle.
    payer_rows = (
        payments.where(F.col("transactions") > 0)
        .select("account_id", "metric_date", "revenue")
        .join(members, "account_id", "inner")
        .where(F.col("metric_date").between(F.col("cohort_date"), F.date_add(F.col("cohort_date"), longest - 1)))
    )
    per_account = payer_rows.groupBy("account_id", "cohort_date").agg(*horizon_value_exprs(horizons))
    per_cohort = per_account.groupBy("cohort_date").agg(
        *[F.sum(f"d{n}_paid").cast("bigint").alias(f"cohort_d{n}_converted") for n in horizons],
        *[F.sum(f"d{n}_rev").alias(f"cohort_d{n}_revenue") for n in horizons],
    )
    if sizes is None:
        sizes = members.groupBy("cohort_date").agg(count_accounts(F.lit(True), approx).alias("cohort_size"))
    zero_money = F.lit(0).cast("decimal(38,2)")
    return sizes.join(per_cohort, "cohort_date", "left").select(
        "cohort_date",
        "cohort_size",
        *[
            F.coalesce(F.col(f"cohort_d{n}_converted"), F.lit(0).cast("bigint")).alias(f"cohort_d{n}_converted")
            for n in horizons
        ],
        *[F.coalesce(F.col(f"cohort_d{n}_revenue"), zero_money).alias(f"cohort_d{n}_revenue") for n in horizons],
    )


def cohort_horizon_curve(rollup: DataFrame, horizons: tuple[int, ...] = COHORT_HORIZONS) -> DataFrame:
    """One row per cohort day and horizon, with conversion rate and revenue per account."""
    points = F.array(
        *[
            F.struct(
                F.lit(n).alias("horizon"),
                F.col(f"cohort_d{n}_converted").alias("converted"),
                F.col(f"cohort_d{n}_revenue").alias("revenue"),
            )
            for n in horizons
        ]
    )
    long = rollup.select("cohort_date", "cohort_size", F.inline(points))
    return long.select(
        "cohort_date",
        "horizon",
        "cohort_size",
        "converted",
        "revenue",
        (F.col("converted").cast("double") / F.col("cohort_size").cast("double")).alias("conversion"),
        (F.col("revenue").cast("double") / F.col("cohort_size").cast("double")).alias("revenue_per_account"),
    )
