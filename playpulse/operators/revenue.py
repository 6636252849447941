"""Revenue of whole months: what was counted twice, and what young cohorts will still bring."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playpulse.functions.counting import ratio
from playpulse.functions.dates import month_start
from playpulse.params import ReportRange

MONTHLY_HORIZONS = (7, 30, 90)
FORECAST_DAYS = 90


def revenue_reconciliation(priced: DataFrame) -> DataFrame:
    """Reported against net revenue per month: all priced checkouts, and each request once.

    Repeated deliveries are equal rows, so partial aggregation merges them before the only large shuffle, however
    often one purchase was delivered.
    """
    requests = priced.groupBy("request_id").agg(
        F.min(month_start("metric_date")).alias("month"),
        F.count(F.lit(1)).alias("deliveries"),
        F.min("dollar_amount").alias("amount"),
        F.sum("dollar_amount").alias("reported"),
    )
    money = "decimal(38,2)"
    monthly = requests.groupBy("month").agg(
        F.sum("deliveries").alias("reported_checkouts"),
        F.count(F.lit(1)).alias("net_checkouts"),
        F.sum("reported").cast(money).alias("reported_revenue"),
        F.sum("amount").cast(money).alias("net_revenue"),
    )
    return monthly.withColumn("overstated_revenue", (F.col("reported_revenue") - F.col("net_revenue")).cast(money))


def cohort_revenue_by_month(rollup: DataFrame, horizons: tuple[int, ...] = MONTHLY_HORIZONS) -> DataFrame:
    """Daily first-play cohorts (see `cohort_rollup`) added up by calendar month, with rates over all accounts."""
    sums = [F.sum("cohort_size").alias("cohort_size")]
    columns = ["cohort_month", "cohort_size"]
    for n in horizons:
        converted, revenue = f"cohort_d{n}_converted", f"cohort_d{n}_revenue"
        sums += [F.sum(converted).alias(converted), F.sum(revenue).cast("decimal(38,2)").alias(revenue)]
        columns += [
            converted,
            ratio(converted, "cohort_size").alias(f"cohort_d{n}_conversion"),
            revenue,
            ratio(revenue, "cohort_size").alias(f"cohort_d{n}_revenue_per_account"),
        ]
    return rollup.groupBy(month_start("cohort_date").alias("cohort_month")).agg(*sums).select(*columns)


def cohort_revenue_forecast(
    milestones: DataFrame, payments: DataFrame, session_days: DataFrame, rng: ReportRange, days: int = FORECAST_DAYS
) -> DataFrame:
    """Revenue of first-play months at `days` days of age, forecast from how older accounts' revenue built up.

    An account's age counts up to the latest session day, and to `days` at most. The build-up curve is the share of their
    `days`-day revenue that accounts of full age had at each age. Accounts of one month and age share one
    factor, so after the join with the payments only sums per month, age and day remain.
    """
    latest = session_days.agg(F.max("metric_date")).scalar()
    members = (
        milestones.where(F.col("first_login_dt") >= F.lit(rng.start))
        .select("account_id", F.col("first_login_dt").alias("cohort_date"), latest.alias("latest"))
        .where("cohort_date <= latest")
        .select(
            "account_id",
            "cohort_date",
            month_start("cohort_date").alias("cohort_month"),
            F.least(F.datediff("latest", "cohort_date") + 1, F.lit(days)).alias("age"),
        )
    )
    day = F.datediff("metric_date", "cohort_date") + 1
    paid = (
        payments.join(members, "account_id")
        .select("cohort_month", "age", day.alias("day"), "revenue")
        .where("day BETWEEN 1 AND age")
        .groupBy("cohort_month", "age", "day")
        .agg(F.sum("revenue").alias("revenue"))
    )
    # Revenue of a day counts for the curve at that day and at all later ones.
    built = (
        paid.where(F.col("age") == days)
        .select(F.explode(F.sequence("day", F.lit(days))).alias("age"), "revenue")
        .groupBy("age")
        .agg(F.sum("revenue").cast("double").alias("built"))
    )
    total = paid.where(F.col("age") == days).agg(F.sum("revenue").cast("double")).scalar()
    observed = paid.groupBy("cohort_month", "age").agg(F.sum("revenue").alias("observed"))
    ages = members.groupBy("cohort_month", "age").agg(F.count(F.lit(1)).alias("accounts"))
    joined = ages.join(observed, ["cohort_month", "age"], "left").join(built, "age", "left").withColumn("total", total)
    seen = F.coalesce("observed", F.lit(0).cast("decimal(38,2)"))
    share = F.when(F.col("age") == days, F.lit(1.0)).otherwise(F.when(F.col("built") > 0, F.col("built") / F.col("total")))
    months = joined.groupBy("cohort_month").agg(
        F.sum("accounts").alias("cohort_size"),
        (F.min("age") == days).alias("complete"),
        F.sum(seen).cast("decimal(38,2)").alias("observed_revenue"),
        F.when(F.count_if(share.isNull()) == 0, F.sum(seen.cast("double") / share)).alias("forecast_d90_revenue"),
    )
    return months.withColumn("forecast_revenue_per_account", F.col("forecast_d90_revenue") / F.col("cohort_size"))
