"""Report tables derived from the daily KPI table: summary, monthly rollups and chart data.

Every input here has one row per reporting date or per month, so these
operators are cheap; they stay DataFrames so nothing is collected to the
driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playpulse.functions.counting import ratio
from playpulse.functions.dates import month_start, week_start

# Columns of the daily KPI table, in order.
DAILY_KPI_COLUMNS = (
    "metric_date",
    "new_users",
    "new_customers",
    "daily_revenue",
    "daily_transactions",
    "daily_active_users",
    "prior_day_active_users",
    "d_over_d_returning_users",
    "daily_active_customers",
    "prior_day_active_customers",
    "d_over_d_returning_customers",
    "daily_payers",
    "prior_day_payers",
    "d_over_d_returning_payers",
    "weekly_active_users",
    "prior_week_active_users",
    "w_over_w_returning_users",
    "weekly_active_customers",
    "prior_week_active_customers",
    "w_over_w_returning_customers",
    "weekly_payers",
    "prior_week_payers",
    "w_over_w_returning_payers",
    "monthly_active_users",
    "prior_month_active_users",
    "m_over_m_returning_users",
    "monthly_active_customers",
    "prior_month_active_customers",
    "m_over_m_returning_customers",
    "monthly_payers",
    "prior_month_payers",
    "m_over_m_returning_payers",
    "d7_regulars",
    "d30_regulars",
    "weekly_regulars",
    "monthly_regulars",
    "cohort_size",
    "cohort_d1_converted",
    "cohort_d7_converted",
    "cohort_d30_converted",
    "cohort_d60_converted",
    "cohort_d90_converted",
    "cohort_d1_revenue",
    "cohort_d7_revenue",
    "cohort_d30_revenue",
    "cohort_d60_revenue",
    "cohort_d90_revenue",
)

# Summary columns carried over from the daily table, in the summary's order.
SUMMARY_BASE_COLUMNS = (
    "new_users",
    "new_customers",
    "daily_revenue",
    "daily_transactions",
    "daily_active_users",
    "daily_active_customers",
    "daily_payers",
    "prior_day_active_users",
    "d_over_d_returning_users",
    "prior_day_payers",
    "d_over_d_returning_payers",
    "prior_day_active_customers",
    "d_over_d_returning_customers",
    "weekly_active_users",
    "prior_week_active_users",
    "w_over_w_returning_users",
    "weekly_active_customers",
    "prior_week_active_customers",
    "w_over_w_returning_customers",
    "weekly_payers",
    "prior_week_payers",
    "w_over_w_returning_payers",
    "monthly_active_users",
    "prior_month_active_users",
    "m_over_m_returning_users",
    "monthly_active_customers",
    "prior_month_active_customers",
    "m_over_m_returning_customers",
    "monthly_payers",
    "prior_month_payers",
    "m_over_m_returning_payers",
    "d7_regulars",
    "d30_regulars",
    "weekly_regulars",
    "monthly_regulars",
    *DAILY_KPI_COLUMNS[36:],
)

# Retention ratio name -> (returning column, prior column).
RETENTION_RATIOS = {
    "dod_retention": ("d_over_d_returning_users", "prior_day_active_users"),
    "wow_retention": ("w_over_w_returning_users", "prior_week_active_users"),
    "mom_retention": ("m_over_m_returning_users", "prior_month_active_users"),
    "dod_payer_retention": ("d_over_d_returning_payers", "prior_day_payers"),
    "wow_payer_retention": ("w_over_w_returning_payers", "prior_week_payers"),
    "mom_payer_retention": ("m_over_m_returning_payers", "prior_month_payers"),
    "dod_customer_retention": ("d_over_d_returning_customers", "prior_day_active_customers"),
    "wow_customer_retention": ("w_over_w_returning_customers", "prior_week_active_customers"),
    "mom_customer_retention": ("m_over_m_returning_customers", "prior_month_active_customers"),
}

# Month-to-date running total -> daily column it sums.
MONTH_TO_DATE = {
    "monthly_new_users": "new_users",
    "monthly_new_customers": "new_customers",
    "monthly_revenue": "daily_revenue",
}

# Factors applied to the latest month's active customers and revenue per
# active customer in the run-rate matrix.
RUN_RATE_FACTORS = (0.8, 0.9, 1.0, 1.2, 1.4, 1.6)
MONTHS_PER_YEAR = 12


def retention_ratio_columns():
    return [ratio(ret, prior).alias(name) for name, (ret, prior) in RETENTION_RATIOS.items()]


def retention_ratios(daily: DataFrame) -> DataFrame:
    """Day, week and month retention for users, payers and customers; NULL on a 0 prior."""
    return daily.select("metric_date", *retention_ratio_columns())


def month_to_date_columns():
    running = (
        Window.partitionBy(month_start("metric_date"))
        .orderBy("metric_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return [F.sum(src).over(running).alias(name) for name, src in MONTH_TO_DATE.items()]


def month_to_date_totals(daily: DataFrame) -> DataFrame:
    """Running new users, new customers and revenue within each month (NULL until a value)."""
    return daily.select("metric_date", *month_to_date_columns())


def kpi_summary(daily: DataFrame) -> DataFrame:
    """The 62-column summary: period keys, the daily columns, nine ratios and month-to-date totals."""
    return daily.select(
        "metric_date",
        F.col("metric_date").cast("date").alias("metric_date_dt"),
        week_start("metric_date").alias("week_start"),
        month_start("metric_date").alias("month_start"),
        *SUMMARY_BASE_COLUMNS,
        *retention_ratio_columns(),
        *month_to_date_columns(),
    )


RETENTION_SERIES = (
    "dod_customer_retention",
    "wow_customer_retention",
    "mom_customer_retention",
    "dod_payer_retention",
    "wow_payer_retention",
    "mom_payer_retention",
)


def retention_series(summary: DataFrame, long: bool = False) -> DataFrame:
    """The six customer and payer retention series behind the retention charts.

    Wide by default (one column per series). With `long=True`, one row per
    date and series (`series`, `retention`), the shape most charting tools
    plot directly; NULL ratios stay NULL rows.
    """
    wide = summary.select("metric_date_dt", *RETENTION_SERIES)
    if not long:
        return wide
    return wide.unpivot("metric_date_dt", list(RETENTION_SERIES), "series", "retention")


MONTHLY_ROLLUP_COLUMNS = (
    "monthly_new_users",
    "monthly_new_customers",
    "monthly_payers",
    "monthly_active_users",
    "monthly_active_customers",
    "monthly_revenue",
)


def monthly_rollup(summary: DataFrame) -> DataFrame:
    """Per month, the maximum of each month-to-date series (its last value unless revenue dips)."""
    return (
        summary.groupBy(F.col("month_start").alias("month"))
        .agg(*[F.max(c).alias(c) for c in MONTHLY_ROLLUP_COLUMNS])
        .orderBy("month")
    )


def monthly_conversion(monthly: DataFrame) -> DataFrame:
    """First-time conversion (new customers per new user) and payers per active user."""
    return monthly.select(
        "month",
        "monthly_new_users",
        "monthly_new_customers",
        "monthly_payers",
        "monthly_active_users",
        ratio("monthly_new_customers", "monthly_new_users").alias("period_first_time_conversion"),
        ratio("monthly_payers", "monthly_active_users").alias("monthly_conversion"),
    )


def customer_share(monthly: DataFrame) -> DataFrame:
    """Share of monthly active users who are active customers."""
    return monthly.select(
        "month",
        F.col("monthly_active_customers").alias("mac"),
        F.col("monthly_active_users").alias("mau"),
        ratio("monthly_active_customers", "monthly_active_users").alias("customers_share"),
    )


def purchase_rate(monthly: DataFrame) -> DataFrame:
    """Payers per monthly active customer; can exceed 1 since payers need no session."""
    return monthly.select(
        "month",
        "monthly_payers",
        F.col("monthly_active_customers").alias("mac"),
        ratio("monthly_payers", "monthly_active_customers").alias("purchase_rate"),
    )


def cohort_conversion(summary: DataFrame, horizon: int = 7) -> DataFrame:
    """Converted share of each daily cohort on reporting dates that have a cohort."""
    converted = f"cohort_d{horizon}_converted"
    return summary.where(F.col("cohort_size").isNotNull()).select(
        F.col("metric_date_dt").alias("cohort_month"),
        "cohort_size",
        converted,
        ratio(converted, "cohort_size").alias(f"cohort_d{horizon}_conversion"),
    )


def run_rate_matrix(monthly: DataFrame, factors: tuple[float, ...] = RUN_RATE_FACTORS) -> DataFrame:
    """Annualized run rate for scaled MAC and ARPMAC values from the latest month.

    MAC values are de-duplicated after rounding to whole accounts; ARPMAC values
    are rounded to cents, half to even, one per factor. The grid is produced by
    exploding two arrays of the single latest-month row, so it never grows with
    the data; an empty input gives no rows.
    """
    latest = monthly.agg(
        F.max_by(F.struct("monthly_active_customers", "monthly_revenue"), "month").alias("m")
    ).where(F.col("m").isNotNull())
    mac0 = F.col("m.monthly_active_customers").cast("double")
    arpmac0 = F.col("m.monthly_revenue").cast("double") / F.greatest(mac0, F.lit(1.0))
    fs = F.array(*[F.lit(f) for f in factors])
    grid = latest.select(
        F.array_distinct(F.transform(fs, lambda f: F.bround(mac0 * f, 0))).alias("macs"),
        F.transform(fs, lambda f: F.bround(arpmac0 * f, 2)).alias("arps"),
    )
    grid = grid.select(F.explode("macs").alias("MAC"), "arps").select("MAC", F.explode("arps").alias("ARPMAC"))
    return grid.select("MAC", "ARPMAC", (F.col("MAC") * F.col("ARPMAC") * F.lit(MONTHS_PER_YEAR)).alias("AnnualRunRate"))


def view_row_counts(views: dict[str, DataFrame]) -> DataFrame:
    """Row count of each published view, one row per view."""
    out = None
    for name, df in views.items():
        part = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("view_name"), "rows")
        out = part if out is None else out.unionByName(part)
    return out


def control_totals(outputs: dict[str, DataFrame]) -> DataFrame:
    """Rows, first and last date and total revenue of each published output, for comparison with each other."""
    found = None
    for name, df in outputs.items():
        row = df.agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("metric_date").alias("first_date"),
            F.max("metric_date").alias("last_date"),
            F.sum("daily_revenue").cast("decimal(38,2)").alias("total_revenue"),
        ).select(F.lit(name).alias("output_name"), "*")
        found = row if found is None else found.unionByName(row)
    return found
