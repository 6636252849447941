"""Per-date metrics over the account-day panel.

Each metric is a list of aggregate expressions, so the full daily report
computes all of them in one `groupBy('metric_date')`: Spark aggregates
partially in every task and shuffles one row per date and task. Period-to-date
actives are running sums over that small per-date result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playpulse.functions.counting import account_sketch, count_accounts, ratio, sketched_count
from playpulse.functions.dates import date_in_range, month_start, week_start
from playpulse.operators import panel as P
from playpulse.params import ReportRange

def by_date(df: DataFrame, exprs: list[Column]) -> DataFrame:
    return df.groupBy("metric_date").agg(*exprs)


def new_users_by_date(milestones: DataFrame, rng: ReportRange, approx: bool = False) -> DataFrame:
    """Eligible accounts per lifetime first-play date from S to E, with or without sessions."""
    return (
        milestones.where(date_in_range("first_login_dt", rng.start, rng.end))
        .groupBy(F.col("first_login_dt").alias("metric_date"))
        .agg(count_accounts(F.lit(True), approx).alias("new_users"))
    )


def new_customer_exprs() -> list[Column]:
    return [
        count_accounts(F.col("first_purchase_date") == F.col("metric_date")).alias("new_customers")
    ]


def revenue_exprs() -> list[Column]:
    return [
        F.sum("daily_revenue").alias("daily_revenue"),
        F.sum("daily_transactions").alias("daily_transactions"),
    ]


def daily_active_exprs() -> list[Column]:
    return [
        count_accounts(F.col("is_active_today")).alias("daily_active_users"),
        count_accounts(F.col("is_active_customer_today")).alias("daily_active_customers"),
        count_accounts(F.col("paid_today")).alias("daily_payers"),
    ]


# (population, flag today, flag on the previous row, prior column, returning column)
DAY_RETENTION = (
    ("users", "is_active_today", "was_active_yesterday", "prior_day_active_users", "d_over_d_returning_users"),
    ("customers", "is_active_customer_today", "was_active_customer_yesterday", "prior_day_active_customers", "d_over_d_returning_customers"),
    ("payers", "paid_today", "paid_yesterday", "prior_day_payers", "d_over_d_returning_payers"),
)


def day_retention_exprs() -> list[Column]:
    out = []
    for _, today, before, prior, returning in DAY_RETENTION:
        out.append(count_accounts(F.col(before)).alias(prior))
        out.append(count_accounts(F.col(before) & F.col(today)).alias(returning))
    return out


def period_retention_spec(grain: str) -> tuple:
    """(prior flag, flag so far this period, prior column, returning column) per population."""
    letter = grain[0]
    return (
        (f"was_active_last_{grain}", f"is_active_this_{grain}", f"prior_{grain}_active_users", f"{letter}_over_{letter}_returning_users"),
        (f"was_active_customer_last_{grain}", f"is_active_customer_this_{grain}", f"prior_{grain}_active_customers", f"{letter}_over_{letter}_returning_customers"),
        (f"paid_last_{grain}", f"paid_this_{grain}", f"prior_{grain}_payers", f"{letter}_over_{letter}_returning_payers"),
    )


def period_retention_exprs(grains: tuple[str, ...] = ("week", "month")) -> list[Column]:
    out = []
    for grain in grains:
        for before, so_far, prior, returning in period_retention_spec(grain):
            out.append(count_accounts(F.col(before)).alias(prior))
            out.append(count_accounts(F.col(before) & F.col(so_far)).alias(returning))
    return out


def rolling_regular_exprs() -> list[Column]:
    return [
        count_accounts(F.col("is_d7_regular")).alias("d7_regulars"),
        count_accounts(F.col("is_d30_regular")).alias("d30_regulars"),
    ]


def period_regular_exprs() -> list[Column]:
    return [
        count_accounts(F.col("is_weekly_regular")).alias("weekly_regulars"),
        count_accounts(F.col("is_monthly_regular")).alias("monthly_regulars"),
    ]


# Daily increments of the period-to-date actives: accounts whose first flagged
# day of the period is this date. (increment column, first-day column, running total)
PERIOD_INCREMENTS = (
    ("wau_incr", "first_user_active_in_week", "weekly_active_users", "week"),
    ("wac_incr", "first_cust_active_in_week", "weekly_active_customers", "week"),
    ("wpp_incr", "first_paid_in_week", "weekly_payers", "week"),
    ("mau_incr", "first_user_active_in_month", "monthly_active_users", "month"),
    ("mac_incr", "first_cust_active_in_month", "monthly_active_customers", "month"),
    ("mpp_incr", "first_paid_in_month", "monthly_payers", "month"),
)


def period_increment_exprs() -> list[Column]:
    return [
        count_accounts(F.col(first) == F.col("metric_date")).alias(incr)
        for incr, first, _, _ in PERIOD_INCREMENTS
    ]


def with_period_to_date_totals(per_date: DataFrame) -> DataFrame:
    """Running sums of the daily increments within each week and month.

    The input has one row per date, so these windows run over a table whose
    size is bounded by the calendar, not by the data.
    """
    per_date = per_date.withColumns(
        {"week_start": week_start("metric_date"), "month_start": month_start("metric_date")}
    )
    cols = {}
    for incr, _, total, grain in PERIOD_INCREMENTS:
        w = (
            Window.partitionBy(f"{grain}_start")
            .orderBy("metric_date")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        cols[total] = F.sum(incr).over(w)
    return per_date.withColumns(cols)


PERIOD_TO_DATE_COLUMNS = [total for _, _, total, _ in PERIOD_INCREMENTS]


# Per population: the flag that puts an account in it, its daily count, and its week- and month-to-date counts.
SKETCHED_ACTIVES = {
    "users": ("is_active_today", "daily_active_users", "weekly_active_users", "monthly_active_users"),
    "customers": ("is_active_customer_today", "daily_active_customers", "weekly_active_customers", "monthly_active_customers"),
    "payers": ("paid_today", "daily_payers", "weekly_payers", "monthly_payers"),
}


def active_sketch_exprs() -> list[Column]:
    """One sketch of the accounts of each population, from which the actives of any span of dates can be estimated."""
    return [account_sketch(F.col(flag)).alias(f"{name}_sketch") for name, (flag, *_) in SKETCHED_ACTIVES.items()]


def with_estimated_actives(per_date: DataFrame, to_date: bool = True) -> DataFrame:
    """Daily and, with `to_date`, week- and month-to-date actives from the sketches of each date.

    Uniting a period's sketches takes the place of finding every account's first day in the period. The counts so far never
    fall within a period, so neither do the estimates.
    """
    days, sofar = {}, {}
    dated = per_date.withColumns({"week_start": week_start("metric_date"), "month_start": month_start("metric_date")})
    for name, (_, daily, *totals) in SKETCHED_ACTIVES.items():
        sketch = f"{name}_sketch"
        days[daily] = sketched_count(F.col(sketch))
        for total, grain in zip(totals if to_date else (), ("week", "month")):
            period = Window.partitionBy(f"{grain}_start").orderBy("metric_date")
            period = period.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            days[total] = sketched_count(F.hll_union_agg(sketch).over(period))
            sofar[total] = F.max(total).over(period)
    return dated.withColumns(days).withColumns(sofar).drop(*[f"{name}_sketch" for name in SKETCHED_ACTIVES])


# ---------------------------------------------------------------------------
# Per-date queries, each computing only its own columns.
# ---------------------------------------------------------------------------


def new_customers_by_date(panel: DataFrame) -> DataFrame:
    return by_date(panel, new_customer_exprs())


def daily_revenue(panel: DataFrame) -> DataFrame:
    return by_date(panel, revenue_exprs())


def daily_actives(panel: DataFrame, approx: bool = False) -> DataFrame:
    if approx:
        daily = [daily for _, daily, *_ in SKETCHED_ACTIVES.values()]
        return with_estimated_actives(by_date(panel, active_sketch_exprs()), to_date=False).select("metric_date", *daily)
    return by_date(panel, daily_active_exprs())


def period_first_counts(panel: DataFrame) -> DataFrame:
    wide = P.with_first_day_in_period(panel)
    counts = by_date(wide, period_increment_exprs())
    return counts.select(
        "metric_date",
        *[incr for incr, _, _, _ in PERIOD_INCREMENTS],
        week_start("metric_date").alias("week_start"),
        month_start("metric_date").alias("month_start"),
    )


def period_to_date_actives(panel: DataFrame, approx: bool = False) -> DataFrame:
    if approx:
        return with_estimated_actives(by_date(panel, active_sketch_exprs())).select("metric_date", *PERIOD_TO_DATE_COLUMNS)
    wide = P.with_first_day_in_period(panel)
    counts = by_date(wide, period_increment_exprs())
    return with_period_to_date_totals(counts).select("metric_date", *PERIOD_TO_DATE_COLUMNS)


def day_retention_counts(panel: DataFrame) -> DataFrame:
    return by_date(P.with_previous_row_flags(panel), day_retention_exprs())


def period_retention_counts(panel: DataFrame) -> DataFrame:
    wide = P.with_periods(panel).withColumns({**P.period_to_date_columns(), **P.prior_period_columns()})
    return by_date(wide, period_retention_exprs())


def rolling_regulars(panel: DataFrame) -> DataFrame:
    return by_date(P.with_regular_flags(panel), rolling_regular_exprs())


def period_regulars(panel: DataFrame) -> DataFrame:
    return by_date(P.with_regular_flags(panel), period_regular_exprs())


# ---------------------------------------------------------------------------
# Calendar reading (opt-in): idle days and idle periods count as lost.
# ---------------------------------------------------------------------------


def _shift_dates(per_date: DataFrame, days: int) -> DataFrame:
    """The per-date table re-keyed `days` later, for looking a fixed distance back."""
    return per_date.withColumn("metric_date", F.date_add("metric_date", days))


def calendar_day_retention(panel: DataFrame) -> DataFrame:
    """Day-over-day retention where yesterday is the calendar day before.

    Prior on d is the number of accounts flagged on d - 1, read from the
    per-date table shifted by one day; returning is counted on d's rows from
    each account's flags of the day before. Both tables have one row per date.
    """
    wide = P.with_calendar_previous_day_flags(panel)
    exprs = []
    for _, today, before, _, returning in DAY_RETENTION:
        exprs.append(F.count_if(F.col(before) & F.col(today)).alias(returning))
    returning = by_date(wide, exprs)
    flagged = by_date(panel, [F.count_if(F.col(today)).alias(prior) for _, today, _, prior, _ in DAY_RETENTION])
    out = returning.join(_shift_dates(flagged, 1), "metric_date", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "metric_date",
        *[
            c
            for _, _, _, prior, ret in DAY_RETENTION
            for c in (F.coalesce(F.col(prior), zero).alias(prior), F.col(ret))
        ],
    ).select(
        "*",
        ratio("d_over_d_returning_users", "prior_day_active_users").alias("dod_retention"),
        ratio("d_over_d_returning_customers", "prior_day_active_customers").alias("dod_customer_retention"),
        ratio("d_over_d_returning_payers", "prior_day_payers").alias("dod_payer_retention"),
    )


# (population, first-day column prefix, prior-period flag prefix, column stem)
_CALENDAR_POPULATIONS = (
    ("users", "first_user_active_in", "was_active_last", "active_users"),
    ("customers", "first_cust_active_in", "was_active_customer_last", "active_customers"),
    ("payers", "first_paid_in", "paid_last", "payers"),
)


def calendar_period_retention(panel: DataFrame) -> DataFrame:
    """Week-over-week and month-over-month retention over everyone flagged last period.

    Per date, count accounts first flagged in the period on that date, and
    those among them flagged in the period before; running sums of the latter
    give the returning counts. The prior count is the previous period's
    distinct total, looked up in a per-period table shifted one period on.
    """
    wide = P.with_periods(panel).withColumns({**P.first_day_columns(), **P.prior_period_columns()})
    exprs = []
    for grain in ("week", "month"):
        for pop, first, last, _ in _CALENDAR_POPULATIONS:
            first_today = F.col(f"{first}_{grain}") == F.col("metric_date")
            exprs.append(F.count_if(first_today).alias(f"_new_{pop}_{grain}"))
            exprs.append(F.count_if(first_today & F.col(f"{last}_{grain}")).alias(f"_back_{pop}_{grain}"))
    out = by_date(wide, exprs).withColumns(
        {"week_start": week_start("metric_date"), "month_start": month_start("metric_date")}
    )
    cols = {}
    for grain in ("week", "month"):
        letter = grain[0]
        running = (
            Window.partitionBy(f"{grain}_start")
            .orderBy("metric_date")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        for pop, _, _, _ in _CALENDAR_POPULATIONS:
            cols[f"{letter}_over_{letter}_returning_{pop}"] = F.sum(f"_back_{pop}_{grain}").over(running)
    out = out.withColumns(cols)

    zero = F.lit(0).cast("bigint")
    for grain in ("week", "month"):
        totals = out.groupBy(f"{grain}_start").agg(
            *[F.sum(f"_new_{pop}_{grain}").alias(f"prior_{grain}_{stem}") for pop, _, _, stem in _CALENDAR_POPULATIONS]
        )
        following = F.date_add(f"{grain}_start", 7) if grain == "week" else F.add_months(f"{grain}_start", 1)
        totals = totals.withColumn(f"{grain}_start", following)
        out = out.join(totals, f"{grain}_start", "left").withColumns(
            {
                f"prior_{grain}_{stem}": F.coalesce(F.col(f"prior_{grain}_{stem}"), zero)
                for _, _, _, stem in _CALENDAR_POPULATIONS
            }
        )
    counts = []
    ratios = []
    for grain, r in (("week", "wow"), ("month", "mom")):
        letter = grain[0]
        for pop, _, _, stem in _CALENDAR_POPULATIONS:
            counts += [f"prior_{grain}_{stem}", f"{letter}_over_{letter}_returning_{pop}"]
        ratios.append(ratio(f"{letter}_over_{letter}_returning_users", f"prior_{grain}_active_users").alias(f"{r}_retention"))
        ratios.append(ratio(f"{letter}_over_{letter}_returning_customers", f"prior_{grain}_active_customers").alias(f"{r}_customer_retention"))
        ratios.append(ratio(f"{letter}_over_{letter}_returning_payers", f"prior_{grain}_payers").alias(f"{r}_payer_retention"))
    return out.select("metric_date", *counts, *ratios)


def calendar_rolling_regulars(panel: DataFrame) -> DataFrame:
    """7-day and 30-day regulars over calendar days instead of panel rows."""
    wide = P.with_calendar_trailing_active_days(panel)
    tenure = F.datediff(F.col("metric_date"), F.col("first_login_dt"))
    exprs = []
    for name, (n, min_rows, min_days) in P.ROLLING_RULES.items():
        rule = (F.col(f"active_days_last_{n}") >= min_rows) & (tenure >= min_days)
        exprs.append(F.count_if(F.coalesce(rule, F.lit(False))).alias(f"{name}_regulars"))
    return by_date(wide, exprs)
