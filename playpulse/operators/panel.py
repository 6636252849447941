"""The account-day panel and the per-account window columns built on it.

The panel has one row per account and date with a session or an accepted
checkout. Every window here is partitioned by account (alone or with a
period), so once the panel is hash-partitioned by account all of them run
without another shuffle; Spark only adds local sorts. An account has at most
one row per date, so even the busiest account holds no more rows than there
are days in the range, and no window partition is skewed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playpulse.functions.dates import GRAINS, day_number, days_in_month, month_start, period_index, week_start
from playpulse.operators.spreading import spread

PANEL_COLUMNS = (
    "account_id",
    "metric_date",
    "first_login_dt",
    "first_purchase_date",
    "daily_revenue",
    "daily_transactions",
    "is_active_today",
    "paid_today",
    "is_active_customer_today",
)


def account_day_panel(
    session_days: DataFrame, payments: DataFrame, milestones: DataFrame, parts: int | None = None
) -> DataFrame:
    """One state row per account and day with a session or a purchase.

    The inner join with the milestones keeps eligible accounts only, so
    session days and payments of all accounts may be passed in; the result is
    the same as filtering them first, with one join fewer. `parts` is the number from
    `spreading.parts_for`; the windows on the panel then run on as many parts.
    """
    activity = session_days.select("account_id", "metric_date", F.lit(True).alias("_has_session"))
    spine = activity.join(
        payments.select("account_id", "metric_date", "revenue", "transactions"),
        ["account_id", "metric_date"],
        "full_outer",
    )
    joined = spread(spine, parts, "account_id").join(spread(milestones, parts, "account_id"), "account_id", "inner")
    active = F.coalesce(F.col("_has_session"), F.lit(False))
    revenue = F.coalesce(F.col("revenue"), F.lit(0).cast("decimal(28,2)"))
    panel = joined.select(
        "account_id",
        "metric_date",
        "first_login_dt",
        "first_purchase_date",
        revenue.alias("daily_revenue"),
        F.coalesce(F.col("transactions"), F.lit(0).cast("bigint")).alias("daily_transactions"),
        active.alias("is_active_today"),
        (revenue > 0).alias("paid_today"),
        (
            active
            & F.col("first_purchase_date").isNotNull()
            & (F.col("first_purchase_date") <= F.col("metric_date"))
        ).alias("is_active_customer_today"),
    )
    return panel.select(*PANEL_COLUMNS)


def reporting_calendar(panel: DataFrame) -> DataFrame:
    """Every date with at least one panel row, with its Monday week and its month."""
    return (
        panel.select("metric_date")
        .distinct()
        .select("metric_date", week_start("metric_date").alias("week_start"), month_start("metric_date").alias("month_start"))
    )


def with_periods(panel: DataFrame) -> DataFrame:
    if "week_start" in panel.columns:
        return panel
    return panel.withColumns(
        {"week_start": week_start("metric_date"), "month_start": month_start("metric_date")}
    )


# ---------------------------------------------------------------------------
# Row-based windows, the default reading.
# ---------------------------------------------------------------------------


def _by_account() -> Window:
    return Window.partitionBy("account_id").orderBy("metric_date")


PREVIOUS_ROW_COLUMNS = {
    "is_active_today": "was_active_yesterday",
    "paid_today": "paid_yesterday",
    "is_active_customer_today": "was_active_customer_yesterday",
}


def previous_row_columns() -> dict[str, Column]:
    """Flags of the account's previous panel row, however long ago; false on its first row."""
    return {out: F.lag(flag, 1, False).over(_by_account()) for flag, out in PREVIOUS_ROW_COLUMNS.items()}


def with_previous_row_flags(panel: DataFrame) -> DataFrame:
    return panel.withColumns(previous_row_columns())


def previous_row_flags(panel: DataFrame) -> DataFrame:
    return with_previous_row_flags(panel).select("account_id", "metric_date", *PREVIOUS_ROW_COLUMNS.values())


def _to_date_columns(grain: str) -> dict[str, str]:
    return {
        "is_active_today": f"is_active_this_{grain}",
        "paid_today": f"paid_this_{grain}",
        "is_active_customer_today": f"is_active_customer_this_{grain}",
    }


def _period_window(grain: str) -> Window:
    return Window.partitionBy("account_id", f"{grain}_start").orderBy("metric_date")


def period_to_date_columns() -> dict[str, Column]:
    """Whether each flag was set on some row of the account's week or month so far."""
    cols = {}
    for grain in GRAINS:
        w = _period_window(grain).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        for flag, out in _to_date_columns(grain).items():
            cols[out] = F.max(flag).over(w)
    return cols


def with_period_to_date_flags(panel: DataFrame) -> DataFrame:
    return with_periods(panel).withColumns(period_to_date_columns())


def period_to_date_flags(panel: DataFrame) -> DataFrame:
    return with_period_to_date_flags(panel).select(
        "account_id", "metric_date", *_to_date_columns("week").values(), *_to_date_columns("month").values()
    )


def _first_day_columns(grain: str) -> dict[str, str]:
    return {
        "is_active_today": f"first_user_active_in_{grain}",
        "is_active_customer_today": f"first_cust_active_in_{grain}",
        "paid_today": f"first_paid_in_{grain}",
    }


def _whole_period(grain: str) -> Window:
    return _period_window(grain).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def first_day_columns() -> dict[str, Column]:
    """First date in the whole week / month on which each flag is set, or NULL."""
    cols = {}
    for grain in GRAINS:
        for flag, out in _first_day_columns(grain).items():
            cols[out] = F.min(F.when(F.col(flag), F.col("metric_date"))).over(_whole_period(grain))
    return cols


def with_first_day_in_period(panel: DataFrame) -> DataFrame:
    return with_periods(panel).withColumns(first_day_columns())


def first_day_in_period(panel: DataFrame) -> DataFrame:
    return with_first_day_in_period(panel).select(
        "account_id", "metric_date", *_first_day_columns("week").values(), *_first_day_columns("month").values()
    )


def trailing_active_columns(lengths: tuple[int, ...] = (7, 30)) -> dict[str, Column]:
    """Session days among the account's last N panel rows, this one included."""
    return {
        f"active_days_last_{n}": F.count_if(F.col("is_active_today")).over(
            _by_account().rowsBetween(1 - n, Window.currentRow)
        )
        for n in lengths
    }


def with_trailing_active_days(panel: DataFrame, lengths: tuple[int, ...] = (7, 30)) -> DataFrame:
    return panel.withColumns(trailing_active_columns(lengths))


def trailing_active_days(panel: DataFrame) -> DataFrame:
    return with_trailing_active_days(panel).select(
        "account_id", "metric_date", "active_days_last_7", "active_days_last_30"
    )


def period_active_columns() -> dict[str, Column]:
    """Session days in the whole week and month (later days included) and the month length."""
    return {
        "active_days_in_week": F.count_if(F.col("is_active_today")).over(_whole_period("week")),
        "active_days_in_month": F.count_if(F.col("is_active_today")).over(_whole_period("month")),
        "days_in_month": days_in_month("metric_date"),
    }


def with_period_active_days(panel: DataFrame) -> DataFrame:
    return with_periods(panel).withColumns(period_active_columns())


def period_active_days(panel: DataFrame) -> DataFrame:
    return with_period_active_days(panel).select(
        "account_id", "metric_date", "active_days_in_week", "active_days_in_month", "days_in_month"
    )


# Regular-player rules: (trailing length, minimum active rows, minimum days since first play).
ROLLING_RULES = {"d7": (7, 6, 6), "d30": (30, 23, 29)}
WEEKLY_MIN_ACTIVE_DAYS = 6
MONTHLY_ACTIVE_SHARE = 0.75


def regular_flag_columns() -> dict[str, Column]:
    """The four regular-player rules over the trailing and whole-period counts."""
    tenure = F.datediff(F.col("metric_date"), F.col("first_login_dt"))
    cols = {}
    for name, (n, min_rows, min_days) in ROLLING_RULES.items():
        cols[f"is_{name}_regular"] = F.coalesce(
            (F.col(f"active_days_last_{n}") >= min_rows) & (tenure >= min_days), F.lit(False)
        )
    cols["is_weekly_regular"] = F.coalesce(
        (F.col("active_days_in_week") >= WEEKLY_MIN_ACTIVE_DAYS) & (F.col("first_login_dt") < F.col("week_start")),
        F.lit(False),
    )
    month_threshold = F.ceil(F.col("days_in_month") * F.lit(MONTHLY_ACTIVE_SHARE))
    cols["is_monthly_regular"] = F.coalesce(
        (F.col("active_days_in_month") >= month_threshold) & (F.col("first_login_dt") < F.col("month_start")),
        F.lit(False),
    )
    return cols


def with_regular_flags(panel: DataFrame) -> DataFrame:
    windows = {**trailing_active_columns(), **period_active_columns()}
    return with_periods(panel).withColumns(windows).withColumns(regular_flag_columns())


def account_regular_flags(panel: DataFrame) -> DataFrame:
    return with_regular_flags(panel).select(
        "account_id", "metric_date", "is_d7_regular", "is_d30_regular", "is_weekly_regular", "is_monthly_regular"
    )


# ---------------------------------------------------------------------------
# Calendar periods.
# ---------------------------------------------------------------------------


def account_period_flags(panel: DataFrame) -> DataFrame:
    """Per account and week or month with a panel row: was each flag ever set in it."""
    panel = with_periods(panel)
    out = None
    for grain in GRAINS:
        part = panel.groupBy("account_id", F.col(f"{grain}_start").alias("period_start")).agg(
            F.max("is_active_today").alias("was_active"),
            F.max("paid_today").alias("paid"),
            F.max("is_active_customer_today").alias("was_active_customer"),
        )
        part = part.select("account_id", F.lit(grain).alias("grain"), "period_start", "was_active", "paid", "was_active_customer")
        out = part if out is None else out.unionByName(part)
    return out


def _prior_columns(grain: str) -> dict[str, str]:
    return {
        "is_active_today": f"was_active_last_{grain}",
        "paid_today": f"paid_last_{grain}",
        "is_active_customer_today": f"was_active_customer_last_{grain}",
    }


def prior_period_columns() -> dict[str, Column]:
    """Whether each flag was set in the immediately preceding week and month.

    A range frame one period back over a consecutive period index reads the
    previous period's rows directly, so no self-join is needed; an idle
    previous period gives an empty frame and false.
    """
    cols = {}
    for grain in GRAINS:
        w = Window.partitionBy("account_id").orderBy(period_index("metric_date", grain)).rangeBetween(-1, -1)
        for flag, out in _prior_columns(grain).items():
            cols[out] = F.coalesce(F.max(flag).over(w), F.lit(False))
    return cols


def with_prior_period_flags(panel: DataFrame) -> DataFrame:
    return panel.withColumns(prior_period_columns())


def prior_period_flags(panel: DataFrame) -> DataFrame:
    return with_prior_period_flags(panel).select(
        "account_id", "metric_date", *_prior_columns("week").values(), *_prior_columns("month").values()
    )


# ---------------------------------------------------------------------------
# Calendar-day windows: the opt-in reading in which idle days count as inactive.
# ---------------------------------------------------------------------------

def _by_account_day() -> Window:
    return Window.partitionBy("account_id").orderBy(day_number("metric_date"))


def with_calendar_previous_day_flags(panel: DataFrame) -> DataFrame:
    """Flags of the account's row dated exactly one day earlier; false when there is none."""
    w = _by_account_day().rangeBetween(-1, -1)
    return panel.withColumns(
        {out: F.coalesce(F.max(flag).over(w), F.lit(False)) for flag, out in PREVIOUS_ROW_COLUMNS.items()}
    )


def calendar_previous_day_flags(panel: DataFrame) -> DataFrame:
    return with_calendar_previous_day_flags(panel).select(
        "account_id", "metric_date", *PREVIOUS_ROW_COLUMNS.values()
    )


def with_calendar_trailing_active_days(panel: DataFrame, lengths: tuple[int, ...] = (7, 30)) -> DataFrame:
    """Session days among the last N calendar days, this one included."""
    return panel.withColumns(
        {
            f"active_days_last_{n}": F.count_if(F.col("is_active_today")).over(
                _by_account_day().rangeBetween(1 - n, 0)
            )
            for n in lengths
        }
    )


def calendar_trailing_active_days(panel: DataFrame) -> DataFrame:
    return with_calendar_trailing_active_days(panel).select(
        "account_id", "metric_date", "active_days_last_7", "active_days_last_30"
    )


def enrich_panel(panel: DataFrame) -> DataFrame:
    """The panel with every default-reading window column the daily report needs.

    All window columns are added in one projection, so Spark evaluates them
    as one Window operator per distinct window specification (five: by
    account and date, by account-week, by account-month, and one period back
    for weeks and months), each after a local sort, on the panel's single
    partitioning by account.
    """
    windows = {
        **previous_row_columns(),
        **trailing_active_columns(),
        **period_to_date_columns(),
        **first_day_columns(),
        **period_active_columns(),
        **prior_period_columns(),
    }
    return with_periods(panel).withColumns(windows).withColumns(regular_flag_columns())
