"""Reference SQL (DuckDB) for the per-account-day window columns.

Windows are replaced by self-joins on each account's row number and by
lookups on the panel itself.
"""

from __future__ import annotations

from playpulse.operators.base_sql import with_base

# Per account-day: every window column of the default (row-based) reading.
WIDE_CTES = """
prev AS (
    SELECT a.account_id, a.metric_date,
           coalesce(b.is_active_today, false) AS was_active_yesterday,
           coalesce(b.paid_today, false) AS paid_yesterday,
           coalesce(b.is_active_customer_today, false) AS was_active_customer_yesterday
    FROM pw a LEFT JOIN pw b ON b.account_id = a.account_id AND b.rn = a.rn - 1
),
ptd_w AS (
    SELECT a.account_id, a.metric_date,
           bool_or(b.is_active_today) AS is_active_this_week,
           bool_or(b.paid_today) AS paid_this_week,
           bool_or(b.is_active_customer_today) AS is_active_customer_this_week
    FROM pw a JOIN pw b
      ON b.account_id = a.account_id AND b.week_start = a.week_start AND b.metric_date <= a.metric_date
    GROUP BY a.account_id, a.metric_date
),
ptd_m AS (
    SELECT a.account_id, a.metric_date,
           bool_or(b.is_active_today) AS is_active_this_month,
           bool_or(b.paid_today) AS paid_this_month,
           bool_or(b.is_active_customer_today) AS is_active_customer_this_month
    FROM pw a JOIN pw b
      ON b.account_id = a.account_id AND b.month_start = a.month_start AND b.metric_date <= a.metric_date
    GROUP BY a.account_id, a.metric_date
),
apw AS (
    SELECT account_id, week_start AS period_start,
           min(metric_date) FILTER (WHERE is_active_today) AS first_user,
           min(metric_date) FILTER (WHERE is_active_customer_today) AS first_cust,
           min(metric_date) FILTER (WHERE paid_today) AS first_paid,
           count(*) FILTER (WHERE is_active_today) AS active_days
    FROM pw GROUP BY account_id, week_start
),
apm AS (
    SELECT account_id, month_start AS period_start,
           min(metric_date) FILTER (WHERE is_active_today) AS first_user,
           min(metric_date) FILTER (WHERE is_active_customer_today) AS first_cust,
           min(metric_date) FILTER (WHERE paid_today) AS first_paid,
           count(*) FILTER (WHERE is_active_today) AS active_days
    FROM pw GROUP BY account_id, month_start
),
trail AS (
    SELECT a.account_id, a.metric_date,
           count(*) FILTER (WHERE b.is_active_today AND b.rn > a.rn - 7) AS active_days_last_7,
           count(*) FILTER (WHERE b.is_active_today) AS active_days_last_30
    FROM pw a JOIN pw b ON b.account_id = a.account_id AND b.rn BETWEEN a.rn - 29 AND a.rn
    GROUP BY a.account_id, a.metric_date
),
wide AS (
    SELECT a.account_id, a.metric_date, a.first_login_dt, a.first_purchase_date, a.daily_revenue,
           a.daily_transactions, a.is_active_today, a.paid_today, a.is_active_customer_today,
           a.week_start, a.month_start,
           pv.was_active_yesterday, pv.paid_yesterday, pv.was_active_customer_yesterday,
           tw.is_active_this_week, tw.paid_this_week, tw.is_active_customer_this_week,
           tm.is_active_this_month, tm.paid_this_month, tm.is_active_customer_this_month,
           w.first_user AS first_user_active_in_week, w.first_cust AS first_cust_active_in_week,
           w.first_paid AS first_paid_in_week,
           m.first_user AS first_user_active_in_month, m.first_cust AS first_cust_active_in_month,
           m.first_paid AS first_paid_in_month,
           tr.active_days_last_7, tr.active_days_last_30,
           w.active_days AS active_days_in_week, m.active_days AS active_days_in_month,
           CAST(day(last_day(a.metric_date)) AS INTEGER) AS days_in_month,
           EXISTS (FROM pw b WHERE b.account_id = a.account_id AND b.is_active_today
                   AND b.week_start = a.week_start - 7) AS was_active_last_week,
           EXISTS (FROM pw b WHERE b.account_id = a.account_id AND b.paid_today
                   AND b.week_start = a.week_start - 7) AS paid_last_week,
           EXISTS (FROM pw b WHERE b.account_id = a.account_id AND b.is_active_customer_today
                   AND b.week_start = a.week_start - 7) AS was_active_customer_last_week,
           EXISTS (FROM pw b WHERE b.account_id = a.account_id AND b.is_active_today
                   AND b.month_start = CAST(a.month_start - INTERVAL 1 MONTH AS DATE)) AS was_active_last_month,
           EXISTS (FROM pw b WHERE b.account_id = a.account_id AND b.paid_today
                   AND b.month_start = CAST(a.month_start - INTERVAL 1 MONTH AS DATE)) AS paid_last_month,
           EXISTS (FROM pw b WHERE b.account_id = a.account_id AND b.is_active_customer_today
                   AND b.month_start = CAST(a.month_start - INTERVAL 1 MONTH AS DATE)) AS was_active_customer_last_month
    FROM pw a
    JOIN prev pv ON pv.account_id = a.account_id AND pv.metric_date = a.metric_date
    JOIN ptd_w tw ON tw.account_id = a.account_id AND tw.metric_date = a.metric_date
    JOIN ptd_m tm ON tm.account_id = a.account_id AND tm.metric_date = a.metric_date
    JOIN apw w ON w.account_id = a.account_id AND w.period_start = a.week_start
    JOIN apm m ON m.account_id = a.account_id AND m.period_start = a.month_start
    JOIN trail tr ON tr.account_id = a.account_id AND tr.metric_date = a.metric_date
),
regs AS (
    SELECT *,
           coalesce(active_days_last_7 >= 6 AND metric_date - first_login_dt >= 6, false) AS is_d7_regular,
           coalesce(active_days_last_30 >= 23 AND metric_date - first_login_dt >= 29, false) AS is_d30_regular,
           coalesce(active_days_in_week >= 6 AND first_login_dt < week_start, false) AS is_weekly_regular,
           coalesce(active_days_in_month >= ceil(days_in_month * 0.75) AND first_login_dt < month_start, false)
               AS is_monthly_regular
    FROM wide
)"""


def with_wide(select: str) -> str:
    return with_base(f"WITH {WIDE_CTES.strip()}\n{select}")


PREVIOUS_ROW_FLAGS_SQL = with_wide(
    "SELECT account_id, metric_date, was_active_yesterday, paid_yesterday, was_active_customer_yesterday FROM wide"
)

PERIOD_TO_DATE_FLAGS_SQL = with_wide(
    """SELECT account_id, metric_date, is_active_this_week, paid_this_week, is_active_customer_this_week,
              is_active_this_month, paid_this_month, is_active_customer_this_month FROM wide"""
)

FIRST_DAY_IN_PERIOD_SQL = with_wide(
    """SELECT account_id, metric_date, first_user_active_in_week, first_cust_active_in_week, first_paid_in_week,
              first_user_active_in_month, first_cust_active_in_month, first_paid_in_month FROM wide"""
)

TRAILING_ACTIVE_DAYS_SQL = with_wide(
    "SELECT account_id, metric_date, active_days_last_7, active_days_last_30 FROM wide"
)

PERIOD_ACTIVE_DAYS_SQL = with_wide(
    "SELECT account_id, metric_date, active_days_in_week, active_days_in_month, days_in_month FROM wide"
)

ACCOUNT_REGULAR_FLAGS_SQL = with_wide(
    "SELECT account_id, metric_date, is_d7_regular, is_d30_regular, is_weekly_regular, is_monthly_regular FROM regs"
)

PRIOR_PERIOD_FLAGS_SQL = with_wide(
    """SELECT account_id, metric_date, was_active_last_week, paid_last_week, was_active_customer_last_week,
              was_active_last_month, paid_last_month, was_active_customer_last_month FROM wide"""
)

# Calendar reading: the row dated exactly one day earlier, and calendar-day frames.
CALENDAR_PREVIOUS_DAY_FLAGS_SQL = with_base(
    """SELECT a.account_id, a.metric_date,
              coalesce(b.is_active_today, false) AS was_active_yesterday,
              coalesce(b.paid_today, false) AS paid_yesterday,
              coalesce(b.is_active_customer_today, false) AS was_active_customer_yesterday
       FROM panel a
       LEFT JOIN panel b ON b.account_id = a.account_id AND b.metric_date = a.metric_date - 1"""
)

CALENDAR_TRAILING_CTE = """
ctrail AS (
    SELECT a.account_id, a.metric_date, a.first_login_dt,
           count(*) FILTER (WHERE b.is_active_today AND b.metric_date >= a.metric_date - 6) AS active_days_last_7,
           count(*) FILTER (WHERE b.is_active_today) AS active_days_last_30
    FROM panel a JOIN panel b
      ON b.account_id = a.account_id AND b.metric_date BETWEEN a.metric_date - 29 AND a.metric_date
    GROUP BY a.account_id, a.metric_date, a.first_login_dt
)"""

CALENDAR_TRAILING_ACTIVE_DAYS_SQL = with_base(
    f"WITH {CALENDAR_TRAILING_CTE.strip()}\n"
    "SELECT account_id, metric_date, active_days_last_7, active_days_last_30 FROM ctrail"
)
