"""Reference SQL (DuckDB) for the per-date metrics.

Distinct counts are written as COUNT(DISTINCT ...) over joins to the calendar,
rather than as sums of first appearances as in the Spark plan.
"""

from __future__ import annotations

from playpulse.operators.base_sql import with_base
from playpulse.operators.panel_sql import CALENDAR_TRAILING_CTE, with_wide

NEW_USERS_CTE = """
nu AS (
    SELECT first_login_dt AS metric_date, count(DISTINCT account_id) AS new_users
    FROM ms
    WHERE first_login_dt BETWEEN (SELECT s FROM params) AND (SELECT e FROM params)
    GROUP BY first_login_dt
)"""

NEW_USERS_BY_DATE_SQL = with_base(f"WITH {NEW_USERS_CTE.strip()}\nSELECT metric_date, new_users FROM nu")

NEW_CUSTOMERS_BY_DATE_SQL = with_base(
    """SELECT c.metric_date, count(DISTINCT p.account_id) AS new_customers
       FROM cal c LEFT JOIN panel p ON p.metric_date = c.metric_date AND p.first_purchase_date = c.metric_date
       GROUP BY c.metric_date"""
)

DAILY_REVENUE_SQL = with_base(
    """SELECT metric_date, CAST(sum(daily_revenue) AS DECIMAL(38,2)) AS daily_revenue,
              CAST(sum(daily_transactions) AS BIGINT) AS daily_transactions
       FROM panel GROUP BY metric_date"""
)

DAILY_ACTIVES_SQL = with_base(
    """SELECT metric_date,
              count(DISTINCT account_id) FILTER (WHERE is_active_today) AS daily_active_users,
              count(DISTINCT account_id) FILTER (WHERE is_active_customer_today) AS daily_active_customers,
              count(DISTINCT account_id) FILTER (WHERE paid_today) AS daily_payers
       FROM panel GROUP BY metric_date"""
)

# Period-to-date actives: distinct flagged accounts of the period dated on or before d.
PTD_CTES = """
ptd_week AS (
    SELECT c.metric_date,
           count(DISTINCT p.account_id) FILTER (WHERE p.is_active_today) AS weekly_active_users,
           count(DISTINCT p.account_id) FILTER (WHERE p.is_active_customer_today) AS weekly_active_customers,
           count(DISTINCT p.account_id) FILTER (WHERE p.paid_today) AS weekly_payers
    FROM cal c JOIN pw p ON p.week_start = c.week_start AND p.metric_date <= c.metric_date
    GROUP BY c.metric_date
),
ptd_month AS (
    SELECT c.metric_date,
           count(DISTINCT p.account_id) FILTER (WHERE p.is_active_today) AS monthly_active_users,
           count(DISTINCT p.account_id) FILTER (WHERE p.is_active_customer_today) AS monthly_active_customers,
           count(DISTINCT p.account_id) FILTER (WHERE p.paid_today) AS monthly_payers
    FROM cal c JOIN pw p ON p.month_start = c.month_start AND p.metric_date <= c.metric_date
    GROUP BY c.metric_date
),
ptd AS (
    SELECT w.metric_date, w.weekly_active_users, w.weekly_active_customers, w.weekly_payers,
           m.monthly_active_users, m.monthly_active_customers, m.monthly_payers
    FROM ptd_week w JOIN ptd_month m ON m.metric_date = w.metric_date
)"""

PERIOD_TO_DATE_ACTIVES_SQL = with_base(
    f"WITH {PTD_CTES.strip()}\n"
    """SELECT metric_date, weekly_active_users, weekly_active_customers, weekly_payers,
              monthly_active_users, monthly_active_customers, monthly_payers FROM ptd"""
)

# Accounts whose first flagged day of the period is the date, from per-period minima.
PERIOD_FIRST_COUNTS_SQL = with_wide(
    """, firsts AS (
           SELECT first_user AS d, 'wau' AS k FROM apw WHERE first_user IS NOT NULL
           UNION ALL SELECT first_cust, 'wac' FROM apw WHERE first_cust IS NOT NULL
           UNION ALL SELECT first_paid, 'wpp' FROM apw WHERE first_paid IS NOT NULL
           UNION ALL SELECT first_user, 'mau' FROM apm WHERE first_user IS NOT NULL
           UNION ALL SELECT first_cust, 'mac' FROM apm WHERE first_cust IS NOT NULL
           UNION ALL SELECT first_paid, 'mpp' FROM apm WHERE first_paid IS NOT NULL
       )
       SELECT c.metric_date,
              count(f.k) FILTER (WHERE f.k = 'wau') AS wau_incr,
              count(f.k) FILTER (WHERE f.k = 'wac') AS wac_incr,
              count(f.k) FILTER (WHERE f.k = 'wpp') AS wpp_incr,
              count(f.k) FILTER (WHERE f.k = 'mau') AS mau_incr,
              count(f.k) FILTER (WHERE f.k = 'mac') AS mac_incr,
              count(f.k) FILTER (WHERE f.k = 'mpp') AS mpp_incr,
              c.week_start, c.month_start
       FROM cal c LEFT JOIN firsts f ON f.d = c.metric_date
       GROUP BY c.metric_date, c.week_start, c.month_start"""
)

DAY_RETENTION_COUNTS_SQL = with_wide(
    """SELECT metric_date,
              count(*) FILTER (WHERE was_active_yesterday) AS prior_day_active_users,
              count(*) FILTER (WHERE was_active_yesterday AND is_active_today) AS d_over_d_returning_users,
              count(*) FILTER (WHERE was_active_customer_yesterday) AS prior_day_active_customers,
              count(*) FILTER (WHERE was_active_customer_yesterday AND is_active_customer_today)
                  AS d_over_d_returning_customers,
              count(*) FILTER (WHERE paid_yesterday) AS prior_day_payers,
              count(*) FILTER (WHERE paid_yesterday AND paid_today) AS d_over_d_returning_payers
       FROM wide GROUP BY metric_date"""
)

PERIOD_RETENTION_SELECT = """
              count(*) FILTER (WHERE was_active_last_week) AS prior_week_active_users,
              count(*) FILTER (WHERE was_active_last_week AND is_active_this_week) AS w_over_w_returning_users,
              count(*) FILTER (WHERE was_active_customer_last_week) AS prior_week_active_customers,
              count(*) FILTER (WHERE was_active_customer_last_week AND is_active_customer_this_week)
                  AS w_over_w_returning_customers,
              count(*) FILTER (WHERE paid_last_week) AS prior_week_payers,
              count(*) FILTER (WHERE paid_last_week AND paid_this_week) AS w_over_w_returning_payers,
              count(*) FILTER (WHERE was_active_last_month) AS prior_month_active_users,
              count(*) FILTER (WHERE was_active_last_month AND is_active_this_month) AS m_over_m_returning_users,
              count(*) FILTER (WHERE was_active_customer_last_month) AS prior_month_active_customers,
              count(*) FILTER (WHERE was_active_customer_last_month AND is_active_customer_this_month)
                  AS m_over_m_returning_customers,
              count(*) FILTER (WHERE paid_last_month) AS prior_month_payers,
              count(*) FILTER (WHERE paid_last_month AND paid_this_month) AS m_over_m_returning_payers"""

PERIOD_RETENTION_COUNTS_SQL = with_wide(
    f"SELECT metric_date, {PERIOD_RETENTION_SELECT.strip()}\nFROM wide GROUP BY metric_date"
)

ROLLING_REGULARS_SQL = with_wide(
    """SELECT metric_date,
              count(*) FILTER (WHERE is_d7_regular) AS d7_regulars,
              count(*) FILTER (WHERE is_d30_regular) AS d30_regulars
       FROM regs GROUP BY metric_date"""
)

PERIOD_REGULARS_SQL = with_wide(
    """SELECT metric_date,
              count(*) FILTER (WHERE is_weekly_regular) AS weekly_regulars,
              count(*) FILTER (WHERE is_monthly_regular) AS monthly_regulars
       FROM regs GROUP BY metric_date"""
)

# Calendar reading.
CALENDAR_DAY_RETENTION_SQL = with_base(
    """WITH dd AS (
           SELECT c.metric_date,
                  count(DISTINCT y.account_id) FILTER (WHERE y.is_active_today) AS prior_day_active_users,
                  count(DISTINCT y.account_id) FILTER (WHERE y.is_active_today AND t.is_active_today)
                      AS d_over_d_returning_users,
                  count(DISTINCT y.account_id) FILTER (WHERE y.is_active_customer_today) AS prior_day_active_customers,
                  count(DISTINCT y.account_id) FILTER (WHERE y.is_active_customer_today AND t.is_active_customer_today)
                      AS d_over_d_returning_customers,
                  count(DISTINCT y.account_id) FILTER (WHERE y.paid_today) AS prior_day_payers,
                  count(DISTINCT y.account_id) FILTER (WHERE y.paid_today AND t.paid_today) AS d_over_d_returning_payers
           FROM cal c
           LEFT JOIN panel y ON y.metric_date = c.metric_date - 1
           LEFT JOIN panel t ON t.account_id = y.account_id AND t.metric_date = c.metric_date
           GROUP BY c.metric_date
       )
       SELECT metric_date, prior_day_active_users, d_over_d_returning_users,
              prior_day_active_customers, d_over_d_returning_customers,
              prior_day_payers, d_over_d_returning_payers,
              CASE WHEN prior_day_active_users > 0 THEN d_over_d_returning_users / prior_day_active_users END
                  AS dod_retention,
              CASE WHEN prior_day_active_customers > 0
                   THEN d_over_d_returning_customers / prior_day_active_customers END AS dod_customer_retention,
              CASE WHEN prior_day_payers > 0 THEN d_over_d_returning_payers / prior_day_payers END
                  AS dod_payer_retention
       FROM dd"""
)

CALENDAR_PERIOD_RETENTION_SQL = with_base(
    """WITH flagged AS (
           SELECT DISTINCT account_id, 'week' AS grain, CAST(date_trunc('week', metric_date) AS DATE) AS period_start,
                  'users' AS pop, metric_date FROM panel WHERE is_active_today
           UNION ALL SELECT DISTINCT account_id, 'week', CAST(date_trunc('week', metric_date) AS DATE),
                  'customers', metric_date FROM panel WHERE is_active_customer_today
           UNION ALL SELECT DISTINCT account_id, 'week', CAST(date_trunc('week', metric_date) AS DATE),
                  'payers', metric_date FROM panel WHERE paid_today
           UNION ALL SELECT DISTINCT account_id, 'month', CAST(date_trunc('month', metric_date) AS DATE),
                  'users', metric_date FROM panel WHERE is_active_today
           UNION ALL SELECT DISTINCT account_id, 'month', CAST(date_trunc('month', metric_date) AS DATE),
                  'customers', metric_date FROM panel WHERE is_active_customer_today
           UNION ALL SELECT DISTINCT account_id, 'month', CAST(date_trunc('month', metric_date) AS DATE),
                  'payers', metric_date FROM panel WHERE paid_today
       ),
       prev_members AS (
           SELECT DISTINCT account_id, grain, pop,
                  CASE WHEN grain = 'week' THEN CAST(period_start + INTERVAL 7 DAY AS DATE)
                       ELSE CAST(period_start + INTERVAL 1 MONTH AS DATE) END AS next_start
           FROM flagged
       ),
       per_date AS (
           SELECT c.metric_date, c.g.grain AS grain, c.g.pop AS pop,
                  (SELECT count(*) FROM prev_members pm
                    WHERE pm.grain = c.g.grain AND pm.pop = c.g.pop
                      AND pm.next_start = CASE WHEN c.g.grain = 'week' THEN c.week_start ELSE c.month_start END) AS prior,
                  (SELECT count(DISTINCT f.account_id) FROM flagged f JOIN prev_members pm
                      ON pm.account_id = f.account_id AND pm.grain = f.grain AND pm.pop = f.pop
                     AND pm.next_start = f.period_start
                    WHERE f.grain = c.g.grain AND f.pop = c.g.pop
                      AND f.period_start = CASE WHEN c.g.grain = 'week' THEN c.week_start ELSE c.month_start END
                      AND f.metric_date <= c.metric_date) AS ret
           FROM (
               SELECT metric_date, week_start, month_start,
                      unnest([{'grain': 'week', 'pop': 'users'}, {'grain': 'week', 'pop': 'customers'},
                              {'grain': 'week', 'pop': 'payers'}, {'grain': 'month', 'pop': 'users'},
                              {'grain': 'month', 'pop': 'customers'}, {'grain': 'month', 'pop': 'payers'}]) AS g
               FROM cal
           ) c
       ),
       wide_pd AS (
           SELECT metric_date,
                  max(prior) FILTER (WHERE grain = 'week' AND pop = 'users') AS prior_week_active_users,
                  max(ret) FILTER (WHERE grain = 'week' AND pop = 'users') AS w_over_w_returning_users,
                  max(prior) FILTER (WHERE grain = 'week' AND pop = 'customers') AS prior_week_active_customers,
                  max(ret) FILTER (WHERE grain = 'week' AND pop = 'customers') AS w_over_w_returning_customers,
                  max(prior) FILTER (WHERE grain = 'week' AND pop = 'payers') AS prior_week_payers,
                  max(ret) FILTER (WHERE grain = 'week' AND pop = 'payers') AS w_over_w_returning_payers,
                  max(prior) FILTER (WHERE grain = 'month' AND pop = 'users') AS prior_month_active_users,
                  max(ret) FILTER (WHERE grain = 'month' AND pop = 'users') AS m_over_m_returning_users,
                  max(prior) FILTER (WHERE grain = 'month' AND pop = 'customers') AS prior_month_active_customers,
                  max(ret) FILTER (WHERE grain = 'month' AND pop = 'customers') AS m_over_m_returning_customers,
                  max(prior) FILTER (WHERE grain = 'month' AND pop = 'payers') AS prior_month_payers,
                  max(ret) FILTER (WHERE grain = 'month' AND pop = 'payers') AS m_over_m_returning_payers
           FROM per_date GROUP BY metric_date
       )
       SELECT metric_date,
              prior_week_active_users, w_over_w_returning_users,
              prior_week_active_customers, w_over_w_returning_customers,
              prior_week_payers, w_over_w_returning_payers,
              prior_month_active_users, m_over_m_returning_users,
              prior_month_active_customers, m_over_m_returning_customers,
              prior_month_payers, m_over_m_returning_payers,
              CASE WHEN prior_week_active_users > 0 THEN w_over_w_returning_users / prior_week_active_users END
                  AS wow_retention,
              CASE WHEN prior_week_active_customers > 0
                   THEN w_over_w_returning_customers / prior_week_active_customers END AS wow_customer_retention,
              CASE WHEN prior_week_payers > 0 THEN w_over_w_returning_payers / prior_week_payers END
                  AS wow_payer_retention,
              CASE WHEN prior_month_active_users > 0 THEN m_over_m_returning_users / prior_month_active_users END
                  AS mom_retention,
              CASE WHEN prior_month_active_customers > 0
                   THEN m_over_m_returning_customers / prior_month_active_customers END AS mom_customer_retention,
              CASE WHEN prior_month_payers > 0 THEN m_over_m_returning_payers / prior_month_payers END
                  AS mom_payer_retention
       FROM wide_pd"""
)

CALENDAR_ROLLING_REGULARS_SQL = with_base(
    f"WITH {CALENDAR_TRAILING_CTE.strip()}\n"
    """SELECT metric_date,
              count(*) FILTER (WHERE active_days_last_7 >= 6 AND metric_date - first_login_dt >= 6) AS d7_regulars,
              count(*) FILTER (WHERE active_days_last_30 >= 23 AND metric_date - first_login_dt >= 29) AS d30_regulars
       FROM ctrail GROUP BY metric_date"""
)
