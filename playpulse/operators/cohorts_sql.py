"""Reference SQL (DuckDB) for first-play cohorts."""

from __future__ import annotations

from playpulse.operators.base_sql import with_base

# Per cohort account and horizon N: paid (revenue above 0) and revenue on days 0..N-1.
COHORT_VALUE_CTE = """
cav AS (
    SELECT m.account_id, m.first_login_dt AS cohort_date,
           CAST(coalesce(max(CASE WHEN p.metric_date - m.first_login_dt BETWEEN 0 AND 0 AND p.revenue > 0 THEN 1 END), 0) AS INTEGER) AS d1_paid,
           CAST(coalesce(max(CASE WHEN p.metric_date - m.first_login_dt BETWEEN 0 AND 6 AND p.revenue > 0 THEN 1 END), 0) AS INTEGER) AS d7_paid,
           CAST(coalesce(max(CASE WHEN p.metric_date - m.first_login_dt BETWEEN 0 AND 29 AND p.revenue > 0 THEN 1 END), 0) AS INTEGER) AS d30_paid,
           CAST(coalesce(max(CASE WHEN p.metric_date - m.first_login_dt BETWEEN 0 AND 59 AND p.revenue > 0 THEN 1 END), 0) AS INTEGER) AS d60_paid,
           CAST(coalesce(max(CASE WHEN p.metric_date - m.first_login_dt BETWEEN 0 AND 89 AND p.revenue > 0 THEN 1 END), 0) AS INTEGER) AS d90_paid,
           CAST(coalesce(sum(p.revenue) FILTER (WHERE p.metric_date - m.first_login_dt BETWEEN 0 AND 0), 0) AS DECIMAL(38,2)) AS d1_rev,
           CAST(coalesce(sum(p.revenue) FILTER (WHERE p.metric_date - m.first_login_dt BETWEEN 0 AND 6), 0) AS DECIMAL(38,2)) AS d7_rev,
           CAST(coalesce(sum(p.revenue) FILTER (WHERE p.metric_date - m.first_login_dt BETWEEN 0 AND 29), 0) AS DECIMAL(38,2)) AS d30_rev,
           CAST(coalesce(sum(p.revenue) FILTER (WHERE p.metric_date - m.first_login_dt BETWEEN 0 AND 59), 0) AS DECIMAL(38,2)) AS d60_rev,
           CAST(coalesce(sum(p.revenue) FILTER (WHERE p.metric_date - m.first_login_dt BETWEEN 0 AND 89), 0) AS DECIMAL(38,2)) AS d90_rev
    FROM ms m
    LEFT JOIN pay p ON p.account_id = m.account_id
    WHERE m.first_login_dt BETWEEN (SELECT s FROM params) AND (SELECT e FROM params)
    GROUP BY m.account_id, m.first_login_dt
),
cr AS (
    SELECT cohort_date, count(*) AS cohort_size,
           CAST(sum(d1_paid) AS BIGINT) AS cohort_d1_converted,
           CAST(sum(d7_paid) AS BIGINT) AS cohort_d7_converted,
           CAST(sum(d30_paid) AS BIGINT) AS cohort_d30_converted,
           CAST(sum(d60_paid) AS BIGINT) AS cohort_d60_converted,
           CAST(sum(d90_paid) AS BIGINT) AS cohort_d90_converted,
           CAST(sum(d1_rev) AS DECIMAL(38,2)) AS cohort_d1_revenue,
           CAST(sum(d7_rev) AS DECIMAL(38,2)) AS cohort_d7_revenue,
           CAST(sum(d30_rev) AS DECIMAL(38,2)) AS cohort_d30_revenue,
           CAST(sum(d60_rev) AS DECIMAL(38,2)) AS cohort_d60_revenue,
           CAST(sum(d90_rev) AS DECIMAL(38,2)) AS cohort_d90_revenue
    FROM cav GROUP BY cohort_date
)"""

COHORT_ACCOUNT_VALUE_SQL = with_base(
    f"WITH {COHORT_VALUE_CTE.strip()}\n"
    """SELECT account_id, cohort_date, d1_paid, d7_paid, d30_paid, d60_paid, d90_paid,
              d1_rev, d7_rev, d30_rev, d60_rev, d90_rev FROM cav"""
)

COHORT_ROLLUP_SQL = with_base(f"WITH {COHORT_VALUE_CTE.strip()}\nSELECT * FROM cr")

COHORT_HORIZON_CURVE_SQL = with_base(
    f"WITH {COHORT_VALUE_CTE.strip()},\n"
    """points AS (
           SELECT cohort_date, cohort_size,
                  unnest([
                      {'horizon': 1, 'converted': cohort_d1_converted, 'revenue': cohort_d1_revenue},
                      {'horizon': 7, 'converted': cohort_d7_converted, 'revenue': cohort_d7_revenue},
                      {'horizon': 30, 'converted': cohort_d30_converted, 'revenue': cohort_d30_revenue},
                      {'horizon': 60, 'converted': cohort_d60_converted, 'revenue': cohort_d60_revenue},
                      {'horizon': 90, 'converted': cohort_d90_converted, 'revenue': cohort_d90_revenue}
                  ]) AS p
           FROM cr
       )
       SELECT cohort_date, CAST(p.horizon AS INTEGER) AS horizon, cohort_size,
              p.converted AS converted, p.revenue AS revenue,
              CAST(p.converted AS DOUBLE) / cohort_size AS conversion,
              CAST(p.revenue AS DOUBLE) / cohort_size AS revenue_per_account
       FROM points"""
)
