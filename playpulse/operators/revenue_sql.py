"""Reference SQL (DuckDB) for the monthly revenue reports."""

from __future__ import annotations

from playpulse.operators.base_sql import with_base

REVENUE_RECONCILIATION_SQL = with_base(
    """WITH dated AS (SELECT *, CAST(date_trunc('month', metric_date) AS DATE) AS month FROM priced),
       net AS (SELECT month, count(*) AS n, sum(dollar_amount) AS revenue
               FROM (SELECT DISTINCT month, request_id, dollar_amount FROM dated) GROUP BY month)
       SELECT month, count(*) AS reported_checkouts, any_value(n) AS net_checkouts,
              CAST(sum(dollar_amount) AS DECIMAL(38,2)) AS reported_revenue,
              CAST(any_value(revenue) AS DECIMAL(38,2)) AS net_revenue,
              CAST(sum(dollar_amount) - any_value(revenue) AS DECIMAL(38,2)) AS overstated_revenue
       FROM dated JOIN net USING (month) GROUP BY month"""
)


def _within(n: int) -> str:
    return f"""count(DISTINCT account_id) FILTER (revenue > 0 AND day < {n}) AS cohort_d{n}_converted,
        count(DISTINCT account_id) FILTER (revenue > 0 AND day < {n}) / count(DISTINCT account_id) AS cohort_d{n}_conversion,
        CAST(coalesce(sum(revenue) FILTER (day < {n}), 0) AS DECIMAL(38,2)) AS cohort_d{n}_revenue,
        CAST(coalesce(sum(revenue) FILTER (day < {n}), 0) AS DOUBLE) / count(DISTINCT account_id) AS cohort_d{n}_revenue_per_account"""


COHORT_REVENUE_BY_MONTH_SQL = with_base(
    f"""SELECT CAST(date_trunc('month', first_login_dt) AS DATE) AS cohort_month, count(DISTINCT account_id) AS cohort_size,
        {", ".join(_within(n) for n in (7, 30, 90))}
        FROM (SELECT ms.account_id, first_login_dt, revenue, date_diff('day', first_login_dt, metric_date) AS day
              FROM ms LEFT JOIN pay ON pay.account_id = ms.account_id AND metric_date >= first_login_dt
              WHERE first_login_dt BETWEEN (SELECT s FROM params) AND (SELECT e FROM params))
        GROUP BY 1"""
)

COHORT_REVENUE_FORECAST_SQL = with_base(
    """WITH latest AS (SELECT max(metric_date) AS a FROM sdays),
       members AS (
           SELECT account_id, first_login_dt AS c, least(90, date_diff('day', first_login_dt, a) + 1) AS age
           FROM ms, latest WHERE first_login_dt BETWEEN (SELECT s FROM params) AND a
       ),
       paid AS (
           SELECT account_id, age, date_diff('day', c, metric_date) + 1 AS day, revenue
           FROM members JOIN pay USING (account_id) WHERE metric_date >= c AND metric_date < c + CAST(age AS INTEGER)
       ),
       shares AS (
           SELECT age, CASE WHEN age = 90 THEN 1 ELSE (SELECT sum(revenue) FILTER (day <= m.age) / sum(revenue) FROM paid WHERE paid.age = 90) END AS share
           FROM (SELECT DISTINCT age FROM members) m
       ),
       accounts AS (
           SELECT m.*, coalesce((SELECT sum(revenue) FROM paid p WHERE p.account_id = m.account_id), 0) AS r, share
           FROM members m JOIN shares USING (age)
       )
       SELECT CAST(date_trunc('month', c) AS DATE) AS cohort_month, count(*) AS cohort_size, min(age) = 90 AS complete,
              CAST(sum(r) AS DECIMAL(38,2)) AS observed_revenue,
              CASE WHEN bool_and(coalesce(share > 0, false)) THEN sum(CAST(r AS DOUBLE) / share) END AS forecast_d90_revenue,
              CASE WHEN bool_and(coalesce(share > 0, false)) THEN sum(CAST(r AS DOUBLE) / share) / count(*) END AS forecast_revenue_per_account
       FROM accounts GROUP BY 1"""
)
