"""Reference SQL (DuckDB) for playtime, weekly retention and monthly movement, by joins and subqueries."""

from __future__ import annotations

from playpulse.operators.base_sql import with_base

DAILY_PLAYTIME_SQL = with_base(
    """SELECT CAST(make_timestamp(epoch_us(session_start)) AS DATE) AS metric_date,
              coalesce(nullif(lower(trim(platform, ' ')), ''), 'unknown') AS platform,
              count(DISTINCT account_id) AS players, count(*) AS sessions,
              CAST(sum(epoch_us(session_end) - epoch_us(session_start)) AS DOUBLE) / 3600000000 AS playtime_hours
       FROM (SELECT DISTINCT * FROM sessions)
       WHERE session_end >= session_start AND account_id IN (SELECT account_id FROM elig)
         AND CAST(make_timestamp(epoch_us(session_start)) AS DATE) BETWEEN (SELECT s FROM params) AND (SELECT e FROM params)
       GROUP BY ALL"""
)

COHORT_PLAY_RETENTION_SQL = with_base(
    """WITH members AS (
           SELECT account_id, CAST(date_trunc('week', first_login_dt) AS DATE) AS cohort_week
           FROM ms WHERE first_login_dt BETWEEN (SELECT s FROM params) AND (SELECT e FROM params)
       ),
       grid AS (
           SELECT cohort_week, count(*) AS cohort_size,
                  unnest(range(0, 1 + CAST(date_diff('day', cohort_week, (SELECT max(date_trunc('week', metric_date)) FROM sdays)) // 7 AS BIGINT))) AS n
           FROM members GROUP BY cohort_week
       )
       SELECT cohort_week, CAST(n AS INTEGER) AS weeks_since, cohort_size, active AS active_accounts, active / cohort_size AS retention
       FROM (SELECT g.*, (SELECT count(DISTINCT m.account_id) FROM members m JOIN sdays d USING (account_id)
                          WHERE m.cohort_week = g.cohort_week
                            AND date_trunc('week', d.metric_date) = g.cohort_week + CAST(7 * g.n AS INTEGER)) AS active FROM grid g)"""
)

MONTHLY_PLAYER_MOVEMENT_SQL = with_base(
    """WITH flagged AS (
           SELECT DISTINCT population, account_id, date_trunc('month', metric_date) AS month
           FROM (SELECT 'users' AS population, * FROM panel WHERE is_active_today
                 UNION ALL SELECT 'customers', * FROM panel WHERE is_active_customer_today
                 UNION ALL SELECT 'payers', * FROM panel WHERE paid_today)
       ),
       months AS (SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH)) AS month FROM cal),
       grid AS (SELECT p.population, m.month FROM months m, (VALUES ('users'), ('customers'), ('payers')) p(population)),
       classed AS (
           SELECT f.*, EXISTS (SELECT 1 FROM flagged b WHERE b.population = f.population AND b.account_id = f.account_id
                               AND b.month = f.month - INTERVAL 1 MONTH) AS just_before,
                  EXISTS (SELECT 1 FROM flagged b WHERE b.population = f.population AND b.account_id = f.account_id
                          AND b.month < f.month) AS earlier
           FROM flagged f
       ),
       counts AS (
           SELECT g.population, g.month, count(account_id) AS active, count(account_id) FILTER (NOT earlier) AS first_time,
                  count(account_id) FILTER (just_before) AS retained, count(account_id) FILTER (earlier AND NOT just_before) AS returned
           FROM grid g LEFT JOIN classed c ON c.population = g.population AND c.month = g.month GROUP BY ALL
       )
       SELECT c.population, CAST(c.month AS DATE) AS month, c.active AS active_accounts, c.first_time AS first_time_accounts,
              c.retained AS retained_accounts, c.returned AS returned_accounts,
              coalesce(p.active - c.retained, 0) AS lost_accounts, (p.active - c.retained) / nullif(p.active, 0) AS churn_rate
       FROM counts c LEFT JOIN counts p ON p.population = c.population AND p.month = c.month - INTERVAL 1 MONTH"""
)
