"""Reference SQL (DuckDB) for the final state of the streaming per-date results.

Once every feed row has arrived, the streams must hold exactly these batch
results; the account-day streams are compared with the batch references of
session days, daily payments and the panel.
"""

from __future__ import annotations

from playpulse.operators.base_sql import with_base

STREAMING_DAILY_ACTIVES_SQL = with_base(
    "SELECT metric_date, count(*) AS daily_active_users FROM sdays GROUP BY metric_date"
)

STREAMING_DAILY_REVENUE_SQL = with_base(
    """SELECT metric_date, CAST(sum(revenue) AS DECIMAL(38,2)) AS daily_revenue,
              CAST(sum(transactions) AS BIGINT) AS daily_transactions
       FROM pay GROUP BY metric_date"""
)
