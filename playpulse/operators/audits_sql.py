"""Reference SQL (DuckDB) for the source checks and the purchase-feed audits."""

from __future__ import annotations

from playpulse.operators.base_sql import with_base

VALIDATE_SOURCES_SQL = """
WITH a AS (SELECT account_id AS k, count(*) AS n FROM accounts GROUP BY account_id),
     p AS (SELECT premium_credit AS k, count(*) AS n FROM credit_prices GROUP BY premium_credit),
     f AS (SELECT account_id AS k, count(*) AS n FROM first_purchases GROUP BY account_id)
SELECT 'accounts' AS table_name, 'account_id' AS key_column,
       (SELECT count(*) FROM accounts) AS rows,
       (SELECT count(*) FROM accounts WHERE account_id IS NULL) AS null_keys,
       (SELECT count(*) FROM a WHERE k IS NOT NULL AND n > 1) AS duplicate_keys
UNION ALL
SELECT 'credit_prices', 'premium_credit',
       (SELECT count(*) FROM credit_prices),
       (SELECT count(*) FROM credit_prices WHERE premium_credit IS NULL),
       (SELECT count(*) FROM p WHERE k IS NOT NULL AND n > 1)
UNION ALL
SELECT 'first_purchases', 'account_id',
       (SELECT count(*) FROM first_purchases),
       (SELECT count(*) FROM first_purchases WHERE account_id IS NULL),
       (SELECT count(*) FROM f WHERE k IS NOT NULL AND n > 1)
"""

CHECKOUT_FILTER_BREAKDOWN_SQL = with_base(
    """WITH tagged AS (
           SELECT c.account_id,
                  CASE
                      WHEN a.account_id IS NULL THEN 'unknown_account'
                      WHEN a.is_player = false THEN 'not_player'
                      WHEN NOT coalesce(c.event_date BETWEEN (SELECT s FROM params) AND (SELECT e FROM params), false)
                          THEN 'out_of_range'
                      WHEN NOT coalesce(c.request_state IN ('SUCCESS', 'succeeded'), false) THEN 'bad_state'
                      WHEN c.headers IS NULL
                        OR len(list_filter(c.headers, lambda h: h.key = 'producer_type' AND h.value = 'Player')) = 0
                          THEN 'no_player_header'
                      WHEN len(list_filter(c.headers, lambda h:
                               coalesce(h.key = 'producer_env' AND lower(h.value) IN ('dev', 'staging', 'test'), true))) > 0
                          THEN 'test_environment'
                      WHEN NOT (c.provider IS NULL OR lower(c.provider) NOT IN ('dev', 'test', 'staging'))
                          THEN 'test_provider'
                      ELSE 'accepted'
                  END AS reason
           FROM checkouts c LEFT JOIN accounts a ON a.account_id = c.account_id
       ),
       reasons AS (
           SELECT * FROM (VALUES ('unknown_account'), ('not_player'), ('out_of_range'), ('bad_state'),
                                 ('no_player_header'), ('test_environment'), ('test_provider'), ('accepted')) r(reason)
       )
       SELECT r.reason, count(t.account_id) AS checkouts, count(DISTINCT t.account_id) AS accounts
       FROM reasons r LEFT JOIN tagged t ON t.reason = r.reason
       GROUP BY r.reason"""
)

UNPRICED_CREDIT_AMOUNTS_SQL = with_base(
    """SELECT credit_amount, count(*) AS checkouts, count(DISTINCT account_id) AS accounts
       FROM priced WHERE NOT has_price GROUP BY credit_amount"""
)

OUT_OF_RANGE_PAYMENTS_SQL = with_base(
    """SELECT metric_date, count(*) AS checkouts, count(DISTINCT account_id) AS accounts,
              CAST(sum(dollar_amount) AS DECIMAL(28,2)) AS revenue
       FROM priced
       WHERE metric_date < (SELECT s FROM params) OR metric_date > (SELECT e FROM params)
       GROUP BY metric_date"""
)

FIRST_PURCHASE_MISMATCHES_SQL = with_base(
    """WITH fp AS (SELECT account_id, min(metric_date) AS first_paid_date FROM pay WHERE revenue > 0 GROUP BY account_id)
       SELECT m.account_id, m.first_purchase_date, fp.first_paid_date,
              CASE WHEN m.first_purchase_date IS NULL THEN 'no_lifetime_date'
                   WHEN fp.first_paid_date IS NULL THEN 'no_paid_date'
                   WHEN m.first_purchase_date < fp.first_paid_date THEN 'lifetime_earlier'
                   ELSE 'lifetime_later' END AS kind
       FROM ms m LEFT JOIN fp ON fp.account_id = m.account_id
       WHERE m.first_purchase_date IS DISTINCT FROM fp.first_paid_date"""
)
