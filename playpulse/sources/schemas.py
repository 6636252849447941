"""Declared schemas of the five source tables.

Every reader checks the stored schema against these before any work starts, so
a renamed column or a changed type fails fast instead of producing NULLs.
"""

from __future__ import annotations

from pyspark.sql import types as T

HEADER_TYPE = T.ArrayType(
    T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.StringType())])
)

ACCOUNTS = T.StructType(
    [
        T.StructField("account_id", T.LongType()),
        T.StructField("is_player", T.BooleanType()),
        T.StructField("firstplay_date", T.DateType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

SESSIONS = T.StructType(
    [
        T.StructField("session_id", T.LongType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("session_start", T.TimestampType()),
        T.StructField("session_end", T.TimestampType()),
        T.StructField("platform", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

CHECKOUTS = T.StructType(
    [
        T.StructField("account_id", T.LongType()),
        T.StructField("event_timestamp", T.LongType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("request_state", T.StringType()),
        T.StructField("provider", T.StringType()),
        T.StructField("premium_credit", T.LongType()),
        T.StructField("headers", HEADER_TYPE),
        T.StructField("request_id", T.StringType()),
    ]
)

CREDIT_PRICES = T.StructType(
    [
        T.StructField("premium_credit", T.LongType()),
        T.StructField("dollar_amount", T.DecimalType(18, 2)),
    ]
)

FIRST_PURCHASES = T.StructType(
    [
        T.StructField("account_id", T.LongType()),
        T.StructField("first_spend_dt", T.DateType()),
    ]
)

SCHEMAS = {
    "accounts": ACCOUNTS,
    "sessions": SESSIONS,
    "checkouts": CHECKOUTS,
    "credit_prices": CREDIT_PRICES,
    "first_purchases": FIRST_PURCHASES,
}

# Tables whose key must be unique: a repeated key would multiply panel rows
# or revenue.
LOOKUP_KEYS = (
    ("accounts", "account_id"),
    ("credit_prices", "premium_credit"),
    ("first_purchases", "account_id"),
)
