"""Small source tables built row by row for hand-worked tests.

All rows here are made up for the tests. Times are noon UTC unless given.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from playpulse.sources import schemas
from playpulse.sources.tables import Sources, sources_from_frames

PLAYER = [("producer_type", "Player")]


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def noon(day: str, hour: int = 12) -> dt.datetime:
    x = d(day)
    return dt.datetime(x.year, x.month, x.day, hour, tzinfo=dt.timezone.utc)


def millis(day: str, hour: int = 12) -> int:
    return int(noon(day, hour).timestamp() * 1000)


def build_sources(spark, accounts, sessions, checkouts, prices, first_purchases) -> Sources:
    """Sources from compact rows.

    accounts: (account_id, is_player, firstplay_date)
    sessions: (account_id, session_start datetime)
    checkouts: dict with account_id, day, and optional credits, state, provider,
               headers, event_date, hour
    prices: (credits, dollars)
    first_purchases: (account_id, first_spend_dt)
    """
    acc_rows = [(a, p, f and d(f), noon("2023-01-01")) for a, p, f in accounts]
    ses_rows = [(i + 1, a, ts, ts, "pc", ts) for i, (a, ts) in enumerate(sessions)]
    chk_rows = []
    for i, c in enumerate(checkouts):
        headers = c.get("headers", PLAYER)
        chk_rows.append(
            (
                c["account_id"],
                millis(c["day"], c.get("hour", 12)),
                d(c.get("event_date", c["day"])),
                c.get("state", "SUCCESS"),
                c.get("provider"),
                c.get("credits", 500),
                None if headers is None else [{"key": k, "value": v} for k, v in headers],
                f"req-{i}",
            )
        )
    price_rows = [(c, Decimal(str(v)).quantize(Decimal("0.01"))) for c, v in prices]
    fp_rows = [(a, f and d(f)) for a, f in first_purchases]
    frames = {
        "accounts": spark.createDataFrame(acc_rows, schemas.ACCOUNTS),
        "sessions": spark.createDataFrame(ses_rows, schemas.SESSIONS),
        "checkouts": spark.createDataFrame(chk_rows, schemas.CHECKOUTS),
        "credit_prices": spark.createDataFrame(price_rows, schemas.CREDIT_PRICES),
        "first_purchases": spark.createDataFrame(fp_rows, schemas.FIRST_PURCHASES),
    }
    return sources_from_frames(frames)


def days(start: str, end: str) -> list[str]:
    a, b = d(start), d(end)
    return [(a + dt.timedelta(days=i)).isoformat() for i in range((b - a).days + 1)]
