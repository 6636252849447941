"""Column helpers on a few rows each."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from playpulse.functions import checkout_rules as rules
from playpulse.functions import dates
from playpulse.functions.counting import ratio
from playpulse.sources.schemas import HEADER_TYPE
from playpulse.streaming.feeds import stream_location


def test_week_start_and_week_index_follow_monday_weeks(spark):
    days = [dt.date(2024, 12, 29) + dt.timedelta(days=i) for i in range(16)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    rows = df.select(
        "d", dates.week_start("d").alias("w"), dates.period_index("d", "week").alias("i"),
        dates.period_index("d", "month").alias("m"), dates.days_in_month("d").alias("n"),
    ).collect()
    for r in rows:
        assert r.w.weekday() == 0 and r.w <= r.d < r.w + dt.timedelta(days=7)
    by_week = {}
    for r in rows:
        by_week.setdefault(r.w, set()).add(r.i)
    weeks = sorted(by_week)
    assert all(len(v) == 1 for v in by_week.values())
    assert [by_week[w].pop() for w in weeks] == list(range(min(r.i for r in rows), min(r.i for r in rows) + len(weeks)))
    jan = [r for r in rows if r.d.month == 1][0]
    dec = [r for r in rows if r.d.month == 12][0]
    assert jan.m == dec.m + 1 and jan.n == 31


def test_utc_dates_and_inclusive_range(spark):
    millis = [0, 86_399_999, 86_400_000, -1]
    df = spark.createDataFrame([(m,) for m in millis], "ms long")
    got = [r[0] for r in df.select(dates.utc_date_of_millis("ms")).collect()]
    assert got == [dt.date(1970, 1, 1), dt.date(1970, 1, 1), dt.date(1970, 1, 2), dt.date(1969, 12, 31)]
    utc = dt.timezone.utc
    stamps = [
        dt.datetime(2024, 3, 1, 0, 0, tzinfo=utc),
        dt.datetime(2024, 3, 31, 23, 59, 59, tzinfo=utc),
        dt.datetime(2024, 4, 1, 0, 0, tzinfo=utc),
        dt.datetime(2024, 2, 29, 23, 59, 59, tzinfo=utc),
    ]
    ts = spark.createDataFrame([(s,) for s in stamps], "ts timestamp")
    inside = ts.where(dates.timestamp_on_utc_dates("ts", dt.date(2024, 3, 1), dt.date(2024, 3, 31)))
    assert inside.count() == 2
    assert [r[0] for r in ts.select(dates.utc_date_of_timestamp("ts")).collect()] == [
        dt.date(2024, 3, 1), dt.date(2024, 3, 31), dt.date(2024, 4, 1), dt.date(2024, 2, 29)
    ]


def test_header_rules_keep_three_valued_logic(spark):
    schema = T.StructType([T.StructField("headers", HEADER_TYPE)])
    cases = [
        (None,),
        ([],),
        ([{"key": "producer_type", "value": "Player"}],),
        ([{"key": "producer_type", "value": "Player"}, {"key": "producer_env", "value": None}],),
        ([{"key": "producer_type", "value": "Player"}, {"key": "producer_env", "value": "Staging"}],),
        ([{"key": "producer_type", "value": "player"}],),
    ]
    df = spark.createDataFrame(cases, schema)
    got = [
        (r.player, r.blocked)
        for r in df.select(
            rules.has_player_header().alias("player"), rules.has_blocked_environment().alias("blocked")
        ).collect()
    ]
    assert got == [(None, None), (False, False), (True, False), (True, None), (True, True), (False, False)]
    passing = df.withColumn("request_state", F.lit("SUCCESS")).withColumn("provider", F.lit(None).cast("string"))
    assert passing.where(rules.passes_checkout_rules()).count() == 1


def test_provider_rule_is_case_blind_but_not_trimmed(spark):
    df = spark.createDataFrame([(None,), ("Test",), ("test ",), ("STAGING",), ("store",)], "provider string")
    assert [r[0] for r in df.select(rules.allowed_provider()).collect()] == [True, False, True, False, True]


def test_ratio_is_null_without_a_positive_denominator(spark):
    df = spark.createDataFrame([(1, 2), (3, 0), (None, 4), (2, None)], "n long, d long")
    assert [r[0] for r in df.select(ratio("n", "d")).collect()] == [0.5, None, None, None]


def test_stream_location_turns_one_file_into_a_glob():
    assert stream_location("/data/sessions.parquet") == "/data/sessions.parque[t]"
    assert stream_location("/data/sessions/") == "/data/sessions/"
    assert stream_location("/data/part-*.parquet") == "/data/part-*.parquet"
