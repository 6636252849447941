"""A five-account case worked out by hand from the metric definitions.

Range 2024-01-22 (a Monday) to 2024-02-11. Prices: 500 credits = 5.00,
1,000 credits = 10.00. The expected tables below were computed by hand.
"""

from __future__ import annotations

from decimal import Decimal

import pytest
from fixtures import build_sources, days, noon

from playpulse.operators import reports as R
from playpulse.params import ReportRange
from playpulse.plans import daily as D

RANGE = ReportRange.of("2024-01-22", "2024-02-11")

ACCOUNTS = [
    (1, True, "2024-01-22"),
    (2, None, "2024-01-22"),
    (3, False, "2024-01-22"),
    (4, True, "2023-12-01"),
    (5, True, "2024-01-28"),
]
SESSIONS = (
    [(1, noon(x)) for x in days("2024-01-22", "2024-01-27")]
    + [(1, noon("2024-01-22", 18)), (1, noon("2024-02-05"))]
    + [(2, noon("2024-01-22")), (2, noon("2024-01-29"))]
    + [(3, noon("2024-01-22"))]
    + [(4, noon(x)) for x in days("2024-01-22", "2024-01-27")]
    + [(4, noon("2024-02-01"))]
)
CHECKOUTS = [
    {"account_id": 1, "day": "2024-01-22"},
    {"account_id": 1, "day": "2024-02-05", "credits": 1000, "state": "succeeded"},
    {"account_id": 2, "day": "2024-01-30"},
    {"account_id": 4, "day": "2024-01-23", "credits": 777},
    {"account_id": 3, "day": "2024-01-22"},
    {"account_id": 1, "day": "2024-01-23", "state": "success"},
    {"account_id": 1, "day": "2024-01-24", "headers": None},
    {"account_id": 1, "day": "2024-01-25", "headers": [("producer_type", "Player"), ("producer_env", None)]},
    {"account_id": 1, "day": "2024-01-26", "provider": "Test"},
]
PRICES = [(500, 5.00), (1000, 10.00)]
FIRST_PURCHASES = [(1, "2024-01-22"), (2, "2024-01-30"), (3, "2024-01-22"), (4, "2023-12-05")]

# date: new users, new customers, revenue, transactions, users, customers, payers,
#       prior day users, returning, prior week users, returning, weekly users,
#       monthly users, d7 regulars, weekly regulars
EXPECTED = {
    "2024-01-22": (2, 1, "5.00", 1, 3, 2, 1, 0, 0, 0, 0, 3, 3, 0, 1),
    "2024-01-23": (None, 0, "0.00", 1, 2, 2, 0, 2, 2, 0, 0, 3, 3, 0, 1),
    "2024-01-24": (None, 0, "0.00", 0, 2, 2, 0, 2, 2, 0, 0, 3, 3, 0, 1),
    "2024-01-25": (None, 0, "0.00", 0, 2, 2, 0, 2, 2, 0, 0, 3, 3, 0, 1),
    "2024-01-26": (None, 0, "0.00", 0, 2, 2, 0, 2, 2, 0, 0, 3, 3, 0, 1),
    "2024-01-27": (None, 0, "0.00", 0, 2, 2, 0, 2, 2, 0, 0, 3, 3, 1, 1),
    "2024-01-29": (None, 0, "0.00", 0, 1, 0, 0, 1, 1, 1, 1, 1, 3, 0, 0),
    "2024-01-30": (None, 1, "5.00", 1, 0, 0, 1, 1, 0, 1, 1, 1, 3, 0, 0),
    "2024-02-01": (None, 0, "0.00", 0, 1, 1, 0, 1, 1, 1, 1, 2, 1, 1, 0),
    "2024-02-05": (None, 0, "10.00", 1, 1, 1, 1, 1, 1, 0, 0, 1, 2, 1, 0),
}
COLUMNS = (
    "new_users",
    "new_customers",
    "daily_revenue",
    "daily_transactions",
    "daily_active_users",
    "daily_active_customers",
    "daily_payers",
    "prior_day_active_users",
    "d_over_d_returning_users",
    "prior_week_active_users",
    "w_over_w_returning_users",
    "weekly_active_users",
    "monthly_active_users",
    "d7_regulars",
    "weekly_regulars",
)


@pytest.fixture(scope="module")
def prep(spark):
    return D.prepare(build_sources(spark, ACCOUNTS, SESSIONS, CHECKOUTS, PRICES, FIRST_PURCHASES), RANGE)


@pytest.fixture(scope="module")
def daily(prep):
    return D.daily_kpis(prep)


def test_panel_and_daily_row_counts(prep, daily):
    assert prep.panel.count() == 17
    assert daily.count() == 10


def test_daily_table_matches_hand_worked_values(daily):
    got = {r["metric_date"].isoformat(): r for r in daily.collect()}
    assert sorted(got) == sorted(EXPECTED)
    for day, values in EXPECTED.items():
        row = got[day]
        for col, want in zip(COLUMNS, values):
            have = row[col]
            if col == "daily_revenue":
                assert have == Decimal(want), (day, col, have, want)
            else:
                assert have == want, (day, col, have, want)


def test_gap_cases(daily):
    got = {r["metric_date"].isoformat(): r for r in daily.collect()}
    # After six idle days account 2 still counts as returning day over day.
    assert got["2024-01-29"]["d_over_d_returning_users"] == 1
    # Weekly retention is 1.0 in the week of 01-29 although one of three users came back.
    assert got["2024-01-29"]["w_over_w_returning_users"] == got["2024-01-29"]["prior_week_active_users"]
    # Account 1 is a d7 regular on 02-05 with one session in seven days.
    assert got["2024-02-05"]["d7_regulars"] == 1
    # Account 4 is a weekly regular already on Monday 01-22.
    assert got["2024-01-22"]["weekly_regulars"] == 1
    # 01-28 has no row, so account 5 is missing from new users and cohorts.
    assert "2024-01-28" not in got


def test_cohort_of_first_day(daily):
    row = [r for r in daily.collect() if r["metric_date"].isoformat() == "2024-01-22"][0]
    assert row["cohort_size"] == 2
    assert [row[f"cohort_d{n}_converted"] for n in (1, 7, 30, 60, 90)] == [1, 1, 2, 2, 2]
    assert [row[f"cohort_d{n}_revenue"] for n in (1, 7, 30, 60, 90)] == [
        Decimal("5.00"),
        Decimal("5.00"),
        Decimal("20.00"),
        Decimal("20.00"),
        Decimal("20.00"),
    ]
    summary = R.kpi_summary(daily)
    conv = R.cohort_conversion(summary).collect()
    assert [(r["cohort_month"].isoformat(), r["cohort_d7_conversion"]) for r in conv] == [("2024-01-22", 0.5)]


def test_monthly_reports(daily):
    monthly = R.monthly_rollup(R.kpi_summary(daily))
    rows = {r["month"].isoformat(): r for r in monthly.collect()}
    jan, feb = rows["2024-01-01"], rows["2024-02-01"]
    assert (jan["monthly_new_users"], jan["monthly_new_customers"]) == (2, 2)
    assert (jan["monthly_active_users"], jan["monthly_active_customers"], jan["monthly_payers"]) == (3, 2, 2)
    assert jan["monthly_revenue"] == Decimal("10.00")
    assert (feb["monthly_new_users"], feb["monthly_new_customers"]) == (None, 0)
    assert (feb["monthly_active_users"], feb["monthly_active_customers"], feb["monthly_payers"]) == (2, 2, 1)
    conv = {r["month"].isoformat(): r for r in R.monthly_conversion(monthly).collect()}
    assert conv["2024-01-01"]["period_first_time_conversion"] == 1.0
    assert conv["2024-01-01"]["monthly_conversion"] == pytest.approx(2 / 3)
    assert conv["2024-02-01"]["period_first_time_conversion"] is None
    assert conv["2024-02-01"]["monthly_conversion"] == 0.5
    share = {r["month"].isoformat(): r["customers_share"] for r in R.customer_share(monthly).collect()}
    assert share == {"2024-01-01": pytest.approx(2 / 3), "2024-02-01": 1.0}
    rate = {r["month"].isoformat(): r["purchase_rate"] for r in R.purchase_rate(monthly).collect()}
    assert rate == {"2024-01-01": 1.0, "2024-02-01": 0.5}


def test_run_rate_matrix(daily):
    grid = R.run_rate_matrix(R.monthly_rollup(R.kpi_summary(daily))).collect()
    assert len(grid) == 12
    assert {r["MAC"] for r in grid} == {2.0, 3.0}
    assert sorted({r["ARPMAC"] for r in grid}) == [4.0, 4.5, 5.0, 6.0, 7.0, 8.0]
    rates = [r["AnnualRunRate"] for r in grid]
    assert (min(rates), max(rates)) == (96.0, 288.0)


def test_retention_series_long_form(daily):
    summary = R.kpi_summary(daily)
    wide = R.retention_series(summary)
    long = R.retention_series(summary, long=True)
    assert long.count() == wide.count() * 6
    row = long.where("metric_date_dt = '2024-01-29' AND series = 'wow_customer_retention'").collect()
    assert len(row) == 1


def test_retention_ratios_are_returning_over_prior(spark):
    # Made up: 4 users yesterday of whom 3 return, 5 payers of whom 1, and no customers.
    names = {"d_over_d": "day", "w_over_w": "week", "m_over_m": "month"}
    values = {"active_users": (4, 3), "payers": (5, 1), "active_customers": (0, 0)}
    returning = {"active_users": "users", "payers": "payers", "active_customers": "customers"}
    row = {}
    for short, long in names.items():
        for population, (prior, back) in values.items():
            row[f"prior_{long}_{population}"] = prior
            row[f"{short}_returning_{returning[population]}"] = back
    ratios = R.retention_ratio_columns()
    got = spark.createDataFrame([row]).select(*ratios).first().asDict()
    for step in ("dod", "wow", "mom"):
        assert got[f"{step}_retention"] == 0.75
        assert got[f"{step}_payer_retention"] == 0.2
        assert got[f"{step}_customer_retention"] is None
