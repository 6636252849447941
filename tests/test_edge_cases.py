"""One-case tests for boundaries the definitions make easy to get wrong."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from fixtures import build_sources, days, noon

from playpulse.operators import audits as A
from playpulse.operators import cohorts as K
from playpulse.operators import panel as P
from playpulse.operators import reports as R
from playpulse.params import ReportRange
from playpulse.plans import daily as D

PRICES = [(500, 5.00), (1000, 10.00)]


def _prep(spark, accounts, sessions, checkouts, first_purchases, rng):
    return D.prepare(build_sources(spark, accounts, sessions, checkouts, PRICES, first_purchases), rng)


def test_purchase_dated_before_the_range_by_its_timestamp(spark):
    # Landed on the first day of the range, purchased the day before.
    rng = ReportRange.of("2024-03-01", "2024-03-31")
    prep = _prep(
        spark,
        [(1, True, "2024-02-01")],
        [(1, noon("2024-03-02"))],
        [{"account_id": 1, "day": "2024-02-29", "hour": 23, "event_date": "2024-03-01"}],
        [(1, "2024-02-29")],
        rng,
    )
    out = A.out_of_range_payments(prep.priced, rng).collect()
    assert [(r["metric_date"].isoformat(), r["checkouts"], r["revenue"]) for r in out] == [
        ("2024-02-29", 1, Decimal("5.00"))
    ]
    panel_dates = sorted(r["metric_date"].isoformat() for r in prep.panel.collect())
    assert panel_dates == ["2024-02-29", "2024-03-02"]


def test_cohort_horizon_boundaries(spark):
    # Account 1: payments on day N-1 of each horizon; account 2: on day N; plus one before first play.
    rng = ReportRange.of("2024-01-01", "2024-12-31")
    first = "2024-01-10"

    def day(n):
        return (dt.date.fromisoformat(first) + dt.timedelta(days=n)).isoformat()

    checkouts = [{"account_id": 1, "day": day(n - 1)} for n in (1, 7, 30, 60, 90)]
    checkouts += [{"account_id": 2, "day": day(n)} for n in (1, 7, 30, 60, 90)]
    checkouts += [{"account_id": 2, "day": day(-1)}]
    prep = _prep(
        spark,
        [(1, True, first), (2, True, first)],
        [(1, noon(first)), (2, noon(first))],
        checkouts,
        [(1, first), (2, first)],
        rng,
    )
    values = {r["account_id"]: r for r in K.cohort_account_value(prep.milestones, prep.payments, rng).collect()}
    one, two = values[1], values[2]
    assert [one[f"d{n}_paid"] for n in (1, 7, 30, 60, 90)] == [1, 1, 1, 1, 1]
    assert [one[f"d{n}_rev"] for n in (1, 7, 30, 60, 90)] == [Decimal(x) for x in ("5", "10", "15", "20", "25")]
    assert [two[f"d{n}_paid"] for n in (1, 7, 30, 60, 90)] == [0, 1, 1, 1, 1]
    assert [two[f"d{n}_rev"] for n in (1, 7, 30, 60, 90)] == [Decimal(x) for x in ("0", "5", "10", "15", "20")]
    rollup = K.cohort_rollup_from_payments(prep.candidate_payments, prep.milestones, rng).collect()[0]
    assert [rollup[f"cohort_d{n}_converted"] for n in (1, 7, 30, 60, 90)] == [1, 2, 2, 2, 2]


def test_monthly_regular_thresholds(spark):
    # ceil(0.75 x days): 21 in a 28-day month, 22 in 29, 23 in 30, 24 in 31.
    rng = ReportRange.of("2023-01-01", "2024-12-31")
    months = {"2023-02": (28, 21), "2024-02": (29, 22), "2024-04": (30, 23), "2024-03": (31, 24)}
    accounts, sessions = [], []
    acct = 0
    for month, (length, need) in months.items():
        for active in (need, need - 1):
            acct += 1
            accounts.append((acct, True, "2022-12-01"))
            sessions += [(acct, noon(x)) for x in days(f"{month}-01", f"{month}-{active:02d}")]
    prep = _prep(spark, accounts, sessions, [], [], rng)
    flags = P.account_regular_flags(prep.panel).where("is_monthly_regular").select("account_id").distinct()
    assert sorted(r[0] for r in flags.collect()) == [1, 3, 5, 7]


def test_thirty_day_rule_boundaries(spark):
    # 23 of 30 rows with 29 days since first play qualifies; 22 rows or 28 days does not.
    rng = ReportRange.of("2024-01-01", "2024-12-31")

    def active_rows(acct, start, n_active, n_idle):
        # n_idle checkout-only rows (worth 0) keep rows without sessions in the window.
        ds = days(start, "2024-12-31")[: n_active + n_idle]
        sess = [(acct, noon(x)) for x in ds[:n_active]]
        chk = [{"account_id": acct, "day": x, "credits": 777} for x in ds[n_active:]]
        return sess, chk, ds[-1]

    accounts, sessions, checkouts, last = [], [], [], {}
    cases = {1: (23, 7, "2024-03-01"), 2: (22, 8, "2024-03-01"), 3: (23, 7, "2024-03-02")}
    for acct, (n_active, n_idle, first) in cases.items():
        accounts.append((acct, True, first))
        s, c, end = active_rows(acct, "2024-03-01", n_active, n_idle)
        sessions += s
        checkouts += c
        last[acct] = end
    prep = _prep(spark, accounts, sessions, checkouts, [], rng)
    flags = {
        (r["account_id"], r["metric_date"].isoformat()): r["is_d30_regular"]
        for r in P.account_regular_flags(prep.panel).collect()
    }
    assert flags[(1, last[1])] is True
    assert flags[(2, last[2])] is False
    assert flags[(3, last[3])] is False


def test_week_across_new_year_and_skipped_week(spark):
    rng = ReportRange.of("2024-12-01", "2025-02-28")
    sessions = [(1, noon(x)) for x in ("2024-12-30", "2025-01-01", "2025-01-20")]
    prep = _prep(spark, [(1, True, "2024-12-01")], sessions, [], [], rng)
    rows = {r["metric_date"].isoformat(): r for r in P.prior_period_flags(prep.panel).collect()}
    # 2024-12-30 and 2025-01-01 share the Monday week of 2024-12-30.
    weeks = {r["metric_date"].isoformat(): r["week_start"].isoformat() for r in prep.calendar.collect()}
    assert weeks["2025-01-01"] == "2024-12-30"
    # A skipped week in between makes last week's flags false on 2025-01-20.
    assert rows["2025-01-20"]["was_active_last_week"] is False
    # December is the month before January.
    assert rows["2025-01-01"]["was_active_last_month"] is True
    ptd = {r["metric_date"].isoformat(): r for r in P.period_to_date_flags(prep.panel).collect()}
    assert ptd["2025-01-01"]["is_active_this_week"] is True


def test_empty_inputs_give_empty_reports(spark):
    rng = ReportRange.of("2024-01-01", "2024-01-31")
    prep = _prep(spark, [(1, True, "2024-01-05")], [], [], [], rng)
    daily = D.daily_kpis(prep)
    assert daily.count() == 0
    assert R.run_rate_matrix(R.monthly_rollup(R.kpi_summary(daily))).count() == 0


def test_latest_month_without_active_customers(spark):
    rng = ReportRange.of("2024-01-01", "2024-02-29")
    prep = _prep(
        spark,
        [(1, True, "2024-01-05")],
        [(1, noon("2024-01-05")), (1, noon("2024-02-03"))],
        [],
        [],
        rng,
    )
    monthly = R.monthly_rollup(R.kpi_summary(D.daily_kpis(prep)))
    grid = R.run_rate_matrix(monthly).collect()
    # MAC 0 collapses to one value; revenue per customer is 0 with max(MAC, 1) as divisor.
    assert {r["MAC"] for r in grid} == {0.0}
    assert len(grid) == 6
    assert all(r["AnnualRunRate"] == 0.0 for r in grid)
