"""Estimated counts within tolerance, and invariants the exact reports must keep."""

from __future__ import annotations

import pytest
from helpers import data_dir
from pyspark.sql import functions as F

from playpulse.operators import reports as R
from playpulse.plans import daily as D
from playpulse.plans import jobs
from playpulse.sources.tables import Sources

ESTIMATED = (
    "new_users",
    "new_customers",
    "cohort_size",
    "daily_active_users",
    "daily_active_customers",
    "daily_payers",
    "prior_day_active_users",
    "d_over_d_returning_users",
    "weekly_active_users",
    "monthly_active_users",
    "monthly_active_customers",
    "monthly_payers",
    "prior_week_active_users",
    "m_over_m_returning_payers",
    "d7_regulars",
    "monthly_regulars",
)
EXACT = ("daily_revenue", "daily_transactions", "cohort_d7_converted", "cohort_d90_revenue")


def _within(estimate, exact):
    if exact is None:
        return estimate is None
    if exact < 10:
        return abs(estimate - exact) <= 2
    return abs(estimate - exact) <= 0.15 * exact


@pytest.fixture(scope="module")
def both(spark):
    source = data_dir("sf0.01")
    exact = {r["metric_date"]: r for r in jobs.daily_kpis(spark, source).collect()}
    approx = {r["metric_date"]: r for r in jobs.approx_daily_kpis(spark, source).collect()}
    return exact, approx


def test_approximate_daily_table_within_tolerance(both):
    exact, approx = both
    assert sorted(exact) == sorted(approx)
    for day in exact:
        for col in ESTIMATED:
            assert _within(approx[day][col], exact[day][col]), (day, col, approx[day][col], exact[day][col])
        for col in EXACT:
            assert approx[day][col] == exact[day][col]


def test_returning_never_exceeds_prior_and_customers_within_users(both):
    exact, _ = both
    for r in exact.values():
        for period, letter in (("day", "d"), ("week", "w"), ("month", "m")):
            for pop, prior in (
                ("users", f"prior_{period}_active_users"),
                ("customers", f"prior_{period}_active_customers"),
                ("payers", f"prior_{period}_payers"),
            ):
                assert r[f"{letter}_over_{letter}_returning_{pop}"] <= r[prior]
        assert r["daily_active_customers"] <= r["daily_active_users"]
        assert r["weekly_active_users"] <= r["monthly_active_users"] or r["metric_date"].day < 7


def test_cohort_series_never_fall(both):
    exact, _ = both
    for r in exact.values():
        if r["cohort_size"] is None:
            continue
        conv = [r[f"cohort_d{n}_converted"] for n in (1, 7, 30, 60, 90)]
        rev = [r[f"cohort_d{n}_revenue"] for n in (1, 7, 30, 60, 90)]
        assert conv == sorted(conv) and rev == sorted(rev)
        assert conv[-1] <= r["cohort_size"]


def test_period_to_date_ends_at_the_period_distinct_count(spark):
    source = data_dir("sf0.01")
    prep = jobs.prepared(spark, source)
    ptd = jobs.period_to_date_actives(spark, source).withColumn("month", F.trunc("metric_date", "month"))
    last = ptd.groupBy("month").agg(F.max_by("monthly_active_users", "metric_date").alias("last"))
    distinct = (
        prep.panel.where("is_active_today")
        .groupBy(F.trunc("metric_date", "month").alias("month"))
        .agg(F.count_distinct("account_id").alias("n"))
    )
    joined = last.join(distinct, "month", "full_outer").collect()
    assert all(r["last"] == (r["n"] or 0) for r in joined)


def test_input_order_and_partitioning_change_nothing(spark):
    source = data_dir("sf0.001")
    prep = jobs.prepared(spark, source)
    src = jobs.prepared(spark, source).sources
    scrambled = Sources(
        accounts=src.accounts.repartition(5),
        sessions=src.sessions.orderBy(F.rand(7)).repartition(7),
        checkouts=src.checkouts.orderBy(F.rand(3)).repartition(3),
        credit_prices=src.credit_prices,
        first_purchases=src.first_purchases.repartition(2),
    )
    a = D.daily_kpis(prep)
    b = D.daily_kpis(D.prepare(scrambled, prep.rng))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_monthly_rollup_is_the_last_running_value(spark):
    source = data_dir("sf0.01")
    summary = jobs.kpi_summary(spark, source)
    monthly = {r["month"]: r for r in R.monthly_rollup(summary).collect()}
    last = (
        summary.groupBy("month_start")
        .agg(F.max_by("monthly_active_users", "metric_date").alias("mau"))
        .collect()
    )
    for r in last:
        assert monthly[r["month_start"]]["monthly_active_users"] == r["mau"]


SINGLE_ESTIMATES = {
    jobs.approx_new_users: jobs.new_users_by_date,
    jobs.approx_daily_actives: jobs.daily_actives,
    jobs.approx_period_to_date_actives: jobs.period_to_date_actives,
    jobs.approx_cohort_rollup: jobs.cohort_rollup,
}


@pytest.mark.parametrize("estimate", SINGLE_ESTIMATES, ids=lambda job: job.__name__)
def test_single_estimates_within_tolerance(spark, estimate):
    source = data_dir("sf0.1")
    exact = {row[0]: row for row in SINGLE_ESTIMATES[estimate](spark, source).collect()}
    found = {row[0]: row for row in estimate(spark, source).collect()}
    assert sorted(found) == sorted(exact)
    for day, row in found.items():
        for name, value in row.asDict().items():
            assert value == exact[day][name] or _within(value, exact[day][name]), (day, name)


def test_period_to_date_estimates_never_fall(spark):
    rows = jobs.approx_period_to_date_actives(spark, data_dir("sf0.1")).orderBy("metric_date").collect()
    for before, row in zip(rows, rows[1:]):
        if before.metric_date.month == row.metric_date.month:
            assert before.monthly_active_users <= row.monthly_active_users
            assert before.monthly_payers <= row.monthly_payers
