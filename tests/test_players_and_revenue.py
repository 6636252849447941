"""Player and revenue reports worked out by hand. All accounts, sessions and purchases are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from fixtures import build_sources, d, noon
from helpers import data_dir

from playpulse.operators import panel as P
from playpulse.operators import players as L
from playpulse.operators import return_scores as N
from playpulse.operators import revenue as V
from playpulse.params import ReportRange
from playpulse.plans import daily as D
from playpulse.plans import jobs
from playpulse.sources import schemas, sinks

RANGE = ReportRange.of("2024-01-01", "2024-06-30")
# Account 1 pauses in February and April; 2 pays in March without a session; 3 is staff; 4 never plays.
ACCOUNTS = [(1, True, "2024-01-03"), (2, None, "2024-01-20"), (3, False, "2024-01-03"), (4, True, "2024-01-05")]
SESSIONS = [(1, noon(x)) for x in ("2024-01-03", "2024-03-04", "2024-05-06", "2024-05-07")]
SESSIONS += [(2, noon("2024-01-20")), (2, noon("2024-02-01")), (3, noon("2024-02-01"))]
CHECKOUTS = [
    {"account_id": 1, "day": "2024-01-04"},
    {"account_id": 1, "day": "2024-05-06", "credits": 1000},
    {"account_id": 2, "day": "2024-03-09"},
]


@pytest.fixture(scope="module")
def prep(spark):
    sources = build_sources(spark, ACCOUNTS, SESSIONS, CHECKOUTS, [(500, 5), (1000, 10)], [(1, "2024-01-04"), (2, "2024-03-09")])
    return D.prepare(sources, RANGE)


def rows(df) -> set[tuple]:
    return {tuple(row) for row in df.collect()}


def test_period_flags(prep):
    """Periods without a row are missing; a payer without a session has paid but wasn't active."""
    months = P.account_period_flags(prep.panel).where("grain = 'month'").drop("grain")
    assert rows(months) == {
        (1, d("2024-01-01"), True, True, False),
        (1, d("2024-03-01"), True, False, True),
        (1, d("2024-05-01"), True, True, True),
        (2, d("2024-01-01"), True, False, False),
        (2, d("2024-02-01"), True, False, False),
        (2, d("2024-03-01"), False, True, False),
    }
    weeks = P.account_period_flags(prep.panel).where("grain = 'week' AND account_id = 2").drop("grain", "account_id")
    assert rows(weeks) == {
        (d("2024-01-15"), True, False, False),
        (d("2024-01-29"), True, False, False),
        (d("2024-03-04"), False, True, False),
    }


def test_movement_between_months(prep):
    found = L.monthly_player_movement(P.account_period_flags(prep.panel))
    users = {row.month.month: tuple(row)[2:] for row in found.where("population = 'users'").collect()}
    # active, first time, retained, returned, lost, churn rate
    assert users == {
        1: (2, 2, 0, 0, 0, None),
        2: (1, 0, 1, 0, 1, 0.5),
        3: (1, 0, 0, 1, 1, 1.0),
        4: (0, 0, 0, 0, 1, 1.0),
        5: (1, 0, 0, 1, 0, None),
    }
    payers = {row.month.month: tuple(row)[2:7] for row in found.where("population = 'payers'").collect()}
    assert payers == {1: (1, 1, 0, 0, 0), 2: (0, 0, 0, 0, 1), 3: (1, 1, 0, 0, 0), 4: (0, 0, 0, 0, 1), 5: (1, 0, 0, 1, 0)}


def test_movement_balances(spark):
    found = jobs.monthly_player_movement(spark, data_dir("sf0.01")).orderBy("population", "month").collect()
    for before, row in zip([None, *found], found):
        previous = before.active_accounts if before and before.population == row.population else 0
        assert row.active_accounts == row.first_time_accounts + row.retained_accounts + row.returned_accounts
        assert row.active_accounts == previous + row.first_time_accounts + row.returned_accounts - row.lost_accounts


def test_idle_weeks_stay_in_the_triangle(prep):
    found = L.cohort_play_retention(prep.session_days, prep.milestones, RANGE)
    first = {row.weeks_since: (row.cohort_size, row.active_accounts) for row in found.where("cohort_week = '2024-01-01'").collect()}
    assert first == {n: (2, int(n in (0, 9, 18))) for n in range(19)}


def test_repeated_deliveries_change_reported_values_only(prep):
    priced = prep.priced
    once, twice = (V.revenue_reconciliation(df).orderBy("month").collect() for df in (priced, priced.union(priced.where("account_id = 1"))))
    assert [tuple(row)[1:] for row in once] == [(1, 1, Decimal(x), Decimal(x), 0) for x in (5, 5, 10)]
    assert [tuple(row)[1:] for row in twice] == [(2, 1, 10, 5, 5), (1, 1, 5, 5, 0), (2, 1, 20, 10, 10)]


def test_forecast_follows_the_curve_of_older_accounts(spark):
    """Old accounts had half of their revenue by day 10, so a ten-day-old account's revenue doubles."""
    accounts = [(1, True, "2024-01-01"), (2, True, "2024-01-15"), (3, True, "2024-06-10"), (4, True, "2024-06-19")]
    bought = [(1, "2024-01-02"), (2, "2024-03-20"), (3, "2024-06-12"), (1, "2024-05-30")]
    checkouts = [{"account_id": a, "day": x} for a, x in bought]
    sources = build_sources(spark, accounts, [(1, noon("2024-06-19"))], checkouts, [(500, 5)], [])
    prep = D.prepare(sources, RANGE)
    found = V.cohort_revenue_forecast(prep.milestones, prep.candidate_payments, prep.session_days, RANGE)
    assert rows(found) == {
        (d("2024-01-01"), 2, True, Decimal(10), 10.0, 5.0),
        (d("2024-06-01"), 2, False, Decimal(5), None, None),  # nobody had paid on the first day
    }
    without_youngest = V.cohort_revenue_forecast(prep.milestones.where("account_id != 4"), prep.candidate_payments, prep.session_days, RANGE)
    assert (d("2024-06-01"), 1, False, Decimal(5), 10.0, 10.0) in rows(without_youngest)


def test_unusable_sessions_are_set_aside_once(spark):
    """Sessions: two good ones, one of them delivered twice, and three that cannot be right."""
    start = noon("2024-02-01")
    ends = [start + dt.timedelta(hours=30), start + dt.timedelta(minutes=30), None, start - dt.timedelta(seconds=1), start]
    made = [(i, 1, None if i == 4 else start, end, [" PC", "pc", "pc", None, "mac"][i], start) for i, end in enumerate(ends)]
    sessions = spark.createDataFrame([*made, made[0], made[2]], schemas.SESSIONS)
    eligible = spark.createDataFrame([(1,)], "account_id bigint")
    assert rows(L.daily_playtime(sessions, eligible, RANGE)) == {(d("2024-02-01"), "pc", 1, 2, 30.5)}
    reasons = sorted((row.session_id, row.reason) for row in L.unusable_sessions(sessions).collect())
    assert reasons == [(2, "no end"), (3, "ends before it starts"), (4, "no start")]


def test_unusable_sessions_are_stored(spark, tmp_path):
    jobs.daily_playtime(spark, data_dir("odd"), rejected_root=str(tmp_path / "rejected"))
    stored = sinks.read_table(spark, str(tmp_path / "rejected"))
    assert stored.count() == stored.select("session_id").distinct().count() > 0
    assert stored.where("reason IS NULL").isEmpty()


def test_return_scores_see_the_first_week_only(spark):
    """Players who still play late in their first week come back in these made-up tables."""
    rng = ReportRange.of("2023-01-01", "2024-12-31")
    starts = [dt.date(2023, 1, 1) + dt.timedelta(days=7 * i) for i in range(100)]
    accounts = [(10 * i + j, True, f.isoformat()) for i, f in enumerate(starts) for j in range(4)]
    sessions = []
    for number, _, first in accounts:
        offsets = [0, 5, 40] if number % 2 else [0]
        if number % 8 == 3:
            offsets = [0, 5]
        sessions += [(number, noon(first) + dt.timedelta(days=n)) for n in offsets]
    latest = max(when for _, when in sessions).date()

    def scores(extra=()):
        sources = build_sources(spark, accounts, [*sessions, *extra], [], [(500, 5)], [])
        prep = D.prepare(sources, rng)
        found = N.new_player_return_scores(N.first_weeks(prep.sources.sessions, prep.milestones, rng), latest)
        return {row.account_id: (row.returned, row.return_score) for row in found.collect()}

    found = scores()
    assert all((latest - d(first)).days in range(6, 180) for number, _, first in accounts if number in found)
    likely, unlikely = ([score for n, (_, score) in found.items() if n % 2 == odd] for odd in (1, 0))
    assert min(likely) > 0.5 > max(unlikely)
    scored = max(found)
    assert found[scored][0] is None
    first = next(f for n, _, f in accounts if n == scored)
    later = scores([(scored, noon(first) + dt.timedelta(days=7)), sessions[0]])
    assert later[scored][1] == pytest.approx(found[scored][1], abs=1e-6)


def test_scores_are_missing_without_examples(spark):
    found = jobs.new_player_return_scores(spark, data_dir("sf0.001"), start="2024-08-01")
    assert found.count() > 0 and found.where("return_score IS NOT NULL").isEmpty()


def test_publishing_again_replaces_the_export(spark, tmp_path):
    path = str(tmp_path / "summary.csv")
    source = data_dir("sf0.001")
    for end, count in (("2023-10-31", 83), ("2023-09-05", 27)):
        totals = [tuple(row) for row in jobs.publish_kpis(spark, source, end=end, path=path).collect()]
        assert {name for name, *_ in totals} == {"df_daily", "summary_kpis", "summary_csv"}
        assert len({tuple(rest) for _, *rest in totals}) == 1 and totals[0][1] == count
        assert len(open(path).readlines()) == count + 1
        assert spark.catalog.isCached("df_daily") and spark.catalog.isCached("summary_kpis")
    assert [p.name for p in tmp_path.iterdir() if not p.name.startswith(".")] == ["summary.csv"]
    (tmp_path / "folder.csv").mkdir()
    (tmp_path / "folder.csv" / "other").write_text("kept")
    with pytest.raises(Exception):
        jobs.publish_kpis(spark, source, end="2023-09-05", path=str(tmp_path / "folder.csv"))
    assert (tmp_path / "folder.csv" / "other").read_text() == "kept"


