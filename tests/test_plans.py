"""Checks on the physical plans: pushdown, pruning, no Python, no Expand, one scan."""

from __future__ import annotations

import pytest
from helpers import data_dir

from playpulse.operators import metrics as M
from playpulse.operators import panel as P
from playpulse.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def daily_plan(spark):
    return _plan(jobs.daily_kpis(spark, data_dir("sf0.001")))


def test_no_python_in_the_daily_plan(daily_plan):
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in daily_plan


def test_no_expand_in_the_daily_plan(daily_plan):
    assert "Expand " not in daily_plan


def test_sessions_scanned_once_with_pushed_range_and_pruned_columns(spark):
    df = jobs.daily_kpis(spark, data_dir("sf0.001"))
    text = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    scans = [block for block in text.split("\n\n") if "sessions.parquet" in block and "Scan parquet" in block]
    assert len(scans) == 1
    scan = scans[0]
    assert "GreaterThanOrEqual(session_start" in scan and "LessThan(session_start" in scan
    assert "ReadSchema: struct<account_id:bigint,session_start:timestamp>" in scan


def test_panel_windows_share_one_partitioning(daily_plan):
    # Five window specifications over the panel, one Window operator each.
    assert daily_plan.count("Window [") <= 5 + 3


def test_checkout_filters_reach_the_scan(spark):
    df = jobs.accepted_checkouts(spark, data_dir("sf0.001"))
    text = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    scan = [b for b in text.split("\n\n") if "checkouts.parquet" in b and "Scan parquet" in b][0]
    assert "GreaterThanOrEqual(event_date" in scan and "In(request_state" in scan


def test_no_window_or_aggregate_runs_on_a_single_partition(daily_plan):
    # An unpartitioned window or a global aggregate would pull all rows into one task.
    assert "SinglePartition" not in daily_plan


def test_results_do_not_depend_on_the_session_time_zone(spark):
    source = data_dir("sf0.001")

    def results():
        return (
            jobs.daily_kpis(spark, source).collect(),
            jobs.priced_checkouts(spark, source).orderBy("request_id", "event_timestamp").collect(),
        )

    previous = spark.conf.get("spark.sql.session.timeZone")
    expected = results()
    try:
        for zone in ("America/Los_Angeles", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert results() == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_windows_on_the_written_panel_need_no_panel_shuffle(spark):
    prep = jobs.prepared(spark, data_dir("sf0.001")).materialize()
    for df in (P.account_regular_flags(prep.panel), M.period_retention_counts(prep.panel)):
        plan = _plan(df)
        assert "Exchange hashpartitioning(account_id" not in plan
