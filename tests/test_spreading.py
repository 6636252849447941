"""Work on a large session feed is dealt out by its number of rows."""

from __future__ import annotations

import pytest
from helpers import data_dir
from pyspark.sql import functions as F

from playpulse.operators import spreading
from playpulse.plans import jobs


@pytest.fixture
def large(monkeypatch):
    monkeypatch.setattr(spreading, "LARGE", 1)
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 100)


@pytest.mark.parametrize("name", ["session_days", "account_day_panel"])
def test_a_task_holds_a_small_part_of_a_large_feed(spark, large, name):
    parts = getattr(jobs, name)(spark, data_dir("sf0.001")).groupBy(F.spark_partition_id()).count()
    assert parts.count() > 20


@pytest.mark.parametrize("name", ["daily_kpis", "calendar_period_retention", "cohort_play_retention", "daily_playtime"])
def test_dealing_out_changes_no_result(spark, monkeypatch, name):
    rows = lambda: sorted(getattr(jobs, name)(spark, data_dir("sf0.001")).collect(), key=str)
    before = rows()
    monkeypatch.setattr(spreading, "LARGE", 1)
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 400)
    assert before and rows() == before
