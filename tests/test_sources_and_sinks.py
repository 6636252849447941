"""Schema and key checks on the sources; the stored-table and CSV sinks."""

from __future__ import annotations

import os
import tempfile

import pytest
from fixtures import build_sources, noon
from helpers import data_dir
from pyspark.sql import functions as F

from playpulse.params import ReportRange
from playpulse.plans import daily as D
from playpulse.plans import jobs
from playpulse.sources import sinks
from playpulse.sources import schemas
from playpulse.sources.tables import SchemaMismatch, check_schema, read_sources, validate_sources


def test_schema_mismatch_fails_fast(spark):
    src = read_sources(spark, data_dir("sf0.001"))
    with pytest.raises(SchemaMismatch, match="missing column is_player"):
        check_schema(src.accounts.drop("is_player"), schemas.ACCOUNTS, "accounts")
    with pytest.raises(SchemaMismatch, match="firstplay_date is string"):
        check_schema(src.accounts.withColumn("firstplay_date", F.lit("x")), schemas.ACCOUNTS, "accounts")


def test_repeated_account_key_blocks_the_report(spark):
    rng = ReportRange.of("2024-01-01", "2024-01-31")
    src = build_sources(
        spark,
        [(1, True, "2024-01-02"), (1, True, "2024-01-03")],
        [(1, noon("2024-01-05"))],
        [],
        [(500, 5.0)],
        [],
    )
    report = validate_sources(src).where("table_name = 'accounts'").collect()[0]
    assert (report["rows"], report["null_keys"], report["duplicate_keys"]) == (2, 0, 1)
    with pytest.raises(Exception, match="accounts.account_id must be unique"):
        D.daily_kpis(D.prepare(src, rng)).collect()


def test_replace_table_keeps_previous_content_until_commit(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "table")
    first = spark.range(3).withColumnRenamed("id", "n")
    sinks.replace_table(first, root)
    # A run that wrote its rows but stopped before committing is invisible.
    spark.range(100).withColumnRenamed("id", "n").write.parquet(f"{root}/versions/v9999999999999999-stopped")
    assert sorted(r.n for r in sinks.read_table(spark, root).collect()) == [0, 1, 2]
    sinks.replace_table(spark.range(5, 7).withColumnRenamed("id", "n"), root)
    assert sorted(r.n for r in sinks.read_table(spark, root).collect()) == [5, 6]


def test_daily_table_rerun_gives_the_same_table(spark):
    source = data_dir("sf0.001")
    root = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "daily")
    first = jobs.daily_kpis_table(spark, source, table_root=root).collect()
    again = jobs.daily_kpis_table(spark, source, table_root=root).collect()
    assert sorted(first) == sorted(again)
    assert len(first) == jobs.daily_kpis(spark, source).count()


def test_summary_csv_round_trip(spark):
    source = data_dir("sf0.001")
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "summary_csv")
    back = jobs.kpi_summary_csv(spark, source, path=path)
    expected = jobs.kpi_summary(spark, source)
    assert back.columns == expected.columns
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0
    header = open([os.path.join(path, f) for f in sorted(os.listdir(path)) if f.endswith(".csv")][0]).readline()
    assert header.startswith("metric_date,metric_date_dt,week_start,month_start,new_users")


def test_report_set_matches_the_single_reports(spark):
    source = data_dir("sf0.001")
    reports = jobs.report_set(spark, source)
    assert len(reports) == 38
    for name in (
        "account_day_panel",
        "previous_row_flags",
        "period_retention_counts",
        "calendar_period_retention",
        "cohort_rollup",
        "daily_kpis",
        "run_rate_matrix",
        "view_row_counts",
    ):
        single = getattr(jobs, name)(spark, source)
        assert reports[name].exceptAll(single).count() == 0 and single.exceptAll(reports[name]).count() == 0
    assert spark.table("df_daily").count() == reports["daily_kpis"].count()


def test_repeated_key_of_a_non_player_also_blocks_the_report(spark):
    rng = ReportRange.of("2024-01-01", "2024-01-31")
    src = build_sources(
        spark,
        [(1, True, "2024-01-02"), (2, False, "2024-01-03"), (2, False, "2024-01-03")],
        [(1, noon("2024-01-05"))],
        [],
        [(500, 5.0)],
        [],
    )
    with pytest.raises(Exception, match="accounts.account_id must be unique"):
        D.daily_kpis(D.prepare(src, rng)).collect()
