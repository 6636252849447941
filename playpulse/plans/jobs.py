"""Runnable jobs: each reads the source tables from a folder and returns one report.

Every job has the signature `job(spark, source_dir, start=None, end=None)`:
`source_dir` holds `<table>.parquet` for the five source tables, and
`start`/`end` are the inclusive UTC reporting range (defaults: 2023-08-10 and
the run date). Jobs are lazy; nothing runs until the caller acts on the
returned DataFrame.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession

from playpulse.operators import audits as A
from playpulse.operators import cohorts as K
from playpulse.operators import metrics as M
from playpulse.operators import panel as P
from playpulse.operators import players as L
from playpulse.operators import reports as R
from playpulse.operators import return_scores as N
from playpulse.operators import revenue as V
from playpulse.params import ReportRange
from playpulse.plans import daily as D
from playpulse.sources import sinks as W
from playpulse.sources import tables as S

DateArg = dt.date | str | None


def prepared(spark: SparkSession, source_dir: str, start: DateArg = None, end: DateArg = None) -> D.Prepared:
    return D.prepare(S.read_sources(spark, source_dir), ReportRange.of(start, end))


# --- sources and cleaning -------------------------------------------------------


def validate_sources(spark: SparkSession, source_dir: str, start: DateArg = None, end: DateArg = None) -> DataFrame:
    return S.validate_sources(S.read_sources(spark, source_dir))


def eligible_accounts(spark, source_dir, start=None, end=None) -> DataFrame:
    return prepared(spark, source_dir, start, end).eligible


def session_days(spark, source_dir, start=None, end=None) -> DataFrame:
    return prepared(spark, source_dir, start, end).session_days


def accepted_checkouts(spark, source_dir, start=None, end=None) -> DataFrame:
    return prepared(spark, source_dir, start, end).accepted


def priced_checkouts(spark, source_dir, start=None, end=None) -> DataFrame:
    return prepared(spark, source_dir, start, end).priced


def daily_payments(spark, source_dir, start=None, end=None) -> DataFrame:
    return prepared(spark, source_dir, start, end).payments


def account_milestones(spark, source_dir, start=None, end=None) -> DataFrame:
    return prepared(spark, source_dir, start, end).milestones


def account_day_panel(spark, source_dir, start=None, end=None) -> DataFrame:
    return prepared(spark, source_dir, start, end).panel


def reporting_calendar(spark, source_dir, start=None, end=None) -> DataFrame:
    return prepared(spark, source_dir, start, end).calendar


# --- audits ---------------------------------------------------------------------


def checkout_filter_breakdown(spark, source_dir, start=None, end=None) -> DataFrame:
    src = S.read_sources(spark, source_dir)
    return A.checkout_filter_breakdown(src.checkouts, src.accounts, ReportRange.of(start, end))


def unpriced_credit_amounts(spark, source_dir, start=None, end=None) -> DataFrame:
    prep = prepared(spark, source_dir, start, end)
    return A.unpriced_credit_amounts(prep.priced, prep.prices)


def out_of_range_payments(spark, source_dir, start=None, end=None) -> DataFrame:
    prep = prepared(spark, source_dir, start, end)
    return A.out_of_range_payments(prep.priced, prep.rng)


def first_purchase_mismatches(spark, source_dir, start=None, end=None) -> DataFrame:
    prep = prepared(spark, source_dir, start, end)
    return A.first_purchase_mismatches(prep.milestones, prep.candidate_payments)


# --- per account-day windows ------------------------------------------------------


def previous_row_flags(spark, source_dir, start=None, end=None) -> DataFrame:
    return P.previous_row_flags(prepared(spark, source_dir, start, end).panel)


def period_to_date_flags(spark, source_dir, start=None, end=None) -> DataFrame:
    return P.period_to_date_flags(prepared(spark, source_dir, start, end).panel)


def first_day_in_period(spark, source_dir, start=None, end=None) -> DataFrame:
    return P.first_day_in_period(prepared(spark, source_dir, start, end).panel)


def trailing_active_days(spark, source_dir, start=None, end=None) -> DataFrame:
    return P.trailing_active_days(prepared(spark, source_dir, start, end).panel)


def period_active_days(spark, source_dir, start=None, end=None) -> DataFrame:
    return P.period_active_days(prepared(spark, source_dir, start, end).panel)


def account_regular_flags(spark, source_dir, start=None, end=None) -> DataFrame:
    return P.account_regular_flags(prepared(spark, source_dir, start, end).panel)


def account_period_flags(spark, source_dir, start=None, end=None) -> DataFrame:
    return P.account_period_flags(prepared(spark, source_dir, start, end).panel)


def prior_period_flags(spark, source_dir, start=None, end=None) -> DataFrame:
    return P.prior_period_flags(prepared(spark, source_dir, start, end).panel)


def calendar_previous_day_flags(spark, source_dir, start=None, end=None) -> DataFrame:
    return P.calendar_previous_day_flags(prepared(spark, source_dir, start, end).panel)


def calendar_trailing_active_days(spark, source_dir, start=None, end=None) -> DataFrame:
    return P.calendar_trailing_active_days(prepared(spark, source_dir, start, end).panel)


# --- per-date metrics -----------------------------------------------------------


def new_users_by_date(spark, source_dir, start=None, end=None) -> DataFrame:
    prep = prepared(spark, source_dir, start, end)
    return M.new_users_by_date(prep.milestones, prep.rng)


def approx_new_users(spark, source_dir, start=None, end=None) -> DataFrame:
    prep = prepared(spark, source_dir, start, end)
    return M.new_users_by_date(prep.milestones, prep.rng, approx=True)


def new_customers_by_date(spark, source_dir, start=None, end=None) -> DataFrame:
    return M.new_customers_by_date(prepared(spark, source_dir, start, end).panel)


def daily_revenue(spark, source_dir, start=None, end=None) -> DataFrame:
    return M.daily_revenue(prepared(spark, source_dir, start, end).panel)


def daily_actives(spark, source_dir, start=None, end=None) -> DataFrame:
    return M.daily_actives(prepared(spark, source_dir, start, end).panel)


def approx_daily_actives(spark, source_dir, start=None, end=None) -> DataFrame:
    return M.daily_actives(prepared(spark, source_dir, start, end).panel, approx=True)


def period_first_counts(spark, source_dir, start=None, end=None) -> DataFrame:
    return M.period_first_counts(prepared(spark, source_dir, start, end).panel)


def period_to_date_actives(spark, source_dir, start=None, end=None) -> DataFrame:
    return M.period_to_date_actives(prepared(spark, source_dir, start, end).panel)


def approx_period_to_date_actives(spark, source_dir, start=None, end=None) -> DataFrame:
    return M.period_to_date_actives(prepared(spark, source_dir, start, end).panel, approx=True)


def day_retention_counts(spark, source_dir, start=None, end=None) -> DataFrame:
    return M.day_retention_counts(prepared(spark, source_dir, start, end).panel)


def period_retention_counts(spark, source_dir, start=None, end=None) -> DataFrame:
    return M.period_retention_counts(prepared(spark, source_dir, start, end).panel)


def rolling_regulars(spark, source_dir, start=None, end=None) -> DataFrame:
    return M.rolling_regulars(prepared(spark, source_dir, start, end).panel)


def period_regulars(spark, source_dir, start=None, end=None) -> DataFrame:
    return M.period_regulars(prepared(spark, source_dir, start, end).panel)


def calendar_day_retention(spark, source_dir, start=None, end=None) -> DataFrame:
    return M.calendar_day_retention(prepared(spark, source_dir, start, end).panel)


def calendar_period_retention(spark, source_dir, start=None, end=None) -> DataFrame:
    return M.calendar_period_retention(prepared(spark, source_dir, start, end).panel)


def calendar_rolling_regulars(spark, source_dir, start=None, end=None) -> DataFrame:
    return M.calendar_rolling_regulars(prepared(spark, source_dir, start, end).panel)


# --- cohorts --------------------------------------------------------------------


def cohort_account_value(spark, source_dir, start=None, end=None) -> DataFrame:
    prep = prepared(spark, source_dir, start, end)
    return K.cohort_account_value(prep.milestones, prep.candidate_payments, prep.rng)


def cohort_rollup(spark, source_dir, start=None, end=None) -> DataFrame:
    prep = prepared(spark, source_dir, start, end)
    return K.cohort_rollup_from_payments(prep.candidate_payments, prep.milestones, prep.rng)


def approx_cohort_rollup(spark, source_dir, start=None, end=None) -> DataFrame:
    prep = prepared(spark, source_dir, start, end)
    return K.cohort_rollup_from_payments(prep.candidate_payments, prep.milestones, prep.rng, approx=True)


def cohort_horizon_curve(spark, source_dir, start=None, end=None) -> DataFrame:
    return K.cohort_horizon_curve(cohort_rollup(spark, source_dir, start, end))


def cohort_revenue_by_month(spark, source_dir, start=None, end=None) -> DataFrame:
    return V.cohort_revenue_by_month(cohort_rollup(spark, source_dir, start, end))


def cohort_revenue_forecast(spark, source_dir, start=None, end=None) -> DataFrame:
    prep = prepared(spark, source_dir, start, end)
    return V.cohort_revenue_forecast(prep.milestones, prep.candidate_payments, prep.session_days, prep.rng)


def revenue_reconciliation(spark, source_dir, start=None, end=None) -> DataFrame:
    return V.revenue_reconciliation(prepared(spark, source_dir, start, end).priced)


# --- players ----------------------------------------------------------------------


def daily_playtime(spark, source_dir, start=None, end=None, rejected_root: str | None = None) -> DataFrame:
    """Playtime per day and platform; sessions without one are stored at `rejected_root`, each with its reason.

    By default that table lies under the shared folder. Read it with `sinks.read_table`.
    """
    prep = prepared(spark, source_dir, start, end)
    root = rejected_root or _table_root(spark, source_dir, "unusable_sessions")
    W.replace_table(L.unusable_sessions(prep.sources.sessions), root)
    return L.daily_playtime(prep.sources.sessions, prep.eligible, prep.rng, prep.parts)


def cohort_play_retention(spark, source_dir, start=None, end=None) -> DataFrame:
    prep = prepared(spark, source_dir, start, end)
    return L.cohort_play_retention(prep.session_days, prep.milestones, prep.rng)


def monthly_player_movement(spark, source_dir, start=None, end=None) -> DataFrame:
    return L.monthly_player_movement(account_period_flags(spark, source_dir, start, end))


def new_player_return_scores(spark, source_dir, start=None, end=None) -> DataFrame:
    """Return scores of recent new players. The first weeks are stored once, for training and scoring."""
    prep = prepared(spark, source_dir, start, end)
    root = _table_root(spark, source_dir, "first_weeks")
    W.replace_table(N.first_weeks(prep.sources.sessions, prep.milestones, prep.rng), root)
    latest = prep.session_days.agg({"metric_date": "max"}).first()[0]
    return N.new_player_return_scores(W.read_table(spark, root), latest)


# --- the daily table and its reports ------------------------------------------------


def _table_root(spark: SparkSession, source_dir: str, table: str) -> str:
    """Where the stored `table` of a source lies, under the shared folder named by `spark.checkpoint.dir`."""
    return f"{W.shared_folder(spark)}/playpulse/{table}/{hashlib.sha256(source_dir.encode()).hexdigest()[:16]}"


def daily_kpis(spark, source_dir, start=None, end=None) -> DataFrame:
    """The daily KPI table, also published as the temporary view `df_daily`."""
    return W.publish_view(D.daily_kpis(prepared(spark, source_dir, start, end)), "df_daily")


def approx_daily_kpis(spark, source_dir, start=None, end=None) -> DataFrame:
    return D.daily_kpis(prepared(spark, source_dir, start, end), approx=True)


def kpi_summary(spark, source_dir, start=None, end=None) -> DataFrame:
    """The 62-column summary, also published as the temporary view `summary_kpis`."""
    return W.publish_view(R.kpi_summary(daily_kpis(spark, source_dir, start, end)), "summary_kpis")


def month_to_date_totals(spark, source_dir, start=None, end=None) -> DataFrame:
    return R.month_to_date_totals(daily_kpis(spark, source_dir, start, end))


def retention_ratios(spark, source_dir, start=None, end=None) -> DataFrame:
    return R.retention_ratios(daily_kpis(spark, source_dir, start, end))


def retention_series(spark, source_dir, start=None, end=None) -> DataFrame:
    return R.retention_series(kpi_summary(spark, source_dir, start, end))


def cohort_d7_conversion(spark, source_dir, start=None, end=None) -> DataFrame:
    return R.cohort_conversion(kpi_summary(spark, source_dir, start, end), horizon=7)


def monthly_rollup(spark, source_dir, start=None, end=None) -> DataFrame:
    return R.monthly_rollup(kpi_summary(spark, source_dir, start, end))


def monthly_conversion(spark, source_dir, start=None, end=None) -> DataFrame:
    return R.monthly_conversion(monthly_rollup(spark, source_dir, start, end))


def customer_share(spark, source_dir, start=None, end=None) -> DataFrame:
    return R.customer_share(monthly_rollup(spark, source_dir, start, end))


def purchase_rate(spark, source_dir, start=None, end=None) -> DataFrame:
    return R.purchase_rate(monthly_rollup(spark, source_dir, start, end))


def run_rate_matrix(spark, source_dir, start=None, end=None) -> DataFrame:
    return R.run_rate_matrix(monthly_rollup(spark, source_dir, start, end))


def view_row_counts(spark, source_dir, start=None, end=None) -> DataFrame:
    """Row counts of the published views `df_daily` and `summary_kpis`."""
    summary = kpi_summary(spark, source_dir, start, end)
    return R.view_row_counts({"df_daily": spark.table("df_daily"), "summary_kpis": summary})


def daily_kpis_table(spark, source_dir, start=None, end=None, table_root: str | None = None) -> DataFrame:
    """Replace the stored daily KPI table with this run's daily KPIs and read it back.

    The table lives at `table_root`, by default under the shared folder named
    by `spark.checkpoint.dir`. Each run stores a complete new version and
    commits it last, so readers never see a mix of two runs.
    """
    table_root = table_root or _table_root(spark, source_dir, "daily_kpis_table")
    W.replace_table(D.daily_kpis(prepared(spark, source_dir, start, end)), table_root)
    return W.read_table(spark, table_root)


def monthly_kpis_table(spark, source_dir, start=None, end=None, table_root: str | None = None) -> DataFrame:
    """Replace the stored monthly KPI table with this run's monthly rollup and read it back, as `daily_kpis_table` does."""
    table_root = table_root or _table_root(spark, source_dir, "monthly_kpis_table")
    W.replace_table(monthly_rollup(spark, source_dir, start, end), table_root)
    return W.read_table(spark, table_root)


def publish_kpis(spark, source_dir, start=None, end=None, path: str | None = None) -> DataFrame:
    """Publish one run: cached views `df_daily` and `summary_kpis`, and the summary as the CSV file at `path`.

    A later run to the same path takes the earlier export's place. Returns the control totals of the three
    outputs, each measured on what was published. By default the file lies under the shared folder.
    """
    path = path or _table_root(spark, source_dir, "published_kpis") + ".csv"
    daily = W.publish_view(D.daily_kpis(prepared(spark, source_dir, start, end)), "df_daily", cache=True)
    summary = W.publish_view(R.kpi_summary(daily), "summary_kpis", cache=True)
    W.replace_csv(summary, path)
    exported = spark.read.schema(summary.schema).csv(path, header=True, nullValue="NA")
    return R.control_totals(
        {"df_daily": spark.table("df_daily"), "summary_kpis": spark.table("summary_kpis"), "summary_csv": exported}
    )


def kpi_summary_csv(spark, source_dir, start=None, end=None, path: str | None = None) -> DataFrame:
    """Export the KPI summary as CSV (header, NA for NULL, date order) and read the file back.

    Without `path` the export goes to a new folder under the shared folder.
    The read-back uses the summary's own schema, so a round trip returns the
    same rows and types.
    """
    summary = kpi_summary(spark, source_dir, start, end)
    if path is None:
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        path = f"{W.shared_folder(spark)}/playpulse/kpi_summary_csv/{stamp}"
    W.export_csv(summary, path)
    return spark.read.schema(summary.schema).csv(path, header=True, nullValue="NA")


def report_set(spark, source_dir, start=None, end=None, materialize: bool = True) -> dict[str, DataFrame]:
    """Every batch report of one run, sharing one computation of the panel.

    With `materialize` (the default) the account-day panel is written once
    to the shared folder as a table bucketed by account (and the payments
    checkpointed), so the sessions are scanned once for all reports, each
    report's lineage starts at the written panel, and the account windows
    read it without a shuffle. The daily table has one row per reporting date; it
    is cached and published as the view `df_daily`, the summary as
    `summary_kpis`. Nothing runs until a report is acted on, except the
    checkpoint itself.
    """
    prep = prepared(spark, source_dir, start, end)
    if materialize:
        prep.materialize()
    panel = prep.panel
    daily = W.publish_view(D.daily_kpis(prep), "df_daily", cache=True)
    summary = W.publish_view(R.kpi_summary(daily), "summary_kpis")
    monthly = R.monthly_rollup(summary)
    return {
        "account_day_panel": panel,
        "reporting_calendar": prep.calendar,
        "previous_row_flags": P.previous_row_flags(panel),
        "period_to_date_flags": P.period_to_date_flags(panel),
        "first_day_in_period": P.first_day_in_period(panel),
        "trailing_active_days": P.trailing_active_days(panel),
        "period_active_days": P.period_active_days(panel),
        "account_regular_flags": P.account_regular_flags(panel),
        "account_period_flags": P.account_period_flags(panel),
        "prior_period_flags": P.prior_period_flags(panel),
        "calendar_previous_day_flags": P.calendar_previous_day_flags(panel),
        "calendar_trailing_active_days": P.calendar_trailing_active_days(panel),
        "new_users_by_date": M.new_users_by_date(prep.milestones, prep.rng),
        "new_customers_by_date": M.new_customers_by_date(panel),
        "daily_revenue": M.daily_revenue(panel),
        "daily_actives": M.daily_actives(panel),
        "period_first_counts": M.period_first_counts(panel),
        "period_to_date_actives": M.period_to_date_actives(panel),
        "day_retention_counts": M.day_retention_counts(panel),
        "period_retention_counts": M.period_retention_counts(panel),
        "rolling_regulars": M.rolling_regulars(panel),
        "period_regulars": M.period_regulars(panel),
        "calendar_day_retention": M.calendar_day_retention(panel),
        "calendar_period_retention": M.calendar_period_retention(panel),
        "calendar_rolling_regulars": M.calendar_rolling_regulars(panel),
        "cohort_rollup": K.cohort_rollup_from_payments(prep.candidate_payments, prep.milestones, prep.rng),
        "daily_kpis": daily,
        "kpi_summary": summary,
        "month_to_date_totals": R.month_to_date_totals(daily),
        "retention_ratios": R.retention_ratios(daily),
        "retention_series": R.retention_series(summary),
        "cohort_d7_conversion": R.cohort_conversion(summary, horizon=7),
        "monthly_rollup": monthly,
        "monthly_conversion": R.monthly_conversion(monthly),
        "customer_share": R.customer_share(monthly),
        "purchase_rate": R.purchase_rate(monthly),
        "run_rate_matrix": R.run_rate_matrix(monthly),
        "view_row_counts": R.view_row_counts({"df_daily": daily, "summary_kpis": summary}),
    }
