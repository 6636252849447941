"""The daily KPI plan: sources -> account-day panel -> one aggregate per date.

The plan is laid out so the large inputs are shuffled as little as possible:

1. Sessions and checkouts are reduced to account-days in one shuffle each (keyed
   by account and date), and both land in the same partitioning, so their full
   outer join adds none. A large session feed is dealt out by its number of rows, here
   and in the next step, so that the memory of a task doesn't grow with the feed.
2. One shuffle by account joins the account-days to the milestones (eligible
   accounts with first-play and first-purchase dates); that join also removes
   ineligible accounts, so no separate semi-join is needed.
3. Every window is partitioned by account and runs on that partitioning.
   Cohort values come from the small per-account-day payments table, so the
   sessions are scanned once.
4. All per-date counts come from a single aggregate by date. The per-date,
   per-cohort and per-day-of-signup tables are bounded by the calendar, and
   adaptive execution turns their joins into broadcasts at run time.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playpulse.operators import cleaning as C
from playpulse.operators import metrics as M
from playpulse.operators import panel as P
from playpulse.operators.cohorts import cohort_rollup_from_payments
from playpulse.operators.reports import DAILY_KPI_COLUMNS
from playpulse.operators.spreading import parts_for
from playpulse.params import ReportRange
from playpulse.sources.sinks import shared_folder
from playpulse.sources.tables import LazySources, Sources


@dataclass
class Prepared:
    """Lazily built intermediate tables of one run, shared by the reports."""

    sources: Sources | LazySources
    rng: ReportRange

    @cached_property
    def parts(self) -> int | None:
        return parts_for(self.sources.sessions)

    @cached_property
    def eligible(self) -> DataFrame:
        return C.checked_eligible_accounts(self.sources.accounts)

    @cached_property
    def milestones(self) -> DataFrame:
        return C.account_milestones(self.eligible, self.sources.first_purchases)

    @cached_property
    def prices(self) -> DataFrame:
        return C.price_lookup(self.sources.credit_prices)

    # Eligible-only tables, each a report of its own.
    @cached_property
    def session_days(self) -> DataFrame:
        return C.session_days(self.sources.sessions, self.eligible, self.rng, self.parts)

    @cached_property
    def accepted(self) -> DataFrame:
        return C.accepted_checkouts(self.sources.checkouts, C.eligible_accounts(self.sources.accounts), self.rng)

    @cached_property
    def priced(self) -> DataFrame:
        return C.priced_checkouts(self.accepted, self.sources.credit_prices, self.prices)

    @cached_property
    def payments(self) -> DataFrame:
        # Aggregate first, then keep eligible accounts: the join sees one row
        # per account-day instead of every checkout row. Same rows as
        # aggregating the eligible priced checkouts.
        return C.restrict_to_eligible(self.candidate_payments, self.eligible)

    # The panel path: account-days and payments of all accounts, made
    # eligible by the join with the milestones.
    @cached_property
    def candidate_payments(self) -> DataFrame:
        priced = C.priced_checkouts(
            C.accepted_checkout_candidates(self.sources.checkouts, self.rng),
            self.sources.credit_prices,
            self.prices,
        )
        return C.daily_payments(priced)

    @cached_property
    def panel(self) -> DataFrame:
        days = C.session_day_candidates(self.sources.sessions, self.rng, self.parts)
        return P.account_day_panel(days, self.candidate_payments, self.milestones, self.parts)

    @cached_property
    def calendar(self) -> DataFrame:
        return P.reporting_calendar(self.panel)

    def materialize(self, buckets: int | None = None) -> "Prepared":
        """Write the panel as a table bucketed by account, and checkpoint the payments.

        The panel goes to a new folder under the shared folder (`spark.checkpoint.dir`)
        as a table bucketed and sorted by account, registered in the session
        catalog. Every report derived afterwards reads it instead of
        recomputing it from the raw feeds, and because it is stored
        partitioned by account, the account windows run on it without another
        shuffle. A lost executor then costs a re-read of written files, not a
        rescan of the sessions. `buckets` defaults to the session's shuffle
        partition count.
        """
        # First, so that the panel below is built on the written payments.
        self.__dict__["candidate_payments"] = self.candidate_payments.checkpoint(eager=True)
        spark = self.panel.sparkSession
        n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        name = f"playpulse_panel_{uuid.uuid4().hex[:12]}"
        path = f"{shared_folder(spark)}/playpulse/panels/{name}"
        (
            self.panel.write.bucketBy(n, "account_id")
            .sortBy("account_id", "metric_date")
            .option("path", path)
            .saveAsTable(name)
        )
        self.__dict__["panel"] = spark.table(name)
        self.__dict__.pop("calendar", None)
        return self


def prepare(sources: Sources | LazySources, rng: ReportRange | None = None) -> Prepared:
    return Prepared(sources, rng or ReportRange())


def per_date_exprs(approx: bool) -> list:
    return [
        *M.new_customer_exprs(),
        *M.revenue_exprs(),
        *M.day_retention_exprs(),
        *M.period_retention_exprs(),
        *M.rolling_regular_exprs(),
        *M.period_regular_exprs(),
        *(M.active_sketch_exprs() if approx else [*M.daily_active_exprs(), *M.period_increment_exprs()]),
    ]


def daily_kpis(prep: Prepared, approx: bool = False) -> DataFrame:
    """The 47-column daily KPI table, one row per reporting date, ordered by date.

    With `approx=True` new users, cohort sizes and the daily, weekly and monthly actives
    are estimated from one sketch per date and population. The other counts already have one row per account and
    date, where counting rows costs less than a sketch; they, revenue and conversion stay exact.
    """
    wide = P.enrich_panel(prep.panel)
    per_date = M.by_date(wide, per_date_exprs(approx))
    per_date = M.with_estimated_actives(per_date) if approx else M.with_period_to_date_totals(per_date)
    # New users per first-play date are also the cohort sizes: count them once.
    new_users = M.new_users_by_date(prep.milestones, prep.rng, approx)
    sizes = new_users.select(F.col("metric_date").alias("cohort_date"), F.col("new_users").alias("cohort_size"))
    cohorts = cohort_rollup_from_payments(
        prep.candidate_payments, prep.milestones, prep.rng, approx, sizes=sizes
    ).withColumnRenamed("cohort_date", "metric_date")
    out = per_date.join(new_users, "metric_date", "left").join(cohorts, "metric_date", "left")
    return out.select(*DAILY_KPI_COLUMNS).orderBy("metric_date")

