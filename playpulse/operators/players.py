"""How players come, stay and go: playtime, weekly retention, monthly movement."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playpulse.functions.counting import ratio
from playpulse.functions.dates import date_in_range, timestamp_on_utc_dates, utc_date_of_timestamp, week_start
from playpulse.operators.cleaning import restrict_to_eligible
from playpulse.operators.spreading import spread
from playpulse.params import ReportRange

MICROS_PER_HOUR = 3_600_000_000
UNKNOWN_PLATFORM = "unknown"

#: Populations of the movement report and the monthly flag that puts an account in each.
POPULATIONS = {"users": "was_active", "customers": "was_active_customer", "payers": "paid"}


def unusable_reason() -> Column:
    """Why a session has no playtime; NULL for a usable one."""
    return (
        F.when(F.col("session_start").isNull(), "no start")
        .when(F.col("session_end").isNull(), "no end")
        .when(F.col("session_end") < F.col("session_start"), "ends before it starts")
    )


def unusable_sessions(sessions: DataFrame) -> DataFrame:
    """Every session without a playtime once, with the reason. Repeated deliveries are equal rows."""
    rejected = sessions.withColumn("reason", unusable_reason()).where(F.col("reason").isNotNull())
    return rejected.dropDuplicates(["session_id"])


def platform_name() -> Column:
    name = F.lower(F.trim("platform"))
    return F.when(name != "", name).otherwise(UNKNOWN_PLATFORM)


def daily_playtime(sessions: DataFrame, eligible: DataFrame, rng: ReportRange, parts: int | None = None) -> DataFrame:
    """Players, sessions and hours per start date and platform, over usable sessions of eligible accounts.

    Repeated deliveries are merged by session, then sessions by account and day. So an
    account with very many sessions is spread out first, and reaches the join as few rows. `parts` is
    the number from `spreading.parts_for`.
    """
    started = sessions.where(timestamp_on_utc_dates("session_start", rng.start, rng.end) & unusable_reason().isNull())
    played = started.select(
        "session_id",
        "account_id",
        utc_date_of_timestamp("session_start").alias("metric_date"),
        platform_name().alias("platform"),
        (F.unix_micros("session_end") - F.unix_micros("session_start")).alias("micros"),
    )
    played = spread(played, parts, "session_id").dropDuplicates(["session_id"])
    per_player = spread(played, parts, "account_id", "metric_date", "platform").groupBy("account_id", "metric_date", "platform").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("micros").alias("micros")
    )
    return (
        restrict_to_eligible(per_player, eligible, parts)
        .groupBy("metric_date", "platform")
        .agg(
            F.count(F.lit(1)).alias("players"),
            F.sum("sessions").alias("sessions"),
            (F.sum("micros") / MICROS_PER_HOUR).alias("playtime_hours"),
        )
    )


def cohort_play_retention(session_days: DataFrame, milestones: DataFrame, rng: ReportRange) -> DataFrame:
    """Of the accounts that first played in a week, how many play in each week since, idle weeks included.

    Only distinct account-weeks are joined to the cohorts; what follows has a row per pair of weeks at most.
    """
    members = milestones.where(date_in_range("first_login_dt", rng.start, rng.end)).select(
        "account_id", week_start("first_login_dt").alias("cohort_week")
    )
    weeks = session_days.select("account_id", week_start("metric_date").alias("week")).distinct()
    active = weeks.join(members, "account_id").groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("active_accounts"))
    latest = session_days.agg(F.max(week_start("metric_date"))).scalar()
    cohorts = members.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size")).withColumn("latest", latest)
    grid = cohorts.where("cohort_week <= latest").withColumn(
        "week", F.explode(F.sequence("cohort_week", "latest", F.expr("INTERVAL 7 DAYS")))
    )
    found = F.coalesce("active_accounts", F.lit(0).cast("bigint"))
    return grid.join(active, ["cohort_week", "week"], "left").select(
        "cohort_week",
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since"),
        "cohort_size",
        found.alias("active_accounts"),
        ratio(found, "cohort_size").alias("retention"),
    )


def monthly_player_movement(period_flags: DataFrame) -> DataFrame:
    """First-time, retained, returned and lost accounts per population and month, months without activity included.

    `period_flags` has one row per account, grain and period (see `account_period_flags`). An account's flagged months
    are compared with each other, so one shuffle by account serves all populations.
    """
    populations = F.inline(
        F.array(*[F.struct(F.lit(name).alias("population"), F.col(flag).alias("flagged")) for name, flag in POPULATIONS.items()])
    )
    months = period_flags.where("grain = 'month'").select("account_id", F.col("period_start").alias("month"), populations)
    own = Window.partitionBy("account_id", "population", "flagged").orderBy("month")
    seen = months.withColumns({"before": F.lag("month").over(own), "after": F.lead("month").over(own)})
    last_month, next_month = F.add_months("month", -1), F.add_months("month", 1)
    counts = {
        "active_accounts": F.lit(True),
        "first_time_accounts": F.col("before").isNull(),
        "retained_accounts": F.col("before") == last_month,
        "returned_accounts": F.col("before") < last_month,
        "leaving": F.col("after").isNull() | (F.col("after") > next_month),
    }
    # Months with rows but without flagged ones count 0; months without any row are filled in below.
    counted = seen.groupBy("population", "month").agg(*[F.count_if(F.col("flagged") & c).alias(name) for name, c in counts.items()])
    span = counted.groupBy("population").agg(F.min("month").alias("first"), F.max("month").alias("last"))
    grid = span.select("population", F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    filled = grid.join(counted, ["population", "month"], "left").fillna(0)
    ordered = Window.partitionBy("population").orderBy("month")
    lost = F.coalesce(F.lag("leaving").over(ordered), F.lit(0).cast("bigint"))
    result = filled.withColumns({"lost_accounts": lost, "previous": F.lag("active_accounts").over(ordered)})
    names = [name for name in counts if name != "leaving"]
    return result.select("population", "month", *names, "lost_accounts", ratio("lost_accounts", "previous").alias("churn_rate"))
