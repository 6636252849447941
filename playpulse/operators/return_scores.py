"""How likely recent new players are to still play in their second month.

A logistic regression learns from players whose second month ended before the scored ones began, and sees only the
first week of play. Its inputs don't change when a session is delivered again, and combine in any order,
so sessions are reduced to one row per account and day before their first shuffle.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playpulse.functions.dates import timestamp_on_utc_dates, utc_date_of_timestamp
from playpulse.params import ReportRange

#: Scored are players whose first day lies this many days before the latest session day.
OLDEST, YOUNGEST = 179, 6
FIRST_WEEK = 7
#: Days after the first one in which a player counts as returned.
SECOND_MONTH = (28, 55)
MICROS_PER_MINUTE = 60_000_000
#: Whether the player was there on each day, since late days of the week tell more than early ones; in how many hours; and for how long.
FEATURES = (*[f"played_day_{n}" for n in range(FIRST_WEEK)], "hours_started", "longest_session")


def _days(sessions: DataFrame, rng: ReportRange) -> DataFrame:
    """Per account and day: the hours in which sessions started, as bits, and the longest session in minutes."""
    hour = F.pmod(F.floor(F.unix_micros("session_start") / (60 * MICROS_PER_MINUTE)), F.lit(24)).cast("int")
    minutes = (F.unix_micros("session_end") - F.unix_micros("session_start")) / MICROS_PER_MINUTE
    return (
        sessions.where(timestamp_on_utc_dates("session_start", rng.start, rng.end))
        .groupBy("account_id", utc_date_of_timestamp("session_start").alias("metric_date"))
        .agg(
            F.bit_or(F.call_function("shiftleft", F.lit(1), hour)).alias("hours"),
            F.max(F.when(minutes >= 0, minutes)).alias("longest"),
        )
    )


def first_weeks(sessions: DataFrame, milestones: DataFrame, rng: ReportRange) -> DataFrame:
    """account_id, first_login_dt, the features of the first week, and `came_back`: any session in the second month."""
    day = F.datediff("metric_date", "first_login_dt")
    early = day.between(0, FIRST_WEEK - 1)
    players = milestones.where(F.col("first_login_dt") >= F.lit(rng.start)).select("account_id", "first_login_dt")
    joined = players.join(_days(sessions, rng), "account_id", "left")

    def known(column: Column) -> Column:
        return F.coalesce(column, F.lit(0)).cast("double")

    return joined.groupBy("account_id", "first_login_dt").agg(
        *[known(F.count_if(day == n)).alias(f"played_day_{n}") for n in range(FIRST_WEEK)],
        known(F.sum(F.when(early, F.bit_count("hours")))).alias("hours_started"),
        F.log1p(known(F.max(F.when(early, F.col("longest"))))).alias("longest_session"),
        F.coalesce(F.max(day.between(*SECOND_MONTH)), F.lit(False)).alias("came_back"),
    )


def fitted_score(examples: DataFrame) -> Column:
    """The estimated probability of `came_back` as an expression over the features; NULL without examples."""
    if examples.isEmpty():
        return F.lit(None).cast("double")
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(examples)
    model = LogisticRegression(labelCol="label").fit(rows.withColumn("label", F.col("came_back").cast("double")))
    terms = [F.lit(float(weight)) * F.col(name) for name, weight in zip(FEATURES, model.coefficients)]
    return 1 / (1 + F.exp(-sum(terms, F.lit(float(model.intercept)))))


def new_player_return_scores(players: DataFrame, latest) -> DataFrame:
    """account_id, first_login_dt, returned and return_score of recent new players.

    `players` comes from `first_weeks`, stored, since it is read more than once; `latest` is the latest day with a session of theirs.
    `returned` is NULL while a player's second month isn't over.
    """
    age = F.datediff(F.lit(latest), "first_login_dt")
    examples = players.where(age - SECOND_MONTH[1] > OLDEST)
    returned = F.when(age >= SECOND_MONTH[1], F.col("came_back"))
    return players.where(age.between(YOUNGEST, OLDEST)).select(
        "account_id", "first_login_dt", returned.alias("returned"), fitted_score(examples).alias("return_score")
    )
