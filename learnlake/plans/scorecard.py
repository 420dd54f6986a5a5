"""Monthly scorecard of every tenant, from accounts, enrolments, attempts and telemetry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlake.functions.dates import parse_time
from learnlake.plans.enrolments import enrolment_time, issued_certificates
from learnlake.plans.telemetry import DEFAULT_PRODUCERS, play_sessions
from learnlake.sources import telemetry as tl
from learnlake.sources.tables import Tables

COUNTS = ["new_users", "enrolments", "completions", "certificates", "attempts"]


def _records(rows: DataFrame, user: str, time: Column, figure: str | None, seconds: Column | None = None) -> DataFrame:
    """Rows as (user, month, figure, active, seconds); those without a date are left out."""
    return rows.select(
        F.col(user).alias("id"), F.trunc(F.to_date(time), "month").alias("month"), F.lit(figure).alias("figure"),
        F.lit(figure == "attempts" or seconds is not None).alias("active"),
        (seconds if seconds is not None else F.lit(0.0)).cast("double").alias("seconds"),
    ).where(F.col("month").isNotNull())


def tenant_monthly_scorecard(users: DataFrame, enrolments: DataFrame, attempts: DataFrame, events: DataFrame) -> DataFrame:
    """Per tenant and month: what its users did.

    Records are first summed per user and month.  That leaves one row for each active learner,
    so learners are counted without a distinct count, and only sums meet the user table.
    """
    plays = play_sessions(events, producers=DEFAULT_PRODUCERS, content_only=True)
    records = _records(users, "id", parse_time("createddate"), "new_users")
    for more in (
        _records(enrolments, "userid", enrolment_time(plain_dates=False), "enrolments"),
        _records(enrolments, "userid", F.col("completedon"), "completions"),
        _records(issued_certificates(enrolments), "userid", F.col("issued_on"), "certificates"),
        _records(attempts, "user_id", F.col("last_attempted_on"), "attempts"),
        _records(plays, "user_id", F.col("time"), None, seconds=F.col("time_spent")),
    ):
        records = records.unionByName(more)
    per_user = records.groupBy("id", "month").agg(
        *[F.count_if(F.col("figure") == c).alias(c) for c in COUNTS],
        F.max("active").alias("active"), F.coalesce(F.sum("seconds"), F.lit(0.0)).alias("seconds"),
    )
    tenants = users.where(F.col("rootorgid").isNotNull()).select("id", F.col("rootorgid").alias("tenant"))
    return per_user.join(tenants, "id").groupBy("tenant", "month").agg(
        *[F.sum(c).alias(c) for c in COUNTS],
        F.count_if("active").alias("active_learners"),
        (F.sum("seconds") / F.lit(60.0)).alias("minutes"),
    )


def tenant_monthly_scorecard_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return tenant_monthly_scorecard(t.user_accounts, t.user_enrolments, t.assessment_attempts, tl.events(t.telemetry_lines))
