"""The nightly run that brings the stored platform tables up to date.

Eight jobs run in a fixed order, each on the tables as the earlier ones left them.  What a job finds
is written aside first and then merged into its table, so a dry run is the same run without the
merge.  Every job finds nothing to change in a table that it has already been applied to; a run that
was stopped is therefore just started again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlake.plans import assessment, enrolments, users
from learnlake.plans.telemetry import activity_bounds
from learnlake.session import ensure_checkpoint_dir
from learnlake.sources import sinks
from learnlake.sources import telemetry as tl
from learnlake.sources.store import StoredTable
from learnlake.sources.tables import Tables

ENROLMENT = ("userid", "courseid", "batchid")
ATTEMPT = ("user_id", "course_id", "batch_id", "content_id", "attempt_id")
# Keys of each stored table, and the columns that its buckets go by.
STORED = {
    "course_batches": (("courseid", "batchid"), ("batchid",)),
    "user_enrolments": (ENROLMENT, ("batchid",)),
    "assessment_attempts": (ATTEMPT, ("batch_id",)),
    "activity_aggregates": (("activity_type", "activity_id", "user_id", "context_id"), ("context_id",)),
}
PROFILES = "user_profiles"


def stored_tables(t: Tables, store: str) -> dict[str, StoredTable]:
    """The stored tables under ``store``, started from the platform's tables where they are missing."""
    tables = {name: StoredTable(t.spark, f"{store}/{name}", *how) for name, how in STORED.items()}
    for name, table in tables.items():
        if not table.exists():
            table.create(getattr(t, name), shuffled=False)
    return tables | {PROFILES: StoredTable(t.spark, f"{store}/{PROFILES}", ("userid",), ("userid",))}


def store_profiles(cache: StoredTable, profiles: DataFrame) -> None:
    """Bring the profile cache up to date: changed users are replaced, vanished ones go, anonymous rows stay."""
    if not cache.exists():
        cache.create(profiles)
        return
    named = cache.read().where(F.coalesce("signin_type", F.lit(users.ANONYMOUS)) != users.ANONYMOUS)
    cache.delete(named.join(profiles, "userid", "left_anti"))
    cache.merge(profiles)


def nightly_maintenance(spark: SparkSession, root: str, store: str, today: dt.date = enrolments.DEFAULT_AS_OF, dry_run: bool = False) -> DataFrame:
    """Run all jobs for ``today`` and report, per job, the rows written and then stored in its table."""
    ensure_checkpoint_dir(spark)
    t = Tables(spark, root)
    tables, aside = stored_tables(t, store), f"{store}/changes/{sinks.stamp(today)}"
    bounds = activity_bounds(tl.events(t.telemetry_lines)).checkpoint()

    def now(name: str) -> DataFrame:
        return tables[name].read()

    # Changes have the columns of the table that they update.
    jobs = [
        ("update_batch_status", "course_batches", lambda: enrolments.update_batch_status(now("course_batches"), today).select(
            "courseid", "batchid", F.col("new_status").alias("status"))),
        ("enrolment_date_backfill", "user_enrolments", lambda: enrolments.enrolment_date_backfill(now("user_enrolments"), now("course_batches"), bounds)),
        ("prune_stale_progress", "user_enrolments", lambda: enrolments.prune_stale_progress(now("user_enrolments"), t.content_hierarchy).drop("removed")),
        ("completion_repairs", "user_enrolments", lambda: enrolments.completion_repairs(
            now("user_enrolments"), t.content_hierarchy, now("course_batches"), bounds)),
        ("pending_certificates", None, lambda: enrolments.pending_certificates(now("user_enrolments"), now("course_batches"))),
        ("correct_attempts", "assessment_attempts", lambda: assessment.whole_invalid_attempts(now("assessment_attempts"), t.content_catalog)),
        ("backfill_score_metrics", "activity_aggregates", lambda: assessment.backfill_score_metrics(now("activity_aggregates"), now("assessment_attempts"))),
        ("build_user_profiles", PROFILES, lambda: users.build_user_profiles(t.user_accounts, t.user_memberships, t.organisations, t.locations)),
    ]
    report = []
    for position, (job, name, find) in enumerate(jobs, 1):
        find().write.mode("overwrite").parquet(f"{aside}/{job}")
        found = spark.read.parquet(f"{aside}/{job}")
        written = found.count()
        if not dry_run and written:
            if job == "pending_certificates":
                sinks.write_events(found, f"{store}/events/{sinks.stamp(today)}/{job}", mode="overwrite")
            elif job == "correct_attempts":
                # Deleted rows are kept beside the table, by the version that no longer has them.
                found.write.mode("overwrite").parquet(f"{store}/deleted_attempts/version={tables[name].version() + 1}")
                tables[name].delete(found)
            elif job == "build_user_profiles":
                store_profiles(tables[name], found)
            else:
                tables[name].merge(found)
        stored = tables[name].read().count() if name and tables[name].exists() else None if name is None else 0
        report.append((job, position, written, stored))
    return spark.createDataFrame(report, "job string, position int, written bigint, stored bigint")


def nightly_maintenance_job(spark: SparkSession, root: str, store: str | None = None, **options) -> DataFrame:
    """The nightly run on the tables stored at ``store``, or on fresh copies."""
    return nightly_maintenance(spark, root, store or sinks.scratch_path(spark, "platform-tables"), **options)
