"""Publishes the scheduled reports as files for each tenant."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlake.functions.text import label
from learnlake.plans import enrolments as en
from learnlake.plans import geography, telemetry
from learnlake.sources import sinks
from learnlake.sources.tables import Tables

UNDIVIDED = "all"
UNKNOWN = "unknown"
FOLDER = "tenant"
# Reports on courses, which are also kept day by day.
CUMULATIVE = ("course_enrolment_report", "course_consumption_report")


def with_course_slug(report: DataFrame, catalog: DataFrame, orgs: DataFrame) -> DataFrame:
    """The report with the slug of the tenant that owns each course, 'unknown' where there is none."""
    owners = catalog.select(F.col("identifier").alias("courseid"), F.col("channel").alias("_owner"))
    tenants = orgs.where("istenant").select(F.col("id").alias("_owner"), "slug")
    slugs = owners.join(tenants, "_owner").select("courseid", "slug")
    return report.join(slugs, "courseid", "left").withColumn("slug", F.coalesce("slug", F.lit(UNKNOWN)))


def scheduled_reports(t: Tables) -> dict[str, tuple[DataFrame, str | None]]:
    """Every scheduled report with the column that divides it among tenants."""
    schools = geography.geo_school_list(t.organisations, t.locations)
    consumption = telemetry.course_consumption_report(t.telemetry_lines, t.content_catalog, t.course_batches)
    return {
        "course_enrolment_report": (
            en.course_enrolment_report(t.content_catalog, t.course_batches, t.organisations, t.user_enrolments), "tenant_slug"),
        "course_consumption_report": (with_course_slug(consumption, t.content_catalog, t.organisations), "slug"),
        "geo_school_list": (schools, "slug"),
        "geo_district_summary": (geography.geo_district_summary(schools), "slug"),
        "collection_summary": (
            en.collection_summary(t.user_enrolments, t.course_batches, t.content_catalog, t.user_accounts, t.locations), None),
        "certification_metrics": (en.certification_metrics(t.course_batches, t.user_enrolments, t.assessment_attempts), None),
    }


def publish(report: DataFrame, name: str, slug: str | None, out: str, day: dt.date) -> DataFrame:
    """Write one report, dated and as the latest, in a folder for each tenant; returns rows per slug as read back.

    Folder names hold the slug URL-encoded behind a dash, so that blanks and empty slugs stay apart.
    A second run for the same day replaces that day's files by equal ones.
    """
    encoded = F.url_encode(F.col(slug) if slug else F.lit(UNDIVIDED))
    rows = report.withColumn(FOLDER, F.concat(F.lit("-"), encoded))
    how = {"fmt": "json" if name == "collection_summary" else "csv", "partition_by": [FOLDER],
           "labels": {c: label(c) for c in report.columns}}
    dated, _ = sinks.write_dated_report(rows, out, name, day, mode="overwrite", **how)
    written = sinks.read_report(rows, dated, **how)
    if name in CUMULATIVE:
        fold_day(written, f"{out}/{name}/cumulative", day)
    return written.groupBy(F.url_decode(F.substring(FOLDER, 2, 2**31 - 1)).alias("slug")).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(name).alias("report"), "slug", "rows")


def fold_day(written: DataFrame, path: str, day: dt.date) -> None:
    """Put the day's rows into the cumulative report in place of any it already holds for that day.

    Every run leaves one row without a tenant, so that a day without rows is replaced too.
    """
    plain = written.select(*[F.col(c).alias(c.lower().replace(" ", "_")) for c in written.columns])
    marker = written.sparkSession.range(1).select(F.lit(None).cast("string").alias(FOLDER))
    sinks.merge_days(path, plain.unionByName(marker, allowMissingColumns=True).withColumn("run_day", F.lit(day)), "run_day")


def publish_scheduled_reports(spark: SparkSession, root: str, out: str, day: dt.date = en.DEFAULT_AS_OF) -> DataFrame:
    """Publish all scheduled reports under ``out``; returns the rows written per report and tenant slug."""
    manifest: DataFrame | None = None
    for name, (report, slug) in scheduled_reports(Tables(spark, root)).items():
        part = publish(report, name, slug, out, day)
        manifest = part if manifest is None else manifest.unionByName(part)
        if name == "certification_metrics":
            totals = report.agg(F.sum("batches").alias("batches"), F.sum("enrolments").alias("enrolments"))
            sinks.write_dated_report(totals, out, "certification_totals", day, fmt="json", mode="overwrite")
    return manifest


def publish_scheduled_reports_job(spark: SparkSession, root: str, out: str | None = None, day: dt.date = en.DEFAULT_AS_OF) -> DataFrame:
    return publish_scheduled_reports(spark, root, out or sinks.scratch_path(spark, "scheduled-reports"), day)
