"""Enrolment products: timelines and rollups, certificates, batch dates and status,
data-quality audit, repairs (stale progress, missing completions, blank enrolment
dates), quota admission, certification metrics and the scheduled summaries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlake.functions import dates as d
from learnlake.functions.jsontext import location_entries, first_location_id
from learnlake.functions.text import decode_batch_status, has_certificate, has_svg_template, md5_of
from learnlake.operators import hierarchy as h
from learnlake.operators.prefix import ordered_positions
from learnlake.plans.telemetry import activity_bounds
from learnlake.sources import sinks
from learnlake.sources import telemetry as tl
from learnlake.sources.tables import Tables, read_id_list

ENROLMENT_KEY = ["userid", "courseid", "batchid"]
BUSINESS_ZONE = "+05:30"
DEFAULT_AS_OF = dt.date(2025, 1, 1)


def enrolment_time(plain_dates: bool = True):
    """Typed enrolment time, else the legacy text parsed; empty text is null."""
    return d.typed_or_text_time("enrolled_date", "enrolleddate", plain_dates=plain_dates)


def batch_days(batches: DataFrame) -> DataFrame:
    """Batches with UTC start and end days from the typed columns, else the text columns."""
    return batches.withColumn("start_day", F.coalesce(d.utc_day("start_date"), d.parse_day("startdate"))).withColumn(
        "end_day", F.coalesce(d.utc_day("end_date"), d.parse_day("enddate"))
    )


# ---------------------------------------------------------------- timelines and rollups


def enrolment_timeline(enrolments: DataFrame) -> DataFrame:
    """Monthly enrolments and completions per course in one aggregation."""
    enrolled = enrolments.select("courseid", F.trunc(enrolment_time(plain_dates=False), "month").alias("month"),
                                 F.lit(1).alias("e"), F.lit(0).alias("c"))
    completed = enrolments.select("courseid", F.trunc(F.to_date("completedon"), "month").alias("month"),
                                  F.lit(0).alias("e"), F.lit(1).alias("c"))
    return (
        enrolled.unionByName(completed)
        .where(F.col("month").isNotNull())
        .groupBy("courseid", "month")
        .agg(F.sum("e").cast("long").alias("enrolled"), F.sum("c").cast("long").alias("completed"))
    )


def enrolment_day_rollup(enrolments: DataFrame) -> DataFrame:
    """Enrolments collapsed into daily segments by course, batch, status and active flag."""
    dated = enrolments.select(F.to_date(enrolment_time()).alias("day"), "courseid", "batchid", "status", "active")
    return sinks.snapshot_rollup(dated, ["courseid", "batchid", "status", "active"], day_col="day", count_as="enrolments")


# ---------------------------------------------------------------- certificates


def issued_certificates(enrolments: DataFrame) -> DataFrame:
    certs = enrolments.select(*ENROLMENT_KEY, F.posexplode("issued_certificates").alias("pos", "c"))
    ident = F.col("c")["identifier"]
    return certs.where(F.coalesce(ident, F.lit("")) != "").select(
        *ENROLMENT_KEY,
        (F.col("pos") + 1).alias("position"),
        ident.alias("certificate_id"),
        F.col("c")["name"].alias("name"),
        F.col("c")["token"].alias("token"),
        d.parse_day(F.col("c")["lastIssuedOn"]).alias("issued_on"),
    )


def pending_certificates(enrolments: DataFrame, batches: DataFrame) -> DataFrame:
    """Completed, uncertified enrolments of batches with an SVG certificate template."""
    svg = batches.where(has_svg_template("cert_templates")).select("batchid")
    rows = enrolments.where(
        F.col("completedon").isNotNull() & ~has_certificate("certificates", "issued_certificates")
    ).join(svg, "batchid", "left_semi")
    return rows.select(*ENROLMENT_KEY, md5_of(*ENROLMENT_KEY, sep="_").alias("message_id"))


# ---------------------------------------------------------------- batch dates and status


def normalise_batch_dates(batches: DataFrame) -> DataFrame:
    pairs = [("start_date", "startdate"), ("end_date", "enddate"), ("enrollment_enddate", "enrollmentenddate")]
    unified = [F.coalesce(F.col(t), d.parse_day(s).cast("timestamp")) for t, s in pairs]
    conflicts = sum(
        F.when(F.col(t).isNotNull() & d.parse_day(s).isNotNull() & (d.parse_day(s) != d.utc_day(t)), 1).otherwise(0)
        for t, s in pairs
    )
    return batches.select(
        "courseid", "batchid",
        unified[0].alias("start_at"), unified[1].alias("end_at"), unified[2].alias("enrolment_end_at"),
        F.coalesce(unified[2], unified[1] - F.expr("INTERVAL 1 DAY")).alias("enrolment_deadline"),
        conflicts.cast("int").alias("conflicts"),
    )


def update_batch_status(batches: DataFrame, today: dt.date = DEFAULT_AS_OF, zone: str = BUSINESS_ZONE) -> DataFrame:
    """Batches whose status should move as of ``today`` in the business zone."""
    def day(typed, text):
        return F.coalesce(d.local_date(typed, zone), d.parse_day(text))

    rows = batches.select(
        "courseid", "batchid", F.col("status").alias("old_status"),
        day("start_date", "startdate").alias("start_day"),
        day("end_date", "enddate").alias("end_day"),
        day("enrollment_enddate", "enrollmentenddate").alias("given_deadline"),
    )
    new_status = d.batch_status("start_day", "end_day", "old_status", F.lit(today))
    return rows.select(
        "courseid", "batchid", "old_status", new_status.alias("new_status"), "start_day", "end_day",
        d.enrolment_deadline("given_deadline", "end_day").alias("enrolment_deadline"),
    ).where(~F.col("new_status").eqNullSafe(F.col("old_status")))


def batch_status_counts(changes: DataFrame) -> DataFrame:
    """Changed batches counted by their new status."""
    return changes.groupBy("new_status").agg(F.count(F.lit(1)).alias("batches"))


def course_batch_payloads(batches: DataFrame, changes: DataFrame) -> DataFrame:
    """Per course touched by a status change, its unexpired batches after the change (null if none).

    This is the metadata document the search index receives for each affected course.
    """
    updated = batches.join(changes.select("courseid", "batchid", "new_status"), ["courseid", "batchid"], "left").withColumn(
        "status_now", F.coalesce("new_status", "status")
    )
    entry = F.struct(
        F.col("batchid").alias("batchId"), F.col("name").alias("name"),
        d.typed_or_text_day_start("start_date", "startdate").alias("startDate"),
        d.typed_or_text_day_start("end_date", "enddate").alias("endDate"),
        d.typed_or_text_day_start("enrollment_enddate", "enrollmentenddate").alias("enrollmentEndDate"),
        F.col("enrollmenttype").alias("enrollmentType"), F.col("status_now").alias("status"),
    )
    open_batches = updated.where(F.col("status_now").isin(0, 1)).groupBy("courseid").agg(
        F.array_sort(F.collect_list(entry)).alias("batches")
    )
    affected = changes.select("courseid").distinct()
    return affected.join(open_batches, "courseid", "left").select(
        "courseid", F.to_json("batches").alias("batches")
    )


def batches_in_scope(batches: DataFrame, catalog: DataFrame, mode: str = "open", as_of: dt.date = DEFAULT_AS_OF,
                     since: dt.date | None = None, channels=None) -> DataFrame:
    rows = batch_days(batches)
    if mode == "search":
        courses = catalog.where(F.col("channel").isin(*(channels or []))).select(F.col("identifier").alias("courseid"))
        rows = rows.join(courses, "courseid", "left_semi")
    elif mode == "since":
        rows = rows.where(F.col("start_day") >= F.lit(since))
    elif mode == "open":
        rows = rows.where(F.col("end_day").isNull() | (F.col("end_day") >= F.date_sub(F.lit(as_of), 1)))
    elif mode != "all":
        raise ValueError(f"unknown batch scope mode: {mode}")
    return rows.select("courseid", "batchid", "start_day", "end_day")


# ---------------------------------------------------------------- audit and repairs


def _pruned_progress(enrolments: DataFrame, trees: DataFrame) -> DataFrame:
    """Enrolments of parseable courses with status keys that are not stored leaves removed."""
    roots = h.course_roots(trees).select(
        F.col("course_id").alias("courseid"),
        F.coalesce("stored_leaf_nodes", F.array().cast("array<string>")).alias("leaves"),
        F.coalesce("stored_leaf_count", F.lit(0)).alias("leaf_count"),
    )
    kept = F.map_filter("contentstatus", lambda k, v: F.array_contains(F.col("leaves"), k))
    return enrolments.join(roots, "courseid").withColumn("pruned", kept)


def _finished(pruned="pruned", leaf_count="leaf_count"):
    """Non-empty pruned map whose count of 2s equals the stored leaf count exactly."""
    twos = F.size(F.map_filter(pruned, lambda k, v: v == 2))
    return F.coalesce((F.size(pruned) > 0) & (twos == F.col(leaf_count)), F.lit(False))


def prune_stale_progress(enrolments: DataFrame, trees: DataFrame) -> DataFrame:
    rows = _pruned_progress(enrolments.where(F.col("contentstatus").isNotNull()), trees)
    removed = F.size("contentstatus") - F.size("pruned")
    return rows.where(removed > 0).select(*ENROLMENT_KEY, F.col("pruned").alias("contentstatus"), removed.alias("removed"))


def audit_enrolments(enrolments: DataFrame, batches: DataFrame, trees: DataFrame) -> DataFrame:
    """Five data-quality counts in one pass over enrolments joined to their batches."""
    roots = h.course_roots(trees).select(
        F.col("course_id").alias("courseid"),
        F.coalesce("stored_leaf_nodes", F.array().cast("array<string>")).alias("leaves"),
        F.coalesce("stored_leaf_count", F.lit(0)).alias("leaf_count"),
    )
    b = batch_days(batches).select("batchid", "start_day", "end_day")
    rows = enrolments.join(b, "batchid").join(roots, "courseid", "left").withColumn(
        "pruned", F.map_filter("contentstatus", lambda k, v: F.array_contains(F.col("leaves"), k))
    )
    t = enrolment_time(plain_dates=False)
    return rows.agg(
        F.count_if(t.isNull()).alias("no_enrolment_date"),
        F.count_if(F.col("completedon").isNull()).alias("no_completion_date"),
        F.count_if(t < F.col("start_day").cast("timestamp")).alias("enrolled_before_start"),
        F.count_if(F.col("completedon") > F.date_add("end_day", 1).cast("timestamp")).alias("completed_after_end"),
        F.count_if(F.col("completedon").isNull() & F.col("leaves").isNotNull() & _finished()).alias("done_without_date"),
    )


def completion_repairs(enrolments: DataFrame, trees: DataFrame, batches: DataFrame, bounds: DataFrame) -> DataFrame:
    """Finished enrolments without a completion date: status 2, completed at last activity capped at batch end."""
    finished = _pruned_progress(enrolments.where(F.col("completedon").isNull()), trees).where(_finished())
    ends = batch_days(batches).groupBy("courseid", "batchid").agg(F.max("end_day").alias("end_day"))
    last = bounds.select(F.col("user_id").alias("userid"), F.col("course_id").alias("courseid"),
                         F.col("batch_id").alias("batchid"), "last_activity")
    rows = finished.join(last, ENROLMENT_KEY).join(ends, ["courseid", "batchid"], "left")
    completed = F.when(F.col("end_day").isNull(), F.col("last_activity")).otherwise(
        F.least("last_activity", F.col("end_day").cast("timestamp"))
    )
    return rows.select(*ENROLMENT_KEY, F.lit(2).alias("status"), completed.alias("completedon"))


def enrolment_date_backfill(enrolments: DataFrame, batches: DataFrame, bounds: DataFrame) -> DataFrame:
    """Blank enrolment dates filled from first activity, floored at the batch start."""
    blank = enrolments.where(F.col("enrolled_date").isNull() & (F.coalesce("enrolleddate", F.lit("")) == ""))
    starts = batches.select("batchid", d.typed_or_text_day_start("start_date", "startdate").alias("start"))
    first = bounds.select(F.col("user_id").alias("userid"), F.col("course_id").alias("courseid"),
                          F.col("batch_id").alias("batchid"), "first_activity")
    rows = blank.join(starts, "batchid").join(first, ENROLMENT_KEY, "left")
    filled = F.greatest("first_activity", "start")
    return rows.where(filled.isNotNull()).select(
        *ENROLMENT_KEY, filled.alias("enrolled_date"), F.coalesce("active", F.lit(True)).alias("active")
    )


# ---------------------------------------------------------------- quota admission


def admit_within_quota(batches: DataFrame, enrolments: DataFrame, catalog: DataFrame,
                       max_batches: int = 30, max_size: int = 100_000) -> DataFrame:
    """Admit each tenant's batches in batch-id order while earlier count and volume stay under quota.

    Sizes are pre-aggregated per batch; positions and earlier volumes come from a two-pass
    prefix computation, so one tenant with most batches is still spread over many tasks.
    """
    sizes = enrolments.groupBy("batchid").agg(F.count(F.lit(1)).alias("size"))
    tenants = catalog.select(F.col("identifier").alias("courseid"), F.col("channel").alias("tenant"))
    rows = (
        batches.select("batchid", "courseid")
        .join(tenants, "courseid", "left")
        .join(sizes, "batchid", "left")
        .select(F.coalesce("tenant", F.lit("")).alias("tenant"), "batchid", "courseid",
                F.coalesce("size", F.lit(0)).alias("size"))
    )
    rows = ordered_positions(rows, "tenant", ["batchid", "courseid"], measures=["size"])
    return rows.select(
        "tenant", "batchid", "courseid", "position", "size",
        ((F.col("position") - 1 < max_batches) & (F.col("earlier_size") < max_size)).alias("admitted"),
    )


# ---------------------------------------------------------------- metrics and summaries


def certification_metrics(batches: DataFrame, enrolments: DataFrame, attempts: DataFrame,
                          course_ids: DataFrame | None = None) -> DataFrame:
    """Per listed course: active enrolments, certified split and attempts-needed buckets."""
    listed = (course_ids if course_ids is not None else batches.select("courseid")).select("courseid").distinct()
    scoped = batches.join(listed, "courseid", "left_semi")
    n_batches = scoped.groupBy("courseid").agg(F.count(F.lit(1)).alias("batches"))
    counted = enrolments.where(F.col("active")).join(scoped.select("courseid", "batchid").distinct(), ["courseid", "batchid"], "left_semi")
    most = (
        attempts.groupBy("user_id", "course_id", "batch_id", "content_id").agg(F.count(F.lit(1)).alias("n"))
        .groupBy(F.col("user_id").alias("userid"), F.col("course_id").alias("courseid"), F.col("batch_id").alias("batchid"))
        .agg(F.max("n").alias("most"))
    )
    rows = counted.select(*ENROLMENT_KEY, has_certificate("certificates", "issued_certificates").alias("cert")).join(
        most, ENROLMENT_KEY, "left"
    )
    cert, most_n = F.col("cert"), F.col("most")
    per_course = rows.groupBy("courseid").agg(
        F.count(F.lit(1)).alias("enrolments"),
        F.count_if(cert).alias("certified"),
        F.count_if(~cert).alias("not_certified"),
        F.count_if(cert & (most_n == 1)).alias("one_attempt"),
        F.count_if(cert & (most_n == 2)).alias("two_attempts"),
        F.count_if(cert & (most_n == 3)).alias("three_attempts"),
        F.count_if(cert & (most_n > 3)).alias("more_attempts"),
    )
    return per_course.join(n_batches, "courseid", "left").select(
        "courseid", F.coalesce("batches", F.lit(0)).alias("batches"), "enrolments", "certified", "not_certified",
        "one_attempt", "two_attempts", "three_attempts", "more_attempts",
    )


def user_state_district(users: DataFrame, locations: DataFrame) -> DataFrame:
    """Per user, the names of the first state and district entries of the profile location list."""
    entries = location_entries("profilelocation")
    parsed = users.select(
        F.col("id").alias("userid"),
        first_location_id(entries, "state").alias("state_id"),
        first_location_id(entries, "district").alias("district_id"),
    )
    names = locations.select("id", "name")
    st = names.select(F.col("id").alias("state_id"), F.col("name").alias("state"))
    di = names.select(F.col("id").alias("district_id"), F.col("name").alias("district"))
    return parsed.join(st, "state_id").join(di, "district_id", "left").select("userid", "state", "district")


def collection_summary(enrolments: DataFrame, batches: DataFrame, catalog: DataFrame, users: DataFrame,
                       locations: DataFrame) -> DataFrame:
    """Enrolled, completed and certified learners per batch, course, state and district.

    Counts are aggregated first; course and batch attributes join the (small) result.
    """
    geo = user_state_district(users, locations)
    counted = enrolments.where(F.col("active")).join(batches.select("batchid"), "batchid", "left_semi").join(geo, "userid")
    agg = counted.groupBy("batchid", "courseid", "state", "district").agg(
        F.count(F.lit(1)).alias("enrolled"),
        F.count_if(F.col("status") == 2).alias("completed"),
        F.count_if(has_certificate("certificates", "issued_certificates")).alias("certified"),
    )
    course = catalog.select(F.col("identifier").alias("courseid"), F.col("name").alias("course_name"), "channel")
    batch = batches.groupBy("courseid", "batchid").agg(
        F.first("name").alias("batch_name"),
        F.first(d.typed_or_text_day_start("start_date", "startdate")).alias("start_date"),
        F.first(d.typed_or_text_day_start("end_date", "enddate")).alias("end_date"),
    )
    return agg.join(course, "courseid", "left").join(batch, ["courseid", "batchid"], "left").select(
        F.concat(F.lit("batch-"), "batchid").alias("batch_id"), "courseid", "state", "district",
        "enrolled", "completed", "certified", "course_name", "channel", "batch_name", "start_date", "end_date",
    )


def course_enrolment_report(catalog: DataFrame, batches: DataFrame, orgs: DataFrame, enrolments: DataFrame) -> DataFrame:
    """Per batch of every live course: names, decoded status, tenant slug and counts."""
    live = catalog.where((F.col("contenttype") == "Course") & (F.col("status") == "Live")).select(
        F.col("identifier").alias("courseid"), F.col("name").alias("course_name"), F.col("channel")
    )
    tenants = orgs.where(F.col("istenant")).select(F.col("id").alias("channel"), F.col("slug").alias("tenant_slug"))
    counts = enrolments.groupBy("courseid", "batchid").agg(
        F.count(F.lit(1)).alias("participants"), F.count_if(F.col("status") == 2).alias("completed")
    )
    rows = batches.join(live, "courseid").join(tenants, "channel").join(counts, ["courseid", "batchid"], "left")
    unknown = F.lit("unknown")
    return rows.select(
        "courseid", F.coalesce("course_name", unknown).alias("course_name"), "batchid",
        F.coalesce("name", unknown).alias("batch_name"), decode_batch_status("status").alias("batch_status"),
        F.coalesce("tenant_slug", unknown).alias("tenant_slug"),
        F.coalesce("participants", F.lit(0)).alias("participants"), F.coalesce("completed", F.lit(0)).alias("completed"),
    )


# ---------------------------------------------------------------- jobs


def enrolment_timeline_job(spark: SparkSession, root: str) -> DataFrame:
    return enrolment_timeline(Tables(spark, root).user_enrolments)


def enrolment_day_rollup_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The rollup; with ``out`` it is also written there, one folder per day, replacing those of the same days."""
    rollup = enrolment_day_rollup(Tables(spark, root).user_enrolments)
    if out is not None:
        sinks.merge_days(out, rollup)
    return rollup


def issued_certificates_job(spark: SparkSession, root: str) -> DataFrame:
    return issued_certificates(Tables(spark, root).user_enrolments)


def pending_certificates_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return pending_certificates(t.user_enrolments, t.course_batches)


def normalise_batch_dates_job(spark: SparkSession, root: str) -> DataFrame:
    return normalise_batch_dates(Tables(spark, root).course_batches)


def update_batch_status_job(spark: SparkSession, root: str, today: dt.date = DEFAULT_AS_OF, out: str | None = None) -> DataFrame:
    """Status changes due on ``today``.

    With ``out`` they are applied: that folder gets the new snapshot of the batches, and the
    metadata documents of their courses for the search index.
    """
    batches = Tables(spark, root).course_batches
    changes = update_batch_status(batches, today)
    if out is not None:
        moved = changes.select("courseid", "batchid", F.col("new_status").alias("status"))
        sinks.write_snapshot(sinks.upsert(batches, moved, ["courseid", "batchid"]), f"{out}/course_batches.parquet")
        sinks.write_events(course_batch_payloads(batches, changes), f"{out}/course_documents")
    return changes


def batch_status_counts_job(spark: SparkSession, root: str, today: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return batch_status_counts(update_batch_status(Tables(spark, root).course_batches, today))


def course_batch_payloads_job(spark: SparkSession, root: str, today: dt.date = DEFAULT_AS_OF) -> DataFrame:
    batches = Tables(spark, root).course_batches
    return course_batch_payloads(batches, update_batch_status(batches, today))


def batches_in_scope_job(spark: SparkSession, root: str, mode: str = "open", as_of: dt.date = DEFAULT_AS_OF,
                         since: dt.date | None = None, channels=None) -> DataFrame:
    t = Tables(spark, root)
    return batches_in_scope(t.course_batches, t.content_catalog, mode, as_of, since, channels)


def prune_stale_progress_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return prune_stale_progress(t.user_enrolments, t.content_hierarchy)


def audit_enrolments_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return audit_enrolments(t.user_enrolments, t.course_batches, t.content_hierarchy)


def completion_repairs_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    bounds = activity_bounds(tl.events(t.telemetry_lines))
    return completion_repairs(t.user_enrolments, t.content_hierarchy, t.course_batches, bounds)


def enrolment_date_backfill_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    bounds = activity_bounds(tl.events(t.telemetry_lines))
    return enrolment_date_backfill(t.user_enrolments, t.course_batches, bounds)


def admit_within_quota_job(spark: SparkSession, root: str, max_batches: int = 30, max_size: int = 100_000) -> DataFrame:
    t = Tables(spark, root)
    return admit_within_quota(t.course_batches, t.user_enrolments, t.content_catalog, max_batches, max_size)


def certification_metrics_job(spark: SparkSession, root: str, course_file: str | None = None) -> DataFrame:
    """The metrics of the courses listed in ``course_file`` (CSV with a column courseid), or of all that have batches."""
    t = Tables(spark, root)
    listed = read_id_list(spark, course_file) if course_file else None
    return certification_metrics(t.course_batches, t.user_enrolments, t.assessment_attempts, listed)


def collection_summary_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return collection_summary(t.user_enrolments, t.course_batches, t.content_catalog, t.user_accounts, t.locations)


def course_enrolment_report_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return course_enrolment_report(t.content_catalog, t.course_batches, t.organisations, t.user_enrolments)
