"""Table maintenance: copying a table, reconciling enrolments and sealing report files.

Repairs return change sets; a dry run (the default) simply does not apply them, and
applying writes a new snapshot through :func:`learnlake.sources.sinks.upsert`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlake.plans import enrolments as en
from learnlake.plans.exports import progress_export
from learnlake.plans.telemetry import activity_bounds
from learnlake.sources import sinks
from learnlake.sources import telemetry as tl
from learnlake.sources.tables import Tables
from learnlake.session import ensure_checkpoint_dir

KEY = ["userid", "courseid", "batchid"]


def copy_table(spark: SparkSession, source: DataFrame, target_path: str, cluster_by=("batchid",)) -> DataFrame:
    """Replace the table at ``target_path`` with ``source`` and report rows read and written.

    Rows are clustered by ``cluster_by`` with a rebalance, so a hot batch is split over
    several tasks by adaptive execution.  The source row count is observed during the
    write itself (no second scan), and the written count is read back from the target.
    """
    from pyspark.sql import Observation

    seen = Observation("copy")
    observed = source.observe(seen, F.count(F.lit(1)).alias("rows"))
    out = observed.hint("rebalance", *cluster_by) if cluster_by else observed
    out.write.mode("overwrite").parquet(target_path)
    written = spark.read.parquet(target_path).count()
    return spark.createDataFrame([(int(seen.get["rows"]), int(written))], "source_rows bigint, written_rows bigint")


def copy_table_job(spark: SparkSession, root: str) -> DataFrame:
    return copy_table(spark, Tables(spark, root).user_enrolments, sinks.scratch_path(spark, "user_enrolments-copy"))


def reconcile_changes(enrolments: DataFrame, batches: DataFrame, trees: DataFrame, lines: DataFrame) -> DataFrame:
    """All enrolment repairs as one change set keyed by enrolment.

    Columns are null where a repair does not touch a row; ``repairs`` names what changed.
    Pending certificate events are carried as their message id.  The activity bounds feed
    two repairs that read different columns of them, so they are checkpointed once (in the
    shared checkpoint folder) instead of parsing the telemetry twice.
    """
    ensure_checkpoint_dir(enrolments.sparkSession)
    bounds = activity_bounds(tl.events(lines)).checkpoint()
    pruned = en.prune_stale_progress(enrolments, trees).select(*KEY, "contentstatus", F.lit("prune").alias("r1"))
    done = en.completion_repairs(enrolments, trees, batches, bounds).select(*KEY, "status", "completedon", F.lit("complete").alias("r2"))
    certs = en.pending_certificates(enrolments, batches).select(*KEY, F.col("message_id").alias("certificate_event"), F.lit("certificate").alias("r3"))
    dates = en.enrolment_date_backfill(enrolments, batches, bounds).select(*KEY, "enrolled_date", "active", F.lit("enrolment_date").alias("r4"))
    rows = pruned.join(done, KEY, "full_outer").join(certs, KEY, "full_outer").join(dates, KEY, "full_outer")
    return rows.select(
        *KEY, "contentstatus", "status", "completedon", "enrolled_date", "active", "certificate_event",
        F.array_compact(F.array("r1", "r2", "r3", "r4")).alias("repairs"),
    )


def apply_enrolment_changes(enrolments: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert each repair's columns where that repair applies; other columns stay."""
    out = enrolments
    for cols, tag in ((["contentstatus"], "prune"), (["status", "completedon"], "complete"),
                      (["enrolled_date", "active"], "enrolment_date")):
        part = changes.where(F.array_contains("repairs", tag)).select(*KEY, *cols)
        out = sinks.upsert(out, part, KEY)
    return out


def reconcile_enrolments_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """All enrolment repairs.

    With ``out`` they are applied: that folder gets the changes, the new snapshot of the enrolments
    and the requests for missing certificates.
    """
    t = Tables(spark, root)
    changes = reconcile_changes(t.user_enrolments, t.course_batches, t.content_hierarchy, t.telemetry_lines)
    if out is None:
        return changes
    changes = spark.read.parquet(sinks.write_snapshot(changes, f"{out}/changes.parquet"))
    sinks.write_snapshot(apply_enrolment_changes(t.user_enrolments, changes), f"{out}/user_enrolments.parquet")
    missing = changes.where(F.col("certificate_event").isNotNull())
    sinks.write_events(missing.select(F.col("certificate_event").alias("mid"), *KEY), f"{out}/certificate_requests")
    return changes


def seal_report_files(spark: SparkSession, report_root: str, text_key: str) -> DataFrame:
    """Seal every file written under ``report_root``."""
    return sinks.seal_files(sinks.read_files(spark, report_root, "*.csv"), text_key)


def seal_report_files_job(spark: SparkSession, root: str, text_key: str = "request-key", as_of: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """Write the progress export (one CSV per batch) and seal each written file."""
    t = Tables(spark, root)
    report = progress_export(spark, t.user_enrolments, t.course_batches, t.content_catalog, t.content_hierarchy,
                             t.user_accounts, t.organisations, t.assessment_attempts)
    out = sinks.scratch_path(spark, "reports")
    sinks.write_report(report, f"{out}/progress/{sinks.stamp(as_of)}", partition_by=["batchid"])
    return seal_report_files(spark, out, text_key).select("path", "level", "wrapped_key", F.sha2("ciphertext", 256).alias("ciphertext_sha256"), F.length("ciphertext").alias("bytes"))
