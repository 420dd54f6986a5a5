"""Progress rebuilt from what learners did with each content.

An enrolment's content status map can fall behind what really happened, for example when an app
was offline.  Attempts show that a content was finished, play summaries that it was started.  The
rebuilt map holds, for each leaf the course counts, the highest status from either of these or from
the stored map; completion follows from it.  Rebuilding a rebuilt enrolment changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlake.functions.scores import completion_pct, done_count
from learnlake.operators import hierarchy as h
from learnlake.plans.enrolments import ENROLMENT_KEY, batch_days
from learnlake.plans.nightly import stored_tables
from learnlake.plans.telemetry import play_sessions
from learnlake.session import ensure_checkpoint_dir
from learnlake.sources import telemetry as tl
from learnlake.sources.tables import Tables

STARTED, DONE = 1, 2


def consumption(attempts: DataFrame, events: DataFrame) -> DataFrame:
    """Per enrolment a map ``used`` from content to its highest status and latest time.

    Repeats of one content collapse before the rows of an enrolment meet, so a map is no larger than
    the number of contents that the learner touched.
    """
    finished = attempts.select(F.col("user_id").alias("userid"), F.col("course_id").alias("courseid"), F.col("batch_id").alias("batchid"),
                               "content_id", F.lit(DONE).alias("status"), F.col("last_attempted_on").alias("time"))
    played = play_sessions(events).select("user_id", "course_id", "batch_id", "content_id", F.lit(STARTED), "time")
    per_content = finished.unionAll(played).where(F.col("content_id").isNotNull()).groupBy(*ENROLMENT_KEY, "content_id").agg(
        F.max("status").alias("status"), F.max("time").alias("time"))
    entry = F.struct("content_id", F.struct("status", "time"))
    return per_content.groupBy(*ENROLMENT_KEY).agg(F.map_from_entries(F.collect_list(entry)).alias("used"))


def rebuild_progress(enrolments: DataFrame, attempts: DataFrame, events: DataFrame, trees: DataFrame, batches: DataFrame,
                     optional: DataFrame | None = None) -> DataFrame:
    """Content status, completion percentage and completion time of every enrolment whose course stores its leaves.

    ``optional(courseid, content_id)`` lists contents that don't count toward the percentage.  A stored
    completion time stays.  A new one is the latest activity on the course's leaves, capped at the
    batch's last day, and needs exactly as many finished leaves as the course counts.
    """
    roots = h.course_roots(trees).where(F.col("stored_leaf_nodes").isNotNull()).select(
        F.col("course_id").alias("courseid"), F.array_compact(F.array_distinct("stored_leaf_nodes")).alias("leaves"),
        F.coalesce("stored_leaf_count", F.lit(0)).alias("n"))
    if optional is not None:
        roots = roots.join(optional.groupBy("courseid").agg(F.collect_set("content_id").alias("optional")), "courseid", "left")
    ends = batch_days(batches).groupBy("courseid", "batchid").agg(F.max("end_day").cast("timestamp").alias("end"))
    rows = (enrolments.select(*ENROLMENT_KEY, "contentstatus", "completedon").join(roots, "courseid")
            .join(consumption(attempts, events), ENROLMENT_KEY, "left").join(ends, ["courseid", "batchid"], "left"))

    def status(leaf: Column) -> Column:
        return F.greatest(F.try_element_at("contentstatus", leaf), F.try_element_at("used", leaf)["status"])

    reached = F.filter(F.transform("leaves", lambda leaf: F.struct(leaf.alias("leaf"), status(leaf).alias("status"))), lambda x: x["status"] > 0)
    rebuilt = rows.withColumn("contentstatus", F.map_from_entries(reached))
    latest = F.array_max(F.transform(F.map_keys("contentstatus"), lambda leaf: F.try_element_at("used", leaf)["time"]))
    finished = (F.col("n") > 0) & (done_count("contentstatus") == F.col("n"))
    completed = F.when(finished & latest.isNotNull(), F.least(latest, "end"))
    left_out = None if optional is None else F.col("optional")
    return rebuilt.select(
        *ENROLMENT_KEY, "contentstatus", done_count("contentstatus", left_out).alias("done"),
        completion_pct("contentstatus", "n", left_out).alias("completion_pct"), F.coalesce("completedon", completed).alias("completedon"))


def completed_counts(spark: SparkSession, activity: DataFrame, progress: DataFrame, trees: DataFrame) -> DataFrame:
    """Activity rows of courses and their units whose completed count differs from the rebuilt progress, with the new count."""
    leaves = h.flatten_hierarchy(spark, trees).where(F.col("is_leaf") & (F.col("depth") > 0))
    units = leaves.select(F.col("course_id").alias("courseid"), F.explode(F.slice("path", F.lit(1), F.size("path") - 1)).alias("activity_id"),
                          "node_id").groupBy("courseid", "activity_id").agg(F.collect_set("node_id").alias("leaves"))
    rows = activity.withColumn("batchid", F.regexp_replace("context_id", "^cb:", "")).join(units, "activity_id").join(
        progress.select(F.col("userid").alias("user_id"), "courseid", "batchid", "contentstatus"), ["user_id", "courseid", "batchid"])
    count = F.size(F.filter("leaves", lambda leaf: F.try_element_at("contentstatus", leaf) == DONE))
    # A unit can belong to several courses of one batch; its highest count is the learner's.
    counted = rows.groupBy("activity_type", "activity_id", "user_id", "context_id").agg(F.first("agg").alias("agg"), F.max(count).alias("completed"))
    others = F.coalesce(F.map_filter("agg", lambda k, v: k != "completedCount"), F.create_map().cast("map<string,int>"))
    return counted.where(~F.equal_null(F.try_element_at("agg", F.lit("completedCount")), F.col("completed"))).select(
        "activity_type", "activity_id", "user_id", "context_id",
        F.map_concat(others, F.create_map(F.lit("completedCount"), F.col("completed"))).alias("agg"))


def store_progress(spark: SparkSession, root: str, store: str) -> DataFrame:
    """Rebuild the progress of the tables stored at ``store`` in place, and report how many rows of each changed.

    Enrolments come first; the counts of courses and units follow from what is then stored.  A run that
    was stopped may be started again.
    """
    ensure_checkpoint_dir(spark)
    t = Tables(spark, root)
    tables = stored_tables(t, store)
    enrolments, activity = tables["user_enrolments"], tables["activity_aggregates"]
    progress = rebuild_progress(enrolments.read(), tables["assessment_attempts"].read(), tl.events(t.telemetry_lines), t.content_hierarchy,
                                tables["course_batches"].read()).checkpoint()
    stored = enrolments.read().select(*ENROLMENT_KEY, F.col("status").alias("before"))
    changes = progress.join(stored, list(ENROLMENT_KEY)).select(
        *ENROLMENT_KEY, "contentstatus", "completedon", F.when(F.col("completedon").isNotNull(), DONE).otherwise(F.col("before")).alias("status"))
    report = [("user_enrolments", enrolments.merge(changes)),
              ("activity_aggregates", activity.merge(completed_counts(spark, activity.read(), progress, t.content_hierarchy)))]
    return spark.createDataFrame(report, "table_name string, changed bigint")


def rebuild_progress_job(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The rebuilt progress of every enrolment; with ``store``, it is applied to the tables there and the changes are counted."""
    if store is not None:
        return store_progress(spark, root, store)
    t = Tables(spark, root)
    return rebuild_progress(t.user_enrolments, t.assessment_attempts, tl.events(t.telemetry_lines), t.content_hierarchy, t.course_batches)
