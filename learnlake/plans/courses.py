"""Course-tree products: the flattened node table, stored leaves, assessment nodes,
content completion rates, enrolment completion and module progress."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlake.functions.scores import capped_pct, completion_pct, done_count
from learnlake.operators import hierarchy as h
from learnlake.sources.tables import Tables


def flatten_hierarchy_job(spark: SparkSession, root: str) -> DataFrame:
    return h.flatten_hierarchy(spark, Tables(spark, root).content_hierarchy)


def course_leaves_job(spark: SparkSession, root: str) -> DataFrame:
    return h.course_leaves(spark, Tables(spark, root).content_hierarchy)


def assessment_nodes_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return h.assessment_nodes(h.flatten_hierarchy(spark, t.content_hierarchy))


def content_completion_rates(enrolments: DataFrame, trees: DataFrame) -> DataFrame:
    """Started and finished counts per course and stored leaf against the course's enrolments.

    Status entries are counted per (course, content) before any join, so a popular course
    is reduced by partial aggregation instead of being joined row by row.
    """
    leaves = (
        h.course_roots(trees)
        .where(F.col("stored_leaf_nodes").isNotNull())
        .select(F.col("course_id").alias("courseid"), F.explode(F.array_distinct("stored_leaf_nodes")).alias("content_id"))
    )
    per_course = enrolments.groupBy("courseid").agg(F.count(F.lit(1)).alias("enrolments"))
    entries = (
        enrolments.select("courseid", F.explode("contentstatus").alias("content_id", "v"))
        .groupBy("courseid", "content_id")
        .agg(F.count_if(F.col("v") == 1).alias("started"), F.count_if(F.col("v") == 2).alias("done"))
    )
    return (
        leaves.join(per_course, "courseid")
        .join(entries, ["courseid", "content_id"], "left")
        .select(
            "courseid", "content_id", "enrolments",
            F.coalesce("started", F.lit(0)).alias("started"),
            F.coalesce("done", F.lit(0)).alias("done"),
        )
        .withColumn("done_share", F.col("done") / F.col("enrolments"))
    )


def content_completion_rates_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return content_completion_rates(t.user_enrolments, t.content_hierarchy)


def enrolment_completion(enrolments: DataFrame, trees: DataFrame, optional: DataFrame | None = None) -> DataFrame:
    """Completion percentage of every enrolment against its course's stored leaf count.

    ``optional(courseid, content_id)`` lists contents that do not count toward completion.
    """
    counts = h.course_roots(trees).select(
        F.col("course_id").alias("courseid"), F.col("stored_leaf_count").alias("n")
    )
    rows = enrolments.join(counts, "courseid", "left")
    opt_col = None
    if optional is not None:
        opt = optional.groupBy("courseid").agg(F.collect_set("content_id").alias("optional"))
        rows = rows.join(opt, "courseid", "left")
        opt_col = F.col("optional")
    n = F.coalesce("n", F.lit(0))
    return rows.select(
        "userid", "courseid", "batchid",
        done_count("contentstatus", opt_col).cast("int").alias("done"),
        n.cast("int").alias("leaves"),
        completion_pct("contentstatus", n, opt_col).alias("completion_pct"),
    )


def enrolment_completion_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return enrolment_completion(t.user_enrolments, t.content_hierarchy)


def module_progress(spark: SparkSession, trees: DataFrame, activity: DataFrame) -> DataFrame:
    """Course and first-level sub-course completion per learner and batch from completed counts."""
    roots = h.course_roots(trees).where(h.is_course_node())
    courses = roots.select(F.col("course_id").alias("courseid"), F.coalesce("stored_leaf_count", F.lit(0)).alias("course_leaves"))
    modules = (
        h.flatten_hierarchy(spark, trees)
        .where((F.col("depth") == 1) & h.is_course_node())
        .groupBy(F.col("course_id").alias("courseid"), F.col("node_id").alias("module_id"))
        .agg(F.coalesce(F.max("leaf_nodes_count"), F.lit(0)).alias("module_leaves"))
    )
    counts = activity.groupBy("user_id", "context_id", "activity_id").agg(
        F.max(F.col("agg")["completedCount"]).alias("completed")
    )
    course_rows = counts.join(courses, counts["activity_id"] == courses["courseid"]).select(
        "user_id", "context_id", "courseid", capped_pct("completed", "course_leaves").alias("course_pct")
    )
    module_counts = counts.select("user_id", "context_id", F.col("activity_id").alias("module_id"),
                                  F.col("completed").alias("module_completed"))
    return (
        course_rows.join(modules, "courseid", "left")
        .join(module_counts, ["user_id", "context_id", "module_id"], "left")
        .select(
            F.col("user_id").alias("userid"),
            F.regexp_replace("context_id", "^cb:", "").alias("batchid"),
            "courseid", "course_pct", "module_id",
            capped_pct("module_completed", "module_leaves").alias("module_pct"),
        )
    )


def module_progress_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return module_progress(spark, t.content_hierarchy, t.activity_aggregates)
