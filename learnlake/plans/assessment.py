"""Assessment attempts: best and latest picks, attempt statistics, score percentages,
item analysis, and the correction of attempts whose question count is wrong."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlake.functions.dates import epoch_seconds
from learnlake.functions.scores import fraction_parts, score_pct
from learnlake.functions.text import md5_of
from learnlake.operators.hierarchy import assessment_nodes as tree_assessment_nodes
from learnlake.operators.hierarchy import course_roots, flatten_hierarchy
from learnlake.operators.picks import pick_max
from learnlake.sources import sinks
from learnlake.sources.tables import Tables

ATTEMPT_GROUP = ["user_id", "course_id", "batch_id", "content_id"]
ENROLMENT_OF_ATTEMPT = ["user_id", "course_id", "batch_id"]
# Type tag written into every attempt detail document.
ATTEMPT_DETAIL_TYPE = "attempt_metrics"
JSON_KEEP_NULLS = {"ignoreNullFields": "false"}


def best_order():
    """Best attempt: highest score (null lowest), then later attempt time, then larger id."""
    return [F.col("total_score"), F.col("last_attempted_on"), F.col("attempt_id")]


def latest_order():
    """Latest attempt: later attempt time (null last), then higher score, then larger id."""
    return [F.col("last_attempted_on"), F.col("total_score"), F.col("attempt_id")]


def best_attempts(attempts: DataFrame) -> DataFrame:
    carry = ["attempt_id", "total_score", "total_max_score", "grand_total", "last_attempted_on"]
    return pick_max(attempts, ATTEMPT_GROUP, best_order(), carry, count_as="attempts")


def latest_attempts(attempts: DataFrame) -> DataFrame:
    carry = ["attempt_id", "total_score", "total_max_score", "last_attempted_on"]
    return pick_max(attempts, ATTEMPT_GROUP, latest_order(), carry)


def attempt_detail_json():
    """One compact JSON document describing an attempt, keys in a fixed order."""
    return F.to_json(
        F.struct(
            F.col("total_max_score").alias("max_score"),
            F.col("total_score").alias("score"),
            F.lit(ATTEMPT_DETAIL_TYPE).alias("type"),
            F.col("attempt_id").alias("attempt_id"),
            F.col("content_id").alias("content_id"),
            epoch_seconds("last_attempted_on").alias("attempted_on"),
        ),
        JSON_KEEP_NULLS,
    )


def _detail_entry():
    return F.struct(
        epoch_seconds("last_attempted_on").alias("t"), F.col("attempt_id").alias("id"), attempt_detail_json().alias("j")
    )


def attempt_stats(attempts: DataFrame) -> DataFrame:
    """Per learner, batch, course and content: best score, its max, count and ordered details."""
    best = F.max(F.struct(*best_order(), F.col("total_max_score")))
    return attempts.groupBy(*ATTEMPT_GROUP).agg(
        F.max("total_score").alias("best_score"),
        best["total_max_score"].alias("max_score"),
        F.count(F.lit(1)).alias("attempts"),
        F.transform(F.array_sort(F.collect_list(_detail_entry())), lambda e: e["j"]).alias("details"),
    )


def score_percentages(attempts: DataFrame) -> DataFrame:
    """Score percentage from the numeric totals and from the ``score/max`` text, compared."""
    num, den = fraction_parts("grand_total")
    from_totals = score_pct("total_score", "total_max_score")
    from_text = score_pct(num, den)
    return attempts.select(
        "user_id", "course_id", "batch_id", "content_id", "attempt_id",
        from_totals.alias("pct_from_totals"), from_text.alias("pct_from_text"),
    ).withColumn(
        "agree",
        F.when(F.col("pct_from_totals").isNotNull() & F.col("pct_from_text").isNotNull(),
               F.col("pct_from_totals") == F.col("pct_from_text")),
    )


def course_score_summary(attempts: DataFrame) -> DataFrame:
    best = best_attempts(attempts).where(F.col("total_score").isNotNull() & (F.col("total_max_score") > 0))
    return best.groupBy("course_id", "content_id").agg(
        F.count_distinct("user_id").alias("learners"),
        F.count(F.lit(1)).alias("enrolments"),
        F.avg(F.lit(100.0) * F.col("total_score") / F.col("total_max_score")).alias("mean_pct"),
        F.count_if(F.col("total_score") >= F.col("total_max_score")).alias("full_marks"),
    )


def question_difficulty(attempts: DataFrame) -> DataFrame:
    """Item analysis per content and question id over every answered question element."""
    answers = attempts.select("content_id", "user_id", F.inline("question")).where(F.col("id").isNotNull())
    max_sum = F.sum("max_score")
    return answers.groupBy("content_id", F.col("id").alias("question_id")).agg(
        F.count(F.lit(1)).alias("answers"),
        F.count_distinct("user_id").alias("learners"),
        F.sum("score").alias("score_sum"),
        max_sum.alias("max_sum"),
        F.when(max_sum > 0, F.sum("score") / max_sum).alias("earned"),
        F.avg("duration").alias("mean_duration"),
    )


def approx_score_quantiles(attempts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of attempt scores per content (mergeable sketches)."""
    scored = attempts.where(F.col("total_score").isNotNull())
    q = F.percentile_approx("total_score", [0.5, 0.9], accuracy)
    return (
        scored.groupBy("content_id")
        .agg(F.count(F.lit(1)).alias("attempts"), q.alias("q"))
        .select("content_id", "attempts", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


def attempts_outside_tree(spark: SparkSession, attempts: DataFrame, trees: DataFrame) -> DataFrame:
    """Attempts on contents that are not assessment nodes of their course's tree."""
    nodes = tree_assessment_nodes(flatten_hierarchy(spark, trees)).select(
        "course_id", F.col("node_id").alias("content_id")
    )
    parsed = course_roots(trees).select("course_id", F.lit(True).alias("has_tree"))
    outside = attempts.select(*ATTEMPT_GROUP, "attempt_id").join(nodes, ["course_id", "content_id"], "left_anti")
    return outside.join(parsed, "course_id", "left").select(
        *ATTEMPT_GROUP, "attempt_id",
        F.when(F.col("has_tree"), F.lit("not_in_tree")).otherwise(F.lit("no_tree")).alias("reason"),
    )


# ---------------------------------------------------------------- attempt correction

SELF_ASSESS = "SelfAssess"


def answered_questions():
    return F.coalesce(F.size(F.filter("question", lambda q: q["id"].isNotNull())), F.lit(0))


def correct_attempts(attempts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Self-assessment attempts whose answered question count differs from the catalogue total.

    Attempts on contents with no question total are rejected (sent aside, never deleted).
    """
    self_assess = catalog.where(F.col("contenttype") == SELF_ASSESS).select(
        F.col("identifier").alias("content_id"), F.col("totalquestions").alias("expected")
    )
    counted = attempts.select(
        *ATTEMPT_GROUP, "attempt_id",
        answered_questions().alias("question_count"),
    ).join(self_assess, "content_id")
    return counted.where(F.col("expected").isNull() | (F.col("question_count") != F.col("expected"))).select(
        *ATTEMPT_GROUP, "attempt_id", "question_count", "expected",
        F.col("expected").isNull().alias("rejected"),
    )


def invalid_attempts(corrections: DataFrame) -> DataFrame:
    return corrections.where(~F.col("rejected"))


def whole_invalid_attempts(attempts: DataFrame, catalog: DataFrame) -> DataFrame:
    """The rows of :func:`invalid_attempts` with all their columns, found without joining attempts to themselves."""
    totals = catalog.where(F.col("contenttype") == SELF_ASSESS).select(F.col("identifier").alias("_content"), F.col("totalquestions").alias("_expected"))
    counted = attempts.withColumn("_answered", answered_questions())
    differs = (F.col("content_id") == F.col("_content")) & (F.col("_answered") != F.col("_expected"))
    return counted.join(totals, differs, "left_semi").drop("_answered")


def certificate_revocations(corrections: DataFrame, enrolments: DataFrame) -> DataFrame:
    """Issued certificates of enrolments that hold an invalid self-assessment attempt."""
    affected = (
        invalid_attempts(corrections)
        .groupBy(*ENROLMENT_OF_ATTEMPT)
        .agg(F.count(F.lit(1)).alias("invalid_attempts"))
        .select(F.col("user_id").alias("userid"), F.col("course_id").alias("courseid"),
                F.col("batch_id").alias("batchid"), "invalid_attempts")
    )
    certs = enrolments.select("userid", "courseid", "batchid", F.posexplode("issued_certificates").alias("pos", "cert"))
    certs = certs.where(F.coalesce(F.col("cert")["identifier"], F.lit("")) != "")
    return certs.join(affected, ["userid", "courseid", "batchid"]).select(
        "userid", "courseid", "batchid", (F.col("pos") + 1).alias("position"),
        F.col("cert")["identifier"].alias("certificate_id"), "invalid_attempts",
    )


def score_recompute_requests(corrections: DataFrame, attempts: DataFrame) -> DataFrame:
    """One recompute request per learner, batch and content left with invalid attempts."""
    bad = invalid_attempts(corrections)
    listed = bad.groupBy(*ATTEMPT_GROUP).agg(F.array_sort(F.collect_list("attempt_id")).alias("attempt_ids"))
    kept = (
        attempts.select(*ATTEMPT_GROUP, "attempt_id")
        .join(bad.select(*ATTEMPT_GROUP, "attempt_id").distinct(), [*ATTEMPT_GROUP, "attempt_id"], "left_anti")
        .groupBy(*ATTEMPT_GROUP)
        .agg(F.count(F.lit(1)).alias("remaining"))
    )
    return listed.join(kept, ATTEMPT_GROUP, "left").select(
        *ATTEMPT_GROUP, "attempt_ids", F.coalesce("remaining", F.lit(0)).alias("remaining"),
        md5_of(*ATTEMPT_GROUP, sep="_").alias("message_id"),
    )


def cleaned_attempts(attempts: DataFrame, corrections: DataFrame) -> DataFrame:
    """The attempt table without invalid, non-rejected attempts (the delete change set applied)."""
    keys = [*ATTEMPT_GROUP, "attempt_id"]
    return attempts.join(invalid_attempts(corrections).select(*keys).distinct(), keys, "left_anti")


def content_correction_counts(corrections: DataFrame) -> DataFrame:
    """Invalid attempts and distinct learners per content."""
    return invalid_attempts(corrections).groupBy("content_id").agg(
        F.count(F.lit(1)).alias("invalid_attempts"), F.count_distinct("user_id").alias("learners")
    )


# ---------------------------------------------------------------- score metric back-fill


def backfill_score_metrics(activity: DataFrame, attempts: DataFrame, force: bool = True) -> DataFrame:
    """Best score, max score, attempt count and details per content written into course activity rows.

    New values are aggregated per enrolment first and merged into the stored map once,
    so a fresh value always wins over a stale one.
    """
    per_content = attempts.groupBy(*ATTEMPT_GROUP).agg(
        F.max(F.struct(*best_order(), F.col("total_max_score"))).alias("best"),
        F.count(F.lit(1)).alias("n"),
        F.collect_list(_detail_entry()).alias("details"),
    )
    entries = F.array(
        F.struct(F.concat(F.lit("score:"), "content_id").alias("k"), F.col("best.total_score").alias("v")),
        F.struct(F.concat(F.lit("max_score:"), "content_id").alias("k"), F.col("best.total_max_score").alias("v")),
        F.struct(F.concat(F.lit("attempts_count:"), "content_id").alias("k"), F.col("n").cast("double").alias("v")),
    )
    per_enrolment = per_content.groupBy(*ENROLMENT_OF_ATTEMPT).agg(
        F.map_from_entries(F.array_sort(F.flatten(F.collect_list(entries)))).alias("new_metrics"),
        F.array_sort(F.flatten(F.collect_list("details"))).alias("new_details"),
    ).select(
        F.col("user_id"), F.col("course_id").alias("activity_id"),
        F.concat(F.lit("cb:"), "batch_id").alias("context_id"), "new_metrics",
        F.transform("new_details", lambda e: e["j"]).alias("new_details"),
    )
    rows = activity.where(F.col("activity_type") == "Course").join(per_enrolment, ["user_id", "activity_id", "context_id"])
    old = F.coalesce(F.col("aggregates"), F.create_map().cast("map<string,double>"))
    merged = F.map_concat(
        F.map_filter(old, lambda k, v: ~F.array_contains(F.map_keys("new_metrics"), k)), F.col("new_metrics")
    )
    if force:
        details = F.col("new_details")
    else:
        old_details = F.coalesce(F.col("agg_details"), F.array().cast("array<string>"))
        old_ids = F.transform(old_details, lambda d: F.get_json_object(d, "$.attempt_id"))
        details = F.concat(old_details, F.filter("new_details", lambda d: ~F.array_contains(old_ids, F.get_json_object(d, "$.attempt_id"))))
    return rows.select(
        "activity_type", "activity_id", "user_id", "context_id",
        merged.alias("aggregates"), details.alias("agg_details"), "agg",
    )


# ---------------------------------------------------------------- jobs


def best_attempts_job(spark: SparkSession, root: str) -> DataFrame:
    return best_attempts(Tables(spark, root).assessment_attempts)


def latest_attempts_job(spark: SparkSession, root: str) -> DataFrame:
    return latest_attempts(Tables(spark, root).assessment_attempts)


def attempt_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return attempt_stats(Tables(spark, root).assessment_attempts)


def score_percentages_job(spark: SparkSession, root: str) -> DataFrame:
    return score_percentages(Tables(spark, root).assessment_attempts)


def course_score_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return course_score_summary(Tables(spark, root).assessment_attempts)


def question_difficulty_job(spark: SparkSession, root: str) -> DataFrame:
    return question_difficulty(Tables(spark, root).assessment_attempts)


def approx_score_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_score_quantiles(Tables(spark, root).assessment_attempts)


def attempts_outside_tree_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return attempts_outside_tree(spark, t.assessment_attempts, t.content_hierarchy)


def correct_attempts_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Attempts with a wrong number of questions.

    With ``out`` they are removed: that folder gets the new snapshot of the attempts, a copy of the
    deleted ones, the recompute requests and the certificates to revoke.
    """
    t = Tables(spark, root)
    corrections = correct_attempts(t.assessment_attempts, t.content_catalog)
    if out is not None:
        kept, deleted = sinks.delete_keys(t.assessment_attempts, invalid_attempts(corrections), [*ATTEMPT_GROUP, "attempt_id"])
        sinks.write_snapshot(kept, f"{out}/assessment_attempts.parquet")
        sinks.write_snapshot(deleted, f"{out}/deleted_attempts.parquet")
        sinks.write_events(score_recompute_requests(corrections, t.assessment_attempts), f"{out}/recompute_requests")
        sinks.write_events(certificate_revocations(corrections, t.user_enrolments), f"{out}/revocations")
    return corrections


def certificate_revocations_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return certificate_revocations(correct_attempts(t.assessment_attempts, t.content_catalog), t.user_enrolments)


def score_recompute_requests_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return score_recompute_requests(correct_attempts(t.assessment_attempts, t.content_catalog), t.assessment_attempts)


def content_correction_counts_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return content_correction_counts(correct_attempts(t.assessment_attempts, t.content_catalog))


def backfill_score_metrics_job(spark: SparkSession, root: str, force: bool = True) -> DataFrame:
    t = Tables(spark, root)
    return backfill_score_metrics(t.activity_aggregates, t.assessment_attempts, force=force)
