"""Products over telemetry: parsed events, assessment answers, activity bounds from play
summaries, consumption minutes, replayed assessment messages and approximate actives."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlake.functions.text import decode_batch_status, md5_of
from learnlake.sources import sinks
from learnlake.sources import telemetry as tl
from learnlake.sources.tables import Tables

ASSESS = "ASSESS"
WORKFLOW_SUMMARY = "ME_WORKFLOW_SUMMARY"
PLAY_MODE = "play"
CONTENT_TYPE = "content"
BATCH_CDATA = "batch"
ATTEMPT_CDATA = "attemptid"
# Producers whose play summaries count toward consumption.
DEFAULT_PRODUCERS = ("learn.app", "learn.portal")


def parse_telemetry_job(spark: SparkSession, root: str) -> DataFrame:
    return tl.parse_telemetry(Tables(spark, root).telemetry_lines)


def assess_answers(events: DataFrame, *details: Column) -> DataFrame:
    """One row per distinct ASSESS event on a course, with any further ``details`` of the event."""
    e = F.col("e")
    course = e["object"]["rollup"]["l1"]
    return events.where((e["eid"] == ASSESS) & (F.coalesce(course, F.lit("")) != "")).select(
        "mid",
        F.when(e["actor"]["type"] == "User", e["actor"]["id"]).otherwise(F.lit("")).alias("user_id"),
        course.alias("course_id"),
        e["object"]["id"].alias("content_id"),
        F.coalesce(tl.first_cdata_id(e["context"]["cdata"], lambda t: F.lower(t) == ATTEMPT_CDATA), F.lit("")).alias("attempt_id"),
        e["edata"]["item"]["id"].alias("question_id"),
        e["edata"]["score"].alias("score"),
        e["edata"]["duration"].alias("duration"),
        F.col("event_time").alias("answered_at"),
        *details,
    )


def assess_answers_job(spark: SparkSession, root: str) -> DataFrame:
    return assess_answers(tl.events(Tables(spark, root).telemetry_lines))


def play_sessions(events: DataFrame, producers=None, content_only: bool = False) -> DataFrame:
    """Play summaries with user, course, batch, content, time and seconds played."""
    e = F.col("e")
    cond = (e["eid"] == WORKFLOW_SUMMARY) & (e["dimensions"]["mode"] == PLAY_MODE)
    if producers is not None:
        cond = cond & e["dimensions"]["pdata"]["id"].isin(*producers)
    if content_only:
        cond = cond & (e["dimensions"]["type"] == CONTENT_TYPE)
    batch = tl.first_cdata_id(e["context"]["cdata"], lambda t: t == BATCH_CDATA)
    has_batch = F.exists(e["context"]["cdata"], lambda x: x["type"] == BATCH_CDATA)
    return events.where(cond & F.coalesce(has_batch, F.lit(False))).select(
        "mid",
        e["uid"].alias("user_id"),
        e["object"]["rollup"]["l1"].alias("course_id"),
        batch.alias("batch_id"),
        e["object"]["id"].alias("content_id"),
        F.col("event_time").alias("time"),
        e["edata"]["time_spent"].alias("time_spent"),
    )


def activity_bounds(events: DataFrame) -> DataFrame:
    """First and last play time and distinct contents per learner, course and batch."""
    plays = play_sessions(events).where(
        (F.coalesce("user_id", F.lit("")) != "") & (F.coalesce("course_id", F.lit("")) != "")
        & (F.coalesce("batch_id", F.lit("")) != "")
    )
    return plays.groupBy("user_id", "course_id", "batch_id").agg(
        F.min("time").alias("first_activity"),
        F.max("time").alias("last_activity"),
        F.count_distinct("content_id").alias("contents"),
    )


def activity_bounds_job(spark: SparkSession, root: str) -> DataFrame:
    return activity_bounds(tl.events(Tables(spark, root).telemetry_lines))


def play_minutes(events: DataFrame, producers=DEFAULT_PRODUCERS) -> DataFrame:
    """Minutes played and counted sessions per event day, course and batch."""
    plays = play_sessions(events, producers=producers, content_only=True)
    return plays.groupBy(F.to_date("time").alias("day"), F.col("course_id").alias("courseid"),
                         F.col("batch_id").alias("batchid")).agg(
        (F.sum("time_spent") / F.lit(60.0)).alias("minutes"), F.count(F.lit(1)).alias("sessions")
    )


def label_consumption(minutes: DataFrame, catalog: DataFrame, batches: DataFrame) -> DataFrame:
    """Course name, batch name and decoded batch status beside the minutes; 'unknown' where unmatched."""
    names = catalog.select(F.col("identifier").alias("courseid"), F.col("name").alias("course_name"))
    batch_attrs = batches.groupBy("courseid", "batchid").agg(
        F.first("name").alias("batch_name"), F.first("status").alias("status")
    )
    return (
        minutes.join(names, "courseid", "left")
        .join(batch_attrs, ["courseid", "batchid"], "left")
        .select(
            "day", "courseid", "batchid", "minutes",
            F.coalesce("course_name", F.lit("unknown")).alias("course_name"),
            F.coalesce("batch_name", F.lit("unknown")).alias("batch_name"),
            decode_batch_status("status").alias("batch_status"),
        )
    )


def course_consumption_report(lines: DataFrame, catalog: DataFrame, batches: DataFrame,
                              producers=DEFAULT_PRODUCERS) -> DataFrame:
    return label_consumption(play_minutes(tl.events(lines), producers).drop("sessions"), catalog, batches)


def course_consumption_report_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return course_consumption_report(t.telemetry_lines, t.content_catalog, t.course_batches)


def approx_daily_active_learners(events: DataFrame) -> DataFrame:
    """Events and distinct learners per day and course.

    Events collapse to one row per learner first, which are then counted, so no task holds the
    learners of a group and the figures are exact at any size.
    """
    e = F.col("e")
    user = F.coalesce(e["uid"], e["actor"]["id"])
    course = F.nullif(e["object"]["rollup"]["l1"], F.lit(""))
    active = events.select(F.to_date("event_time").alias("day"), user.alias("user_id"), course.alias("course_id")).where(
        F.col("course_id").isNotNull() & (F.coalesce("user_id", F.lit("")) != "")
    )
    learners = active.groupBy("day", "course_id", "user_id").agg(F.count(F.lit(1)).alias("n"))
    return learners.groupBy("day", "course_id").agg(
        F.sum("n").alias("exact_events"), F.count(F.lit(1)).alias("learners")
    )


def approx_daily_active_learners_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_daily_active_learners(tl.events(Tables(spark, root).telemetry_lines))


# ---------------------------------------------------------------- assessment replay

SELF_ASSESS = "SelfAssess"


def self_assess_answers(answers: DataFrame, catalog: DataFrame) -> DataFrame:
    self_assess = catalog.where(F.col("contenttype") == SELF_ASSESS).select(F.col("identifier").alias("content_id"))
    return answers.join(self_assess, "content_id", "left_semi")


def answers_to_batches(answers: DataFrame, enrolments: DataFrame) -> DataFrame:
    """Each answer goes to every active enrolment (with a text enrolment date) of its user and course."""
    active = enrolments.where(F.col("active") & F.col("enrolleddate").isNotNull()).select(
        F.col("userid").alias("user_id"), F.col("courseid").alias("course_id"), F.col("batchid").alias("batch_id")
    )
    routed = answers.join(active, ["user_id", "course_id"])
    return routed.withColumn(
        "attempt_id",
        F.when(F.col("attempt_id") == "", md5_of("content_id", "course_id", "user_id", "batch_id"))
        .otherwise(F.col("attempt_id")),
    )


REPLAY_KEY = ["user_id", "course_id", "batch_id", "content_id", "attempt_id"]


def group_replay(routed: DataFrame) -> DataFrame:
    """One message per learner, course, batch, content and attempt."""
    return routed.groupBy(*REPLAY_KEY).agg(
        F.count(F.lit(1)).alias("answers"),
        F.sum("score").alias("total_score"),
        F.min("answered_at").alias("first_answer"),
        F.max("answered_at").alias("last_answer"),
        F.transform(
            F.array_sort(F.collect_list(F.struct("answered_at", "mid", "question_id"))), lambda x: x["question_id"]
        ).alias("question_ids"),
    )


def replay_assessments(lines: DataFrame, enrolments: DataFrame, catalog: DataFrame) -> DataFrame:
    answers = self_assess_answers(assess_answers(tl.events(lines)), catalog)
    return group_replay(answers_to_batches(answers, enrolments))


def replay_assessments_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return replay_assessments(t.telemetry_lines, t.user_enrolments, t.content_catalog)


MAX_MESSAGE_BYTES = 1_000_000
QUESTIONS = ',"question_ids":'


def split_by_size(routed: DataFrame, max_bytes: int = MAX_MESSAGE_BYTES) -> tuple[DataFrame, DataFrame]:
    """Routed answers whose message stays within ``max_bytes``, and those of larger messages.

    Sizes are summed over the answers, so no message is built to find out that it is too large.
    """
    # Every question id adds itself and a comma to the list; the last comma makes room for a bracket.
    per_message = routed.groupBy(*REPLAY_KEY).agg(
        F.count(F.lit(1)).alias("answers"), F.sum("score").alias("total_score"), F.min("answered_at").alias("first_answer"),
        F.max("answered_at").alias("last_answer"), F.sum(F.octet_length(F.to_json(F.array("question_id"))) - 1).alias("_questions"))
    head = F.octet_length(F.to_json(F.struct(*[c for c in per_message.columns if c != "_questions"])))
    large = per_message.where(head + len(QUESTIONS) + F.col("_questions") + 1 > max_bytes).select(*REPLAY_KEY)
    return routed.join(large, REPLAY_KEY, "left_anti"), routed.join(large, REPLAY_KEY, "left_semi")


def replay_messages(routed: DataFrame, max_bytes: int = MAX_MESSAGE_BYTES) -> tuple[DataFrame, DataFrame]:
    """(one JSON message per attempt, the single answers of attempts whose message would be too large)."""
    small, large = split_by_size(routed, max_bytes)
    grouped = group_replay(small)
    return grouped.select(*REPLAY_KEY, "answers", F.to_json(F.struct(*grouped.columns)).alias("value")), large


def write_replay_job(spark: SparkSession, root: str, out: str | None = None, max_bytes: int = MAX_MESSAGE_BYTES) -> DataFrame:
    """Write the replay as JSON lines, messages and refused answers apart, and report both as read back.

    Running it again for the same ``out`` replaces both.
    """
    t = Tables(spark, root)
    answers = self_assess_answers(assess_answers(tl.events(t.telemetry_lines)), t.content_catalog)
    routed = answers_to_batches(answers, t.user_enrolments).checkpoint()
    messages, refused = replay_messages(routed, max_bytes)
    out = out or sinks.scratch_path(spark, "replay")
    messages.select("value").write.mode("overwrite").text(f"{out}/messages")
    sinks.write_events(refused, f"{out}/refused", mode="overwrite")

    def report(kind: str, answers) -> DataFrame:
        return spark.read.text(f"{out}/{kind}").agg(
            F.lit(kind).alias("output"), F.count(F.lit(1)).alias("lines"), F.coalesce(F.sum(answers), F.lit(0)).cast("bigint").alias("answers"),
            F.coalesce(F.max(F.octet_length("value")), F.lit(0)).cast("bigint").alias("largest"))

    return report("messages", F.get_json_object("value", "$.answers").cast("bigint")).unionAll(report("refused", F.lit(1)))
