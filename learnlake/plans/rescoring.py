"""Rebuilds self-assessment attempts from raw telemetry, to restore lost or corrupted ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlake.plans.assessment import backfill_score_metrics
from learnlake.plans.telemetry import REPLAY_KEY, answers_to_batches, assess_answers, self_assess_answers
from learnlake.sources import sinks
from learnlake.sources import telemetry as tl
from learnlake.sources.tables import Tables

DETAILS = (
    "edata struct<item: struct<maxscore: double, type: string, title: string, description: string, "
    "params: array<map<string,string>>>, resvalues: array<map<string,string>>>"
)
ENROLMENT = ["user_id", "course_id", "batch_id"]
ACTIVITY_KEY = ["activity_type", "activity_id", "user_id", "context_id"]


def rescore_attempts(lines: DataFrame, enrolments: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per attempt with its scores and the list of its questions.

    The last answer to a question counts.  Texts of the questions are read and moved only if
    the caller keeps the ``question`` column.
    """
    details = F.from_json("line", DETAILS)["edata"]
    answers = self_assess_answers(assess_answers(tl.events(lines), details.alias("d")), catalog)
    item = F.col("d")["item"]
    stored = F.struct(
        F.col("question_id").alias("id"), F.col("answered_at").alias("assess_ts"), item["maxscore"].alias("max_score"), "score",
        item["type"].alias("type"), item["title"].alias("title"), item["description"].alias("description"), "duration",
        F.col("d")["resvalues"].alias("resvalues"), item["params"].alias("params"),
    )
    order = F.struct("answered_at", "mid")
    last = answers_to_batches(answers, enrolments).groupBy(*REPLAY_KEY, F.nullif("question_id", F.lit("")).alias("question_id")).agg(
        F.max("answered_at").alias("answered_at"),
        F.max_by(F.coalesce("score", F.lit(0.0)), order).alias("score"),
        F.max_by(F.coalesce(item["maxscore"], F.lit(0.0)), order).alias("max_score"),
        F.max_by(stored, order).alias("stored"),
    )
    # Maps can't be sorted, so questions are put in order by time and id through a lookup key.
    in_order = F.array_sort(F.collect_list(F.struct("answered_at", "question_id", "stored")), _by_time)
    return last.groupBy(*REPLAY_KEY).agg(
        F.count(F.lit(1)).alias("questions"), F.sum("score").alias("total_score"), F.sum("max_score").alias("total_max_score"),
        F.max("answered_at").alias("last_attempted_on"),
        F.transform(in_order, lambda q: q["stored"]).alias("question"),
    )


def _by_time(a: Column, b: Column) -> Column:
    """Compares two questions by answer time, then id."""
    x, y = (F.struct(q["answered_at"], q["question_id"]) for q in (a, b))
    return F.when(x < y, -1).when(x > y, 1).otherwise(0)


def restore_attempts(attempts: DataFrame, activity: DataFrame, rescored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(attempts, activity rows) with rebuilt attempts put in and the scores of their enrolments refreshed.

    Stored attempts that telemetry doesn't cover stay as they are.  Doing it again changes nothing.
    """
    def plain(c: str) -> Column:
        return F.regexp_replace(F.col(c).cast("string"), r"\.0$", "")

    changes = rescored.select(
        *REPLAY_KEY, "question", "total_score", "total_max_score", "last_attempted_on",
        F.concat(plain("total_score"), F.lit("/"), plain("total_max_score")).alias("grand_total"),
    )
    restored = sinks.upsert(attempts, changes, REPLAY_KEY)
    touched = restored.join(rescored.select(*ENROLMENT).distinct(), ENROLMENT, "left_semi")
    metrics = backfill_score_metrics(activity, touched).drop("agg")
    return restored, sinks.upsert(activity, metrics, ACTIVITY_KEY)


def rescore_attempts_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rebuilt attempts; with ``out``, new snapshots of both tables are written into that folder too."""
    t = Tables(spark, root)
    rescored = rescore_attempts(t.telemetry_lines, t.user_enrolments, t.content_catalog)
    if out is not None:
        restored, activity = restore_attempts(t.assessment_attempts, t.activity_aggregates, rescored)
        sinks.write_snapshot(restored, f"{out}/assessment_attempts.parquet")
        sinks.write_snapshot(activity, f"{out}/activity_aggregates.parquet")
    return rescored.drop("question")
