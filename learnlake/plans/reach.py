"""Learners active on each course over the last day, week and four weeks, from stored daily summaries.

A summary holds one day of one course: its events, and a sketch of its learners that can be merged
with those of other days.  Any span is answered from summaries alone, and a day that is run again
replaces its own only.  Sketches keep the smallest ``2 ** LOG_SIZE`` hashes of learner ids, so they
are exact up to that many learners and beyond it off by 0.4 % on average.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from learnlake.sources import sinks
from learnlake.sources.tables import Tables
from learnlake.sources.telemetry import parse_telemetry

LOG_SIZE = 16
SPANS = (1, 7, 28)


def daily_summaries(events: DataFrame) -> DataFrame:
    """Per UTC day and course the ``events`` with a learner and a sketch of the ``learners``; ``events`` are parsed ones."""
    return events.where(F.col("course_id").isNotNull() & (F.col("user_id") != "")).groupBy(
        F.to_date("event_time").alias("day"), "course_id").agg(
        F.count(F.lit(1)).alias("events"), F.theta_sketch_agg("user_id", F.lit(LOG_SIZE)).alias("learners"))


def store_days(summaries: DataFrame, store: str, days: list[dt.date] | None = None) -> None:
    """Replace the stored summaries of ``days``, or of every day that ``summaries`` have.

    A day that was run leaves a row without a course, so that a day without events any more is emptied.
    """
    if days is not None:
        run = summaries.sparkSession.createDataFrame([(d,) for d in days], "day date")
        summaries = summaries.where(F.col("day").isin(days)).unionByName(run, allowMissingColumns=True)
    sinks.merge_days(store, summaries)


def read_summaries(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema("course_id string, events long, learners binary, day date").parquet(store).where(F.col("course_id").isNotNull())


def learner_reach(summaries: DataFrame) -> DataFrame:
    """For each stored day and course, distinct learners over the spans that end with this day."""
    by_day = Window.partitionBy("course_id").orderBy(F.unix_date("day"))
    return summaries.select("day", "course_id", "events", *[
        F.theta_sketch_estimate(F.theta_union_agg("learners", F.lit(LOG_SIZE)).over(by_day.rangeBetween(1 - n, 0))).alias(f"learners_{n}d")
        for n in SPANS])


def learner_reach_job(spark: SparkSession, root: str, store: str | None = None, days: list[str] | None = None) -> DataFrame:
    """Summarise the telemetry of all days, or run only ``days`` (as yyyy-mm-dd) again, and report every stored day."""
    store = store or sinks.scratch_path(spark, "learner-reach")
    summaries = daily_summaries(parse_telemetry(Tables(spark, root).telemetry_lines))
    store_days(summaries, store, days and [dt.date.fromisoformat(str(d)) for d in days])
    return learner_reach(read_summaries(spark, store))
