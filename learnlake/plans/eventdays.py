"""Events per day and type, read from the log of event days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlake.sources import eventlog, sinks
from learnlake.sources.tables import Tables
from learnlake.sources.telemetry import EVENT_SCHEMA, event_time


def event_day_counts(lines: DataFrame) -> DataFrame:
    """Per day and event type of logged lines: events, distinct learners, and the first and last event."""
    e = F.from_json("line", EVENT_SCHEMA)
    events = lines.select("day", e.alias("e")).select(
        "day", "e.eid", F.nullif(F.coalesce("e.uid", "e.actor.id"), F.lit("")).alias("user_id"), event_time(F.col("e.ets")).alias("at"))
    # By learner first, so that the events of one busy type are counted in many tasks.
    each = events.groupBy("day", "eid", "user_id").agg(F.count(F.lit(1)).alias("n"), F.min("at").alias("first"), F.max("at").alias("last"))
    return each.groupBy("day", "eid").agg(
        F.sum("n").alias("events"), F.count("user_id").alias("learners"), F.min("first").alias("first_event"), F.max("last").alias("last_event"))


def deliveries(lines: DataFrame, parts: int) -> list[tuple[str, DataFrame]]:
    """``lines`` cut by time of arrival into about equal parts, each named by the times it spans."""
    at = F.unix_micros("received_at")
    edges = sorted(set(lines.select(at.cast("double").alias("at")).approxQuantile("at", [i / parts for i in range(1, parts)], 0.01)))
    edges = [None, *map(int, edges), None]
    return [(f"{a or 'start'}-{b or 'end'}", lines.where((F.lit(True) if a is None else at >= a) & (F.lit(True) if b is None else at < b)))
            for a, b in zip(edges[:-1], edges[1:])]


def replay_event_days_job(spark: SparkSession, root: str, first: dt.date | None = None, last: dt.date | None = None,
                          log: str | None = None, parts: int = 4) -> DataFrame:
    """Take the telemetry lines into the log at ``log`` and count the events of the asked days.

    Deliveries that an earlier run finished are skipped.  Without ``log`` a scratch folder is used.
    """
    log = log or sinks.scratch_path(spark, "event-days")
    finished = eventlog.finished_deliveries(spark, log)
    for name, lines in deliveries(Tables(spark, root).telemetry_lines, parts):
        if name not in finished:
            eventlog.take_in(lines, log, name)
    return event_day_counts(eventlog.read_days(spark, log, first, last))
