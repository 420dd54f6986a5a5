"""A log of unique telemetry events as JSON lines, one folder per event day.

Raw lines arrive in deliveries, in order of arrival.  ``take_in`` stores each new event under the
UTC day on which it happened, so that replays read only the days they ask for:

    events/day=2024-03-01/delivery=<id>/*.txt   raw lines
    taken/delivery=<id>/*.parquet               message ids of a delivery, written last
    refused/delivery=<id>/*.parquet             lines that are no events, with their arrival time

A message id that an earlier delivery brought is not stored again.  A delivery compares itself
only with others and replaces its own folders, so that running one again, finished or stopped
half-way, ends in the same files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from learnlake.session import ensure_checkpoint_dir
from learnlake.sources import telemetry

LINES = {"lineSep": "\n"}


def taken(spark: SparkSession, log: str) -> DataFrame:
    """``mid`` and ``delivery`` of all events in the log; each finished delivery also has a row without ``mid``."""
    schema = "mid string, delivery string"
    try:
        return spark.read.schema(schema).parquet(f"{log}/taken")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def finished_deliveries(spark: SparkSession, log: str) -> set[str]:
    return {r["delivery"] for r in taken(spark, log).where(F.col("mid").isNull()).select("delivery").distinct().collect()}


def take_in(lines: DataFrame, log: str, delivery: str) -> None:
    """Add the new events among ``lines`` (line, received_at) to the log; of repeated ones the earliest copy counts."""
    spark = lines.sparkSession
    ensure_checkpoint_dir(spark)
    valid, refused = telemetry.split_lines(lines)
    first = valid.groupBy(F.col("h.mid").alias("mid")).agg(F.min(F.struct("received_at", "line", "h.ets")).alias("first"))
    before = taken(spark, log).where((F.col("delivery") != delivery) & F.col("mid").isNotNull())
    new = first.join(before, "mid", "left_anti").select(
        "mid", F.to_date(telemetry.event_time(F.col("first.ets"))).alias("day"), F.lit(delivery).alias("delivery"),
        # Line breaks can only stand between the values of valid JSON, where a blank does the same.
        F.translate("first.line", "\n", " ").alias("value")).checkpoint()
    refused.write.mode("overwrite").parquet(f"{log}/refused/delivery={delivery}")
    (new.select("value", "day", "delivery").hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day", "delivery").options(**LINES).text(f"{log}/events"))
    done = spark.createDataFrame([(None,)], "mid string")
    new.select("mid").unionAll(done).write.mode("overwrite").parquet(f"{log}/taken/delivery={delivery}")


def read_days(spark: SparkSession, log: str, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """The raw lines (``day``, ``line``) of the days from ``first`` to ``last``, both included.

    ``day`` is the folder, so files of other days are not opened.
    """
    lines = spark.read.format("text").schema("value string, day date, delivery string").options(**LINES).load(f"{log}/events")
    if first:
        lines = lines.where(F.col("day") >= F.lit(first))
    if last:
        lines = lines.where(F.col("day") <= F.lit(last))
    return lines.select("day", F.col("value").alias("line"))
