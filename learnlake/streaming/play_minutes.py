"""Streaming consumption minutes per event day, course and batch.

No event is dropped for lateness: the state is keyed by event day without a watermark,
so a summary arriving days late updates its own day's row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from learnlake.plans import telemetry as pt
from learnlake.streaming.changelog import batch_writer, current_state
from learnlake.streaming.events import read_lines, stream_events, use_rocksdb_state

STATE_SCHEMA = "day date, courseid string, batchid string, minutes double, sessions bigint"
KEYS = ["day", "courseid", "batchid"]


def play_minute_updates(lines: DataFrame, producers=pt.DEFAULT_PRODUCERS) -> DataFrame:
    return pt.play_minutes(stream_events(lines), producers)


def run_play_minutes(spark: SparkSession, landing: str, checkpoint: str, log_path: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    use_rocksdb_state(spark)
    updates = play_minute_updates(read_lines(spark, landing, max_files_per_trigger))
    query = (
        updates.writeStream.outputMode("update").foreachBatch(batch_writer(log_path))
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return current_state(spark, log_path, KEYS, STATE_SCHEMA)
