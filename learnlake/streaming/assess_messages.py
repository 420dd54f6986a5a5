"""Streaming replay of self-assessment answers as grouped messages.

The grouped state is exactly the batch replay once every line has been consumed, for
any micro-batch sizes and across restarts from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from learnlake.plans import telemetry as pt
from learnlake.streaming.changelog import batch_writer, current_state
from learnlake.streaming.events import read_lines, stream_events, stream_quarantine, use_rocksdb_state

STATE_SCHEMA = (
    "user_id string, course_id string, batch_id string, content_id string, attempt_id string, answers bigint, "
    "total_score double, first_answer timestamp, last_answer timestamp, question_ids array<string>"
)


def assess_message_updates(lines: DataFrame, enrolments: DataFrame, catalog: DataFrame) -> DataFrame:
    """Streaming aggregate of replay groups (update mode)."""
    answers = pt.self_assess_answers(pt.assess_answers(stream_events(lines)), catalog)
    return pt.group_replay(pt.answers_to_batches(answers, enrolments))


def run_assess_messages(spark: SparkSession, landing: str, enrolments: DataFrame, catalog: DataFrame,
                        checkpoint: str, log_path: str, max_files_per_trigger: int | None = None,
                        quarantine_path: str | None = None) -> DataFrame:
    """Consume everything available (restarting from ``checkpoint``) and return the current messages."""
    use_rocksdb_state(spark)
    lines = read_lines(spark, landing, max_files_per_trigger)
    updates = assess_message_updates(lines, enrolments, catalog)
    query = (
        updates.writeStream.outputMode("update").foreachBatch(batch_writer(log_path))
        .option("checkpointLocation", f"{checkpoint.rstrip('/')}/messages").trigger(availableNow=True).start()
    )
    if quarantine_path:
        q2 = (stream_quarantine(read_lines(spark, landing, max_files_per_trigger)).writeStream.format("parquet")
              .option("path", quarantine_path).option("checkpointLocation", f"{checkpoint.rstrip('/')}/quarantine")
              .trigger(availableNow=True).start())
        q2.awaitTermination()
    query.awaitTermination()
    return current_state(spark, log_path, pt.REPLAY_KEY, STATE_SCHEMA)
