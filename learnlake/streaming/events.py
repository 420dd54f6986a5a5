"""Streaming parse of telemetry lines with de-duplication state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlake.sources import telemetry as tl

LINE_SCHEMA = "line string, received_at timestamp"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (local disk plus checkpointed changelogs), not the JVM heap.

    Only applied where the session still has Spark's default provider, so a deployment's
    own choice stands; a query restarted from a checkpoint keeps the provider it began with.
    """
    current = spark.conf.get(STATE_STORE, None)
    if current is None or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_STORE, ROCKSDB)


def read_lines(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Telemetry lines arriving as Parquet files in ``landing`` (oldest files first)."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def stream_events(lines: DataFrame) -> DataFrame:
    """Valid lines, once per message id however far apart copies arrive, with the parsed event ``e``.

    The de-duplication keeps one state entry per message id; on clusters the RocksDB state
    store keeps that state on local disk with checkpointed changelogs.
    """
    valid, _ = tl.split_lines(lines)
    first = valid.select(F.col("h.mid").alias("mid"), "received_at", "line").dropDuplicates(["mid"])
    return first.select(
        "mid", "received_at", "line", F.from_json("line", tl.EVENT_SCHEMA).alias("e"),
    ).withColumn("event_time", tl.event_time(F.col("e.ets")))


def stream_quarantine(lines: DataFrame) -> DataFrame:
    return tl.split_lines(lines)[1]
