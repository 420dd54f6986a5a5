"""Append-only change logs for streaming aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def batch_writer(log_path: str):
    """A ``foreachBatch`` function writing each micro-batch's updated rows to its own folder."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
            f"{log_path.rstrip('/')}/_batch={batch_id}"
        )
    return write


def current_state(spark: SparkSession, log_path: str, keys: list[str], ddl: str) -> DataFrame:
    """Latest row per key across all micro-batches (empty when nothing was written yet)."""
    schema = spark.createDataFrame([], ddl).schema
    try:
        log = spark.read.option("basePath", log_path).parquet(f"{log_path.rstrip('/')}/_batch=*")
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise
    values = [c for c in schema.fieldNames() if c not in keys]
    latest = log.groupBy(*keys).agg(F.max(F.struct("_batch", *values)).alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values]).select(*schema.fieldNames())
