"""Scans of the text tables, and the session settings that text operators rely on."""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

import learnlake.llm
from learnlake.session import ensure_checkpoint_dir
from learnlake.sources.tables import read_table

# Functions travel to the executors with their code, which therefore need no copy of the library.
cloudpickle.register_pickle_by_value(learnlake.llm)

# Texts vary from nothing to megabytes, so batches sent to Python are bounded by bytes too.
BATCH_CONF = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "4000",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(32 << 20),
}


def text_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan ``<root>/<name>.parquet`` with bounded Python batches."""
    bound_batches(spark)
    return read_table(spark, root, name)


def bound_batches(spark: SparkSession) -> None:
    for key, value in BATCH_CONF.items():
        spark.conf.set(key, value)
    ensure_checkpoint_dir(spark)
