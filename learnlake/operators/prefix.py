"""Positions and running totals within groups, without one task per group.

A ``row_number`` or running ``sum`` window partitioned by a group sorts the whole group
in one task, so one tenant holding a third of all rows stalls a job.  Here the rows are
range-partitioned on (group, order); each range partition numbers and sums its own slice
of a group, the per-slice totals (one row per group and partition, a small table) are
turned into offsets, and the offsets are added back.  The range-partitioned rows are
checkpointed once so both passes see the same partition boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnlake.session import ensure_checkpoint_dir

PID = "_slice"


def ordered_positions(df: DataFrame, group: str, order: list, measures: list[str] = (), partitions: int | None = None,
                      position: str = "position", earlier_prefix: str = "earlier_") -> DataFrame:
    """Add a 1-based ``position`` within ``group`` by ``order`` and, per measure, the sum over earlier rows.

    ``order`` must make rows of a group distinct for the numbering to be deterministic.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = df.repartitionByRange(n, F.col(group), *order_cols).withColumn(PID, F.spark_partition_id()).checkpoint()

    local_w = Window.partitionBy(group, PID).orderBy(*order_cols)
    before = local_w.rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local_pos", F.row_number().over(local_w))
    for m in measures:
        local = local.withColumn(f"_local_{m}", F.coalesce(F.sum(m).over(before), F.lit(0)))

    totals = ranged.groupBy(group, PID).agg(F.count(F.lit(1)).alias("_n"), *[F.sum(m).alias(f"_t_{m}") for m in measures])
    slices_before = Window.partitionBy(group).orderBy(PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        group, PID, F.coalesce(F.sum("_n").over(slices_before), F.lit(0)).alias("_off_n"),
        *[F.coalesce(F.sum(f"_t_{m}").over(slices_before), F.lit(0)).alias(f"_off_{m}") for m in measures],
    )
    out = local.join(offsets, [group, PID])
    cols = [c for c in df.columns] + [(F.col("_off_n") + F.col("_local_pos")).cast("int").alias(position)]
    cols += [(F.col(f"_off_{m}") + F.col(f"_local_{m}")).alias(f"{earlier_prefix}{m}") for m in measures]
    return out.select(*cols)
