"""Progress exports as one CSV per batch, each with the score columns of its own assessments.

Batches have different assessments, so their files have different columns.  One job writes them
all: every row joins the list of its batch's columns and becomes a line of text, and each file
starts with its batch's header line.  No column of one batch reaches the file of another, and the
assessments of all batches are never brought together anywhere.

    <out>/<day>/courseid=<course>/batchid=BatchId_<batch>/part=0/*.txt
    <out>/latest/...              the same files, as the last run that finished left them
    <out>/lines/<day>             what the files are made of
    <out>/finished/<day>          batches whose files are complete, and the run that wrote them
"""

from __future__ import annotations

import datetime as dt
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlake.functions.scores import fraction_parts, score_pct
from learnlake.functions.text import label
from learnlake.plans.exports import progress_export_from_aggregates_job, progress_export_job
from learnlake.session import writing_tasks
from learnlake.sources import sinks

BATCH = ["courseid", "batchid"]
SCORE = " - Score"
PREFIX = "BatchId_"
ROWS_PER_FILE = 1_000_000
WAVES = 4
LINES = {"lineSep": "\n"}


def csv_line(cells: Column) -> Column:
    """A list of texts as one CSV line; null and empty texts are left empty, others quoted."""
    quoted = F.transform(cells, lambda c: F.when(c != "", F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(F.lit("")))
    return F.array_join(F.transform(quoted, lambda c: F.coalesce(c, F.lit(""))), ",")


def fixed_columns(export: DataFrame) -> list[str]:
    return [c for c in export.columns if c != "scores"]


def batch_lines(export: DataFrame, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """The lines of every batch's files (``value``), in order of ``place``, by courseid, batchid and ``part``.

    A file holds about ``rows_per_file`` learners, so that a very large batch is written by many tasks.
    """
    fixed = fixed_columns(export)
    learners = export.groupBy(*BATCH).agg((F.count(F.lit(1)) / rows_per_file).cast("int").alias("more_parts"))
    # At most as many as a course has assessments.
    assessments = export.select(*BATCH, F.explode(F.map_keys("scores")).alias("content")).groupBy(*BATCH).agg(
        F.array_sort(F.collect_set("content")).alias("contents"))
    batches = learners.join(assessments, BATCH, "left").withColumn("contents", F.coalesce("contents", F.array().cast("array<string>")))
    names = F.concat(F.array(*[F.lit(label(c)) for c in fixed]), F.transform("contents", lambda c: F.concat(c, F.lit(SCORE))))
    headers = batches.select(*BATCH, F.explode(F.sequence(F.lit(0), "more_parts")).alias("part"), F.lit("").alias("place"),
                             csv_line(names).alias("value"), F.size("contents").alias("score_columns"))
    texts = [F.concat(F.lit(PREFIX), c) if c == "batchid" else F.col(c).cast("string") for c in fixed]
    cells = F.concat(F.array(*texts), F.transform("contents", lambda c: F.try_element_at("scores", c)))
    rows = export.join(batches, BATCH).select(
        *BATCH, F.pmod(F.xxhash64("userid"), F.col("more_parts") + 1).cast("int").alias("part"), F.concat(F.lit("-"), "userid").alias("place"),
        csv_line(cells).alias("value"), F.lit(None).cast("int").alias("score_columns"))
    return headers.unionAll(rows)


def read_if_there(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def published(spark: SparkSession, out: str, day: dt.date) -> tuple[DataFrame, DataFrame]:
    """The lines of all runs of a day, and the batches that are finished, each with the run that wrote it."""
    return (read_if_there(spark, f"{out}/lines/{sinks.stamp(day)}",
                          "courseid string, batchid string, part int, place string, value string, score_columns int, run string, wave int"),
            read_if_there(spark, f"{out}/finished/{sinks.stamp(day)}", "courseid string, batchid string, run string"))


def write_lines(lines: DataFrame, path: str, overwrite: str) -> None:
    """One file per batch and part; ``overwrite`` is ``dynamic`` to replace only the folders of these batches."""
    folders = lines.withColumn("batchid", F.concat(F.lit(PREFIX), "batchid")).repartition(
        writing_tasks(lines.sparkSession), *BATCH, "part").sortWithinPartitions(*BATCH, "part", "place")
    (folders.select("value", *BATCH, "part").write.mode("overwrite").option("partitionOverwriteMode", overwrite)
     .partitionBy(*BATCH, "part").options(**LINES).text(path))


def publish(export: DataFrame, out: str, day: dt.date, rows_per_file: int = ROWS_PER_FILE, waves: int = WAVES) -> tuple[str, str]:
    """Write the batches of a progress export that aren't finished for ``day``, then the latest copy of the day's batches.

    Returns both folders.  Batches are written in a few waves and recorded after each.  A run that
    was stopped and is started again skips those and replaces what else it finds, so every batch is
    there once.
    """
    spark, run = export.sparkSession, uuid4().hex
    dated, latest = f"{out}/{sinks.stamp(day)}", f"{out}/latest"
    todo = export.join(published(spark, out, day)[1], BATCH, "left_anti").select(*export.columns).checkpoint()
    batch_lines(todo, rows_per_file).withColumn("wave", F.pmod(F.xxhash64(*BATCH), F.lit(waves)).cast("int")).write.partitionBy(
        "wave").parquet(f"{out}/lines/{sinks.stamp(day)}/run={run}")
    lines = published(spark, out, day)[0].where(F.col("run") == run)
    for wave in range(waves):
        now = lines.where(F.col("wave") == wave)
        write_lines(now, dated, "dynamic")
        now.select(*BATCH, "run").distinct().write.mode("append").parquet(f"{out}/finished/{sinks.stamp(day)}")
    every, finished = published(spark, out, day)
    write_lines(every.join(finished, [*BATCH, "run"], "left_semi"), latest, "static")
    return dated, latest


def read_back(spark: SparkSession, out: str, day: dt.date, fixed: list[str]) -> DataFrame:
    """Per batch what its files of ``day`` hold: ``rows`` of learners, ``score_columns`` and filled ``scores``."""
    widest = published(spark, out, day)[0].agg(F.max("score_columns")).first()[0] or 0
    cells = [f"c{i}" for i in range(len(fixed) + widest)]
    schema = ", ".join(f"{c} string" for c in cells) + ", courseid string, batchid string, part int"
    table = spark.read.schema(schema).options(**sinks.CSV_OPTIONS | {"header": False, "multiLine": True, "maxColumns": len(cells) + 1}).csv(
        f"{out}/{sinks.stamp(day)}")
    scores = F.filter(F.array(*cells[len(fixed):]).cast("array<string>"), lambda c: c != "")
    header = F.lit(True)
    for cell, name in zip(cells, fixed):
        header = header & F.equal_null(F.col(cell), F.lit(label(name)))
    lines = table.select("courseid", F.expr(f"substring(batchid, {len(PREFIX) + 1})").alias("batchid"), header.alias("header"), scores.alias("scores"))
    return lines.groupBy(*BATCH).agg(
        F.count_if(~F.col("header")).alias("rows"), F.max(F.when(F.col("header"), F.col("scores"))).alias("score_columns"),
        F.sum(F.when(F.col("header"), 0).otherwise(F.size("scores"))).alias("scores"))


def as_percentages(export: DataFrame) -> DataFrame:
    """The export with each stored ``score/max`` as a whole percentage."""
    return export.withColumn("scores", F.transform_values("scores", lambda _, v: score_pct(*fraction_parts(v))))


def publish_progress_exports_job(spark: SparkSession, root: str, out: str | None = None, day: dt.date | None = None,
                                 from_aggregates: bool = False, **request) -> DataFrame:
    """Publish the progress of all requested batches and report what each batch's file holds.

    Scores come from the attempts or, with ``from_aggregates``, from the rolled-up activity.
    """
    export = (progress_export_from_aggregates_job if from_aggregates else progress_export_job)(spark, root, **request)
    export = export if from_aggregates else as_percentages(export)
    out, day = out or sinks.scratch_path(spark, "progress-exports"), day or dt.date.today()
    publish(export, out, day)
    return read_back(spark, out, day, fixed_columns(export))
