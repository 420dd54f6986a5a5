"""Published report files and served export requests."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from learnlake.plans import reports
from learnlake.sources import sinks
from learnlake.sources.tables import Tables


def test_published_files_hold_every_row_once(spark, data_dir):
    root, out = os.path.join(data_dir, "odd"), sinks.scratch_path(spark, "reports")
    first = sorted(map(tuple, reports.publish_scheduled_reports_job(spark, root, out).collect()))
    totals = {}
    for name, _, n in first:
        totals[name] = totals.get(name, 0) + n
    assert totals == {name: df.count() for name, (df, _) in reports.scheduled_reports(Tables(spark, root)).items()}


def test_slugs_and_texts_survive_publishing(spark):
    out = sinks.scratch_path(spark, "reports")
    slugs = ["a", "A", " a ", "", "a/b", "ü=%"]
    rows = [(s, f'line\n"quoted", {i}\\ ', str(i)) for i, s in enumerate(slugs)] + [("a", None, "0114")]
    df = spark.createDataFrame(rows, "slug string, course_name string, batchid string")

    def run(day):
        return {r["slug"]: r["rows"] for r in reports.publish(df, "course_enrolment_report", "slug", out, dt.date(2024, 5, day)).collect()}

    assert run(6) == {"a": 2, "A": 1, " a ": 1, "": 1, "a/b": 1, "ü=%": 1} == run(6) == run(7)
    kept = spark.read.parquet(f"{out}/course_enrolment_report/cumulative").where(F.col("tenant").isNotNull())
    assert {r["run_day"]: r["count"] for r in kept.groupBy("run_day").count().collect()} == {dt.date(2024, 5, 6): 7, dt.date(2024, 5, 7): 7}
    texts = {(r["course_name"], r["batchid"]) for r in kept.collect()}
    assert texts == {(name, batch) for _, name, batch in rows}


LEDGER = ("request_id string, job_id string, status string, request_data string, requested_by string, requested_channel string, "
          "dt_job_submitted timestamp, encryption_key string, iteration int, processed_batches string, "
          "policy struct<level: string, joblevels: map<string,string>, piifields: array<string>>")
PLAIN = ("PLAIN_DATASET", None, None)
