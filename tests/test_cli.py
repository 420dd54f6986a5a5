import datetime as dt
import os
import tempfile

from learnlake.cli import PRODUCTS, main
from learnlake.plans import assessment, enrolments
from learnlake.sources.tables import Tables


def test_cli_writes_one_folder_per_value(spark, data_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="learnlake-cli-"), "summary")
    main(["collection_summary", "--tables", os.path.join(data_dir, "sf0.001"), "--out", out,
          "--format", "json", "--partition-by", "batch_id"])
    folders = [d for d in os.listdir(out) if d.startswith("batch_id=")]
    written = spark.read.json(out)
    assert folders and written.select("batch_id").distinct().count() == len(folders)
    assert "collection_summary" in PRODUCTS and len(PRODUCTS) > 50


def test_applied_repairs_leave_nothing_for_a_second_run(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    work = tempfile.mkdtemp(prefix="learnlake-cli-")
    main(["update_batch_status", "--tables", root, "--out", f"{work}/changes", "--set", "today=2030-01-01", "--set", f"out={work}/applied"])
    changes, batches = spark.read.parquet(f"{work}/changes"), spark.read.parquet(f"{work}/applied/course_batches.parquet")
    assert changes.count() > 0
    assert enrolments.update_batch_status(batches, dt.date(2030, 1, 1)).count() == 0
    found = assessment.correct_attempts_job(spark, root, f"{work}/corrected")
    attempts = spark.read.parquet(f"{work}/corrected/assessment_attempts.parquet")
    deleted = spark.read.parquet(f"{work}/corrected/deleted_attempts.parquet")
    assert deleted.count() == found.where("not rejected").count()
    assert assessment.correct_attempts(attempts, Tables(spark, root).content_catalog).where("not rejected").count() == 0
