import csv
import datetime as dt
import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from learnlake.plans import publishing

DAY = dt.date(2025, 1, 1)
# Made-up learners whose names try the limits of CSV.
NAMES = ['Ann "A", B', "line\nbreak\r\nand more", " spaced ", "漢字 🙂  ", "", None, "back\\slash", "'=1+1"]


@pytest.fixture()
def export(spark):
    rows = [(f"u{i}", "c1", "01", name, i, {"q1": f"{i}%", "q2": None}) for i, name in enumerate(NAMES)]
    rows += [("u1", "c2", "01", "x", 1, {"p": "5%"}), ("u2", "c2", "02", "x", 1, {}), ("u3", "c2", "03", "x", 1, {"q1": ""})]
    return spark.createDataFrame(rows, "userid string, courseid string, batchid string, user_name string, completion_pct int, scores map<string,string>")


def files(folder):
    """Every file's rows, as Python's own CSV reader gives them."""
    found = {}
    for path in glob.glob(f"{folder}/courseid=*/batchid=*/part=*/*.txt"):
        course, batch = path.split("courseid=")[1].split("/")[:2]
        with open(path, newline="", encoding="utf-8") as f:
            found.setdefault((course, batch.removeprefix("batchid=")), []).append(list(csv.reader(f)))
    return found


def test_files_have_the_columns_of_their_own_batch(spark, export):
    out = tempfile.mkdtemp(prefix="learnlake-test-")
    for folder in publishing.publish(export, out, DAY):
        found = files(folder)
        fixed = ["Userid", "Courseid", "Batchid", "User name", "Completion pct"]
        assert {k: v[0][0] for k, v in found.items()} == {
            ("c1", "BatchId_01"): fixed + ["q1 - Score", "q2 - Score"], ("c2", "BatchId_01"): fixed + ["p - Score"],
            ("c2", "BatchId_02"): fixed, ("c2", "BatchId_03"): fixed + ["q1 - Score"]}
        assert all(len(v) == 1 for v in found.values())
        assert sorted(found["c1", "BatchId_01"][0][1:]) == [[f"u{i}", "c1", "BatchId_01", n or "", str(i), f"{i}%", ""] for i, n in enumerate(NAMES)]
    assert {tuple(r[:2]): tuple(r[2:]) for r in publishing.read_back(spark, out, DAY, publishing.fixed_columns(export)).collect()} == {
        ("c1", "01"): (8, ["q1 - Score", "q2 - Score"], 8), ("c2", "01"): (1, ["p - Score"], 1), ("c2", "02"): (1, [], 0), ("c2", "03"): (1, ["q1 - Score"], 0)}


def test_a_stopped_run_started_again_leaves_each_batch_once(spark, export, monkeypatch):
    out, whole = (tempfile.mkdtemp(prefix="learnlake-test-") for _ in range(2))
    write, calls = publishing.write_lines, []

    def stopping(lines, path, overwrite):
        calls.append(path)
        write(lines, path, overwrite)
        if len(calls) == 3:
            raise KeyboardInterrupt

    monkeypatch.setattr(publishing, "write_lines", stopping)
    with pytest.raises(KeyboardInterrupt):
        publishing.publish(export, out, DAY)
    done = publishing.published(spark, out, DAY)[1].count()
    assert not os.path.exists(f"{out}/latest")
    changed = export.withColumn("user_name", F.lit("changed since"))
    folders = publishing.publish(changed, out, DAY)
    renamed = sum("changed since" in v[0][1] for v in files(folders[0]).values())
    assert renamed == 4 - done
    assert files(folders[0]) == files(folders[1]) and all(len(v) == 1 for v in files(folders[0]).values())
    publishing.publish(export, whole, DAY)
    assert {k: len(v[0]) for k, v in files(folders[0]).items()} == {k: len(v[0]) for k, v in files(f"{whole}/latest").items()}


def test_a_large_batch_is_spread_over_files_with_a_header_each(spark, export):
    dated, _ = publishing.publish(export, tempfile.mkdtemp(prefix="learnlake-test-"), DAY, rows_per_file=3)
    parts = files(dated)["c1", "BatchId_01"]
    assert len(parts) == 3 and all(p[0][0] == "Userid" for p in parts) and sum(len(p) - 1 for p in parts) == 8


def test_small_files_are_written_by_several_tasks(spark, export):
    many = export.where("courseid = 'c2'").crossJoin(spark.range(20)).withColumn("batchid", F.concat("batchid", F.col("id").cast("string"))).drop("id")
    _, latest = publishing.publish(many, tempfile.mkdtemp(prefix="learnlake-test-"), DAY)
    assert len({os.path.basename(p).split("-")[1] for p in glob.glob(f"{latest}/*/*/*/*.txt")}) > 1
