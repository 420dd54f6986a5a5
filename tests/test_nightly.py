import datetime as dt
import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from learnlake.plans import assessment, nightly
from learnlake.sources import store as st
from learnlake.sources.tables import Tables

ROWS = "userid string, batchid string, n int, m map<string,int>"


def fresh(spark, by=("batchid",)):
    return st.StoredTable(spark, tempfile.mkdtemp(prefix="learnlake-test-") + "/t", ("userid", "batchid"), by)


def content(table):
    return sorted((r.userid, r.batchid, r.n, r.m) for r in table.read().collect())


def files_read(table):
    return {r[0] for r in table.read().select(F.input_file_name()).distinct().collect()}


def test_changing_one_batch_leaves_other_files_alone(spark, monkeypatch):
    table = fresh(spark)
    rows = [(f"u{i}", f"b{i % 9}", i, {"x": 1, "y": i}) for i in range(45)]
    table.create(spark.createDataFrame(rows, ROWS))
    before = files_read(table)
    same = spark.createDataFrame([("u1", "b1", 1, {"y": 1, "x": 1})], ROWS)
    assert table.merge(same) == 0 and table.version() == 1 and files_read(table) == before
    changes = spark.createDataFrame([("u1", "b1", None), ("u10", "b1", 10), ("new", "b1", 7)], "userid string, batchid string, n int")
    # Stopped after the files, before the new version is listed: nothing has changed.
    with monkeypatch.context() as patch:
        patch.setattr(st.StoredTable, "_list", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            table.merge(changes)
    assert table.version() == 1 and content(table) == sorted(rows)
    assert table.merge(changes) == 2
    want = [r if r[0] != "u1" else ("u1", "b1", None, r[3]) for r in rows] + [("new", "b1", 7, None)]
    assert content(table) == sorted(want, key=lambda r: r[:2])
    assert len(before - files_read(table)) == 1
    table.delete(spark.createDataFrame([("u1", "b1"), ("nobody", "b1")], "userid string, batchid string"))
    assert content(table) == sorted((r for r in want if r[0] != "u1"), key=lambda r: r[:2])
    table.delete(table.read())
    assert content(table) == [] and table.exists()


def test_profiles_keep_anonymous_rows_and_unchanged_files(spark):
    schema = "userid string, signin_type string, medium array<string>"
    cache = st.StoredTable(spark, tempfile.mkdtemp(prefix="learnlake-test-") + "/p", ("userid",), ("userid",))
    cache.create(spark.createDataFrame([("a", "Anonymous", None), ("b", None, None), ("c", "Validated", ["x"]), ("gone", "Validated", None)], schema))
    profiles = spark.createDataFrame([("c", "Validated", ["x"]), ("d", "Validated", ["y"])], schema)
    for _ in range(2):
        nightly.store_profiles(cache, profiles)
        assert sorted((r.userid for r in cache.read().collect())) == ["a", "b", "c", "d"]
    assert cache.version() == 3


def test_only_rows_that_a_change_may_concern_are_shuffled(spark, monkeypatch):
    rows = spark.createDataFrame([(f"u{i}", f"b{i % 9}", i, None) for i in range(500)], ROWS)
    changes = spark.createDataFrame([("u7", "b7"), ("u8", "b8"), ("u8", "b8"), ("u7", "b8"), (None, "b1")], "userid string, batchid string")
    near, far = st.split_by_keys(rows, changes, ["userid", "batchid"])
    assert sorted(r.n for r in near.collect()) == [7, 8]
    assert far.count() == 498 and far.columns == rows.columns
    # Files that have become many are put together by the next change, with the same rows.
    table = fresh(spark)
    table.create(rows.repartition(4), shuffled=False)
    before = files_read(table)
    monkeypatch.setattr(st, "MANY_FILES", 1)
    every = rows.where("n < 200").select("userid", "batchid", (F.col("n") + 1000).alias("n"))
    assert table.merge(every) == 200 and len(files_read(table)) < len(before)
    assert sorted(r[2] for r in content(table)) == list(range(200, 500)) + list(range(1000, 1200))


def test_whole_invalid_attempts_are_those_that_are_reported(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "sf0.001"))
    whole = assessment.whole_invalid_attempts(t.assessment_attempts, t.content_catalog)
    reported = assessment.invalid_attempts(assessment.correct_attempts(t.assessment_attempts, t.content_catalog))
    keys = lambda rows: sorted(tuple(r) for r in rows.select(*nightly.ATTEMPT).collect())
    assert whole.columns == t.assessment_attempts.columns and keys(whole) == keys(reported) != []
