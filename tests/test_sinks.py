import datetime as dt
import os
import pathlib
import tempfile

import pytest
from pyspark.sql import functions as F

from learnlake.sources import sinks


def fresh_dir():
    return tempfile.mkdtemp(prefix="learnlake-test-")


def test_upsert_touches_only_supplied_columns(spark):
    target = spark.createDataFrame([("k1", 1, "a"), ("k2", 2, "b")], "k string, n int, s string")
    changes = spark.createDataFrame([("k2", None), ("k3", 30)], "k string, n int")
    got = sorted(tuple(r) for r in sinks.upsert(target, changes, ["k"]).collect())
    assert got == [("k1", 1, "a"), ("k2", None, "b"), ("k3", 30, None)]


def test_upsert_rejects_repeated_keys(spark):
    changes = spark.createDataFrame([("k", 1), ("k", 2)], "k string, n int")
    with pytest.raises(sinks.DuplicateKeyError):
        sinks.check_unique(changes, ["k"])


def test_delete_keeps_an_audit_copy(spark):
    target = spark.createDataFrame([("k1", 1), ("k2", 2), ("k2", 2)], "k string, n int")
    kept, audit = sinks.delete_keys(target, spark.createDataFrame([("k2",)], "k string"), ["k"])
    assert [tuple(r) for r in kept.collect()] == [("k1", 1)]
    assert audit.count() == 2


def test_merge_days_replaces_only_carried_days(spark):
    path = os.path.join(fresh_dir(), "history")
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    sinks.merge_days(path, spark.createDataFrame([(d1, "a", 1.0), (d2, "a", 2.0)], "day date, c string, m double"))
    sinks.merge_days(path, spark.createDataFrame([(d2, "b", 5.0)], "day date, c string, m double"))
    sinks.merge_days(path, spark.createDataFrame([(d2, "b", 5.0)], "day date, c string, m double"))
    got = sorted((r.day, r.c, r.m) for r in spark.read.parquet(path).collect())
    assert got == [(d1, "a", 1.0), (d2, "b", 5.0)]


def test_seal_round_trip(spark):
    folder = fresh_dir()
    for name, body in (("a.csv", b"x,y\n1,2\n"), ("b.csv", "é,ü\n".encode())):
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(body)
    files = sinks.read_files(spark, folder, "*.csv")
    sealed = sinks.seal_files(files, "request-key")
    assert {r.level for r in sealed.collect()} == {sinks.SEAL_LEVEL}
    back = {os.path.basename(r.path): bytes(r.content) for r in sinks.unseal_files(sealed, "request-key").collect()}
    assert back == {"a.csv": b"x,y\n1,2\n", "b.csv": "é,ü\n".encode()}


def test_events_dry_run_writes_json_lines(spark):
    out = os.path.join(fresh_dir(), "events")
    sinks.write_events(spark.createDataFrame([("u", None)], "user string, note string"), out)
    assert [r.value for r in spark.read.text(out).collect()] == ['{"user":"u","note":null}']


def test_present_and_ensure_columns(spark):
    df = wide = spark.createDataFrame([("b1", "u", None, "1/2", None), ("b1", "v", "n", None, "3/4")],
                                      "batchid string, userid string, name string, x string, y string")
    out = sinks.present(wide, {"userid": "User UUID"}, order=["userid"], batch_column="batchid")
    assert out.columns == ["User UUID", "batchid", "name", "x", "y"]
    assert sorted(map(tuple, out.collect())) == [("u", "BatchId_b1", "", "1/2", ""), ("v", "BatchId_b1", "n", "", "3/4")]
    assert sinks.ensure_columns(df, {"z": (0, "int")}).select("z").first()[0] == 0


def test_envelope_ids_repeat_on_rerun(spark):
    import json

    df = spark.createDataFrame([("u1", "c1")], "userid string, courseid string")
    env = sinks.envelope("BE_JOB_REQUEST", "courseid", "Course", F.struct(F.col("userid").alias("userId")),
                         F.lit(1700000000000), key_cols=["userid", "courseid"])
    a, b = df.select(env).first()[0], df.select(env).first()[0]
    assert a == b and json.loads(a)["edata"] == {"userId": "u1"} and json.loads(a)["object"]["id"] == "c1"


def test_consent_modes(spark):
    from learnlake.operators.consent import apply_consent

    rows = spark.createDataFrame([("u1", "r", "a@x"), ("u2", "r", "b@x"), ("u3", "open", "c@x")], "userid string, rootorgid string, email string")
    flags = spark.createDataFrame([("u1", True), ("u3", True), ("u2", False)], "userid string, consented boolean")
    cust = spark.createDataFrame([("open",)], "rootorgid string")
    kept = apply_consent(rows, flags, ["userid"], ["email"], "drop", custodians=cust)
    assert [r.userid for r in kept.collect()] == ["u1"]
    blank = {r.userid: r.email for r in apply_consent(rows, flags, ["userid"], ["email"], "blank").collect()}
    assert blank == {"u1": "a@x", "u2": "", "u3": "c@x"}


def test_id_list_and_profile_cache(spark):
    from learnlake.sources.tables import read_id_list

    folder = fresh_dir()
    with open(os.path.join(folder, "ids.csv"), "w") as fh:
        fh.write("courseid\nc1\n c1\nc2\n\n")
    assert sorted(r.courseid for r in read_id_list(spark, os.path.join(folder, "ids.csv")).collect()) == ["c1", "c2"]
    prof = spark.createDataFrame([("u1", ["x"]), (None, ["y"])], "userid string, medium array<string>")
    sinks.write_profiles(prof, os.path.join(folder, "cache"))
    assert [tuple(r) for r in spark.read.parquet(os.path.join(folder, "cache")).collect()] == [("u1", '["x"]')]


def test_dated_report_and_latest_copy(spark):
    root = fresh_dir()
    df = spark.createDataFrame([("b1", "x"), ("b2", None)], "batchid string, v string")
    dated, latest = sinks.write_dated_report(df, root, "summary", dt.date(2024, 5, 6), fmt="json", partition_by=["batchid"])
    assert dated.endswith("summary/20240506") and latest.endswith("summary/latest")
    for path in (dated, latest):
        got = sorted((r.batchid, r.v) for r in spark.read.json(path).collect())
        assert got == [("b1", "x"), ("b2", "")]


def test_rollup_collapses_identical_rows(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 1), "c", "b", 1), (dt.date(2024, 1, 1), "c", "b", 1), (dt.date(2024, 1, 2), "c", "b", 2)],
                               "day date, courseid string, batchid string, status int")
    got = sorted(map(tuple, sinks.snapshot_rollup(df, ["courseid", "status"], {"courseid": "collectionId"}, "day").collect()))
    assert got == [(dt.date(2024, 1, 1), "c", 1, 2), (dt.date(2024, 1, 2), "c", 2, 1)]


def test_oversize_messages_are_refused_as_single_answers(spark):
    from learnlake.plans.telemetry import group_replay, replay_messages

    # Made-up answers: question ids with quotes, other scripts, and none.
    ids = ["q1", 'a "b"', "漢字", None, "back\\slash"]
    rows = [("u", "c", "b", content, "a", dt.datetime(2024, 1, 1, 0, i % 60), f"m{i}", ids[i % 5], 0.5 * i) for content, n in (("x", 3), ("y", 40)) for i in range(n)]
    routed = spark.createDataFrame(rows, "user_id string, course_id string, batch_id string, content_id string, attempt_id string, "
                                         "answered_at timestamp, mid string, question_id string, score double")
    sizes = {r.content_id: len(r.value.encode()) for r in replay_messages(routed)[0].collect()}
    assert group_replay(routed).count() == len(sizes) == 2
    for limit, refused in ((sizes["y"], 0), (sizes["y"] - 1, 40), (sizes["x"], 40), (sizes["x"] - 1, 43)):
        messages, answers = replay_messages(routed, limit)
        assert answers.count() == refused and messages.agg(F.coalesce(F.sum("answers"), F.lit(0))).first()[0] == 43 - refused


def test_replay_is_written_once(spark, data_dir):
    from learnlake.plans import telemetry

    out, root = fresh_dir(), os.path.join(data_dir, "sf0.001")
    whole = telemetry.replay_assessments_job(spark, root).agg(F.count(F.lit(1)), F.sum("answers")).first()
    for _ in range(2):
        report = {r.output: tuple(r)[1:] for r in telemetry.write_replay_job(spark, root, out).collect()}
        assert report["messages"][:2] == tuple(whole) and report["refused"] == (0, 0, 0)
    assert telemetry.write_replay_job(spark, root, out, max_bytes=1).where("output = 'refused'").first().lines == whole[1]


def test_resumable_write_skips_finished_partitions(spark):
    out = os.path.join(fresh_dir(), "progress")
    first = spark.createDataFrame([("b1", "u1", "x"), ("b1", "u2", "y")], "batchid string, userid string, v string")
    sinks.write_resumable(first, out, "batchid")
    # A restarted run over more batches: b1 is already written and must not be duplicated.
    again = spark.createDataFrame([("b1", "u1", "changed"), ("b2", "u3", "z")], "batchid string, userid string, v string")
    sinks.write_resumable(again, out, "batchid")
    sinks.write_resumable(again, out, "batchid")
    got = sorted(tuple(r) for r in spark.read.option("header", True).csv(out).select("batchid", "userid", "v").collect())
    assert got == [("b1", "u1", "x"), ("b1", "u2", "y"), ("b2", "u3", "z")]


def test_upsert_refuses_repeated_changes(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    changes = spark.createDataFrame([(1, "x"), (1, "y")], "k int, v string")
    with pytest.raises(Exception, match="repeats a key"):
        sinks.upsert(target, changes, ["k"]).collect()


def test_ids_keep_leading_zeros_over_restarts_and_days(spark):
    root = fresh_dir()
    df = spark.createDataFrame([("0114", "007"), ("0115", "1.0")], "batchid string, v string")
    rows = lambda path: sorted(tuple(r) for r in spark.read.schema("v string, batchid string").option("header", True).csv(path).select("batchid", "v").collect())
    for _ in range(2):
        sinks.write_resumable(df, f"{root}/resumed", "batchid")
    assert rows(f"{root}/resumed") == [("0114", "007"), ("0115", "1.0")]
    for day in (6, 7):
        dated, latest = sinks.write_dated_report(df, root, "summary", dt.date(2024, 5, day), partition_by=["batchid"])
        assert rows(dated) == rows(latest) == [("0114", "007"), ("0115", "1.0")]
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        sinks.write_dated_report(df, root, "summary", dt.date(2024, 5, 7), partition_by=["batchid"])


def test_metrics_of_listed_courses_and_stored_rollup(spark, data_dir):
    from learnlake.plans import enrolments

    root, folder = os.path.join(data_dir, "sf0.001"), fresh_dir()
    every = {r.courseid: r for r in enrolments.certification_metrics_job(spark, root).collect()}
    some = sorted(every)[:2]
    with open(f"{folder}/courses.csv", "w") as f:
        f.write("\n".join(["courseid", *some, some[0], "unknown"]))
    assert {r.courseid: r for r in enrolments.certification_metrics_job(spark, root, f"{folder}/courses.csv").collect()} == {c: every[c] for c in some}
    for _ in range(2):
        rollup = enrolments.enrolment_day_rollup_job(spark, root, f"{folder}/rollup")
    stored = spark.read.schema(rollup.schema).parquet(f"{folder}/rollup").select(*rollup.columns)
    assert sorted(map(repr, stored.collect())) == sorted(map(repr, rollup.collect()))
