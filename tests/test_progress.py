import datetime as dt
import json
import tempfile

from pyspark.sql import functions as F

from learnlake.plans import progress
from learnlake.sources import telemetry as tl
from learnlake.sources.tables import Tables

UTC = dt.timezone.utc


def day(n):
    return dt.datetime(2024, 3, n, tzinfo=UTC)


def play(mid, user, content, when):
    """A made-up play summary."""
    return json.dumps({"eid": "ME_WORKFLOW_SUMMARY", "mid": mid, "ets": when.timestamp() * 1000, "uid": user, "dimensions": {"mode": "play"},
                       "context": {"cdata": [{"id": "b", "type": "batch"}]}, "object": {"id": content, "rollup": {"l1": "c"}}}), when


def test_progress_follows_from_what_learners_did(spark):
    trees = spark.createDataFrame([("c", '{"identifier":"c","leafNodes":["x","y"],"leafNodesCount":2}'), ("d", '{"identifier":"d"}')],
                                  "identifier string, hierarchy string")
    enrolled = [("ann", "c", {"x": 2, "gone": 2}, None), ("bob", "c", None, None), ("cy", "c", {"x": 2, "y": 2}, None), ("dee", "c", {"y": 0}, day(1)), ("ann", "d", {"x": 2}, None)]
    enrolments = spark.createDataFrame([(u, c, "b", m, t) for u, c, m, t in enrolled],
                                       "userid string, courseid string, batchid string, contentstatus map<string,int>, completedon timestamp")
    attempts = spark.createDataFrame([("ann", "c", "b", "y", day(7)), ("ann", "c", "b", "y", day(3)), ("ann", "c", "b", "gone", day(9)), ("bob", "c", "other", "x", day(2))],
                                     "user_id string, course_id string, batch_id string, content_id string, last_attempted_on timestamp")
    lines = spark.createDataFrame([play("1", "bob", "x", day(4)), play("2", "ann", "x", day(5))], "line string, received_at timestamp")

    def rebuilt(enrolments, end, optional=None):
        batches = spark.createDataFrame([("c", "b", None, "2024-01-01", None, end)],
                                        "courseid string, batchid string, start_date timestamp, startdate string, end_date timestamp, enddate string")
        return progress.rebuild_progress(enrolments, attempts, tl.events(lines), trees, batches, optional)

    def values(rows):
        return {r.userid: (r.contentstatus, r.done, r.completion_pct, r.completedon and r.completedon.astimezone(UTC)) for r in rows.collect()}

    first = rebuilt(enrolments, "2024-03-06")
    want = {"ann": ({"x": 2, "y": 2}, 2, 100, day(6)), "bob": ({"x": 1}, 0, 0, None), "cy": ({"x": 2, "y": 2}, 2, 100, None), "dee": ({}, 0, 0, day(1))}
    assert values(first) == want and values(rebuilt(first, "2024-03-06")) == want
    assert values(rebuilt(enrolments, None))["ann"][3] == day(7)
    some = values(rebuilt(enrolments, None, spark.createDataFrame([("c", "y")], "courseid string, content_id string")))
    assert some["ann"][1:] == (1, 50, day(7))


def test_stored_tables_follow_and_a_second_run_changes_nothing(spark, data_dir):
    root, store = f"{data_dir}/sf0.001", tempfile.mkdtemp(prefix="learnlake-test-")
    first = {r.table_name: r.changed for r in progress.store_progress(spark, root, store).collect()}
    assert first["user_enrolments"] > 0 and first["activity_aggregates"] > 0
    tables = progress.stored_tables(Tables(spark, root), store)
    enrolments = tables["user_enrolments"].read()
    assert enrolments.where("completedon is not null and status <> 2").join(progress.rebuild_progress_job(spark, root), ["userid", "courseid", "batchid"], "left_semi").isEmpty()
    counts = tables["activity_aggregates"].read().select("activity_id", "user_id", "context_id", F.col("agg")["completedCount"].alias("n"))
    both = counts.join(enrolments, (F.col("activity_id") == F.col("courseid")) & (F.col("user_id") == F.col("userid"))
                       & (F.col("context_id") == F.concat(F.lit("cb:"), "batchid")))
    assert both.where("n <> size(map_filter(contentstatus, (k, v) -> v = 2))").isEmpty() and not both.isEmpty()
    assert {r.changed for r in progress.store_progress(spark, root, store).collect()} == {0}
