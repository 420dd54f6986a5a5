import datetime as dt
import json

from learnlake.plans import assessment as a

SCHEMA = ("user_id string, course_id string, batch_id string, content_id string, attempt_id string, "
          "total_score double, total_max_score double, grand_total string, last_attempted_on timestamp, "
          "question array<struct<id:string,score:double,max_score:double,duration:double>>")
T1, T2 = dt.datetime(2024, 1, 1, 10), dt.datetime(2024, 1, 2, 10)


def attempts(spark):
    rows = [
        ("u", "c", "b", "x", "a1", 5.0, 10.0, "5/10", T1, [("q1", 1.0, 1.0, 2.0), (None, 1.0, 1.0, 1.0)]),
        ("u", "c", "b", "x", "a2", 5.0, 10.0, "5/10", T2, None),
        ("u", "c", "b", "x", "a3", None, 10.0, None, dt.datetime(2024, 1, 3), []),
        ("u", "c", "b", "y", "a4", 1.0, 2.0, "1/2", None, None),
        ("u", "c", "b", "y", "a5", 1.0, 2.0, "1/2", None, None),
        ("v", "c", "b", "x", "a6", None, None, "7", T1, [("q1", 0.0, 1.0, None), ("q1", 1.0, 1.0, 4.0)]),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_best_attempt_ties_and_nulls(spark):
    got = {(r.user_id, r.content_id): (r.attempt_id, r.attempts) for r in a.best_attempts(attempts(spark)).collect()}
    assert got == {("u", "x"): ("a2", 3), ("u", "y"): ("a5", 2), ("v", "x"): ("a6", 1)}


def test_latest_attempt_prefers_time_then_score(spark):
    got = {(r.user_id, r.content_id): r.attempt_id for r in a.latest_attempts(attempts(spark)).collect()}
    assert got == {("u", "x"): "a3", ("u", "y"): "a5", ("v", "x"): "a6"}


def test_attempt_stats_details_in_time_order(spark):
    row = [r for r in a.attempt_stats(attempts(spark)).collect() if r.content_id == "x" and r.user_id == "u"][0]
    assert (row.best_score, row.max_score, row.attempts) == (5.0, 10.0, 3)
    docs = [json.loads(d) for d in row.details]
    assert [d["attempt_id"] for d in docs] == ["a1", "a2", "a3"]
    assert list(docs[0]) == ["max_score", "score", "type", "attempt_id", "content_id", "attempted_on"]
    assert docs[2]["score"] is None and docs[0]["attempted_on"] == int(T1.replace(tzinfo=dt.timezone.utc).timestamp())


def test_score_percentages_disagreement(spark):
    got = {r.attempt_id: (r.pct_from_totals, r.pct_from_text, r.agree) for r in a.score_percentages(attempts(spark)).collect()}
    assert got["a1"] == ("50%", "50%", True)
    assert got["a3"] == (None, None, None)
    assert got["a6"] == (None, None, None)


def test_question_difficulty_counts_repeats(spark):
    got = {(r.content_id, r.question_id): (r.answers, r.learners, r.score_sum, r.max_sum, r.earned, r.mean_duration)
           for r in a.question_difficulty(attempts(spark)).collect()}
    assert got == {("x", "q1"): (3, 2, 2.0, 3.0, 2.0 / 3.0, 3.0)}


def test_correction_rejects_missing_totals(spark):
    catalog = spark.createDataFrame([("x", "SelfAssess", 2), ("y", "SelfAssess", None)],
                                    "identifier string, contenttype string, totalquestions int")
    got = {r.attempt_id: (r.question_count, r.expected, r.rejected) for r in a.correct_attempts(attempts(spark), catalog).collect()}
    assert got == {"a1": (1, 2, False), "a2": (0, 2, False), "a3": (0, 2, False), "a4": (0, None, True), "a5": (0, None, True)}
    req = a.score_recompute_requests(a.correct_attempts(attempts(spark), catalog), attempts(spark)).collect()
    assert [(r.attempt_ids, r.remaining) for r in req] == [(["a1", "a2", "a3"], 0)]


def test_backfill_merges_fresh_values_and_is_idempotent(spark):
    activity = spark.createDataFrame(
        [("Course", "c", "u", "cb:b", {"completedCount": 3}, {"score:x": 1.0, "score:old": 9.0}, ['{"attempt_id":"a1"}'])],
        "activity_type string, activity_id string, user_id string, context_id string, agg map<string,int>, "
        "aggregates map<string,double>, agg_details array<string>",
    )
    result = a.backfill_score_metrics(activity, attempts(spark))
    out = result.collect()[0]
    assert out.aggregates["score:x"] == 5.0 and out.aggregates["max_score:x"] == 10.0
    assert out.aggregates["attempts_count:x"] == 3.0 and out.aggregates["score:old"] == 9.0
    assert len(out.agg_details) == 5 and out.agg == {"completedCount": 3}
    unforced = a.backfill_score_metrics(activity, attempts(spark), force=False).collect()[0]
    assert len(unforced.agg_details) == 5
    stored = spark.createDataFrame([out], result.schema).select(*activity.columns)
    again = a.backfill_score_metrics(stored, attempts(spark)).collect()[0]
    assert again.aggregates == out.aggregates and again.agg_details == out.agg_details
