import datetime as dt
import tempfile

from pyspark.sql import functions as F

from learnlake.plans import reach

EVENTS = "event_time timestamp, course_id string, user_id string"


def events(spark, rows):
    return spark.createDataFrame([(dt.datetime(2024, 1, 1, 23) + dt.timedelta(days=d), c, u) for d, c, u in rows], EVENTS)


def test_spans_count_a_learner_once_and_runs_replace_their_day(spark):
    store = tempfile.mkdtemp(prefix="learnlake-test-") + "/reach"
    first = [(0, "c", "a"), (0, "c", "a"), (0, "c", "b"), (6, "c", "a"), (7, "c", "d"), (34, "c", "e"), (0, "x", "a"), (1, None, "a"), (1, "c", ""), (1, "c", None)]
    day = lambda n: dt.date(2024, 1, 1) + dt.timedelta(days=n)
    report = lambda: {(r.day, r.course_id): tuple(r)[2:] for r in reach.learner_reach(reach.read_summaries(spark, store)).collect()}
    reach.store_days(reach.daily_summaries(events(spark, first)), store)
    want = {(day(0), "c"): (3, 2, 2, 2), (day(6), "c"): (1, 1, 2, 2), (day(7), "c"): (1, 1, 2, 3), (day(34), "c"): (1, 1, 1, 2), (day(0), "x"): (1, 1, 1, 1)}
    assert report() == want
    # Day 6 again, without its event and with those of other days; day 0 again, unchanged.
    again = reach.daily_summaries(events(spark, first[:3] + first[4:]))
    reach.store_days(again, store, [day(6), day(0)])
    assert report() == {k: (1, 1, 1, 3) if k == (day(7), "c") else v for k, v in want.items() if k != (day(6), "c")}


def test_large_courses_stay_within_two_percent(spark):
    many = spark.range(400_000).select(F.expr("timestamp'2024-01-01' + make_interval(0, 0, 0, int(id % 4))").alias("event_time"),
                                       F.lit("c").alias("course_id"), F.concat(F.lit("u"), (F.col("id") % 270_001).cast("string")).alias("user_id"))
    row = reach.learner_reach(reach.daily_summaries(many)).orderBy(F.desc("day")).first()
    assert row.events == 100_000
    assert abs(row.learners_1d / 100_000 - 1) < 0.02 and abs(row.learners_7d / 270_001 - 1) < 0.02
