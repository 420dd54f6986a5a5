import json
import os

from pyspark.sql import functions as F

from learnlake.plans import telemetry as pt
from learnlake.sources import telemetry as tl


def test_quarantine_and_dedupe(spark):
    # Made-up telemetry, including a truncated line and malformed heads.
    good = {"eid": "ASSESS", "mid": "m1", "ets": 1704067200000, "actor": {"id": "u", "type": "User"},
            "context": {"cdata": [{"id": "b1", "type": "Batch"}, {"id": "att", "type": "attemptId"}]},
            "object": {"id": "x", "rollup": {"l1": "c"}}, "edata": {"item": {"id": "q"}, "score": 1, "duration": 2.5}}
    df = spark.createDataFrame(
        [(json.dumps(good),), (json.dumps(good),), ('{"eid":"ASSESS","mid"',), (json.dumps({"eid": "", "mid": "m2", "ets": 1}),),
         (json.dumps({"eid": "X", "mid": "m3", "ets": "12"}),), ("[1,2]",)], "line string",
    ).withColumn("received_at", F.current_timestamp())
    assert tl.quarantine(df).count() == 4
    # More made-up heads: only the last line is valid, though no timestamp can hold its time.
    odd = spark.createDataFrame([('{"eid":"X","mid":"a","ets":"NaN"}',), ('{"eid":"X","mid":5,"ets":1}',), ('{"eid":"X","mid":"b","ets":1} and more',),
                                 ('{"eid":"X","mid":"c","ets":1},{"eid":"X","mid":"d","ets":1}',), ('{"eid":"X","mid":"e","ets":1e30}',)],
                                "line string").withColumn("received_at", F.current_timestamp())
    assert tl.quarantine(odd).count() == 4
    assert [(r.mid, r.event_time, r.late) for r in tl.parse_telemetry(odd).collect()] == [("e", None, None)]
    parsed = tl.parse_telemetry(df).collect()
    assert [(r.mid, r.eid, r.course_id) for r in parsed] == [("m1", "ASSESS", "c")]
    answers = pt.assess_answers(tl.events(df)).collect()
    assert [(r.user_id, r.attempt_id, r.question_id, r.score) for r in answers] == [("u", "att", "q", 1.0)]


def test_learner_counts_are_exact(spark, data_dir):
    events = tl.events(spark.read.parquet(os.path.join(data_dir, "sf0.01", "telemetry_lines.parquet")))
    got = pt.approx_daily_active_learners(events).collect()
    e = F.col("e")
    exact = (events.select(F.to_date("event_time").alias("day"), F.nullif(e["object"]["rollup"]["l1"], F.lit("")).alias("c"),
                           F.coalesce(e["uid"], e["actor"]["id"]).alias("u"))
             .where("c is not null and coalesce(u, '') <> ''").groupBy("day", "c").agg(F.count_distinct("u").alias("n")))
    want = {(r.day, r.c): r.n for r in exact.collect()}
    assert {(r.day, r.course_id): r.learners for r in got} == want
