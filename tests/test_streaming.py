import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from learnlake.plans import telemetry as pt
from learnlake.sources.tables import Tables
from learnlake.streaming.assess_messages import run_assess_messages
from learnlake.streaming.play_minutes import run_play_minutes


def land(lines, landing, parts):
    """Deliver the chunks ``parts`` (of six, in received_at order) as one file each."""
    ordered = lines.withColumn("_n", F.ntile(6).over(Window.orderBy("received_at", "line")))
    for i in parts:
        ordered.where(F.col("_n") == i + 1).drop("_n").coalesce(1).write.parquet(os.path.join(landing, f"chunk={i:03d}"))


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_streams_equal_batch_across_a_restart(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    t = Tables(spark, root)
    lines = t.telemetry_lines
    # Repeat some lines so a message id arrives again much later.
    lines = lines.unionByName(lines.orderBy("received_at").limit(25).withColumn("received_at", F.col("received_at") + F.expr("INTERVAL 400 DAYS")))
    work = tempfile.mkdtemp(prefix="learnlake-stream-")
    landing = os.path.join(work, "landing")
    land(lines, landing, range(0, 3))
    run_assess_messages(spark, landing, t.user_enrolments, t.content_catalog, os.path.join(work, "c1"), os.path.join(work, "l1"), 1)
    run_play_minutes(spark, landing, os.path.join(work, "c2"), os.path.join(work, "l2"), 1)
    land(lines, landing, range(3, 6))
    messages = run_assess_messages(spark, landing, t.user_enrolments, t.content_catalog, os.path.join(work, "c1"), os.path.join(work, "l1"), 2)
    minutes = run_play_minutes(spark, landing, os.path.join(work, "c2"), os.path.join(work, "l2"), 2)
    assert rows(messages) == rows(pt.replay_assessments(lines, t.user_enrolments, t.content_catalog))
    batch_minutes = pt.play_minutes(pt.tl.events(lines))
    got = {r[:3]: (round(r.minutes, 9), r.sessions) for r in minutes.collect()}
    want = {r[:3]: (round(r.minutes, 9), r.sessions) for r in batch_minutes.collect()}
    assert got == want and len(got) > 0
