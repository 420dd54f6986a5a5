"""Properties and laws: exact percentages against fractions, and repairs that a second
run finds nothing left to do once their change sets are applied."""

import math
import os
from pyspark.sql import functions as F
from learnlake.plans import enrolments as en
from learnlake.plans import maintenance, rescoring, telemetry
from learnlake.sources import sinks
from learnlake.sources import telemetry as tl
from learnlake.sources.tables import Tables

KEY = ["userid", "courseid", "batchid"]


def test_repairs_leave_nothing_on_a_second_run(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "sf0.01"))
    enrol = t.user_enrolments
    pruned = en.prune_stale_progress(enrol, t.content_hierarchy)
    assert pruned.count() > 0
    again = en.prune_stale_progress(sinks.upsert(enrol, pruned.drop("removed"), KEY), t.content_hierarchy)
    assert again.count() == 0

    bounds = telemetry.activity_bounds(tl.events(t.telemetry_lines))
    filled = en.enrolment_date_backfill(enrol, t.course_batches, bounds)
    assert filled.count() > 0
    repaired = sinks.upsert(enrol, filled, KEY)
    assert en.enrolment_date_backfill(repaired, t.course_batches, bounds).count() == 0

    changes = en.update_batch_status(t.course_batches)
    assert changes.count() > 0
    applied = sinks.upsert(t.course_batches, changes.select("courseid", "batchid", F.col("new_status").alias("status")),
                           ["courseid", "batchid"])
    assert en.update_batch_status(applied).count() == 0


def test_reconcile_changes_apply_cleanly(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "sf0.001"))
    changes = maintenance.reconcile_changes(t.user_enrolments, t.course_batches, t.content_hierarchy, t.telemetry_lines)
    sinks.check_unique(changes, KEY)
    fixed = maintenance.apply_enrolment_changes(t.user_enrolments, changes)
    assert fixed.count() == t.user_enrolments.count()
    assert en.prune_stale_progress(fixed, t.content_hierarchy).count() == 0


def test_copy_table_counts_match(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    got = maintenance.copy_table_job(spark, root).first()
    assert got.source_rows == got.written_rows == Tables(spark, root).user_enrolments.count()


def test_quantiles_are_within_rank_tolerance(spark, data_dir):
    from learnlake.plans.assessment import approx_score_quantiles

    attempts = Tables(spark, os.path.join(data_dir, "sf0.01")).assessment_attempts
    scores_by_content = {}
    for r in attempts.where("total_score is not null").select("content_id", "total_score").collect():
        scores_by_content.setdefault(r.content_id, []).append(r.total_score)
    for r in approx_score_quantiles(attempts).collect():
        vals = sorted(scores_by_content[r.content_id])
        n = len(vals)
        assert r.attempts == n
        for p, got in ((0.5, r.p50), (0.9, r.p90)):
            target, slack = math.ceil(p * n), max(1, math.ceil(0.01 * n))
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert any(abs(k - target) <= slack for k in ranks)


def test_restored_attempts_keep_the_rest_and_settle_after_one_run(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "sf0.001"))
    rescored = rescoring.rescore_attempts(t.telemetry_lines, t.user_enrolments, t.content_catalog)
    attempts, activity = rescoring.restore_attempts(t.assessment_attempts, t.activity_aggregates, rescored)
    uncovered = t.assessment_attempts.join(rescored, rescoring.REPLAY_KEY, "left_anti")
    assert attempts.count() == uncovered.count() + rescored.count()
    again, activity_again = rescoring.restore_attempts(attempts, activity, rescored)

    def rows(df):
        return sorted(df.select(F.to_json(F.struct(*df.columns)).alias("j")).toPandas()["j"])

    assert rows(again) == rows(attempts)
    assert rows(activity_again) == rows(activity)
