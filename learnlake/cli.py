"""Run one product over a table folder and write its result.

    spark-submit --master yarn -m learnlake collection_summary --tables /data/tables --out /data/reports/summary
    python -m learnlake progress_export --tables /data/tables --out /tmp/progress --format csv --partition-by batchid

The session comes from ``SparkSession.builder.getOrCreate()`` (so ``spark-submit``
settings apply) and is configured with the settings the plans assume.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json

from pyspark.sql import SparkSession

from learnlake.plans import assessment, courses, enrolments, eventdays, exports, geography, history, maintenance, nightly, progress, publishing, reach, reports, requests, rescoring, scorecard, suggestions, telemetry, users
from learnlake.session import configure, ensure_checkpoint_dir
from learnlake.sources.sinks import write_report

PRODUCTS = {
    "best_attempts": assessment.best_attempts_job,
    "latest_attempts": assessment.latest_attempts_job,
    "attempt_stats": assessment.attempt_stats_job,
    "score_percentages": assessment.score_percentages_job,
    "course_score_summary": assessment.course_score_summary_job,
    "question_difficulty": assessment.question_difficulty_job,
    "approx_score_quantiles": assessment.approx_score_quantiles_job,
    "attempts_outside_tree": assessment.attempts_outside_tree_job,
    "correct_attempts": assessment.correct_attempts_job,
    "certificate_revocations": assessment.certificate_revocations_job,
    "score_recompute_requests": assessment.score_recompute_requests_job,
    "backfill_score_metrics": assessment.backfill_score_metrics_job,
    "flatten_hierarchy": courses.flatten_hierarchy_job,
    "course_leaves": courses.course_leaves_job,
    "assessment_nodes": courses.assessment_nodes_job,
    "content_completion_rates": courses.content_completion_rates_job,
    "enrolment_completion": courses.enrolment_completion_job,
    "module_progress": courses.module_progress_job,
    "parse_telemetry": telemetry.parse_telemetry_job,
    "assess_answers": telemetry.assess_answers_job,
    "activity_bounds": telemetry.activity_bounds_job,
    "course_consumption_report": telemetry.course_consumption_report_job,
    "approx_daily_active_learners": telemetry.approx_daily_active_learners_job,
    "replay_assessments": telemetry.replay_assessments_job,
    "publish_scheduled_reports": reports.publish_scheduled_reports_job,
    "replay_event_days": eventdays.replay_event_days_job,
    "publish_progress_exports": publishing.publish_progress_exports_job,
    "suggest_courses": suggestions.suggest_courses_job,
    "write_replay": telemetry.write_replay_job,
    "nightly_maintenance": nightly.nightly_maintenance_job,
    "rebuild_progress": progress.rebuild_progress_job,
    "learner_reach": reach.learner_reach_job,
    "run_export_requests": requests.run_export_requests_job,
    "rescore_attempts": rescoring.rescore_attempts_job,
    "tenant_monthly_scorecard": scorecard.tenant_monthly_scorecard_job,
    "daily_consumption_history": history.daily_consumption_history_job,
    "enrolment_timeline": enrolments.enrolment_timeline_job,
    "enrolment_day_rollup": enrolments.enrolment_day_rollup_job,
    "issued_certificates": enrolments.issued_certificates_job,
    "pending_certificates": enrolments.pending_certificates_job,
    "normalise_batch_dates": enrolments.normalise_batch_dates_job,
    "update_batch_status": enrolments.update_batch_status_job,
    "batch_status_counts": enrolments.batch_status_counts_job,
    "course_batch_payloads": enrolments.course_batch_payloads_job,
    "batches_in_scope": enrolments.batches_in_scope_job,
    "prune_stale_progress": enrolments.prune_stale_progress_job,
    "audit_enrolments": enrolments.audit_enrolments_job,
    "completion_repairs": enrolments.completion_repairs_job,
    "enrolment_date_backfill": enrolments.enrolment_date_backfill_job,
    "admit_within_quota": enrolments.admit_within_quota_job,
    "certification_metrics": enrolments.certification_metrics_job,
    "collection_summary": enrolments.collection_summary_job,
    "course_enrolment_report": enrolments.course_enrolment_report_job,
    "reconcile_enrolments": maintenance.reconcile_enrolments_job,
    "copy_table": maintenance.copy_table_job,
    "consent_flags": users.consent_flags_job,
    "consent_coverage": users.consent_coverage_job,
    "filter_profiles_by_spec": users.filter_profiles_by_spec_job,
    "flatten_framework": users.flatten_framework_job,
    "root_only_users": users.root_only_users_job,
    "build_user_profiles": users.build_user_profiles_job,
    "refresh_user_profiles": users.refresh_user_profiles_job,
    "tenant_user_overview": users.tenant_user_overview_job,
    "location_ancestry": geography.location_ancestry_job,
    "geo_school_list": geography.geo_school_list_job,
    "geo_tenant_counts": geography.geo_tenant_counts_job,
    "geo_district_summary": geography.geo_district_summary_job,
    "geo_district_json": geography.geo_district_json_job,
    "export_cohort": exports.export_cohort_job,
    "progress_export": exports.progress_export_job,
    "progress_export_from_aggregates": exports.progress_export_from_aggregates_job,
    "response_export": exports.response_export_job,
}


def parameter(text: str) -> tuple[str, object]:
    """``name=value``: a list in JSON, a date, or text (so that ids keep their leading zeros)."""
    name, _, value = text.partition("=")
    if value.startswith("["):
        return name, json.loads(value)
    try:
        return name, dt.date.fromisoformat(value) if "-" in value else value
    except ValueError:
        return name, value


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="learnlake", description="Run one data product and write its result.")
    parser.add_argument("product", choices=sorted(PRODUCTS))
    parser.add_argument("--tables", required=True, help="folder holding <table>.parquet datasets")
    parser.add_argument("--out", required=True, help="folder to write the result to")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--partition-by", action="append", default=[], help="write one folder per value of this column")
    parser.add_argument("--mode", default="errorifexists", choices=["errorifexists", "overwrite", "append"],
                        help="what to do when --out already holds output (default: stop with an error)")
    parser.add_argument("--set", action="append", default=[], type=parameter, metavar="NAME=VALUE", dest="parameters",
                        help="a parameter of the product, for example today=2025-02-01 or batch_ids='[\"0114\"]'")
    args = parser.parse_args(argv)
    spark = configure(SparkSession.builder.appName(f"learnlake-{args.product}").getOrCreate())
    ensure_checkpoint_dir(spark)
    result = PRODUCTS[args.product](spark, args.tables, **dict(args.parameters))
    write_report(result, args.out, fmt=args.format, partition_by=args.partition_by, mode=args.mode)


if __name__ == "__main__":
    main()
