"""Command line: run a job over a folder of landed tables and write its result.

    python -m sessionflow list
    python -m sessionflow run enriched_page_views --tables /data/tables --output /data/out/views
    python -m sessionflow run page_dwell_stats --tables /data/tables --output /data/out/dwell --format csv
"""

from __future__ import annotations

import argparse
import sys

from sessionflow.plans import archive, files, panes, privacy, profiles, records, related, reports, topic, views, visitors

JOBS = {
    "decode_events": records.decode_events,
    "validate_events": records.validate_events,
    "drop_test_events": records.drop_test_events,
    "drop_untimed_events": records.drop_untimed_events,
    "reject_reasons": records.reject_reasons,
    "reject_counts": records.reject_counts,
    "quarantine_rejects": records.quarantine_rejects,
    "resolve_record_key": records.resolve_record_key,
    "clean_page_views": records.clean_page_views,
    "enriched_page_views": views.enriched_page_views,
    "sessionize": views.sessionize,
    "sessionize_by_arrival": views.sessionize_by_arrival,
    "page_sequence": views.page_sequence,
    "page_dwell": views.page_dwell,
    "dedupe_retried_events": views.dedupe_retried_events,
    "json_lines_output": views.json_lines_output,
    "keyed_topic_publish": views.keyed_topic_publish,
    "page_dwell_stats": reports.page_dwell_stats,
    "page_transitions": reports.page_transitions,
    "landing_and_exit_pages": reports.landing_and_exit_pages,
    "traffic_source_sessions": reports.traffic_source_sessions,
    "session_source_changes": reports.session_source_changes,
    "dwell_quantiles_approx": reports.dwell_quantiles_approx,
    "distinct_visitors_approx": reports.distinct_visitors_approx,
    "arrival_lag_quantiles": reports.arrival_lag_quantiles,
    "late_arrival_share": reports.late_arrival_share,
    "daily_traffic_summary": reports.daily_traffic_summary,
    "page_title_catalog": reports.page_title_catalog,
    "session_summary": reports.session_summary,
    "longest_sessions": reports.longest_sessions,
    "sessions_per_key_day": reports.sessions_per_key_day,
    "session_gap_sweep": reports.session_gap_sweep,
    "engagement_by_hour": reports.engagement_by_hour,
    "session_basis_reconciliation": reports.session_basis_reconciliation,
    "related_pages": related.related_pages,
    "open_session_load": visitors.open_session_load,
    "visitor_retention": visitors.visitor_retention,
    "pseudonymised_topic_copy": privacy.pseudonymised_topic_copy,
    "land_topic_records": topic.land_topic_records,
    "hot_key_report": topic.hot_key_report,
    "key_user_mismatch": topic.key_user_mismatch,
    "retried_duplicates": topic.retried_duplicates,
    "consumer_lag": topic.consumer_lag,
    "offset_gaps": topic.offset_gaps,
    "commit_resets": topic.commit_resets,
    "resume_from_commits": topic.resume_from_commits,
    "unknown_field_report": profiles.unknown_field_report,
    "field_quality_profile": profiles.field_quality_profile,
    "decode_line_files": files.decode_line_files,
    "landing_file_report": files.landing_file_report,
    "duplicate_landing_files": files.duplicate_landing_files,
    "archive_enriched_views": archive.archive_enriched_views,
    "archive_reject_counts": archive.archive_reject_counts,
    "backfill_enriched_views": archive.backfill_enriched_views,
    "accumulating_panes_replay": panes.accumulating_panes_replay,
    "discarding_panes_replay": panes.discarding_panes_replay,
    "upsert_pane_rows": panes.upsert_pane_rows,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m sessionflow", description="Clickstream session jobs on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--tables", required=True, help="folder holding the landed Parquet tables")
    run.add_argument("--output", required=True, help="folder for the result")
    run.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(sorted(JOBS)))
        return 0

    from pyspark.sql import SparkSession

    from sessionflow import configure

    spark = configure(SparkSession.builder.appName(f"sessionflow-{args.job}").getOrCreate())
    result = JOBS[args.job](spark, args.tables)
    writer = result.write.mode("errorifexists")
    if args.format == "csv":
        writer.option("header", "true").csv(args.output)
    else:
        writer.format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
