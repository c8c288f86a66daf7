"""Run one job from the command line.

    spark-submit vigil/cli.py gold_brute_force /data/tables --output /data/out/gold_brute_force
    spark-submit vigil/cli.py attack_bursts /data/tables --show 20
    python vigil/cli.py --list
    spark-submit vigil/cli.py serve /lake --kafka broker:9092 --every "1 minute"
    spark-submit vigil/cli.py hourly /lake
    spark-submit vigil/cli.py daily /lake

Without ``--output`` or ``--show`` the result is computed and its row count
printed. Outputs are written as Parquet and never replace an existing folder.
"""

from __future__ import annotations

import argparse
import os
import sys

if __package__ in (None, ""):
    sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from vigil.plans import analytics, detectors, histories, ingestion, jobs, lakehouse, streams
from vigil.session import build_session
from vigil.sources.broker import TopicSource
from vigil.streaming.layers import LakePaths
from vigil.streaming.service import serve_lakehouse

JOBS = {
    name: getattr(module, name)
    for module, names in [
        (detectors, "gold_brute_force gold_firewall_blocked gold_api_error report_auth report_firewall report_api"),
        (ingestion, "bronze_ingest silver_auth silver_firewall silver_gateway publish_events end_to_end_run"),
        (
            analytics,
            "failed_logins_hourly attack_bursts credential_stuffing_users login_success_after_failures "
            "failed_login_ratio_by_ip top_targeted_usernames credential_stuffing_clusters port_scan_sources "
            "firewall_bytes_by_source threat_action_mix firewall_rule_hits heavy_hitter_sources "
            "api_error_rate_by_endpoint api_latency_percentiles approx_distinct_sources multi_signal_ips "
            "ip_cross_topic_profile top_offenders_by_total report_by_event_date ip_behavior_clusters detector_incidents "
            "timestamp_quality arrival_delay_histogram duplicate_deliveries payload_defects bronze_quality_gate "
            "offset_continuity daily_report_deltas table_snapshot_files table_history storage_usage_by_table "
            "missing_live_files ingestion_backlog table_restore_points threat_feed_matches intrusion_chains "
            "blocklist_networks payload_field_inventory",
        ),
        (histories, "late_event_losses new_address_logins abnormal_sources beaconing_connections"),
        (lakehouse, "lakehouse_operations gold_incremental_refresh"),
        (
            jobs,
            "gold_batch_refresh daily_report_upsert daily_security_summary hourly_maintenance table_compaction "
            "table_vacuum vacuum_delete_manifest silver_deduplicate report_backfill",
        ),
        (
            streams,
            "gold_stream_brute_force gold_stream_firewall_blocked gold_stream_api_error gold_serving_append "
            "gold_append_mode gold_update_mode serving_latest_snapshot",
        ),
    ]
    for name in names.split()
}


def serve(argv: list[str]) -> int:
    """Run the always-on Bronze, Silver and Gold streams until one stops."""
    parser = argparse.ArgumentParser(prog="vigil serve", description=serve.__doc__)
    parser.add_argument("root", help="lakehouse folder for tables, serving tables and checkpoints")
    parser.add_argument("--kafka", help="Kafka bootstrap servers to subscribe to")
    parser.add_argument("--records", help="folder of broker records in Parquet, when no Kafka is used")
    parser.add_argument("--every", default="1 minute", help="micro-batch interval")
    args = parser.parse_args(argv)
    if not (args.kafka or args.records):
        parser.error("give --kafka or --records")
    spark = build_session("vigil-serve")
    source = TopicSource(path=args.records, kafka_servers=args.kafka)
    serve_lakehouse(spark, source, args.root, trigger={"processingTime": args.every})
    return 0


def maintain(job: str, argv: list[str]) -> int:
    """Run the hourly or the daily job on the stored tables of a lakehouse. Exits with 1 if
    a topic's check, compaction, refresh or report failed."""
    parser = argparse.ArgumentParser(prog=f"vigil {job}", description=maintain.__doc__)
    parser.add_argument("root", help="lakehouse folder, as given to serve")
    parser.add_argument("--format", default="parquet", help="file format of its tables")
    args = parser.parse_args(argv)
    spark = build_session(f"vigil-{job}")
    lake = LakePaths(args.root, args.format)
    if job == "daily":
        lakehouse.daily(spark, lake).show(truncate=False)  # an error ends the process with 1
        return 0
    outcomes = lakehouse.hourly(spark, lake)
    outcomes.show(truncate=False)
    return int(any(not row.refreshed for row in outcomes.collect()))


def summary(name: str) -> str:
    """First sentence of a job's docstring."""
    doc = " ".join((JOBS[name].__doc__ or "").split())
    return doc.split(". ")[0].rstrip(".") + "."


def main(argv: list[str] | None = None) -> int:
    if argv is None:
        argv = sys.argv[1:]
    if argv[:1] == ["--list"]:
        for name in sorted(JOBS):
            print(f"{name}: {summary(name)}")
        return 0
    if argv[:1] == ["serve"]:
        return serve(argv[1:])
    if argv[:1] in (["hourly"], ["daily"]):
        return maintain(argv[0], argv[1:])
    parser = argparse.ArgumentParser(description="Run a vigil job over a folder of tables (--list shows the jobs).")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables_dir", help="folder holding <table>.parquet for each input table")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    args = parser.parse_args(argv)

    spark = build_session(f"vigil-{args.job}")
    result = JOBS[args.job](spark, args.tables_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.output and not args.show:
        print(result.count())
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
