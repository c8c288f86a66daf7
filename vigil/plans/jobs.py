"""Scheduled jobs: the daily report run, the hourly maintenance run, the batch
Gold refresh, compaction and vacuum.

Jobs run one step per topic; topics are independent, so one topic's failure
does not stop the others. Within a topic, steps run in order and stop at the
first failure. Only small verdicts (a gate status, a step's success) are
brought to the driver to decide what runs next; data stays in Spark.
"""

from __future__ import annotations

import datetime as dt
import logging
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.event_time import duckdb_with_event_time
from vigil.operators.compaction import compact_path
from vigil.operators.detect import detector_rows, gold_table
from vigil.operators.ingest import BRONZE_SCHEMA, bronze_envelope
from vigil.operators.lakehouse import vacuum_candidates, vacuum_manifest_totals
from vigil.operators.quality import first_deliveries, quality_gate
from vigil.operators.report import as_report_rows, peak_report, report_history
from vigil.plans.detectors import (
    GOLD_API_ERROR_SQL,
    GOLD_BRUTE_FORCE_SQL,
    GOLD_FIREWALL_BLOCKED_SQL,
    REPORT_API_SQL,
    REPORT_AUTH_SQL,
    REPORT_FIREWALL_SQL,
)
from vigil.session import checkpoint_root, use_utc, work_dir
from vigil.sources.broker import TopicSource
from vigil.sources.sinks import ReportTable, overwrite_snapshot, table_exists
from vigil.sources.tables import read_silver, read_table, table_path
from vigil.streaming.layers import gold_stream_query_name
from vigil.topics import ALL_TOPICS, FIREWALL, VACUUM_RETENTION_HOURS, TopicSpec

T = TypeVar("T")

logger = logging.getLogger(__name__)


def with_retries(step: Callable[[], T], retries: int, delay_seconds: float = 0.0) -> T:
    """Run ``step``; on failure run it again up to ``retries`` more times."""
    for attempt in range(retries + 1):
        try:
            return step()
        except Exception:
            if attempt == retries:
                raise
            time.sleep(delay_seconds)
    raise AssertionError("unreachable")


def ensure_not_stream_owned(spark: SparkSession, gold_path: str) -> None:
    """Refuse to overwrite a Gold table that a running stream maintains."""
    owner = gold_stream_query_name(gold_path)
    if any(q.name == owner for q in spark.streams.active):
        raise RuntimeError(f"{gold_path} is maintained by the running stream {owner}")


# Gold refresh


def refresh_gold(spark: SparkSession, silver: DataFrame, spec: TopicSpec, gold_path: str) -> DataFrame:
    """Recompute one Gold table in batch and replace its contents.

    Returns one summary row: detector, gold_rows, count_total, events.
    """
    ensure_not_stream_owned(spark, gold_path)
    overwrite_snapshot(gold_table(silver, spec), gold_path)
    gold = spark.read.parquet(gold_path)
    summary = gold.agg(
        F.count(F.lit(1)).alias("gold_rows"), F.sum(spec.count_column).alias("count_total")
    ).withColumn("detector", F.lit(spec.detector))
    events = (
        detector_rows(silver, spec).agg(F.count(F.lit(1)).alias("events")).withColumn("detector", F.lit(spec.detector))
    )
    return summary.join(events, "detector").select(
        "detector",
        F.col("gold_rows").cast("long"),
        F.coalesce(F.col("count_total"), F.lit(0)).cast("long").alias("count_total"),
        F.col("events").cast("long"),
    )


def per_topic(step: Callable[[TopicSpec], T], specs=ALL_TOPICS) -> list[T]:
    """Run an independent step for each topic concurrently.

    Spark runs jobs submitted from several driver threads side by side, so a
    topic's small tail stage does not leave the cluster idle. Only steps that
    write separate tables may run this way.
    """
    with ThreadPoolExecutor(max_workers=len(specs)) as pool:
        return list(pool.map(step, specs))


def gold_batch_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recompute the three Gold detector tables from the Silver tables
    (concurrently, one table per topic) and summarise them."""
    use_utc(spark)
    root = work_dir(spark, "gold-refresh")

    def refresh(spec: TopicSpec) -> DataFrame:
        summary = refresh_gold(spark, read_silver(spark, tables_dir, spec), spec, f"{root}/gold/{spec.detector}_metrics")
        return summary.checkpoint(eager=True)

    checkpoint_root(spark)
    return reduce(DataFrame.unionByName, per_topic(refresh))


# Reports


def report_rows(spark: SparkSession, silver: DataFrame, spec: TopicSpec, report_date=None) -> DataFrame:
    """A topic's report as a report-table row for ``report_date``."""
    return as_report_rows(peak_report(gold_table(silver, spec), spec, report_date), spec)


def upsert_topic_reports(
    spark: SparkSession, tables_dir: str, table: ReportTable, specs=ALL_TOPICS, report_date=None
) -> None:
    """Compute and upsert each topic's report; each topic is its own write."""
    for spec in specs:
        table.upsert(report_rows(spark, read_silver(spark, tables_dir, spec), spec, report_date))


def daily_report_upsert(spark: SparkSession, tables_dir: str, report_date: dt.date | str | None = None) -> DataFrame:
    """Insert or replace today's three topic reports in the daily report table.

    The report table is created (from the existing report rows) if absent;
    only the (log_type, report_date) rows being written are replaced.
    """
    use_utc(spark)
    table = ReportTable(f"{work_dir(spark, 'reports')}/daily_reports")
    table.ensure(spark, read_table(spark, tables_dir, "daily_reports"))
    upsert_topic_reports(spark, tables_dir, table, report_date=report_date)
    return table.read(spark)


def report_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the daily report table for every past day on which a log received rows."""
    use_utc(spark)
    table = ReportTable(f"{work_dir(spark, 'backfill')}/daily_reports")
    table.ensure(spark)
    table.upsert(
        reduce(
            DataFrame.unionByName, [report_history(read_silver(spark, tables_dir, spec), spec) for spec in ALL_TOPICS]
        )
    )
    return table.read(spark)


def topic_tables(log: DataFrame, spec: TopicSpec, layers=("bronze", "silver")) -> DataFrame:
    """The table paths of one topic's tables in the given layers."""
    pattern = rf"/({'|'.join(layers)})/{spec.topic}$"
    return log.select("table_path").distinct().where(F.col("table_path").rlike(pattern))


def vacuum_topic(
    spark: SparkSession,
    log: DataFrame,
    listing: DataFrame,
    spec: TopicSpec,
    manifest_root: str,
    now: dt.datetime | None = None,
    retention_hours: int = VACUUM_RETENTION_HOURS,
) -> None:
    """Vacuum one topic's Bronze then Silver tables.

    Runs as a dry run: the files to delete are written to a manifest table
    per layer, for the storage's own delete tooling to act on.
    """
    for layer in ("bronze", "silver"):
        files = vacuum_candidates(log, listing, now, retention_hours, topic_tables(log, spec, (layer,)))
        files.write.mode("overwrite").parquet(f"{manifest_root}/{layer}/{spec.topic}")


def daily_security_summary(
    spark: SparkSession,
    tables_dir: str,
    report_date: dt.date | str | None = None,
    now: dt.datetime | None = None,
) -> DataFrame:
    """The daily job: per topic, vacuum Bronze then Silver, then compute the
    report and upsert it. A topic is retried once; a topic whose clean-up
    still fails gets no report. Returns the report table afterwards."""
    use_utc(spark)
    root = work_dir(spark, "daily")
    table = ReportTable(f"{root}/daily_reports")
    table.ensure(spark, read_table(spark, tables_dir, "daily_reports"))
    log = read_table(spark, tables_dir, "table_log")
    listing = read_table(spark, tables_dir, "table_files")
    failures = []
    for spec in ALL_TOPICS:

        def run_topic(spec=spec):
            vacuum_topic(spark, log, listing, spec, f"{root}/vacuum", now)
            upsert_topic_reports(spark, tables_dir, table, [spec], report_date)

        try:
            with_retries(run_topic, retries=1)
        except Exception as err:
            logger.exception("%s: daily clean-up or report failed", spec.topic)
            failures.append((spec.topic, err))
    result = table.read(spark)
    if failures and len(failures) == len(ALL_TOPICS):
        raise RuntimeError(f"daily run failed for every topic: {failures}")
    return result


# Hourly maintenance


def hourly_maintenance(spark: SparkSession, tables_dir: str, max_bad_fraction: float = 0.01) -> DataFrame:
    """The hourly job: per topic, validate Bronze payloads; when the gate
    passes, compact Bronze then Silver and refresh that topic's Gold table.

    Compaction and refresh are retried twice. Returns one row per topic:
    log_type, status, malformed, compacted, refreshed.
    """
    use_utc(spark)
    root = work_dir(spark, "hourly")
    records = TopicSource(path=table_path(tables_dir, "broker_records")).read_batch(spark)
    verdicts = {row["log_type"]: row for row in quality_gate(records, max_bad_fraction).collect()}

    def maintain(spec: TopicSpec) -> tuple:
        verdict = verdicts[spec.topic]
        compacted = refreshed = False
        if verdict["status"] == "passed":
            try:
                with_retries(lambda: compact_topic(spark, tables_dir, spec, f"{root}/compacted"), retries=2)
                compacted = True
            except Exception:
                logger.exception("%s: compaction failed", spec.topic)
        if compacted:
            try:
                silver = spark.read.schema(spec.silver_schema).parquet(f"{root}/compacted/silver/{spec.topic}")
                with_retries(
                    lambda: refresh_gold(spark, silver, spec, f"{root}/gold/{spec.detector}_metrics").collect(),
                    retries=2,
                )
                refreshed = True
            except Exception:
                logger.exception("%s: Gold refresh failed", spec.topic)
        return (spec.topic, verdict["status"], int(verdict["malformed"]), compacted, refreshed)

    # Topics are independent and write separate tables, so they run side by side.
    outcomes = per_topic(maintain)
    return spark.createDataFrame(
        outcomes, "log_type string, status string, malformed bigint, compacted boolean, refreshed boolean"
    )


def compact_topic(spark: SparkSession, tables_dir: str, spec: TopicSpec, out_root: str) -> None:
    """Compact a topic's Bronze table, then its Silver table (stop at the first
    failure). Bronze is the topic's raw records as Bronze rows."""
    bronze_source = f"{out_root}/_bronze_rows/{spec.topic}"
    if not table_exists(spark, bronze_source):
        records = TopicSource(path=table_path(tables_dir, "broker_records")).read_batch(spark, spec.topic)
        bronze_envelope(records).write.mode("overwrite").parquet(bronze_source)
    bronze_target = f"{out_root}/bronze/{spec.topic}"
    if not table_exists(spark, bronze_target):
        compact_path(spark, bronze_source, bronze_target, BRONZE_SCHEMA)
    silver_target = f"{out_root}/silver/{spec.topic}"
    if not table_exists(spark, silver_target):
        compact_path(spark, table_path(tables_dir, spec.table), silver_target, spec.silver_schema)


def table_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the Silver firewall table as fewer, larger files and return the
    compacted table."""
    use_utc(spark)
    target = f"{work_dir(spark, 'compaction')}/silver/{FIREWALL.topic}"
    compact_path(spark, table_path(tables_dir, FIREWALL.table), target, FIREWALL.silver_schema)
    return spark.read.schema(FIREWALL.silver_schema).parquet(target)


def silver_deduplicate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the Silver firewall log without repeated deliveries as a new table, and return it."""
    use_utc(spark)
    target = f"{work_dir(spark, 'deduplicated')}/silver/{FIREWALL.topic}"
    first_deliveries(read_silver(spark, tables_dir, FIREWALL), FIREWALL).write.parquet(target)
    return spark.read.schema(FIREWALL.silver_schema).parquet(target)


def table_vacuum(
    spark: SparkSession,
    tables_dir: str,
    now: dt.datetime | None = None,
    retention_hours: int = VACUUM_RETENTION_HOURS,
) -> DataFrame:
    """Files of every table that its latest version no longer references and
    that are past retention: the deletion list of a vacuum (dry run)."""
    use_utc(spark)
    log = read_table(spark, tables_dir, "table_log")
    listing = read_table(spark, tables_dir, "table_files")
    return vacuum_candidates(log, listing, now, retention_hours)


# DuckDB statements of the exact job outputs, over the tables registered as
# views under their names (report_date is today's date).

def _refresh_sql(detector: str, gold_sql: str, count_column: str, table: str, flag: str) -> str:
    return (
        f"SELECT '{detector}' AS detector, count(*) AS gold_rows, "
        f"CAST(coalesce(sum({count_column}), 0) AS BIGINT) AS count_total, "
        f"(SELECT count(*) FROM {duckdb_with_event_time(table)} WHERE event_time IS NOT NULL AND {flag}) AS events "
        f"FROM ({gold_sql})"
    )


GOLD_BATCH_REFRESH_SQL = "\nUNION ALL\n".join(
    [
        _refresh_sql("brute_force", GOLD_BRUTE_FORCE_SQL, "failed_attempts", "auth_logs", "status = 'failed'"),
        _refresh_sql(
            "firewall_blocked", GOLD_FIREWALL_BLOCKED_SQL, "blocked_connections", "firewall_logs", "action = 'blocked'"
        ),
        _refresh_sql("api_error", GOLD_API_ERROR_SQL, "error_count", "gateway_logs", "status >= 400"),
    ]
)

DAILY_REPORT_UPSERT_SQL = f"""
WITH new AS (
  SELECT report_date, 'auth_logs' AS log_type, total_attempts AS total, top_ip FROM ({REPORT_AUTH_SQL})
  UNION ALL SELECT report_date, 'firewall_events', total_blocks, top_ip FROM ({REPORT_FIREWALL_SQL})
  UNION ALL SELECT report_date, 'api_gateway_logs', total_errors, top_ip FROM ({REPORT_API_SQL}))
SELECT * FROM (SELECT DISTINCT report_date, log_type, total, top_ip FROM daily_reports) d
WHERE NOT EXISTS (SELECT 1 FROM new n WHERE n.log_type = d.log_type AND n.report_date = d.report_date)
UNION ALL SELECT * FROM new
"""

# The daily job ends with the same report table as the upsert.
DAILY_SECURITY_SUMMARY_SQL = DAILY_REPORT_UPSERT_SQL

# Compaction returns exactly the Silver firewall table's rows.
TABLE_COMPACTION_SQL = "SELECT * FROM firewall_logs"

# The vacuum list at the current time with the 168-hour retention.
TABLE_VACUUM_SQL = """
WITH t AS (SELECT DISTINCT table_path FROM table_log),
last AS (SELECT table_path, path, max({'version': version, 'action': action, 'committed_at': committed_at}) AS l
         FROM table_log GROUP BY ALL),
listed AS (SELECT f.path AS full_path, f.size_bytes, f.modified_at, t.table_path,
                  substr(f.path, length(t.table_path) + 2) AS rel
           FROM table_files f JOIN t ON starts_with(f.path, t.table_path || '/'))
SELECT listed.full_path AS path, listed.table_path, listed.size_bytes,
       CASE WHEN last.l.action = 'remove' THEN 'removed' ELSE 'unreferenced' END AS reason
FROM listed LEFT JOIN last ON last.table_path = listed.table_path AND last.path = listed.rel
WHERE NOT regexp_matches(listed.rel, '(^|/)[_.]')
  AND ((last.l.action = 'remove' AND last.l.committed_at < now() - INTERVAL 168 HOUR)
       OR (last.path IS NULL AND listed.modified_at < now() - INTERVAL 168 HOUR))
"""


def vacuum_delete_manifest(
    spark: SparkSession,
    tables_dir: str,
    now: dt.datetime | None = None,
    retention_hours: int = VACUUM_RETENTION_HOURS,
) -> DataFrame:
    """What the daily vacuum hands to the storage's delete tooling: per topic
    and layer (Bronze, Silver), the tables, files and bytes to delete, and
    the files by reason."""
    use_utc(spark)
    log = read_table(spark, tables_dir, "table_log")
    listing = read_table(spark, tables_dir, "table_files")
    candidates = vacuum_candidates(log, listing, now, retention_hours)
    return vacuum_manifest_totals(candidates, [spec.topic for spec in ALL_TOPICS])


# The daily vacuum's hand-off totals, as DuckDB states them.
VACUUM_DELETE_MANIFEST_SQL = f"""
WITH c AS ({TABLE_VACUUM_SQL}),
tagged AS (SELECT *, regexp_extract(table_path, '/([^/]+)/([^/]+)$', 1) AS layer,
                  regexp_extract(table_path, '/([^/]+)/([^/]+)$', 2) AS topic FROM c),
pairs AS (SELECT * FROM (VALUES ('auth_logs'), ('firewall_events'), ('api_gateway_logs')) t(topic)
          CROSS JOIN (VALUES ('bronze'), ('silver')) l(layer))
SELECT p.topic, p.layer, count(DISTINCT t.table_path) AS tables, count(t.path) AS files,
       CAST(coalesce(sum(t.size_bytes), 0) AS BIGINT) AS bytes,
       count(t.path) FILTER (t.reason = 'removed') AS removed_files,
       count(t.path) FILTER (t.reason = 'unreferenced') AS unreferenced_files
FROM pairs p LEFT JOIN tagged t ON t.topic = p.topic AND t.layer = p.layer
GROUP BY p.topic, p.layer
"""

_FIREWALL_PAYLOAD = ", ".join(f'"{name}"' for name in FIREWALL.payload_columns)

SILVER_DEDUPLICATE_SQL = f"""
SELECT kafka_timestamp, ingestion_timestamp, {_FIREWALL_PAYLOAD} FROM firewall_logs
QUALIFY coalesce({", ".join(f'CAST("{name}" AS VARCHAR)' for name in FIREWALL.payload_columns)}) IS NULL
     OR row_number() OVER (PARTITION BY {_FIREWALL_PAYLOAD} ORDER BY kafka_timestamp, ingestion_timestamp) = 1
"""


def _history_sql(spec: TopicSpec, flag: str) -> str:
    table = duckdb_with_event_time(spec.table)
    return f"""
SELECT d.report_date, '{spec.topic}' AS log_type, CAST(coalesce(sum(n), 0) AS BIGINT) AS total,
       CASE WHEN count(n) = 0 THEN 'None'
            ELSE min({{'n': -n, 'z': {spec.address} IS NULL, 'ip': {spec.address}}}).ip END AS top_ip
FROM (SELECT DISTINCT CAST(ingestion_timestamp AS DATE) AS report_date FROM {spec.table}) d
LEFT JOIN (SELECT d.report_date, date_trunc('minute', event_time) - to_minutes(i) AS w, {", ".join(spec.keys)}, count(*) AS n
           FROM (SELECT DISTINCT CAST(ingestion_timestamp AS DATE) AS report_date FROM {spec.table}) d
           JOIN {table} t ON CAST(t.ingestion_timestamp AS DATE) <= d.report_date CROSS JOIN range(5) r(i)
           WHERE event_time IS NOT NULL AND {flag} GROUP BY ALL) g USING (report_date)
GROUP BY d.report_date
"""


REPORT_BACKFILL_SQL = "UNION ALL".join(
    _history_sql(spec, flag)
    for spec, flag in zip(ALL_TOPICS, ("status = 'failed'", "action = 'blocked'", "status >= 400"), strict=True)
)
