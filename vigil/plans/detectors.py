"""Gold detector tables and the topic reports built on them, in batch."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from vigil.functions.event_time import duckdb_with_event_time
from vigil.operators.detect import gold_table
from vigil.operators.report import peak_report
from vigil.session import use_utc
from vigil.sources.sinks import table_exists
from vigil.sources.tables import read_silver
from vigil.topics import AUTH, FIREWALL, GATEWAY, TopicSpec


def detector_gold(spark: SparkSession, tables_dir: str, spec: TopicSpec) -> DataFrame:
    use_utc(spark)
    return gold_table(read_silver(spark, tables_dir, spec), spec)


def gold_brute_force(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed SSH logins per sliding 5-minute window and source address."""
    return detector_gold(spark, tables_dir, AUTH)


def gold_firewall_blocked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blocked firewall connections per sliding window, source and threat level."""
    return detector_gold(spark, tables_dir, FIREWALL)


def gold_api_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """API gateway error responses per sliding window, client and endpoint."""
    return detector_gold(spark, tables_dir, GATEWAY)


def topic_report(
    spark: SparkSession, tables_dir: str, spec: TopicSpec, report_date: dt.date | str | None = None
) -> DataFrame:
    """A topic's report over the Gold table computed from its typed table."""
    return peak_report(detector_gold(spark, tables_dir, spec), spec, report_date)


def report_auth(spark: SparkSession, tables_dir: str, report_date: dt.date | str | None = None) -> DataFrame:
    """Cumulative failed-login total and the address of the peak Gold row."""
    return topic_report(spark, tables_dir, AUTH, report_date)


def report_firewall(spark: SparkSession, tables_dir: str, report_date: dt.date | str | None = None) -> DataFrame:
    """Cumulative blocked-connection total and the address of the peak Gold row."""
    return topic_report(spark, tables_dir, FIREWALL, report_date)


def report_api(spark: SparkSession, tables_dir: str, report_date: dt.date | str | None = None) -> DataFrame:
    """Cumulative API-error total and the address of the peak Gold row."""
    return topic_report(spark, tables_dir, GATEWAY, report_date)


def _gold_sql(table: str, flag: str, keys: str, count_column: str) -> str:
    return f"""
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, {keys}, count(*) AS {count_column}
FROM (SELECT time_bucket(INTERVAL 1 MINUTE, event_time) - to_minutes(i) AS window_start, {keys}
      FROM {duckdb_with_event_time(table)} CROSS JOIN range(5) r(i)
      WHERE event_time IS NOT NULL AND {flag})
GROUP BY ALL
"""


# The Gold tables, as DuckDB states them: each kept row in the five windows
# starting on the whole minutes within the 5 minutes up to its event time.
GOLD_BRUTE_FORCE_SQL = _gold_sql("auth_logs", "status = 'failed'", "source_ip", "failed_attempts")
GOLD_FIREWALL_BLOCKED_SQL = _gold_sql(
    "firewall_logs", "action = 'blocked'", "source_ip, threat_level", "blocked_connections"
)
GOLD_API_ERROR_SQL = _gold_sql("gateway_logs", "status >= 400", "client_ip, endpoint", "error_count")


def _report_sql(gold_sql: str, count_column: str, address: str, total_column: str) -> str:
    return f"""
SELECT current_date AS report_date, CAST(coalesce(sum({count_column}), 0) AS BIGINT) AS {total_column},
       CASE WHEN count(*) = 0 THEN 'None'
            ELSE min({{'n': -{count_column}, 'z': {address} IS NULL, 'ip': {address}}}).ip END AS top_ip
FROM ({gold_sql})
"""


# The topic reports over the same Gold tables (report_date is today's date).
REPORT_AUTH_SQL = _report_sql(GOLD_BRUTE_FORCE_SQL, "failed_attempts", "source_ip", "total_attempts")
REPORT_FIREWALL_SQL = _report_sql(GOLD_FIREWALL_BLOCKED_SQL, "blocked_connections", "source_ip", "total_blocks")
REPORT_API_SQL = _report_sql(GOLD_API_ERROR_SQL, "error_count", "client_ip", "total_errors")


def report_from_gold_table(
    spark: SparkSession, gold_path: str, spec: TopicSpec, report_date: dt.date | str | None = None
) -> DataFrame:
    """A topic report over a stored Gold table (as a Gold stream leaves it).

    A missing Gold table fails the job: a failed read must never turn into a
    report of zeros. An existing but empty table reports 0 and ``'None'``.
    """
    use_utc(spark)
    if not table_exists(spark, gold_path):
        raise FileNotFoundError(f"Gold table not found at {gold_path}; no report is written")
    return peak_report(spark.read.parquet(gold_path), spec, report_date)
