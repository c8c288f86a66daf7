"""Jobs that compare each event with what came before it, and their DuckDB statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigil.functions.event_time import duckdb_with_event_time
from vigil.operators import histories
from vigil.plans.detectors import GOLD_API_ERROR_SQL, GOLD_BRUTE_FORCE_SQL, GOLD_FIREWALL_BLOCKED_SQL
from vigil.session import use_utc
from vigil.sources.tables import read_silver
from vigil.topics import ALL_TOPICS, AUTH, FIREWALL, TopicSpec


def _silvers(spark: SparkSession, tables_dir: str) -> dict[TopicSpec, DataFrame]:
    use_utc(spark)
    return {spec: read_silver(spark, tables_dir, spec) for spec in ALL_TOPICS}


def late_event_losses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window counts that each detector would lose to late rows if it kept only open windows."""
    return histories.late_event_losses(_silvers(spark, tables_dir))


def new_address_logins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful logins of known usernames from addresses they never used before."""
    use_utc(spark)
    return histories.new_address_logins(read_silver(spark, tables_dir, AUTH))


def abnormal_sources(spark: SparkSession, tables_dir: str, factor: float = 5) -> DataFrame:
    """Addresses with far more detector events in a window than was usual the day before."""
    return histories.abnormal_sources(_silvers(spark, tables_dir), factor)


def beaconing_connections(spark: SparkSession, tables_dir: str, min_connections: int = 4) -> DataFrame:
    """How regularly each source contacts each destination, to find hosts on a timer."""
    use_utc(spark)
    return histories.beaconing_connections(read_silver(spark, tables_dir, FIREWALL), min_connections)


def _losses_sql(topic: str, table: str, flag: str, allowance: int) -> str:
    return f"""
SELECT '{topic}' AS log_type, time_bucket(INTERVAL 1 HOUR, event_time) AS hour, count(*) AS events,
       count(*) FILTER (lost > 0) AS late_events, CAST(sum(5 - lost) AS BIGINT) AS counted, CAST(sum(lost) AS BIGINT) AS lost
FROM (SELECT event_time, len(list_filter(range(1, 6), lambda i: coalesce(
               time_bucket(INTERVAL 1 MINUTE, event_time) + to_minutes(CAST(i AS INTEGER)) <= clock, FALSE))) AS lost
      FROM (SELECT event_time, max(event_time) OVER (ORDER BY ingestion_timestamp
                     RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) - INTERVAL {allowance} MINUTE AS clock
            FROM {duckdb_with_event_time(table)} WHERE event_time IS NOT NULL AND {flag}))
GROUP BY ALL
"""


LATE_EVENT_LOSSES_SQL = "UNION ALL".join(
    [
        _losses_sql("auth_logs", "auth_logs", "status = 'failed'", 10),
        _losses_sql("firewall_events", "firewall_logs", "action = 'blocked'", 5),
        _losses_sql("api_gateway_logs", "gateway_logs", "status >= 400", 5),
    ]
)

NEW_ADDRESS_LOGINS_SQL = f"""
WITH l AS (SELECT username, source_ip, status, event_time FROM {duckdb_with_event_time("auth_logs")}
           WHERE event_time IS NOT NULL AND username IS NOT NULL AND source_ip IS NOT NULL),
p AS (SELECT username, source_ip, min(event_time) AS first_login, count(*) AS logins
      FROM l WHERE status = 'success' GROUP BY ALL)
SELECT username, source_ip, first_login,
       (SELECT max(event_time) FROM l WHERE l.username = p.username AND status = 'success' AND event_time < first_login) AS previous_login,
       (SELECT count(*) FROM p q WHERE q.username = p.username AND q.first_login < p.first_login) AS known_addresses,
       (SELECT count(*) FROM l WHERE l.username = p.username AND l.source_ip = p.source_ip AND status = 'failed'
               AND event_time < first_login) AS failed_before,
       logins
FROM p WHERE EXISTS (SELECT 1 FROM p q WHERE q.username = p.username AND q.first_login < p.first_login)
"""

ABNORMAL_SOURCES_SQL = f"""
WITH g AS (
  SELECT 'brute_force' AS detector, window_start, source_ip AS ip, failed_attempts AS n FROM ({GOLD_BRUTE_FORCE_SQL})
  UNION ALL SELECT 'firewall_blocked', window_start, source_ip, blocked_connections FROM ({GOLD_FIREWALL_BLOCKED_SQL})
  UNION ALL SELECT 'api_error', window_start, client_ip, error_count FROM ({GOLD_API_ERROR_SQL})),
e AS (SELECT detector, window_start, ip, CAST(sum(n) AS BIGINT) AS events FROM g WHERE ip IS NOT NULL GROUP BY ALL),
m AS (SELECT *, avg(events) OVER (PARTITION BY detector ORDER BY window_start
               RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 5 MINUTE PRECEDING) AS usual FROM e)
SELECT detector, window_start, ip, events, usual FROM m WHERE events >= 5 * usual
"""

BEACONING_CONNECTIONS_SQL = f"""
WITH c AS (SELECT DISTINCT source_ip, destination_ip, event_time FROM {duckdb_with_event_time("firewall_logs")}
           WHERE event_time IS NOT NULL AND source_ip IS NOT NULL AND destination_ip IS NOT NULL),
g AS (SELECT *, (epoch_us(event_time) - lag(epoch_us(event_time)) OVER (PARTITION BY source_ip, destination_ip ORDER BY event_time)) / 1e6 AS gap
      FROM c)
SELECT source_ip, destination_ip, count(*) AS connections, min(event_time) AS first_seen, max(event_time) AS last_seen,
       avg(gap) AS mean_gap, stddev_pop(gap) / avg(gap) AS variation
FROM g GROUP BY ALL HAVING count(*) >= 4
"""
