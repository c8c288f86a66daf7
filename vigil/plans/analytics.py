"""Batch analytics over the typed log tables, the raw records and the
lakehouse's transaction log. Each function reads what it needs from the
tables folder and returns the result DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigil.functions.event_time import duckdb_with_event_time
from vigil.operators import alerts
from vigil.operators import auth as auth_ops
from vigil.operators import cross, firewall, gateway, lakehouse, quality
from vigil.operators.behavior import address_features, behavior_clusters
from vigil.operators.graph import credential_stuffing_clusters as _clusters
from vigil.operators.intrusions import intrusion_chains as _intrusions
from vigil.operators.report import report_deltas
from vigil.operators.threats import blocklist_networks as _blocklist
from vigil.operators.threats import threat_feed_matches as _threats
from vigil.session import use_utc
from vigil.sources.broker import TopicSource
from vigil.sources.tables import read_silver, read_table
from vigil.topics import ALL_TOPICS, AUTH, FIREWALL, GATEWAY


def _auth(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_silver(spark, tables_dir, AUTH)


def _firewall(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_silver(spark, tables_dir, FIREWALL)


def _gateway(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_silver(spark, tables_dir, GATEWAY)


def silvers(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The three typed log tables, by topic name."""
    use_utc(spark)
    return {spec.topic: read_silver(spark, tables_dir, spec) for spec in ALL_TOPICS}


def broker_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw topic records of all three topics."""
    use_utc(spark)
    return TopicSource(path=f"{tables_dir.rstrip('/')}/broker_records.parquet").read_batch(spark)


# Authentication


def failed_logins_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed logins and distinct targeted usernames per UTC hour and address."""
    return auth_ops.failed_logins_hourly(_auth(spark, tables_dir))


def attack_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split each address's failed logins into bursts separated by quiet gaps of five minutes or
    more."""
    return auth_ops.attack_bursts(_auth(spark, tables_dir))


def credential_stuffing_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed logins and distinct source addresses per username and UTC day."""
    return auth_ops.credential_stuffing_users(_auth(spark, tables_dir))


def login_success_after_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful logins preceded by failed logins from the same address in the
    five minutes before them (the success's own instant excluded)."""
    return auth_ops.login_success_after_failures(_auth(spark, tables_dir))


def failed_login_ratio_by_ip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed and successful logins per address over the whole log, and the share that failed.
    Other statuses count in neither."""
    return auth_ops.failed_login_ratio_by_ip(_auth(spark, tables_dir))


def top_targeted_usernames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty usernames by failed logins, with how many addresses tried them."""
    return auth_ops.top_targeted_usernames(_auth(spark, tables_dir))


def credential_stuffing_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per address that failed a login against a known username: its cluster (the smallest
    address of its component) and the number of addresses and usernames in that component."""
    return _clusters(_auth(spark, tables_dir))


# Firewall


def port_scan_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connections, distinct destination ports and hosts per source address and tumbling window;
    scanners touch many ports or hosts in one window."""
    return firewall.port_scan_sources(_firewall(spark, tables_dir))


def firewall_bytes_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and bytes per source address and action over the whole log."""
    return firewall.firewall_bytes_by_source(_firewall(spark, tables_dir))


def threat_action_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily events and distinct sources by threat level and action."""
    return firewall.threat_action_mix(_firewall(spark, tables_dir))


def firewall_rule_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blocked connections, distinct blocked sources and first/last event time per firewall and
    rule."""
    return firewall.firewall_rule_hits(_firewall(spark, tables_dir))


def heavy_hitter_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty source addresses by event count."""
    return firewall.heavy_hitter_sources(_firewall(spark, tables_dir))


# API gateway


def api_error_rate_by_endpoint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, error responses (status >= 400) and error rate per endpoint and UTC hour."""
    return gateway.api_error_rate_by_endpoint(_gateway(spark, tables_dir))


def api_latency_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 95th and 99th percentile response time per endpoint."""
    return gateway.api_latency_percentiles(_gateway(spark, tables_dir))


# Across the three logs


def approx_distinct_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct addresses per log and sliding 5-minute window."""
    return cross.approx_distinct_sources(silvers(spark, tables_dir))


def multi_signal_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses flagged by at least two detectors in the same window."""
    return cross.multi_signal_ips(silvers(spark, tables_dir))


def ip_cross_topic_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per address: failed logins, blocked connections and API errors over the whole input, with
    first and last sighting."""
    return cross.ip_cross_topic_profile(silvers(spark, tables_dir))


def top_offenders_by_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per detector, the ten addresses by kept rows, with their busiest 5-minute window (all
    second keys together)."""
    return cross.top_offenders_by_total(silvers(spark, tables_dir))


def report_by_event_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day of event time and log type: kept detector rows and the address with most of them
    that day (ties to the smallest address, NULL last). Rows with a NULL address count and can win."""
    return cross.report_by_event_date(silvers(spark, tables_dir))


# Data quality


def timestamp_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per typed table: rows, NULL event-time texts, unparseable texts, parsed rows and the parsed
    time range."""
    return quality.timestamp_quality(silvers(spark, tables_dir))


def arrival_delay_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per log and delay bucket (broker time minus event time), with whether the bucket lies
    wholly beyond the topic's lateness allowance."""
    return quality.arrival_delay_histogram(silvers(spark, tables_dir))


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per typed table: rows, distinct payloads, rows repeating a payload and exact copies of whole
    rows. NULLs compare equal, as in a GROUP BY."""
    return quality.duplicate_deliveries(silvers(spark, tables_dir))


def payload_field_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field that raw payloads carry, with its JSON type and first and last sighting."""
    use_utc(spark)
    return quality.payload_field_inventory(read_table(spark, tables_dir, "broker_records"))


def blocklist_networks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Networks to block: they hold only addresses that keep triggering the detectors."""
    return _blocklist(silvers(spark, tables_dir))


def payload_defects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic: records, non-objects, and objects with missing, extra or mistyped fields. Every
    topic has a row, even without records."""
    return quality.payload_defects(broker_records(spark, tables_dir))


def bronze_quality_gate(spark: SparkSession, tables_dir: str, max_bad_fraction: float = 0.01) -> DataFrame:
    """Pass/fail verdict per topic on malformed payloads."""
    return quality.quality_gate(broker_records(spark, tables_dir), max_bad_fraction)


def ingestion_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records arrived, loaded and still waiting per log and minute, to see when loading fell
    behind."""
    return quality.ingestion_backlog(silvers(spark, tables_dir))


def offset_continuity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: offset range, records, missing offsets inside the range, the next
    offset to read, and the broker-time range."""
    return quality.offset_continuity(broker_records(spark, tables_dir))


# Reports table


def daily_report_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Turn cumulative report totals into per-day increases per log type."""
    use_utc(spark)
    return report_deltas(read_table(spark, tables_dir, "daily_reports").distinct())


# Lakehouse log and storage


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "table_log")


def _listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "table_files")


def table_snapshot_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data files of each table's latest version, with the size, version and commit time of the add
    that made them live."""
    return lakehouse.snapshot_files(_log(spark, tables_dir))


def table_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per commit: files and bytes added and removed, and whether the commit changed data
    or only reorganised files."""
    return lakehouse.table_history(_log(spark, tables_dir))


def storage_usage_by_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per table: versions, live files and bytes from the log, listed data files and bytes, listed
    data files that are not live, and log files."""
    return lakehouse.storage_usage_by_table(_log(spark, tables_dir), _listing(spark, tables_dir))


def missing_live_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live files of the latest version that storage no longer holds."""
    return lakehouse.missing_live_files(_log(spark, tables_dir), _listing(spark, tables_dir))


def table_restore_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each table, with its files, those missing from storage, and whether it can
    still be read or restored."""
    return lakehouse.restore_points(_log(spark, tables_dir), _listing(spark, tables_dir))


# Across the logs


def threat_feed_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses of the three logs that a network of the threat feed held at the time, with their
    events and first and last sighting."""
    return _threats(silvers(spark, tables_dir), read_table(spark, tables_dir, "threat_feed"))


def intrusion_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful logins within an hour after blocked connections and failed logins from the same
    address, with the API requests of the hour that followed."""
    return _intrusions(silvers(spark, tables_dir))


# DuckDB statements of what the exact queries return, over the tables
# registered as views under their names.

_AUTH_T = duckdb_with_event_time("auth_logs")
_FIREWALL_T = duckdb_with_event_time("firewall_logs")
_GATEWAY_T = duckdb_with_event_time("gateway_logs")

FAILED_LOGINS_HOURLY_SQL = f"""
SELECT date_trunc('hour', event_time) AS hour_start, source_ip,
       count(*) AS failed_attempts, count(DISTINCT username) AS distinct_users
FROM {_AUTH_T} WHERE event_time IS NOT NULL AND status = 'failed'
GROUP BY ALL
"""

CREDENTIAL_STUFFING_USERS_SQL = f"""
SELECT username, CAST(event_time AS DATE) AS day,
       count(*) AS failed_attempts, count(DISTINCT source_ip) AS distinct_sources
FROM {_AUTH_T} WHERE event_time IS NOT NULL AND status = 'failed' AND username IS NOT NULL
GROUP BY ALL
"""

FAILED_LOGIN_RATIO_BY_IP_SQL = """
SELECT source_ip, count(*) FILTER (status = 'failed') AS failed,
       count(*) FILTER (status = 'success') AS succeeded,
       CAST(count(*) FILTER (status = 'failed') AS DOUBLE) / count(*) AS failure_ratio
FROM auth_logs WHERE source_ip IS NOT NULL AND status IN ('failed', 'success')
GROUP BY source_ip
"""

TOP_TARGETED_USERNAMES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY failed DESC, username) AS INTEGER) AS rank, username, failed, sources
FROM (SELECT username, count(*) AS failed, count(DISTINCT source_ip) AS sources
      FROM auth_logs WHERE status = 'failed' AND username IS NOT NULL GROUP BY username)
ORDER BY failed DESC, username LIMIT 20
"""

ATTACK_BURSTS_SQL = f"""
WITH f AS (SELECT source_ip, username, event_time FROM {_AUTH_T}
           WHERE event_time IS NOT NULL AND status = 'failed'),
g AS (SELECT *, CASE WHEN lag(event_time) OVER w IS NULL
                       OR event_time - lag(event_time) OVER w >= INTERVAL 5 MINUTE THEN 1 ELSE 0 END AS starts
      FROM f WINDOW w AS (PARTITION BY source_ip ORDER BY event_time)),
n AS (SELECT *, sum(starts) OVER (PARTITION BY source_ip ORDER BY event_time
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS burst_no FROM g)
SELECT source_ip, min(event_time) AS burst_start, max(event_time) AS burst_end,
       count(*) AS attempts, count(DISTINCT username) AS distinct_users
FROM n GROUP BY source_ip, burst_no
"""

LOGIN_SUCCESS_AFTER_FAILURES_SQL = f"""
WITH t AS (SELECT row_number() OVER () AS rid, * FROM {_AUTH_T} WHERE event_time IS NOT NULL),
s AS (SELECT * FROM t WHERE status = 'success' AND source_ip IS NOT NULL),
f AS (SELECT source_ip, event_time FROM t WHERE status = 'failed')
SELECT s.source_ip, s.username, s.event_time AS success_time, count(*) AS prior_failures
FROM s JOIN f ON f.source_ip = s.source_ip
 AND f.event_time >= s.event_time - INTERVAL 5 MINUTE AND f.event_time < s.event_time
GROUP BY s.rid, s.source_ip, s.username, s.event_time
"""

PORT_SCAN_SOURCES_SQL = f"""
SELECT time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start, source_ip, count(*) AS events,
       count(DISTINCT destination_port) AS distinct_ports, count(DISTINCT destination_ip) AS distinct_hosts
FROM {_FIREWALL_T} WHERE event_time IS NOT NULL GROUP BY ALL
"""

FIREWALL_BYTES_BY_SOURCE_SQL = """
SELECT source_ip, action, count(*) AS events, CAST(coalesce(sum(bytes_transferred), 0) AS BIGINT) AS bytes,
       max(bytes_transferred) AS max_bytes
FROM firewall_logs GROUP BY ALL
"""

THREAT_ACTION_MIX_SQL = f"""
SELECT CAST(event_time AS DATE) AS day, threat_level, action, count(*) AS events,
       count(DISTINCT source_ip) AS sources
FROM {_FIREWALL_T} WHERE event_time IS NOT NULL GROUP BY ALL
"""

FIREWALL_RULE_HITS_SQL = f"""
SELECT firewall_id, rule_name, count(*) AS blocked, count(DISTINCT source_ip) AS sources,
       min(event_time) AS first_seen, max(event_time) AS last_seen
FROM {_FIREWALL_T} WHERE action = 'blocked' GROUP BY ALL
"""

HEAVY_HITTER_SOURCES_SQL = """
SELECT source_ip, count(*) AS est_events FROM firewall_logs WHERE source_ip IS NOT NULL
GROUP BY source_ip ORDER BY est_events DESC, source_ip LIMIT 20
"""

API_ERROR_RATE_BY_ENDPOINT_SQL = f"""
SELECT endpoint, date_trunc('hour', event_time) AS hour_start, count(*) AS requests,
       count(*) FILTER (status >= 400) AS errors,
       CAST(count(*) FILTER (status >= 400) AS DOUBLE) / count(*) AS error_rate
FROM {_GATEWAY_T} WHERE event_time IS NOT NULL GROUP BY ALL
"""

_DETECTOR_EVENTS = f"""
(SELECT 'brute_force' AS detector, 'auth_logs' AS log_type, source_ip AS ip, event_time
   FROM {_AUTH_T} WHERE event_time IS NOT NULL AND status = 'failed'
 UNION ALL
 SELECT 'firewall_blocked', 'firewall_events', source_ip, event_time
   FROM {_FIREWALL_T} WHERE event_time IS NOT NULL AND action = 'blocked'
 UNION ALL
 SELECT 'api_error', 'api_gateway_logs', client_ip, event_time
   FROM {_GATEWAY_T} WHERE event_time IS NOT NULL AND status >= 400)
"""

MULTI_SIGNAL_IPS_SQL = f"""
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, ip,
       count(*) FILTER (detector = 'brute_force') AS failed_attempts,
       count(*) FILTER (detector = 'firewall_blocked') AS blocked_connections,
       count(*) FILTER (detector = 'api_error') AS error_count,
       CAST((count(*) FILTER (detector = 'brute_force') > 0)::INT + (count(*) FILTER (detector = 'firewall_blocked') > 0)::INT
            + (count(*) FILTER (detector = 'api_error') > 0)::INT AS INTEGER) AS signals
FROM (SELECT time_bucket(INTERVAL 1 MINUTE, event_time) - to_minutes(i) AS window_start, ip, detector
      FROM {_DETECTOR_EVENTS} CROSS JOIN range(5) r(i) WHERE ip IS NOT NULL)
GROUP BY window_start, ip HAVING signals >= 2
"""

IP_CROSS_TOPIC_PROFILE_SQL = f"""
SELECT ip, count(*) FILTER (detector = 'brute_force') AS failed_logins,
       count(*) FILTER (detector = 'firewall_blocked') AS blocked_connections,
       count(*) FILTER (detector = 'api_error') AS api_errors,
       min(event_time) AS first_seen, max(event_time) AS last_seen
FROM {_DETECTOR_EVENTS} WHERE ip IS NOT NULL GROUP BY ip
"""

TOP_OFFENDERS_BY_TOTAL_SQL = f"""
WITH e AS (SELECT * FROM {_DETECTOR_EVENTS} WHERE ip IS NOT NULL),
tot AS (SELECT detector, ip, count(*) AS events FROM e GROUP BY ALL),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY detector ORDER BY events DESC, ip) AS INTEGER) AS rank
           FROM tot),
win AS (SELECT detector, ip, time_bucket(INTERVAL 1 MINUTE, event_time) - to_minutes(i) AS ws, count(*) AS c
        FROM e CROSS JOIN range(5) r(i) GROUP BY ALL)
SELECT r.detector, r.rank, r.ip, r.events, max(w.c) AS peak_window
FROM ranked r JOIN win w USING (detector, ip) WHERE r.rank <= 10
GROUP BY r.detector, r.rank, r.ip, r.events
"""

REPORT_BY_EVENT_DATE_SQL = f"""
WITH per_ip AS (SELECT log_type, CAST(event_time AS DATE) AS report_date, ip, count(*) AS n
                FROM {_DETECTOR_EVENTS} GROUP BY ALL)
SELECT report_date, log_type, sum(n)::BIGINT AS events,
       min({{'n': -n, 'z': ip IS NULL, 'ip': ip}}).ip AS top_ip,
       -min({{'n': -n, 'z': ip IS NULL, 'ip': ip}}).n AS top_ip_events
FROM per_ip GROUP BY report_date, log_type
"""

TIMESTAMP_QUALITY_SQL = f"""
SELECT 'auth_logs' AS log_type, count(*) AS rows, count(*) FILTER ("timestamp" IS NULL) AS null_text,
       count(*) FILTER ("timestamp" IS NOT NULL AND event_time IS NULL) AS unparseable,
       count(event_time) AS parsed, min(event_time) AS min_event_time, max(event_time) AS max_event_time
FROM {_AUTH_T}
UNION ALL
SELECT 'firewall_events', count(*), count(*) FILTER ("timestamp" IS NULL),
       count(*) FILTER ("timestamp" IS NOT NULL AND event_time IS NULL), count(event_time), min(event_time), max(event_time)
FROM {_FIREWALL_T}
UNION ALL
SELECT 'api_gateway_logs', count(*), count(*) FILTER ("timestamp" IS NULL),
       count(*) FILTER ("timestamp" IS NOT NULL AND event_time IS NULL), count(event_time), min(event_time), max(event_time)
FROM {_GATEWAY_T}
"""

ARRIVAL_DELAY_HISTOGRAM_SQL = f"""
WITH d AS (
  SELECT 'auth_logs' AS log_type, 600 AS allowance, (epoch_us(kafka_timestamp) - epoch_us(event_time)) / 1e6 AS delay
  FROM {_AUTH_T} WHERE event_time IS NOT NULL
  UNION ALL SELECT 'firewall_events', 300, (epoch_us(kafka_timestamp) - epoch_us(event_time)) / 1e6
  FROM {_FIREWALL_T} WHERE event_time IS NOT NULL
  UNION ALL SELECT 'api_gateway_logs', 300, (epoch_us(kafka_timestamp) - epoch_us(event_time)) / 1e6
  FROM {_GATEWAY_T} WHERE event_time IS NOT NULL),
b(bucket, lo, hi) AS (VALUES ('negative', NULL, 0), ('0-1s', 0, 1), ('1s-1m', 1, 60), ('1m-5m', 60, 300),
                           ('5m-10m', 300, 600), ('10m-1h', 600, 3600), ('1h+', 3600, NULL)),
t(log_type, allowance) AS (VALUES ('auth_logs', 600), ('firewall_events', 300), ('api_gateway_logs', 300))
SELECT t.log_type, b.bucket,
       (SELECT count(*) FROM d WHERE d.log_type = t.log_type AND (b.lo IS NULL OR d.delay >= b.lo)
                                 AND (b.hi IS NULL OR d.delay < b.hi)) AS rows,
       coalesce(b.lo >= t.allowance, false) AS beyond_allowance
FROM t CROSS JOIN b
"""

OFFSET_CONTINUITY_SQL = """
SELECT topic, "partition", min("offset") AS min_offset, max("offset") AS max_offset, count(*) AS records,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing, max("offset") + 1 AS next_offset,
       min("timestamp") AS first_time, max("timestamp") AS last_time
FROM broker_records GROUP BY ALL
"""

DAILY_REPORT_DELTAS_SQL = """
SELECT log_type, report_date, total, lag(report_date) OVER w AS previous_date,
       total - lag(total) OVER w AS increase, CAST(report_date - lag(report_date) OVER w AS INTEGER) AS days_between,
       top_ip
FROM (SELECT DISTINCT * FROM daily_reports) WINDOW w AS (PARTITION BY log_type ORDER BY report_date)
"""

_LIVE = """
(SELECT table_path, path, last.action AS action, last.version AS version, last.size_bytes AS size_bytes,
        last.committed_at AS committed_at
 FROM (SELECT table_path, path, max({'version': version, 'action': action, 'size_bytes': size_bytes,
                                     'committed_at': committed_at}) AS last
       FROM table_log GROUP BY ALL))
"""

TABLE_SNAPSHOT_FILES_SQL = f"""
SELECT table_path, path, size_bytes, version AS added_version, committed_at AS added_at
FROM {_LIVE} WHERE action = 'add'
"""

TABLE_HISTORY_SQL = """
SELECT table_path, version, max(committed_at) AS committed_at,
       count(*) FILTER (action = 'add') AS files_added, count(*) FILTER (action = 'remove') AS files_removed,
       CAST(coalesce(sum(size_bytes) FILTER (action = 'add'), 0) AS BIGINT) AS bytes_added,
       CAST(coalesce(sum(size_bytes) FILTER (action = 'remove'), 0) AS BIGINT) AS bytes_removed,
       bool_or(data_change) AS data_change
FROM table_log GROUP BY ALL
"""

MISSING_LIVE_FILES_SQL = f"""
SELECT l.table_path, l.path, l.version AS added_version, l.size_bytes
FROM {_LIVE} l WHERE l.action = 'add'
  AND NOT EXISTS (SELECT 1 FROM table_files f WHERE f.path = l.table_path || '/' || l.path)
"""

STORAGE_USAGE_BY_TABLE_SQL = f"""
WITH t AS (SELECT table_path, max(version) + 1 AS versions FROM table_log GROUP BY ALL),
live AS (SELECT * FROM {_LIVE} WHERE action = 'add'),
listed AS (SELECT t.table_path, f.size_bytes, substr(f.path, length(t.table_path) + 2) AS rel
           FROM table_files f JOIN t ON starts_with(f.path, t.table_path || '/')),
classified AS (SELECT listed.*, NOT regexp_matches(rel, '(^|/)[_.]') AS is_data,
                      EXISTS (SELECT 1 FROM live WHERE live.table_path = listed.table_path AND live.path = listed.rel) AS is_live
               FROM listed)
SELECT t.table_path, t.versions,
       (SELECT count(*) FROM live WHERE live.table_path = t.table_path) AS live_files,
       (SELECT CAST(coalesce(sum(size_bytes), 0) AS BIGINT) FROM live WHERE live.table_path = t.table_path) AS live_bytes,
       (SELECT count(*) FROM classified c WHERE c.table_path = t.table_path AND is_data) AS listed_files,
       (SELECT CAST(coalesce(sum(size_bytes), 0) AS BIGINT) FROM classified c WHERE c.table_path = t.table_path AND is_data) AS listed_bytes,
       (SELECT count(*) FROM classified c WHERE c.table_path = t.table_path AND is_data AND NOT is_live) AS stale_files,
       (SELECT CAST(coalesce(sum(size_bytes), 0) AS BIGINT) FROM classified c
         WHERE c.table_path = t.table_path AND is_data AND NOT is_live) AS stale_bytes,
       (SELECT count(*) FROM classified c WHERE c.table_path = t.table_path AND starts_with(rel, '_delta_log/')) AS log_files
FROM t
"""


def ip_behavior_clusters(spark: SparkSession, tables_dir: str, k: int = 6) -> DataFrame:
    """Cluster source addresses by their behaviour across the three logs."""
    features = address_features(_auth(spark, tables_dir), _firewall(spark, tables_dir), _gateway(spark, tables_dir))
    return behavior_clusters(features, k)


def _payload_flags_sql(topic: str, fields: list[tuple[str, str]]) -> str:
    """DuckDB classification of one topic's payloads: an object is valid JSON
    whose type is OBJECT; a field fits when it is JSON null, any value for a
    text field, or an integer within range for an integer field."""
    names = ", ".join(f"'{name}'" for name, _ in fields)
    ranges = {"int": (-(2**31), 2**31 - 1), "bigint": (-(2**63), 2**63 - 1)}
    misfits = []
    for name, kind in fields:
        if kind in ranges:
            lo, hi = ranges[kind]
            path = f"'$.\"{name}\"'"
            misfits.append(
                f"(json_type(v, {path}) IS NOT NULL AND json_type(v, {path}) <> 'NULL' AND NOT ("
                f"json_type(v, {path}) IN ('BIGINT', 'UBIGINT') AND "
                f"TRY_CAST(json_extract(v, {path}) AS HUGEINT) BETWEEN {lo} AND {hi}))"
            )
    mistyped = " OR ".join(misfits) if misfits else "false"
    return f"""
SELECT *, is_object AND NOT list_has_all(keys, [{names}]) AS missing_field,
       is_object AND NOT list_has_all([{names}], keys) AS extra_field,
       CASE WHEN is_object THEN ({mistyped}) ELSE false END AS mistyped
FROM (SELECT v, is_object, CASE WHEN is_object THEN json_keys(v) END AS keys
      FROM (SELECT v, CASE WHEN coalesce(json_valid(v), false) THEN json_type(v) = 'OBJECT' ELSE false END AS is_object
      FROM (SELECT decode(value) AS v FROM broker_records WHERE topic = '{topic}')))
"""


def _defects_sql() -> str:
    parts = []
    for spec in ALL_TOPICS:
        fields = [(f.name, f.dataType.simpleString()) for f in spec.payload.fields]
        flags = _payload_flags_sql(spec.topic, fields)
        parts.append(
            f"SELECT '{spec.topic}' AS topic, count(*) AS records, count(*) FILTER (NOT is_object) AS not_object, "
            "count(*) FILTER (missing_field) AS missing_field, count(*) FILTER (extra_field) AS extra_field, "
            "count(*) FILTER (mistyped) AS mistyped, "
            "count(*) FILTER (is_object AND NOT missing_field AND NOT extra_field AND NOT mistyped) AS clean "
            f"FROM ({flags})"
        )
    return "\nUNION ALL\n".join(parts)


# Payload classes per topic, as DuckDB's JSON functions state them.
PAYLOAD_DEFECTS_SQL = _defects_sql()

# The gate verdict at the default threshold of 0.01.
BRONZE_QUALITY_GATE_SQL = f"""
SELECT topic AS log_type, records AS total, not_object AS malformed,
       CASE WHEN records = 0 THEN 0.0 ELSE not_object / records END AS bad_fraction,
       CASE WHEN records = 0 OR not_object / records > 0.01 THEN 'failed' ELSE 'passed' END AS status
FROM ({PAYLOAD_DEFECTS_SQL})
"""


def detector_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of Gold windows at or above each detector's alert threshold."""
    return alerts.detector_incidents(silvers(spark, tables_dir))


def _gold_keyed(table: str, flag: str, address: str, detail: str, detector: str, threshold: int) -> str:
    return f"""
SELECT '{detector}' AS detector, {address} AS ip, {detail} AS detail, window_start, count(*) AS events
FROM (SELECT time_bucket(INTERVAL 1 MINUTE, event_time) - to_minutes(i) AS window_start, *
      FROM {duckdb_with_event_time(table)} CROSS JOIN range(5) r(i) WHERE event_time IS NOT NULL AND {flag})
GROUP BY ALL HAVING count(*) >= {threshold}
"""


# Incidents as DuckDB states them, with the default thresholds.
DETECTOR_INCIDENTS_SQL = f"""
WITH a AS ({_gold_keyed("auth_logs", "status = 'failed'", "source_ip", "CAST(NULL AS VARCHAR)", "brute_force", 5)}
           UNION ALL
           {_gold_keyed("firewall_logs", "action = 'blocked'", "source_ip", "threat_level", "firewall_blocked", 10)}
           UNION ALL
           {_gold_keyed("gateway_logs", "status >= 400", "client_ip", "endpoint", "api_error", 5)}),
i AS (SELECT *, epoch_us(window_start) // 60000000
                - row_number() OVER (PARTITION BY detector, ip, detail ORDER BY window_start) AS island FROM a)
SELECT detector, ip, detail, min(window_start) AS incident_start,
       max(window_start) + INTERVAL 5 MINUTE AS incident_end, count(*) AS windows, max(events) AS peak_events
FROM i GROUP BY detector, ip, detail, island
"""


def _duplicates_sql(log_type: str, table: str, payload: list[str]) -> str:
    cols = ", ".join(f'"{c}"' for c in payload)
    return (
        f"SELECT '{log_type}' AS log_type, r AS rows, p AS distinct_payloads, r - p AS repeated_payloads, "
        f"r - w AS exact_copies FROM (SELECT (SELECT count(*) FROM {table}) AS r, "
        f"(SELECT count(*) FROM (SELECT DISTINCT {cols} FROM {table})) AS p, "
        f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS w)"
    )


# Repeated deliveries per typed table; DISTINCT compares NULLs as equal.
DUPLICATE_DELIVERIES_SQL = "\nUNION ALL\n".join(
    _duplicates_sql(spec.topic, spec.table, spec.payload_columns) for spec in ALL_TOPICS
)

INGESTION_BACKLOG_SQL = """
WITH r AS (SELECT 'auth_logs' AS log_type, kafka_timestamp AS a, ingestion_timestamp AS l FROM auth_logs
           UNION ALL SELECT 'firewall_events', kafka_timestamp, ingestion_timestamp FROM firewall_logs
           UNION ALL SELECT 'api_gateway_logs', kafka_timestamp, ingestion_timestamp FROM gateway_logs),
m AS (SELECT log_type, date_trunc('minute', a) AS minute, 1 AS arrived, 0 AS loaded FROM r
      UNION ALL SELECT log_type, date_trunc('minute', l), 0, 1 FROM r),
c AS (SELECT log_type, minute, CAST(sum(arrived) AS BIGINT) AS arrived, CAST(sum(loaded) AS BIGINT) AS loaded
      FROM m GROUP BY ALL)
SELECT *, CAST(sum(arrived - loaded) OVER (PARTITION BY log_type ORDER BY minute) AS BIGINT) AS waiting FROM c
"""

TABLE_RESTORE_POINTS_SQL = """
WITH v AS (SELECT table_path, version, max(committed_at) AS committed_at FROM table_log GROUP BY ALL),
f AS (SELECT v.table_path, v.version, l.path, max({'version': l.version, 'there': l.action = 'add'}).there AS there
      FROM v JOIN table_log l ON l.table_path = v.table_path AND l.version <= v.version GROUP BY ALL),
c AS (SELECT f.table_path, f.version, count(*) AS files,
             count(*) FILTER (f.table_path || '/' || f.path NOT IN (SELECT path FROM table_files)) AS missing_files
      FROM f WHERE there GROUP BY ALL)
SELECT v.table_path, v.version, v.committed_at, coalesce(files, 0) AS files,
       coalesce(missing_files, 0) AS missing_files, coalesce(missing_files, 0) = 0 AS readable
FROM v LEFT JOIN c USING (table_path, version)
"""


def _number_sql(address: str) -> str:
    parts = [f"CAST(split_part({address}, '.', {i}) AS BIGINT) * {256 ** (4 - i)}" for i in range(1, 5)]
    return f"({' + '.join(parts)})"


_OCTET = "(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_ADDRESS = rf"{_OCTET}(\.{_OCTET}){{3}}"

THREAT_FEED_MATCHES_SQL = f"""
WITH e AS (SELECT 'auth_logs' AS log_type, source_ip AS ip, event_time FROM {_AUTH_T}
           UNION ALL SELECT 'firewall_events', source_ip, event_time FROM {_FIREWALL_T}
           UNION ALL SELECT 'api_gateway_logs', client_ip, event_time FROM {_GATEWAY_T}),
a AS (SELECT ip, {_number_sql("ip")} AS number
      FROM (SELECT DISTINCT ip FROM e WHERE regexp_full_match(ip, '{_ADDRESS}'))),
n AS (SELECT *, {_number_sql("split_part(network, '/', 1)")} AS number,
             CASE WHEN contains(network, '/') THEN CAST(split_part(network, '/', 2) AS INTEGER) ELSE 32 END AS bits
      FROM (SELECT * FROM threat_feed WHERE regexp_full_match(network, '{_ADDRESS}(/(3[0-2]|[12]?[0-9]))?'))),
h AS (SELECT a.ip, n.* FROM a JOIN n ON a.number >> (32 - n.bits) = n.number >> (32 - n.bits)),
r AS (SELECT row_number() OVER () AS rid, * FROM e WHERE event_time IS NOT NULL),
m AS (SELECT r.log_type, r.ip, r.event_time, h.indicator_id, h.network, h.category
      FROM r JOIN h ON r.ip = h.ip AND h.listed_at <= r.event_time::TIMESTAMPTZ
                   AND (h.delisted_at IS NULL OR r.event_time::TIMESTAMPTZ < h.delisted_at)
      QUALIFY row_number() OVER (PARTITION BY r.rid ORDER BY h.bits DESC, h.indicator_id) = 1)
SELECT log_type, ip, indicator_id, network, category, count(*) AS events,
       min(event_time) AS first_seen, max(event_time) AS last_seen
FROM m GROUP BY ALL
"""

INTRUSION_CHAINS_SQL = f"""
WITH s AS (SELECT row_number() OVER () AS rid, source_ip, username, event_time AS t FROM {_AUTH_T}
           WHERE event_time IS NOT NULL AND status = 'success' AND source_ip IS NOT NULL),
b AS (SELECT rid, count(*) AS n FROM s JOIN {_FIREWALL_T} e ON e.source_ip = s.source_ip AND e.action = 'blocked'
       AND e.event_time >= t - INTERVAL 1 HOUR AND e.event_time < t GROUP BY rid),
f AS (SELECT rid, count(*) AS n FROM s JOIN {_AUTH_T} e ON e.source_ip = s.source_ip AND e.status = 'failed'
       AND e.event_time >= t - INTERVAL 1 HOUR AND e.event_time < t GROUP BY rid),
g AS (SELECT rid, count(*) AS n, count(*) FILTER (e.status >= 400) AS errors
      FROM s JOIN {_GATEWAY_T} e ON e.client_ip = s.source_ip
       AND e.event_time >= t AND e.event_time < t + INTERVAL 1 HOUR GROUP BY rid)
SELECT s.source_ip, s.username, t AS login_time, b.n AS blocked_before, f.n AS failed_before,
       coalesce(g.n, 0) AS requests_after, coalesce(g.errors, 0) AS errors_after
FROM s JOIN b USING (rid) JOIN f USING (rid) LEFT JOIN g USING (rid)
"""
