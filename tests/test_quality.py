import datetime as dt

from tests.helpers import duck, duck_rows, rows
from vigil.operators.quality import first_deliveries, ingestion_backlog, quality_gate
from vigil.plans import analytics, jobs
from vigil.topics import ALL_TOPICS, AUTH

T = dt.datetime(2026, 3, 9, 12, 0)
FULL = '"timestamp":"t","event_type":"ssh_auth","source_ip":"1.2.3.4","username":"u","status":"failed","message":"m"'


def test_quality_queries_match_sql(spark, sf01, data_root):
    for tables in (sf01, f"{data_root}/odd"):
        con = duck(tables)
        for name in [
            "timestamp_quality",
            "arrival_delay_histogram",
            "offset_continuity",
            "daily_report_deltas",
            "payload_defects",
            "bronze_quality_gate",
            "duplicate_deliveries",
        ]:
            got = rows(getattr(analytics, name)(spark, tables))
            assert got == duck_rows(con, getattr(analytics, name.upper() + "_SQL")), name


def test_duplicate_deliveries_counts(spark):
    from vigil.operators.quality import duplicate_deliveries
    from vigil.topics import FIREWALL, GATEWAY

    t1, t2 = T, T + dt.timedelta(seconds=1)
    payload = ("t", "ssh_auth", "1.2.3.4", "u", "failed", 22, "m")
    nulls = (None,) * 7
    auth = spark.createDataFrame(
        [(t1, t1, *payload), (t1, t1, *payload), (t2, t2, *payload), (t1, t1, *nulls), (t2, t2, *nulls)],
        AUTH.silver_schema,
    )
    empty_fw = spark.createDataFrame([], FIREWALL.silver_schema)
    empty_gw = spark.createDataFrame([], GATEWAY.silver_schema)
    got = {
        r["log_type"]: r
        for r in duplicate_deliveries(
            {"auth_logs": auth, "firewall_events": empty_fw, "api_gateway_logs": empty_gw}
        ).collect()
    }
    a = got["auth_logs"]
    assert (a["rows"], a["distinct_payloads"], a["repeated_payloads"], a["exact_copies"]) == (5, 2, 3, 1)
    assert got["firewall_events"]["rows"] == 0


def _deliveries(spark, times):
    """Log rows made up for the test: (arrival, load, username), seconds after ``T``."""
    seconds = dt.timedelta(seconds=1)
    data = [(T + a * seconds, T + b * seconds, None, None, None, user, None, None, None) for a, b, user in times]
    return spark.createDataFrame(data, AUTH.silver_schema)


def test_first_delivery_of_each_payload_stays(spark):
    silver = _deliveries(
        spark, [(5, 6, "u"), (1, 9, "u"), (1, 8, "u"), (1, 8, "u"), (3, 3, "U"), (2, 2, "u "), (4, 4, None), (4, 4, None)]
    )
    cleaned = first_deliveries(silver, AUTH)
    assert cleaned.schema.names == silver.schema.names
    expected = _deliveries(spark, [(1, 8, "u"), (3, 3, "U"), (2, 2, "u "), (4, 4, None), (4, 4, None)])
    assert rows(cleaned) == rows(expected)
    assert rows(first_deliveries(cleaned, AUTH)) == rows(expected)


def test_backlog_counts_whole_minutes(spark):
    empty = {spec.topic: spark.createDataFrame([], spec.silver_schema) for spec in ALL_TOPICS}
    silvers = empty | {AUTH.topic: _deliveries(spark, [(0, 60, "u"), (59, 300, "u"), (59, 300, "u"), (130, 100, None)])}
    minutes = [(r.minute, r.arrived, r.loaded, r.waiting) for r in ingestion_backlog(silvers).orderBy("minute").collect()]
    minute = dt.timedelta(minutes=1)
    assert minutes == [(T, 3, 0, 3), (T + minute, 0, 2, 1), (T + 2 * minute, 1, 0, 2), (T + 5 * minute, 0, 2, 0)]


def test_deduplicated_table_equals_sql(spark, sf01):
    expected = duck_rows(duck(sf01), jobs.SILVER_DEDUPLICATE_SQL)
    assert expected and rows(jobs.silver_deduplicate(spark, sf01)) == expected
