"""Analyses over all three logs, on rows made up for the test."""

import datetime as dt

import pytest

from tests.helpers import duck, duck_rows, rows
from vigil.operators.intrusions import intrusion_chains
from vigil.operators.threats import threat_feed_matches
from vigil.plans import analytics
from vigil.topics import ALL_TOPICS

NOON = dt.datetime(2026, 3, 9, 12)
FEED = "indicator_id bigint, network string, category string, listed_at timestamp, delisted_at timestamp"


def at(seconds):
    return NOON + dt.timedelta(seconds=seconds)


def logs(spark, **events):
    """Typed tables from ``table=[(seconds after noon or None, {column: value}), ...]``."""
    tables = {}
    for spec in ALL_TOPICS:
        data = []
        for seconds, values in events.get(spec.table, []):
            text = None if seconds is None else at(seconds).isoformat() + "Z"
            row = {"kafka_timestamp": NOON, "ingestion_timestamp": NOON, "timestamp": text, **values}
            data.append(tuple(row.get(name) for name in spec.silver_schema.names))
        tables[spec.topic] = spark.createDataFrame(data, spec.silver_schema)
    return tables


def test_the_most_specific_entry_in_force_counts(spark):
    feed = spark.createDataFrame(
        [
            (1, "0.0.0.0/0", "all", at(0), None),
            (2, "10.1.2.3/8", None, at(10), at(20)),
            (3, "10.1.2.3", "host", at(30), None),
            (4, "10.1.2.3/32", "host", at(30), None),
            (5, "10.1.2.0/33", "no network", at(0), None),
            (6, "010.1.2.3", "no network", at(0), None),
            (7, None, "no network", at(0), None),
        ],
        FEED,
    )
    events = [(s, {"source_ip": "10.1.2.3"}) for s in (-1, 0, 10, 19, 20, 30, 30, None)]
    odd = [(5, {"source_ip": ip}) for ip in (None, "", "10.1.2", "10.1.2.256", "10.1.2.3\n", " 10.1.2.3", "10.01.2.3")]
    silvers = logs(spark, auth_logs=events + odd, gateway_logs=[(40, {"client_ip": "255.255.255.255"})])
    assert rows(threat_feed_matches(silvers, feed)) == rows(
        [
            ("auth_logs", "10.1.2.3", 1, "0.0.0.0/0", "all", 2, at(0), at(20)),
            ("auth_logs", "10.1.2.3", 2, "10.1.2.3/8", None, 2, at(10), at(19)),
            ("auth_logs", "10.1.2.3", 3, "10.1.2.3", "host", 2, at(30), at(30)),
            ("api_gateway_logs", "255.255.255.255", 1, "0.0.0.0/0", "all", 1, at(40), at(40)),
        ]
    )


def test_intrusions_count_an_hour_to_each_side(spark):
    hour = 3600
    login = {"source_ip": "a", "status": "success", "username": None}
    silvers = logs(
        spark,
        auth_logs=[
            (0, login),
            (0, login),  # a repeated login gives a repeated row
            (hour + 1, login),  # its failed logins lie too far back
            (-hour, {"source_ip": "a", "status": "failed"}),
            (-hour - 1, {"source_ip": "a", "status": "failed"}),
            (0, {"source_ip": "a", "status": "failed"}),
            (5, {"source_ip": None, "status": "success"}),
            (4, {"source_ip": None, "status": "failed"}),
        ],
        firewall_logs=[
            (-1, {"source_ip": "a", "action": "blocked"}),
            (-1, {"source_ip": "a", "action": "blocked"}),
            (-1, {"source_ip": "a", "action": "allowed"}),
            (-1, {"source_ip": "A", "action": "blocked"}),
            (4, {"source_ip": None, "action": "blocked"}),
        ],
        gateway_logs=[
            (-1, {"client_ip": "a", "status": 500}),
            (0, {"client_ip": "a", "status": 200}),
            (hour - 1, {"client_ip": "a", "status": 400}),
            (9, {"client_ip": "a", "status": None}),
            (hour, {"client_ip": "a", "status": 500}),
        ],
    )
    assert rows(intrusion_chains(silvers)) == rows([("a", None, NOON, 2, 1, 3, 1)] * 2)


def test_no_events_give_no_rows(spark):
    assert rows(intrusion_chains(logs(spark))) == []
    assert rows(threat_feed_matches(logs(spark), spark.createDataFrame([], FEED))) == []


@pytest.mark.parametrize("name", ["threat_feed_matches", "intrusion_chains", "ingestion_backlog", "table_restore_points"])
def test_equal_to_sql(spark, sf01, name):
    expected = duck_rows(duck(sf01), getattr(analytics, f"{name.upper()}_SQL"))
    assert expected and rows(getattr(analytics, name)(spark, sf01)) == expected
