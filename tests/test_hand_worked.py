"""Results worked out by hand on a few made-up rows, with NULL keys, repeated rows, ties
and times on the edge of a window."""

import datetime as dt

from tests.helpers import DAY, rows, silver
from vigil.operators import cross, firewall, gateway
from vigil.topics import AUTH, FIREWALL, GATEWAY




def connection(minute, source="a", action="blocked", **more):
    return {"at": minute, "source_ip": source, "action": action, **more}


def test_port_scan_sources(spark):
    table = [
        connection(0, destination_port=1, destination_ip="x"),
        connection(4.99, destination_port=2, destination_ip="x"),
        connection(4.99, destination_port=2, destination_ip="x"),
        connection(5, destination_port=None, destination_ip=None, action=None),  # the next window begins
        connection(1, source=None, destination_port=7, destination_ip="X"),
        connection(None, destination_port=9, destination_ip="y"),
    ]
    found = firewall.port_scan_sources(silver(spark, FIREWALL, table))
    assert rows(found) == rows([(DAY, "a", 3, 2, 1), (DAY + dt.timedelta(minutes=5), "a", 1, 0, 0), (DAY, None, 1, 1, 1)])


def test_firewall_bytes_by_source(spark):
    table = [connection(0, bytes_transferred=5), connection(None, bytes_transferred=7), connection(0, bytes_transferred=5)]
    table += [connection(0, action="Blocked", bytes_transferred=None), connection(0, source=None, action=None, bytes_transferred=2)]
    found = firewall.firewall_bytes_by_source(silver(spark, FIREWALL, table))
    assert rows(found) == rows([("a", "blocked", 3, 17, 7), ("a", "Blocked", 1, 0, None), (None, None, 1, 2, 2)])


def test_threat_action_mix(spark):
    table = [connection(0, threat_level="low"), connection(1_439.99, source=None, threat_level="low"), connection(1_440, threat_level="low")]
    table += [connection(0, threat_level=None), connection(0, source="b", threat_level="low"), connection(None, threat_level="low")]
    found = firewall.threat_action_mix(silver(spark, FIREWALL, table))
    day = lambda n: DAY.date() + dt.timedelta(days=n)
    assert rows(found) == rows([(day(0), "low", "blocked", 3, 2), (day(1), "low", "blocked", 1, 1), (day(0), None, "blocked", 1, 1)])


def test_firewall_rule_hits(spark):
    rule = {"firewall_id": "f", "rule_name": "r"}
    table = [connection(3, **rule), connection(1, source=None, **rule), connection(None, source="b", **rule), connection(0, action="BLOCKED", **rule)]
    table += [connection(None, firewall_id=None, rule_name="r"), connection(None, firewall_id=None, rule_name="r")]
    found = firewall.firewall_rule_hits(silver(spark, FIREWALL, table))
    assert rows(found) == rows([("f", "r", 3, 2, DAY + dt.timedelta(minutes=1), DAY + dt.timedelta(minutes=3)), (None, "r", 2, 1, None, None)])


def test_heavy_hitter_sources(spark):
    table = [connection(0, source=s) for s in ("b", "b", "a", "a", "10", "9", None, None, None)]
    found = firewall.heavy_hitter_sources(silver(spark, FIREWALL, table), top=3).collect()
    assert [tuple(r) for r in found] == [("a", 2), ("b", 2), ("10", 1)]  # ties: the smaller text first


def test_api_error_rate_by_endpoint(spark):
    request = lambda minute, status, endpoint="/a": {"at": minute, "status": status, "endpoint": endpoint}
    table = [request(0, 400), request(59.99, 399), request(59.99, None), request(0, 503), request(60, 200), request(0, 404, None), request(None, 500), request(0, 200, "/a/")]
    found = gateway.api_error_rate_by_endpoint(silver(spark, GATEWAY, table))
    hour = DAY + dt.timedelta(hours=1)
    assert rows(found) == rows([("/a", DAY, 4, 2, 0.5), ("/a", hour, 1, 0, 0.0), (None, DAY, 1, 1, 1.0), ("/a/", DAY, 1, 0, 0.0)])


def three_logs(spark, failed, blocked, errors):
    """Typed tables in which each ``(minute, address)`` is an event of the log's detector."""
    return {
        AUTH.topic: silver(spark, AUTH, [{"at": m, "source_ip": ip, "status": "failed"} for m, ip in failed]),
        FIREWALL.topic: silver(spark, FIREWALL, [connection(m, ip, threat_level=str(i)) for i, (m, ip) in enumerate(blocked)]),
        GATEWAY.topic: silver(spark, GATEWAY, [{"at": m, "client_ip": ip, "status": 400, "endpoint": str(i)} for i, (m, ip) in enumerate(errors)]),
    }


def test_multi_signal_ips(spark):
    # Minutes 10 and 14 share one window, 10 and 15 none.
    logs = three_logs(spark, [(10, "a"), (10, "a"), (10, "b"), (10, None), (None, "c")], [(14, "a"), (15, "b"), (10, None), (10, "c")], [(14, "a")])
    found = cross.multi_signal_ips(logs)
    start = DAY + dt.timedelta(minutes=10)
    assert rows(found) == rows(
        [(start, start + dt.timedelta(minutes=5), "a", 2, 1, 1, 3)]
        + [(DAY + dt.timedelta(minutes=m), DAY + dt.timedelta(minutes=m + 5), "a", 0, 1, 1, 2) for m in (11, 12, 13, 14)]
    )


def test_ip_cross_topic_profile(spark):
    logs = three_logs(spark, [(10, "a"), (10, "a"), (None, "a"), (3, None)], [(2, "a")], [(7, "b")])
    minute = lambda m: DAY + dt.timedelta(minutes=m)
    assert rows(cross.ip_cross_topic_profile(logs)) == rows([("a", 2, 1, 0, minute(2), minute(10)), ("b", 0, 0, 1, minute(7), minute(7))])


def test_top_offenders_by_total(spark):
    logs = three_logs(spark, [(0, "b"), (4, "b"), (5, "b"), (0, "a"), (0, "a"), (9, "a"), (0, "c"), (0, None), (1, None)], [(3, "z"), (3, "z")], [])
    found = cross.top_offenders_by_total(logs, top=2)
    # Within five minutes of each other: two of each address's three events.
    assert rows(found) == rows([("brute_force", 1, "a", 3, 2), ("brute_force", 2, "b", 3, 2), ("firewall_blocked", 1, "z", 2, 2)])


def test_report_by_event_date(spark):
    logs = three_logs(spark, [(0, "b"), (1, "a"), (1_439.99, None), (1_440, None), (1_441, None), (1_442, "a"), (None, "a")], [(1, "x"), (1, "x")], [])
    first, second = DAY.date(), DAY.date() + dt.timedelta(days=1)
    expected = [(first, "auth_logs", 3, "a", 1), (second, "auth_logs", 3, None, 2), (first, "firewall_events", 2, "x", 2)]
    assert rows(cross.report_by_event_date(logs)) == rows(expected)
