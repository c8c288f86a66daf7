"""Approximate queries against exact answers computed in DuckDB."""

from tests.helpers import duck
from vigil.functions.event_time import duckdb_with_event_time
from vigil.plans import analytics


def test_latency_percentiles_within_rank_tolerance(spark, sf01):
    got = {r["endpoint"]: r for r in analytics.api_latency_percentiles(spark, sf01).collect()}
    con = duck(sf01)
    values = {}
    for endpoint, rt in con.execute(
        "SELECT endpoint, response_time_ms FROM gateway_logs WHERE response_time_ms IS NOT NULL"
    ).fetchall():
        values.setdefault(endpoint, []).append(rt)
    assert set(got) == set(values)
    for endpoint, vals in values.items():
        row = got[endpoint]
        assert row["requests"] == len(vals)
        for q, name in [(0.5, "p50"), (0.95, "p95"), (0.99, "p99")]:
            v = row[name]
            below = sum(1 for x in vals if x < v) / len(vals)
            at_or_below = sum(1 for x in vals if x <= v) / len(vals)
            assert below <= q + 0.01 and at_or_below >= q - 0.01, (endpoint, name)


def test_distinct_sources_within_relative_error(spark, sf01):
    got = {
        (r["log_type"], r["window_start"].isoformat()): r["distinct_sources"]
        for r in analytics.approx_distinct_sources(spark, sf01).collect()
    }
    con = duck(sf01)
    parts = []
    for log_type, table, address in [
        ("auth_logs", "auth_logs", "source_ip"),
        ("firewall_events", "firewall_logs", "source_ip"),
        ("api_gateway_logs", "gateway_logs", "client_ip"),
    ]:
        parts.append(
            f"SELECT '{log_type}' AS log_type, time_bucket(INTERVAL 1 MINUTE, event_time) - to_minutes(i) AS ws, "
            f"{address} AS a FROM {duckdb_with_event_time(table)} CROSS JOIN range(5) r(i) "
            f"WHERE event_time IS NOT NULL AND {address} IS NOT NULL"
        )
    exact = {
        (lt, ws.isoformat()): n
        for lt, ws, n in con.execute(
            f"SELECT log_type, ws, count(DISTINCT a) FROM ({' UNION ALL '.join(parts)}) GROUP BY ALL"
        ).fetchall()
    }
    assert set(got) == set(exact)
    errors = [abs(got[k] - exact[k]) / exact[k] for k in exact]
    assert max(errors) <= 0.25
    assert sum(1 for e in errors if e <= 0.10) >= 0.95 * len(errors)
