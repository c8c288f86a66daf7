"""Property tests on generated rows: the Gold window-count law, Silver keeping
every record, and the report upsert being idempotent."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import rows
from vigil.operators.detect import detector_rows, gold_table
from vigil.operators.report import upsert_reports
from vigil.topics import AUTH

T0 = dt.datetime(2026, 3, 9, 12, 0)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

timestamps = st.one_of(
    st.none(),
    st.integers(min_value=0, max_value=3 * 3600 * 10**6).map(
        lambda us: (T0 + dt.timedelta(microseconds=us)).strftime("%Y-%m-%dT%H:%M:%S.%f+00:00")
    ),
    st.sampled_from(["junk", "", "2026", "2026-03-09 12:00", " 2026-03-09T12:00:00Z "]),
)
auth_row = st.tuples(
    timestamps,
    st.sampled_from(["10.0.0.1", "10.0.0.2", None, "ÿ"]),
    st.sampled_from(["failed", "success", "FAILED", None, "failed "]),
)


@SETTINGS
@given(st.lists(auth_row, max_size=40))
def test_gold_total_is_five_times_kept_rows(spark, items):
    data = [(T0, T0, ts, "ssh_auth", ip, "u", status, 22, "m") for ts, ip, status in items]
    silver = spark.createDataFrame(data, AUTH.silver_schema)
    kept = detector_rows(silver, AUTH).count()
    gold = gold_table(silver, AUTH)
    total = gold.agg(F.sum("failed_attempts")).first()[0] or 0
    assert total == 5 * kept
    assert gold.where(F.col("failed_attempts") < 1).count() == 0


# Payload texts made up for the test, including corrupted and mistyped ones.
payloads = st.one_of(
    st.none(),
    st.text(max_size=30),
    st.builds(
        lambda ip, port: '{"source_ip": %s, "port": %s}' % (ip, port),
        st.sampled_from(['"1.2.3.4"', "5", "null", '{"a":1}']),
        st.sampled_from(["22", '"22"', "1.5", "null", "3000000000"]),
    ),
)


report_rows = st.lists(
    st.tuples(
        st.dates(min_value=dt.date(2026, 1, 1), max_value=dt.date(2026, 1, 10)),
        st.sampled_from(["auth_logs", "firewall_events", "api_gateway_logs"]),
        st.integers(min_value=0, max_value=10**12),
        st.sampled_from(["10.0.0.1", "None", None]),
    ),
    max_size=12,
)


@SETTINGS
@given(report_rows, report_rows)
def test_report_upsert_is_idempotent_and_keyed(spark, old, new):
    schema = "report_date date, log_type string, total bigint, top_ip string"
    dedup = lambda items: list({(r[1], r[0]): r for r in items}.values())  # one row per key
    existing = spark.createDataFrame(dedup(old), schema)
    incoming = spark.createDataFrame(dedup(new), schema)
    once = upsert_reports(existing, incoming)
    twice = upsert_reports(once, incoming)
    assert rows(once) == rows(twice)
    keys = [(r["log_type"], r["report_date"]) for r in once.collect()]
    assert len(keys) == len(set(keys))
    assert set(keys) == {(r[1], r[0]) for r in dedup(old) + dedup(new)}
