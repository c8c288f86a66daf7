import datetime as dt
import os

from pyspark.sql import functions as F

from tests.helpers import rows
from vigil.operators.behavior import FEATURES, address_features, behavior_clusters
from vigil.operators.compaction import compact_path
from vigil.plans import jobs
from vigil.sources.sinks import ReportTable
from vigil.sources.tables import read_silver, read_table
from vigil.topics import ALL_TOPICS, AUTH, FIREWALL, GATEWAY


def test_report_table_upsert_is_keyed_and_idempotent(spark, sf001, scratch):
    table = ReportTable(f"{scratch}/daily_reports")
    seed = read_table(spark, sf001, "daily_reports")
    table.ensure(spark, seed)
    table.ensure(spark, seed)
    before = rows(table.read(spark))
    jobs.upsert_topic_reports(spark, sf001, table, report_date="2026-03-15")
    once = rows(table.read(spark))
    jobs.upsert_topic_reports(spark, sf001, table, report_date="2026-03-15")
    assert rows(table.read(spark)) == once
    keys = [(r[1], r[0]) for r in once]
    assert len(keys) == len(set(keys))
    untouched = [r for r in before if r[0] != "2026-03-15"]
    assert all(r in once for r in untouched)
    new = {r[1]: r for r in once if r[0] == "2026-03-15"}
    assert set(new) == {s.topic for s in ALL_TOPICS}


def test_hourly_maintenance_compacts_and_refreshes_when_gate_passes(spark, sf001):
    strict = {r["log_type"]: r for r in jobs.hourly_maintenance(spark, sf001, 0.0).collect()}
    assert all(not r["compacted"] and not r["refreshed"] for r in strict.values())
    relaxed = {r["log_type"]: r for r in jobs.hourly_maintenance(spark, sf001, 1.0).collect()}
    assert all(r["status"] == "passed" and r["compacted"] and r["refreshed"] for r in relaxed.values())


def test_compaction_keeps_rows_and_cuts_files(spark, sf001, scratch):
    source = f"{scratch}/small"
    read_silver(spark, sf001, FIREWALL).repartition(12).write.parquet(source)
    target = compact_path(spark, source, f"{scratch}/compacted", FIREWALL.silver_schema)
    before = spark.read.schema(FIREWALL.silver_schema).parquet(source)
    after = spark.read.schema(FIREWALL.silver_schema).parquet(target)
    assert after.schema == before.schema
    assert rows(after) == rows(before)
    count = lambda p: len([f for f in os.listdir(p) if f.endswith(".parquet")])
    assert count(target) < count(source)


def test_daily_summary_equals_upsert(spark, sf001):
    summary = jobs.daily_security_summary(spark, sf001, report_date="2026-03-15", now=dt.datetime(2026, 3, 16))
    upsert = jobs.daily_report_upsert(spark, sf001, report_date="2026-03-15")
    assert rows(summary) == rows(upsert)


def test_behaviour_features_match_pandas(spark, sf001):
    auth = read_silver(spark, sf001, AUTH)
    fw = read_silver(spark, sf001, FIREWALL)
    gw = read_silver(spark, sf001, GATEWAY)
    feats = {r["ip"]: r for r in address_features(auth, fw, gw).collect()}
    a = auth.toPandas()
    a = a[a.source_ip.notna()]
    for ip, grp in list(a.groupby("source_ip"))[:25]:
        r = feats[ip]
        assert r["failed_logins"] == (grp.status == "failed").sum()
        assert r["successful_logins"] == (grp.status == "success").sum()
        assert r["usernames_tried"] == grp.username.dropna().nunique()
    clustered = behavior_clusters(address_features(auth, fw, gw), k=3)
    assert clustered.count() == len(feats)
    assert clustered.select("ip").distinct().count() == len(feats)
    assert clustered.where((F.col("cluster") < 0) | (F.col("cluster") >= 3)).count() == 0
    assert clustered.columns == ["ip", "cluster", *FEATURES]


def test_daily_summary_skips_a_topic_whose_cleanup_keeps_failing(spark, sf001, monkeypatch):
    real = jobs.vacuum_topic
    calls = {"firewall_events": 0, "api_gateway_logs": 0}

    def flaky(spark_, log, listing, spec, root, now=None, retention_hours=168):
        if spec.topic == "firewall_events":
            calls["firewall_events"] += 1
            raise OSError("storage unavailable")
        if spec.topic == "api_gateway_logs":
            calls["api_gateway_logs"] += 1
            if calls["api_gateway_logs"] == 1:
                raise OSError("transient")
        return real(spark_, log, listing, spec, root, now, retention_hours)

    monkeypatch.setattr(jobs, "vacuum_topic", flaky)
    table = jobs.daily_security_summary(spark, sf001, report_date="2030-01-01")
    written = {r["log_type"] for r in table.collect() if r["report_date"] == dt.date(2030, 1, 1)}
    assert written == {"auth_logs", "api_gateway_logs"}
    assert calls == {"firewall_events": 2, "api_gateway_logs": 2}


def test_with_retries_counts_attempts():
    attempts = []

    def step():
        attempts.append(1)
        if len(attempts) < 3:
            raise RuntimeError("not yet")
        return "done"

    assert jobs.with_retries(step, retries=2) == "done"
    assert len(attempts) == 3


def test_job_outputs_match_sql(spark, sf01):
    from tests.helpers import duck, duck_rows

    con = duck(sf01)
    for name in ["gold_batch_refresh", "daily_report_upsert", "vacuum_delete_manifest", "table_vacuum"]:
        got = rows(getattr(jobs, name)(spark, sf01))
        assert got == duck_rows(con, getattr(jobs, name.upper() + "_SQL")), name
