"""Tables that change in one step, and the scheduled jobs on one lasting lakehouse."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.helpers import rows
from vigil.functions.buckets import utc_date
from vigil.operators.quality import quality_gate
from vigil.plans import jobs, lakehouse
from vigil.sources.sinks import ReportTable
from vigil.sources.tables import read_silver, table_glob
from vigil.streaming.layers import LakePaths, start_gold
from vigil.topics import ALL_TOPICS, AUTH

NUMBERS = "n long, name string"


def numbers(spark, start, end):
    return spark.range(start, end).selectExpr("id AS n", "concat('row ', id % 7) AS name")


def test_reports_of_jobs_that_write_at_once(spark, scratch):
    reports = ReportTable(f"{scratch}/reports")
    reports.ensure(spark)
    new = [spark.createDataFrame([(f"log{i}", i)], "log_type string, total long") for i in range(6)]
    new = [r.selectExpr("DATE '2026-03-15' AS report_date", "log_type", "total", "'a' AS top_ip") for r in new]
    with ThreadPoolExecutor(6) as pool:
        list(pool.map(reports.upsert, new))
    assert sorted((r.log_type, r.total) for r in reports.read(spark).collect()) == [(f"log{i}", i) for i in range(6)]


def test_refresh_by_load_date(spark, sf001):
    found = lakehouse.gold_incremental_refresh(spark, sf001).collect()
    last = {r.detector: (r.gold_rows, r.count_total) for r in sorted(found, key=lambda r: r.load_date)}
    assert last == {r.detector: (r.gold_rows, r.count_total) for r in jobs.gold_batch_refresh(spark, sf001).collect()}
    dates = {s.detector: {r[0] for r in read_silver(spark, sf001, s).select(utc_date("ingestion_timestamp")).distinct().collect()} for s in ALL_TOPICS}
    assert {d: {r.load_date for r in found if r.detector == d} for d in dates} == dates


def test_a_live_stream_keeps_its_gold_table(spark, sf001, scratch):
    lake = LakePaths(f"{scratch}/lake")
    gold = lake.table("gold", AUTH)
    stream = start_gold(spark, AUTH, table_glob(sf001, "auth_logs"), gold, f"{scratch}/c", trigger={"processingTime": "1 hour"})
    try:
        with pytest.raises(RuntimeError, match="running stream"):
            lakehouse.refresh_stored_gold(spark, lake, AUTH)
    finally:
        stream.stop()
