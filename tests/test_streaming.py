"""Streams against their batch results, on rows the test writes as separate
files so each file is one micro-batch."""

import datetime as dt

from tests.helpers import rows, silver
from vigil.operators.detect import gold_table
from vigil.sources.sinks import ServingSink
from vigil.streaming.layers import LakePaths, run_together, start_gold
from vigil.streaming.modes import read_gold, start_gold_append, start_gold_update
from vigil.topics import AUTH

ONE = {"maxFilesPerTrigger": 1}


def _auth(spark, items):
    """items: (source_ip, 'HH:MM:SS' on 2026-03-09); events made up for the test."""
    t = dt.datetime(2026, 3, 9)
    data = [(t, t, f"2026-03-09T{hms}Z", "ssh_auth", ip, "u", "failed", 22, "m") for ip, hms in items]
    return spark.createDataFrame(data, AUTH.silver_schema)


def _deliver(df, landing):
    df.coalesce(1).write.mode("append").parquet(landing)


def test_complete_mode_stream_equals_batch_across_batches_and_restart(spark, scratch):
    lake = LakePaths(scratch)
    landing = f"{scratch}/landing"
    portions = [
        [("a", "12:00:30"), ("b", "12:03:10")],
        [("a", "12:01:10"), (None, "12:02:00")],
        [("a", "11:58:00"), ("c", "13:00:00")],
    ]
    serving = ServingSink(path=lake.serving)
    for portion in portions[:2]:
        _deliver(_auth(spark, portion), landing)
    run_together(spark, [start_gold(spark, AUTH, landing, lake.gold(AUTH), lake.checkpoint("gold", AUTH), serving, options=ONE)])
    _deliver(_auth(spark, portions[2]), landing)
    run_together(spark, [start_gold(spark, AUTH, landing, lake.gold(AUTH), lake.checkpoint("gold", AUTH), serving, options=ONE)])
    everything = _auth(spark, [item for p in portions for item in p])
    assert rows(read_gold(spark, AUTH, lake.gold(AUTH))) == rows(gold_table(everything, AUTH))
    snapshots = serving.read(spark, AUTH)
    assert snapshots.select("batch_id").distinct().count() == 3


def _late_data_run(spark, scratch, start):
    lake = LakePaths(scratch)
    landing = f"{scratch}/landing"
    arrivals = [("a", "12:00:30"), ("b", "13:00:30"), ("a", "12:00:40"), ("c", "12:48:30")]
    for item in arrivals:
        _deliver(_auth(spark, [item]), landing)
        run_together(spark, [start(spark, AUTH, landing, lake.gold(AUTH), lake.checkpoint("gold", AUTH), options=ONE)])
    return read_gold(spark, AUTH, lake.gold(AUTH))


def test_append_mode_emits_final_windows_once_and_drops_late_rows(spark, scratch):
    gold = _late_data_run(spark, scratch, start_gold_append)
    got = sorted((r["source_ip"], r["failed_attempts"]) for r in gold.collect())
    # a's five windows are final once b moves the watermark; a's second row
    # arrives after they were emitted and is dropped.
    assert got == [("a", 1)] * 5


def test_update_mode_upserts_changed_windows(spark, scratch):
    gold = _late_data_run(spark, scratch, start_gold_update)
    by_ip = {}
    for r in gold.collect():
        by_ip.setdefault(r["source_ip"], []).append(r["failed_attempts"])
    assert sorted(by_ip["a"]) == [1] * 5
    assert sorted(by_ip["b"]) == [1] * 5
    # c arrives after the watermark passed two of its windows.
    assert sorted(by_ip["c"]) == [1] * 3
    keys = [(r["window_start"], r["source_ip"]) for r in gold.collect()]
    assert len(keys) == len(set(keys))


def test_latest_serving_snapshot_equals_batch_gold(spark, sf001):
    from pyspark.sql import functions as F

    from vigil.plans.detectors import gold_brute_force
    from vigil.plans.streams import serving_latest_snapshot

    latest = serving_latest_snapshot(spark, sf001).where(F.col("detector") == "brute_force")
    gold = gold_brute_force(spark, sf001)
    assert rows(latest.select("window_start", "window_end", "ip", "events")) == rows(gold)


def test_replayed_serving_batch_is_not_duplicated(spark, scratch):
    import datetime as dt

    from vigil.sources.sinks import ServingSink

    sink = ServingSink(path=scratch)
    t = dt.datetime(2026, 3, 9, 12, 0)
    snap = spark.createDataFrame(
        [(t, t + dt.timedelta(minutes=5), "10.0.0.1", 3)],
        "window_start timestamp, window_end timestamp, source_ip string, failed_attempts bigint",
    )
    sink.append(snap, AUTH, 0)
    sink.append(snap, AUTH, 1)
    sink.append(snap, AUTH, 1)
    served = sink.read(spark, AUTH)
    assert served.count() == 2
    assert served.columns[-1] == "batch_id"
    sink.append(snap.union(snap), AUTH, 10)
    newest = sink.read_newest(spark, AUTH)
    assert [r.batch_id for r in newest.collect()] == [10, 10]
    assert "PartitionFilters: [isnotnull(batch_id" in newest._jdf.queryExecution().toString()


def test_run_together_stops_all_when_one_fails(spark, scratch):
    import pytest

    good_in = f"{scratch}/good"
    bad_in = f"{scratch}/bad"
    spark.range(5).write.parquet(good_in)
    # A file whose column type contradicts the declared schema, made up for the test.
    spark.createDataFrame([("x",)], "id string").write.parquet(bad_in)
    healthy = (
        spark.readStream.schema("id long").parquet(good_in).writeStream.format("noop")
        .option("checkpointLocation", f"{scratch}/c1").trigger(processingTime="1 second").start()
    )
    failing = (
        spark.readStream.schema("id long").parquet(bad_in).writeStream.format("parquet")
        .option("checkpointLocation", f"{scratch}/c2").trigger(availableNow=True).start(f"{scratch}/out")
    )
    with pytest.raises(Exception):
        run_together(spark, [healthy, failing])
    assert not healthy.isActive and not failing.isActive


def test_batch_refresh_refuses_a_table_a_live_stream_owns(spark, scratch):
    import pytest

    from vigil.plans.jobs import refresh_gold

    lake = LakePaths(scratch)
    landing = f"{scratch}/landing"
    _deliver(_auth(spark, [("a", "12:00:30")]), landing)
    live = start_gold(
        spark, AUTH, landing, lake.gold(AUTH), lake.checkpoint("gold", AUTH), trigger={"processingTime": "1 second"}
    )
    try:
        with pytest.raises(RuntimeError):
            refresh_gold(spark, _auth(spark, [("b", "12:00:30")]), AUTH, lake.gold(AUTH))
    finally:
        live.stop()
    summary = refresh_gold(spark, _auth(spark, [("b", "12:00:30")]), AUTH, lake.gold(AUTH)).first()
    assert (summary["gold_rows"], summary["count_total"], summary["events"]) == (5, 5, 1)


def test_empty_micro_batch_writes_nothing(spark, scratch):
    from vigil.sources.sinks import table_exists
    from vigil.streaming.layers import GoldSnapshotWriter

    writer = GoldSnapshotWriter(AUTH, f"{scratch}/gold", ServingSink(path=f"{scratch}/serving"))
    empty = gold_table(_auth(spark, []), AUTH)
    writer(empty, 0)
    assert not table_exists(spark, f"{scratch}/gold")
    assert not table_exists(spark, f"{scratch}/serving/{AUTH.serving_table}")
    writer(gold_table(_auth(spark, [("a", "12:00:30")]), AUTH), 1)
    assert spark.read.parquet(f"{scratch}/gold").count() == 5


def test_service_stops_all_queries_when_one_ends(spark, scratch):
    from vigil.streaming.layers import serve_until_any_stops

    source = f"{scratch}/in"
    spark.range(5).write.parquet(source)
    continuous = (
        spark.readStream.schema("id long").parquet(source).writeStream.format("noop")
        .option("checkpointLocation", f"{scratch}/c1").trigger(processingTime="1 second").start()
    )
    bounded = (
        spark.readStream.schema("id long").parquet(source).writeStream.format("noop")
        .option("checkpointLocation", f"{scratch}/c2").trigger(availableNow=True).start()
    )
    serve_until_any_stops(spark, [continuous, bounded])
    assert not continuous.isActive and not bounded.isActive


def test_bounded_state_modes_agree_with_batch_when_nothing_is_late(spark, sf001):
    from functools import reduce

    from pyspark.sql import DataFrame

    from vigil.plans.streams import common_shape, gold_append_mode, gold_update_mode
    from vigil.sources.tables import read_silver
    from vigil.topics import ALL_TOPICS

    batch = reduce(
        DataFrame.unionByName,
        [common_shape(gold_table(read_silver(spark, sf001, s), s), s) for s in ALL_TOPICS],
    )
    want = rows(batch)
    assert rows(gold_update_mode(spark, sf001)) == want
    appended = rows(gold_append_mode(spark, sf001))
    assert set(appended) <= set(want)
    assert len(appended) == len(set(appended))


def test_dropped_counts_are_those_of_rows_that_came_too_late(spark, scratch):
    from vigil.operators.histories import late_event_losses
    from vigil.streaming.modes import dropped_counts, start_gold_update

    # The first load moves the clock to 01:00, so windows that end by 00:50 are closed for the second.
    loads = [[0, 60], [1, 48, 61, None]]
    for loaded, minutes in enumerate(loads):
        events = [{"at": at, "loaded": loaded, "status": "failed", "source_ip": "a"} for at in minutes]
        silver(spark, AUTH, events).write.mode("append").parquet(f"{scratch}/silver")
        start_gold_update(spark, AUTH, f"{scratch}/silver", f"{scratch}/gold", f"{scratch}/state").awaitTermination()
    stored = spark.read.schema(AUTH.silver_schema).parquet(f"{scratch}/silver")
    found = dropped_counts(stored, read_gold(spark, AUTH, f"{scratch}/gold"), AUTH)
    # Each of the five dated events is in five windows; those of minute 0 to 3 began the day before.
    assert rows(found) == rows([(dt.date(2026, 3, 9), 4 + 3, 4, 3), (dt.date(2026, 3, 10), 1 + 2 + 15, 1 + 3 + 10, 4)])
    assert late_event_losses({AUTH: stored}).selectExpr("sum(lost)").first()[0] == 7
    nothing = dropped_counts(stored.limit(0), read_gold(spark, AUTH, f"{scratch}/none"), AUTH)
    assert nothing.count() == 0
