"""Firewall analytics. Text keys are compared exactly; NULL is its own group.

All of these are single-pass grouped aggregates: partial aggregation before
the shuffle absorbs the one source address that sends a large share of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.functions.buckets import MICROS_PER_MINUTE, floor_to, utc_date
from vigil.functions.event_time import event_time


def _timed(df: DataFrame) -> DataFrame:
    return df.withColumn("event_time", event_time("timestamp")).where(F.col("event_time").isNotNull())


def port_scan_sources(firewall: DataFrame, window_minutes: int = 5) -> DataFrame:
    """Connections, distinct destination ports and hosts per source address
    and tumbling window; scanners touch many ports or hosts in one window."""
    rows = _timed(firewall)
    return rows.groupBy(
        floor_to("event_time", window_minutes * MICROS_PER_MINUTE).alias("window_start"), "source_ip"
    ).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("destination_port").alias("distinct_ports"),
        F.count_distinct("destination_ip").alias("distinct_hosts"),
    )


def firewall_bytes_by_source(firewall: DataFrame) -> DataFrame:
    """Events and bytes per source address and action over the whole log."""
    return firewall.groupBy("source_ip", "action").agg(
        F.count(F.lit(1)).alias("events"),
        F.coalesce(F.sum("bytes_transferred"), F.lit(0)).cast("long").alias("bytes"),
        F.max("bytes_transferred").alias("max_bytes"),
    )


def threat_action_mix(firewall: DataFrame) -> DataFrame:
    """Daily events and distinct sources by threat level and action."""
    rows = _timed(firewall)
    return rows.groupBy(utc_date("event_time").alias("day"), "threat_level", "action").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("source_ip").alias("sources")
    )


def firewall_rule_hits(firewall: DataFrame) -> DataFrame:
    """Blocked connections, distinct blocked sources and first/last event time
    per firewall and rule."""
    blocked = firewall.where(F.col("action") == F.lit("blocked")).withColumn("event_time", event_time("timestamp"))
    return blocked.groupBy("firewall_id", "rule_name").agg(
        F.count(F.lit(1)).alias("blocked"),
        F.count_distinct("source_ip").alias("sources"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
    )


def heavy_hitter_sources(firewall: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` source addresses by event count.

    One aggregation pass (partial counts per map task, then a shuffle of at
    most one row per address per task) and a distributed top-k; the counts
    are exact, so they meet any approximation bound.
    """
    counts = (
        firewall.where(F.col("source_ip").isNotNull())
        .groupBy("source_ip")
        .agg(F.count(F.lit(1)).alias("est_events"))
    )
    return counts.orderBy(F.col("est_events").desc(), F.col("source_ip").asc()).limit(top)
