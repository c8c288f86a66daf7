"""Incidents: runs of alerting Gold windows.

A Gold window alerts when its count reaches the detector's threshold.
Sliding windows overlap, so one attack raises many alerting windows in a
row; an incident merges the alerting windows of one address (and second
key) whose starts are consecutive minutes. This is a gaps-and-islands
grouping: ``minute index - row number`` is constant along a run. The window
function is partitioned by key and sorts only that key's alerting windows,
at most one per minute of the time span.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vigil.functions.buckets import MICROS_PER_MINUTE
from vigil.operators.detect import gold_table
from vigil.topics import ALL_TOPICS

# Counts per 5-minute window from which a Gold row raises an alert.
DEFAULT_THRESHOLDS = {"brute_force": 5, "firewall_blocked": 10, "api_error": 5}


def detector_incidents(silvers: dict[str, DataFrame], thresholds: dict[str, int] | None = None) -> DataFrame:
    """Incidents per detector: ``detector, ip, detail, incident_start,
    incident_end, windows, peak_events``.

    ``detail`` is the detector's second key (NULL for brute force). Keys
    compare exactly and NULL is its own key value.
    """
    limits = {**DEFAULT_THRESHOLDS, **(thresholds or {})}
    parts = []
    for spec in ALL_TOPICS:
        gold = gold_table(silvers[spec.topic], spec)
        detail = F.col(spec.keys[1]) if len(spec.keys) > 1 else F.lit(None).cast("string")
        parts.append(
            gold.where(F.col(spec.count_column) >= F.lit(limits[spec.detector])).select(
                F.lit(spec.detector).alias("detector"),
                F.col(spec.address).alias("ip"),
                detail.alias("detail"),
                "window_start",
                "window_end",
                F.col(spec.count_column).alias("events"),
            )
        )
    alerts = reduce(DataFrame.unionByName, parts)
    minute = F.floor(F.unix_micros("window_start") / F.lit(MICROS_PER_MINUTE)).cast("long")
    by_key = Window.partitionBy("detector", "ip", "detail").orderBy("window_start")
    islands = alerts.withColumn("island", minute - F.row_number().over(by_key))
    return islands.groupBy("detector", "ip", "detail", "island").agg(
        F.min("window_start").alias("incident_start"),
        F.max("window_end").alias("incident_end"),
        F.count(F.lit(1)).alias("windows"),
        F.max("events").alias("peak_events"),
    ).drop("island")
