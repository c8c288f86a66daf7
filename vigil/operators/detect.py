"""Sliding-window detectors (the Gold layer).

Each detector keeps the rows its topic flags (failed logins, blocked
connections, HTTP errors), places every row with an event time in the five
5-minute windows that start on a whole minute and contain it, and counts rows
per (window, keys). There is no threshold: a count of one is reported.

Plan shape: the filter reaches the Parquet scan, ``window`` expands each row
five times inside the same codegen stage, and the count runs as a partial
aggregate before the only shuffle. A hot address therefore collapses to one
row per window per map task before anything moves over the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.functions.event_time import event_time
from vigil.topics import WINDOW_DURATION, WINDOW_SLIDE, TopicSpec


def detector_rows(silver: DataFrame, spec: TopicSpec) -> DataFrame:
    """The rows a topic's detector counts, with ``event_time`` added.

    Rows whose event time is missing or unparseable are dropped here, as they
    would fall in no window anyway.
    """
    return (
        silver.where(spec.flag())
        .withColumn("event_time", event_time("timestamp"))
        .where(F.col("event_time").isNotNull())
    )


def sliding_window(ts: Column | str = "event_time") -> Column:
    return F.window(ts, WINDOW_DURATION, WINDOW_SLIDE)


def windowed_counts(rows: DataFrame, spec: TopicSpec, lateness: str | None = None) -> DataFrame:
    """Count ``rows`` per sliding window and the topic's keys.

    ``lateness`` declares an event-time watermark (streaming only). Output
    columns are ``window_start, window_end, <keys>, <count column>``.
    """
    if lateness:
        rows = rows.withWatermark("event_time", lateness)
    counted = rows.groupBy(sliding_window("event_time").alias("window"), *spec.keys).agg(
        F.count(F.lit(1)).alias(spec.count_column)
    )
    return counted.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *spec.keys,
        spec.count_column,
    )


def gold_table(silver: DataFrame, spec: TopicSpec) -> DataFrame:
    """The whole Gold detector table for a typed log table, in batch."""
    return windowed_counts(detector_rows(silver, spec), spec)


def detector_events(silver: DataFrame, spec: TopicSpec, address: str = "ip") -> DataFrame:
    """Kept detector rows reduced to ``detector, <address>, event_time``.

    The common shape for queries that combine the three detectors.
    """
    return detector_rows(silver, spec).select(
        F.lit(spec.detector).alias("detector"),
        F.col(spec.address).alias(address),
        "event_time",
    )
