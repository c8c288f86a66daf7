"""Analyses that combine the three logs.

They all start from one union of narrow rows (detector or log type, address,
event time) and aggregate it once, instead of joining per-log results: one
shuffle, and a hot address is pre-aggregated on the map side like any other.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vigil.functions.buckets import MICROS_PER_MINUTE, floor_to, utc_date
from vigil.functions.event_time import event_time
from vigil.operators.detect import detector_events, sliding_window
from vigil.operators.report import peak_key
from vigil.session import checkpoint_root
from vigil.topics import ALL_TOPICS, AUTH, FIREWALL, GATEWAY, TopicSpec

# log2 of the HLL sketch's register count: 2^12 registers give a relative
# standard error of about 1.6% once the sketch leaves its exact small-set mode.
SKETCH_LG_K = 12


def all_detector_events(silvers: dict[str, DataFrame]) -> DataFrame:
    """Kept rows of the three detectors: ``detector, ip, event_time``.

    ``silvers`` maps a topic name to its typed table.
    """
    return reduce(DataFrame.unionByName, [detector_events(silvers[s.topic], s) for s in ALL_TOPICS])


def approx_distinct_sources(silvers: dict[str, DataFrame], lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Approximate distinct addresses per log and sliding 5-minute window.

    Every row counts, whatever its status; NULL addresses are not counted.
    Each task builds an HLL sketch per minute, and a window merges those of its
    five minutes, so a window's addresses are never collected in one place. The
    DataSketches HLL keeps small sets as hash coupons, which counts the
    many sparse windows essentially exactly, where a register-based
    estimate can merge two addresses into one.
    """
    parts = []
    for spec in ALL_TOPICS:
        rows = silvers[spec.topic].select(
            F.lit(spec.topic).alias("log_type"),
            F.col(spec.address).alias("address"),
            event_time("timestamp").alias("event_time"),
        )
        parts.append(rows.where(F.col("event_time").isNotNull() & F.col("address").isNotNull()))
    rows = reduce(DataFrame.unionByName, parts)
    minutes = rows.groupBy("log_type", floor_to("event_time", MICROS_PER_MINUTE).alias("minute")).agg(
        F.hll_sketch_agg("address", lg_k).alias("sketch")
    )
    counted = minutes.groupBy("log_type", sliding_window("minute").alias("window")).agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_sources")
    )
    return counted.select(
        "log_type",
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "distinct_sources",
    )


def _count_for(spec: TopicSpec) -> F.Column:
    return F.count_if(F.col("detector") == F.lit(spec.detector))


def multi_signal_ips(silvers: dict[str, DataFrame]) -> DataFrame:
    """Addresses flagged by at least two detectors in the same window.

    Counting each detector's kept rows per (window, address) equals summing
    its Gold counts over its other keys, so no Gold table is joined.
    """
    events = all_detector_events(silvers).where(F.col("ip").isNotNull())
    counts = events.groupBy(sliding_window("event_time").alias("window"), "ip").agg(
        _count_for(AUTH).alias("failed_attempts"),
        _count_for(FIREWALL).alias("blocked_connections"),
        _count_for(GATEWAY).alias("error_count"),
    )
    signals = (
        (F.col("failed_attempts") > 0).cast("int")
        + (F.col("blocked_connections") > 0).cast("int")
        + (F.col("error_count") > 0).cast("int")
    )
    return (
        counts.withColumn("signals", signals)
        .where(F.col("signals") >= 2)
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "ip",
            "failed_attempts",
            "blocked_connections",
            "error_count",
            "signals",
        )
    )


def ip_cross_topic_profile(silvers: dict[str, DataFrame]) -> DataFrame:
    """Per address: failed logins, blocked connections and API errors over
    the whole input, with first and last sighting."""
    events = all_detector_events(silvers).where(F.col("ip").isNotNull())
    return events.groupBy("ip").agg(
        _count_for(AUTH).alias("failed_logins"),
        _count_for(FIREWALL).alias("blocked_connections"),
        _count_for(GATEWAY).alias("api_errors"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
    )


def top_offenders_by_total(silvers: dict[str, DataFrame], top: int = 10) -> DataFrame:
    """Per detector, the ``top`` addresses by kept rows, with their busiest
    5-minute window (all second keys together).

    Each detector's ranking is a distributed top-k. Peak windows are then
    computed only for the winners: the winner list is at most
    ``top`` x 3 rows, a size fixed by the parameter, so it is broadcast.
    It is checkpointed once, as both the broadcast and the final ranking
    read it.
    """
    events = all_detector_events(silvers).where(F.col("ip").isNotNull())
    totals = events.groupBy("detector", "ip").agg(F.count(F.lit(1)).alias("events"))
    order = [F.col("events").desc(), F.col("ip").asc()]
    winners = reduce(
        DataFrame.unionByName,
        [totals.where(F.col("detector") == F.lit(s.detector)).orderBy(*order).limit(top) for s in ALL_TOPICS],
    )
    checkpoint_root(winners.sparkSession)
    winners = winners.checkpoint(eager=True)
    winner_keys = F.broadcast(winners.select("detector", "ip"))
    peaks = (
        events.join(winner_keys, ["detector", "ip"])
        .groupBy("detector", "ip", sliding_window("event_time").alias("window"))
        .agg(F.count(F.lit(1)).alias("in_window"))
        .groupBy("detector", "ip")
        .agg(F.max("in_window").alias("peak_window"))
    )
    ranked = winners.join(peaks, ["detector", "ip"]).withColumn(
        "rank", F.row_number().over(Window.partitionBy("detector").orderBy(*order))
    )
    return ranked.select("detector", F.col("rank").cast("int"), "ip", "events", "peak_window")


def report_by_event_date(silvers: dict[str, DataFrame]) -> DataFrame:
    """Per UTC day of event time and log type: kept detector rows and the
    address with most of them that day (ties to the smallest address, NULL
    last). Rows with a NULL address count and can win."""
    parts = []
    for spec in ALL_TOPICS:
        parts.append(
            detector_events(silvers[spec.topic], spec).select(
                F.lit(spec.topic).alias("log_type"), "ip", utc_date("event_time").alias("report_date")
            )
        )
    rows = reduce(DataFrame.unionByName, parts)
    per_ip = rows.groupBy("log_type", "report_date", "ip").agg(F.count(F.lit(1)).alias("n"))
    per_day = per_ip.groupBy("log_type", "report_date").agg(
        F.sum("n").alias("events"), F.min(peak_key(F.col("n"), F.col("ip"))).alias("peak")
    )
    return per_day.select(
        "report_date",
        "log_type",
        F.col("events").cast("long"),
        F.col("peak.ip").alias("top_ip"),
        (-F.col("peak.neg_count")).cast("long").alias("top_ip_events"),
    )
