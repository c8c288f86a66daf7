"""Analyses that compare each event with what came before it.

What came before is found in two steps, within a day and over the days before, so no
task sorts the whole history of a busy user, address or log.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.buckets import MICROS_PER_DAY, MICROS_PER_MINUTE, bucket_index, floor_to, utc_hour
from vigil.functions.event_time import event_time
from vigil.operators.detect import detector_rows, gold_table
from vigil.topics import SLIDE_SECONDS, WINDOW_SECONDS, TopicSpec

WINDOWS = WINDOW_SECONDS // SLIDE_SECONDS  # that an event falls into


def with_largest_before(table: DataFrame, keys: list[str], at: str, value: str, name: str) -> DataFrame:
    """``table`` with the largest ``value`` among the rows of the same ``keys`` whose
    ``at`` is smaller, as column ``name``; NULL if there is none. Keys must not be NULL."""
    day = bucket_index(at, MICROS_PER_DAY)
    dated = table.withColumn("day_", day)
    same_day = Window.partitionBy(*keys, "day_").orderBy(F.unix_micros(at)).rangeBetween(Window.unboundedPreceding, -1)
    days_before = Window.partitionBy(*keys).orderBy("day_").rowsBetween(Window.unboundedPreceding, -1)  # a row a day
    days = dated.groupBy(*keys, "day_").agg(F.max(value).alias("of_day_"))
    days = days.select(*keys, "day_", F.max("of_day_").over(days_before).alias("earlier_"))
    return (
        dated.withColumn("today_", F.max(value).over(same_day))
        .join(days, [*keys, "day_"])
        .select(*table.columns, F.greatest("today_", "earlier_").alias(name))
    )


def _minutes(text: str) -> int:
    return int(text.split()[0])


def late_event_losses(silvers: dict[TopicSpec, DataFrame]) -> DataFrame:
    """Per log and UTC hour of event time: the detector's events, those that would come too
    late for some of their windows if only open windows were kept, and the window counts
    kept and lost.

    A window closes when a row's event time has passed its end by the log's allowance; the
    rows of one load see the clock as the loads before left it.
    """
    minutes = [
        detector_rows(silver, spec)
        .groupBy(
            F.lit(spec.topic).alias("log_type"),
            "ingestion_timestamp",
            floor_to("event_time", MICROS_PER_MINUTE).alias("minute"),
            F.lit(_minutes(spec.lateness)).alias("allowance"),
        )
        .agg(F.count(F.lit(1)).alias("n"), F.max("event_time").alias("latest"))
        for spec, silver in silvers.items()
    ]
    minutes = reduce(DataFrame.unionByName, minutes)
    loads = minutes.groupBy("log_type", "ingestion_timestamp").agg(F.max("latest").alias("latest"))
    clocks = with_largest_before(loads, ["log_type"], "ingestion_timestamp", "latest", "clock").drop("latest")
    # The windows end at each of the next five minutes.
    past = F.unix_micros("clock") - F.col("allowance") * MICROS_PER_MINUTE - F.unix_micros("minute")
    closed = F.greatest(F.lit(0), F.least(F.lit(WINDOWS), F.floor(F.coalesce(past, F.lit(0)) / MICROS_PER_MINUTE)))
    judged = minutes.join(clocks, ["log_type", "ingestion_timestamp"]).withColumn("closed", closed)
    return judged.groupBy("log_type", utc_hour("minute").alias("hour")).agg(
        F.sum("n").alias("events"),
        F.sum(F.when(F.col("closed") > 0, F.col("n")).otherwise(0)).alias("late_events"),
        F.sum(F.col("n") * (WINDOWS - F.col("closed"))).alias("counted"),
        F.sum(F.col("n") * F.col("closed")).alias("lost"),
    )


def new_address_logins(auth: DataFrame) -> DataFrame:
    """The first success of a username from each address after it had succeeded from another."""
    logins = auth.select("username", "source_ip", "status", event_time("timestamp").alias("at")).where(
        "username IS NOT NULL AND source_ip IS NOT NULL AND at IS NOT NULL"
    )
    successes = logins.where("status = 'success'")
    pairs = successes.groupBy("username", "source_ip").agg(F.min("at").alias("first_login"), F.count(F.lit(1)).alias("logins"))
    by_first = Window.partitionBy("username").orderBy("first_login")  # a row for each address
    news = pairs.withColumn("known_addresses", (F.rank().over(by_first) - 1).cast("long")).where("known_addresses > 0")
    times = with_largest_before(successes.select("username", "at").distinct(), ["username"], "at", "at", "previous_login")
    news = news.join(times.withColumnRenamed("at", "first_login"), ["username", "first_login"])
    failures = (
        logins.where("status = 'failed'")
        .join(news.select("username", "source_ip", "first_login"), ["username", "source_ip"])
        .where("at < first_login")
        .groupBy("username", "source_ip")
        .agg(F.count(F.lit(1)).alias("failed_before"))
    )
    return news.join(failures, ["username", "source_ip"], "left").select(
        "username",
        "source_ip",
        "first_login",
        "previous_login",
        "known_addresses",
        F.coalesce("failed_before", F.lit(0)).alias("failed_before"),
        "logins",
    )


def abnormal_sources(silvers: dict[TopicSpec, DataFrame], factor: float = 5) -> DataFrame:
    """Addresses with at least ``factor`` times the events in a window that addresses had on
    average in the windows of the 24 hours before it."""
    counts = [
        gold_table(silver, spec)
        .where(F.col(spec.address).isNotNull())
        .groupBy(F.lit(spec.detector).alias("detector"), "window_start", F.col(spec.address).alias("ip"))
        .agg(F.sum(spec.count_column).alias("events"))
        for spec, silver in silvers.items()
    ]
    events = reduce(DataFrame.unionByName, counts)
    # One row for each detector and minute, whatever the number of addresses.
    day_before = (
        Window.partitionBy("detector")
        .orderBy(F.unix_micros("window_start"))
        .rangeBetween(-MICROS_PER_DAY, -WINDOWS * MICROS_PER_MINUTE)
    )
    minutes = events.groupBy("detector", "window_start").agg(F.sum("events").alias("total"), F.count(F.lit(1)).alias("n"))
    usual = minutes.select(
        "detector", "window_start", F.sum("total").over(day_before).alias("total"), F.sum("n").over(day_before).alias("n")
    )
    return (
        events.join(usual, ["detector", "window_start"])
        .where(F.col("events") * F.col("n") >= F.lit(factor) * F.col("total"))
        .select("detector", "window_start", "ip", "events", (F.col("total") / F.col("n")).alias("usual"))
    )


def _seconds(later: Column | str, earlier: Column | str) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / 1e6


def beaconing_connections(firewall: DataFrame, min_connections: int = 4) -> DataFrame:
    """How regularly each source contacts each destination: the mean gap between connections
    in seconds, and its variation (0 for a timer)."""
    connections = (
        firewall.select("source_ip", "destination_ip", event_time("timestamp").alias("at"))
        .where("source_ip IS NOT NULL AND destination_ip IS NOT NULL AND at IS NOT NULL")
        .distinct()
    )
    pair = ["source_ip", "destination_ip"]
    gaps = with_largest_before(connections, pair, "at", "at", "previous").withColumn("gap", _seconds("at", "previous"))
    return (
        gaps.groupBy(*pair)
        .agg(
            F.count(F.lit(1)).alias("connections"),
            F.min("at").alias("first_seen"),
            F.max("at").alias("last_seen"),
            F.stddev_pop("gap").alias("spread"),
        )
        .where(F.col("connections") >= max(min_connections, 2))
        .withColumn("mean_gap", _seconds("last_seen", "first_seen") / (F.col("connections") - 1))
        .select(*pair, "connections", "first_seen", "last_seen", "mean_gap", (F.col("spread") / F.col("mean_gap")).alias("variation"))
    )
