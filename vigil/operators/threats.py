"""Addresses of the logs held against a feed of listed networks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.functions.event_time import event_time
from vigil.operators.components import stored
from vigil.operators.detect import detector_events
from vigil.topics import ALL_TOPICS

OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
ADDRESS = rf"{OCTET}(?:\.{OCTET}){{3}}"
IS_ADDRESS = rf"\A{ADDRESS}\z"
IS_NETWORK = rf"\A{ADDRESS}(?:/(?:3[0-2]|[12]?\d))?\z"


def _number(address: Column) -> Column:
    """A dotted IPv4 address as a number from 0 to 2^32 - 1."""
    parts = F.split(address, r"\.")
    return reduce(lambda high, i: high * 256 + parts[i].cast("long"), range(1, 4), parts[0].cast("long"))


def _first_bits(number: Column, length: Column) -> Column:
    return F.call_function("shiftright", number, (F.lit(32) - length).cast("int"))


def listed_addresses(addresses: DataFrame, feed: DataFrame) -> DataFrame:
    """``(ip, entries)`` for every address of ``addresses(ip)`` that a network holds.

    ``entries`` are the feed's entries for those networks, the most specific
    first, then by ``indicator_id``. An address meets its networks by equality:
    it looks for its prefix of each length that the feed has. Text that is no
    IPv4 address or network matches nothing.
    """
    parts = F.split("network", "/")
    networks = (
        feed.where(F.col("network").rlike(IS_NETWORK))
        .withColumn("length", F.coalesce(F.get(parts, F.lit(1)).cast("int"), F.lit(32)))
        .withColumn("prefix", _first_bits(_number(parts[0]), F.col("length")))
    )
    lengths = [row.length for row in networks.select("length").distinct().collect()]  # 33 at most
    prefixes = (
        addresses.where(F.col("ip").rlike(IS_ADDRESS))
        .distinct()
        .withColumn("length", F.explode(F.array(*map(F.lit, lengths)).cast("array<int>")))
        .withColumn("prefix", _first_bits(_number(F.col("ip")), F.col("length")))
    )
    entry = F.struct(
        (-F.col("length")).alias("order"), "indicator_id", "network", "category", "listed_at", "delisted_at"
    )
    matches = prefixes.join(networks, ["length", "prefix"])
    return matches.groupBy("ip").agg(F.array_sort(F.collect_list(entry)).alias("entries"))


def threat_feed_matches(silvers: dict[str, DataFrame], feed: DataFrame) -> DataFrame:
    """Events, first and last sighting per log, address and feed entry.

    An event counts for one entry at most: the most specific one in force at
    its event time (from ``listed_at`` until just before ``delisted_at``), and
    among equals the one with the smallest ``indicator_id``.

    The feed is matched to the distinct addresses first. Their entries are
    stored, so that the join with the events reads two plain tables and Spark
    can split it where one address has very many events.
    """
    logs = [
        silvers[spec.topic].select(F.lit(spec.topic).alias("log_type"), F.col(spec.address).alias("ip"), "timestamp")
        for spec in ALL_TOPICS
    ]
    events = reduce(DataFrame.unionByName, logs)
    listed = stored(listed_addresses(events.select("ip"), feed))
    sightings = events.select("log_type", "ip", event_time("timestamp").alias("event_time")).where("event_time IS NOT NULL")
    in_force = F.filter(
        "entries",
        lambda e: (e["listed_at"] <= F.col("event_time"))
        & (e["delisted_at"].isNull() | (F.col("event_time") < e["delisted_at"])),
    )
    matched = sightings.join(listed, "ip").select("log_type", "ip", "event_time", F.get(in_force, F.lit(0)).alias("entry"))
    return (
        matched.where(F.col("entry").isNotNull())
        .groupBy("log_type", "ip", "entry.indicator_id", "entry.network", "entry.category")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
        )
    )


def _dotted(number: Column) -> Column:
    """The dotted form of a number from 0 to 2^32 - 1."""
    parts = [F.call_function("shiftright", number, F.lit(8 * i)).bitwiseAND(F.lit(255)).cast("string") for i in (3, 2, 1, 0)]
    return F.concat_ws(".", *parts)


def blocklist_networks(silvers: dict[str, DataFrame], min_events: int = 10, min_length: int = 24) -> DataFrame:
    """Networks that hold only addresses with at least ``min_events`` detector events.

    Among the networks of ``min_length`` bits or more around an offender, the largest one
    without any other address seen in the logs is its block. Offenders of one block share a
    row, which names the smallest network that holds them all. Addresses meet networks by
    equal first bits, so no two addresses are ever compared.
    """
    seen = reduce(DataFrame.unionByName, [silvers[spec.topic].select(F.col(spec.address).alias("ip")) for spec in ALL_TOPICS])
    events = reduce(DataFrame.unionByName, [detector_events(silvers[spec.topic], spec) for spec in ALL_TOPICS])
    counts = events.groupBy("ip").agg(F.count(F.lit(1)).alias("events"), F.max("event_time").alias("last_seen"))
    addresses = stored(
        seen.where(F.col("ip").rlike(IS_ADDRESS))
        .distinct()
        .join(counts, "ip", "left")
        .select(_number(F.col("ip")).alias("number"), F.coalesce("events", F.lit(0)).alias("events"), "last_seen")
    )
    networks = addresses.withColumn("length", F.explode(F.sequence(F.lit(min_length), F.lit(32)))).withColumn(
        "prefix", _first_bits(F.col("number"), F.col("length"))
    )
    offends = F.col("events") >= min_events
    shared = networks.where(~offends).select("length", "prefix").distinct()
    blocks = (
        networks.where(offends)
        .join(shared, ["length", "prefix"], "left_anti")
        .groupBy("number", "events", "last_seen")
        .agg(F.min(F.struct("length", "prefix")).alias("block"))
    )
    found = blocks.groupBy("block").agg(
        F.min("number").alias("lowest"),
        F.max("number").alias("highest"),
        F.count(F.lit(1)).alias("offenders"),
        F.sum("events").alias("events"),
        F.max("last_seen").alias("last_seen"),
    )
    differing = F.col("lowest").bitwiseXOR(F.col("highest"))
    n_bits = F.when(differing == 0, 0).otherwise(F.length(F.bin(differing)))
    begin = F.call_function("shiftleft", F.call_function("shiftright", F.col("lowest"), n_bits), n_bits)
    network = F.concat(_dotted(begin), F.lit("/"), (32 - n_bits).cast("string"))
    return found.select(network.alias("network"), "offenders", "events", "last_seen")
