"""The three security-log topics and everything that differs between them.

A topic is described once, here, by a frozen :class:`TopicSpec`. Every job in
the package (ingest, detect, report, upkeep) takes a spec instead of branching
on the topic name, so adding a log type means adding one spec.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Sliding detector window: 5 minutes long, starting every minute.
WINDOW_DURATION = "5 minutes"
WINDOW_SLIDE = "1 minute"
WINDOW_SECONDS = 300
SLIDE_SECONDS = 60

# Retention used by the daily clean-up of unreferenced table files.
VACUUM_RETENTION_HOURS = 168

# Lineage columns that Silver keeps in front of the parsed payload.
LINEAGE_FIELDS = [
    StructField("kafka_timestamp", TimestampType(), True),
    StructField("ingestion_timestamp", TimestampType(), True),
]

# Payload fields of each topic, in Silver column order.
AUTH_PAYLOAD = StructType(
    [
        StructField("timestamp", StringType(), True),
        StructField("event_type", StringType(), True),
        StructField("source_ip", StringType(), True),
        StructField("username", StringType(), True),
        StructField("status", StringType(), True),
        StructField("port", IntegerType(), True),
        StructField("message", StringType(), True),
    ]
)

FIREWALL_PAYLOAD = StructType(
    [
        StructField("timestamp", StringType(), True),
        StructField("event_type", StringType(), True),
        StructField("traffic_class", StringType(), True),
        StructField("action", StringType(), True),
        StructField("source_ip", StringType(), True),
        StructField("source_port", IntegerType(), True),
        StructField("destination_ip", StringType(), True),
        StructField("destination_port", IntegerType(), True),
        StructField("protocol", StringType(), True),
        StructField("threat_level", StringType(), True),
        StructField("bytes_transferred", LongType(), True),
        StructField("rule_name", StringType(), True),
        StructField("firewall_id", StringType(), True),
    ]
)

GATEWAY_PAYLOAD = StructType(
    [
        StructField("timestamp", StringType(), True),
        StructField("event_type", StringType(), True),
        StructField("method", StringType(), True),
        StructField("endpoint", StringType(), True),
        StructField("status", IntegerType(), True),
        StructField("client_ip", StringType(), True),
        StructField("username", StringType(), True),
        StructField("response_time_ms", IntegerType(), True),
        StructField("user_agent", StringType(), True),
        StructField("request_id", StringType(), True),
    ]
)


@dataclass(frozen=True)
class TopicSpec:
    """How one log topic is ingested, detected on and reported.

    ``flag`` builds the detector's row filter; ``keys`` are the Gold grouping
    columns after the window, the first of which is the offending address.
    """

    topic: str
    table: str
    payload: StructType
    detector: str
    flag: Callable[[], Column]
    keys: tuple[str, ...]
    count_column: str
    lateness: str
    serving_table: str
    total_column: str
    report_table: str

    @property
    def address(self) -> str:
        return self.keys[0]

    @property
    def silver_schema(self) -> StructType:
        return StructType(LINEAGE_FIELDS + list(self.payload.fields))

    @property
    def payload_columns(self) -> list[str]:
        return [f.name for f in self.payload.fields]

    @property
    def gold_columns(self) -> list[str]:
        return ["window_start", "window_end", *self.keys, self.count_column]


AUTH = TopicSpec(
    topic="auth_logs",
    table="auth_logs",
    payload=AUTH_PAYLOAD,
    detector="brute_force",
    flag=lambda: F.col("status") == F.lit("failed"),
    keys=("source_ip",),
    count_column="failed_attempts",
    lateness="10 minutes",
    serving_table="auth_realtime_metrics",
    total_column="total_attempts",
    report_table="daily_auth",
)

FIREWALL = TopicSpec(
    topic="firewall_events",
    table="firewall_logs",
    payload=FIREWALL_PAYLOAD,
    detector="firewall_blocked",
    flag=lambda: F.col("action") == F.lit("blocked"),
    keys=("source_ip", "threat_level"),
    count_column="blocked_connections",
    lateness="5 minutes",
    serving_table="firewall_realtime_metrics",
    total_column="total_blocks",
    report_table="daily_firewall",
)

GATEWAY = TopicSpec(
    topic="api_gateway_logs",
    table="gateway_logs",
    payload=GATEWAY_PAYLOAD,
    detector="api_error",
    flag=lambda: F.col("status") >= F.lit(400),
    keys=("client_ip", "endpoint"),
    count_column="error_count",
    lateness="5 minutes",
    serving_table="api_realtime_metrics",
    total_column="total_errors",
    report_table="daily_api",
)

ALL_TOPICS: tuple[TopicSpec, ...] = (AUTH, FIREWALL, GATEWAY)

BY_TOPIC = {spec.topic: spec for spec in ALL_TOPICS}
BY_DETECTOR = {spec.detector: spec for spec in ALL_TOPICS}


def spec_for(name: str) -> TopicSpec:
    """Look a spec up by topic name, typed-table name or detector name."""
    for spec in ALL_TOPICS:
        if name in (spec.topic, spec.table, spec.detector):
            return spec
    raise KeyError(f"unknown log topic: {name!r}")
