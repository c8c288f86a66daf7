"""Data-quality measurements over raw records and typed tables.

Payload checks run on the JVM with Spark's JSON functions: a value is an
object when ``json_object_keys`` returns its keys and a strict parse (no
single quotes) accepts it; a field is mistyped when the typed parse flags the
record as corrupt. No payload leaves Spark's executors.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from vigil.functions.buckets import MICROS_PER_MINUTE, floor_to
from vigil.functions.event_time import event_time
from vigil.topics import ALL_TOPICS, TopicSpec

CORRUPT = "_corrupt_record"

# Event-time lateness buckets: label and [lower, upper) bound in seconds.
DELAY_BUCKETS = [
    ("negative", None, 0),
    ("0-1s", 0, 1),
    ("1s-1m", 1, 60),
    ("1m-5m", 60, 300),
    ("5m-10m", 300, 600),
    ("10m-1h", 600, 3600),
    ("1h+", 3600, None),
]


def timestamp_quality(silvers: dict[str, DataFrame]) -> DataFrame:
    """Per typed table: rows, NULL event-time texts, unparseable texts, parsed
    rows and the parsed time range."""
    parts = []
    for spec in ALL_TOPICS:
        df = silvers[spec.topic].select("timestamp", event_time("timestamp").alias("event_time"))
        parts.append(
            df.agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_if(F.col("timestamp").isNull()).alias("null_text"),
                F.count_if(F.col("timestamp").isNotNull() & F.col("event_time").isNull()).alias("unparseable"),
                F.count("event_time").alias("parsed"),
                F.min("event_time").alias("min_event_time"),
                F.max("event_time").alias("max_event_time"),
            ).select(F.lit(spec.topic).alias("log_type"), "*")
        )
    return reduce(DataFrame.unionByName, parts)


def _allowance_seconds(spec: TopicSpec) -> int:
    amount, unit = spec.lateness.split()
    return int(amount) * (60 if unit.startswith("minute") else 1)


def arrival_delay_histogram(silvers: dict[str, DataFrame]) -> DataFrame:
    """Rows per log and delay bucket (broker time minus event time), with
    whether the bucket lies wholly beyond the topic's lateness allowance.

    One conditional count per bucket in a single aggregate, then unpivoted,
    so every bucket is present even when empty.
    """
    parts = []
    for spec in ALL_TOPICS:
        df = silvers[spec.topic].select(
            ((F.unix_micros("kafka_timestamp") - F.unix_micros(event_time("timestamp"))) / F.lit(1_000_000)).alias(
                "delay"
            )
        ).where(F.col("delay").isNotNull())
        counts = []
        for label, lower, upper in DELAY_BUCKETS:
            cond = F.lit(True)
            if lower is not None:
                cond = cond & (F.col("delay") >= lower)
            if upper is not None:
                cond = cond & (F.col("delay") < upper)
            counts.append(F.count_if(cond).alias(label))
        allowance = _allowance_seconds(spec)
        stacked = df.agg(*counts).select(
            F.explode(
                F.array(
                    *[
                        F.struct(
                            F.lit(label).alias("bucket"),
                            F.col(f"`{label}`").alias("rows"),
                            F.lit(lower is not None and lower >= allowance).alias("beyond_allowance"),
                        )
                        for label, lower, _ in DELAY_BUCKETS
                    ]
                )
            ).alias("b")
        )
        parts.append(stacked.select(F.lit(spec.topic).alias("log_type"), "b.bucket", "b.rows", "b.beyond_allowance"))
    return reduce(DataFrame.unionByName, parts)


def duplicate_deliveries(silvers: dict[str, DataFrame]) -> DataFrame:
    """Per typed table: rows, distinct payloads, rows repeating a payload and
    exact copies of whole rows. NULLs compare equal, as in a GROUP BY.

    Payloads are compared by their SHA-256 digests, so no full-width row is shuffled.
    """
    parts = []
    for spec in ALL_TOPICS:
        # JSON leaves NULL fields out, so NULL and empty text give different digests.
        digest = F.unhex(F.sha2(F.to_json(F.struct(*spec.payload_columns)), 256)).alias("payload")
        df = silvers[spec.topic].select(digest, "kafka_timestamp", "ingestion_timestamp")
        whole = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
        per_payload = whole.groupBy("payload").agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("whole_rows"))
        totals = per_payload.agg(
            F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("rows"),
            F.count(F.lit(1)).alias("distinct_payloads"),
            F.coalesce(F.sum("whole_rows"), F.lit(0)).cast("long").alias("distinct_rows"),
        )
        parts.append(
            totals.select(
                F.lit(spec.topic).alias("log_type"),
                "rows",
                "distinct_payloads",
                (F.col("rows") - F.col("distinct_payloads")).alias("repeated_payloads"),
                (F.col("rows") - F.col("distinct_rows")).alias("exact_copies"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def first_deliveries(silver: DataFrame, spec: TopicSpec) -> DataFrame:
    """``silver`` with one row per distinct payload: its first delivery, by broker
    time and then load time.

    NULLs compare equal. Rows without any payload value come from unreadable
    records, which can't be told apart, so all of them stay.
    """
    payload = spec.payload_columns
    unreadable = F.coalesce(*[F.col(name).cast("string") for name in payload]).isNull()
    first = F.min(F.struct("kafka_timestamp", "ingestion_timestamp")).alias("first")
    cleaned = silver.where(~unreadable).groupBy(*payload).agg(first).select("first.*", *payload)
    return cleaned.select(*silver.columns).unionByName(silver.where(unreadable))


def ingestion_backlog(silvers: dict[str, DataFrame]) -> DataFrame:
    """Per log and UTC minute with any traffic: records that arrived at the broker,
    records loaded, and those still waiting at the minute's end.

    The running sum takes one row per log and minute, so its size depends on the
    time covered and not on the number of records.
    """
    logs = [
        silvers[spec.topic].select(F.lit(spec.topic).alias("log_type"), "kafka_timestamp", "ingestion_timestamp")
        for spec in ALL_TOPICS
    ]
    moves = reduce(DataFrame.unionByName, logs).select(
        "log_type",
        F.explode(
            F.array(
                F.struct(F.col("kafka_timestamp").alias("at"), F.lit(True).alias("arrival")),
                F.struct(F.col("ingestion_timestamp").alias("at"), F.lit(False).alias("arrival")),
            )
        ).alias("move"),
    )
    minutes = moves.groupBy("log_type", floor_to("move.at", MICROS_PER_MINUTE).alias("minute")).agg(
        F.count_if("move.arrival").alias("arrived"), F.count_if(~F.col("move.arrival")).alias("loaded")
    )
    so_far = Window.partitionBy("log_type").orderBy("minute")
    return minutes.withColumn("waiting", F.sum(F.col("arrived") - F.col("loaded")).over(so_far))


def _typed_parse(text: F.Column, spec: TopicSpec) -> F.Column:
    schema = StructType(list(spec.payload.fields) + [StructField(CORRUPT, StringType(), True)])
    return F.from_json(text, schema, {"columnNameOfCorruptRecord": CORRUPT})


def _is_one_json_value(text: F.Column) -> F.Column:
    """Whether the text is one valid JSON value with nothing after it. The parser
    stops at the end of a value, so the text is read as the first item of an array
    whose second item must then be found."""
    items = F.from_json(F.concat(F.lit("["), text, F.lit(',"end"]')), "array<string>", {"allowSingleQuotes": "false"})
    return F.coalesce(F.get(items, F.lit(1)) == F.lit("end"), F.lit(False))


def is_json_object(text: F.Column) -> F.Column:
    """Whether a payload is one JSON object and nothing else; false for NULL."""
    return F.json_object_keys(text).isNotNull() & _is_one_json_value(text)


def classify_payloads(records: DataFrame, spec: TopicSpec) -> DataFrame:
    """Add payload classification flags to one topic's broker records.

    ``not_object``: NULL, blank, not valid JSON (single quotes, raw control
    characters and text after the object included), or JSON other than an object. Among objects: ``missing_field`` lacks a
    schema field (exact name), ``extra_field`` has a field outside the schema,
    ``mistyped`` has a schema field whose value does not fit its type.
    """
    text = F.col("value").cast("string")
    keys = F.json_object_keys(text)
    is_object = keys.isNotNull() & _is_one_json_value(text)
    fields = F.array(*[F.lit(name) for name in spec.payload_columns])
    missing = is_object & (F.size(F.array_except(fields, keys)) > 0)
    extra = is_object & (F.size(F.array_except(keys, fields)) > 0)
    mistyped = is_object & _typed_parse(text, spec)[CORRUPT].isNotNull()
    flagged = records.select(
        "topic",
        (~is_object).alias("not_object"),
        missing.alias("missing_field"),
        extra.alias("extra_field"),
        mistyped.alias("mistyped"),
    )
    return flagged.withColumn(
        "clean", ~F.col("not_object") & ~F.col("missing_field") & ~F.col("extra_field") & ~F.col("mistyped")
    )


def payload_defects(records: DataFrame) -> DataFrame:
    """Per topic: records, non-objects, and objects with missing, extra or
    mistyped fields. Every topic has a row, even without records.

    Each topic is classified in its own pass over its own records, as each
    topic's Bronze table is read on its own; classifying the three schemas in
    one pass would put the parses inside conditional branches, where Spark
    cannot share them between the flags.
    """
    parts = []
    for spec in ALL_TOPICS:
        flagged = classify_payloads(records.where(F.col("topic") == F.lit(spec.topic)), spec)
        parts.append(
            flagged.agg(
                F.count(F.lit(1)).alias("records"),
                F.count_if("not_object").alias("not_object"),
                F.count_if("missing_field").alias("missing_field"),
                F.count_if("extra_field").alias("extra_field"),
                F.count_if("mistyped").alias("mistyped"),
                F.count_if("clean").alias("clean"),
            ).select(F.lit(spec.topic).alias("topic"), "*")
        )
    return reduce(DataFrame.unionByName, parts)


JSON_TYPES = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null", "OBJECT": "object", "ARRAY": "array"}


def payload_field_inventory(records: DataFrame) -> DataFrame:
    """Per topic, field and JSON type: the records that carry it, its first and last sighting,
    and whether the topic's typed table has a column for it.

    Only payloads that are JSON objects count, and only names at their top level. Of a name
    that an object repeats, the last value counts.
    """
    text = F.col("value").cast("string")
    # The last field first, so that a name's first place is that of its last value.
    fields = F.reverse(F.map_entries(F.from_json(text, "map<string,variant>")))
    found = records.where(is_json_object(text)).select("topic", "timestamp", fields.alias("fields"))
    last = F.filter("fields", lambda field, i: F.array_position(F.col("fields.key"), field["key"]) == i + 1)
    found = found.select("topic", "timestamp", F.explode(last).alias("field"))
    kind = F.regexp_extract(F.schema_of_variant("field.value"), "^[A-Z]+", 0)
    json_type = reduce(lambda so_far, item: so_far.when(kind == item[0], item[1]), JSON_TYPES.items(), F.when(F.lit(False), ""))
    known = [
        (F.col("topic") == spec.topic) & F.col("field").isin(list(spec.payload_columns)) for spec in ALL_TOPICS
    ]
    return (
        found.groupBy("topic", F.col("field.key").alias("field"), json_type.otherwise("number").alias("json_type"))
        .agg(F.count(F.lit(1)).alias("records"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"))
        .withColumn("in_schema", F.coalesce(reduce(lambda one, two: one | two, known), F.lit(False)))
    )


def quality_gate(records: DataFrame, max_bad_fraction: float = 0.01) -> DataFrame:
    """Pass/fail verdict per topic on malformed payloads.

    A topic fails when it has no records or its malformed share exceeds
    ``max_bad_fraction``. Objects with missing, extra or mistyped fields are
    not malformed.
    """
    defects = payload_defects(records)
    fraction = F.when(F.col("records") == 0, F.lit(0.0)).otherwise(
        F.col("not_object").cast("double") / F.col("records")
    )
    return defects.select(
        F.col("topic").alias("log_type"),
        F.col("records").alias("total"),
        F.col("not_object").alias("malformed"),
        fraction.alias("bad_fraction"),
    ).withColumn(
        "status",
        F.when((F.col("total") == 0) | (F.col("bad_fraction") > F.lit(max_bad_fraction)), F.lit("failed")).otherwise(
            F.lit("passed")
        ),
    )


def offset_continuity(records: DataFrame) -> DataFrame:
    """Per topic partition: offset range, records, missing offsets inside the
    range, the next offset to read, and the broker-time range."""
    summary = records.groupBy("topic", "partition").agg(
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("offset").alias("distinct_offsets"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
    )
    return summary.select(
        "topic",
        "partition",
        "min_offset",
        "max_offset",
        "records",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("distinct_offsets")).alias("missing"),
        (F.col("max_offset") + 1).alias("next_offset"),
        "first_time",
        "last_time",
    )
