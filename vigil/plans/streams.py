"""Streaming Gold jobs over the typed log tables.

The typed tables are read as file streams (``maxFilesPerTrigger`` bounds each
micro-batch); each job writes its tables under a fresh folder in the shared
checkpoint area and returns what the tables hold when the stream has caught
up with its input.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.session import use_utc, work_dir
from vigil.sources.sinks import ServingSink
from vigil.sources.tables import table_glob
from vigil.streaming.layers import LakePaths, run_together, start_gold
from vigil.streaming.modes import read_gold, start_gold_append, start_gold_update
from vigil.topics import ALL_TOPICS, AUTH, FIREWALL, GATEWAY, TopicSpec

# Bound each micro-batch to this many new files: large enough that a backfill
# over a table of many files runs in few batches, small enough that one batch
# never has to hold a whole history.
SOURCE_OPTIONS = {"maxFilesPerTrigger": 1000}


def run_gold_stream(spark: SparkSession, tables_dir: str, spec: TopicSpec, lake: LakePaths) -> DataFrame:
    """Run one complete-mode Gold stream over a typed table to the end of its
    input; return the final Gold table."""
    query = start_gold(
        spark,
        spec,
        table_glob(tables_dir, spec.table),
        lake.gold(spec),
        lake.checkpoint("gold", spec),
        ServingSink(path=lake.serving),
        options=SOURCE_OPTIONS,
    )
    run_together(spark, [query])
    return read_gold(spark, spec, lake.gold(spec))


def gold_stream_brute_force(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming brute-force detector; ends equal to the batch Gold table."""
    use_utc(spark)
    return run_gold_stream(spark, tables_dir, AUTH, LakePaths(work_dir(spark, "stream-auth")))


def gold_stream_firewall_blocked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming blocked-connection detector; ends equal to the batch Gold table."""
    use_utc(spark)
    return run_gold_stream(spark, tables_dir, FIREWALL, LakePaths(work_dir(spark, "stream-firewall")))


def gold_stream_api_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming API-error detector; ends equal to the batch Gold table."""
    use_utc(spark)
    return run_gold_stream(spark, tables_dir, GATEWAY, LakePaths(work_dir(spark, "stream-api")))


def common_shape(gold: DataFrame, spec: TopicSpec) -> DataFrame:
    """Gold rows of any detector as ``detector, window_start, window_end, ip,
    detail, events`` (``detail`` is the second key, when there is one)."""
    detail = F.col(spec.keys[1]) if len(spec.keys) > 1 else F.lit(None).cast("string")
    return gold.select(
        F.lit(spec.detector).alias("detector"),
        "window_start",
        "window_end",
        F.col(spec.address).alias("ip"),
        detail.alias("detail"),
        F.col(spec.count_column).alias("events"),
        *[c for c in gold.columns if c == "batch_id"],
    )


def _serve(spark: SparkSession, tables_dir: str, lake: LakePaths) -> DataFrame:
    serving = ServingSink(path=lake.serving)
    queries = [
        start_gold(
            spark,
            spec,
            table_glob(tables_dir, spec.table),
            lake.gold(spec),
            lake.checkpoint("gold", spec),
            serving,
            options=SOURCE_OPTIONS,
        )
        for spec in ALL_TOPICS
    ]
    run_together(spark, queries)
    return reduce(DataFrame.unionByName, [common_shape(serving.read(spark, spec), spec) for spec in ALL_TOPICS])


def gold_serving_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the three Gold streams, appending every non-empty micro-batch's
    full snapshot to the serving tables; return the serving rows."""
    use_utc(spark)
    return _serve(spark, tables_dir, LakePaths(work_dir(spark, "serving")))


def serving_latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a dashboard shows: the newest snapshot of each serving table after
    the Gold streams caught up (equal to the batch Gold tables)."""
    use_utc(spark)
    lake = LakePaths(work_dir(spark, "serving"))
    _serve(spark, tables_dir, lake)
    serving = ServingSink(path=lake.serving)
    newest = [common_shape(serving.read_newest(spark, spec), spec) for spec in ALL_TOPICS]
    return reduce(DataFrame.unionByName, newest).drop("batch_id")


def gold_append_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the three detectors in append mode (bounded state); return the
    windows emitted as final."""
    use_utc(spark)
    lake = LakePaths(work_dir(spark, "append"))
    queries = [
        start_gold_append(
            spark, spec, table_glob(tables_dir, spec.table), lake.gold(spec), lake.checkpoint("gold", spec),
            options=SOURCE_OPTIONS,
        )
        for spec in ALL_TOPICS
    ]
    run_together(spark, queries)
    return reduce(DataFrame.unionByName, [common_shape(read_gold(spark, s, lake.gold(s)), s) for s in ALL_TOPICS])


def gold_update_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the three detectors in update mode (bounded state), upserting
    changed windows into Gold; return the Gold tables."""
    use_utc(spark)
    lake = LakePaths(work_dir(spark, "update"))
    queries = [
        start_gold_update(
            spark, spec, table_glob(tables_dir, spec.table), lake.gold(spec), lake.checkpoint("gold", spec),
            options=SOURCE_OPTIONS,
        )
        for spec in ALL_TOPICS
    ]
    run_together(spark, queries)
    return reduce(DataFrame.unionByName, [common_shape(read_gold(spark, s, lake.gold(s)), s) for s in ALL_TOPICS])
