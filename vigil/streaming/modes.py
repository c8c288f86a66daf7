"""Gold detectors with bounded state.

Complete mode keeps every window ever seen and rewrites the whole result each
micro-batch; its state grows without end. The two modes here drop a window's
state once the event-time watermark (latest event time minus the topic's
lateness allowance) passes the window's end, and rows arriving for a dropped
window are discarded. Each needs a sink that matches what it emits:

* append: each window is emitted once, when final, and appended to a
  Parquet Gold table (exactly once through the sink's file log).
* update: every micro-batch emits the windows whose counts changed; they are
  upserted into the Gold table by (window, keys). The table is partitioned by
  the window's UTC date, so an upsert rewrites only the dates it touches.

Pairing these modes with the snapshot-overwrite sink would lose data, so the
functions here fix the sink to the mode.

A third way keeps no state at all: each micro-batch's counts are added to the stored
Gold table. Late rows count in full, however late, and as nothing is tied to the number
of shuffle partitions, a stream can continue with more of them than it began with.

``dropped_counts`` measures what the first two modes have discarded.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vigil.functions.buckets import utc_date
from vigil.operators.detect import detector_rows, sliding_window, windowed_counts
from vigil.operators.gold_refresh import add_to_gold
from vigil.sources.filesets import FileSet
from vigil.sources.sinks import table_exists
from vigil.streaming.layers import AVAILABLE_NOW, gold_stream_query_name, silver_stream
from vigil.topics import TopicSpec

PARTITION = "window_date"


def start_gold_append(
    spark: SparkSession,
    spec: TopicSpec,
    silver_path: str,
    gold_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    options: dict | None = None,
) -> StreamingQuery:
    """Append each window's final count once the watermark passes it."""
    counts = windowed_counts(detector_rows(silver_stream(spark, spec, silver_path, options), spec), spec, spec.lateness)
    return (
        counts.writeStream.outputMode("append")
        .format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start(gold_path)
    )


def start_gold_added(
    spark: SparkSession,
    spec: TopicSpec,
    silver_path: str,
    gold: FileSet,
    checkpoint: str,
    trigger: dict | None = None,
    options: dict | None = None,
) -> StreamingQuery:
    """Add each micro-batch's window counts to the stored Gold table. A batch that is
    replayed after a failure finds its number in the table's notes and is not counted twice."""

    def add(batch: DataFrame, batch_id: int) -> None:
        add_to_gold(gold, batch, spec, {"batch_id": batch_id}, {"batch_id": batch_id - 1 if batch_id else None})

    return (
        silver_stream(spark, spec, silver_path, options, gold.format)
        .writeStream.foreachBatch(add)
        .option("checkpointLocation", checkpoint)
        .queryName(gold_stream_query_name(gold.path))
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )


class GoldUpsertWriter:
    """``foreachBatch`` target that upserts changed window counts.

    The batch's rows replace Gold rows with the same (window_start, keys);
    keys compare NULL-safely. Only the window dates present in the batch are
    read and rewritten. The merged partitions are staged under the table's
    ``_staging`` folder (ignored by readers) before replacing the live ones,
    because a job cannot overwrite files it is still reading.
    """

    def __init__(self, spec: TopicSpec, gold_path: str):
        self.spec = spec
        self.gold_path = gold_path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.withColumn(PARTITION, utc_date("window_start")).persist()
        try:
            if batch.isEmpty():
                return
            merged = batch
            if table_exists(spark, self.gold_path):
                # The dates one micro-batch touches are a handful.
                dates = [r[0] for r in batch.select(PARTITION).distinct().collect()]
                current = spark.read.parquet(self.gold_path).where(F.col(PARTITION).isin(dates))
                key_cols = ["window_start", *self.spec.keys]
                keys = batch.select(*[F.col(c).alias(f"_k_{c}") for c in key_cols])
                match = reduce(lambda a, b: a & b, [current[c].eqNullSafe(keys[f"_k_{c}"]) for c in key_cols])
                kept = current.join(keys, match, "left_anti")
                merged = kept.unionByName(batch.select(*current.columns))
            staging = f"{self.gold_path}/_staging/batch-{batch_id}-{uuid.uuid4().hex[:12]}"
            merged.write.mode("errorifexists").parquet(staging)
            (
                spark.read.parquet(staging)
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy(PARTITION)
                .parquet(self.gold_path)
            )
        finally:
            batch.unpersist()


def start_gold_update(
    spark: SparkSession,
    spec: TopicSpec,
    silver_path: str,
    gold_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    options: dict | None = None,
) -> StreamingQuery:
    """Upsert changed window counts into the Gold table each micro-batch."""
    counts = windowed_counts(detector_rows(silver_stream(spark, spec, silver_path, options), spec), spec, spec.lateness)
    return (
        counts.writeStream.outputMode("update")
        .foreachBatch(GoldUpsertWriter(spec, gold_path))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )


def read_gold(spark: SparkSession, spec: TopicSpec, gold_path: str) -> DataFrame:
    """A Gold table's detector columns; empty when no batch wrote it yet."""
    if not table_exists(spark, gold_path):
        schema = (
            "window_start timestamp, window_end timestamp, "
            + ", ".join(f"{k} string" for k in spec.keys)
            + f", {spec.count_column} bigint"
        )
        return spark.createDataFrame([], schema)
    return spark.read.parquet(gold_path).select(*spec.gold_columns)


def dropped_counts(silver: DataFrame, gold: DataFrame, spec: TopicSpec) -> DataFrame:
    """Per UTC date of the windows' start: the window counts that ``silver`` makes up
    (``expected``), those in ``gold`` (``counted``) and those missing there (``dropped``).

    Once a stream in update mode has read all of ``silver``, the missing ones are those it
    discarded as too late; in append mode they include windows that are still open.
    Both tables shrink to a row per date in each task before the shuffle.
    """
    windows = detector_rows(silver, spec).select(sliding_window().alias("window"))
    expected = windows.groupBy(utc_date("window.start").alias(PARTITION)).agg(F.count(F.lit(1)).alias("expected"))
    counted = gold.groupBy(utc_date("window_start").alias(PARTITION)).agg(F.sum(spec.count_column).alias("counted"))
    sums = [F.coalesce(F.sum(name), F.lit(0)) for name in ("expected", "counted")]
    return (
        expected.unionByName(counted, allowMissingColumns=True)
        .groupBy(PARTITION)
        .agg(*[total.alias(name) for total, name in zip(sums, ("expected", "counted"), strict=True)], (sums[0] - sums[1]).alias("dropped"))
    )
