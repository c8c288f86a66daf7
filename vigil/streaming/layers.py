"""The three streaming layers, per topic.

Bronze: topic records -> Bronze table (append, exactly once via checkpoint).
Silver: Bronze table as a stream -> typed Silver table (append).
Gold:   Silver table as a stream -> sliding-window counts in complete mode;
        every non-empty micro-batch replaces the Gold table with the full
        current result and appends that snapshot to the serving table.

Each query has its own checkpoint, so a restarted query resumes from its
committed offsets and counting state. Triggers are parameters: the default
``availableNow`` processes what is there in bounded micro-batches and stops,
which is how scheduled runs and tests use it; pass ``processingTime`` for a
continuously running service.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from vigil.operators.detect import detector_rows, windowed_counts
from vigil.operators.ingest import BRONZE_SCHEMA, bronze_envelope, silver_parse
from vigil.sources.broker import TopicSource
from vigil.sources.filesets import FileSet
from vigil.sources.sinks import ServingSink
from vigil.topics import TopicSpec

AVAILABLE_NOW = {"availableNow": True}

# New files a Silver or Gold micro-batch takes from its input table at most,
# unless the caller passes its own options.
FILES_PER_BATCH = {"maxFilesPerTrigger": 1000}


def gold_stream_query_name(gold_path: str) -> str:
    """Name under which the Gold stream maintaining ``gold_path`` runs, so
    batch jobs can tell that the table is owned by a live stream."""
    return f"gold_stream_{zlib.crc32(gold_path.encode()):08x}"


@dataclass(frozen=True)
class LakePaths:
    """Folder layout of one lakehouse: tables per layer and topic, plus one
    checkpoint per (layer, topic) query. ``format`` is how Spark stores the tables."""

    root: str
    format: str = "parquet"

    def bronze(self, spec: TopicSpec) -> str:
        return f"{self.root}/bronze/{spec.topic}"

    def silver(self, spec: TopicSpec) -> str:
        return f"{self.root}/silver/{spec.topic}"

    def gold(self, spec: TopicSpec) -> str:
        return f"{self.root}/gold/{spec.detector}_metrics"

    def checkpoint(self, layer: str, spec: TopicSpec) -> str:
        return f"{self.root}/checkpoints/{layer}_{spec.topic}"

    def table(self, layer: str, spec: TopicSpec) -> FileSet:
        """The stored table that maintenance and reports work on. Streams land rows in the
        folders above; the hourly job takes their files over into the Bronze and Silver tables."""
        name = f"{spec.detector}_metrics" if layer == "gold" else spec.topic
        return FileSet(f"{self.root}/tables/{layer}/{name}", self.format)

    @property
    def serving(self) -> str:
        return f"{self.root}/serving"

    @property
    def reports(self) -> str:
        return f"{self.root}/reports/daily_reports"


def start_bronze(
    spark: SparkSession, source: TopicSource, spec: TopicSpec, lake: LakePaths, trigger: dict | None = None
) -> StreamingQuery:
    """Land one topic's records in its Bronze table."""
    records = source.read_stream(spark, spec.topic)
    return (
        bronze_envelope(records)
        .writeStream.format(lake.format)
        .outputMode("append")
        .option("checkpointLocation", lake.checkpoint("bronze", spec))
        .queryName(f"bronze_{spec.topic}_{zlib.crc32(lake.root.encode()):08x}")
        .trigger(**(trigger or AVAILABLE_NOW))
        .start(lake.bronze(spec))
    )


def start_silver(
    spark: SparkSession, spec: TopicSpec, lake: LakePaths, trigger: dict | None = None, options: dict | None = None
) -> StreamingQuery:
    """Parse one topic's Bronze table into its Silver table."""
    reader = spark.readStream.schema(BRONZE_SCHEMA)
    for k, v in (FILES_PER_BATCH if options is None else options).items():
        reader = reader.option(k, v)
    bronze = reader.format(lake.format).load(lake.bronze(spec))
    return (
        silver_parse(bronze, spec)
        .writeStream.format(lake.format)
        .outputMode("append")
        .option("checkpointLocation", lake.checkpoint("silver", spec))
        .queryName(f"silver_{spec.topic}_{zlib.crc32(lake.root.encode()):08x}")
        .trigger(**(trigger or AVAILABLE_NOW))
        .start(lake.silver(spec))
    )


class GoldSnapshotWriter:
    """``foreachBatch`` target of a complete-mode Gold stream.

    An empty micro-batch writes nothing. Otherwise the batch (the full current
    result) is cached once, overwrites the Gold table and is appended to the
    serving table. The two writes are separate commits: a failure between
    them replays the batch, which rewrites the same Gold snapshot.
    """

    def __init__(self, spec: TopicSpec, gold_path: str | FileSet, serving: ServingSink | None):
        self.spec = spec
        self.gold_path = gold_path
        self.serving = serving

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            if batch.isEmpty():
                return
            if isinstance(self.gold_path, FileSet):
                self.gold_path.replace(batch, {"silver_version": None})
            else:
                batch.write.mode("overwrite").parquet(self.gold_path)
            if self.serving is not None:
                self.serving.append(batch, self.spec, batch_id)
        finally:
            batch.unpersist()


def silver_stream(
    spark: SparkSession, spec: TopicSpec, silver_path: str, options: dict | None = None, file_format: str = "parquet"
) -> DataFrame:
    reader = spark.readStream.schema(spec.silver_schema)
    for k, v in (FILES_PER_BATCH if options is None else options).items():
        reader = reader.option(k, v)
    return reader.format(file_format).load(silver_path)


def start_gold(
    spark: SparkSession,
    spec: TopicSpec,
    silver_path: str,
    gold_path: str | FileSet,
    checkpoint: str,
    serving: ServingSink | None = None,
    trigger: dict | None = None,
    options: dict | None = None,
) -> StreamingQuery:
    """Count one topic's Silver stream into its Gold table (complete mode).

    The watermark is declared as the topic's lateness allowance; in complete
    mode Spark keeps every window, so no late row is dropped and the final
    Gold table equals the batch result. If ``gold_path`` is a :class:`FileSet`, each
    snapshot is published in one step.
    """
    table = gold_path if isinstance(gold_path, FileSet) else None
    silver = silver_stream(spark, spec, silver_path, options, table.format if table else "parquet")
    counts = windowed_counts(detector_rows(silver, spec), spec, spec.lateness)
    return (
        counts.writeStream.outputMode("complete")
        .foreachBatch(GoldSnapshotWriter(spec, gold_path, serving))
        .option("checkpointLocation", checkpoint)
        .queryName(gold_stream_query_name(table.path if table else gold_path))
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )


def run_together(spark: SparkSession, queries: list[StreamingQuery], poll_seconds: float = 1.0) -> None:
    """Wait for a set of bounded queries to finish; if one fails, stop all
    and raise its error.

    Only these queries are watched (the session-wide termination signal
    could carry another job's failure).
    """
    try:
        while True:
            for q in queries:
                if q.exception() is not None:
                    raise q.exception()
            active = [q for q in queries if q.isActive]
            if not active:
                return
            active[0].awaitTermination(poll_seconds)
    except Exception:
        for q in queries:
            if q.isActive:
                q.stop()
        raise


def serve_until_any_stops(spark: SparkSession, queries: list[StreamingQuery], poll_seconds: float = 1.0) -> None:
    """Keep continuously triggered queries running; when any one of them ends
    (stopped or failed), stop the others and raise the failure if there is
    one. This is how a service running one layer's three topic queries
    behaves: a failed topic takes the layer down for its supervisor to
    restart from the checkpoints."""
    unexpected = None
    try:
        while all(q.isActive for q in queries):
            for q in queries:
                if q.awaitTermination(poll_seconds / len(queries)):
                    break
    except Exception as err:
        unexpected = err
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
    for q in queries:
        if q.exception() is not None:
            raise q.exception()
    if unexpected is not None:
        raise unexpected
