"""The always-on lakehouse: Bronze, Silver and Gold streams for every topic.

Each layer's queries start once the table they read exists (a file stream
cannot start on a missing folder): Bronze starts at once, Silver when its
topic's Bronze table has its first commit, Gold when its Silver table has.
Every query keeps its own checkpoint, so the service can be stopped and
started again at any point without losing or repeating rows.
"""

from __future__ import annotations

import time

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from vigil.sources.broker import TopicSource
from vigil.sources.sinks import ServingSink, table_exists
from vigil.streaming.layers import LakePaths, serve_until_any_stops, start_bronze, start_gold, start_silver
from vigil.topics import ALL_TOPICS

CONTINUOUS = {"processingTime": "1 minute"}


def _wait_for_tables(
    spark: SparkSession, paths: list[str], upstream: list[StreamingQuery], timeout_seconds: float, poll_seconds: float
) -> None:
    """Block until every path holds a committed table, failing fast if an
    upstream query dies meanwhile."""
    deadline = time.monotonic() + timeout_seconds
    pending = list(paths)
    while pending:
        for q in upstream:
            if q.exception() is not None:
                raise q.exception()
        pending = [p for p in pending if not table_exists(spark, p)]
        if not pending:
            return
        if time.monotonic() > deadline:
            raise TimeoutError(f"input tables did not appear: {pending}")
        time.sleep(poll_seconds)


def start_lakehouse(
    spark: SparkSession,
    source: TopicSource,
    lake: LakePaths,
    serving: ServingSink | None = None,
    trigger: dict | None = None,
    specs=ALL_TOPICS,
    start_timeout_seconds: float = 3600.0,
    poll_seconds: float = 2.0,
) -> list[StreamingQuery]:
    """Start the three layers for ``specs`` and return all their queries."""
    trigger = trigger or CONTINUOUS
    queries = [start_bronze(spark, source, spec, lake, trigger) for spec in specs]
    try:
        _wait_for_tables(spark, [lake.bronze(s) for s in specs], queries, start_timeout_seconds, poll_seconds)
        queries += [start_silver(spark, spec, lake, trigger) for spec in specs]
        _wait_for_tables(spark, [lake.silver(s) for s in specs], queries, start_timeout_seconds, poll_seconds)
        queries += [
            start_gold(spark, spec, lake.silver(spec), lake.gold(spec), lake.checkpoint("gold", spec), serving, trigger)
            for spec in specs
        ]
    except Exception:
        for q in queries:
            if q.isActive:
                q.stop()
        raise
    return queries


def serve_lakehouse(
    spark: SparkSession, source: TopicSource, root: str, serving: ServingSink | None = None, trigger: dict | None = None
) -> None:
    """Run the lakehouse under ``root`` until any query stops or fails."""
    lake = LakePaths(root)
    queries = start_lakehouse(spark, source, lake, serving or ServingSink(path=lake.serving), trigger)
    serve_until_any_stops(spark, queries)
