"""API gateway analytics. Endpoints are exact text: a trailing slash or a
query string makes a different endpoint, and NULL is its own group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.functions.buckets import utc_hour
from vigil.functions.event_time import event_time

# Relative rank error of percentile_approx is 1/accuracy; 10000 is 0.0001,
# far inside a one-percent tolerance.
PERCENTILE_ACCURACY = 10000


def api_error_rate_by_endpoint(gateway: DataFrame) -> DataFrame:
    """Requests, error responses (status >= 400) and error rate per endpoint
    and UTC hour."""
    rows = gateway.withColumn("event_time", event_time("timestamp")).where(F.col("event_time").isNotNull())
    counts = rows.groupBy("endpoint", utc_hour("event_time").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status") >= F.lit(400)).alias("errors"),
    )
    return counts.withColumn("error_rate", F.col("errors").cast("double") / F.col("requests"))


def api_latency_percentiles(gateway: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate median, 95th and 99th percentile response time per endpoint.

    ``percentile_approx`` keeps a bounded quantile sketch per group and merges
    sketches across tasks, so a busy endpoint never needs its values sorted
    in one place.
    """
    rows = gateway.where(F.col("response_time_ms").isNotNull())
    summary = rows.groupBy("endpoint").agg(
        F.count(F.lit(1)).alias("requests"),
        F.percentile_approx("response_time_ms", [0.5, 0.95, 0.99], accuracy).alias("q"),
    )
    return summary.select(
        "endpoint",
        "requests",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p95"),
        F.col("q")[2].cast("int").alias("p99"),
    )
