"""Behaviour clusters of source addresses across the three logs.

Each address gets a feature vector from all three logs (login failures and
successes, usernames tried, firewall events, blocks, ports and bytes, API
requests, errors and endpoints). Features are log-scaled and standardised,
then grouped with Spark ML's distributed k-means (k-means|| seeding), so
similar attackers, scanners and ordinary clients fall into the same cluster.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.session import checkpoint_root

FEATURES = [
    "failed_logins",
    "successful_logins",
    "usernames_tried",
    "firewall_events",
    "blocked_connections",
    "destination_ports",
    "bytes_transferred",
    "api_requests",
    "api_errors",
    "endpoints",
]


def address_features(auth: DataFrame, firewall: DataFrame, gateway: DataFrame) -> DataFrame:
    """One row per non-NULL address with the behaviour features (0 when the
    address never appears in a log)."""
    zero = F.lit(0).cast("long")

    def shaped(df: DataFrame, **cols) -> DataFrame:
        return df.select("ip", *[cols.get(name, zero).alias(name) for name in FEATURES])

    per_auth = auth.where(F.col("source_ip").isNotNull()).groupBy(F.col("source_ip").alias("ip")).agg(
        F.count_if(F.col("status") == "failed").alias("f"),
        F.count_if(F.col("status") == "success").alias("s"),
        F.count_distinct("username").alias("u"),
    )
    per_fw = firewall.where(F.col("source_ip").isNotNull()).groupBy(F.col("source_ip").alias("ip")).agg(
        F.count(F.lit(1)).alias("e"),
        F.count_if(F.col("action") == "blocked").alias("b"),
        F.count_distinct("destination_port").alias("p"),
        F.coalesce(F.sum("bytes_transferred"), F.lit(0)).alias("y"),
    )
    per_api = gateway.where(F.col("client_ip").isNotNull()).groupBy(F.col("client_ip").alias("ip")).agg(
        F.count(F.lit(1)).alias("r"),
        F.count_if(F.col("status") >= 400).alias("x"),
        F.count_distinct("endpoint").alias("n"),
    )
    parts = [
        shaped(per_auth, failed_logins=F.col("f"), successful_logins=F.col("s"), usernames_tried=F.col("u")),
        shaped(
            per_fw,
            firewall_events=F.col("e"),
            blocked_connections=F.col("b"),
            destination_ports=F.col("p"),
            bytes_transferred=F.col("y"),
        ),
        shaped(per_api, api_requests=F.col("r"), api_errors=F.col("x"), endpoints=F.col("n")),
    ]
    return reduce(DataFrame.unionByName, parts).groupBy("ip").agg(
        *[F.sum(name).cast("long").alias(name) for name in FEATURES]
    )


def behavior_clusters(features: DataFrame, k: int = 6, seed: int = 7) -> DataFrame:
    """Assign each address to one of ``k`` behaviour clusters.

    Returns ``ip, cluster`` plus the raw features, so a cluster can be read
    off its members' numbers.
    """
    checkpoint_root(features.sparkSession)
    # k-means passes over its input once per iteration: materialise the
    # features once (in the shared checkpoint folder) instead of recomputing
    # three log aggregations every pass.
    scaled_input = features.select(
        "*", *[F.log1p(F.col(name).cast("double")).alias(f"_log_{name}") for name in FEATURES]
    ).checkpoint(eager=True)
    stages = Pipeline(
        stages=[
            VectorAssembler(inputCols=[f"_log_{name}" for name in FEATURES], outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
            KMeans(featuresCol="_features", predictionCol="cluster", k=k, seed=seed),
        ]
    )
    model = stages.fit(scaled_input)
    return model.transform(scaled_input).select("ip", F.col("cluster").cast("int"), *FEATURES)
