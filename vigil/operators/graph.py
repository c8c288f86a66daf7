"""Groups of source addresses that attack the same accounts.

A failed login links its address to the username it tried. Addresses that share
usernames, directly or through other addresses, form one cluster: a coordinated
group spraying the same account list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.operators.components import connected_components, stored


def credential_stuffing_clusters(auth: DataFrame) -> DataFrame:
    """One row per address that failed a login against a known username:
    its cluster (the smallest address of its component) and the number of
    addresses and usernames in that component.

    Nodes are 64-bit hashes of addresses and usernames. Addresses come back in
    only at the end.
    """
    failed = auth.where(
        (F.col("status") == F.lit("failed")) & F.col("source_ip").isNotNull() & F.col("username").isNotNull()
    )
    ends = failed.select(
        F.xxhash64(F.lit("address"), "source_ip").alias("src"), F.xxhash64(F.lit("username"), "username").alias("dst")
    )
    components = connected_components(ends)
    addresses = stored(
        failed.select("source_ip", F.xxhash64(F.lit("address"), "source_ip").alias("node"))
        .distinct()
        .join(components, "node")
        .select("source_ip", "component")
    )
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_nodes"))
    clusters = stored(
        addresses.groupBy("component")
        .agg(F.min("source_ip").alias("cluster"), F.count(F.lit(1)).alias("cluster_ips"))
        .join(sizes, "component")
    )
    return addresses.join(clusters, "component").select(
        "source_ip",
        "cluster",
        F.col("cluster_ips").cast("long"),
        (F.col("cluster_nodes") - F.col("cluster_ips")).cast("long").alias("cluster_users"),
    )
