"""Connected components of a large undirected graph, as a Spark job.

Nodes are 64-bit ids. Every round, each node takes the smallest label among
its neighbours and then jumps to its label's own label, which halves chains
and keeps the number of rounds near the logarithm of the longest one. Each
round's labels are stored in the session's checkpoint folder: a lost executor
repeats one round at most, and every join is between stored tables, whose
large partitions adaptive execution can split when one node has very many
edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.session import checkpoint_root


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and cut its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(src, dst)``.

    ``component`` is the smallest node id reachable. Repeated edges, both
    directions of an edge and loops are allowed; edges with a NULL end are
    ignored. An empty edge table gives an empty result.
    """
    known = edges.select(F.col("src").cast("long"), F.col("dst").cast("long")).where("src IS NOT NULL AND dst IS NOT NULL")
    # Both directions and a loop at each end, so that one aggregation over the
    # neighbours also sees the node's own label.
    ends = F.explode(
        F.array(
            F.struct("src", "dst"),
            F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")),
            F.struct("src", F.col("src").alias("dst")),
            F.struct(F.col("dst").alias("src"), "dst"),
        )
    )
    links = stored(known.select(ends.alias("e")).select("e.src", "e.dst").distinct())
    labels = stored(links.groupBy(F.col("dst").alias("node")).agg(F.min("src").alias("component")))
    total = _label_sum(labels)
    while True:
        nearest = stored(
            links.join(labels, F.col("src") == F.col("node"))
            .groupBy(F.col("dst").alias("node"))
            .agg(F.min("component").alias("component"))
        )
        parents = nearest.select(F.col("node").alias("parent"), F.col("component").alias("above"))
        labels = stored(
            nearest.join(parents, F.col("component") == F.col("parent"), "left").select(
                "node", F.least("component", "above").alias("component")
            )
        )
        # Labels only ever fall, so an unchanged sum means unchanged labels.
        before, total = total, _label_sum(labels)
        if total == before:
            return labels


def _label_sum(labels: DataFrame) -> object:
    return labels.agg(F.sum(F.col("component").cast("decimal(38,0)"))).first()[0]
