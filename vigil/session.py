"""Session helpers: a sensible local session, UTC output and a shared work area."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(
    app_name: str = "vigil",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    rocksdb_state: bool = True,
) -> SparkSession:
    """Create or reuse a session with the settings every job here assumes.

    On a cluster, leave ``master`` unset and let the launcher decide; the
    shuffle width should then follow the data size (AQE coalesces small
    partitions and splits skewed ones at run time). ``rocksdb_state`` keeps
    streaming aggregation state in RocksDB instead of the JVM heap, so large
    window state spills to disk and is checkpointed incrementally.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if rocksdb_state:
        builder = builder.config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE_STORE)
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Render timestamps in UTC; every time-based result here is defined in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A cluster names a shared folder there; it is read from the session. Where
    nothing is configured, a local session (a laptop, a test) gets a private
    folder. On a cluster that is an error: executors would write to their own disks.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and (not sc.master.startswith("local") or sc.master.startswith("local-cluster")):
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    if not configured:
        configured = tempfile.mkdtemp(prefix="vigil-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's tables and stream checkpoints."""
    return f"{checkpoint_root(spark)}/vigil/{name}-{uuid.uuid4().hex[:12]}"
