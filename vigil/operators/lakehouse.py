"""Lakehouse table upkeep from a transaction log and a storage listing.

``table_log`` holds the add/remove actions of every table, by version;
``table_files`` lists what storage holds. A table's files are named in the
log relative to its ``table_path``; the full path is ``table_path + '/' +
path``. A file is live when its action with the highest version is an add.

Replaying the log is one grouped aggregate per (table, file): the maximum
of ``(version, action, ...)``. Matching listed files to tables is an equi-join
on the listed path's ancestor folders (a path has only a handful), never a
prefix scan of every table against every file.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.topics import VACUUM_RETENTION_HOURS


def last_actions(log: DataFrame) -> DataFrame:
    """Per (table_path, path): the file's last logged action and details."""
    last = F.max(
        F.struct(
            F.col("version"),
            F.col("action"),
            F.col("size_bytes"),
            F.col("committed_at"),
        )
    )
    return log.groupBy("table_path", "path").agg(last.alias("last")).select(
        "table_path",
        "path",
        F.col("last.action").alias("last_action"),
        F.col("last.version").alias("last_version"),
        F.col("last.size_bytes").alias("last_size"),
        F.col("last.committed_at").alias("last_at"),
    )


def snapshot_files(log: DataFrame) -> DataFrame:
    """Data files of each table's latest version, with the size, version and
    commit time of the add that made them live."""
    return last_actions(log).where(F.col("last_action") == F.lit("add")).select(
        "table_path",
        "path",
        F.col("last_size").alias("size_bytes"),
        F.col("last_version").alias("added_version"),
        F.col("last_at").alias("added_at"),
    )


def table_history(log: DataFrame) -> DataFrame:
    """One row per commit: files and bytes added and removed, and whether
    the commit changed data or only reorganised files."""
    is_add = F.col("action") == F.lit("add")
    is_remove = F.col("action") == F.lit("remove")
    return log.groupBy("table_path", "version").agg(
        F.max("committed_at").alias("committed_at"),
        F.count_if(is_add).alias("files_added"),
        F.count_if(is_remove).alias("files_removed"),
        F.coalesce(F.sum(F.when(is_add, F.col("size_bytes"))), F.lit(0)).cast("long").alias("bytes_added"),
        F.coalesce(F.sum(F.when(is_remove, F.col("size_bytes"))), F.lit(0)).cast("long").alias("bytes_removed"),
        F.bool_or("data_change").alias("data_change"),
    )


def _ancestors(path: Column) -> Column:
    """Every proper ancestor folder of a path, as an array of strings."""
    parts = F.split(path, "/")
    return F.transform(
        F.sequence(F.lit(1), F.size(parts) - 1), lambda i: F.array_join(F.slice(parts, 1, i), "/")
    )


def files_by_table(listing: DataFrame, tables: DataFrame) -> DataFrame:
    """Listed files that lie under a table folder: ``table_path, full_path,
    rel_path, modified_at, size_bytes``.

    ``tables`` holds one ``table_path`` per row.
    """
    candidates = listing.select(
        F.col("path").alias("full_path"),
        "modified_at",
        "size_bytes",
        F.explode(_ancestors(F.col("path"))).alias("table_path"),
    )
    matched = candidates.join(tables.select("table_path").distinct(), "table_path")
    return matched.withColumn(
        "rel_path", F.expr("substring(full_path, length(table_path) + 2)")
    )


def hidden(rel_path: Column) -> Column:
    """True when a part of the path below the table starts with '_' or '.'
    (the transaction log, checkpoints, hidden files)."""
    return rel_path.rlike(r"(^|/)[_.]")


def storage_usage_by_table(log: DataFrame, listing: DataFrame) -> DataFrame:
    """Per table: versions, live files and bytes from the log, listed data
    files and bytes, listed data files that are not live, and log files."""
    tables = log.groupBy("table_path").agg((F.max("version") + 1).alias("versions"))
    live = snapshot_files(log)
    live_totals = live.groupBy("table_path").agg(
        F.count(F.lit(1)).alias("live_files"), F.sum("size_bytes").alias("live_bytes")
    )
    listed = files_by_table(listing, tables)
    live_keys = live.select("table_path", F.col("path").alias("rel_path"), F.lit(True).alias("is_live"))
    listed = listed.join(live_keys, ["table_path", "rel_path"], "left")
    is_data = ~hidden(F.col("rel_path"))
    is_stale = is_data & F.col("is_live").isNull()
    listed_totals = listed.groupBy("table_path").agg(
        F.count_if(is_data).alias("listed_files"),
        F.sum(F.when(is_data, F.col("size_bytes"))).alias("listed_bytes"),
        F.count_if(is_stale).alias("stale_files"),
        F.sum(F.when(is_stale, F.col("size_bytes"))).alias("stale_bytes"),
        F.count_if(F.col("rel_path").startswith("_delta_log/")).alias("log_files"),
    )
    out = tables.join(live_totals, "table_path", "left").join(listed_totals, "table_path", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "table_path",
        F.col("versions").cast("long"),
        F.coalesce("live_files", zero).alias("live_files"),
        F.coalesce("live_bytes", zero).cast("long").alias("live_bytes"),
        F.coalesce("listed_files", zero).alias("listed_files"),
        F.coalesce("listed_bytes", zero).cast("long").alias("listed_bytes"),
        F.coalesce("stale_files", zero).alias("stale_files"),
        F.coalesce("stale_bytes", zero).cast("long").alias("stale_bytes"),
        F.coalesce("log_files", zero).alias("log_files"),
    )


def missing_live_files(log: DataFrame, listing: DataFrame) -> DataFrame:
    """Live files of the latest version that storage no longer holds."""
    live = snapshot_files(log).withColumn("full_path", F.concat(F.col("table_path"), F.lit("/"), F.col("path")))
    listed = listing.select(F.col("path").alias("full_path"))
    return live.join(listed, "full_path", "left_anti").select("table_path", "path", "added_version", "size_bytes")


def restore_points(log: DataFrame, listing: DataFrame) -> DataFrame:
    """Per table and version: its files, those that storage no longer holds, and
    whether the version can still be read (no file is missing).

    A file belongs to a version when its last action up to then is an add; a
    version that both removes and adds it has it. Only the versions at which a
    file comes or goes are looked at, and a running sum per table carries the
    counts on, so files are never paired with all versions.
    """
    states = log.groupBy("table_path", "path", "version").agg(
        F.max((F.col("action") == F.lit("add")).cast("int")).alias("there")
    )
    by_file = Window.partitionBy("table_path", "path").orderBy("version")
    changes = states.withColumn("change", F.col("there") - F.lag("there", 1, 0).over(by_file)).where("change != 0")
    listed = listing.select(F.col("path").alias("full_path"), F.lit(True).alias("listed")).distinct()
    changes = changes.withColumn("full_path", F.concat("table_path", F.lit("/"), "path")).join(listed, "full_path", "left")
    commits = log.select("table_path", "version", "committed_at", F.lit(0).alias("change"), F.lit(0).alias("missing"))
    moves = changes.select(
        "table_path",
        "version",
        F.lit(None).cast("timestamp").alias("committed_at"),
        "change",
        F.when(F.col("listed").isNull(), F.col("change")).otherwise(0).alias("missing"),
    )
    per_version = commits.unionByName(moves).groupBy("table_path", "version").agg(
        F.max("committed_at").alias("committed_at"), F.sum("change").alias("change"), F.sum("missing").alias("missing")
    )
    so_far = Window.partitionBy("table_path").orderBy("version")
    return per_version.select(
        "table_path",
        "version",
        "committed_at",
        F.sum("change").over(so_far).alias("files"),
        F.sum("missing").over(so_far).alias("missing_files"),
    ).withColumn("readable", F.col("missing_files") == 0)


def vacuum_candidates(
    log: DataFrame,
    listing: DataFrame,
    now: dt.datetime | None = None,
    retention_hours: int = VACUUM_RETENTION_HOURS,
    tables: DataFrame | None = None,
) -> DataFrame:
    """Files a vacuum deletes: listed under a table, not live, not hidden, and
    past retention. A file the log removed is past retention when the remove
    committed before ``now - retention_hours``; a file the log never named,
    when it was last modified before then.

    ``tables`` restricts the run to some ``table_path`` values (default: all
    tables in the log). Returns ``path, table_path, size_bytes, reason``.
    """
    now_col = F.current_timestamp() if now is None else F.lit(now).cast("timestamp")
    cutoff = now_col - F.make_dt_interval(hours=F.lit(retention_hours))
    if tables is None:
        tables = log.select("table_path").distinct()
    listed = files_by_table(listing, tables).where(~hidden(F.col("rel_path")))
    actions = last_actions(log).select(
        "table_path", F.col("path").alias("rel_path"), "last_action", "last_at"
    )
    joined = listed.join(actions, ["table_path", "rel_path"], "left")
    removed = (F.col("last_action") == F.lit("remove")) & (F.col("last_at") < cutoff)
    unreferenced = F.col("last_action").isNull() & (F.col("modified_at") < cutoff)
    return joined.where(removed | unreferenced).select(
        F.col("full_path").alias("path"),
        "table_path",
        "size_bytes",
        F.when(removed, F.lit("removed")).otherwise(F.lit("unreferenced")).alias("reason"),
    )


def _normalise(path: Column) -> Column:
    """Spell local paths one way: the sink log writes ``file:///x`` where a
    listing gives ``file:/x``."""
    return F.regexp_replace(path, r"^file:/+", "file:/")


def sink_log(spark, table_path: str) -> DataFrame | None:
    """``path, size, modified_ms`` of the files that a streaming file sink has committed,
    from its ``_spark_metadata`` log; None when the table has no log."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{table_path.rstrip('/')}/_spark_metadata")
    if not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        return None
    # Spark's file sources pass over every path below a folder whose name begins with "_".
    lines = spark.sparkContext.textFile(f"{folder.toString()}/*")
    entries = spark.read.schema("path string, size long, modificationTime long, action string").json(lines)
    return entries.where(F.col("action") == F.lit("add")).select("path", "size", F.col("modificationTime").alias("modified_ms"))


def sink_live_files(spark, table_path: str) -> DataFrame | None:
    """Paths of the files that a streaming file sink has committed."""
    log = sink_log(spark, table_path)
    return None if log is None else log.select(_normalise(F.col("path")).alias("path"))


def _normalised_root(table_path: str) -> str:
    root = table_path.rstrip("/")
    if root.startswith("/"):
        root = "file:" + root
    return re.sub(r"^file:/+", "file:/", root)


def parquet_orphan_files(
    spark,
    table_path: str,
    now: dt.datetime | None = None,
    retention_hours: int = VACUUM_RETENTION_HOURS,
) -> DataFrame:
    """Data files in a Parquet table folder that no commit references and that
    are older than the retention: leftovers of failed writes.

    Storage is listed through a glob, so the listing is not filtered by the
    sink's own log, and only file metadata is read. A table written by batch
    jobs has no file log; all its visible files are live.
    Returns ``path, size_bytes, modified_at``.
    """
    now_col = F.current_timestamp() if now is None else F.lit(now).cast("timestamp")
    cutoff = now_col - F.make_dt_interval(hours=F.lit(retention_hours))
    root = _normalised_root(table_path)
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(f"{table_path.rstrip('/')}/*")
        .select(
            _normalise(F.col("path")).alias("path"),
            F.col("length").alias("size_bytes"),
            F.col("modificationTime").alias("modified_at"),
        )
    )
    live = sink_live_files(spark, table_path)
    if live is None:
        return listing.limit(0).select("path", "size_bytes", "modified_at")
    below_root = F.substring(F.col("path"), len(root) + 2, 1 << 20)
    return (
        listing.join(live, "path", "left_anti")
        .where(~hidden(below_root) & (F.col("modified_at") < cutoff))
        .select("path", "size_bytes", "modified_at")
    )


def vacuum_manifest_totals(candidates: DataFrame, topics: list[str], layers=("bronze", "silver")) -> DataFrame:
    """Per topic and layer: tables with files to delete, files, bytes, and
    files by reason, from a vacuum's candidate list.

    Tables are recognised by their path ending in ``/<layer>/<topic>``. One
    global aggregate counts every (topic, layer) pair, so each pair has a row
    even when nothing is to be deleted.
    """
    tagged = candidates.select(
        "table_path",
        "size_bytes",
        "reason",
        F.regexp_extract("table_path", r"/([^/]+)/([^/]+)$", 1).alias("layer"),
        F.regexp_extract("table_path", r"/([^/]+)/([^/]+)$", 2).alias("topic"),
    )
    pairs = [(topic, layer) for topic in topics for layer in layers]
    aggs = []
    for i, (topic, layer) in enumerate(pairs):
        mine = (F.col("topic") == F.lit(topic)) & (F.col("layer") == F.lit(layer))
        aggs += [
            F.count_distinct(F.when(mine, F.col("table_path"))).alias(f"p{i}_tables"),
            F.count_if(mine).alias(f"p{i}_files"),
            F.coalesce(F.sum(F.when(mine, F.col("size_bytes"))), F.lit(0)).cast("long").alias(f"p{i}_bytes"),
            F.count_if(mine & (F.col("reason") == F.lit("removed"))).alias(f"p{i}_removed"),
            F.count_if(mine & (F.col("reason") == F.lit("unreferenced"))).alias(f"p{i}_unreferenced"),
        ]
    totals = tagged.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(topic).alias("topic"),
                    F.lit(layer).alias("layer"),
                    F.col(f"p{i}_tables").alias("tables"),
                    F.col(f"p{i}_files").alias("files"),
                    F.col(f"p{i}_bytes").alias("bytes"),
                    F.col(f"p{i}_removed").alias("removed_files"),
                    F.col(f"p{i}_unreferenced").alias("unreferenced_files"),
                )
                for i, (topic, layer) in enumerate(pairs)
            ]
        )
    )
    return totals.select(rows.alias("r")).select("r.*")
