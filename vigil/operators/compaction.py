"""Small-file compaction of Parquet tables.

A streaming sink writes one or two small files per micro-batch, which makes
every later scan pay a per-file cost. Compaction rewrites a table as files of
about ``target_file_bytes`` each, with the same rows, columns and types.

The compacted copy is written to a new folder; the live folder is never
rewritten in place (a streaming sink's file log would no longer match it).
The copy is written under a temporary sibling name and renamed into place
once the write has committed, so the target folder appears complete or not
at all (a single rename on HDFS and local disks). On object stores, where a
folder rename is a copy, point a catalog table at the new folder with
``ALTER TABLE ... SET LOCATION``, which the catalog applies atomically.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_TARGET_FILE_BYTES = 128 * 1024 * 1024


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Total size of a table's Parquet files, from a distributed listing.

    The ``binaryFile`` source prunes the unused ``content`` column, so only
    file metadata is read.
    """
    listing = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", "true")
    total = listing.load(path).agg(F.sum("length")).first()[0]
    return int(total or 0)


def file_count(total_bytes: int, target_file_bytes: int = DEFAULT_TARGET_FILE_BYTES) -> int:
    return max(1, math.ceil(total_bytes / target_file_bytes))


def compact(
    table: DataFrame, target_path: str, total_bytes: int, target_file_bytes: int = DEFAULT_TARGET_FILE_BYTES
) -> str:
    """Write ``table`` to ``target_path`` as evenly sized large files.

    ``repartition(n)`` spreads rows round-robin, so files come out even
    whatever the input's file sizes; no row or value is changed.
    """
    n = file_count(total_bytes, target_file_bytes)
    staging = f"{target_path.rstrip('/')}._writing-{uuid.uuid4().hex[:12]}"
    table.repartition(n).write.mode("errorifexists").parquet(staging)
    _rename(table.sparkSession, staging, target_path)
    return target_path


def _rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a finished folder to its final name with the Hadoop file system."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    src = jvm.org.apache.hadoop.fs.Path(source)
    dst = jvm.org.apache.hadoop.fs.Path(target)
    fs = src.getFileSystem(conf)
    if fs.exists(dst):
        raise FileExistsError(f"{target} already exists; compaction never replaces a folder")
    if not fs.rename(src, dst):
        raise OSError(f"could not move {source} to {target}")


def compact_path(
    spark: SparkSession,
    source_path: str,
    target_path: str,
    schema=None,
    target_file_bytes: int = DEFAULT_TARGET_FILE_BYTES,
    catalog_table: str | None = None,
) -> str:
    """Compact the Parquet table at ``source_path`` into ``target_path``.

    With ``catalog_table`` set, the catalog entry is pointed at the compacted
    folder once the write has committed.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    table = reader.parquet(source_path)
    compact(table, target_path, stored_bytes(spark, source_path), target_file_bytes)
    if catalog_table:
        spark.sql(f"ALTER TABLE {catalog_table} SET LOCATION '{target_path}'")
    return target_path
