"""Batch reads of the lakehouse tables by name from a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigil.topics import TopicSpec


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table (``<tables_dir>/<name>.parquet``)."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_silver(spark: SparkSession, tables_dir: str, spec: TopicSpec) -> DataFrame:
    """Read a topic's typed (Silver) log table with its declared schema."""
    return spark.read.schema(spec.silver_schema).parquet(table_path(tables_dir, spec.table))


def table_glob(tables_dir: str, name: str) -> str:
    """A path pattern matching exactly one table, for file stream sources
    (which list a folder or a pattern, not a single file)."""
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"
