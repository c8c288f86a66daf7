"""Table sinks: Gold snapshots, the dashboard serving table and the daily
report table."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from vigil.operators.report import REPORT_COLUMNS, REPORT_KEY, upsert_reports
from vigil.sources.filesets import Change, FileSet, Version
from vigil.topics import TopicSpec


def overwrite_snapshot(df: DataFrame, path: str) -> None:
    """Replace a table's rows (and schema) with ``df``."""
    df.write.mode("overwrite").parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


@dataclass(frozen=True)
class ServingSink:
    """The SQL table dashboards read, one per topic.

    With ``jdbc_url`` set, rows go through Spark's JDBC writer in append mode
    (the table is created on first write); credentials and driver come in
    ``properties`` from the caller. Without it the serving table is a Parquet
    table under ``path``, which serves tests and file-based dashboards.
    Each row carries the micro-batch id, so a reader can keep the newest
    snapshot. The Parquet table is partitioned by that id and each batch
    overwrites only its own partition, so a replayed micro-batch replaces its
    snapshot instead of adding it twice. ``jdbc_batch_id=False`` leaves the
    id out of JDBC rows, for serving tables created without that column.
    """

    path: str | None = None
    jdbc_url: str | None = None
    properties: dict = field(default_factory=dict)
    jdbc_batch_id: bool = True

    def append(self, df: DataFrame, spec: TopicSpec, batch_id: int) -> None:
        rows = df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        if self.jdbc_url:
            if not self.jdbc_batch_id:
                rows = rows.drop("batch_id")
            rows.write.jdbc(self.jdbc_url, spec.serving_table, mode="append", properties=dict(self.properties))
            return
        if not self.path:
            raise ValueError("a ServingSink needs jdbc_url or path")
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(f"{self.path.rstrip('/')}/{spec.serving_table}")
        )

    def read(self, spark: SparkSession, spec: TopicSpec, last_batch: int | None = None, partitions: int = 8) -> DataFrame:
        """All snapshots served. A SQL table is read by one task unless ``last_batch`` gives
        the highest batch id: then ``partitions`` tasks share the ids up to it."""
        if self.jdbc_url:
            bounds = {} if last_batch is None else dict(column="batch_id", lowerBound=0, upperBound=last_batch + 1, numPartitions=partitions)
            return spark.read.jdbc(self.jdbc_url, spec.serving_table, properties=dict(self.properties), **bounds)
        table = spark.read.parquet(f"{self.path.rstrip('/')}/{spec.serving_table}")
        return table.select(*[c for c in table.columns if c != "batch_id"], F.col("batch_id").cast("long"))

    def read_newest(self, spark: SparkSession, spec: TopicSpec) -> DataFrame:
        """The newest snapshot only. Of a Parquet table, just that snapshot's files are read."""
        if self.jdbc_url:
            newest = self.read(spark, spec).agg(F.max("batch_id")).first()[0]
            return self.read(spark, spec).where(F.col("batch_id") == F.lit(newest))
        folder = spark._jvm.org.apache.hadoop.fs.Path(f"{self.path.rstrip('/')}/{spec.serving_table}")
        entries = folder.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(folder)
        names = [entry.getPath().getName() for entry in entries]
        newest = max(int(name.removeprefix("batch_id=")) for name in names if name.startswith("batch_id="))
        return self.read(spark, spec).where(F.col("batch_id") == F.lit(newest))


@dataclass(frozen=True)
class ReportTable:
    """The daily report table, keyed by (log_type, report_date).

    A report table holds about three rows a day, so each upsert writes it anew and
    publishes it in one step. Of two jobs that write at once, the second starts again
    from the first one's rows, so both keep theirs; re-running an upsert writes the
    same rows.
    """

    path: str
    format: str = "parquet"

    SCHEMA = "report_date date, log_type string, total bigint, top_ip string"

    @property
    def table(self) -> FileSet:
        return FileSet(self.path, self.format)

    def ensure(self, spark: SparkSession, initial: DataFrame | None = None) -> None:
        """Create the table if absent, from ``initial`` rows or empty."""
        if initial is None:
            initial = spark.createDataFrame([], self.SCHEMA)
        rows = initial.select(*REPORT_COLUMNS).dropDuplicates(REPORT_KEY)
        self.table.change(spark, lambda base: None if base.number else Change(self.table.write(rows.coalesce(1))))

    def upsert(self, rows: DataFrame) -> None:
        """Insert or replace rows by (log_type, report_date)."""
        spark = rows.sparkSession
        # Write the new rows once: computing them may be a whole report.
        new = list(self.table.write(rows.select(*REPORT_COLUMNS).dropDuplicates(REPORT_KEY)))

        def merge(base: Version) -> Change:
            before = self.table.read(spark, self.SCHEMA, list(base.files))
            merged = upsert_reports(before, self.table.read(spark, self.SCHEMA, new))
            return Change(self.table.write(merged.coalesce(1)), frozenset(base.files))

        self.table.change(spark, merge)

    def read(self, spark: SparkSession) -> DataFrame:
        return self.table.read(spark, self.SCHEMA)
