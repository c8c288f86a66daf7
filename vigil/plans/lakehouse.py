"""The scheduled jobs on one lasting lakehouse.

Streams land Bronze and Silver rows as many small files. The hourly job takes the new
files over into the stored tables, checks the new payloads, merges small files and adds
the new rows to Gold. The daily job reports on the stored Gold tables. Every step works
on what is new since the last run, so running a job again changes nothing.
"""

from __future__ import annotations

import datetime as dt
import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.buckets import utc_date
from vigil.operators.gold_refresh import add_to_gold, gold_schema
from vigil.operators.ingest import BRONZE_SCHEMA
from vigil.operators.lakehouse import sink_log
from vigil.operators.quality import is_json_object
from vigil.operators.report import as_report_rows, peak_report
from vigil.plans.ingestion import land_bronze, land_silver
from vigil.plans.jobs import ensure_not_stream_owned, per_topic, with_retries
from vigil.session import use_utc, work_dir
from vigil.sources.broker import TopicSource
from vigil.sources.filesets import Change, FileSet, Version
from vigil.sources.sinks import ReportTable, ServingSink
from vigil.sources.tables import read_silver, table_glob
from vigil.streaming.layers import LakePaths, run_together, start_gold
from vigil.topics import ALL_TOPICS, VACUUM_RETENTION_HOURS, TopicSpec

logger = logging.getLogger(__name__)

HOURLY = "log_type string, status string, malformed bigint, compacted boolean, refreshed boolean"


def ingest(spark: SparkSession, source: TopicSource, lake: LakePaths) -> None:
    """Run the three layers' streams to the end of the records there are now."""
    land_bronze(spark, source, lake)
    land_silver(spark, lake)
    serving = ServingSink(path=lake.serving)
    run_together(
        spark,
        [
            start_gold(spark, spec, lake.silver(spec), lake.table("gold", spec), lake.checkpoint("gold", spec), serving)
            for spec in ALL_TOPICS
        ],
    )


def _new_sink_files(spark: SparkSession, sink_path: str, base: Version) -> tuple[dict[str, int], int]:
    """Files that a stream has committed since the last takeover, and the time of the newest."""
    until = base.notes.get("landed_until", -1)
    log = sink_log(spark, sink_path)
    found = [] if log is None else log.where((F.col("modified_ms") > until) & (F.col("size") > 0)).distinct().collect()
    return {row.path: row.size for row in found}, max((row.modified_ms for row in found), default=until)


def take_over_bronze(spark: SparkSession, lake: LakePaths, spec: TopicSpec) -> Version:
    """Add newly landed files to the Bronze table and count their malformed payloads. The
    table's notes hold the counts of all files so far; no payload is parsed twice."""
    table = lake.table("bronze", spec)

    def step(base: Version) -> Change | None:
        files, until = _new_sink_files(spark, lake.bronze(spec), base)
        if not files:
            return None
        found = (
            table.read(spark, BRONZE_SCHEMA, list(files))
            .agg(F.count(F.lit(1)).alias("n"), F.count_if(~is_json_object(F.col("raw_json"))).alias("malformed"))
            .first()
        )
        counts = {"records": base.notes.get("records", 0) + found.n, "malformed": base.notes.get("malformed", 0) + found.malformed}
        return Change(files, notes={"landed_until": until, **counts})

    return table.change(spark, step)


def take_over_silver(spark: SparkSession, lake: LakePaths, spec: TopicSpec) -> Version:
    """Add newly landed files to the Silver table."""

    def step(base: Version) -> Change | None:
        files, until = _new_sink_files(spark, lake.silver(spec), base)
        return Change(files, notes={"landed_until": until}) if files else None

    return lake.table("silver", spec).change(spark, step)


def refresh_stored_gold(spark: SparkSession, lake: LakePaths, spec: TopicSpec) -> Version:
    """Bring a Gold table up to date with its Silver table by counting the rows that
    landed since the last refresh; a table that a stream wrote is counted anew."""
    silver, gold = lake.table("silver", spec), lake.table("gold", spec)
    ensure_not_stream_owned(spark, gold.path)
    counted, current = gold.newest(spark).notes.get("silver_version"), silver.newest(spark).number
    if counted == current:
        return gold.newest(spark)
    new_rows = silver.read(spark, spec.silver_schema, silver.landed_since(spark, counted or 0))
    return add_to_gold(gold, new_rows, spec, {"silver_version": current}, {"silver_version": counted}, anew=counted is None)


def hourly(spark: SparkSession, lake: LakePaths, max_bad_fraction: float = 0.01) -> DataFrame:
    """The hourly job: per topic, check the Bronze payloads; if at most ``max_bad_fraction``
    of them are malformed, merge the small files of Bronze and then Silver, and refresh Gold.

    Returns ``log_type, status, malformed, compacted, refreshed``. A step that fails three
    times ends its topic's run and is logged.
    """
    use_utc(spark)

    def maintain(spec: TopicSpec) -> tuple:
        notes = take_over_bronze(spark, lake, spec).notes
        take_over_silver(spark, lake, spec)
        records, malformed = notes.get("records", 0), notes.get("malformed", 0)
        compacted = refreshed = False
        if not records or malformed / records > max_bad_fraction:
            return spec.topic, "failed", malformed, compacted, refreshed
        try:
            with_retries(lambda: lake.table("bronze", spec).merge_small_files(spark, BRONZE_SCHEMA), retries=2)
            with_retries(lambda: lake.table("silver", spec).merge_small_files(spark, spec.silver_schema), retries=2)
            compacted = True
            with_retries(lambda: refresh_stored_gold(spark, lake, spec), retries=2)
            refreshed = True
        except Exception:
            logger.exception("%s: compaction or Gold refresh failed", spec.topic)
        return spec.topic, "passed", malformed, compacted, refreshed

    return spark.createDataFrame(per_topic(maintain), HOURLY)


def files_to_delete(spark: SparkSession, lake: LakePaths, retention_hours: float = VACUUM_RETENTION_HOURS) -> DataFrame:
    """``log_type, layer, path`` of the files that compaction and refreshes have replaced and
    that are past retention, for the storage's delete tooling."""
    found = [
        (spec.topic, layer, path)
        for spec in ALL_TOPICS
        for layer in ("bronze", "silver", "gold")
        for path in lake.table(layer, spec).replaced_files(spark, retention_hours)
    ]
    return spark.createDataFrame(found, "log_type string, layer string, path string")


def daily(spark: SparkSession, lake: LakePaths, report_date: dt.date | str | None = None) -> DataFrame:
    """The daily job: report on the stored Gold tables and upsert the day's rows into the
    lakehouse's report table, which is returned. Fails if any topic's report fails, after
    the others are written."""
    use_utc(spark)
    reports = ReportTable(lake.reports, lake.format)
    reports.ensure(spark)
    failed = {}
    for spec in ALL_TOPICS:
        gold = lake.table("gold", spec).read(spark, gold_schema(spark, spec))
        rows = as_report_rows(peak_report(gold, spec, report_date), spec)
        try:
            with_retries(lambda rows=rows: reports.upsert(rows), retries=1)
        except Exception as error:
            logger.exception("%s: report failed", spec.topic)
            failed[spec.topic] = error
    if failed:
        raise RuntimeError(f"no report for {', '.join(failed)}") from next(iter(failed.values()))
    return reports.read(spark)


def _rows_of(table: FileSet, spark: SparkSession, schema, name: str) -> DataFrame:
    return table.read(spark, schema).agg(F.count(F.lit(1)).alias(name))


def lakehouse_operations(
    spark: SparkSession,
    tables_dir: str,
    report_date: dt.date | str | None = None,
    max_bad_fraction: float = 0.01,
    root: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """One lasting lakehouse: stream the checked records through all layers, then run the
    hourly and the daily job on its stored tables, twice. Returns each topic's verdict, row
    counts and report as stored at the end."""
    use_utc(spark)
    lake = LakePaths(root or work_dir(spark, "lakehouse"), file_format)
    ingest(spark, TopicSource(path=table_glob(tables_dir, "checked_records")), lake)
    date = dt.datetime.now(dt.timezone.utc).date() if report_date is None else report_date  # one date for both runs
    for _ in range(2):
        verdicts, reports = hourly(spark, lake, max_bad_fraction), daily(spark, lake, date)
    reports = reports.where(F.col("report_date") == F.lit(date).cast("date")).select("log_type", "total", "top_ip")
    sizes = reduce(
        DataFrame.unionByName,
        [
            _rows_of(lake.table("bronze", spec), spark, BRONZE_SCHEMA, "bronze_rows")
            .join(_rows_of(lake.table("silver", spec), spark, spec.silver_schema, "silver_rows"))
            .join(_rows_of(lake.table("gold", spec), spark, gold_schema(spark, spec), "gold_rows"))
            .withColumn("log_type", F.lit(spec.topic))
            for spec in ALL_TOPICS
        ],
    )
    return (
        verdicts.join(sizes, "log_type")
        .join(reports, "log_type")
        .select("log_type", "status", "compacted", "bronze_rows", "silver_rows", "gold_rows", "total", "top_ip")
    )


def refresh_by_load_date(spark: SparkSession, silver: DataFrame, gold: FileSet, spec: TopicSpec) -> list[tuple]:
    """One refresh for each UTC date on which Silver rows were loaded and which Gold doesn't
    have yet. Returns ``(detector, load_date, inserted, updated, gold_rows, count_total)``."""
    loaded = silver.withColumn("load_date", utc_date("ingestion_timestamp"))
    until = gold.newest(spark).notes.get("loaded_until")
    new = loaded if until is None else loaded.where(F.col("load_date") > F.lit(until).cast("date"))
    runs = []
    for (date,) in new.select("load_date").distinct().orderBy("load_date").collect():
        begin = dt.datetime.combine(date, dt.time(), dt.timezone.utc)
        # On the stored column itself, so that files of other days are skipped.
        day = silver.where(F.col("ingestion_timestamp").between(F.lit(begin), F.lit(begin + dt.timedelta(days=1, microseconds=-1))))
        notes = add_to_gold(gold, day, spec, {"loaded_until": str(date)}, {"loaded_until": until}).notes
        until = str(date)
        runs.append((spec.detector, date, *[notes[name] for name in ("inserted", "updated", "gold_rows", "count_total")]))
    return runs


def gold_incremental_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the three Gold tables current by adding only newly loaded Silver rows, one run
    per load date. Returns what each run changed and the table's totals after it."""
    use_utc(spark)
    lake = LakePaths(work_dir(spark, "gold-incremental"))
    runs = per_topic(lambda spec: refresh_by_load_date(spark, read_silver(spark, tables_dir, spec), lake.table("gold", spec), spec))
    return spark.createDataFrame(
        [run for topic_runs in runs for run in topic_runs],
        "detector string, load_date date, inserted bigint, updated bigint, gold_rows bigint, count_total bigint",
    )
