"""Report rows over Gold and the daily report table.

A topic report is one row: the cumulative total of the Gold count column and
the address on the single Gold row with the highest count (the "peak
window"). The total sums overlapping windows, so it is five times the number
of counted events; this is what the report has always stored and dashboards
compare against it. Both figures come from one aggregate over one scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vigil.functions.buckets import utc_date
from vigil.operators.detect import detector_rows, sliding_window
from vigil.topics import TopicSpec

NO_ROWS_TOP_IP = "None"  # what an empty Gold table reports as its top address


def _date_literal(report_date: dt.date | str | None) -> Column:
    if report_date is None:
        return F.current_date()
    if isinstance(report_date, str):
        report_date = dt.date.fromisoformat(report_date)
    return F.lit(report_date).cast("date")


def peak_key(count: Column, ip: Column) -> Column:
    """Sort key whose minimum is the peak row: highest count, then the
    smallest address by character order, NULL addresses last."""
    return F.struct((-count).alias("neg_count"), ip.isNull().alias("ip_null"), ip.alias("ip"))


def peak_report(gold: DataFrame, spec: TopicSpec, report_date: dt.date | str | None = None) -> DataFrame:
    """One report row: ``report_date, <total column>, top_ip``.

    An empty Gold table gives a total of 0 and the text ``'None'``; a NULL
    address that holds the peak is reported as NULL.
    """
    count = F.col(spec.count_column)
    ip = F.col(spec.address)
    summary = gold.agg(
        F.sum(count).alias("total"),
        F.count(F.lit(1)).alias("gold_rows"),
        F.min(peak_key(count, ip)).alias("peak"),
    )
    return summary.select(
        _date_literal(report_date).alias("report_date"),
        F.coalesce(F.col("total"), F.lit(0)).cast("long").alias(spec.total_column),
        F.when(F.col("gold_rows") == 0, F.lit(NO_ROWS_TOP_IP)).otherwise(F.col("peak.ip")).alias("top_ip"),
    )


def as_report_rows(report: DataFrame, spec: TopicSpec) -> DataFrame:
    """Reshape a topic report to the daily report table's columns.

    A missing total becomes 0; a report without an address column gets the
    text ``'None'``. A NULL address (a NULL peak row) is stored as NULL, as
    the report table has always held it.
    """
    top_ip = F.col("top_ip") if "top_ip" in report.columns else F.lit(NO_ROWS_TOP_IP)
    return report.select(
        F.col("report_date").cast("date").alias("report_date"),
        F.lit(spec.topic).alias("log_type"),
        F.coalesce(F.col(spec.total_column).cast("long"), F.lit(0).cast("long")).alias("total"),
        top_ip.alias("top_ip"),
    )


def report_history(silver: DataFrame, spec: TopicSpec) -> DataFrame:
    """The report-table row of every past day on which rows were loaded, as the
    daily job would have written it at that day's end.

    A row counts from the UTC date of its ``ingestion_timestamp`` on. A Gold
    row's count only grows, so the peak up to a day is the best of all counts
    reached by then. Each log row is therefore counted once, not once a day.
    """
    dated = silver.withColumn("report_date", utc_date("ingestion_timestamp"))
    counts = (
        detector_rows(dated, spec)
        .groupBy(sliding_window().alias("window"), *spec.keys, "report_date")
        .agg(F.count(F.lit(1)).alias("added"))
    )
    by_gold_row = Window.partitionBy("window", *spec.keys).orderBy("report_date")
    reached = counts.withColumn("reached", F.sum("added").over(by_gold_row))
    days = reached.groupBy("report_date").agg(
        F.sum("added").alias("added"), F.min(peak_key(F.col("reached"), F.col(spec.address))).alias("peak")
    )
    all_days = dated.select("report_date", F.lit(spec.topic).alias("log_type")).distinct()
    so_far = Window.partitionBy("log_type").orderBy("report_date")  # one row a day
    return (
        all_days.join(days, "report_date", "left")
        .withColumn("total", F.coalesce(F.sum("added").over(so_far), F.lit(0)).cast("long"))
        .withColumn("peak", F.min("peak").over(so_far))
        .withColumn("top_ip", F.when(F.col("peak").isNull(), F.lit(NO_ROWS_TOP_IP)).otherwise(F.col("peak.ip")))
        .select(*REPORT_COLUMNS)
    )


REPORT_KEY = ["log_type", "report_date"]
REPORT_COLUMNS = ["report_date", "log_type", "total", "top_ip"]


def upsert_reports(existing: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Insert or replace report rows by (log_type, report_date).

    Existing rows whose key appears in ``new_rows`` are replaced; all others
    stay. Applying the same rows twice gives the same table as once.
    """
    new_rows = new_rows.select(*REPORT_COLUMNS).dropDuplicates(REPORT_KEY)
    kept = existing.select(*REPORT_COLUMNS).join(new_rows.select(*REPORT_KEY), REPORT_KEY, "left_anti")
    return kept.unionByName(new_rows).select(*REPORT_COLUMNS)


def report_deltas(reports: DataFrame) -> DataFrame:
    """Turn cumulative report totals into per-day increases per log type.

    The report table holds about one row per topic per day, so a window per
    log type sorts a few hundred rows per year; it never grows with the logs.
    """
    by_type = Window.partitionBy("log_type").orderBy("report_date")
    previous = F.lag("report_date").over(by_type)
    previous_total = F.lag("total").over(by_type)
    return reports.select(
        "log_type",
        "report_date",
        "total",
        previous.alias("previous_date"),
        (F.col("total") - previous_total).alias("increase"),
        F.datediff(F.col("report_date"), previous).alias("days_between"),
        "top_ip",
    )
