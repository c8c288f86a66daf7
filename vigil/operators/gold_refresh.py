"""Gold tables kept current by adding what is new.

Window counts can be added up, so new Silver rows change only the windows they fall
into. Gold is stored by the UTC date of the window's start: the counts of new rows are
merged into the dates they touch, and the other dates' files stay. All of it is
published in one step.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vigil.functions.buckets import utc_date
from vigil.operators.detect import gold_table
from vigil.sources.filesets import Change, FileSet, Version
from vigil.topics import TopicSpec

DATE = "window_date"


def gold_schema(spark: SparkSession, spec: TopicSpec) -> StructType:
    return gold_table(spark.createDataFrame([], spec.silver_schema), spec).schema


def add_to_gold(
    gold: FileSet, new_rows: DataFrame, spec: TopicSpec, notes: dict[str, Any], after: dict[str, Any], anew: bool = False
) -> Version:
    """Count ``new_rows`` (Silver) into a stored Gold table and add ``notes`` to its version.

    ``after`` are the notes that the table must have before: if it has others, another
    run has counted these rows, and nothing changes. With ``anew``, the new rows' counts
    replace all there are.
    The version's notes then also hold ``inserted`` and ``updated``, the Gold rows that
    were added and those whose count rose, and ``gold_rows`` and ``count_total`` of the
    whole table. They are measured while the rows are written.
    """
    spark = new_rows.sparkSession
    schema, count = gold_schema(spark, spec), F.col(spec.count_column)
    windows = ["window_start", "window_end", *spec.keys]
    # Written once: a few rows for each window and key, however many log rows there are.
    counted = gold.write(gold_table(new_rows, spec).withColumn(DATE, utc_date("window_start")), (DATE,))

    def by_date(files) -> dict[str, list[str]]:
        dates: dict[str, list[str]] = {}
        for path in files:
            dates.setdefault(path.rpartition(f"{DATE}=")[2].partition("/")[0], []).append(path)
        return dates

    def merge(base: Version) -> Change | None:
        if any(base.notes.get(name) != value for name, value in after.items()):
            return None
        totals = {name: 0 if anew else base.notes.get(name, 0) for name in ("gold_rows", "count_total")}
        if not counted:
            removed = frozenset(base.files) if anew else frozenset()
            return Change(removed=removed, notes={"inserted": 0, "updated": 0, **totals, **notes})
        stored = {} if anew else by_date(base.files)
        touched = [path for date in by_date(counted) for path in stored.get(date, [])]
        before = gold.read(spark, schema, touched).select(*windows, count.alias("old"), F.lit(None).cast("long").alias("new"))
        added = gold.read(spark, schema, list(counted)).select(*windows, F.lit(None).cast("long").alias("old"), count.alias("new"))
        merged = before.unionByName(added).groupBy(*windows).agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
        seen = Observation()
        merged = merged.observe(
            seen,
            F.count_if(F.col("old").isNull()).alias("inserted"),
            F.count_if(F.col("old").isNotNull() & F.col("new").isNotNull()).alias("updated"),
            F.coalesce(F.sum("new"), F.lit(0)).alias("events"),
        )
        total = (F.coalesce("old", F.lit(0)) + F.coalesce("new", F.lit(0))).alias(spec.count_column)
        files = gold.write(merged.select(*windows, total, utc_date("window_start").alias(DATE)), (DATE,))
        found = seen.get
        totals = {"gold_rows": totals["gold_rows"] + found["inserted"], "count_total": totals["count_total"] + found["events"]}
        changed = {"inserted": found["inserted"], "updated": found["updated"], **totals, **notes}
        return Change(files, frozenset(base.files if anew else touched), notes=changed)

    return gold.change(spark, merge)
