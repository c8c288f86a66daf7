"""Event time: the payload's ``timestamp`` text read as a UTC instant.

Accepted text is ``yyyy-m[m]-d[d]``, then ``T`` or one space, then
``h[h]:m[m][:s[s][.fraction]]``, then optionally ``Z`` or ``+hh:mm`` /
``-hh:mm``; surrounding white space is ignored and text without a zone is UTC.
Anything else (blank, ``N/A``, epoch digits, day-first dates, named zones,
``+hhmm``) has no event time.

Spark's own string-to-timestamp cast is more lenient than that (it accepts a
bare year, a date alone, zone names and ``+hhmm``) and, without a zone, depends
on the session time zone. So the text is first checked against the grammar and
then cast with an explicit zone, which keeps the result independent of the
session. Everything stays a built-in expression inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The full grammar; groups are year, month, day, hour, minute, second, fraction, zone.
STRICT_PATTERN = (
    r"^\s*(\d{4})-(\d{1,2})-(\d{1,2})[T ](\d{1,2}):(\d{1,2})"
    r"(?::(\d{1,2})(?:\.(\d+))?)?(Z|[+-]\d{2}:\d{2})?\s*$"
)
# The shape producers normally emit; Spark casts it directly.
ZONED_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})$"
NAIVE_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$"


def _group(text: Column, index: int) -> Column:
    return F.regexp_extract(text, STRICT_PATTERN, index)


def _canonical(text: Column) -> Column:
    """Rewrite grammar-conforming text as ``yyyy-MM-ddTHH:mm:ss.ffffff<zone>``."""
    zone = _group(text, 8)
    return F.concat(
        _group(text, 1),
        F.lit("-"),
        F.lpad(_group(text, 2), 2, "0"),
        F.lit("-"),
        F.lpad(_group(text, 3), 2, "0"),
        F.lit("T"),
        F.lpad(_group(text, 4), 2, "0"),
        F.lit(":"),
        F.lpad(_group(text, 5), 2, "0"),
        F.lit(":"),
        F.lpad(_group(text, 6), 2, "0"),
        F.lit("."),
        F.rpad(F.substring(_group(text, 7), 1, 6), 6, "0"),
        F.when(zone == "", F.lit("Z")).otherwise(zone),
    )


def event_time(text: Column | str = "timestamp") -> Column:
    """Parse event-time text to a TIMESTAMP; NULL when it does not conform."""
    if isinstance(text, str):
        text = F.col(text)
    return (
        F.when(text.rlike(ZONED_PATTERN), text.try_cast("timestamp"))
        .when(text.rlike(NAIVE_PATTERN), F.concat(text, F.lit("Z")).try_cast("timestamp"))
        .when(text.rlike(STRICT_PATTERN), _canonical(text).try_cast("timestamp"))
    )


def with_event_time(df, source: str = "timestamp", name: str = "event_time"):
    """Add the parsed event time as a column."""
    return df.withColumn(name, event_time(source))


# DuckDB rendering of the same rule, used by the SQL statements that state
# what the queries return. ``p`` is a struct of the grammar's groups and the
# zone offset is applied by hand, so no time-zone extension is needed.
EVENT_TIME_DUCKDB_PARTS = (
    "CASE WHEN regexp_full_match(\"timestamp\", '\\s*\\d{4}-\\d{1,2}-\\d{1,2}[T ]\\d{1,2}:\\d{1,2}"
    "(:\\d{1,2}(\\.\\d+)?)?(Z|[+-]\\d{2}:\\d{2})?\\s*') THEN regexp_extract(\"timestamp\", "
    "'^\\s*(\\d{4})-(\\d{1,2})-(\\d{1,2})[T ](\\d{1,2}):(\\d{1,2})(?::(\\d{1,2})(?:\\.(\\d+))?)?"
    "(Z|[+-]\\d{2}:\\d{2})?\\s*$', ['y', 'mo', 'd', 'h', 'mi', 's', 'f', 'z']) END"
)

EVENT_TIME_DUCKDB = (
    "try_cast(p.y || '-' || lpad(p.mo, 2, '0') || '-' || lpad(p.d, 2, '0') || ' ' || "
    "lpad(p.h, 2, '0') || ':' || lpad(p.mi, 2, '0') || ':' || lpad(p.s, 2, '0') || '.' || "
    "rpad(left(p.f, 6), 6, '0') AS TIMESTAMP) - to_minutes(CASE WHEN p.z IN ('', 'Z') THEN 0 "
    "ELSE (CASE WHEN left(p.z, 1) = '-' THEN -1 ELSE 1 END) * "
    "(CAST(substr(p.z, 2, 2) AS INTEGER) * 60 + CAST(substr(p.z, 5, 2) AS INTEGER)) END)"
)


def duckdb_with_event_time(table: str) -> str:
    """A DuckDB subquery over ``table`` that adds ``event_time``."""
    return (
        f"(SELECT * EXCLUDE (p), {EVENT_TIME_DUCKDB} AS event_time "
        f"FROM (SELECT *, {EVENT_TIME_DUCKDB_PARTS} AS p FROM {table}))"
    )
