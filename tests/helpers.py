"""Shared test helpers: DuckDB over the table files, and result comparison."""

import datetime as dt
import glob
import math
import os

import duckdb


def duck(tables_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
    return con


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if isinstance(value, (bytes, bytearray)):
        return bytes(value)
    return value


def rows(df_or_rows):
    """A sorted list of normalised tuples, for multiset comparison."""
    items = df_or_rows.collect() if hasattr(df_or_rows, "collect") else df_or_rows
    out = [tuple(_norm(v) for v in r) for r in items]
    return sorted(out, key=lambda r: tuple((v is None, str(type(v)), v if v is not None else 0) for v in r))


def duck_rows(con, sql):
    return rows(con.execute(sql).fetchall())


DAY = dt.datetime(2026, 3, 10, tzinfo=dt.timezone.utc)


def silver(spark, spec, records):
    """Typed rows from dictionaries, made up for the tests; event times are minutes after ``DAY``."""
    at = lambda minute: DAY + dt.timedelta(minutes=minute)
    full = [
        {f.name: r.get(f.name) for f in spec.silver_schema.fields}
        | {"timestamp": at(r["at"]).isoformat() if r.get("at") is not None else None, "ingestion_timestamp": at(r.get("loaded", 0))}
        for r in records
    ]
    return spark.createDataFrame([tuple(r.values()) for r in full], spec.silver_schema)
