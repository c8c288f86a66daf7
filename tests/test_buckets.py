import datetime as dt

from pyspark.sql import functions as F

from vigil.functions.buckets import MICROS_PER_MINUTE, floor_to, utc_date, utc_hour
from vigil.functions.event_time import event_time


def test_buckets_are_utc_whatever_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        df = spark.createDataFrame(
            [("2026-03-09T01:30:00+02:00",), ("2026-03-08T23:59:59.999999Z",), ("2026-03-09T00:04:59-00:00",)],
            "timestamp string",
        ).select(event_time("timestamp").alias("t"))
        got = df.select(
            utc_date("t").alias("d"),
            F.unix_micros(utc_hour("t")).alias("h"),
            F.unix_micros(floor_to("t", 5 * MICROS_PER_MINUTE)).alias("w"),
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    epoch = dt.datetime(1970, 1, 1)
    us = lambda y, mo, d, h, mi: (dt.datetime(y, mo, d, h, mi) - epoch) // dt.timedelta(microseconds=1)
    assert [(r["d"], r["h"], r["w"]) for r in got] == [
        (dt.date(2026, 3, 8), us(2026, 3, 8, 23, 0), us(2026, 3, 8, 23, 30)),
        (dt.date(2026, 3, 8), us(2026, 3, 8, 23, 0), us(2026, 3, 8, 23, 55)),
        (dt.date(2026, 3, 9), us(2026, 3, 9, 0, 0), us(2026, 3, 9, 0, 0)),
    ]



def test_last_microsecond_of_a_distant_day(spark):
    times = spark.sql("SELECT timestamp_micros(253402300799999999) AS t UNION ALL SELECT timestamp_micros(-1)")
    days = [r[0] for r in times.select(utc_date("t").cast("string")).collect()]
    assert days == ["9999-12-31", "1969-12-31"]
