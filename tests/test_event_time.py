import datetime as dt

import pytest

from vigil.functions.event_time import event_time


CASES = [
    ("2026-06-01T12:00:00+00:00", dt.datetime(2026, 6, 1, 12, 0, 0)),
    ("2026-06-01T12:00:00Z", dt.datetime(2026, 6, 1, 12, 0, 0)),
    ("2026-06-01T14:00:00+02:00", dt.datetime(2026, 6, 1, 12, 0, 0)),
    ("2026-06-01T07:00:00-05:00", dt.datetime(2026, 6, 1, 12, 0, 0)),
    ("2026-06-01 12:00:00", dt.datetime(2026, 6, 1, 12, 0, 0)),
    ("2026-06-01T12:00:00.123456+00:00", dt.datetime(2026, 6, 1, 12, 0, 0, 123456)),
    ("2026-06-01T12:00:00.1234567Z", dt.datetime(2026, 6, 1, 12, 0, 0, 123456)),
    ("  2026-06-01T12:00:00Z \t", dt.datetime(2026, 6, 1, 12, 0, 0)),
    ("2026-3-1T9:00", dt.datetime(2026, 3, 1, 9, 0, 0)),
    ("2026-03-09T9:5:3", dt.datetime(2026, 3, 9, 9, 5, 3)),
    ("2026-03-09 09:05", dt.datetime(2026, 3, 9, 9, 5, 0)),
    ("2026-03-09T09:05+01:00", dt.datetime(2026, 3, 9, 8, 5, 0)),
    ("2026", None),
    ("2026-06-01", None),
    ("12:00:00", None),
    ("1780315200", None),
    ("01-06-2026 12:00", None),
    ("not-a-time", None),
    ("N/A", None),
    ("", None),
    ("   ", None),
    (None, None),
    ("2026-06-01T12:00:00 UTC", None),
    ("2026-06-01T12:00:00+0200", None),
    ("2026-13-01T12:00:00Z", None),
    ("2026-02-30T12:00:00Z", None),
    ("2026-06-01T24:00:00Z", None),
    ("2026-06-01  12:00:00", None),
]


@pytest.mark.parametrize("session_zone", ["UTC", "America/New_York"])
def test_event_time_grammar(spark, session_zone):
    spark.conf.set("spark.sql.session.timeZone", session_zone)
    try:
        df = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(CASES)], "i int, timestamp string")
        got = {
            r["i"]: r["us"]
            for r in df.select("i", event_time("timestamp").alias("t"))
            .selectExpr("i", "unix_micros(t) AS us")
            .collect()
        }
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    epoch = dt.datetime(1970, 1, 1)
    for i, (text, expected) in enumerate(CASES):
        want = None if expected is None else (expected - epoch) // dt.timedelta(microseconds=1)
        assert got[i] == want, text
