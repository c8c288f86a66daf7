import datetime as dt

from pyspark.sql import functions as F

from tests.helpers import duck, duck_rows, rows
from vigil.operators.detect import gold_table
from vigil.plans import detectors
from vigil.sources.tables import read_silver
from vigil.topics import AUTH, FIREWALL, GATEWAY


def _auth_rows(spark, data):
    cols = AUTH.silver_schema
    full = [(dt.datetime(2026, 3, 9), dt.datetime(2026, 3, 9), *r) for r in data]
    return spark.createDataFrame(full, cols)


def test_window_edges_and_filter(spark):
    # Login events made up for the test.
    # An event at exactly 12:05:00 is in the windows starting 12:01..12:05.
    df = _auth_rows(
        spark,
        [
            ("2026-03-09T12:05:00Z", "ssh_auth", "10.0.0.1", "u", "failed", 22, "m"),
            ("2026-03-09T12:05:00Z", "ssh_auth", "10.0.0.1", "u", "FAILED", 22, "m"),
            ("2026-03-09T12:05:00Z", "ssh_auth", "10.0.0.1", "u", "failed ", 22, "m"),
            ("2026-03-09T12:05:00Z", "ssh_auth", "10.0.0.1", "u", None, 22, "m"),
            ("junk", "ssh_auth", "10.0.0.1", "u", "failed", 22, "m"),
            ("2026-03-09T12:05:30Z", "ssh_auth", None, "u", "failed", 22, "m"),
        ],
    )
    gold = gold_table(df, AUTH)
    got = {(r["window_start"].strftime("%H:%M"), r["source_ip"]): r["failed_attempts"] for r in gold.collect()}
    starts = ["12:01", "12:02", "12:03", "12:04", "12:05"]
    assert {k: v for k, v in got.items() if k[1] == "10.0.0.1"} == {(s, "10.0.0.1"): 1 for s in starts}
    assert {k: v for k, v in got.items() if k[1] is None} == {(s, None): 1 for s in starts}
    assert gold.columns == ["window_start", "window_end", "source_ip", "failed_attempts"]
    assert all(
        (r["window_end"] - r["window_start"]) == dt.timedelta(minutes=5) for r in gold.collect()
    )


def test_total_is_five_times_kept_rows(spark, sf01):
    for spec in (AUTH, FIREWALL, GATEWAY):
        silver = read_silver(spark, sf01, spec)
        from vigil.operators.detect import detector_rows

        kept = detector_rows(silver, spec).count()
        total = gold_table(silver, spec).agg(F.sum(spec.count_column)).first()[0]
        assert total == 5 * kept


def test_gold_tables_match_sql(spark, sf01):
    con = duck(sf01)
    for fn, sql in [
        (detectors.gold_brute_force, detectors.GOLD_BRUTE_FORCE_SQL),
        (detectors.gold_firewall_blocked, detectors.GOLD_FIREWALL_BLOCKED_SQL),
        (detectors.gold_api_error, detectors.GOLD_API_ERROR_SQL),
    ]:
        assert rows(fn(spark, sf01)) == duck_rows(con, sql)


def test_gold_on_odd_tables(spark, data_root):
    odd = f"{data_root}/odd"
    con = duck(odd)
    assert rows(detectors.gold_brute_force(spark, odd)) == duck_rows(con, detectors.GOLD_BRUTE_FORCE_SQL)
