import datetime as dt
import math

from pyspark.sql import functions as F

from tests.helpers import DAY, duck, duck_rows, rows, silver
from vigil.operators.histories import abnormal_sources, beaconing_connections, late_event_losses, new_address_logins, with_largest_before
from vigil.plans import histories
from vigil.topics import AUTH, FIREWALL

def test_jobs_match_sql(spark, sf01, data_root):
    for tables in (sf01, f"{data_root}/odd"):
        con = duck(tables)
        for name in ("late_event_losses", "new_address_logins", "abnormal_sources", "beaconing_connections"):
            got, expected = rows(getattr(histories, name)(spark, tables)), duck_rows(con, getattr(histories, name.upper() + "_SQL"))
            assert len(got) == len(expected) > 0, name
            for one, two in zip(got, expected, strict=True):
                assert all(math.isclose(a, b, abs_tol=1e-6) if isinstance(a, float) else a == b for a, b in zip(one, two, strict=True)), name


def test_largest_before_crosses_days_and_ignores_ties(spark):
    hours = [0, 0, 5, 30, 30, 31, 80]
    table = spark.createDataFrame([("a", DAY + dt.timedelta(hours=h), h) for h in hours] + [("b", DAY, 9)], "k string, at timestamp, v long")
    found = with_largest_before(table, ["k"], "at", "v", "before").where("k = 'a'").select("v", "before").collect()
    assert sorted((r.v, r.before) for r in found) == [(0, None), (0, None), (5, 0), (30, 5), (30, 5), (31, 30), (80, 31)]


def test_late_events_by_hand(spark):
    failed = lambda at, loaded: {"status": "failed", "at": at, "loaded": loaded}
    # After minute 30 is loaded, the clock stands at 20: windows that end by then are closed.
    rows_ = [failed(30, 31), failed(1, 31), failed(17, 32), failed(17, 32), failed(20, 33), failed(2, 33), {"status": "success", "at": 500, "loaded": 31}]
    found = late_event_losses({AUTH: silver(spark, AUTH, rows_)}).collect()
    assert [(r.log_type, r.events, r.late_events, r.counted, r.lost) for r in found] == [("auth_logs", 6, 3, 19, 11)]


def test_new_addresses_by_hand(spark):
    login = lambda ip, at, status="success", user="ann": {"username": user, "source_ip": ip, "status": status, "at": at}
    table = [login("1", 0), login("2", 0), login("1", 5), login("3", 9, "failed"), login("3", 9, "failed"), login("3", 10), login("3", 10), login("3", 11, "failed")]
    table += [login("4", 2_000), login(None, 3), login("9", None), login("5", 4, user=None), login("1", 7, user="Ann"), login("4", 1, "SUCCESS")]
    found = new_address_logins(silver(spark, AUTH, table)).orderBy("first_login").collect()
    minutes = lambda t: (t.replace(tzinfo=dt.timezone.utc) - DAY).total_seconds() / 60
    assert [(r.source_ip, minutes(r.first_login), minutes(r.previous_login), *r[4:]) for r in found] == [("3", 10, 5, 2, 2, 2), ("4", 2_000, 10, 3, 0, 1)]


def test_abnormal_sources_by_hand(spark):
    failed = lambda ip, at, n: [{"status": "failed", "source_ip": ip, "at": at}] * n
    table = failed("a", 0, 2) + failed("b", 0, 2) + failed("surge", 60, 10) + failed("calm", 60, 9) + failed(None, 60, 50) + failed("later", 60 + 1_500, 99)
    found = abnormal_sources({AUTH: silver(spark, AUTH, table)}).select("ip", "events", "usual").distinct().collect()
    assert [tuple(r) for r in found] == [("surge", 10, 2.0)]  # five times as many: a tie counts


def test_beacons_by_hand(spark):
    call = lambda source, at: {"source_ip": source, "destination_ip": "d", "at": at}
    table = [call("timer", 60 * i) for i in range(30)] + [call("timer", 60)] + [call("person", at) for at in (0, 1, 50, 51)] + [call("rare", 1), call(None, 1)]
    found = {r.source_ip: r for r in beaconing_connections(silver(spark, FIREWALL, table)).collect()}
    assert set(found) == {"timer", "person"}
    assert (found["timer"].connections, found["timer"].mean_gap, found["timer"].variation) == (30, 3_600.0, 0.0)
    assert found["person"].variation > 1
    assert beaconing_connections(silver(spark, FIREWALL, []).where(F.lit(False))).count() == 0
