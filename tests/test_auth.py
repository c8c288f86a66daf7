"""Order-dependent auth analyses against brute-force Python versions, on rows
the test builds, including odd ones (NULL address, NULL or cased status,
repeated rows, equal times, gaps of exactly five minutes)."""

import datetime as dt
import random
from collections import defaultdict

from tests.helpers import duck, duck_rows, rows
from vigil.operators.auth import attack_bursts, login_success_after_failures
from vigil.operators.graph import credential_stuffing_clusters
from vigil.plans import analytics
from vigil.topics import AUTH

BASE = dt.datetime(2026, 3, 9, 12, 0, 0)


def _make(spark, events):
    """events: (ip, username, status, seconds after BASE or None)."""
    data = []
    for ip, user, status, sec in events:
        text = None if sec is None else (BASE + dt.timedelta(seconds=sec)).strftime("%Y-%m-%dT%H:%M:%S.%f+00:00")
        data.append((BASE, BASE, text, "ssh_auth", ip, user, status, 22, "m"))
    return spark.createDataFrame(data, AUTH.silver_schema)


def _events(seed=7, n=400):
    # Login events made up for the test, with odd rows mixed in.
    rng = random.Random(seed)
    ips = ["10.0.0.1", "10.0.0.2", "10.0.0.3", None]
    users = ["root", "admin", "ÿser", None]
    statuses = ["failed", "failed", "success", "FAILED", None]
    out = []
    t = 0
    for _ in range(n):
        t += rng.choice([0, 1, 30, 60, 299, 300, 301, 900])
        out.append((rng.choice(ips), rng.choice(users), rng.choice(statuses), t))
    out.append(("10.0.0.1", "root", "failed", None))
    out.extend(out[:20])
    return out


def _bursts_brute(events):
    by_ip = defaultdict(list)
    for ip, user, status, sec in events:
        if status == "failed" and sec is not None:
            by_ip[ip].append((sec, user))
    result = []
    for ip, items in by_ip.items():
        items.sort(key=lambda item: item[0])
        current = None
        for sec, user in items:
            if current is None or sec - current["last"] >= 300:
                if current:
                    result.append(current)
                current = {"ip": ip, "first": sec, "last": sec, "n": 0, "users": set()}
            current["last"] = sec
            current["n"] += 1
            if user is not None:
                current["users"].add(user)
        result.append(current)
    return sorted(
        (r["ip"] or "", r["first"], r["last"], r["n"], len(r["users"])) for r in result
    )


def test_attack_bursts_matches_brute_force(spark):
    events = _events()
    got = attack_bursts(_make(spark, events)).collect()
    secs = lambda t: int((t - BASE).total_seconds())
    mine = sorted(
        (r["source_ip"] or "", secs(r["burst_start"]), secs(r["burst_end"]), r["attempts"], r["distinct_users"])
        for r in got
    )
    assert mine == _bursts_brute(events)


def test_success_after_failures_matches_brute_force(spark):
    events = _events(seed=11)
    got = login_success_after_failures(_make(spark, events)).collect()
    secs = lambda t: int((t - BASE).total_seconds())
    mine = sorted((r["source_ip"], r["username"] or "", secs(r["success_time"]), r["prior_failures"]) for r in got)
    fails = [(ip, sec) for ip, _, st, sec in events if st == "failed" and sec is not None]
    want = []
    for ip, user, st, sec in events:
        if st == "success" and ip is not None and sec is not None:
            n = sum(1 for fip, fsec in fails if fip == ip and sec - 300 <= fsec < sec)
            if n:
                want.append((ip, user or "", sec, n))
    assert mine == sorted(want)


def test_successes_of_a_very_busy_address(spark):
    # Made-up events: one address, all within the same five minutes.
    rows = spark.range(100_000).selectExpr(
        "timestamp'2026-03-09 12:00:00' AS kafka_timestamp",
        "date_format(timestamp_micros(1773057600000000 + id * 1000), \"yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'\") AS timestamp",
        "'10.0.0.1' AS source_ip",
        "'root' AS username",
        "if(id % 2 = 0, 'failed', 'success') AS status",
    )
    found = login_success_after_failures(rows).selectExpr("count(*)", "sum(prior_failures)", "max(prior_failures)").first()
    assert tuple(found) == (50_000, 50_000 * 50_001 // 2, 50_000)


def test_clusters_match_union_find(spark):
    rng = random.Random(3)
    events = []
    for _ in range(300):
        events.append((f"10.1.{rng.randrange(40)}.{rng.randrange(3)}", f"user{rng.randrange(60)}", "failed", 0))
    events += [("10.9.9.9", None, "failed", 0), (None, "user1", "failed", 0), ("10.8.8.8", "lonely", "success", 0)]
    got = {r["source_ip"]: (r["cluster"], r["cluster_ips"], r["cluster_users"]) for r in
           credential_stuffing_clusters(_make(spark, events)).collect()}

    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for ip, user, st, _ in events:
        if st == "failed" and ip is not None and user is not None:
            parent[find(("ip", ip))] = find(("user", user))
    groups = defaultdict(set)
    for node in list(parent):
        groups[find(node)].add(node)
    want = {}
    for members in groups.values():
        ips = sorted(n[1] for n in members if n[0] == "ip")
        users = [n for n in members if n[0] == "user"]
        for ip in ips:
            want[ip] = (ips[0], len(ips), len(users))
    assert got == want


def test_auth_queries_match_sql_on_odd_tables(spark, data_root):
    odd = f"{data_root}/odd"
    con = duck(odd)
    for name in [
        "failed_logins_hourly",
        "attack_bursts",
        "credential_stuffing_users",
        "login_success_after_failures",
        "failed_login_ratio_by_ip",
        "top_targeted_usernames",
    ]:
        got = rows(getattr(analytics, name)(spark, odd))
        assert got == duck_rows(con, getattr(analytics, name.upper() + "_SQL")), name


def test_clusters_on_real_table_match_union_find(spark, sf01):
    from vigil.sources.tables import read_silver

    auth = read_silver(spark, sf01, AUTH)
    got = {r["source_ip"]: (r["cluster"], r["cluster_ips"], r["cluster_users"])
           for r in credential_stuffing_clusters(auth).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in auth.select("source_ip", "username", "status").collect():
        if r["status"] == "failed" and r["source_ip"] is not None and r["username"] is not None:
            parent[find(("ip", r["source_ip"]))] = find(("user", r["username"]))
    groups = defaultdict(set)
    for node in list(parent):
        groups[find(node)].add(node)
    want = {}
    for members in groups.values():
        ips = sorted(n[1] for n in members if n[0] == "ip")
        n_users = sum(1 for n in members if n[0] == "user")
        for ip in ips:
            want[ip] = (ips[0], len(ips), n_users)
    assert got == want
