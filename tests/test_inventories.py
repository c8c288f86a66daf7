"""The blocklist and the payload inventory against plain Python versions."""

import ipaddress
import json
import random

from tests.helpers import DAY, rows, silver
from vigil.operators.quality import is_json_object, payload_field_inventory
from vigil.operators.threats import blocklist_networks
from vigil.sources.tables import read_table
from vigil.topics import ALL_TOPICS, AUTH, FIREWALL, GATEWAY


def brute_blocklist(events, min_events, min_length):
    """``events`` has the number of detector events of each address seen."""
    number = {ip: int(ipaddress.ip_address(ip)) for ip in events}
    bystanders = [number[ip] for ip, n in events.items() if n < min_events]

    def smallest(numbers):
        n_bits = (min(numbers) ^ max(numbers)).bit_length()
        return 32 - n_bits, min(numbers) >> n_bits << n_bits

    groups = []
    for ip in sorted((ip for ip, n in events.items() if n >= min_events), key=number.get):
        for group in groups:
            length, start = smallest([number[ip], number[group[0]]])
            if length >= min_length and not any(start <= other < start + 2 ** (32 - length) for other in bystanders):
                group.append(ip)
                break
        else:
            groups.append([ip])
    found = []
    for group in groups:
        length, start = smallest([number[ip] for ip in group])
        found.append((f"{ipaddress.ip_address(start)}/{length}", len(group), sum(events[ip] for ip in group)))
    return found


def test_blocklist_equals_brute_force(spark):
    rng = random.Random(2)
    events = {f"10.0.{rng.randrange(4)}.{rng.randrange(256)}": rng.choice([0, 1, 3, 3, 3, 3, 4]) for _ in range(120)}
    events |= {"10.9.0.1": 3, "10.9.0.2": 3, "10.9.0.3": 2, "255.255.255.255": 5, "0.0.0.0": 3}
    auth = [{"at": 1, "source_ip": ip, "status": "failed"} for ip, n in events.items() for _ in range(min(n, 2))]
    auth += [{"at": None, "source_ip": ip, "status": "success"} for ip in events]  # seen, though at no known time
    odd = [{"at": 1, "client_ip": ip, "status": 500} for ip in ("10.9.0.01", "x", None, "10.9.0.256") for _ in range(9)]
    more = [{"at": 7, "source_ip": ip, "action": "blocked"} for ip, n in events.items() for _ in range(n - 2)]
    logs = {AUTH.topic: silver(spark, AUTH, auth), FIREWALL.topic: silver(spark, FIREWALL, more), GATEWAY.topic: silver(spark, GATEWAY, odd)}
    for min_length in (24, 30, 8):
        found = blocklist_networks(logs, min_events=3, min_length=min_length)
        assert rows(found.drop("last_seen")) == rows(brute_blocklist(events, 3, min_length))
    assert {r.last_seen.minute for r in found.collect()} == {7}


def json_type(value):
    kinds = {str: "string", bool: "boolean", type(None): "null", dict: "object", list: "array"}
    return kinds.get(type(value), "number")


def test_inventory_equals_a_plain_reading(spark, sf01, data_root):
    # Made-up payloads with repeated names, nested objects and other values than objects.
    texts = ['{"a":1,"a":"two","Status":null}', '{"status":{"x":[1],"y":{}},"":1.5e3}', "[1]", None, '{"a":', "{}", '{"é \\" b":[{}],"big":1e99}']
    made_up = spark.createDataFrame([(t and t.encode(), "auth_logs", DAY) for t in texts], "value binary, topic string, timestamp timestamp")
    tables = [read_table(spark, folder, "broker_records").select("value", "topic", "timestamp") for folder in (sf01, f"{data_root}/odd")]
    for records in (made_up, *tables):
        expected = {}
        for row in records.where(is_json_object(records.value.cast("string"))).collect():
            for field, value in json.loads(row.value.decode("utf-8", "replace")).items():
                n, first, last = expected.get((row.topic, field, json_type(value)), (0, row.timestamp, row.timestamp))
                expected[row.topic, field, json_type(value)] = n + 1, min(first, row.timestamp), max(last, row.timestamp)
        columns = {spec.topic: spec.payload_columns for spec in ALL_TOPICS}
        expected = [(*key, *value, key[1] in columns.get(key[0], ())) for key, value in expected.items()]
        assert rows(payload_field_inventory(records)) == rows(expected)
