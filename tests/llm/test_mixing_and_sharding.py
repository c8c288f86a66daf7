import hashlib
import math
from collections import Counter

import pytest
import xxhash

from vigil.llm.mixing import mix_sources, source_rates
from vigil.llm.sharding import assign_shards, lookup_table


@pytest.fixture(scope="module")
def sources(spark):
    """Three sources: one with nearly all rows, a small one, and rows without a source."""
    return spark.range(12_000).selectExpr(
        "id AS doc_id", "'t' AS text", "CASE WHEN id % 12 = 0 THEN 'small' WHEN id % 12 < 11 THEN 'big' END AS source", "'mine' AS rate"
    )


def test_mixture_meets_its_weights(sources):
    weights = {"small": 3.0, "big": 1.0, None: 2.0, "absent": 0.0}
    mixed = mix_sources(sources, weights=weights, copy_col="copy")
    assert mixed.columns == [*sources.columns, "copy"]
    rows = mixed.collect()
    found = Counter(r.source for r in rows)
    for source, share in (("small", 6_000), ("big", 2_000), (None, 4_000)):
        assert abs(found[source] - share) < 5 * math.sqrt(share)
    repeats = Counter(Counter(r.doc_id for r in rows if r.source == "small").values())
    for k in range(1, 10):  # Poisson with mean 6
        assert abs(repeats[k] / 1_000 - math.exp(-6) * 6**k / math.factorial(k)) < 0.05
    assert len({(r.doc_id, r.copy) for r in rows}) == len(rows)
    first = [r.source for r in rows[:2_000]]
    assert len(set(first)) == 3
    again = mix_sources(sources.repartition(9), weights=weights, copy_col="copy").collect()
    assert {(r.doc_id, r.copy) for r in again} == {(r.doc_id, r.copy) for r in rows}


def test_large_rates_and_temperature(sources):
    rate = {r.source: r.rate * r.n_rows for r in source_rates(sources, temperature=0.0, epochs=2.0).collect()}
    assert all(abs(value - 8_000) < 1e-6 for value in rate.values())
    few = sources.where("doc_id < 24")
    assert abs(mix_sources(few, epochs=500.0, weights={"small": 1.0}).count() - 12_000) < 600


def mix_repeats(docs):
    return Counter((r.doc_id, r.text) for r in docs.collect())


def drawn_repeats(docs, epochs):
    """How often each row must be in the mixture, drawn one row at a time."""
    rows = docs.collect()
    sizes = Counter(r.source for r in rows)
    rates = {s: epochs * len(rows) * n**0.5 / sum(m**0.5 for m in sizes.values()) / n for s, n in sizes.items()}
    repeats = Counter()
    for row in rows:
        name = str(row.doc_id) if row.doc_id is not None else hashlib.sha256((row.text or "").encode()).hexdigest()
        steps = math.ceil(rates[row.source] / 16)
        rate = rates[row.source] / steps
        for step in range(1, steps + 1):
            digest = 42
            for part in (bytes(4), name.encode(), step.to_bytes(8, "little")):
                digest = xxhash.xxh64_intdigest(part, digest)
            uniform, k, below = (digest >> 11) / 2**53, 0, math.exp(-rate)
            while below <= uniform:
                k += 1
                below += math.exp(-rate) * rate**k / math.factorial(k)
            repeats[row.doc_id, row.text] += k
    return +repeats


def test_repeats_are_the_drawn_ones(sources):
    few = sources.where("doc_id < 900")
    assert mix_repeats(mix_sources(few, epochs=20.0)) == drawn_repeats(few, epochs=20.0)


def test_odd_tables(make_docs, odd_texts):
    assert mix_sources(make_docs({})).collect() == []
    docs = make_docs(odd_texts)
    assert mix_sources(docs, epochs=3.0).schema == docs.schema
    assert mix_repeats(mix_sources(docs, epochs=3.0)) == drawn_repeats(docs, epochs=3.0)
    with pytest.raises(ValueError):
        mix_sources(docs, weights={"nowhere": 1.0})


def test_slots_are_shared_evenly_and_stay_put():
    names = [f"shard {i}" for i in range(20)]
    table = lookup_table(names, 10_007)
    assert set(Counter(table).values()) <= {500, 501}
    fewer = lookup_table(names[:-1], 10_007)
    moved = sum(a != b for a, b in zip(table, fewer, strict=True) if a != 19)
    assert moved < 0.05 * 10_007
    for wrong in ([], ["a", "a"]):
        with pytest.raises(ValueError):
            lookup_table(wrong)
    with pytest.raises(ValueError):
        lookup_table(["a"], 100)


def test_slots_go_to_the_next_shard_in_turn_by_its_order_of_preference():
    names, size = ["a", "b", "c", "d", "e"], 101
    orders = []
    for name in names:
        digest = hashlib.sha256(name.encode()).digest()
        first, skip = int.from_bytes(digest[:8], "big") % size, int.from_bytes(digest[8:16], "big") % (size - 1) + 1
        orders.append([(first + i * skip) % size for i in range(size)])
    owners = {}
    while len(owners) < size:
        shard = len(owners) % len(names)
        owners[next(slot for slot in orders[shard] if slot not in owners)] = shard
    assert lookup_table(names, size) == [owners[slot] for slot in range(size)]


def test_assignment(make_docs, odd_texts):
    docs = make_docs([*odd_texts, *((i, "text") for i in range(100, 4_100))])
    placed = assign_shards(docs, ["a", "b", "c", "d"], size=101)
    assert placed.columns == [*docs.columns, "slot", "shard"]
    rows = placed.collect()
    assert len(rows) == 4_000 + len(odd_texts)
    table = lookup_table(["a", "b", "c", "d"], 101)
    assert all(r.shard == "abcd"[table[r.slot]] for r in rows)
    signed = lambda digest: digest - 2**64 if digest >> 63 else digest
    slots = {None: 42 % 101} | {r.doc_id: signed(xxhash.xxh64_intdigest(str(r.doc_id), 42)) % 101 for r in rows if r.doc_id is not None}
    assert all(r.slot == slots[r.doc_id] for r in rows)
    assert all(800 < n < 1_200 for n in Counter(r.shard for r in rows).values())
    assert len({(r.doc_id, r.shard) for r in rows}) == len({r.doc_id for r in rows})
    assert assign_shards(make_docs({}), ["a"]).collect() == []
