import random

import numpy as np
import xxhash

from vigil.llm.simhash import drop_near_duplicates, fingerprint_groups, fuzzy_keys, near_duplicates, thinned_links

WORDS = [f"w{i}" for i in range(400)]


def brute_fingerprint(text, shingle=4):
    words = (text or "").encode().lower().split()
    grams = [b" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(gram, 42) for gram in grams]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(nodes, linked):
    parent = {node: node for node in nodes}

    def root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    nodes = list(nodes)
    for i, a in enumerate(nodes):
        for b in nodes[:i]:
            if linked(a, b):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {node: root(node) for node in nodes}


def test_keys_find_every_error_pattern():
    rng = random.Random(5)
    words = np.array([rng.getrandbits(63) for _ in range(3_000)], dtype=np.int64)
    for errors in range(5):
        flips = [sum(1 << bit for bit in rng.sample(range(64), errors)) for _ in words]
        others = (words.view(np.uint64) ^ np.array(flips, dtype=np.uint64)).view(np.int64)
        where = np.arange(len(words))
        order = {int(word): i for i, word in enumerate(words)} | {int(word): i for i, word in enumerate(others)}
        one = {(key, order[int(word)]) for keys, prints in fuzzy_keys(words) for key, word in zip(keys.tolist(), prints, strict=True)}
        two = {(key, order[int(word)]) for keys, prints in fuzzy_keys(others) for key, word in zip(keys.tolist(), prints, strict=True)}
        assert {i for _, i in one & two} == set(where.tolist())


def test_groups_equal_brute_force(make_docs, odd_texts):
    rng = random.Random(1)
    texts = list(odd_texts)
    for number in range(100, 130):
        words = rng.choices(WORDS, k=rng.randrange(5, 400))
        texts.append((number, " ".join(words)))
        for copy in range(rng.randrange(5)):
            words[rng.randrange(len(words))] = "changed"
            texts.append((1_000 * (copy + 1) + number, "\n".join(words)))
    prints = {i: brute_fingerprint(text) for i, text in texts if i is not None}
    groups = components(prints, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    assert len(set(groups.values())) < len(groups) - 20
    found = near_duplicates(make_docs(texts)).collect()
    assert len(found) == len(texts)
    assert {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in found if r.doc_id is not None} == {
        i: (prints[i], groups[i]) for i in prints
    }
    left = drop_near_duplicates(make_docs(texts))
    ids = [r.doc_id for r in left.collect()]
    assert sorted(i for i in ids if i is not None) == sorted(set(groups.values()))
    assert left.columns == make_docs([]).columns


def test_rows_without_an_id_or_with_a_shared_one(make_docs):
    rng = random.Random(6)
    texts = [" ".join(rng.choices(WORDS, k=200)) for _ in range(12)]
    rows = [(None, text) for text in texts[:8]] + [(7, text) for text in texts[8:]]
    copies = [(None, texts[0]), (None, texts[1].upper()), (3, texts[2]), (None, texts[8]), (7, texts[9]), (9, texts[9])]
    left = [(r.doc_id, r.text.lower()) for r in drop_near_duplicates(make_docs(rows + copies)).collect()]
    expected = [(3 if text == texts[2] else doc_id, text) for doc_id, text in rows]
    assert sorted(left, key=str) == sorted(expected, key=str)


def test_crowded_buckets_are_compared_in_blocks(spark):
    rng = random.Random(3)
    prints = {rng.getrandbits(62) for _ in range(20)}
    for _ in range(300):
        prints.add(rng.choice(sorted(prints)) ^ (1 << rng.randrange(62)) ^ (1 << rng.randrange(62)))
    table = spark.createDataFrame([(p,) for p in prints], "print long")
    groups = components(sorted(prints), lambda a, b: (a ^ b).bit_count() <= 4)
    linked = {p: g for p, g in groups.items() if list(groups.values()).count(g) > 1}
    for bucket_rows in (5, 20_000):
        assert {r.node: r.component for r in fingerprint_groups(table, bucket_rows=bucket_rows).collect()} == linked


def test_dense_groups_have_few_links(spark):
    rng = random.Random(11)
    near = set()
    while len(near) < 2_000:  # copies of one text with up to 3 changed bits
        near.add(0x123456789ABCDEF ^ sum(1 << bit for bit in rng.sample(range(62), rng.randrange(4))))
    prints = np.array(sorted(near))
    keys = {}
    for buckets, members in fuzzy_keys(prints):
        for bucket, member in zip(buckets.tolist(), members.tolist(), strict=True):
            keys.setdefault(bucket, []).append(member)
    links = {(members[0], other) for members in map(sorted, keys.values()) for other in members[1:] if (members[0] ^ other).bit_count() <= 4}
    assert len(links) > 20_000
    thinned = [tuple(link) for link in thinned_links(spark.createDataFrame(sorted(links), "src long, dst long")).collect()]
    assert len(thinned) < 2 * len(prints)

    def groups(pairs):
        parent = {int(node): int(node) for node in prints}

        def root(node):
            while parent[node] != node:
                parent[node] = parent[parent[node]]
                node = parent[node]
            return node

        for one, two in pairs:
            parent[max(root(one), root(two))] = min(root(one), root(two))
        return {node: root(node) for node in parent}

    assert groups(thinned) == groups(links)


def test_empty_table(make_docs):
    assert near_duplicates(make_docs({})).collect() == []
    assert drop_near_duplicates(make_docs({})).collect() == []
