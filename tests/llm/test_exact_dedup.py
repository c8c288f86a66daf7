import hashlib
from collections import defaultdict

import pytest

from vigil.llm.exact_dedup import drop_exact_duplicates, exact_duplicates


def lower(text):
    return (text or "").encode().lower().decode()


def expected(texts, keep):
    groups = defaultdict(list)
    for doc_id, text in texts:
        groups[lower(text)].append(doc_id)
    out = []
    for doc_id, text in texts:
        ids = [i for i in groups[lower(text)] if i is not None]
        winner = (max if keep == "largest" else min)(ids, default=None)
        digest = hashlib.sha256(lower(text).encode()).hexdigest()
        out.append((doc_id, winner, len(groups[lower(text)]), digest))
    return sorted(out, key=str)


@pytest.mark.parametrize("keep", ["smallest", "largest"])
@pytest.mark.parametrize("fan_in", [2, 16])
def test_groups_equal_brute_force(make_docs, odd_texts, keep, fan_in):
    docs = make_docs(odd_texts).repartition(7)
    found = exact_duplicates(docs, keep=keep, fan_in=fan_in).collect()
    assert sorted([(r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found], key=str) == expected(odd_texts, keep)
    kept = [r.text_sha256 for r in found if r.kept]
    assert len(kept) == len(set(kept)) == len({lower(text) for _, text in odd_texts})
    assert all(r.doc_id == r.keep_id for r in found if r.kept)


@pytest.fixture(params=["1", "3"])
def small_batches(spark, request):
    """Tasks get their rows in several Arrow batches, as they do from 10,001 rows on."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, request.param)
    yield
    spark.conf.set(name, before)


def test_documents_left_from_partitions_of_several_batches(make_docs, odd_texts, small_batches):
    left = drop_exact_duplicates(make_docs(odd_texts).coalesce(1), keep="largest").collect()
    assert sorted(lower(r.text) for r in left) == sorted({lower(text) for _, text in odd_texts})


def test_groups_from_partitions_of_several_batches(make_docs, odd_texts, small_batches):
    found = exact_duplicates(make_docs(odd_texts).coalesce(1), keep="largest").collect()
    rows = sorted([(r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found], key=str)
    assert rows == expected(odd_texts, "largest")
    assert sum(r.kept for r in found) == len({lower(text) for _, text in odd_texts})


def test_hot_text_over_many_partitions(make_docs):
    texts = [(i, "Same TEXT" if i % 3 else f"text {i}") for i in range(3_000)]
    found = exact_duplicates(make_docs(texts).repartition(40), fan_in=3).where("kept").collect()
    assert sorted(r.doc_id for r in found) == [0, 1, *range(3, 3_000, 3)]


def test_documents_keep_their_columns(make_docs, odd_texts):
    docs = make_docs(odd_texts)
    left = drop_exact_duplicates(docs, keep="largest")
    assert left.schema == docs.schema
    assert sorted(lower(r.text) for r in left.collect()) == sorted({lower(text) for _, text in odd_texts})


def test_empty_table_and_wrong_arguments(make_docs):
    docs = make_docs({})
    assert exact_duplicates(docs).collect() == []
    assert drop_exact_duplicates(docs).collect() == []
    with pytest.raises(ValueError):
        exact_duplicates(docs, keep="newest")
