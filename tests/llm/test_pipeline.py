import os
import random

import corpus_pipeline
import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def story(rng, n=160):
    syllables = [a + b for a in "bdfgklmnprst" for b in "a e i o u an er in".split()]
    return " ".join("".join(rng.choices(syllables, k=rng.choice([1, 2, 3]))) for _ in range(n))


def run(spark, scratch, rows):
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(os.path.join(scratch, "documents.parquet"))
    return corpus_pipeline.run(spark, scratch)


def test_documents_with_nulls_copies_and_odd_texts(spark, scratch, odd_texts):
    rng = random.Random(3)
    good = [story(rng) for _ in range(40)]
    rows = [(i, text, "en" if i % 3 else None, "web" if i % 4 else None, None) for i, text in enumerate(good)]
    rows += [(100 + i, text.upper(), "en", "web", 1) for i, text in enumerate(good[:10])]  # exact copies but for case
    rows += [(200 + i, text + " end", "en", "web", 1) for i, text in enumerate(good[:20])]
    rows += [(None, good[0], None, None, None), (None, story(rng), None, None, None)]
    rows += [(300 + i, text, None, None, None) for i, (_, text) in enumerate(odd_texts)]
    found = run(spark, scratch, rows)
    assert found.columns == ["doc_id", "lang", "source", "ids", "n_tokens", "round_trip"]
    tokens = found.collect()
    assert tokens and all(row.round_trip and row.n_tokens == len(row.ids) > 0 for row in tokens)
    # No text is left twice, but for the copies that the mixture makes of one document.
    assert len({tuple(row.ids) for row in tokens}) == len({(row.doc_id, tuple(row.ids)) for row in tokens})


def test_each_stage_sees_what_the_one_before_kept(spark, make_docs):
    rng = random.Random(5)
    good = [story(rng) for _ in range(6)]
    docs = make_docs([(1, good[0]), (2, good[0]), (3, "too short"), (4, None), *enumerate(good[1:], 5)])
    expected = [{1, 2, *range(5, 10)}, {2, *range(5, 10)}, {2, *range(5, 10)}]
    for (_, stage), ids in zip(corpus_pipeline.STAGES, expected, strict=False):
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns
        docs = kept
        assert {row.doc_id for row in docs.collect()} == ids


def test_empty_table(spark, scratch):
    assert run(spark, scratch, []).collect() == []


def test_missing_table_is_an_error(spark, scratch):
    with pytest.raises(Exception, match="documents"):
        corpus_pipeline.run(spark, scratch)
