import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from vigil.llm.toxicity import TextKernel, WordKernel, fit, toxicity, train, words_of
from vigil.sources.tables import read_table

INSULTS = ["blorghead", "snifwit", "grubling"]  # made up for the test


def sample(rng, n):
    """Made-up sentences, every third of them with invented insults."""
    texts, labels = [], []
    for number in range(n):
        words = ["".join(rng.choices(["ta", "lo", "mi", "ren", "su", "ka", "pe"], k=rng.randrange(1, 4))) for _ in range(30)]
        if number % 3 == 0:
            words[rng.randrange(30)] = rng.choice(INSULTS)
        texts.append(" ".join(words))
        labels.append(number % 3 == 0)
    return texts, np.array(labels)


def test_similar_words():
    kernel = WordKernel(["blorghead", "table"])
    words = ["blorghead", "blor.ghead", "blorgheads", "bloorghead", "cabbage", "", "é"]
    like, values = kernel.similarities(words)
    assert like.tolist() == [0, 1, 2, 3]
    assert values[0, 0] == pytest.approx(1) and (values[:, 1] == 0).all()
    assert words_of("you b l o r g\nX y") == ["you", "blorg", "x", "y"]


def test_gapped_insults_on_unseen_texts(spark, make_docs, odd_texts):
    rng = random.Random(9)
    model = fit(*sample(rng, 900))
    texts, labels = sample(rng, 300)
    changed = [t.replace("blorghead", "blo-rghead").replace("snifwit", "s n i f w i t").replace("grubling", "GRUBB.LING") for t in texts]
    docs = make_docs([*enumerate(changed), *((1_000 + i, text) for i, (_, text) in enumerate(odd_texts))])
    scores = {r.doc_id: r.score for r in docs.select("doc_id", toxicity(spark, F.col("text"), model).alias("score")).collect()}
    assert all(0 <= score <= 1 for score in scores.values())
    found = np.array([scores[i] >= 0.3 for i in range(300)])
    assert (found == labels).mean() > 0.97
    assert all(scores[i] < 0.3 for i in scores if i >= 1_000)
    with pytest.raises(ValueError):
        fit(["a"], np.array([True]))


def test_insults_with_a_mark_between_all_letters():
    rng = random.Random(10)
    model = fit(*sample(rng, 900))
    texts, labels = sample(rng, 300)
    kernel = TextKernel(model.landmarks)
    for mark in (".", "-", "_", "*", "..", "\u200b"):
        changed = [" ".join(mark.join(word) if word in INSULTS else word for word in text.split()) for text in texts]
        assert ((model.scores(kernel.sums(changed)) >= 0.3) == labels).mean() > 0.97, mark


def test_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = train(docs, labels.where("doc_id % 3 > 0"))
    held_out = docs.join(labels.where("doc_id % 3 = 0"), "doc_id")
    rows = held_out.select("toxic", toxicity(spark, F.col("text"), model).alias("score")).collect()
    hits = sum(r.toxic == 1 and r.score >= 0.3 for r in rows)
    assert hits / sum(r.toxic for r in rows) > 0.85
    assert hits / sum(r.score >= 0.3 for r in rows) > 0.9


def test_texts_of_a_few_letters():
    kernel = TextKernel(["blorghead", "snifwit"])
    for text in ("", "a", "ab", "a b", "blo", "."):
        assert kernel.sums([text]).shape == (1, 4)


def test_tables_without_texts_of_both_labels(spark, make_docs):
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, None), (None, 1), (1, 1)], "doc_id long, toxic int")
    scores = lambda docs, model: [r.score for r in docs.select(toxicity(spark, F.col("text"), model).alias("score")).collect()]
    docs = make_docs({1: "one text", 2: "another", 3: None})
    assert scores(make_docs({}), train(make_docs({}), labels)) == []
    for known, expected in ((labels.limit(0), 0), (labels.where("toxic = 0"), 0), (labels.where("toxic = 1"), 1)):
        assert scores(docs, train(docs, known)) == pytest.approx([expected] * 3, abs=1e-6)
