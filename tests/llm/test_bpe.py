import os
import random
import sys
import tracemalloc
import unicodedata

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from vigil.llm.bpe import Encoder, decode, encode, read_vocabulary

tokenizers = pytest.importorskip("tokenizers")


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def library_ids(path, texts):
    return [e.ids for e in tokenizers.Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]


def own_ids(path, texts):
    encoder = Encoder(read_vocabulary(path), max_words=100)
    encoder.encode(texts[:50])
    ids, sizes = encoder.encode(texts)
    return [part.tolist() for part in np.split(ids, np.cumsum(sizes)[:-1])] if texts else list(ids)


def test_every_character_and_white_space_mix(path):
    characters = [chr(i) for i in range(sys.maxunicode + 1) if unicodedata.category(chr(i)) not in ("Cs", "Cn", "Co", "Lo")]
    texts = [f"a{c}{c} {c}b" for c in characters]
    gaps = ["", " ", "  ", "\n", " \n", "\n ", "  ", " \x85", "\t\t"]
    texts += [a + b + c + d for a in gaps for b in ("x", "!", "") for c in gaps for d in ("y", "'s", "7")]
    assert own_ids(path, texts) == library_ids(path, texts)


def test_random_texts(path):
    rng = random.Random(6)
    texts = ["".join(rng.choices("aaabeinost   '\n1,é中", k=rng.randrange(300))) for _ in range(500)]
    texts += ["a" * 5_001, "<|endoftext|>", "x<|endoftext|><|endoftext|> y", ""]
    assert own_ids(path, texts) == library_ids(path, texts)
    assert own_ids(path, []) == []


def test_memory_stays_small_when_every_word_is_new(path):
    encoder = Encoder(read_vocabulary(path))
    tracemalloc.start()
    try:
        for start in range(0, 350_000, 10_000):  # made-up words that never come again
            encoder.encode([" ".join(f"w{n}" for n in range(start, start + 10_000))])
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 50e6


def test_a_batch_asked_for_again_is_not_encoded_again(path):
    encoder, texts = Encoder(read_vocabulary(path)), ["one two", None, "", "three"]
    first = encoder.encode_batch(pa.array(texts))
    assert first.to_pylist() == library_ids(path, [text or "" for text in texts])
    assert encoder.encode_batch(pa.array(texts)) is first
    assert encoder.encode_batch(pa.array(["three"])).to_pylist() == library_ids(path, ["three"])
    assert encoder.encode_batch(pa.array([], pa.string())).to_pylist() == []


def test_columns_round_trip(spark, make_docs, odd_texts, path):
    docs = make_docs(odd_texts).select("text", encode(spark, F.col("text"), path).alias("ids"))
    rows = docs.select("*", decode(spark, F.col("ids"), path).alias("again")).collect()
    assert len(rows) == len(odd_texts)
    assert all(r.again == (r.text or "") for r in rows)
    assert [r.ids for r in rows] == library_ids(path, [r.text or "" for r in rows])


def test_decoding_broken_and_unknown_ids(spark, path):
    snowman = library_ids(path, ["☃"])[0]
    table = spark.createDataFrame([(snowman[:-1],), ([10**6],), (None,), ([],)], "ids array<int>")
    texts = [r[0] for r in table.select(decode(spark, F.col("ids"), path)).collect()]
    assert texts == [tokenizers.Tokenizer.from_file(path).decode(snowman[:-1]), "", "", ""]
