"""From raw documents to a tokenised training mixture, in five stages.

Each stage works on all rows that the one before it kept. ``run`` writes every
stage's rows as Parquet into a new folder below ``spark.checkpoint.dir`` and
reads them back, so a lost executor repeats part of one stage only.

A document without a text counts as empty and is dropped by the first stage, as are
texts of under 50 words. Repeated rows are exact copies of each other: one stays. Among
copies, a row without an id stays only if no other has one. NULL is a source like any
other for the mixture, and other columns may be NULL. An empty table gives an empty result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm import bpe, exact_dedup, mixing, quality, simhash
from vigil.session import work_dir
from vigil.sources.tables import read_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the word counts and compression bands."""
    return quality.keep_good_documents(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts: the one with the largest id."""
    return exact_dedup.drop_exact_duplicates(docs, keep="largest")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id."""
    return simhash.drop_near_duplicates(docs, shingle=4, max_distance=4)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One epoch in random order in which small sources are repeated and large ones thinned."""
    return mixing.mix_sources(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every row of the mixture, and whether they decode to its text."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    text = F.coalesce("text", F.lit(""))
    encoded = docs.select("doc_id", "lang", "source", text.alias("text"), bpe.encode(spark, text, path).alias("ids"))
    return encoded.select(
        "doc_id",
        "lang",
        "source",
        "ids",
        F.size("ids").cast("long").alias("n_tokens"),
        (bpe.decode(spark, F.col("ids"), path) == F.col("text")).alias("round_trip"),
    )


STAGES = [
    ("quality rules", apply_quality_rules),
    ("exact dedup", drop_exact_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("mixing sources to target weights", mix_to_weights),
    ("BPE encoding and decoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the last one's rows."""
    folder = work_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
