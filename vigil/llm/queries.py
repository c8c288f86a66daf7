"""The text operators with production settings, over the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm import (
    bpe,
    clusters,
    exact_dedup,
    html_text,
    license_scan,
    line_dedup,
    mixing,
    quality,
    sharding,
    simhash,
    toxicity,
    url_filter,
)
from vigil.sources.tables import read_table

URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
SHARDS = [f"shard-{number:03d}" for number in range(256)]


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts, repetition, compression ratios and verdict of every document."""
    return quality.quality_report(read_table(spark, tables_dir, "documents"))


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of equal texts; the largest id of a group stays."""
    return exact_dedup.exact_duplicates(read_table(spark, tables_dir, "documents"), keep="largest")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the shard that will store it."""
    return sharding.assign_shards(read_table(spark, tables_dir, "documents"), SHARDS)


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One epoch of the documents in random order, small sources repeated and large ones thinned."""
    return mixing.mix_sources(read_table(spark, tables_dir, "documents"), copy_col="copy")


def token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digest of every document's token ids, and digest of the text decoded from them."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoded = read_table(spark, tables_dir, "documents").select("doc_id", bpe.encode(spark, F.col("text"), path).alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        _sha256(F.array_join(F.col("ids").cast("array<string>"), ",")).alias("ids_sha256"),
        _sha256(bpe.decode(spark, F.col("ids"), path)).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and near-duplicate group."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"), shingle=4, max_distance=4)


def documents_without_common_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines before and dropped, and the digest of what is left, for every document."""
    cleaned = line_dedup.drop_common_lines(read_table(spark, tables_dir, "documents"), min_docs=3, min_chars=20)
    return cleaned.select("doc_id", "n_lines", "n_dropped", _sha256(F.col("text")).alias("kept_sha256"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_pages(read_table(spark, tables_dir, "pages"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity, by a model that a quarter of the labels is held out from."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = toxicity.train(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(spark, F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence notice found in the documents."""
    return license_scan.find_licenses(read_table(spark, tables_dir, "documents"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's host and path, the rule that fits it, and whether to fetch it. A document
    keeps the id of its page, so a document labelled as low quality speaks against its host."""
    labels = read_table(spark, tables_dir, "labels").select(F.col("doc_id").alias("id"), (F.col("quality") == 0).alias("bad"))
    return url_filter.judge_urls(read_table(spark, tables_dir, "pages"), labels, URL_RULES)


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's cluster out of 16, its squared distance to the centroid, and the centroid's digest."""
    found = clusters.kmeans(read_table(spark, tables_dir, "embeddings"), k=16, rounds=3, dimensions=64)
    digest = _sha256(F.array_join(F.col("centroid").cast("array<string>"), ","))
    return found.withColumn("centroid_sha256", digest).drop("centroid")
