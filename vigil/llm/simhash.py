"""Near-duplicate groups by SimHash fingerprints, found through a Golay code.

A document's 64-bit fingerprint has a bit set where over half of its word
shingles' hashes have it set. Documents whose fingerprints differ in at most
``max_distance`` (up to 4) bits are linked; a group is what links connect.

Finding the links without comparing all pairs:

* The fingerprint is cut into three segments of 22, 21 and 21 bits, each padded
  to a word of the perfect (23, 12) Golay code. Two words that differ in one or
  two bits always have a codeword within distance 4 of both, and a word has one
  or six such codewords. Their 12-bit indices are its fuzzy keys.
* Each segment also gives two halves. If two fingerprints differ in at most 4
  bits, some segment has at most 2 of these errors while at least two of the
  four halves of the other segments have none. (Most errors in one segment: 3
  or 4 leave an exact segment and one with at most 1 error; 2 leave at most 2,
  spread over two halves.) So a key holds a codeword index of one segment and
  two exact halves of the others: about 33 bits.
* Fingerprints that share a key are compared bit by bit. Equal fingerprints are
  merged before, and a key shared by very many distinct ones is cut into blocks
  that are compared pairwise in tasks of their own.

A key's fingerprints give one link from each connected set's smallest member to
each other member, not all pairs: the groups are the same. In a dense group these
smallest members differ from key to key, so most links say what others say already.
They are thinned to about one for each fingerprint before components are sought.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.llm.exact_dedup import text_digest
from vigil.llm.text import broadcast_if_small, keep_once, utf8_texts
from vigil.operators.components import connected_components, stored

HASH_SEED = 42
GOLAY_GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # lowest bit and width
FINGERPRINTS_PER_TASK = 20_000
BUCKET_ROWS = 20_000  # distinct fingerprints that one task compares with each other


def fingerprint(text: bytes, shingle: int) -> int:
    """The fingerprint of one UTF-8 text, as a signed 64-bit integer; 0 if it has no word."""
    words = text.lower().split()  # of bytes: changes A-Z only, splits at ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    length = min(shingle, len(words))
    spans = zip(starts[: len(words) - length + 1].tolist(), ends[length - 1 :].tolist(), strict=True)
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in spans], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for part in np.array_split(hashes, len(hashes) // 65_536 + 1):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    """Each batch with the fingerprint in place of the text, which is its last column."""
    for batch in batches:
        found = [fingerprint(text, shingle) for text in utf8_texts(batch.column("text"))]
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found, pa.int64())], [*batch.schema.names[:-1], "print"])


@cache
def _golay_tables() -> tuple[np.ndarray, np.ndarray]:
    """The check bits of each 12-bit message, and for each syndrome the error
    patterns of at most 4 bits that have it: one, or six (-1 where there are fewer)."""
    checks = np.arange(1 << 12) << 11
    for bit in range(22, 10, -1):
        checks ^= np.where(checks >> bit & 1, GOLAY_GENERATOR << (bit - 11), 0)
    near = np.array([sum(1 << bit for bit in bits) for n in range(5) for bits in combinations(range(23), n)])
    syndromes = checks[near >> 11] ^ near & 2047
    counts = np.bincount(syndromes, minlength=1 << 11)
    patterns = np.full((1 << 11, counts.max()), -1)
    order = np.argsort(syndromes, kind="stable")
    column = np.arange(len(near)) - np.repeat(np.cumsum(counts) - counts, counts)
    patterns[syndromes[order], column] = near[order]
    return checks, patterns


def fuzzy_keys(prints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(keys, prints)`` of every kind of key. Any two fingerprints at a distance
    of at most 4 share a key."""
    checks, patterns = _golay_tables()
    bits = prints.astype(np.int64).view(np.uint64)
    words = [(bits >> np.uint64(low) & np.uint64((1 << width) - 1)).astype(np.int64) for low, width in SEGMENTS]
    halves = [(word & 2047, word >> 11) for word in words]
    kind = 0
    for fuzzy in range(3):
        errors = patterns[checks[words[fuzzy] >> 11] ^ words[fuzzy] & 2047]
        row, column = np.nonzero(errors >= 0)
        index = (words[fuzzy][row] ^ errors[row, column]) >> 11
        exact = [half for other in range(3) if other != fuzzy for half in halves[other]]
        for one, two in combinations(exact, 2):
            yield (kind << 12 | index) << 22 | one[row] << 11 | two[row], prints[row]
            kind += 1


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for keys, prints in fuzzy_keys(batch.column("print").to_numpy()):
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(prints)], ["bucket", "print"])


def _stars(prints: np.ndarray, max_distance: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each connected set among sorted distinct fingerprints, as its smallest member and the others."""
    while len(prints) > 1:
        reached, rest, members = prints[:1], prints[1:], []
        while len(reached) and len(rest):
            near = np.zeros(len(rest), dtype=bool)
            for part in np.array_split(reached, len(reached) // 256 + 1):
                near |= (np.bitwise_count((rest[:, None] ^ part).view(np.uint64)) <= max_distance).any(axis=1)
            reached, rest = rest[near], rest[~near]
            members.append(reached)
        if sum(map(len, members)):
            yield prints[0], np.concatenate(members)
        prints = rest


def _bucket_links(buckets: np.ndarray, prints: np.ndarray, max_distance: int) -> Iterator[pa.RecordBatch]:
    """Links within each bucket; rows are sorted by bucket and fingerprint."""
    starts = np.flatnonzero(np.concatenate(([True], buckets[1:] != buckets[:-1])))
    sizes = np.diff(np.append(starts, len(buckets)))
    pairs = starts[sizes == 2]
    pairs = pairs[np.bitwise_count((prints[pairs] ^ prints[pairs + 1]).view(np.uint64)) <= max_distance]
    src, dst = [prints[pairs]], [prints[pairs + 1]]
    for start, size in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist(), strict=True):
        for root, members in _stars(np.unique(prints[start : start + size]), max_distance):
            src.append(np.full(len(members), root))
            dst.append(members)
    links = np.unique(np.stack([np.concatenate(src), np.concatenate(dst)]), axis=1)
    yield pa.RecordBatch.from_arrays([pa.array(links[0]), pa.array(links[1])], ["src", "dst"])


def _links(batches: Iterator[pa.RecordBatch], max_distance: int) -> Iterator[pa.RecordBatch]:
    buckets, prints = np.array([], np.int64), np.array([], np.int64)
    for batch in batches:
        if batch.num_rows:
            buckets = np.concatenate([buckets, batch.column("bucket").to_numpy()])
            prints = np.concatenate([prints, batch.column("print").to_numpy()])
            whole = np.searchsorted(buckets, buckets[-1])  # the last bucket may go on in the next batch
            if whole:
                yield from _bucket_links(buckets[:whole], prints[:whole], max_distance)
                buckets, prints = buckets[whole:], prints[whole:]
    if len(buckets):
        yield from _bucket_links(buckets, prints, max_distance)


def _split_crowded(keys: DataFrame, bucket_rows: int) -> DataFrame:
    """Cut buckets of over ``bucket_rows`` fingerprints into blocks; each pair of
    blocks becomes a bucket, so every two fingerprints still meet."""
    crowded = stored(
        keys.groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > bucket_rows)
        .select("bucket", F.ceil(F.col("n") / bucket_rows).alias("blocks"))
    )
    if crowded.isEmpty():
        return keys
    crowded = broadcast_if_small(crowded, 100_000)
    own = F.pmod(F.xxhash64("print"), F.col("blocks"))
    others = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    paired = F.xxhash64("bucket", F.least(own, "other"), F.greatest(own, "other"))
    return (
        keys.join(crowded, "bucket", "left")
        .select("bucket", "print", "blocks", F.explode_outer(others).alias("other"))
        .select(F.when(F.col("blocks").isNull(), F.col("bucket")).otherwise(paired).alias("bucket"), "print")
    )


def thinned_links(links: DataFrame, passes: int = 3) -> DataFrame:
    """Fewer ``(src, dst)`` with the same connections; ``src`` is the smaller end.

    Of a fingerprint's links to smaller ones, the one to the smallest, ``m``, stays. Each
    of the others is replaced by a link from ``m`` to its smaller end, which many
    fingerprints of a group have in common.
    """
    smallest = F.min("src").over(Window.partitionBy("dst"))
    for _ in range(passes):
        links = links.repartition("dst").distinct().withColumn("smallest", smallest)
        links = links.select(F.col("smallest").alias("src"), F.when(F.col("src") == F.col("smallest"), F.col("dst")).otherwise(F.col("src")).alias("dst"))
    return links.distinct()


def fingerprint_groups(prints: DataFrame, max_distance: int = 4, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """``(node, component)`` for each distinct fingerprint of ``prints(print)`` that
    has a link; fingerprints without one are left out."""
    if not 0 <= max_distance <= 4:
        raise ValueError("max_distance must be from 0 to 4: the keys find no pairs beyond")
    # Each fingerprint becomes about a hundred keys, so a few of them are work for a task.
    n_tasks = prints.count() // FINGERPRINTS_PER_TASK + 1
    keys = prints.repartition(n_tasks, "print").mapInArrow(_keys, "bucket long, print long")
    links = (
        _split_crowded(keys, bucket_rows)
        .repartition("bucket")
        .sortWithinPartitions("bucket", "print")
        .mapInArrow(partial(_links, max_distance=max_distance), "src long, dst long")
    )
    return connected_components(thinned_links(links))


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, max_distance: int = 4
) -> DataFrame:
    """One row per row of ``docs``: ``(id, fingerprint, component_id)``.

    ``fingerprint`` is 16 lowercase hex digits; ``component_id`` is the smallest
    id among the documents that links connect, the document itself included.
    Words are runs of anything but ASCII white space, with A-Z in lower case. A
    text with fewer words than ``shingle`` is one shingle; a NULL text or one
    without words has fingerprint zero and is linked like any other. Rows
    without an id are returned too and name no group. Ids are 64-bit integers;
    other columns of ``docs`` are not read.
    """
    prints = stored(
        docs.select(F.col(f"`{id_col}`").cast("long").alias("doc"), F.col(f"`{text_col}`").alias("text")).mapInArrow(
            partial(_fingerprints, shingle=shingle), "doc long, print long"
        )
    )
    distinct = stored(prints.groupBy("print").agg(F.min("doc").alias("first_doc"), F.count(F.lit(1)).alias("n")))
    linked = fingerprint_groups(distinct.select("print"), max_distance).withColumnRenamed("node", "print")
    firsts = stored(
        linked.join(distinct, "print").groupBy("component").agg(F.min("first_doc").alias("component_first"))
    )
    # A fingerprint that one document has and that has no link names itself.
    named = stored(
        distinct.join(linked.join(firsts, "component"), "print", "left")
        .where("n > 1 OR component IS NOT NULL")
        .select("print", F.coalesce("component_first", "first_doc").alias("component_id"))
    )
    return prints.join(named, "print", "left").select(
        F.col("doc").alias(id_col),
        F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"),
        F.coalesce("component_id", "doc").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, max_distance: int = 4
) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the smallest
    id. Rows that share an id or have none are told apart by their texts. A row
    without an id stays only if no row of its group has one."""
    text, doc = F.col(f"`{text_col}`"), F.col(f"`{id_col}`").cast("long")
    prints = docs.select(doc.alias("doc"), F.unhex(text_digest(text)).alias("digest"), text.alias("text")).mapInArrow(
        partial(_fingerprints, shingle=shingle), "doc long, digest binary, print long"
    )
    row = F.struct(F.col("doc").isNull().alias("absent"), "doc", "digest")
    distinct = stored(prints.groupBy("print").agg(F.min(row).alias("first")))
    linked = fingerprint_groups(distinct.select("print"), max_distance).withColumnRenamed("node", "print")
    kept = (
        distinct.join(linked, "print", "left")
        .groupBy(F.coalesce("component", "print").alias("component"))
        .agg(F.min("first").alias("first"))
        .select(_row_key(F.col("first.doc"), F.lower(F.hex("first.digest"))).alias("key"))
    )
    return keep_once(docs, _row_key(doc, text_digest(text)), kept)


def _row_key(doc: Column, digest: Column) -> Column:
    """Id and text digest of a row, or the digest alone: a key that is never NULL."""
    return F.concat_ws(":", doc.cast("string"), digest)
