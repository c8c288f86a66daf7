"""Exact duplicate removal by a tree merge of sorted digest runs.

Texts count as equal when they are identical after lower-casing A-Z. Only
their SHA-256 digests travel:

1. Every input partition sorts its digests and merges equal ones into a run
   of ``(digest, id of the copy to keep, number of copies)``.
2. Runs are merged in rounds. In each round, groups of ``fan_in`` neighbouring
   partitions exchange their runs and merge them; with ``fan_in=2`` these are
   the rounds of a binomial tree. Instead of one partition taking the whole
   merged run, the group's members share it by digest range, so the work stays
   spread over the cluster to the last round.
3. The winners are joined back to the stored digests.

A digest that a third of all documents share enters every round as one row
for each run, so no task ever holds a group of copies. Byte lengths travel
with the digests and two rows are merged only when both agree.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.llm.text import ascii_lower, keep_once
from vigil.operators.components import stored

RUN = "digest binary, n_bytes long, id long, row long, copies long, run long"
IN_ORDER = ("run", "digest", "n_bytes")


def text_digest(text: Column) -> Column:
    """SHA-256 (lowercase hex) of the text with A-Z in lower case; NULL counts as empty."""
    return F.sha2(ascii_lower(F.coalesce(text, F.lit(""))).cast("binary"), 256)


def _merge_equal(run: pa.RecordBatch, largest: bool) -> pa.RecordBatch:
    """One row for each digest of a sorted run: the copy to keep and the sum of copies."""
    same = np.ones(run.num_rows - 1, dtype=bool)
    for name in ("digest", "n_bytes"):
        values = run.column(name)
        same &= pc.equal(values[1:], values[:-1]).to_numpy(zero_copy_only=False)
    first = np.concatenate(([True], ~same))
    starts = np.flatnonzero(first)
    ids, rows, copies = (run.column(name).to_numpy() for name in ("id", "row", "copies"))
    by_id = np.lexsort((rows, ids, np.cumsum(first)))
    best = by_id[np.append(starts[1:], run.num_rows) - 1 if largest else starts]
    merged = run.take(pa.array(best))
    # The column keeps its field: batches can only be put together if their schemas are equal.
    place = run.schema.get_field_index("copies")
    return merged.set_column(place, run.schema.field(place), pa.array(np.add.reduceat(copies, starts)))


def _merge_runs(batches: Iterator[pa.RecordBatch], largest: bool) -> Iterator[pa.RecordBatch]:
    """Merge rows that arrive sorted by digest; the last digest of a batch waits
    for the next batch, as it may go on there."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows:
            merged = _merge_equal(pa.concat_batches([*waiting, batch]), largest)
            yield merged.slice(0, merged.num_rows - 1)
            waiting = [merged.slice(merged.num_rows - 1)]
    yield from waiting


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest", fan_in: int = 2
) -> DataFrame:
    """One row per row of ``docs``: ``(id, keep_id, group_size, kept, text_sha256)``.

    ``keep`` ("smallest" or "largest") says which id of a group of equal texts
    stays. Exactly one row of each group is kept; if several rows of it have
    that id, one of them. A NULL text is an empty one. A row without an id
    stays only in a group where no row has one, and ``keep_id`` is NULL there.
    Ids are 64-bit integers. An empty table gives an empty result, and other
    columns of ``docs`` are not read.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    if fan_in < 2:
        raise ValueError("fan_in must be 2 or more")
    largest = keep == "largest"
    absent = -(2**63) if largest else 2**63 - 1  # loses against every present id
    text = F.col(f"`{text_col}`")
    digests = stored(
        docs.select(
            F.col(f"`{id_col}`").cast("long").alias("doc"),
            F.unhex(text_digest(text)).alias("digest"),
            F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    runs = digests.select(
        "digest",
        "n_bytes",
        F.coalesce("doc", F.lit(absent)).alias("id"),
        "row",
        F.lit(1).cast("long").alias("copies"),
        F.spark_partition_id().cast("long").alias("run"),
    )
    n_runs = max(1, digests.rdd.getNumPartitions())
    levels = max(1, math.ceil(math.log(n_runs, fan_in)))
    for level in range(levels + 1):
        if level:
            share = F.pmod(F.xxhash64("digest"), F.lit(fan_in**level))
            runs = runs.withColumn("run", F.floor(F.col("run") / fan_in)).repartition(n_runs, "run", share)
        runs = runs.sortWithinPartitions(*IN_ORDER).mapInArrow(partial(_merge_runs, largest=largest), RUN)
    groups = stored(
        runs.where("copies > 1").select(
            "digest",
            "n_bytes",
            F.when(F.col("id") != absent, F.col("id")).alias("keep_id"),
            F.col("row").alias("keep_row"),
            F.col("copies").alias("group_size"),
        )
    )
    alone = F.col("group_size").isNull()
    return digests.join(groups, ["digest", "n_bytes"], "left").select(
        F.col("doc").alias(id_col),
        F.when(alone, F.col("doc")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("row") == F.col("keep_row"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest"
) -> DataFrame:
    """``docs`` with one row of every group of equal texts, all columns as they are."""
    name = F.concat_ws(":", F.col(f"`{id_col}`").cast("string"), text_digest(F.col(f"`{text_col}`")))
    report = exact_duplicates(docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text")), "id", "text", keep)
    kept = report.where("kept").select(F.concat_ws(":", F.col("id").cast("string"), "text_sha256").alias("key"))
    return keep_once(docs, name, kept)
