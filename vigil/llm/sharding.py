"""Placing documents on shards through a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a table whose
size is a prime, derived from its name. The shards take turns, each claiming
its most preferred free slot, until the table is full: all shards own the same
number of slots, give or take one. A document's hash picks a slot, so placing
it takes one lookup in a broadcast table of fixed size. If a shard is added or
removed, few documents change place besides those it gains or loses.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.text import unused_name

TABLE_SIZE = 65_537


def _is_prime(n: int) -> bool:
    return n > 1 and all(n % d for d in range(2, int(n**0.5) + 1))


def lookup_table(shards: list[str], size: int = TABLE_SIZE) -> list[int]:
    """The number of the shard that owns each slot.

    ``size`` must be a prime of at least the number of shards; 100 times as many
    slots as shards keeps shares within 1 %.
    """
    if not shards or len(set(shards)) != len(shards):
        raise ValueError("shards must be one or more distinct names")
    if not _is_prime(size) or size < len(shards):
        raise ValueError("size must be a prime number, and no smaller than the number of shards")
    preferences = []
    for shard in shards:
        digest = hashlib.sha256(shard.encode()).digest()
        offset, skip = (int.from_bytes(part, "big") for part in (digest[:8], digest[8:16]))
        preferences.append([offset % size, skip % (size - 1) + 1 if size > 2 else 1])
    table = [-1] * size
    for turn in range(size):
        shard = turn % len(shards)
        slot, skip = preferences[shard]
        while table[slot] >= 0:
            slot = (slot + skip) % size
        table[slot] = shard
        preferences[shard][0] = (slot + skip) % size
    return table


def assign_shards(
    docs: DataFrame,
    shards: list[str],
    key_col: str = "doc_id",
    size: int = TABLE_SIZE,
    slot_col: str = "slot",
    shard_col: str = "shard",
) -> DataFrame:
    """``docs`` with two more columns: the slot of each row's key and the shard that owns it.

    Equal keys share a shard; rows without a key all go to one slot. Rows are not
    moved: write the result with ``partitionBy(shard_col)``, or repartition by it
    together with a salt. A column of ``docs`` that has one of the two names is
    replaced.
    """
    owners = ",".join(map(str, lookup_table(shards, size)))
    names = F.array(*map(F.lit, shards))
    slot, owner = unused_name(docs, "table_slot"), unused_name(docs, "table_shard")
    table = (
        docs.sparkSession.range(1)
        .select(F.posexplode(F.split(F.lit(owners), ",")).alias(slot, "number"))
        .select(slot, F.get(names, F.col("number").cast("int")).alias(owner))
    )
    key = F.pmod(F.xxhash64(F.col(f"`{key_col}`").cast("string")), F.lit(size)).cast("int")
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in (slot_col.lower(), shard_col.lower())]
    return (
        docs.withColumn(slot, key)
        .join(F.broadcast(table), slot)
        .select(*kept, F.col(slot).alias(slot_col), F.col(owner).alias(shard_col))
    )
