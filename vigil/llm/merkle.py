"""Merkle trees over large tables: a root that names all rows, and a proof for each.

Every row has a leaf, the SHA-256 of its fields. The rows of a group (say, a
language) ascend by id and form a tree: up to ``fanout`` neighbouring nodes become
one, until one is left. The groups' roots form a tree above in the same way.

1. A range sort gives each leaf its position in its group. Aligned blocks of
   ``fanout ** block_levels`` leaves are the partitions of the work.
2. Each block hashes its own subtree. Then the blocks swap subtree roots in a
   butterfly: in round ``r``, the up to ``fanout`` blocks whose numbers differ in
   digit ``r`` only send each other their roots, and each of them hashes the common
   ancestor for itself. So after the last round every block has the root and its own
   upper proof, and nothing needs to come back down the tree.
3. Each block hashes its subtree once more and adds its rows' lower proofs.

A round moves one row for each block. No task holds more than one block of leaves,
however large a group is.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.llm.text import broadcast_if_small
from vigil.operators.components import stored

SIBLINGS = "array<struct<before: string, after: string>>"
SIBLINGS_ARROW = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
ROUNDS_PER_CHECKPOINT = 8


def leaf_digest(*fields: Column) -> Column:
    """SHA-256 (lowercase hex) of some fields. Each is written as its length in UTF-8
    bytes, a colon and its text, or as ``-`` if it is NULL, so no two rows read alike."""
    texts = [field.cast("string") for field in fields]
    written = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*written).cast("binary"), 256)


def fold(leaf: Column, siblings: Column) -> Column:
    """The root that a leaf and the siblings on its way up lead to."""
    return F.aggregate(siblings, leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def proof_digest(siblings: Column) -> Column:
    """SHA-256 of all siblings, level by level and left to right."""
    return F.sha2(F.array_join(F.transform(siblings, lambda level: F.concat(level["before"], level["after"])), ""), 256)


def _positions(leaves: DataFrame, order: list[str]) -> DataFrame:
    """``leaves`` in order, with ``tree`` (a number for each value of the first column
    of ``order``, ascending with it), its ``n_leaves``, and ``position`` from 0."""
    by_order = [F.col(name).asc_nulls_first() for name in order]
    placed = stored(
        leaves.repartitionByRange(*by_order).sortWithinPartitions(*by_order).withColumn("at", F.monotonically_increasing_id())
    )
    part = F.shiftright("at", 33)
    of_group = Window.partitionBy("spans_of")
    earlier = of_group.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # A row for each group and partition that has some of its leaves.
    spans = stored(
        placed.groupBy(F.col(order[0]).alias("spans_of"), part.alias("part"))
        .agg(F.min("at").alias("first_at"), F.count(F.lit(1)).alias("n"))
        .select(
            "spans_of",
            "part",
            F.min("first_at").over(of_group).alias("tree"),
            F.sum("n").over(of_group).alias("n_leaves"),
            (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first_at")).alias("shift"),
        )
    )
    same = F.col(order[0]).eqNullSafe(F.col("spans_of")) & (part == F.col("part"))
    return (
        placed.join(broadcast_if_small(spans, 100_000), same)
        .withColumn("position", F.col("at") + F.col("shift"))
        .drop("at", "shift", "part", "spans_of")
    )


def _levels(leaves: list[str], n_leaves: int, fanout: int, block_levels: int) -> list[list[str]]:
    """The nodes of a block's subtree by level, leaves first and its root last. A tree
    of one block ends at its own height; a block of a larger tree at ``block_levels``."""
    height = 0
    while fanout**height < n_leaves and height < block_levels:
        height += 1
    levels = [leaves]
    for _ in range(height):
        nodes = levels[-1]
        levels.append([sha256("".join(nodes[i : i + fanout]).encode()).hexdigest() for i in range(0, len(nodes), fanout)])
    return levels


def _block_root(leaves: pa.Table, fanout: int, block_levels: int) -> pa.Table:
    leaves = leaves.sort_by("position")
    n_leaves = leaves["n_leaves"][0].as_py()
    root = _levels(leaves["leaf"].to_pylist(), n_leaves, fanout, block_levels)[-1][0]
    return pa.table(
        {
            "tree": leaves["tree"][:1],
            "block": leaves["block"][:1],
            "n_blocks": pa.array([-(-n_leaves // fanout**block_levels)], pa.int64()),
            "node": pa.array([root]),
        }
    )


def _exchange(roots: DataFrame, width: int, fanout: int) -> DataFrame:
    """One round of the butterfly: blocks whose numbers differ in one digit swap their
    nodes. Trees that are complete already stay as they are."""
    growing = F.col("n_blocks") > width
    digit = F.when(growing, F.floor(F.col("block") / width) % fanout).otherwise(0)
    partners = F.sort_array(F.collect_list(F.struct(digit.alias("digit"), "block", "n_blocks", "node", "siblings")))
    met = roots.groupBy("tree", (F.col("block") - digit * width).alias("meeting")).agg(partners.alias("partners"))
    nodes = lambda keep: F.array_join(F.transform(F.filter("partners", keep), lambda partner: partner["node"]), "")
    own = F.col("own.digit")
    together = nodes(lambda partner: F.lit(True))
    level = F.struct(nodes(lambda p: p["digit"] < own).alias("before"), nodes(lambda p: p["digit"] > own).alias("after"))
    growing = F.col("own.n_blocks") > width
    return met.select("tree", "partners", F.explode("partners").alias("own")).select(
        "tree",
        "own.block",
        "own.n_blocks",
        # Numbers past the last block have no node until they meet one that has.
        F.when(~growing, F.col("own.node")).when(together != "", F.sha2(together, 256)).alias("node"),
        F.when(growing, F.concat("own.siblings", F.array(level))).otherwise(F.col("own.siblings")).alias("siblings"),
    )


def _upper_proofs(leaves: DataFrame, fanout: int, block_levels: int) -> DataFrame:
    """``(tree, block, node, siblings)``: the root of each block's tree and the siblings
    between the block and that root."""
    most = leaves.agg(F.max("n_leaves")).first()[0] or 0
    roots = leaves.groupBy("tree", "block").applyInArrow(
        lambda block: _block_root(block, fanout, block_levels), "tree long, block long, n_blocks long, node string"
    )
    widths = [1]
    while widths[-1] * fanout**block_levels < most:
        widths.append(widths[-1] * fanout)
    # The last block of a tree also speaks for the numbers up to the next power of the
    # fanout: in an incomplete group they pass roots on to blocks that lack a partner.
    full = F.coalesce(*[F.when(F.col("n_blocks") <= width, F.lit(width).cast("long")) for width in widths])
    numbers = F.when(F.col("block") == F.col("n_blocks") - 1, F.sequence("block", full - 1)).otherwise(F.array("block"))
    roots = roots.select("*", F.explode(numbers).alias("number")).select(
        "tree",
        F.col("number").alias("block"),
        "n_blocks",
        F.when(F.col("number") == F.col("block"), F.col("node")).alias("node"),
        F.array().cast(SIBLINGS).alias("siblings"),
    )
    for number, width in enumerate(widths[:-1], 1):
        roots = _exchange(roots, width, fanout)
        if number % ROUNDS_PER_CHECKPOINT == 0:
            roots = stored(roots)
    return stored(roots.where("block < n_blocks").drop("n_blocks"))


def _add_siblings(leaves: pa.Table, upper: pa.Table, fanout: int, block_levels: int) -> pa.Table:
    """The leaves of one block with the siblings on their whole way to the root."""
    leaves = leaves.sort_by("position")
    levels = _levels(leaves["leaf"].to_pylist(), leaves["n_leaves"][0].as_py(), fanout, block_levels)
    before, after, columns = [], [], []
    numbers = np.arange(len(leaves))
    for level, nodes in enumerate(levels[:-1]):
        columns.append(len(before) + numbers // fanout**level)
        for i in range(len(nodes)):
            start = i - i % fanout
            before.append("".join(nodes[start:i]))
            after.append("".join(nodes[i + 1 : start + fanout]))
    for sibling in upper["siblings"][0].as_py():
        columns.append(np.full(len(leaves), len(before)))
        before.append(sibling["before"])
        after.append(sibling["after"])
    choice = pa.array(np.stack(columns, axis=1).ravel() if columns else np.array([], np.int64))
    pool = pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())], ["before", "after"])
    siblings = pa.ListArray.from_arrays(pa.array(np.arange(len(leaves) + 1, dtype=np.int32) * len(columns)), pool.take(choice))
    node = pa.array([upper["node"][0].as_py()] * len(leaves), pa.string())
    return leaves.select(["tree", "carried"]).append_column("node", node).append_column("siblings", siblings.cast(SIBLINGS_ARROW))


def _proven(leaves: DataFrame, order: list[str], fanout: int, block_levels: int) -> tuple[DataFrame, DataFrame]:
    """``(tree, carried, node, siblings)`` for each leaf, and ``(tree, leaf)`` with each tree's root."""
    placed = _positions(leaves, order).withColumn("block", F.floor(F.col("position") / fanout**block_levels))
    placed = placed.select("tree", "n_leaves", "position", "block", "leaf", "carried")
    upper = _upper_proofs(placed, fanout, block_levels)
    carried = leaves.schema["carried"].dataType.simpleString()
    proven = (
        placed.groupBy("tree", "block")
        .cogroup(upper.groupBy("tree", "block"))
        .applyInArrow(
            lambda block, above: _add_siblings(block, above, fanout, block_levels),
            f"tree long, carried {carried}, node string, siblings {SIBLINGS}",
        )
    )
    return proven, upper.where("block = 0").select("tree", F.col("node").alias("leaf"))


def merkle_proofs(
    docs: DataFrame,
    fields: list[str],
    id_col: str = "doc_id",
    group_col: str = "lang",
    claims: dict[str, Column] | None = None,
    fanout: int = 2,
    block_levels: int = 12,
) -> DataFrame:
    """One row per row of ``docs``: ``(id, leaf, subroot, root, siblings)``.

    ``leaf`` is the digest of ``fields``, ``subroot`` the root of the row's group,
    ``root`` that of the whole table. ``siblings`` has for each level on the way up the
    digests before and after the row's own node, written together; :func:`fold` leads
    from a leaf back to the root. ``claims`` are more columns to return, computed from
    ``docs`` where the texts are read anyway, such as the leaf of another copy.

    Groups ascend by value, rows by id; NULL comes first in both. Rows that share an id
    ascend by leaf. Equal rows are leaves of their own, so a repeated row changes the
    root. An empty table gives an empty result.
    """
    if fanout < 2 or block_levels < 1:
        raise ValueError("fanout must be 2 or more and block_levels 1 or more")
    claims = claims or {}
    leaf = leaf_digest(*[F.col(f"`{name}`") for name in fields])
    carried = F.struct(
        F.col(f"`{id_col}`").alias("id"), leaf.alias("leaf"), *[column.alias(f"claim_{i}") for i, column in enumerate(claims.values())]
    )
    rows = stored(docs.select(F.col(f"`{group_col}`").alias("member_of"), carried.alias("carried")))
    leaves = rows.select("member_of", F.col("carried.id").alias("id"), F.col("carried.leaf").alias("leaf"), "carried")
    proven, subroots = _proven(leaves, ["member_of", "id", "leaf"], fanout, block_levels)

    # The tree above: one leaf for each group, in one group of its own.
    heads = subroots.select(F.lit(0).alias("member_of"), F.col("tree").alias("id"), "leaf", F.struct("tree").alias("carried"))
    above, _ = _proven(heads, ["member_of", "id"], fanout, block_levels)
    above = stored(above.select("carried.tree", F.col("node").alias("root"), F.col("siblings").alias("above")))
    return proven.join(broadcast_if_small(above, 10_000), "tree").select(
        F.col("carried.id").alias(id_col),
        "carried.leaf",
        F.col("node").alias("subroot"),
        "root",
        F.concat("siblings", "above").alias("siblings"),
        *[F.col(f"carried.claim_{i}").alias(name) for i, name in enumerate(claims)],
    )
