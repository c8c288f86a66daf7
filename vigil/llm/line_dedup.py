"""Removing lines that many documents share, such as menus, notices and disclaimers.

Lines are compared without ASCII white space at their ends and with A-Z in lower
case. Each document's distinct long lines are hashed and counted over all
documents, with partial sums before the shuffle. The lines over the threshold
are stored and joined back to the documents' line hashes, which gives the
positions to drop. Only then do texts move, once, to be put together again from
the lines that stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.llm.text import ascii_lower, broadcast_if_small, unused_name
from vigil.operators.components import stored

WHITE_SPACE = " \t\n\x0b\x0c\r"
BROADCAST_LINES = 200_000  # three numbers each


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _line_keys(text: Column) -> Column:
    return F.transform(_lines(ascii_lower(text)), lambda line: F.btrim(line, F.lit(WHITE_SPACE)))


def _hashes(key: Column) -> list[Column]:
    """128 bits that identify a line."""
    return [F.xxhash64(key).alias("h1"), F.xxhash64(F.lit(1), key).alias("h2")]


def common_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_docs: int = 3, min_chars: int = 20
) -> DataFrame:
    """``(h1, h2, n_docs, keeper)`` for each line of at least ``min_chars`` characters
    that at least ``min_docs`` documents hold; ``keeper`` is the largest id of these."""
    # An outer explode: below an inner one, Spark repeats all of this in a filter.
    keys = F.filter(_line_keys(F.col(f"`{text_col}`")), lambda key: F.char_length(key) >= min_chars)
    return (
        docs.select(F.col(f"`{id_col}`").alias("id"), F.explode_outer(F.array_distinct(keys)).alias("key"))
        .where(F.col("key").isNotNull())
        .groupBy(*_hashes(F.col("key")))
        .agg(F.count(F.lit(1)).alias("n_docs"), F.max("id").alias("keeper"))
        .where(F.col("n_docs") >= min_docs)
    )


def drop_common_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_docs: int = 3,
    min_chars: int = 20,
    n_lines_col: str = "n_lines",
    n_dropped_col: str = "n_dropped",
) -> DataFrame:
    """``docs`` without the lines that many documents share, and with the number of
    lines before and of lines dropped as two more columns.

    A line goes if, trimmed, it has at least ``min_chars`` characters and at least
    ``min_docs`` documents hold it; only the document with the largest id keeps it,
    as often as it had it. A NULL or empty text is one empty line and comes out
    empty. Each row counts as a document; rows that repeat an id keep or lose a
    line together. Rows without an id count too but lose nothing. Columns of
    ``docs`` with the names of the two new ones are replaced.
    """
    text = F.col(f"`{text_col}`")
    common = broadcast_if_small(
        stored(common_lines(docs, id_col, text_col, min_docs, min_chars).drop("n_docs")), BROADCAST_LINES
    )
    # Rows that share an id may have different texts, so both name a row.
    row = [F.col(f"`{id_col}`").alias("id"), F.xxhash64(text).alias("text_hash")]
    dropped = (
        docs.select(*row, F.posexplode_outer(_line_keys(text)).alias("position", "key"))
        .where(F.char_length("key") >= min_chars)
        .select("id", "text_hash", "position", *_hashes(F.col("key")))
        .join(common, ["h1", "h2"])
        .where(F.col("id") != F.col("keeper"))
        .groupBy("id", "text_hash")
        .agg(F.collect_set("position").alias("positions"))
    )
    names = [unused_name(docs, name) for name in ("line_id", "line_hash", "line_positions", "line_array")]
    own_id, own_hash, positions, lines = names
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), positions)
    rest = F.array_join(F.transform(kept, lambda position: F.get(F.col(lines), position)), "\n")
    new = {n_lines_col.lower(), n_dropped_col.lower()}
    return (
        docs.withColumn(own_hash, F.xxhash64(text))
        .join(
            dropped.toDF(own_id, f"{own_hash}_", positions),
            (F.col(f"`{id_col}`") == F.col(own_id)) & (F.col(own_hash) == F.col(f"{own_hash}_")),
            "left",
        )
        .withColumn(lines, _lines(text))
        .select(
            *[
                F.when(F.col(positions).isNull(), F.coalesce(text, F.lit(""))).otherwise(rest).alias(c)
                if c == text_col
                else F.col(f"`{c}`")
                for c in docs.columns
                if c.lower() not in new
            ],
            F.size(lines).cast("long").alias(n_lines_col),
            F.coalesce(F.size(positions), F.lit(0)).cast("long").alias(n_dropped_col),
        )
    )
