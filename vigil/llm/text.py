"""Small helpers that several text operators share."""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is.

    ``lower`` alone would also change accented letters. It is the faster way,
    so texts of ASCII characters only still take it.
    """
    only_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def keep_once(docs: DataFrame, key: Column, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``key`` is in ``kept(key)``, one row per key.

    Rows that share a key are deliveries of one document; one of them stays.
    The texts are shuffled once: the semi-join and the choice of one row use
    the same distribution by key. ``key`` must never be NULL.
    """
    name, order = unused_name(docs, "row_key"), unused_name(docs, "row_order")
    keys = kept.select(F.col("key").alias(name)).distinct()
    once = Window.partitionBy(name).orderBy(F.lit(0))
    return (
        docs.withColumn(name, key)
        .join(keys.hint("merge"), name, "left_semi")
        .withColumn(order, F.row_number().over(once))
        .where(F.col(order) == 1)
        .select(*[F.col(f"`{c}`") for c in docs.columns])
    )


def broadcast_if_small(table: DataFrame, max_rows: int) -> DataFrame:
    """Mark a stored table of short rows for broadcast if it has at most ``max_rows``
    rows; a larger one is left to a shuffled join."""
    return F.broadcast(table) if table.count() <= max_rows else table


def utf8_texts(texts: pa.Array) -> Iterator[bytes]:
    """The UTF-8 bytes of each text, empty for NULL. Few are held at a time."""
    for start in range(0, len(texts), 256):
        yield from (value or b"" for value in texts.slice(start, 256).cast(pa.binary()).to_pylist())
