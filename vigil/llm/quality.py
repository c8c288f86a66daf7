"""Quality rules: word counts, repetition, and bands of compression ratios.

Repetitive text (loops, templates, keyword lists) compresses much better than
prose, random characters (keys, encoded files) much worse. How well prose
compresses depends on its length, so a text's zstandard ratio is held against
limits for its length in bytes, and its fixed-size chunks against limits of
their own: a long text whose typical passage is repetitive fails even if the
passages differ from each other, and so does one that is prose for the most part
but has more than a few passages of keys or encoded files.

The limits are for what no prose does. Nonsense made of real or invented words
compresses like prose and passes.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from vigil.llm.text import utf8_texts

#: (log2 of the length in UTF-8 bytes, lowest and highest ratio of compressed to
#: plain size); limits in between are interpolated. Set on English prose, manuals and
#: legal texts of 300 bytes to 500 KB, at zstandard level 3, with room to spare.
BANDS = (
    (8, 0.48, 0.92),
    (9, 0.44, 0.85),
    (10, 0.40, 0.78),
    (11, 0.37, 0.74),
    (12, 0.34, 0.71),
    (13, 0.31, 0.70),
    (14, 0.28, 0.70),
    (15, 0.25, 0.70),
    (16, 0.22, 0.70),
    (17, 0.20, 0.70),
)
#: Bytes in a chunk, and the lowest and highest ratio of the median chunk.
CHUNK_BYTES, CHUNK_BAND = 1024, (0.42, 0.80)
#: Below the first ratio a single chunk counts as repetitive, as tables and lists often
#: are, and above the second as random. The shares of such chunks that a text may have.
ODD_CHUNK_BAND, MAX_REPETITIVE, MAX_RANDOM = (0.36, 0.75), 0.45, 0.1
#: Letters other than Latin ones take two or three bytes, most of which are easy to guess.
#: The lowest ratios are therefore held against the number of characters, or this share
#: of the bytes if that is more.
LEAST_CONTENT = 0.6
LEVEL = 3
MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50

WHITE_SPACE = bytes([*range(0x09, 0x0E), 0x20])
CONTINUATION = bytes(range(0x80, 0xC0))  # UTF-8 bytes that start no character
SYMBOLS = b"#*$%&|<>"

FIELDS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, ratio double, chunk_ratio double, repetitive_chunks double, random_chunks double, kept boolean"
)


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a 3-word window that the text has twice or more."""
    if len(words) < 4:
        return 0
    index: dict[bytes, int] = {}
    ids = np.fromiter((index.setdefault(word, len(index)) for word in words), np.int64, len(words))
    windows = ids[:-2] * len(index) + ids[1:-1]
    if len(index) >= 1 << 21:  # three ids would not fit into 64 bits
        windows = np.unique(windows, return_inverse=True)[1]
    windows = windows * len(index) + ids[2:]
    order = np.argsort(windows)
    same = windows[order[1:]] == windows[order[:-1]]
    repeated = np.zeros(len(words), dtype=bool)
    for window in (order[1:][same], order[:-1][same]):
        for offset in range(3):
            repeated[window + offset] = True
    return int(repeated.sum())


def compression_ratios(text: bytes, zstd: zstandard.ZstdCompressor) -> dict[str, float | None]:
    """Compressed to plain size: ``ratio`` of the whole text, ``chunk_ratio`` of its median
    full chunk, and the shares of repetitive and random chunks. ``None`` without text, or
    without a full chunk. What follows the last full chunk is judged with the bytes before it."""
    found = dict.fromkeys(("ratio", "chunk_ratio", "repetitive_chunks", "random_chunks"))
    if text:
        found["ratio"] = len(zstd.compress(text)) / len(text)
    if len(text) >= CHUNK_BYTES:
        starts = [*range(0, len(text) - CHUNK_BYTES + 1, CHUNK_BYTES)]
        n_full = len(starts)
        if len(text) % CHUNK_BYTES:
            starts.append(len(text) - CHUNK_BYTES)
        chunks = np.array([len(zstd.compress(text[start : start + CHUNK_BYTES])) / CHUNK_BYTES for start in starts])
        found["chunk_ratio"] = float(np.median(chunks[:n_full]))
        found["repetitive_chunks"] = float((chunks < ODD_CHUNK_BAND[0] * content_share(text)).mean())
        found["random_chunks"] = float((chunks > ODD_CHUNK_BAND[1]).mean())
    return found


def content_share(text: bytes) -> float:
    """The share of a text's bytes that its lowest ratios are for; 1 for Latin letters."""
    return max(LEAST_CONTENT, len(text.translate(None, CONTINUATION)) / len(text))


def within_bands(text: bytes, found: dict[str, float | None]) -> bool:
    """Whether the ratios are those of prose of this length."""
    if not text:
        return False
    lengths, lowest, highest = zip(*BANDS, strict=True)
    length, content = np.log2(len(text)), content_share(text)
    if not content * np.interp(length, lengths, lowest) <= found["ratio"] <= np.interp(length, lengths, highest):
        return False
    return found["chunk_ratio"] is None or (
        content * CHUNK_BAND[0] <= found["chunk_ratio"] <= CHUNK_BAND[1]
        and found["repetitive_chunks"] <= MAX_REPETITIVE
        and found["random_chunks"] <= MAX_RANDOM
    )


def judge(text: bytes, zstd: zstandard.ZstdCompressor) -> dict[str, object]:
    """The counts, ratios and verdict of one UTF-8 text."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    n_repeat = repeated_words(words)
    base_failed = len(words) < MIN_WORDS or 100 * n_repeat > MAX_REPEAT_PERCENT * len(words)
    ratios = compression_ratios(text, zstd)
    return {
        "n_words": len(words),
        "word_chars": len(text.translate(None, WHITE_SPACE + CONTINUATION)),
        "n_symbols": len(text) - len(text.translate(None, SYMBOLS)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": n_repeat,
        "base_failed": base_failed,
        **ratios,
        "kept": not base_failed and within_bands(text, ratios),
    }


def quality(text: Column) -> Column:
    """A struct of counts, ratios and the verdict ``kept`` for each text.

    Words are runs of anything but ASCII white space. ``base_failed`` marks
    texts of under 50 words, or with over half their words in repeated 3-word
    windows; the compression bands decide on the others. A NULL text counts as
    empty and fails.
    """

    @arrow_udf(FIELDS)
    def measure(texts: pa.Array) -> pa.Array:
        zstd = zstandard.ZstdCompressor(level=LEVEL)
        found = [judge(value, zstd) for value in utf8_texts(texts)]
        kinds = {"long": pa.int64(), "double": pa.float64(), "boolean": pa.bool_()}
        return pa.array(found, pa.struct([(name, kinds[kind]) for name, kind in re.findall(r"(\w+) (\w+)", FIELDS)]))

    return measure(text)


def quality_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_words, ..., kept)`` for every row of ``docs``; see :func:`quality`.
    Repeated rows are each reported, and an empty table gives an empty result."""
    found = docs.select(F.col(f"`{id_col}`").alias("id"), quality(F.col(f"`{text_col}`")).alias("found"))
    return found.select(F.col("id").alias(id_col), "found.*")


def keep_good_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass the quality rules, all columns as they are."""
    return docs.where(quality(F.col(f"`{text_col}`")).getField("kept"))
