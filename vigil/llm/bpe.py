"""Byte-level BPE encoding and decoding with a public vocabulary file.

Texts are split into pieces (a word with its leading space, a number, a run of
marks or of white space), and each distinct piece of a batch is encoded once.
All pieces lie in one flat array of symbols. A binary search over the sorted keys
of the vocabulary's pairs ranks each pair of neighbours. In every round, each piece
merges its lowest-ranked pair, and only pairs with a merged symbol are searched
again; pieces without a ranked pair are done.

The vocabulary file is read where the job is started and travels to the
executors as one broadcast of a few megabytes.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

#: The public split pattern of this family of vocabularies.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: A space beside other white space. Beginning with the space lets the search skip ahead to one.
SPACE_RUN = re.compile(r" (?:(?=\s)|(?<=\s ))")
UNRANKED = np.iinfo(np.int32).max
TEXTS_AT_ONCE = 128


@dataclass(frozen=True)
class Vocabulary:
    """Arrays of one vocabulary: pairs sorted by key, with their ranks and merged ids.

    The last entry stands for every pair that the vocabulary doesn't merge.
    ``byte_pairs`` has the entry of each two bytes.
    """

    byte_ids: np.ndarray
    byte_pairs: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    pair_ids: np.ndarray
    token_bytes: dict[int, bytes]
    special_ids: dict[str, int]


def _byte_characters() -> dict[str, int]:
    """The character that stands for each byte in vocabulary files: printable
    Latin-1 characters stand for themselves, the other bytes follow from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}


def find_pairs(pair_keys: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The entry of each pair of symbols, the last one if it isn't merged."""
    keys = left << 32 | right
    at = np.searchsorted(pair_keys, keys)
    return np.where(pair_keys[at] == keys, at, len(pair_keys) - 1)


def read_vocabulary(path: str) -> Vocabulary:
    """Read a byte-level BPE file in the JSON format of the ``tokenizers`` library."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    ids: dict[str, int] = content["model"]["vocab"]
    merges = [pair.split(" ") if isinstance(pair, str) else pair for pair in content["model"]["merges"]]
    left, right, merged = (
        np.array([ids[part] for part in parts], dtype=np.int64)
        for parts in ([a for a, _ in merges], [b for _, b in merges], [a + b for a, b in merges])
    )
    keys = left << 32 | right
    order = np.argsort(keys)
    characters = _byte_characters()
    special = {token["content"]: token["id"] for token in content.get("added_tokens", [])}
    byte_ids = np.array([ids[char] for char, _ in sorted(characters.items(), key=lambda x: x[1])], dtype=np.int64)
    pair_keys = np.append(keys[order], np.iinfo(np.int64).max)
    return Vocabulary(
        byte_ids=byte_ids,
        byte_pairs=find_pairs(pair_keys, np.repeat(byte_ids, 256), np.tile(byte_ids, 256)),
        pair_keys=pair_keys,
        pair_ranks=np.append(order, UNRANKED).astype(np.int32),
        pair_ids=np.append(merged[order], -1),
        token_bytes={i: bytes(map(characters.__getitem__, token)) for token, i in ids.items()}
        | {i: token.encode() for token, i in special.items()},
        special_ids=special,
    )


def encode_pieces(pieces: list[bytes], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all pieces in one array, and each piece's first position in it
    (with the total length at the end)."""
    lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
    text = np.frombuffer(b"".join(pieces), dtype=np.uint8).astype(np.int64)
    symbols, owners = vocabulary.byte_ids[text], np.repeat(np.arange(len(pieces)), lengths)
    unmerged = len(vocabulary.pair_keys) - 1
    # Each symbol's pair with the next one of its piece.
    pairs = np.full(len(text), unmerged)
    pairs[:-1] = np.where(owners[:-1] == owners[1:], vocabulary.byte_pairs[text[:-1] << 8 | text[1:]], unmerged)
    done_symbols, done_owners = [], []
    while len(symbols):
        ranks = vocabulary.pair_ranks[pairs]
        starts = np.flatnonzero(np.concatenate(([True], owners[1:] != owners[:-1])))
        sizes = np.diff(np.append(starts, len(symbols)))
        lowest = np.repeat(np.minimum.reduceat(ranks, starts), sizes)
        # In a run such as "aaa" every pair matches; the first, third, ... merge.
        merge = np.flatnonzero((ranks == lowest) & (lowest < UNRANKED))
        run_starts = np.concatenate(([True], np.diff(merge) > 1))[: len(merge)]
        merge = merge[(merge - np.maximum.accumulate(np.where(run_starts, merge, 0))) % 2 == 0]
        symbols[merge] = vocabulary.pair_ids[pairs[merge]]
        merged = np.zeros(len(symbols), dtype=bool)
        merged[merge] = True
        done = lowest == UNRANKED
        done_symbols.append(symbols[done])
        done_owners.append(owners[done])
        left = ~done
        left[merge + 1] = False
        symbols, owners, pairs, merged = symbols[left], owners[left], pairs[left], merged[left]
        pairs[-1:] = unmerged
        new = np.flatnonzero(merged[:-1] | merged[1:])
        found = find_pairs(vocabulary.pair_keys, symbols[new], symbols[new + 1])
        pairs[new] = np.where(owners[new] == owners[new + 1], found, unmerged)
    if not done_symbols:
        return np.array([], dtype=np.int32), np.zeros(len(pieces) + 1, dtype=np.int64)
    owners = np.concatenate(done_owners)
    order = np.argsort(owners, kind="stable")
    counts = np.bincount(owners, minlength=len(pieces))
    return np.concatenate(done_symbols)[order].astype(np.int32), np.concatenate(([0], np.cumsum(counts)))


def _take_lists(values: np.ndarray, starts: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """From lists laid out in ``values`` at ``starts``, those numbered by ``order``, laid out alike."""
    sizes = np.diff(starts)[order]
    ends = np.concatenate(([0], np.cumsum(sizes)))
    return values[np.arange(ends[-1]) + np.repeat(starts[order] - ends[:-1], sizes)], ends


class Numbers(dict):
    """Numbers keys in order of first use; ``added`` lists the keys since it was last emptied."""

    def __init__(self) -> None:
        self.added: list[object] = []

    def __missing__(self, key: object) -> int:
        self.added.append(key)
        self[key] = number = len(self)
        return number


class Encoder:
    """Encodes texts and remembers the words it has met, up to ``max_words``.

    A word takes about 200 bytes, and a worker keeps its encoder between tasks.
    """

    def __init__(self, vocabulary: Vocabulary, max_words: int = 100_000) -> None:
        self.vocabulary, self.max_words = vocabulary, max_words
        self.split = regex.compile(PIECES).findall
        self.names = sorted(vocabulary.special_ids, key=len, reverse=True)
        self.special = regex.compile("(" + "|".join(map(regex.escape, self.names)) + ")")
        self.last: tuple[pa.Array, pa.Array] | None = None
        self._forget()

    def _forget(self) -> None:
        self.units, self.ids, self.ends = Numbers(), np.array([], dtype=np.int32), np.zeros(1, dtype=np.int64)

    def _units(self, text: str) -> list[str | tuple[str]]:
        """Parts of a text that can be split into pieces one by one.

        A single space between other characters always starts a piece. So texts
        fall apart at their spaces; a string stands for a word with the space
        before it, a tuple for text as it is. Where a space touches other white
        space, the text is split into pieces right away.
        """
        if SPACE_RUN.search(text) or text[:1].isspace() or text[-1:].isspace():
            return [(piece,) for piece in self.split(text)]
        first, *others = text.split(" ")
        return [(first,), *others]

    def _number(self, text: str) -> np.ndarray:
        if any(name in text for name in self.names):
            parts = enumerate(self.special.split(text))
            units = [unit for i, part in parts for unit in ([("special", part)] if i % 2 else self._units(part))]
        else:
            units = self._units(text)
        return np.fromiter(map(self.units.__getitem__, units), np.int64, len(units))

    def _learn(self) -> None:
        """Encode the units that are new, each distinct piece once."""
        pieces, used, n_pieces = Numbers(), [], []
        for unit in self.units.added:
            if isinstance(unit, str):
                if unit.isalpha():  # most are: one piece, without a search
                    used.append(pieces[" " + unit])
                    n_pieces.append(1)
                    continue
                found = self.split(" " + unit)
            else:
                found = [unit] if len(unit) == 2 else self.split(unit[0])
            used.extend(map(pieces.__getitem__, found))
            n_pieces.append(len(found))
        self.units.added = []
        plain = [b"" if isinstance(piece, tuple) else piece.encode() for piece in pieces]
        ids, starts = encode_pieces(plain, self.vocabulary)
        for number, piece in enumerate(pieces):
            if isinstance(piece, tuple):  # rare: special tokens have no bytes of their own here
                ids = np.insert(ids, starts[number], self.vocabulary.special_ids[piece[1]])
                starts[number + 1 :] += 1
        ids, ends = _take_lists(ids, starts, np.array(used, dtype=np.int64))
        self.ids = np.concatenate([self.ids, ids])
        self.ends = np.concatenate([self.ends, self.ends[-1] + ends[np.cumsum(n_pieces, dtype=np.int64)]])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and the number of ids of each text."""
        if len(self.units) > self.max_words:
            self._forget()
        numbers = [self._number(text) for text in texts]
        if self.units.added:
            self._learn()
        order = np.concatenate([np.array([], dtype=np.int64), *numbers])
        ids, ends = _take_lists(self.ids, self.ends, order)
        return ids, np.diff(ends[np.cumsum([0, *map(len, numbers)])])

    def encode_batch(self, texts: pa.Array) -> pa.Array:
        """The list of ids of each text, empty for NULL.

        Spark asks for a batch once for the ids and again for what is decoded from
        them, so the last answer is kept.
        """
        if self.last is None or not self.last[0].equals(texts):
            self.last = None
            starts = range(0, len(texts), TEXTS_AT_ONCE)
            parts = [self.encode([v or "" for v in texts[i : i + TEXTS_AT_ONCE].to_pylist()]) for i in starts]
            ends = np.cumsum(np.concatenate([[0], *(sizes for _, sizes in parts)]))
            values = np.concatenate([np.array([], dtype=np.int32), *(values for values, _ in parts)])
            self.last = texts, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, pa.int32()))
        return self.last[1]


_encoders: dict[int, Encoder] = {}


def _encoder(shared: Broadcast[Vocabulary]) -> Encoder:
    """This worker's encoder for a broadcast vocabulary; it serves all batches."""
    key = id(shared.value)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = Encoder(shared.value)
    return _encoders[key]


def encode(spark: SparkSession, text: Column, vocabulary_path: str) -> Column:
    """The token ids of each text, as an array of integers.

    Same ids as the ``tokenizers`` library gives for the file without added
    special tokens; the text of a special token becomes its id. A NULL or empty
    text gives an empty array.
    """
    shared = spark.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    @arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        return _encoder(shared).encode_batch(texts)

    return ids(text)


def decode(spark: SparkSession, ids: Column, vocabulary_path: str) -> Column:
    """The text of each array of token ids.

    Bytes that are no valid UTF-8 become U+FFFD and unknown ids nothing. A NULL
    array gives an empty text.
    """
    token_bytes = read_vocabulary(vocabulary_path).token_bytes
    # One more entry, an empty one, for unknown ids.
    table = [token_bytes.get(i, b"") for i in range(max(token_bytes) + 2)]
    shared = spark.sparkContext.broadcast(pa.array(table, pa.large_binary()))

    @arrow_udf("string")
    def texts(lists: pa.Array) -> pa.Array:
        tokens, found = shared.value, []
        for start in range(0, len(lists), TEXTS_AT_ONCE):
            part = lists[start : start + TEXTS_AT_ONCE]
            ids = pc.fill_null(part.flatten(), -1).to_numpy(zero_copy_only=False)
            joined = tokens.take(pa.array(np.where((ids >= 0) & (ids < len(tokens)), ids, len(tokens) - 1)))
            sizes = pc.fill_null(pc.list_value_length(part), 0).to_numpy(zero_copy_only=False)
            # All tokens' bytes lie one after the other; each text is a range of them.
            starts = np.cumsum(np.append(0, pc.binary_length(joined).to_numpy(zero_copy_only=False)), dtype=np.int64)
            ends = starts[np.cumsum(np.append(0, sizes), dtype=np.int64)].tolist()
            data = memoryview(joined.buffers()[2] or b"")
            found += [str(data[a:b], "utf-8", "replace") for a, b in zip(ends[:-1], ends[1:], strict=True)]
        return pa.array(found, pa.string())

    return texts(ids)
