"""Toxicity scores from a subsequence-kernel support vector machine.

Two words are alike if they share subsequences of three characters, each
weighted down by the span it covers. So an insult is still known with letters
inserted ("st.u.pid", "idixot"), left out, or inflected. A word with marks in it
is also compared without them, so one between all its letters hides nothing. A text's similarity to
a landmark word is the sum over its words: a kernel between texts. The landmarks
are words that labelled toxic texts use more often than clean ones. They span
the Nyström approximation of the kernel, in which a linear support vector machine
is trained; Platt's method turns its margin into a probability.

Training takes a bounded, hash-chosen sample of the labelled texts to one
machine. Scoring reads every text in full, and compares each distinct word with
the landmarks once per worker.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

SPAN = 5  # characters from first to last of a subsequence, at most
DECAY = 0.85
OFFSETS = [(middle, last) for last in range(2, SPAN) for middle in range(1, last)]
LEAST_SIMILARITY = 0.35  # below it, words count as unlike
SHARPNESS = 2
N_LANDMARKS, MOST_ALIKE = 48, 0.6
TRAIN_TOXIC, TRAIN_CLEAN = 2_000, 4_000
TRAIN_BYTES = 32_768  # longer texts are not trained on
SPELLED_OUT = re.compile(r"(?<!\S)(?:\S[ \t]){2,}\S(?!\S)")

MARKS = re.compile(r"[\W_]+")


def words_of(text: str) -> list[str]:
    """The lower-case words of a text. Letters spelled out one by one are one word."""
    return SPELLED_OUT.sub(lambda found: re.sub(r"\s", "", found[0]), text.lower()).split()


class WordKernel:
    """Similarities of words to landmark words."""

    def __init__(self, landmarks: list[str]) -> None:
        self.letters = {letter: i + 1 for i, letter in enumerate(sorted({c for word in landmarks for c in "^" + word}))}
        self.base = len(self.letters) + 1
        owners, codes, weights, norms = self._subsequences(landmarks)
        self.features, columns = np.unique(codes, return_inverse=True)
        self.known = np.zeros((len(self.features), len(landmarks)), dtype=np.float32)
        np.add.at(self.known, (columns, owners), weights / norms[owners])

    def _subsequences(self, words: list[str]) -> tuple[np.ndarray, ...]:
        """Owner, code and weight of all subsequences of known letters, and each word's norm."""
        marked = ["^" + word for word in words]
        lengths = np.fromiter(map(len, marked), np.int64, len(marked))
        points, inverse = np.unique(np.frombuffer("".join(marked).encode("utf-32-le"), dtype="<u4"), return_inverse=True)
        letters = np.array([self.letters.get(chr(point), 0) for point in points])[inverse]
        owner = np.repeat(np.arange(len(words)), lengths)
        found, squares = [], np.zeros(len(words))
        for middle, last in OFFSETS:
            if len(letters) <= last:  # all words together are shorter
                continue
            weight = DECAY ** (last + 1)
            squares += np.maximum(lengths - last, 0) * weight**2
            parts = [letters[start : len(letters) - last + start] for start in (0, middle, last)]
            usable = np.flatnonzero((owner[:-last] == owner[last:]) & (parts[0] > 0) & (parts[1] > 0) & (parts[2] > 0))
            code = (parts[0][usable] * self.base + parts[1][usable]) * self.base + parts[2][usable]
            found.append((owner[usable], code, np.full(len(usable), weight)))
        if not found:
            return np.array([], np.int64), np.array([], np.int64), np.array([]), np.ones(len(words))
        owners, codes, weights = map(np.concatenate, zip(*found, strict=True))
        return owners, codes, weights, np.sqrt(np.maximum(squares, 1e-9))

    def similarities(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of the words like some landmark, and a row of similarities for each."""
        if not words:
            return np.array([], dtype=np.int64), np.zeros((0, self.known.shape[1]))
        owners, codes, weights, norms = self._subsequences(words)
        column = np.minimum(np.searchsorted(self.features, codes), len(self.features) - 1)
        match = self.features[column] == codes
        owners, column, weights = owners[match], column[match], weights[match]
        # A similarity can't exceed the share of a word that any landmark knows.
        shared = np.bincount(owners, weights**2, len(words))
        likely = np.flatnonzero(np.sqrt(shared) >= LEAST_SIMILARITY * norms)
        rank = np.full(len(words), -1)
        rank[likely] = np.arange(len(likely))
        match = rank[owners] >= 0
        values = np.zeros((len(likely), self.known.shape[1]))
        order = np.flatnonzero(match)[np.argsort(rank[owners[match]], kind="stable")]
        if len(order):
            starts = np.flatnonzero(np.concatenate(([True], np.diff(owners[order]) != 0)))
            for part in np.array_split(np.arange(len(starts)), len(order) // 100_000 + 1):
                if len(part):
                    low = starts[part[0]]
                    high = starts[part[-1] + 1] if part[-1] + 1 < len(starts) else len(order)
                    rows = self.known[column[order[low:high]]] * weights[order[low:high], None].astype(np.float32)
                    values[rank[owners[order[starts[part]]]]] = np.add.reduceat(rows, starts[part] - low)
        values /= norms[likely, None]
        alike = values.max(axis=1, initial=0) >= LEAST_SIMILARITY
        values = np.where(values >= LEAST_SIMILARITY, values, 0)[alike] ** SHARPNESS
        return likely[alike], values


class TextKernel:
    """Sums of word similarities; words already compared are remembered, up to ``max_words``."""

    def __init__(self, landmarks: list[str], max_words: int = 500_000) -> None:
        self.kernel, self.max_words = WordKernel(landmarks), max_words
        self._forget()

    def _forget(self) -> None:
        self.rows: dict[str, int] = {}
        self.values = np.zeros((1, self.kernel.known.shape[1]))

    def _similarities(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """As the word kernel's; a word with marks in it counts as written or without them, whichever is more alike."""
        marked = [i for i, word in enumerate(words) if not word.isalnum()]
        like, values = self.kernel.similarities(words + [MARKS.sub("", words[i]) for i in marked])
        owners, rows = np.unique(np.concatenate([np.arange(len(words)), np.array(marked, dtype=np.int64)])[like], return_inverse=True)
        best = np.zeros((len(owners), values.shape[1]))
        np.maximum.at(best, rows, values)
        return owners, best

    def sums(self, texts: Iterable[str]) -> np.ndarray:
        """A row for each text: its similarity to each landmark, then the same per 100 words."""
        if len(self.rows) > self.max_words:
            self._forget()
        texts = [words_of(text) for text in texts]
        new = list({word for words in texts for word in words if word not in self.rows})
        like, values = self._similarities([word.strip(".,;:!?#$%&*()[]\"'") for word in new])
        self.rows.update(dict.fromkeys(new, 0))
        self.rows.update(zip([new[i] for i in like], range(len(self.values), len(self.values) + len(like)), strict=True))
        self.values = np.concatenate([self.values, values])
        out = np.zeros((len(texts), self.values.shape[1]))
        for number, words in enumerate(texts):
            found = [row for row in map(self.rows.__getitem__, words) if row]
            out[number] = self.values[found].sum(axis=0)
        sizes = np.array([max(len(words), 1) for words in texts])
        return np.hstack([out, 100 * out / np.maximum(sizes, 50)[:, None]])


def choose_landmarks(texts: list[str], toxic: np.ndarray, n: int = N_LANDMARKS) -> list[str]:
    """The words that speak most clearly for label 1, by the difference in the share
    of texts that have them, in standard errors. None is much like one before it."""
    counts = [Counter(), Counter()]
    for text, label in zip(texts, toxic, strict=True):
        counts[int(label)].update({word.strip(".,;:!?#$%&*()[]\"'") for word in words_of(text)})
    n_clean, n_toxic = max(1, int((~toxic).sum())), max(1, int(toxic.sum()))

    def clarity(word: str) -> float:
        one, zero = counts[1][word] / n_toxic, counts[0][word] / n_clean
        return (one - zero) / ((one / n_toxic + (zero + 1 / n_clean) / n_clean) ** 0.5)

    best = sorted((word for word in counts[1] if len(word) > 2), key=lambda word: (-clarity(word), word))[: 10 * n]
    alike = word_similarities(best)
    chosen: list[int] = []
    for number in range(len(best)):
        if len(chosen) < n and (not chosen or alike[number, chosen].max() < MOST_ALIKE**SHARPNESS):
            chosen.append(number)
    return [best[number] for number in chosen]


def word_similarities(words: list[str]) -> np.ndarray:
    """The kernel matrix of some words."""
    out = np.zeros((len(words), len(words)))
    like, values = WordKernel(words).similarities(words)
    out[like] = values
    return out


def nystrom_map(landmarks: list[str]) -> np.ndarray:
    """The inverse square root of the landmarks' kernel matrix."""
    kernel = word_similarities(landmarks)
    values, vectors = np.linalg.eigh((kernel + kernel.T) / 2)
    return vectors / np.sqrt(np.maximum(values, 0.01)) @ vectors.T


def nystrom_features(sums: np.ndarray, to_features: np.ndarray) -> np.ndarray:
    """A text's coordinates in the space that the landmarks span. A text may hold an insult
    once or a hundred times, so they enter the machine on a logarithmic scale."""
    found = sums @ to_features
    return np.sign(found) * np.log1p(np.abs(found))


@dataclass(frozen=True)
class Model:
    """Landmarks, the Nyström map of their kernel, the machine's weight for each of a text's
    coordinates, and the curve from margin to score."""

    landmarks: list[str]
    to_features: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def scores(self, sums: np.ndarray) -> np.ndarray:
        margin = nystrom_features(sums, self.to_features) @ self.weights + self.bias
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -30, 30)))


def _support_vectors(x: np.ndarray, y: np.ndarray, ridge: float) -> np.ndarray:
    """Weights of a linear machine with squared hinge loss, by Newton steps over its
    support vectors. The last column of ``x`` is 1: its weight is the bias."""
    weights = np.zeros(x.shape[1])
    penalty = np.diag([ridge] * (x.shape[1] - 1) + [1e-6])
    for _ in range(50):
        part = x[y * (x @ weights) < 1]
        new = np.linalg.solve(part.T @ part + penalty, part.T @ y[y * (x @ weights) < 1])
        if np.allclose(new, weights, atol=1e-7):
            break
        weights = new
    return weights


def _platt(margin: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve from margins to probabilities."""
    x = np.stack([margin, np.ones_like(margin)], axis=1)
    target = np.where(toxic, (toxic.sum() + 1) / (toxic.sum() + 2), 1 / ((~toxic).sum() + 2))
    fit = np.array([1.0, 0.0])
    for _ in range(60):
        p = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
        step = np.linalg.solve(x.T * (p * (1 - p)) @ x + 1e-6 * np.eye(2), x.T @ (p - target))
        fit -= np.clip(step, -2, 2)
    return float(fit[0]), float(fit[1])


def fit(texts: list[str], toxic: np.ndarray, ridge: float = 1.0) -> Model:
    """Train on texts and their labels, of which there must be both."""
    toxic = np.asarray(toxic, dtype=bool)
    if toxic.all() or not toxic.any():
        raise ValueError("training needs texts with label 1 and texts with label 0")
    landmarks = choose_landmarks(texts, toxic)
    kernel = TextKernel(landmarks)
    sums = np.concatenate([kernel.sums(texts[i : i + 500]) for i in range(0, len(texts), 500)])
    to_features = np.kron(np.eye(2), nystrom_map(landmarks))  # for the sums and for those per 100 words
    x = np.hstack([nystrom_features(sums, to_features), np.ones((len(texts), 1))])
    weights = _support_vectors(x, np.where(toxic, 1.0, -1.0), ridge)
    return Model(landmarks, to_features, weights[:-1], float(weights[-1]), *_platt(x @ weights, toxic))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> Model:
    """Train on at most ``TRAIN_TOXIC`` texts with label 1 and ``TRAIN_CLEAN`` with
    label 0, chosen by a hash of the id. Rows without a label or text are passed over, and
    so are texts of over ``TRAIN_BYTES`` bytes; of rows that share an id, one is used. So
    at most about 200 MB reach the driver, whatever the tables' size. Without texts of both
    labels nothing tells texts apart: all score the share of label 1, or 0 if none is known."""
    label = F.col(f"`{label_col}`")
    wanted = labels.select(F.col(f"`{id_col}`").alias("id"), (label == 1).alias("toxic")).where(label.isNotNull()).dropDuplicates(["id"])
    order = F.xxhash64("id", F.lit("sample"))
    chosen = wanted.where("toxic").orderBy(order).limit(TRAIN_TOXIC).union(
        wanted.where("NOT toxic").orderBy(order).limit(TRAIN_CLEAN)
    )
    rows = (
        docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
        .where(F.octet_length("text") <= TRAIN_BYTES)
        .join(F.broadcast(chosen), "id")
        .dropDuplicates(["id"])
        .select("text", "toxic")
        .collect()
    )
    toxic = np.array([row.toxic for row in rows], dtype=bool)
    if toxic.all() or not toxic.any():
        return Model(["any"], np.eye(2), np.zeros(2), 0.0, 0.0, 30.0 if toxic.any() else -30.0)
    return fit([row.text for row in rows], toxic)


_kernels: dict[int, TextKernel] = {}


def toxicity(spark: SparkSession, text: Column, model: Model) -> Column:
    """The probability, from 0 to 1, that each text is toxic; NULL counts as empty."""
    shared = spark.sparkContext.broadcast(model)

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        key = id(shared.value)
        if key not in _kernels:  # one for all batches of this worker
            _kernels.clear()
            _kernels[key] = TextKernel(shared.value.landmarks)
        parts = (texts[i : i + 256].to_pylist() for i in range(0, len(texts), 256))
        scores = [shared.value.scores(_kernels[key].sums(text or "" for text in part)) for part in parts]
        return pa.array(np.concatenate([np.array([], dtype=float), *scores]), pa.float64())

    return score(text)
