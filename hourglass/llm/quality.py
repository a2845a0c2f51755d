"""Document quality from random-indexing word vectors and a small neural network.

Every word has a fixed sparse random vector, given by its hash. A word's context vector is the sum
of the random vectors of its neighbours over the whole corpus. A document is the mean of its words'
context and random vectors; a two-layer network turns it into a probability, whose temperature is
set on labelled documents that the network hasn't seen.

Words share a fixed number of hash buckets, so the vectors take the same few megabytes for a
corpus of any size.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourglass.llm.training import labelled_sample
from hourglass.llm.words import Splitter, hashed_words, mixed, slices

BUCKETS = 1 << 15
DIMENSIONS = 32
NEIGHBOURS = (1, 2)
TRAINING_DOCS = 20_000
HIDDEN = 16

_SLICES = 64
_CHUNK = 1 << 16
# Letters keep their case and runs of signs are words: both say much about quality.
_SPLITTER = Splitter.by_kind(lower=False)
_SEEDS = mixed(np.arange(1, BUCKETS + 1, dtype=np.uint64))
# Each random vector has two entries of +1 or -1.
_ENTRIES = [((_SEEDS >> np.uint64(s)) % np.uint64(DIMENSIONS)).astype(np.int64) for s in (0, 20)]
_SIGNS = [1.0 - 2.0 * ((_SEEDS >> np.uint64(s)) & np.uint64(1)).astype(float) for s in (50, 55)]


def _random_vectors() -> np.ndarray:
    vectors = np.zeros((BUCKETS, DIMENSIONS), np.float32)
    for entry, sign in zip(_ENTRIES, _SIGNS):
        np.add.at(vectors, (np.arange(BUCKETS), entry), sign)
    return vectors


def _buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every word and the number of its text. Bucket 0 stands for a word that repeats
    the one before it."""
    words = hashed_words(texts, _SPLITTER)
    text = words.text_of_word()
    buckets = 1 + (words.hashes % np.uint64(BUCKETS - 1)).astype(np.int64)
    repeats = (words.hashes[1:] == words.hashes[:-1]) & (text[1:] == text[:-1])
    buckets[1:][repeats] = 0
    return buckets, text


def _context_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums = np.zeros(BUCKETS * DIMENSIONS)
    for _, texts in (part for batch in batches for part in slices(batch.column(0), 1 << 23)):
        b, t = _buckets(texts)
        for step in NEIGHBOURS:
            same = (t[step:] == t[:-step]).astype(float)
            for here, there in ((b[step:], b[:-step]), (b[:-step], b[step:])):
                for entry, sign in zip(_ENTRIES, _SIGNS):
                    sums += np.bincount(here * DIMENSIONS + entry[there], sign[there] * same, len(sums))
    parts = [zlib.compress(part.astype(np.float32).tobytes(), 1) for part in np.split(sums, _SLICES)]
    yield pa.RecordBatch.from_arrays([pa.array(range(_SLICES), pa.int32()), pa.array(parts, pa.binary())], ["slice", "sums"])


def _added(parts: pd.DataFrame) -> pd.DataFrame:
    total = sum(np.frombuffer(zlib.decompress(p), np.float32).astype(float) for p in parts["sums"])
    return pd.DataFrame({"slice": parts["slice"].iloc[:1], "sums": [total.astype(np.float32).tobytes()]})


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Context vector of unit length, then random vector, of every bucket, over all documents."""
    schema = "slice int, sums binary"
    rows = docs.select(F.col("text").cast("string")).mapInArrow(_context_sums, schema).groupBy("slice").applyInPandas(_added, schema).collect()
    context = np.zeros((BUCKETS, DIMENSIONS), np.float32)
    size = BUCKETS // _SLICES
    for row in rows:
        context[row["slice"] * size : (row["slice"] + 1) * size] = np.frombuffer(row["sums"], np.float32).reshape(size, DIMENSIONS)
    length = np.linalg.norm(context, axis=1, keepdims=True)
    return np.hstack([context / np.maximum(length, 1e-9), _random_vectors()])


def pooled(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Mean vector of each text's words; zeros for a text without words."""
    means = np.zeros((len(texts), vectors.shape[1]))
    for first, some in slices(texts):
        buckets, text = _buckets(some)
        sums = means[first : first + len(some)]
        for begin in range(0, len(buckets), _CHUNK):
            part = text[begin : begin + _CHUNK]
            firsts = np.flatnonzero(np.diff(part, prepend=-1))
            sums[part[firsts]] += np.add.reduceat(vectors[buckets[begin : begin + _CHUNK]], firsts, axis=0)
        sums /= np.maximum(np.bincount(text, minlength=len(some)), 1)[:, None]
    return means


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass(frozen=True)
class Network:
    """Two layers over standardised inputs; `temperature` divides the logit."""

    mean: np.ndarray
    spread: np.ndarray
    weights: tuple[np.ndarray, ...]
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        return np.tanh((x - self.mean) / self.spread @ w1 + b1) @ w2 + b2[0]

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(x) / self.temperature)

    @staticmethod
    def fit(x: np.ndarray, y: np.ndarray, epochs: int = 40, batch: int = 64, rate: float = 3e-3, decay: float = 1e-4) -> Network:
        """Train on four fifths of the rows; set the temperature on the last fifth."""
        random = np.random.default_rng(11)
        order = random.permutation(len(y))
        train, rest = order[: max(1, len(y) * 4 // 5)], order[max(1, len(y) * 4 // 5) :]
        mean, spread = x[train].mean(0), x[train].std(0) + 1e-6
        n = x.shape[1]
        weights = [random.normal(0, n**-0.5, (n, HIDDEN)), np.zeros(HIDDEN), random.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(1)]
        first, second = ([np.zeros_like(w) for w in weights] for _ in range(2))
        z, step = (x - mean) / spread, 0
        for _ in range(max(epochs, 4_000 * batch // max(len(train), 1))):
            for rows in np.array_split(random.permutation(train), max(1, len(train) // batch)):
                w1, b1, w2, b2 = weights
                hidden = np.tanh(z[rows] @ w1 + b1)
                error = (_sigmoid(hidden @ w2 + b2[0]) - y[rows]) / len(rows)
                back = np.outer(error, w2) * (1 - hidden**2)
                step += 1
                slopes = (z[rows].T @ back + decay * w1, back.sum(0), hidden.T @ error + decay * w2, error.sum(keepdims=True))
                for w, slope, m, v in zip(weights, slopes, first, second):
                    m += 0.1 * (slope - m)
                    v += 0.001 * (slope**2 - v)
                    w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        net = Network(mean, spread, tuple(weights))
        if not len(rest):
            return net
        logits = net.logits(x[rest])
        choices = np.geomspace(0.25, 20, 80)
        loss = [np.mean(np.logaddexp(0, np.where(y[rest] > 0, -1, 1) * logits / t)) for t in choices]
        return Network(mean, spread, tuple(weights), float(choices[np.argmin(loss)]))


@dataclass(frozen=True)
class QualityModel:
    vectors: np.ndarray
    network: Network | None

    @staticmethod
    def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", training_docs: int = TRAINING_DOCS) -> QualityModel:
        """Word vectors come from all documents, the network from at most about `training_docs`
        labelled ones. Without labels every score is 0.5."""
        vectors = word_vectors(docs)

        def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                means = pooled(batch["text"], vectors).astype(np.float32)
                yield pa.RecordBatch.from_arrays([batch["label"], pa.array([m.tobytes() for m in means], pa.binary())], ["label", "features"])

        rows = labelled_sample(docs, labels, label, training_docs).mapInArrow(features, "label int, features binary").collect()
        if not rows:
            return QualityModel(vectors, None)
        rows.sort(key=lambda r: (r["features"], r["label"]))
        x = np.frombuffer(b"".join(bytes(r["features"]) for r in rows), np.float32).reshape(len(rows), -1).astype(float)
        return QualityModel(vectors, Network.fit(x, np.array([r["label"] for r in rows], float)))

    def score(self, text: Column) -> Column:
        """Probability of label 1; NULL and empty texts are scored like a text without words."""
        vectors, network = self.vectors, self.network

        def scores(texts: pd.Series) -> pd.Series:
            if network is None:
                return pd.Series(np.full(len(texts), 0.5))
            return pd.Series(network.probabilities(pooled(pa.array(texts, pa.string(), from_pandas=True), vectors)))

        return F.pandas_udf(scores, T.DoubleType())(text.cast("string"))
