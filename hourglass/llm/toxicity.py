"""Toxicity by FTRL-proximal logistic regression over hashed word n-grams and skip-grams.

Words also count by their first letters, so one learnt insult covers its inflected forms.
Each feature has a learning rate of its own, and the L1 penalty leaves most weights at zero, so the
model that goes to the executors is a short list of features and weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourglass.llm.training import labelled_sample
from hourglass.llm.words import Splitter, distinct, hashed_words, mixed, slices
from hourglass.sources.sinks import materialize

FEATURES = 1 << 22
TRAINING_DOCS = 16_000
STEM_BYTES = (5, 7)

_SPLITTER = Splitter.by_kind(lower=True, punctuation=False)


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(feature, text number) of every word and word stem, pair of neighbours and pair with one
    word between."""
    words = hashed_words(texts, _SPLITTER, STEM_BYTES)
    text = words.text_of_word()
    found, where = [words.hashes], [text]
    for size, stems in zip(STEM_BYTES, words.stems):
        found.append(mixed(stems + np.uint64(size)))
        where.append(text)
    for step in (1, 2):
        same = text[step:] == text[:-step]
        pairs = mixed(words.hashes[:-step] * np.uint64(2 * step + 1) + words.hashes[step:])
        found.append(pairs[same])
        where.append(text[step:][same])
    return (np.concatenate(found) % np.uint64(FEATURES)).astype(np.int64), np.concatenate(where)


@dataclass
class Ftrl:
    """Follow-the-regularised-leader with per-coordinate rates, over sets of present features."""

    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 10.0
    l2: float = 1.0

    def __post_init__(self) -> None:
        self.z, self.n = np.zeros(FEATURES + 1), np.zeros(FEATURES + 1)

    def weights(self, at) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -shrunk / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(self, features: np.ndarray, label: int) -> None:
        w = self.weights(features)
        slope = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
        n = self.n[features]
        self.z[features] += slope - (np.sqrt(n + slope**2) - np.sqrt(n)) / self.alpha * w
        self.n[features] = n + slope**2


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted features with a weight other than zero, their weights, and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    @staticmethod
    def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic", training_docs: int = TRAINING_DOCS, epochs: int = 4) -> ToxicityModel:
        """Learn from at most about `training_docs` labelled documents. Without labels every score
        is 0.5."""

        def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch, first, texts in ((b, *part) for b in batches for part in slices(b["text"])):
                found, where = text_features(texts)
                keys = distinct((where * FEATURES + found).astype(np.uint64))
                bounds = np.searchsorted(keys, np.arange(len(texts) + 1, dtype=np.uint64) * np.uint64(FEATURES))
                low = (keys % np.uint64(FEATURES)).astype(np.uint32)
                sets = [low[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
                yield pa.RecordBatch.from_arrays([batch["label"][first : first + len(texts)], pa.array(sets, pa.binary())], ["label", "features"])

        sample = labelled_sample(docs, labels, label, training_docs).mapInArrow(present, "label int, features binary")
        # Part by part, so that the sample is in the driver's memory once.
        rows = [(bytes(r["features"]), r["label"]) for r in materialize(sample, "toxicity-sample").toLocalIterator()]
        rows.sort()
        model, random = Ftrl(), np.random.default_rng(13)
        for _ in range(epochs):
            for i in random.permutation(len(rows)):
                features, toxic = rows[i]
                model.learn(np.append(np.frombuffer(features, np.uint32).astype(np.int64), FEATURES), toxic)
        weights = model.weights(slice(None))
        kept = np.flatnonzero(weights[:-1])
        return ToxicityModel(kept, weights[kept], float(weights[-1]))

    def logits(self, texts: pa.Array) -> np.ndarray:
        total = np.full(len(texts), self.bias)
        marked = np.zeros(FEATURES, bool)
        marked[self.features] = True
        for first, some in slices(texts) if len(self.features) else ():
            found, where = text_features(some)
            hits = marked[found]
            keys = distinct((where[hits] * FEATURES + found[hits]).astype(np.uint64))
            at = np.searchsorted(self.features, (keys % np.uint64(FEATURES)).astype(np.int64))
            total[first : first + len(some)] += np.bincount((keys // np.uint64(FEATURES)).astype(np.int64), self.weights[at], len(some))
        return total

    def score(self, text: Column) -> Column:
        """Probability that the text is toxic; NULL and empty texts have that of no words."""
        model = self

        def scores(texts: pd.Series) -> pd.Series:
            return pd.Series(1 / (1 + np.exp(-np.clip(model.logits(pa.array(texts, pa.string(), from_pandas=True)), -30, 30))))

        return F.pandas_udf(scores, T.DoubleType())(text.cast("string"))
