"""A toxicity score from words and word pairs.

The model is a logistic regression over hashed features: single words, neighbouring
pairs, and pairs with one word between them. FTRL-proximal learning gives every
feature its own learning rate and sets the weights of features that tell nothing to
exactly zero, so the trained model is a short list that is sent to every task.

Training takes a bounded sample of the labelled texts; scoring covers every text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURE_BITS = 22
# Labelled texts learned from, at most; a larger set is sampled by a hash of the id.
MAX_TRAINING_TEXTS = 20_000
EPOCHS = 2
_WORD = bytes(b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
_MIX = np.uint64(0x9E3779B97F4A7C15)


def features(text: str | None) -> np.ndarray:
    """Sorted distinct feature numbers of a text; none for NULL and empty texts."""
    tokens = (text or "").lower().encode("utf-8", "replace").translate(_WORD).split()
    one = np.fromiter(map(crc32, tokens), np.uint64, len(tokens)) + np.uint64(1)
    near = one[:-1] * np.uint64(3_000_017) + one[1:]
    skip = one[:-2] * np.uint64(7_000_003) + (one[2:] << np.uint64(1))
    return np.unique((np.concatenate([one, near, skip]) * _MIX) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)


@dataclass
class Ftrl:
    """FTRL-proximal logistic regression over present features."""

    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 5.0
    l2: float = 0.05

    def __post_init__(self):
        self.z = np.zeros((1 << FEATURE_BITS) + 1, np.float64)
        self.n = np.zeros_like(self.z)

    def _weights(self, at: np.ndarray) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        # The last coordinate is the intercept, which is not drawn to zero.
        l1 = np.where(at == 1 << FEATURE_BITS, 0.0, self.l1)
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((self.beta + np.sqrt(n)) / self.alpha + self.l2))

    def learn(self, found: np.ndarray, label: int) -> None:
        at = np.append(found, 1 << FEATURE_BITS)
        w = self._weights(at)
        slope = sigmoid(w.sum()) - label
        n = self.n[at]
        self.z[at] += slope - (np.sqrt(n + slope * slope) - np.sqrt(n)) / self.alpha * w
        self.n[at] += slope * slope

    def model(self) -> tuple[np.ndarray, np.ndarray]:
        """Feature numbers and weights other than zero; the intercept comes last."""
        used = np.append(np.flatnonzero(np.abs(self.z[:-1]) > self.l1), 1 << FEATURE_BITS)
        return used, self._weights(used)


def sigmoid(x: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(x, -35, 35))))


def train(examples: Iterable[tuple[str | None, int]], epochs: int = EPOCHS, **rates: float) -> tuple[np.ndarray, np.ndarray]:
    """The model learned from (text, label) pairs, in their order."""
    learner = Ftrl(**rates)
    known = [(features(text).astype(np.int32), label) for text, label in examples]
    for _ in range(epochs):
        for found, label in known:
            learner.learn(found, label)
    return learner.model()


def fit(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic",
        max_texts: int = MAX_TRAINING_TEXTS) -> tuple[np.ndarray, np.ndarray]:
    """The model learned from the texts of ``docs`` that ``labels`` marks 0 or 1, joined by id.

    Of more than ``max_texts`` labels, those with the smallest hash of the id are taken:
    the same ones in every run. Their texts are learned in one task, whose input is
    bounded by this number. Without any labelled text every score is one half."""
    chosen = (labels.where(F.col(label).isin(0, 1))
              .select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label"), F.xxhash64(F.lit("turn"), doc_id).alias("turn"))
              .orderBy("turn", "label").limit(max_texts))
    texts = docs.select(F.col(doc_id).alias("of"), F.col(text).alias("text"))
    sample = (texts.join(F.broadcast(chosen), F.col("of") == F.col("id")).select("turn", "text", "label")
              .repartition(1).sortWithinPartitions("turn", "text", "label"))

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        feature, weight = train((text, label) for batch in batches for text, label in zip(batch["text"], batch["label"]))
        yield pd.DataFrame({"feature": feature, "weight": weight})

    model = sample.mapInPandas(learn, "feature long, weight double").toPandas()
    if model.empty:
        return np.array([1 << FEATURE_BITS]), np.zeros(1)
    return model["feature"].to_numpy(), model["weight"].to_numpy()


def toxicity(text: Column, model: tuple[np.ndarray, np.ndarray]) -> Column:
    """Score from 0 to 1; NULL and empty texts get that of a text without features."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weights = np.zeros((1 << FEATURE_BITS) + 1, np.float32)
        weights[model[0]] = model[1]
        for texts in batches:
            yield pd.Series([sigmoid(weights[features(t)].sum(dtype=np.float64) + weights[-1]) for t in texts], dtype="float64")

    return score(text)
