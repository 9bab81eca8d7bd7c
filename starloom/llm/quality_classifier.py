"""A text-quality score from document statistics.

A text is summed up in a dozen statistics: length, word length, shares of capitals,
digits, symbols and punctuation, repeated words and lines. Each class of labelled
texts is described by a normal distribution of the transformed statistics, with a
covariance of its own (quadratic discriminant analysis). Covariances are shrunk
towards their diagonal, which keeps them stable on few or uniform texts. The score is
the probability of the good class, from the difference of the log densities.

All labelled texts count: the classes are summed up by Spark, and only their means
and covariances reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHRINKAGE = 0.1
# Added to every variance, in squared units of the transformed statistics.
FLOOR = 0.05

_LETTERS = np.array([c >= 128 or chr(c).isalpha() for c in range(256)], np.float64)
_GROUPS = np.stack([
    _LETTERS,
    np.array([65 <= c <= 90 for c in range(256)], np.float64),
    np.array([48 <= c <= 57 for c in range(256)], np.float64),
    np.array([chr(c) in ".,;:?'\"()-" for c in range(256)], np.float64),
    np.array([chr(c) == "!" for c in range(256)], np.float64),
    np.array([chr(c) in "#*$%&|<>@^~=+_{}[]\\/" for c in range(256)], np.float64),
], axis=1)
STATISTICS = ("words", "word_length", "letters", "capitals", "digits", "punctuation", "exclamations", "symbols",
              "distinct_words", "doubled_words", "repeated_lines", "longest_word")


def statistics(text: str | None) -> np.ndarray:
    """The transformed statistics of a text; shares and counts enter as logarithms."""
    raw = (text or "").encode("utf-8", "replace")
    tokens = raw.split()
    n, size = len(tokens), max(1, len(raw))
    shares = np.bincount(np.frombuffer(raw, np.uint8), minlength=256) @ _GROUPS / size
    lines = [line for line in raw.split(b"\n") if line.strip()]
    doubled = sum(map(eq, tokens, tokens[1:]))
    return np.array([
        np.log1p(n), np.log1p(sum(map(len, tokens)) / max(1, n)), shares[0],
        *np.log(shares[1:] + 0.002),
        np.log(len(set(tokens)) + 1) - 0.8 * np.log1p(n), np.log(doubled / max(1, n) + 0.01),
        np.log((len(lines) - len(set(lines))) / max(1, len(lines)) + 0.05), np.log1p(max(map(len, tokens), default=0))])


def statistics_column(text: Column) -> Column:
    """The statistics as an array of doubles."""

    @F.pandas_udf("array<double>")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([statistics(t) for t in texts], dtype=object)

    return of(text)


@dataclass
class Discriminant:
    """Means, inverse Cholesky factors and log weights (prior over density scale) of both classes."""

    means: list[np.ndarray]
    factors: list[np.ndarray]
    offsets: list[float]

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of statistics."""
        bad, good = (offset - 0.5 * np.square((rows - mean) @ factor.T).sum(axis=1)
                     for mean, factor, offset in zip(self.means, self.factors, self.offsets))
        return 1 / (1 + np.exp(np.clip(bad - good, -35, 35)))


def discriminant(classes: dict[int, tuple[int, np.ndarray, np.ndarray]], shrinkage: float = SHRINKAGE) -> Discriminant | None:
    """The classifier from (count, mean, mean of products) per class; None unless both classes are there."""
    if set(classes) != {0, 1}:
        return None
    total = sum(n for n, _, _ in classes.values())
    means, factors, offsets = [], [], []
    for n, mean, products in (classes[0], classes[1]):
        spread = products - np.outer(mean, mean)
        spread = (1 - shrinkage) * spread + shrinkage * np.diag(np.diag(spread)) + FLOOR * np.eye(len(mean))
        lower = np.linalg.cholesky(spread)
        means.append(mean)
        factors.append(np.linalg.inv(lower))
        offsets.append(float(np.log(n / total) - np.log(np.diag(lower)).sum()))
    return Discriminant(means, factors, offsets)


def fit(labelled: DataFrame, statistics: str = "statistics", label: str = "quality") -> Discriminant | None:
    """The classifier learned from all rows of a written table of statistics and labels 0 or 1.

    None when a class has no rows: there is nothing to tell apart then."""
    k = len(STATISTICS)
    pairs = [(a, b) for a in range(k) for b in range(a + 1)]
    s = F.col(statistics)
    sums = labelled.where(F.col(label).isin(0, 1)).groupBy(F.col(label).cast("int").alias("label")).agg(
        F.count("*").alias("n"), F.array(*[F.avg(s[a]) for a in range(k)]).alias("mean"),
        F.array(*[F.avg(s[a] * s[b]) for a, b in pairs]).alias("products"))
    classes = {}
    for row in sums.collect():
        products = np.zeros((k, k))
        for (a, b), value in zip(pairs, row["products"]):
            products[a, b] = products[b, a] = value
        classes[row["label"]] = (row["n"], np.array(row["mean"]), products)
    return discriminant(classes)


def quality(statistics: Column, model: Discriminant | None) -> Column:
    """Score from 0 to 1, from a column of statistics; one half without a model."""

    @F.pandas_udf("double")
    def score(rows: pd.Series) -> pd.Series:
        if model is None or rows.empty:
            return pd.Series(0.5, index=rows.index)
        return pd.Series(model.score(np.stack(rows.to_list())))

    return score(statistics)
