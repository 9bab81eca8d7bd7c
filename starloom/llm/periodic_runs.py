"""Periodic runs: stretches of words that repeat with a fixed period.

A run is a stretch in which words ``period`` apart are the same, long enough for four
periods and six words, that no neighbouring word extends. Loops of this kind come from
broken crawlers, templates and generated text; ``collapse`` keeps one period of each.

Words are read in order. An earlier occurrence of a word, ``lag`` words back, lengthens
the match on the diagonal ``lag``; a diagonal that ends with matches enough is a run.
Only occurrences that can belong to a run are followed: a run of period ``lag`` repeats
whole contexts of three periods, and within it the nearest earlier occurrence of such a
context lies exactly one period back. So lags go in steps, each with its own context
length, and each word has one diagonal a step at most. This keeps the work near
``n log n`` even for a text that says one word all along.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

LEAST_WORDS = 6
LEAST_PERIODS = 4

RUNS = "runs array<struct<start: long, length: long, period: long>>, collapsed string"


def _repeats(names: np.ndarray, least: int, most: int) -> Iterator[tuple[int, int]]:
    """(position, lag) of each name whose nearest earlier occurrence is ``least`` to ``most`` back."""
    order = np.argsort(names, kind="stable")
    lag = np.diff(order)
    near = (names[order[1:]] == names[order[:-1]]) & (lag >= least) & (lag <= most)
    at, lag = order[1:][near], lag[near]
    by_position = np.argsort(at)
    return zip(at[by_position].tolist(), lag[by_position].tolist())


def _diagonals(repeats: Iterator[tuple[int, int]], context: int) -> Iterator[tuple[int, int, int]]:
    """(start, length, period) of each diagonal that is long enough, as soon as it ends."""
    begun = last = lag = -1
    for at, back in repeats:
        if back == lag and at == last + 1:
            last = at
            continue
        if lag > 0:
            yield begun - lag, last - begun + context + lag, lag
        begun, last, lag = at, at, back
    if lag > 0:
        yield begun - lag, last - begun + context + lag, lag


def periodic_runs(words: Sequence) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of ``words``, by start, then period.

    ``period`` is the smallest one of the stretch; ``start`` counts words from 0."""
    n = len(words)
    if n < LEAST_WORDS:
        return []
    number: dict = {}
    name = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, n)
    width, found, lag = 1, [], 1
    while LEAST_PERIODS * lag <= n:
        context, most = 3 * lag, 3 * lag // 2
        while 2 * width <= context:
            _, name = np.unique(name[:-width] * n + name[width:], return_inverse=True)
            width *= 2
        if name.max() == len(name) - 1:
            break  # no context of this width, hence no wider one, occurs twice
        whole = name[:n - context + 1] * n + name[context - width:]
        found += [run for run in _diagonals(_repeats(whole, lag, most), context)
                  if run[1] >= max(LEAST_WORDS, LEAST_PERIODS * run[2])]
        lag = most + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def without_repeats(words: Sequence, runs: list[tuple[int, int, int]]) -> list:
    """``words`` without those that repeat an earlier period of a run."""
    if not runs:
        return list(words)
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period:start + length] = False
    return [words[i] for i in np.flatnonzero(kept)]


def collapse(text):
    """Column with a text's runs and the text without their repeats: struct (runs, collapsed).

    Words are parted by ASCII white space, and by one blank in ``collapsed``. NULL and
    blank texts have no runs and collapse to an empty text. Rows do not depend on each
    other, so repeated rows and empty tables need no care."""

    @F.pandas_udf(RUNS)
    def of(texts: pd.Series) -> pd.DataFrame:
        runs, collapsed = [], []
        for text in texts:
            words = (text or "").encode("utf-8", "replace").split()
            found = periodic_runs(words)
            runs.append([{"start": s, "length": n, "period": p} for s, n, p in found])
            collapsed.append(b" ".join(without_repeats(words, found)).decode())
        return pd.DataFrame({"runs": runs, "collapsed": collapsed})

    return of(text)
