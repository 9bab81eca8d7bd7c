"""Search among 64-bit fingerprints through a hierarchical index in Gray order.

In Gray order neighbouring fingerprints differ in few bits, so runs of them share
most bits. Each node of the index stands for such a run and keeps the bits that
the whole run shares beyond those its parent already holds. A search adds up the
differences on the way down and leaves a whole run as soon as they pass the limit.
"""

from __future__ import annotations

import numpy as np

FANOUT = 8
BLOCK = 512


def gray_rank(fingerprints: np.ndarray) -> np.ndarray:
    """Position of each fingerprint in the reflected Gray code."""
    rank = fingerprints.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """An index over distinct uint64 fingerprints, kept in Gray order in ``sorted``."""

    def __init__(self, fingerprints: np.ndarray):
        self.sorted = fingerprints[np.argsort(gray_rank(fingerprints), kind="stable")]
        ones = zeros = self.sorted
        levels = [(ones, zeros)]
        while len(ones) > FANOUT:
            starts = np.arange(0, len(ones), FANOUT)
            ones, zeros = np.bitwise_and.reduceat(ones, starts), np.bitwise_or.reduceat(zeros, starts)
            levels.append((ones, zeros))
        levels.reverse()
        # Per level, from the top: shared bits, and which of them the parent lacks.
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        above = np.zeros(1, np.uint64)
        for ones, zeros in levels:
            shared = ~(ones ^ zeros)
            parent = above[np.arange(len(ones)) // FANOUT] if self.levels else above
            self.levels.append((ones, shared & ~parent))
            above = shared

    def components(self, limit: int) -> np.ndarray:
        """For each sorted fingerprint the smallest position it is linked to, directly or not.

        Two fingerprints are linked when at most ``limit`` bits differ. Searches go
        in blocks; a run whose members all hang together with the searching
        fingerprint already is left out, so dense groups cost little more than
        sparse ones and pairs are never listed beyond one block."""
        n = len(self.sorted)
        label = np.arange(n)
        for at in range(0, n, BLOCK):
            found = self._links(np.arange(at, min(n, at + BLOCK)), label, limit)
            label = _merge(label, *found)
        return label

    def _links(self, who: np.ndarray, label: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
        own = self.sorted[who]
        one_label = self._uniform(label)
        query, node = np.repeat(np.arange(len(who)), len(self.levels[0][0])), np.tile(np.arange(len(self.levels[0][0])), len(who))
        apart = np.zeros(len(query), np.uint8)
        for depth, (pattern, mask) in enumerate(self.levels):
            if depth:
                node = (node[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                query, apart = np.repeat(query, FANOUT), np.repeat(apart, FANOUT)
                real = node < len(pattern)
                query, node, apart = query[real], node[real], apart[real]
            apart = apart + np.bitwise_count((own[query] ^ pattern[node]) & mask[node])
            near = (apart <= limit) & (one_label[depth][node] != label[who[query]])
            query, node, apart = query[near], node[near], apart[near]
        return who[query], node

    def _uniform(self, label: np.ndarray) -> list[np.ndarray]:
        """Per level: the label all members of a node share, or -1."""
        low = high = label
        found = [label]
        for pattern, _ in self.levels[-2::-1]:
            starts = np.arange(0, len(low), FANOUT)
            low, high = np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)
            found.append(np.where(low == high, low, -1))
        return found[::-1]


def _merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after linking ``a[i]`` with ``b[i]``; a label is the smallest position reached."""
    while len(a):
        x, y = label[a], label[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (label[label] != label).any():
            label = label[label]
    return label
