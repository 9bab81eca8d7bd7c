"""Finding passages of benchmark questions and answers in documents.

Every run of ``window`` words of a benchmark item (the whole item where it is
shorter) goes into one Aho-Corasick automaton, which then reads each document once,
whatever the number of items. It works on whole words, each known by a number, so it
stays small; each worker builds it once. Texts are compared by their words alone: A-Z are
lower-cased, and everything in ASCII that is neither letter nor digit parts words.
Matches are mapped back to character offsets of the original text.
"""

from __future__ import annotations

from functools import cached_property
from itertools import repeat

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.text import free_name, only, quoted

WINDOW = 13
# Benchmarks are sent to every worker, so their size is checked: this much text takes
# each worker about two gigabytes.
MAX_CHARS = 30_000_000
# A document is contaminated when matches cover at least one word in this many.
ONE_WORD_IN = 20

_NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def _normal_bytes(text: str | None) -> bytes:
    """UTF-8 bytes, lower-cased, with a blank for each byte between words; offsets stay."""
    return (text or "").encode("utf-8", "replace").translate(_NORMAL)


class Benchmark:
    """Benchmark items (id, text) and the automaton that finds them, built where it is first used."""

    def __init__(self, items: list[tuple[str, str | None]], window: int = WINDOW):
        self.items, self.window = items, window

    def __getstate__(self) -> dict:
        return {"items": self.items, "window": self.window}

    @cached_property
    def numbers(self) -> dict[bytes, int]:
        """A number from 1 on for each word of the items."""
        found: dict[bytes, int] = {}
        for _, text in self.items:
            for word in _normal_bytes(text).split():
                found.setdefault(word, len(found) + 1)
        return found

    @cached_property
    def automaton(self) -> ahocorasick.Automaton | None:
        """All windows of the items as sequences of word numbers; None when there are none."""
        windows: dict[tuple[int, ...], set[str]] = {}
        for item_id, text in self.items:
            words = tuple(self.numbers[w] for w in _normal_bytes(text).split())
            for k in range(max(1, len(words) - self.window + 1)) if words else ():
                windows.setdefault(words[k:k + self.window], set()).add(item_id)
        if not windows:
            return None
        automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for words, ids in windows.items():
            automaton.add_word(words, (len(words), ids))
        automaton.make_automaton()
        return automaton


class Scan:
    """The words of one document that lie in benchmark passages."""

    def __init__(self, text: str | None, benchmark: Benchmark):
        self.text = text or ""
        self.raw = _normal_bytes(text)
        words = self.raw.split()
        self.n_words = len(words)
        self.marks: np.ndarray | None = None
        self.items: set[str] = set()
        numbers = tuple(map(benchmark.numbers.get, words, repeat(0)))
        found = list(benchmark.automaton.iter(numbers)) if benchmark.automaton and any(numbers) else []
        if found:
            self.marks = np.zeros(self.n_words + 1, np.int64)
            after = np.array([last + 1 for last, _ in found])
            np.add.at(self.marks, after - [n for _, (n, _) in found], 1)
            np.add.at(self.marks, after, -1)
            for ids in {id(v): v for _, (_, v) in found}.values():
                self.items |= ids

    def result(self) -> tuple[int, int, list[str], list[dict[str, int]]]:
        """Words, words hit, items found and the hit passages as character spans."""
        if self.marks is None:
            return self.n_words, 0, [], []
        hit = np.concatenate([[False], np.cumsum(self.marks[:-1]) > 0, [False]])
        first, last = np.flatnonzero(hit[1:] & ~hit[:-1]), np.flatnonzero(hit[:-1] & ~hit[1:]) - 1
        solid = np.concatenate([[False], np.frombuffer(self.raw, np.uint8) != 32, [False]])
        starts, ends = np.flatnonzero(solid[1:] & ~solid[:-1]), np.flatnonzero(solid[:-1] & ~solid[1:])
        # Bytes that begin a character, counted up to each byte offset.
        lead = np.concatenate([[0], np.cumsum(np.frombuffer(self.text.encode("utf-8", "replace"), np.uint8) & 0xC0 != 0x80)])
        spans = [{"start": int(lead[starts[a]]), "end": int(lead[ends[b]])} for a, b in zip(first, last)]
        return self.n_words, int(hit.sum()), sorted(self.items), spans


def _items(benchmark: DataFrame, item_id: str, text: str) -> list[tuple[str, str | None]]:
    """The benchmark's items, read a partition at a time and refused beyond ``MAX_CHARS``."""
    items, size = [], 0
    rows = benchmark.select(F.coalesce(F.col(quoted(item_id)).cast("string"), F.lit("")), F.col(quoted(text)))
    for key, body in rows.toLocalIterator():
        items.append((key, body))
        size += len(body or "")
        if size > MAX_CHARS:
            raise ValueError(f"the benchmark has more than {MAX_CHARS} characters; search for parts of it one by one")
    return items


def passages(text: Column, benchmark: DataFrame, item_id: str = "item_id", item_text: str = "text",
             window: int = WINDOW) -> Column:
    """Column of structs: n_words, n_hit, items (sorted ids) and spans of benchmark passages.

    ``spans`` holds character offsets (end exclusive) into the text. A NULL text has no words. Items
    without text or words match nothing; an item without an id counts under the
    empty id; items of one id count once."""
    shared = benchmark.sparkSession.sparkContext.broadcast(Benchmark(_items(benchmark, item_id, item_text), window))

    @F.pandas_udf("n_words long, n_hit long, items array<string>, spans array<struct<start:long,end:long>>")
    def scan(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([Scan(text, shared.value).result() for text in texts], columns=["n_words", "n_hit", "items", "spans"])

    return scan.asNondeterministic()(text)


def is_contaminated(found: Column) -> Column:
    """Whether benchmark passages cover enough of the text to matter."""
    return (found["n_hit"] > 0) & (ONE_WORD_IN * found["n_hit"] >= found["n_words"])


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The documents that are not contaminated; all columns and repeats stay as they are."""
    found = free_name(docs, "found")
    marked = docs.withColumn(found, passages(F.col(quoted(text)), benchmark))
    return only(marked.where(~is_contaminated(F.col(found))), docs.columns)
