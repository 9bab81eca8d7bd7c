"""The class-based language model: exact counts, odd rows, and held-out texts."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starloom.llm import class_model


@pytest.fixture(scope="module")
def two_languages(documents):
    """Made-up texts in two invented languages with word lists of their own."""
    random.seed(3)
    lists = [[f"{start}{k}" for k in range(60)] for start in ("ka", "lo")]
    return documents([(i, " ".join(random.choices(lists[i % 2], range(60, 0, -1), k=random.randint(5, 80))), "a") for i in range(600)])


def test_counts_and_single_word_scores_are_exact(documents, odd_rows):
    docs = documents([*odd_rows, (8, "The quick zebra", "a"), (10, "THE end", None)])
    learned = F.coalesce(F.col("doc_id") != 8, F.lit(False))
    rows = class_model.likelihoods(docs, learned).collect()
    texts = [(r.doc_id, (r.text or "").lower().split() + [""]) for r in docs.collect()]
    counts = Counter(w for i, words in texts if i is not None and i != 8 for w in words)
    total, distinct = sum(counts.values()), len(counts)
    expected = sorted(((i, len(w), sum(counts[x] > 0 for x in w), round(sum(
        math.log10((counts[x] + 0.1) / (total + 0.1 * (distinct + 1))) for x in w), 4)) for i, w in texts), key=repr)
    assert sorted(((r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 4)) for r in rows), key=repr) == expected
    assert {r.train_tokens for r in rows} == {total}
    assert all(math.isfinite(r.score) and r.score <= 0 for r in rows)


def test_company_helps_to_predict_texts_not_learned(two_languages):
    held_out = F.col("doc_id") % 5 == 0
    rows = class_model.likelihoods(two_languages, ~held_out).where(held_out).collect()
    tokens = sum(r.n_tokens for r in rows)
    # Two lists of equal weight: knowing the language is worth log10(2) a word.
    assert sum(r.score - r.base_score for r in rows) / tokens > 0.8 * math.log10(2)


def test_chunks_do_not_matter(two_languages, monkeypatch):
    def scores():
        return {r.doc_id: (r.n_known, round(r.base_score, 6)) for r in class_model.likelihoods(two_languages, F.lit(True)).collect()}

    whole = scores()
    monkeypatch.setattr(class_model, "CHUNK_TOKENS", 100)
    assert scores() == whole


def test_files_hold_few_chunks(two_languages, monkeypatch):
    monkeypatch.setattr(class_model, "CHUNK_TOKENS", 100)
    folders = []
    monkeypatch.setattr(class_model.Workspace, "path", lambda ws, name: folders.append(f"{ws.root}/{name}") or folders[-1])
    class_model.likelihoods(two_languages, F.lit(True))
    files = two_languages.sparkSession.read.parquet(folders[0]).groupBy(F.input_file_name()).count().collect()
    assert len(files) > 10 and max(r["count"] for r in files) <= class_model.CHUNKS_PER_FILE


def test_nothing_learned_and_no_rows(documents, odd_rows):
    rows = class_model.likelihoods(documents(odd_rows), F.lit(False)).collect()
    assert len(rows) == len(odd_rows)
    assert all(r.n_known == r.train_tokens == 0 and r.score == r.base_score == 0 for r in rows)
    assert class_model.likelihoods(documents([]), F.lit(True)).count() == 0
