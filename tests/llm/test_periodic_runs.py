"""Periodic runs against a brute-force search, and the columns of the job."""

import hashlib
import random

from starloom.llm import jobs
from starloom.llm.periodic_runs import periodic_runs, without_repeats


def brute_force(words):
    """Every diagonal in full; stretches that have a smaller period are left out."""
    n, found = len(words), []
    for period in range(1, n // 4 + 1):
        i = period
        while i < n:
            start = i
            while i < n and words[i] == words[i - period]:
                i += 1
            stretch = words[start - period:i]
            smaller = any(stretch[r:] == stretch[:-r] for r in range(1, period))
            if i > start and len(stretch) >= max(6, 4 * period) and not smaller:
                found.append((start - period, len(stretch), period))
            i += i == start
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_match_brute_force():
    random.seed(5)
    for _ in range(3000):
        n = random.randint(0, 80)
        words = [random.randrange(random.choice([1, 2, 3])) for _ in range(n)]
        if n:  # made-up loops, some of them broken once
            start, period = random.randrange(n), random.randint(1, max(1, n // 4))
            words[start:] = [words[start + k % period] if start + k % period < n else 0 for k in range(n - start)]
            if random.random() < 0.5:
                words[random.randrange(n)] = "x"
        assert periodic_runs(words) == brute_force(words)


def test_only_repeats_go():
    words = "so it goes on and on and on and on and then ends".split()
    assert periodic_runs(words) == [(3, 8, 2)]
    assert " ".join(without_repeats(words, periodic_runs(words))) == "so it goes on and then ends"


def test_one_word_all_along():
    assert periodic_runs(["la"] * 200_000) == [(0, 200_000, 1)]


def test_job_columns(documents, odd_rows):
    loop = " ".join(["a b c"] * 5)
    rows = {r.doc_id: r for r in jobs.repeated_words(documents([*odd_rows, (9, loop, "a")])).collect()}
    assert list(rows[9])[:6] == [9, 1, 0, 15, 3, 5000]
    assert rows[9].runs_sha256 == hashlib.sha256(b"0,15,3\n").hexdigest()
    assert rows[9].collapsed_sha256 == hashlib.sha256(b"a b c").hexdigest()
    nothing = hashlib.sha256(b"").hexdigest()
    for i in (3, 4):
        assert list(rows[i]) == [i, 0, None, None, None, None, nothing, nothing]
    assert jobs.repeated_words(documents(odd_rows)).count() == len(odd_rows)
    assert jobs.repeated_words(documents([])).count() == 0
