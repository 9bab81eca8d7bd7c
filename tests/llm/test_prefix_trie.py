"""The prefix trie against a brute-force one over made-up conversations."""

import hashlib
import random

import pytest

from starloom.llm import jobs

SCHEMA = "conv_id long, turn int, role string, text string, node string, `a.b` int"


def brute_force(turns, ids=()):
    told = {c: [] for c in ids}
    for conv_id, turn, role, text, *_ in turns:
        if conv_id is not None:
            told.setdefault(conv_id, []).append((turn is not None, turn or 0, role or "", text or ""))
    told = {c: tuple((role, text) for _, _, role, text in sorted(t)) for c, t in told.items()}
    members = {}
    for c, turns_ in told.items():
        for depth in range(len(turns_) + 1):
            members.setdefault(turns_[:depth], []).append(c)
    rows = []
    for top, m in members.items():
        below = [p for p in members if p[:len(top)] == top]
        children = [p for p in below if len(p) == len(top) + 1]
        leaves = [p for p in below if not any(len(q) > len(p) and q[:len(p)] == p for q in below)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].split()) for p in below if p)
        ends = ",".join(map(str, sorted(c for c in m if told[c] == top)))
        rows.append((min(m), len(top), min(members[top[:-1]]) if top else None, len(m), len(children), len(leaves), saved,
                     hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=repr)


def found(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("partitions", [1, 13])
def test_matches_brute_force(spark, partitions):
    random.seed(partitions)
    turns = []
    for conv_id in range(120):
        story = random.randrange(3)  # made-up turns; many conversations begin alike
        for turn in range(random.choice([1, 2, 3, 5, 9])):
            text = f"story {story} goes on" if random.random() < 0.8 else f"turn {random.randrange(4)}"
            turns.append((conv_id, turn, "user" if turn % 2 else "assistant", text, "x", 1))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert found(jobs.shared_prefixes(spark.createDataFrame(turns, SCHEMA))) == brute_force(turns)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_odd_rows(spark):
    # made-up turns: NULLs everywhere, repeated rows, equal places, one long conversation
    turns = [(1, None, None, None, None, None), (1, 1, "user", "a b", None, None), (1, 1, "user", "a b", None, None),
             (2, 1, "", "", None, None), (None, 1, "user", "lost", None, None), (3, 2, "x", "b", None, None), (3, 2, "x", "a", None, None)]
    turns += [(4, k, "user", f"word {k}", None, None) for k in range(700)] + [(5, k, "user", f"word {k}", None, None) for k in range(650)]
    ids = spark.createDataFrame([(7,), (1,), (8,)], "conv_id long")
    assert found(jobs.shared_prefixes(spark.createDataFrame(turns, SCHEMA), ids)) == brute_force(turns, (7, 1, 8))


def test_conversations_without_turns_and_none_at_all(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert jobs.shared_prefixes(empty).count() == 0
    ids = spark.createDataFrame([(7,), (6,)], "conv_id long")
    assert found(jobs.shared_prefixes(empty, ids)) == brute_force([], (7, 6))
