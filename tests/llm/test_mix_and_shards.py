from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from starloom.llm import mixing, sharding


def poured(sizes, weights, most):
    """Targets by clamping and sharing the excess again until no source is above its limit."""
    names = sorted(sizes)
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    total, fixed = sum(sizes.values()), {}
    while True:
        free = [s for s in names if s not in fixed]
        left = total - sum(fixed.values())
        target = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = [s for s in free if target[s] > most * sizes[s]]
        if not over:
            return fixed | target
        fixed |= {s: most * sizes[s] for s in over}


@pytest.mark.parametrize("sizes", [{"a": 10, "b": 10, "c": 10}, {"a": 1, "b": 500, "c": 2, "d": 3, "e": 90, "f": 0}, {"a": 5}])
def test_targets(spark, sizes):
    rows = mixing.water_fill(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
    assert {r["source"]: r["target"] for r in rows} == pytest.approx(poured(sizes, (5, 2, 1), 3))


def test_mix_comes_near_its_targets(documents):
    docs = documents([(k, "w " * (1 + k * k % 37), f"s{min(9, k % 30)}") for k in range(3000)])
    taken, rows = defaultdict(int), mixing.mix(docs).collect()
    for r in rows:
        taken[r["source"]] += r["taken"]
        assert r["taken"] % r["size"] == 0 and r["taken"] <= 3 * r["size"]
    assert all(abs(taken[r["source"]] - r["target"]) <= 37 for r in rows)
    again = mixing.repeat_to_mix(docs)
    assert again.columns == docs.columns
    assert again.select(F.sum(mixing.size_in_words(F.col("text")))).first()[0] == sum(taken.values())


def test_small_sources_of_uneven_documents_meet_their_targets(documents):
    # Sources with one text far longer than the others, which seldom fits.
    sizes = {"a": [900, 40, 30, 20, 10], "b": [3000, 500, 200, 100, 50, 25], "c": [700] * 40, "d": [20_000, *range(10, 400, 10)]}
    docs = documents([(k * 100 + i, "w " * n, s) for k, (s, found) in enumerate(sizes.items()) for i, n in enumerate(found)])
    taken, target = defaultdict(int), {}
    for r in mixing.mix(docs).collect():
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
    for s, found in sizes.items():
        rest = target[s] % sum(found)
        best = {0}
        for n in found:
            best |= {b + n for b in best}
        nearest = min(abs(rest - b) for b in best)
        assert abs(taken[s] - target[s]) <= nearest + sorted(found)[1], s


def test_mix_of_odd_documents(documents, odd_rows):
    rows = mixing.mix(documents(odd_rows)).collect()
    assert len(rows) == len(odd_rows) and all(r["taken"] == 0 for r in rows if r["size"] == 0)
    assert mixing.mix(documents([])).count() == 0 and mixing.repeat_to_mix(documents([])).count() == 0


def test_shards_are_even_and_slots_have_no_gaps(documents, odd_rows):
    for rows, shards in (([(k, "x", None) for k in range(1003)], 8), (odd_rows, 4), ([], 8)):
        docs = documents(rows)
        out = sharding.shard_evenly(docs, shards=shards)
        assert out.columns == [*docs.columns, "shard", "slot"]
        slots = defaultdict(list)
        for r in out.collect():
            slots[r["shard"]].append(r["slot"])
        assert sum(map(len, slots.values())) == len(rows)
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())
        assert not rows or max(map(len, slots.values())) - min(len(slots[k]) for k in range(shards)) <= 1


def test_rows_that_share_a_key_are_split(spark, documents):
    docs = documents([(7 if k % 3 else k, f"text {k}", None) for k in range(3000)]).withColumn("tags", F.create_map("text", "source"))
    merge_tasks = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merge_tasks)
    spark.conf.set(merge_tasks, "false")
    try:
        rows = sharding.shard_evenly(docs).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set(merge_tasks, before)
    assert len({r["task"] for r in rows if r["doc_id"] == 7}) > 1
    assert {r["text"] for r in rows} == {f"text {k}" for k in range(3000)}
    assert len({(r["shard"], r["slot"]) for r in rows}) == 3000
    assert all(sum(r["shard"] == k for r in rows) == 375 for k in range(8))
    again = {(r["text"], r["shard"], r["slot"]) for r in sharding.shard_evenly(docs.repartition(5)).collect()}
    assert again == {(r["text"], r["shard"], r["slot"]) for r in rows}


def test_one_more_shard_moves_few_documents(documents):
    docs = documents([(k, None, None) for k in range(8000)])
    eight, nine = ({r["doc_id"]: r["shard"] for r in sharding.shard_evenly(docs, shards=n).collect()} for n in (8, 9))
    assert sum(eight[k] != nine[k] for k in eight) < 0.3 * len(eight)


def test_overflow_goes_on_clockwise():
    counts = [(10, 0, 6), (20, 1, 0), (30, 2, 1), (40, 1, 2)]
    assert sharding.place(counts, 3) == [(10, 0, 3, 0, 0), (30, 0, 1, 2, 0), (40, 0, 2, 1, 0), (10, 3, 4, 1, 2), (10, 4, 6, 2, 1)]
