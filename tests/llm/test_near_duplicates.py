import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from starloom.llm import near_duplicates
from starloom.llm.components import connected_components
from starloom.llm.gray_index import GrayIndex
from starloom.operators.workspace import Workspace


def groups(values, linked):
    """Smallest reachable position per value, by trying every pair."""
    root = list(range(len(values)))
    for i in range(len(values)):
        for j in range(i):
            if linked(values[i], values[j]) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return root


@given(st.text(alphabet="aB é\n", max_size=60))
def test_fingerprint_follows_its_definition(text):
    words = "".join(c.lower() if c.isascii() else c for c in text).split()
    shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert near_duplicates.simhash(text) % (1 << 64) == expected


@pytest.mark.parametrize("n, bits", [(1, 1), (2, 3), (9, 6), (200, 12), (900, 24)])
def test_index_finds_every_group(n, bits):
    rng = np.random.default_rng(n)
    values = np.full(n, rng.integers(0, 1 << 63, dtype=np.uint64))
    for place in rng.choice(64, bits, replace=False):
        values ^= (rng.random(n) < 0.3).astype(np.uint64) << np.uint64(place)
    index = GrayIndex(np.unique(values))
    assert list(index.components(3)) == groups([int(x) for x in index.sorted], lambda a, b: (a ^ b).bit_count() <= 3)


@pytest.mark.parametrize("portion", [4096, 16])
def test_links_hold_groups_together_when_files_are_split(spark, portion):
    rng = np.random.default_rng(7)
    values = sorted({int(x) for x in rng.integers(0, 1 << 12, 150)} | {int(x) for x in rng.integers(-1 << 62, 1 << 62, 50)})
    work = Workspace.fresh(spark, "test")
    links = near_duplicates.fingerprint_links(spark.createDataFrame([(v,) for v in values], "fp long"), work, 3, portion)
    roots = {r["node"]: r["root"] for r in connected_components(links, work).collect()}
    expected = groups(values, lambda a, b: ((a ^ b) % (1 << 64)).bit_count() <= 3)
    assert [roots.get(v, v) for v in values] == [values[k] for k in expected]


def test_long_chains_and_rings_are_one_component(spark):
    chain = [(k, k + 1) for k in range(60)] + [(100, 103), (103, 101), (101, 100), (7, 7)]
    links = spark.createDataFrame(chain, "a long, b long")
    roots = {r["node"]: r["root"] for r in connected_components(links, Workspace.fresh(spark, "test")).collect()}
    assert roots == {k: 0 for k in range(1, 61)} | {101: 100, 103: 100}


def test_odd_documents(documents, odd_rows):
    docs = documents(odd_rows)
    found = near_duplicates.near_duplicates(docs).collect()
    assert len(found) == len(odd_rows)
    by_id = {r["doc_id"]: r for r in found if r["doc_id"] is not None}
    assert by_id[1]["component_id"] == by_id[2]["component_id"] == 1
    assert by_id[3]["fingerprint"] == by_id[4]["fingerprint"] == "0" * 16 and by_id[4]["component_id"] == 3
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({r["component_id"] for r in found})
    assert near_duplicates.near_duplicates(documents([])).count() == 0
