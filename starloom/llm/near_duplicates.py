"""Near-duplicate documents by SimHash.

A fingerprint sums up a text's shingles (runs of words) in 64 bits; texts that
share most shingles get fingerprints that differ in few bits. Documents whose
fingerprints differ in at most ``max_bits`` bits are linked, and everything that
hangs together through links forms one group.

Only distinct fingerprints are compared. Cut into ``max_bits + 2`` blocks, two
linked fingerprints agree on at least two whole blocks, so each fingerprint is
filed once for every pair of blocks and compared with those filed alike, through
a hierarchical index in Gray order. A crowded file is split: its fingerprints are
dealt into portions, and every two portions meet in a task of their own. Tasks
return which fingerprints hang together, not the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat
from uuid import uuid4

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.components import connected_components
from starloom.llm.gray_index import GrayIndex
from starloom.llm.text import free_name, only, quoted
from starloom.operators.workspace import Workspace

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
PORTION = 4096

_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text, as a signed number.

    A-Z are lower-cased; words are parted by ASCII white space; shingles count as
    often as they occur. A text of fewer words than a shingle is one shingle; a
    NULL or blank one has fingerprint 0."""
    tokens = (text or "").encode("utf-8", "replace").translate(_LOWER).split()
    if not tokens:
        return 0
    if len(tokens) < shingle_words:
        tokens = [b" ".join(tokens)]
        shingle_words = 1
    n = len(tokens) - shingle_words + 1
    shingles = map(b" ".join, zip(*[tokens[k:] for k in range(shingle_words)]))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.dtype("<u8"), n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):
        part = hashes[at:at + (1 << 16)]
        bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprint(text, shingle_words: int = SHINGLE_WORDS):
    """Column with the SimHash of a text column, as bigint."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return of(text)


def _block_masks(blocks: int) -> list[int]:
    """Signed masks, each covering two of the blocks that 64 bits are cut into."""
    edges = [round(64 * k / blocks) for k in range(blocks + 1)]
    one = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    return [m - (1 << 64) if m >> 63 else m for m in (a | b for a, b in combinations(one, 2))]


def fingerprint_links(distinct: DataFrame, work: Workspace, max_bits: int = MAX_BITS,
                      portion: int = PORTION) -> DataFrame:
    """Links (a, b) that hold together all fingerprints within ``max_bits`` bits.

    ``distinct`` has one bigint column without repeats. The links are enough to
    find every group, and no more than a few per fingerprint."""
    fp = F.col(distinct.columns[0])
    masks = _block_masks(max_bits + 2)
    filed = distinct.select(fp.alias("fp"), F.explode(F.array(*[
        F.struct(F.lit(k).alias("file"), fp.bitwiseAND(F.lit(m)).alias("key")) for k, m in enumerate(masks)])).alias("at"))
    filed = filed.select("fp", "at.file", "at.key")
    shared = work.stash(filed.groupBy("file", "key").agg(F.count("*").alias("n")).where("n > 1"), "shared-files")
    parts = F.ceil(F.col("n") / portion)
    own = F.pmod(F.xxhash64("fp"), F.col("parts"))
    met = (filed.join(shared, ["file", "key"]).withColumn("parts", parts).withColumn("own", own)
           .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
           .where("parts = 1 or own <> other")
           .select("fp", F.xxhash64("file", "key", F.least("own", "other"), F.greatest("own", "other")).alias("task")))

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = pd.DataFrame({"fp": np.empty(0, np.int64), "task": np.empty(0, np.int64)})
        for batch in batches:
            whole = pd.concat([rest, batch], ignore_index=True)
            last = int(np.searchsorted(whole["task"].to_numpy(), whole["task"].iloc[-1])) if len(whole) else 0
            rest = whole.iloc[last:]
            yield _linked(whole.iloc[:last], max_bits)
        yield _linked(rest, max_bits)

    return met.repartition("task").sortWithinPartitions("task").mapInPandas(link, "a long, b long")


def _linked(rows: pd.DataFrame, max_bits: int) -> pd.DataFrame:
    """For each task's fingerprints: every linked one with the smallest of its group."""
    task, fps = rows["task"].to_numpy(), rows["fp"].to_numpy().view(np.uint64)
    edges = np.flatnonzero(np.diff(task)) + 1
    a, b = [], []
    for lo, hi in zip([0, *edges], [*edges, len(fps)]):
        if hi - lo == 2:
            if int(fps[lo] ^ fps[lo + 1]).bit_count() <= max_bits:
                a.append(fps[lo:lo + 1])
                b.append(fps[lo + 1:hi])
        elif hi - lo > 2:
            index = GrayIndex(fps[lo:hi])
            label = index.components(max_bits)
            smallest = index.sorted.view(np.int64).copy()
            np.minimum.at(smallest, label, index.sorted.view(np.int64))
            smallest = smallest[label].view(np.uint64)
            tied = index.sorted != smallest
            a.append(index.sorted[tied])
            b.append(smallest[tied])
    none = np.empty(0, np.uint64)
    return pd.DataFrame({"a": np.concatenate([none, *a]).view(np.int64), "b": np.concatenate([none, *b]).view(np.int64)})


def near_duplicate_groups(docs: DataFrame, doc_id: str, fp: str, work: Workspace, max_bits: int = MAX_BITS) -> DataFrame:
    """(fingerprint, group, component_id, n_docs) for each distinct fingerprint that is not alone.

    ``docs`` must be a written table, as it is read more than once. ``group`` is one
    fingerprint of the group, ``component_id`` its smallest id, NULLs aside.
    Fingerprints of a single document without links are left out."""
    held = work.stash(docs.groupBy(F.col(quoted(fp)).alias("fingerprint"))
                      .agg(F.min(quoted(doc_id)).alias("first_id"), F.count("*").alias("n_docs")), "fingerprints")
    roots = connected_components(fingerprint_links(held.select("fingerprint"), work, max_bits), work)
    roots = roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())
    groups = held.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("root", "fingerprint").alias("group"), "first_id", "n_docs",
        F.col("root").isNotNull().alias("linked")).where("linked or n_docs > 1")
    groups = work.stash(groups, "groups")
    firsts = groups.groupBy("group").agg(F.min("first_id").alias("component_id"))
    return work.stash(groups.join(firsts, "group").select("fingerprint", "group", "component_id", "n_docs"), "members")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every document.

    The fingerprint is 16 hexadecimal digits; component_id is the smallest id of the
    document's group, its own included. NULL and blank texts share fingerprint 0
    and link like others; repeated rows stay, in one group; rows without an id get
    the smallest id of their group, or NULL; an empty table gives an empty result."""
    work = Workspace.fresh(docs.sparkSession, "near-duplicates")
    marked = work.stash(docs.select(F.col(quoted(doc_id)).alias("doc_id"),
                                    fingerprint(F.col(quoted(text)), shingle_words).alias("fp")), "marked")
    members = near_duplicate_groups(marked, "doc_id", "fp", work, max_bits)
    return marked.join(members, F.col("fp") == F.col("fingerprint"), "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                     shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: that with the smallest id.

    Rows without an id stay only where their whole group has none; of equal ids one
    row stays. Texts are never shuffled: they are written once, bucketed by the task
    that wrote them, and each bucket meets a bitmap of its rows to leave out."""
    fp, row, part = (free_name(docs, x) for x in ("fp", "row", "part"))
    work = Workspace.fresh(docs.sparkSession, "near-duplicates")
    numbered = docs.withColumns({fp: fingerprint(F.col(quoted(text)), shingle_words), row: F.monotonically_increasing_id()})
    # The upper bits of such a number are those of the writing task.
    marked = _stash_bucketed(numbered.withColumn(part, F.shiftright(row, 33)), part, work)
    members = near_duplicate_groups(marked, doc_id, fp, work, max_bits).select("fingerprint", "group")
    narrow = marked.select(F.col(quoted(doc_id)).alias("id"), F.col(fp).alias("fp"), F.col(row).alias("row"))
    grouped = work.stash(narrow.join(members, F.col("fp") == F.col("fingerprint")).select("id", "row", "group"), "grouped")
    first = grouped.groupBy("group").agg(F.min(F.struct(F.col("id").isNull(), "id", "row"))["row"].alias("kept"))
    spare = grouped.join(work.stash(first, "kept"), F.col("row") == F.col("kept"), "left_anti")
    place = F.col("row").bitwiseAND(F.lit((1 << 33) - 1))
    bitmaps = spare.groupBy(F.shiftright("row", 33).alias("of"), F.bitmap_bucket_number(place).alias("page")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bitmaps = bitmaps.groupBy("of").agg(F.map_from_entries(F.collect_list(F.struct("page", "bits"))).alias("spare"))
    met = marked.join(bitmaps.hint("shuffle_hash"), F.col(part) == F.col("of"), "left")
    place = F.col(row).bitwiseAND(F.lit((1 << 33) - 1))
    bit = F.bitmap_bit_position(place)
    byte = F.substring(F.try_element_at("spare", F.bitmap_bucket_number(place)), F.floor(bit / 8).cast("int") + 1, F.lit(1))
    spared = F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), (bit % 8).cast("int"))
    return only(met.where(F.coalesce(spared, F.lit(0)) == 0), docs.columns)


def _stash_bucketed(df: DataFrame, by: str, work: Workspace) -> DataFrame:
    """``df`` written once in buckets of ``by``, as many as a shuffle has partitions."""
    spark = df.sparkSession
    name = f"marked_{uuid4().hex}"
    df.write.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), by).saveAsTable(name, path=work.path("marked"))
    return spark.table(name)
