"""The prefix trie of conversations: every sequence of first turns, kept once.

A node stands for a distinct sequence of first turns; the root for none. It tells how
many conversations begin so and how many words need not be stored or computed again.

The trie is peeled from its deepest turns up. Different conversations are put in order
of their turns, deepest first, so that those with a common beginning are neighbours.
On the way from one to the next, the turns that the next does not share are stripped
from the end: each turn stripped is a finished node that hands its counts to the node
above, where newly ended conversations join the surviving ones. Ranges of the order are
peeled side by side. Each starts with the last conversation of the range before, so no
node is discovered twice, and what ranges count for common nodes is added up at the end.
Neither long conversations nor a beginning that most share add passes or make a task large.

Nodes are known by a running digest of their turns; texts are read once and not shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.text import quoted, words
from starloom.operators.workspace import Workspace

ROOT = b""
COUNTS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
NODES = "node binary, parent binary, depth long, conv_id long, " + ", ".join(f"{c} long" for c in COUNTS)


def running_digests(turns):
    """Column with a digest of every beginning of a conversation, given as an array of digests of its turns."""

    @F.pandas_udf("array<binary>")
    def of(conversations: pd.Series) -> pd.Series:
        out = []
        for digests in conversations:
            state, path = blake2b(digest_size=16), []
            for digest in digests:
                state.update(digest)
                path.append(state.digest())
            out.append(path)
        return pd.Series(out)

    return of(turns)


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, path, words): the nodes that each conversation goes through, and the words of each of its turns."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    turn = F.struct("turn", F.unhex(F.md5(F.concat(F.md5(role), text))).alias("digest"),
                    F.size(words(text)).cast("long").alias("words"))
    told = turns.select("conv_id", turn.alias("told"))
    if conversations is not None:
        told = told.unionByName(conversations.select("conv_id", F.lit(None).cast(told.schema["told"].dataType).alias("told")))
    held = told.where("conv_id is not null").groupBy("conv_id").agg(F.array_sort(F.collect_list("told")).alias("told"))
    return held.select("conv_id", running_digests(F.col("told.digest")).alias("path"), F.col("told.words").alias("words"))


class _Node:
    """A node on the way from the root to the conversation at hand."""

    __slots__ = ("id", "parent", "depth", "words", "new", "conv_id", "n_convs", "n_children", "n_leaves", "saved")

    def __init__(self, id: bytes, parent: bytes | None, depth: int, words: int, new: bool):
        self.id, self.parent, self.depth, self.words, self.new = id, parent, depth, words, new
        self.conv_id = None
        self.n_convs = self.n_children = self.n_leaves = self.saved = 0

    def add(self, conv_id: int, n_convs: int, n_leaves: int, saved: int) -> None:
        self.conv_id = conv_id if self.conv_id is None else min(self.conv_id, conv_id)
        self.n_convs += n_convs
        self.n_leaves += n_leaves
        self.saved += saved

    def finished(self) -> tuple:
        return self.id, self.parent, self.depth, self.conv_id, self.n_convs, self.n_children, self.n_leaves, self.saved


def _peel(rows: pd.DataFrame) -> pd.DataFrame:
    """The nodes of one range of different conversations, with what the range adds to their counts.

    The row marked ``before`` is the last conversation of the range before: its nodes are
    discovered already, and it counts for nothing else."""
    done: list[tuple] = []
    way = [_Node(ROOT, None, 0, 0, True)]

    def strip(depth: int) -> None:
        while len(way) > depth:
            node = way.pop()
            if node.n_convs:
                node.saved += node.words * (node.n_convs - node.new)
                done.append(node.finished())
                if way:
                    way[-1].add(node.conv_id, node.n_convs, node.n_leaves, node.saved)

    paths = [tuple(p) for p in rows["path"]]
    columns = list(zip(paths, rows["words"], rows["conv_id"].tolist(), rows["n_convs"].tolist(), rows["before"].tolist()))
    columns.sort(key=lambda row: (row[0], row[4]), reverse=True)
    for k, (path, n_words, conv_id, n_convs, before) in enumerate(columns):
        shared = 0
        while shared < min(len(path), len(way) - 1) and way[shared + 1].id == path[shared]:
            shared += 1
        strip(shared + 1)
        for depth in range(shared, len(path)):
            way[-1].n_children += not before
            way.append(_Node(path[depth], way[-1].id, depth + 1, int(n_words[depth]), not before))
        if not before:
            # Deeper conversations come first, so one that adds no node ends above others.
            way[-1].add(conv_id, n_convs, int(shared < len(path) or k == 0), 0)
    strip(0)
    return pd.DataFrame(done, columns=["node", "parent", "depth", "conv_id", *COUNTS])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and which conversations end at which node.

    ``turns`` has conv_id, turn (its place), role and text; ``conversations`` may name
    further ids, so that conversations without turns count. Nodes have node, depth,
    conv_id (smallest member), parent_conv_id, n_convs (members), n_children, n_leaves
    (childless nodes below, or itself) and saved_tokens (words of repeated turns, for the
    node and all below). The second table has node and conv_id.

    A turn without a place comes first; turns of equal place come in a fixed order, and
    repeated rows are turns of their own. NULL roles and texts are empty ones. Rows without
    conv_id are left out. No rows give no nodes; other columns are ignored."""
    work = Workspace.fresh(turns.sparkSession, "prefix-trie")
    paths = work.stash(conversation_paths(turns, conversations), "paths")
    ended = paths.select(F.coalesce(F.try_element_at("path", F.lit(-1)), F.lit(ROOT)).alias("node"), "conv_id")
    different = paths.groupBy("path", "words").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
    ranges = work.stash(different.repartitionByRange(F.col("path").desc()).withColumn("part", F.spark_partition_id()), "ranges")
    # One row per range, not per conversation.
    last = ranges.groupBy("part").agg(F.min(F.struct("path", "words")).alias("last"))
    last = last.select("part", F.lag("last").over(Window.orderBy("part")).alias("last")).where("last is not null")
    peeled = (ranges.withColumn("before", F.lit(False))
              .unionByName(last.select("last.path", "last.words", F.lit(0).cast("long").alias("conv_id"),
                                       F.lit(0).cast("long").alias("n_convs"), "part", F.lit(True).alias("before")))
              .groupBy("part").applyInPandas(_peel, NODES))
    nodes = work.stash(peeled.groupBy("node", "parent", "depth").agg(
        F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in COUNTS]), "nodes")
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(above, "parent", "left").select("node", "depth", "conv_id", "parent_conv_id", *COUNTS), ended


def id_digests(ended: DataFrame) -> DataFrame:
    """(node, ends_sha256): SHA-256 of the ascending, comma-joined ids that end at each node.

    Ids are joined in ranges first, so that a node where very many end costs its last
    task a stream of a few long rows."""
    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            runs = [(node, [i for _, i in rows]) for node, rows in groupby(zip(batch["node"], batch["conv_id"].tolist()), itemgetter(0))]
            yield pd.DataFrame([(node, ids[0], ",".join(map(str, ids))) for node, ids in runs], columns=["node", "first", "ids"])

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, state = None, None
        for batch in batches:
            done = []
            for node, ids in zip(batch["node"], batch["ids"]):
                if state is not None and node == at:
                    state.update(b"," + ids.encode())
                    continue
                if state is not None:
                    done.append((at, state.hexdigest()))
                at, state = node, sha256(ids.encode())
            yield pd.DataFrame(done, columns=["node", "ends_sha256"])
        if state is not None:
            yield pd.DataFrame([(at, state.hexdigest())], columns=["node", "ends_sha256"])

    ranges = ended.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
    joined = ranges.mapInPandas(join, "node binary, first long, ids string")
    return joined.repartition("node").sortWithinPartitions("node", "first").mapInPandas(digest, "node binary, ends_sha256 string")
