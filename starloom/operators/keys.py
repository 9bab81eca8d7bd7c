"""Surrogate keys and key lookups.

``assign_keys`` numbers rows densely in a given order without a global
single-partition window: rows are range-partitioned and sorted in that order, numbered as
they are written, and shifted by the row counts of all lower ranges. The
result depends only on the data and the order, never on how the input is partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.workspace import Workspace


def assign_keys(df: DataFrame, key: str, order_by: Sequence[str | Column], start: int = 1,
                ws: Workspace | None = None, distinct: bool = False) -> DataFrame:
    """Add ``key`` = ``start`` + rank of the row in ``order_by`` order (0-based).

    With ``distinct``, repeated rows count once. They meet where their range is sorted
    (``order_by`` must name columns), which saves shuffling the rows to compare them before.

    Ties on the full order get distinct keys in an arbitrary order, so give a total
    order when keys must be reproducible. The offset table that is broadcast has one
    row per shuffle partition."""
    order = [F.col(c) if isinstance(c, str) else c for c in order_by]
    ws = ws if ws is not None and ws.root else Workspace.fresh(df.sparkSession, "keys")
    ranged = df.repartitionByRange(*order)
    ranged = ranged.distinct() if distinct else ranged
    ranged = ws.stash(ranged.sortWithinPartitions(*order).withColumns(
        {"_range": F.spark_partition_id(), "_place": F.monotonically_increasing_id()}), f"{key}-ranges")
    below = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy("_range").agg(F.count("*").alias("count"), F.min("_place").alias("_first")).select(
        "_range", "_first", F.coalesce(F.sum("count").over(below), F.lit(0)).alias("_offset"))
    return (ranged.join(F.broadcast(offsets), "_range")
            .withColumn(key, (F.lit(start) + F.col("_offset") + F.col("_place") - F.col("_first")).cast("long"))
            .drop("_range", "_offset", "_place", "_first"))


def next_key(df: DataFrame, key: str) -> int:
    """One more than the largest key of ``df`` (1 when empty)."""
    top = df.agg(F.max(key)).first()[0]
    return 1 if top is None else int(top) + 1


def lookup_split(df: DataFrame, dim: DataFrame, on: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Rows whose key the dimension already holds, and the rest (new members)."""
    keys = dim.select(*on).distinct()
    return df.join(keys, list(on), "left_semi"), df.join(keys, list(on), "left_anti")


# NULL natural keys are spread over this many join-key values (see lookup_key).
NULL_SPREAD = 1024


def lookup_key(df: DataFrame, dim: DataFrame, on: dict[str, str] | Sequence[str], key: str) -> DataFrame:
    """Add the dimension's surrogate ``key`` by natural key; a miss, or a NULL
    natural key, gives NULL. ``on`` maps ``df`` columns to ``dim`` columns.

    Rows with a NULL natural key cannot match, but in a shuffled join they would
    all hash to one reducer (unshipped items are about half of the fact's rows,
    for instance). A spread column joins the key: 0 on the dimension side (whose
    surrogate keys are never NULL; a constant would be optimised away) and for non-NULL keys, a hash of the row for NULL keys, so those rows scatter
    over all partitions and still match nothing."""
    mapping = dict(on) if isinstance(on, dict) else {c: c for c in on}
    side = dim.select(*[F.col(d).alias(f"_lk_{i}") for i, d in enumerate(mapping.values())],
                      F.col(key), F.col(key).isNull().cast("int").alias("_lk_spread_d"))
    out = df.drop(key) if key in df.columns else df
    any_null = None
    for c in mapping:
        test = F.col(c).isNull()
        any_null = test if any_null is None else any_null | test
    spread = F.when(any_null, F.pmod(F.xxhash64(*[F.col(c) for c in out.columns]), F.lit(NULL_SPREAD)))
    out = out.withColumn("_lk_spread", F.coalesce(spread, F.lit(0)).cast("int"))
    cond = F.col("_lk_spread") == F.col("_lk_spread_d")
    for i, c in enumerate(mapping):
        cond = cond & (F.col(c) == F.col(f"_lk_{i}"))
    return (out.join(side, cond, "left")
            .drop("_lk_spread", "_lk_spread_d", *[f"_lk_{i}" for i in range(len(mapping))]))
