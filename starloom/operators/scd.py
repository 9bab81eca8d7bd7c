"""Type 2 history for slowly changing dimensions.

Change batches are rows sharing a batch stamp (``extracted_at``), applied in
stamp order. Within one business key, a batch row opens a new version exactly
when its tracked columns differ from the version current before it. The current
version's tracked values always equal those of the previous batch row of the
key (either that row matched them, or it became the current version), so the
whole sequence of batches is one windowed pass per key:

    versions = [current row] + batch rows in stamp order
    row opens a version  <=>  no earlier row (new member) or tracked(row) != tracked(previous row)

Rows are shuffled once by business key; per key the window holds one row per
batch, so a key that is hot in the raw feed is bounded after the per-batch
reduction. Rows of keys absent from every batch pass through without a sort.

``literal_merge`` reproduces the as-written MERGE statement batch by batch,
defects included, for parity runs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.cleanse import conform, fill_na, ntz
from starloom.functions.codes import resolve_codes
from starloom.functions.compare import any_differs, loose_differs
from starloom.operators.keys import assign_keys, next_key
from starloom.operators.workspace import Workspace
from starloom.spec import Scd2Spec

STAMP = "extracted_at"
INSERT = "INSERT"
UPDATE = "UPDATE"


def reduce_batches(updates: DataFrame, spec: Scd2Spec, stamp: str = STAMP) -> DataFrame:
    """One row per business key and batch.

    Exact repeats count once. With a ``tiebreak`` column the row with its lowest
    value wins (NULL last); two different rows still tied fail the job when the
    plan runs, as do two different rows for one key without a tiebreak."""
    bk = spec.business_key
    rows = updates.select(bk, *spec.attributes, stamp).distinct()
    part = Window.partitionBy(bk, stamp)
    if spec.tiebreak:
        t = F.col(spec.tiebreak)
        ranked = rows.withColumn("_rank", F.rank().over(part.orderBy(t.isNull(), t)))
        best = ranked.where(F.col("_rank") == 1).drop("_rank")
    else:
        best = rows
    tied = F.count(F.lit(1)).over(part)
    message = F.concat(F.lit(f"conflicting change rows for {bk} "), F.col(bk).cast("string"),
                       F.lit(" in batch "), F.col(stamp).cast("string"))
    return (best.withColumn("_tied", tied)
            .withColumn(bk, F.when(F.col("_tied") > 1, F.raise_error(message).cast(T.LongType()))
                        .otherwise(F.col(bk)))
            .drop("_tied"))


def normalize_batches(batches: DataFrame, spec: Scd2Spec, ref_codes: DataFrame, fill: bool = True) -> DataFrame:
    """Resolve code columns through the code lists and fill 'N/A' columns."""
    cols = batches.columns
    out = resolve_codes(batches, ref_codes, spec.code_lookups)
    return (fill_na(out, spec.fill_na) if fill else out).select(*cols)


def prepare_batches(updates: DataFrame, spec: Scd2Spec, ref_codes: DataFrame, stamp: str = STAMP,
                    fill: bool = True) -> DataFrame:
    """Reduce, then normalise, the raw change rows of every batch."""
    return normalize_batches(reduce_batches(updates, spec, stamp), spec, ref_codes, fill)


def _version_actions(dim: DataFrame, batches: DataFrame, spec: Scd2Spec, stamp: str) -> DataFrame:
    """The current rows of touched keys followed by their batch rows, each batch
    row labelled INSERT, UPDATE or NULL (no change)."""
    bk, key = spec.business_key, spec.surrogate_key
    attrs = spec.attributes
    current = dim.where(F.col(spec.current_flag)).join(batches.select(bk).distinct(), bk, "left_semi")
    seq = (current.select(bk, key, *attrs, F.lit(None).cast(T.TimestampNTZType()).alias("_stamp"))
           .unionByName(batches.select(bk, F.lit(None).cast(T.LongType()).alias(key), *attrs,
                                       F.col(stamp).alias("_stamp"))))
    w = Window.partitionBy(bk).orderBy(F.col("_stamp").asc_nulls_first())
    prev = {c: F.lag(F.col(c)).over(w) for c in spec.tracked}
    first = F.row_number().over(w) == 1
    changed = any_differs((F.col(c), prev[c]) for c in spec.tracked)
    action = (F.when(F.col("_stamp").isNull(), F.lit(None).cast("string"))
              .when(first, F.lit(INSERT)).when(changed, F.lit(UPDATE)))
    return seq.withColumn("_action", action)


def scd2_apply(dim: DataFrame, batches: DataFrame, spec: Scd2Spec, ws: Workspace | None = None,
               stamp: str = STAMP) -> tuple[DataFrame, DataFrame]:
    """Apply every prepared batch to a Type 2 dimension, in stamp order.

    Returns ``(history, actions)``: the new dimension snapshot, and one row per
    business key and batch that caused an INSERT or UPDATE, with the attributes
    ``before`` (NULL for a new member) and ``after`` it. New versions get keys
    above every existing key, numbered in (stamp, business key) order, so keys of
    a later batch exceed those of an earlier one."""
    ws = ws or Workspace.lazy(dim.sparkSession)
    bk, key = spec.business_key, spec.surrogate_key
    flag, end = spec.current_flag, spec.end_date
    start = next_key(dim, key)
    labelled = ws.stash(_version_actions(dim, batches, spec, stamp), f"{spec.table.name}-actions")
    kept = labelled.where(F.col("_stamp").isNull() | F.col("_action").isNotNull())
    w = Window.partitionBy(bk).orderBy(F.col("_stamp").asc_nulls_first())
    nxt = F.lead("_stamp").over(w)
    attributes = F.struct(*spec.attributes)
    versions = kept.withColumns({end: F.coalesce(nxt, ntz(spec.open_end)), flag: nxt.isNull(),
                                 "_before": F.lag(attributes).over(w)})
    versions = ws.stash(versions, f"{spec.table.name}-versions")
    old = versions.where(F.col("_stamp").isNull())
    opened = versions.where(F.col("_stamp").isNotNull())
    new = assign_keys(opened.drop("_before"), key, ["_stamp", bk], start, ws)
    touched = versions.select(bk).distinct()
    untouched_current = dim.where(F.col(flag)).join(touched, bk, "left_anti")
    closed = dim.where(~F.col(flag))
    history = (conform(closed, spec.table).unionByName(conform(untouched_current, spec.table))
               .unionByName(conform(old, spec.table)).unionByName(conform(new, spec.table)))
    actions = opened.select(bk, F.col("_stamp").alias(stamp), F.col("_action").alias("action"),
                            F.col("_before").alias("before"), attributes.alias("after"))
    return history, actions


def batch_stats(dim: DataFrame, batches: DataFrame, actions: DataFrame, spec: Scd2Spec,
                stamp: str = STAMP) -> DataFrame:
    """Per batch: new members, expired versions, and dimension size right after it."""
    flag = spec.current_flag
    base = dim.agg(F.count(F.lit(1)).alias("rows0"), F.count(F.when(F.col(flag), 1)).alias("current0")).first()
    per = actions.groupBy(stamp).agg(
        F.count(F.when(F.col("action") == INSERT, 1)).alias("new_members"),
        F.count(F.when(F.col("action") == UPDATE, 1)).alias("expired"))
    stamps = batches.select(stamp).distinct()
    # one row per batch: a handful of rows, so a single ordered window is cheap
    running = Window.orderBy(stamp).rowsBetween(Window.unboundedPreceding, 0)
    stats = stamps.join(per, stamp, "left").na.fill(0, ["new_members", "expired"])
    return stats.select(
        stamp,
        F.col("new_members").cast("long").alias("new_members"),
        F.col("expired").cast("long").alias("expired"),
        (F.lit(base["rows0"]) + F.sum(F.col("new_members") + F.col("expired")).over(running)).cast("long")
        .alias("total_rows"),
        (F.lit(base["current0"]) + F.sum("new_members").over(running)).cast("long").alias("current_rows"))


# ---------------------------------------------------------------- as written


def _literal_predicate(spec: Scd2Spec, t: str, s: str, types: dict[str, T.DataType]) -> Column:
    """The as-written match condition: ``AND`` binds tighter than ``OR``, so the
    current-row test guards only the ``guarded`` column; ``<>`` is unknown on
    NULL; text compares ignoring case and trailing blanks."""
    out = F.lit(False)
    for c in spec.tracked:
        term = loose_differs(F.col(f"{t}.{c}"), F.col(f"{s}.{c}"), types[c])
        if c == spec.guarded:
            term = term & F.col(f"{t}.{spec.current_flag}")
        out = out | term
    return out


def literal_merge_batch(dim: DataFrame, batch: DataFrame, spec: Scd2Spec, as_of: dt.datetime,
                        ws: Workspace | None = None, label: str = "literal") -> DataFrame:
    """One as-written merge of ``batch`` into ``dim``.

    Every version of a matched key is compared, so closed versions can be
    expired again and spawn extra current rows; changes to or from NULL are
    missed; successors get 'N/A' fills and ``spec.literal_successor_end`` while
    new members are inserted unfilled. A version hit by two source rows fails.

    The source/version pairs are written once with their verdict: the wide OR
    predicate would otherwise be re-derived by the optimizer in every branch
    that reads it, which costs minutes of planning."""
    ws = ws or Workspace.lazy(dim.sparkSession)
    bk, key, flag, end = spec.business_key, spec.surrogate_key, spec.current_flag, spec.end_date
    attrs = spec.attributes
    types = {f.name: f.dataType for f in spec.table.schema.fields}
    src = batch.select(bk, *attrs).alias("s")
    tgt = dim.alias("t")
    pairs = src.join(tgt, F.col(f"s.{bk}") == F.col(f"t.{bk}"), "left")
    hit = F.col(f"t.{key}").isNotNull() & _literal_predicate(spec, "t", "s", types)
    pairs = ws.stash(pairs.select(*[F.col(f"s.{c}").alias(f"s_{c}") for c in [bk, *attrs]],
                                  F.col(f"t.{key}").alias("t_key"), hit.alias("_hit")), f"{label}-pairs")
    hits = pairs.where("_hit")
    doubled = hits.groupBy("t_key").count().where("count > 1")
    if doubled.limit(1).count():
        raise ValueError(f"{spec.table.name}: a version is matched by two changed source rows")
    expired_keys = hits.select(F.col("t_key").alias("_k")).distinct()
    updated = (dim.join(expired_keys, F.col(key) == F.col("_k"), "left")
               .withColumns({flag: F.when(F.col("_k").isNotNull(), F.lit(False)).otherwise(F.col(flag)),
                             end: F.when(F.col("_k").isNotNull(), ntz(as_of)).otherwise(F.col(end))})
               .drop("_k"))
    source_cols = [F.col(f"s_{c}").alias(c) for c in [bk, *attrs]]
    successors = hits.select(*source_cols, F.col("t_key").alias("_replaced"))
    if spec.literal_successor_fill:
        successors = fill_na(successors, spec.fill_na)
    successors = successors.withColumns({flag: F.lit(True), end: ntz(spec.literal_successor_end)})
    inserts = (pairs.where(F.col("t_key").isNull()).select(*source_cols)
               .withColumns({"_replaced": F.lit(None).cast("long"), flag: F.lit(True),
                             end: ntz(spec.open_end)}))
    new_rows = successors.unionByName(inserts)
    keyed = assign_keys(new_rows, key, [bk, "_replaced"], next_key(dim, key))
    return conform(updated, spec.table).unionByName(conform(keyed, spec.table))


def literal_merge(dim: DataFrame, batches: DataFrame, spec: Scd2Spec, ws: Workspace,
                  stamp: str = STAMP) -> DataFrame:
    """Apply the batches one at a time, in stamp order, with the as-written merge.

    Each batch's result is written before the next is merged, so the plan never
    grows with the number of batches."""
    stamps = [r[0] for r in batches.select(stamp).distinct().orderBy(stamp).collect()]
    out = ws.stash(dim, f"{spec.table.name}-literal-0")
    for i, s in enumerate(stamps, 1):
        batch = batches.where(F.col(stamp) == F.lit(s))
        merged = literal_merge_batch(out, batch, spec, s, ws, f"{spec.table.name}-literal-{i}")
        out = ws.stash(merged, f"{spec.table.name}-literal-{i}")
    return out
