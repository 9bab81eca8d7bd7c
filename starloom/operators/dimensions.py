"""Dimension loads from the staging table, and reloads over an existing dimension."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.cleanse import conform, fill_na, ntz
from starloom.operators.keys import assign_keys, next_key
from starloom.operators.workspace import Workspace
from starloom.spec import DimSpec, Scd2Spec


def one_row_per(df: DataFrame, keys: Sequence[str], attrs: Sequence[str],
                prefer: Sequence[str] = ()) -> DataFrame:
    """One row per ``keys``: the row whose ``prefer`` columns are lowest (NULL
    last), then the lowest attributes. Fan-out rows repeat the same values, so
    a hash aggregate first leaves few rows to choose from."""
    df = df.select(*dict.fromkeys([*keys, *attrs, *prefer])).distinct()
    order = [F.struct(*[x for p in prefer for x in (F.col(p).isNull(), F.col(p))], *attrs)]
    best = F.min_by(F.struct(*attrs), order[0]).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{a}").alias(a) for a in attrs])


def initial_history(staging: DataFrame, spec: Scd2Spec, ws: Workspace | None = None,
                    existing: DataFrame | None = None) -> DataFrame:
    """First load of a Type 2 dimension: one open version per business key found
    in staging, keys 1.. in business-key order. With a workspace, the members
    are written once before they are numbered.

    With an ``existing`` dimension its versions and keys stay as they are, and only
    the members it lacks are added, with keys above all of its own."""
    bk = spec.business_key
    attrs = spec.attributes
    rows = staging.where(F.col(bk).isNotNull()).select(bk, *attrs)
    prefer = [spec.tiebreak] if spec.tiebreak else []
    members = fill_na(one_row_per(rows, [bk], attrs, prefer), spec.fill_na)
    if existing is not None:
        members = members.join(existing.select(bk).distinct(), bk, "left_anti")
    opened = members.withColumns({spec.current_flag: F.lit(True), spec.end_date: ntz(spec.open_end)})
    if ws is not None:
        opened = ws.stash(opened, f"{spec.table.name}-members")
    start = 1 if existing is None else next_key(existing, spec.surrogate_key)
    added = conform(assign_keys(opened, spec.surrogate_key, [bk], start, ws), spec.table)
    return added if existing is None else conform(existing, spec.table).unionByName(added)


def plain_rows(staging: DataFrame, spec: DimSpec, fills: dict[str, object] | None = None) -> DataFrame:
    """Natural key and attributes of a dimension without history, one row per key."""
    cols = [F.col(src).alias(dst) for dst, src in spec.source_columns.items()]
    rows = staging.select(*cols)
    for c, v in (fills or {}).items():
        rows = rows.withColumn(c, F.coalesce(F.col(c), F.lit(v).cast(rows.schema[c].dataType)))
    first = spec.natural_key[0]
    rows = rows.where(F.col(first).isNotNull())
    return one_row_per(rows, spec.natural_key, spec.attributes)


def load_dimension(staging: DataFrame, spec: DimSpec, fills: dict[str, object] | None = None,
                   ws: Workspace | None = None) -> DataFrame:
    """First load of a dimension without history: keys 1.. in natural-key order."""
    rows = plain_rows(staging, spec, fills)
    if ws is not None:
        rows = ws.stash(rows, f"{spec.table.name}-members")
    return conform(assign_keys(rows, spec.surrogate_key, list(spec.natural_key), 1, ws), spec.table)


def upsert_dimension(existing: DataFrame, incoming: DataFrame, spec: DimSpec,
                     ws: Workspace | None = None) -> DataFrame:
    """Reload over an existing dimension.

    A natural key in both keeps its surrogate key and takes the incoming
    attributes; one only in ``existing`` stays as it is; one only in ``incoming``
    gets a key above every existing key. Running it again with the same input
    changes nothing."""
    nk, key = list(spec.natural_key), spec.surrogate_key
    attrs = spec.attributes
    start = next_key(existing, key)
    old = existing.select(*nk, key)
    new = incoming.select(*nk, *attrs)
    if ws is not None:
        new = ws.stash(new, f"{spec.table.name}-incoming")
    matched = new.join(old, nk, "inner")
    members = new.join(old, nk, "left_anti")
    if ws is not None:
        members = ws.stash(members, f"{spec.table.name}-members")
    added = assign_keys(members, key, nk, start, ws)
    kept = existing.join(new.select(*nk), nk, "left_anti")
    return (conform(kept, spec.table).unionByName(conform(matched, spec.table))
            .unionByName(conform(added, spec.table)))
