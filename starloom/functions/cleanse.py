"""Null fills, declared defaults and type conformance."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.spec import Table

NOT_AVAILABLE = "N/A"


def fill_nulls(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace NULL by a constant in the named columns; other values, blank
    strings included, are kept. Applying it twice changes nothing."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType))
                           for c, v in values.items()})


def fill_na(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace NULL by 'N/A' in the named text columns."""
    return fill_nulls(df, {c: NOT_AVAILABLE for c in columns})


def ntz(value: dt.datetime) -> Column:
    """A zone-free timestamp literal (no session or host time zone involved)."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def typed_lit(value: object, dtype) -> Column:
    if value is None:
        return F.lit(None).cast(dtype)
    if isinstance(value, dt.datetime):
        return ntz(value).cast(dtype)
    return F.lit(value).cast(dtype)


def apply_defaults(df: DataFrame, table: Table) -> DataFrame:
    """Complete an insert to ``table``'s columns.

    Columns the insert supplies are kept as they are, explicit NULLs included;
    omitted columns take their declared default, or NULL when they have none."""
    present = set(df.columns)
    cols = []
    for c in table.columns:
        if c.name in present:
            cols.append(F.col(c.name).cast(c.dtype).alias(c.name))
        else:
            cols.append(typed_lit(c.default if c.has_default else None, c.dtype).alias(c.name))
    return df.select(*cols)


def conform(df: DataFrame, table: Table) -> DataFrame:
    """Select ``table``'s columns in order, cast to their declared types."""
    return df.select(*[F.col(c.name).cast(c.dtype).alias(c.name) for c in table.columns])
