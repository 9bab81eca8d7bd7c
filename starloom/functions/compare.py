"""Change tests between a stored version and an incoming row."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def differs(a: Column, b: Column) -> Column:
    """Exact, null-safe inequality: NULL equals NULL, NULL differs from a value,
    text compares with case and blanks, numbers by value."""
    return ~a.eqNullSafe(b)


def any_differs(pairs: Iterable[tuple[Column, Column]]) -> Column:
    out = F.lit(False)
    for a, b in pairs:
        out = out | differs(a, b)
    return out


def loose_text(c: Column) -> Column:
    """Text as a case-insensitive collation that ignores trailing blanks sees it."""
    return F.lower(F.rtrim(c))


def loose_differs(a: Column, b: Column, dtype: T.DataType) -> Column:
    """Inequality as written in plain SQL ``a <> b``: unknown (treated as false)
    when either side is NULL, and text compared ignoring case and trailing blanks."""
    if isinstance(dtype, T.StringType):
        a, b = loose_text(a), loose_text(b)
    return F.coalesce(a != b, F.lit(False))
