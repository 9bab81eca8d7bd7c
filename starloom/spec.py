"""Declarative table, dimension and fact specs.

Operators in this package take a spec instead of hard-coded names, so the same
code loads any star schema. ``starloom.shop`` holds the order-entry mart as one
configuration of these specs.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class Column:
    """One typed column. ``width`` is a declared character limit, ``default``
    the value an insert that omits the column receives."""

    name: str
    dtype: T.DataType
    required: bool = False
    width: int | None = None
    default: object = None
    has_default: bool = False


def col(name: str, dtype: T.DataType = T.StringType(), *, required: bool = False,
        width: int | None = None, **kw) -> Column:
    """Shorthand: ``col("x", width=50, default="N/A")``."""
    if "default" in kw:
        return Column(name, dtype, required, width, kw["default"], True)
    return Column(name, dtype, required, width)


@dataclass(frozen=True)
class Table:
    name: str
    columns: tuple[Column, ...]
    key: tuple[str, ...] = ()

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(f"{self.name} has no column {name}")

    @property
    def required(self) -> list[str]:
        return [c.name for c in self.columns if c.required]

    @property
    def widths(self) -> dict[str, int]:
        return {c.name: c.width for c in self.columns if c.width is not None}

    @property
    def defaults(self) -> dict[str, object]:
        return {c.name: c.default for c in self.columns if c.has_default}


@dataclass(frozen=True)
class CodeLookup:
    """Resolve a raw code column through one code set of a code-list table.

    ``code_out`` receives the list's code and ``description_out`` (optional) its
    description; a raw value that matches no entry gives NULL for both."""

    raw: str
    code_set: str
    code_out: str
    description_out: str | None = None


@dataclass(frozen=True)
class Scd2Spec:
    """How one Type 2 dimension keeps history.

    ``tracked`` columns open a new version when they change; the other
    ``attributes`` ride along. ``fill_na`` columns become 'N/A' where NULL.
    ``tiebreak`` picks one batch row per business key (lowest value wins, NULL
    last). ``guarded`` and ``successor_end`` describe the as-written merge that
    ``literal`` mode reproduces."""

    table: Table
    business_key: str
    surrogate_key: str
    tracked: tuple[str, ...]
    fill_na: tuple[str, ...] = ()
    code_lookups: tuple[CodeLookup, ...] = ()
    tiebreak: str | None = None
    guarded: str | None = None
    literal_successor_end: dt.datetime = dt.datetime(2999, 12, 31)
    literal_successor_fill: bool = True
    current_flag: str = "is_current"
    end_date: str = "end_date"
    open_end: dt.datetime = dt.datetime(2999, 12, 31)

    @property
    def attributes(self) -> list[str]:
        skip = {self.surrogate_key, self.business_key, self.current_flag, self.end_date}
        return [n for n in self.table.names if n not in skip]

    @property
    def source_columns(self) -> list[str]:
        """Columns a change batch carries: business key plus attributes."""
        return [self.business_key, *self.attributes]


@dataclass(frozen=True)
class DimSpec:
    """A dimension without history: one row per natural key, attributes are
    overwritten on reload and surrogate keys are kept."""

    table: Table
    natural_key: tuple[str, ...]
    surrogate_key: str
    source_columns: dict[str, str] = field(default_factory=dict)

    @property
    def attributes(self) -> list[str]:
        skip = {self.surrogate_key, *self.natural_key}
        return [n for n in self.table.names if n not in skip]
