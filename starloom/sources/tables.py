"""Source scans with declared schemas.

Each raw table is a Parquet dataset ``<folder>/<name>.parquet`` (one file or a
folder of part files). The file schema is checked against the declared one
before the scan, so a renamed or retyped column fails the load up front instead
of surfacing as NULLs or a cast error deep inside a join.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from starloom.spec import Table


class SchemaMismatch(ValueError):
    """A source's stored schema differs from its declared schema."""


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def check_schema(found, table: Table) -> None:
    stored = {f.name.lower(): f.dataType for f in found.fields}
    problems = []
    for c in table.columns:
        got = stored.get(c.name.lower())
        if got is None:
            problems.append(f"{c.name} missing")
        elif got != c.dtype:
            problems.append(f"{c.name} is {got.simpleString()}, declared {c.dtype.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{table.name}: " + "; ".join(problems))


def read_table(spark: SparkSession, folder: str, table: Table, check: bool = True) -> DataFrame:
    """Scan one source with its declared schema; only declared columns are read."""
    path = table_path(folder, table.name)
    if check:
        check_schema(spark.read.parquet(path).schema, table)
    return spark.read.schema(table.schema).parquet(path)


class Sources(Mapping[str, DataFrame]):
    """Several sources by name, each opened and checked when it is first asked for,
    so a job depends only on the sources it reads."""

    def __init__(self, spark: SparkSession, folder: str, tables: Iterable[Table], check: bool = True):
        self._open = lambda table: read_table(spark, folder, table, check)
        self._tables = {t.name: t for t in tables}
        self._read: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._read:
            self._read[name] = self._open(self._tables[name])
        return self._read[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def __len__(self) -> int:
        return len(self._tables)


def read_sources(spark: SparkSession, folder: str, tables: Iterable[Table],
                 check: bool = True) -> Sources:
    """Scan several sources; returns them by name."""
    return Sources(spark, folder, tables, check)
