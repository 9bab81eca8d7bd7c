"""Catalog setup for the mart: its database and typed, empty tables, and
appends that match columns by name."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.cleanse import apply_defaults
from starloom.spec import Table


def create_mart(spark: SparkSession, database: str, tables: Iterable[Table], location: str | None = None,
                replace: bool = False) -> list[str]:
    """Create ``database`` if absent and each table with its declared schema.

    Existing tables are kept unless ``replace`` drops and recreates them empty;
    running it twice changes nothing. With ``location`` the tables are external
    Parquet tables under ``<location>/<table>``; a replaced external table gets
    a fresh folder beside it, since dropping an external table keeps its files
    and those belong to the caller. Returns the qualified names."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    names = []
    for t in tables:
        name = f"{database}.{t.name}"
        folder = f"{location.rstrip('/')}/{t.name}" if location else None
        if replace and spark.catalog.tableExists(name):
            spark.sql(f"DROP TABLE {name}")
            folder = f"{folder}-{uuid.uuid4().hex[:12]}" if folder else None
        if not spark.catalog.tableExists(name):
            kwargs = {"path": folder} if folder else {}
            spark.catalog.createTable(name, source="parquet", schema=t.schema, **kwargs)
        names.append(name)
    return names


def append_rows(df: DataFrame, table: Table, target: str) -> None:
    """Append ``df`` to the catalog table ``target``, matching columns by name
    and casting to the declared types; omitted columns get their declared default."""
    apply_defaults(df, table).write.insertInto(target)
