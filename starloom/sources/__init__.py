"""Reading raw sources with declared schemas, and writing and publishing tables."""

from starloom.sources.catalog import append_rows, create_mart
from starloom.sources.tables import SchemaMismatch, read_sources, read_table
from starloom.sources.sinks import (latest_snapshot, materialize, publish_snapshot, read_snapshot,
                                    truncate, write_table)

__all__ = ["append_rows", "create_mart", "SchemaMismatch", "read_sources", "read_table", "latest_snapshot", "materialize",
           "publish_snapshot", "read_snapshot", "truncate", "write_table"]
