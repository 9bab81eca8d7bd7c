"""A run's private folder for intermediate tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from starloom.session import new_run_dir
from starloom.sources.sinks import delete_folder, materialize, truncate


class Workspace:
    """Writes intermediate tables of one run under a fresh folder.

    ``stash`` writes a DataFrame once and returns a scan of the written copy, so
    later steps (and retries after a lost executor) start from files instead of
    recomputing a long plan. A workspace without a folder keeps plans lazy,
    which suits small inputs in tests.

    ``measures`` names the aggregates to gather of a table while it is written; their values
    are then in ``measured``, and nobody has to read the table again for them."""

    def __init__(self, spark: SparkSession, root: str | None, measures: Callable[[str], list[Column]] | None = None):
        self.spark = spark
        self.root = root.rstrip("/") if root else None
        self._made = False
        self._n = 0
        self.paths: dict[str, str] = {}
        self.measures = measures
        self.measured: dict[str, dict[str, int]] = {}

    @classmethod
    def fresh(cls, spark: SparkSession, label: str = "run") -> "Workspace":
        ws = cls(spark, new_run_dir(spark, label))
        ws._made = True
        return ws

    @classmethod
    def lazy(cls, spark: SparkSession) -> "Workspace":
        return cls(spark, None)

    def path(self, name: str) -> str:
        if self.root is None:
            raise ValueError("a lazy workspace has no folder")
        return f"{self.root}/{name}"

    def stash(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        if self.root is None:
            return df
        path = f"{self.root}/{name}"
        if name in self.paths:
            self._n += 1
            path = f"{path}-{self._n}"
        self.paths[name] = path
        wanted = self.measures(name) if self.measures else []
        if not wanted:
            return materialize(df, path, partition_by)
        seen = Observation()
        written = materialize(df.observe(seen, *wanted), path, partition_by)
        self.measured[name] = seen.get
        return written

    def drop(self) -> None:
        """Remove the tables of a workspace made by ``fresh``, once nothing reads them."""
        if self._made:
            delete_folder(self.spark, self.root)

    def truncate(self, name: str, schema) -> None:
        """Empty a stashed table (a consumed change batch), keeping its schema."""
        if self.root is not None and name in self.paths:
            truncate(self.spark, self.paths[name], schema)
