"""Members that only sales know: placeholders, their keys, and what happens when their data arrive."""

import glob
from starloom.plans import placeholders
from starloom.sources.sinks import publish_snapshot
from tests.duckdb_oracle import compare


def refreshed(spark, folder, root, sources):
    """Refresh and show the result to readers whatever the checks say; returns a reader of its tables."""
    snapshots = f"{root.removeprefix('file:')}/snapshots/*"
    before = set(glob.glob(snapshots))
    placeholders.refresh_with_placeholders(spark, folder, root, sources)
    [made] = set(glob.glob(snapshots)) - before
    publish_snapshot(spark, root, made)
    return lambda name: spark.read.parquet(f"{made}/{name}")


def test_placeholders_match_reference_sql(spark, odd_dir):
    assert compare(placeholders.mart_placeholder_members(spark, odd_dir), odd_dir, placeholders.MART_PLACEHOLDER_MEMBERS_SQL) == []
