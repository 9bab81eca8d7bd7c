"""Snapshot publishing: readers see the last published snapshot, whole."""

import pytest

from starloom.sources.sinks import is_published, latest_snapshot, new_snapshot, publish_snapshot, read_snapshot
from starloom.session import new_run_dir


def test_publish_replaces_the_pointer_last(spark):
    root = new_run_dir(spark, "sink-test")
    assert latest_snapshot(spark, root) is None
    first = new_snapshot(root)
    spark.range(3).write.parquet(f"{first}/t")
    publish_snapshot(spark, root, first)
    second = new_snapshot(root)
    spark.range(5).write.parquet(f"{second}/t")
    # written but not yet published: readers still see the first snapshot
    assert read_snapshot(spark, root, "t").count() == 3
    publish_snapshot(spark, root, second)
    assert read_snapshot(spark, root, "t").count() == 5


def test_reading_before_any_publish_fails(spark):
    with pytest.raises(FileNotFoundError):
        read_snapshot(spark, new_run_dir(spark, "empty-root"), "t")


def test_readers_always_find_a_published_snapshot(spark):
    root = new_run_dir(spark, "sink-test")
    for k in range(12):
        publish_snapshot(spark, root, f"{root}/s{k}", f"run-{k}")
        assert latest_snapshot(spark, root) == f"{root}/s{k}"
    assert is_published(spark, root, "run-3") and not is_published(spark, root, "run-12")
