"""A micro-batch can be run again after a stop at any point."""

import pytest
from pyspark.sql import functions as F

from starloom import shop
from starloom.functions.cleanse import conform
from starloom.plans.mart import MartBuilder
from starloom.session import new_run_dir
from starloom.sources import sinks
from starloom.streaming import scd2_stream


def test_replays_and_new_checkpoints_keep_the_history(spark, sf_small, monkeypatch):
    mart = MartBuilder(spark, sf_small)
    feed = mart.sources["product_updates"].distinct()
    stamps = [r[0] for r in feed.select("extracted_at").distinct().orderBy("extracted_at").limit(2).collect()]
    first, second = (feed.where(feed["extracted_at"] == s) for s in stamps)
    sink = scd2_stream.Scd2StreamSink(spark, new_run_dir(spark, "replay"), shop.PRODUCT_HISTORY, shop.PRODUCT_UPDATES,
                                      mart.sources["ref_codes"])
    sink.initialise(mart.dim_products)

    def rows():
        return sorted(map(str, conform(sink.current(), shop.PRODUCT_HISTORY.table).collect()))

    before = rows()
    with monkeypatch.context() as m:
        m.setattr(scd2_stream, "publish_snapshot", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            sink.apply(first, 0, "a")
    assert rows() == before
    sink.apply(first, 0, "a")
    once, published = rows(), sinks.latest_snapshot(spark, sink.store)
    assert once != before
    sink.apply(first, 0, "a")
    assert sinks.latest_snapshot(spark, sink.store) == published
    sink.initialise(mart.dim_products)
    assert rows() == once
    sink.apply(second, 0, "b")
    both = rows()
    assert len(both) > len(once)
    sink.apply(first, 1, "b")
    assert rows() == both


def test_a_micro_batch_rewrites_only_the_buckets_of_its_keys(spark, sf_small):
    mart = MartBuilder(spark, sf_small)
    sink = scd2_stream.Scd2StreamSink(spark, new_run_dir(spark, "buckets"), shop.PRODUCT_HISTORY, shop.PRODUCT_UPDATES,
                                      mart.sources["ref_codes"], buckets=8)
    sink.initialise(mart.dim_products)
    before = sink.current()
    old_files, old_keys = set(before.inputFiles()), {r[0] for r in before.select("product_key").collect()}
    product = before.agg({"product_id": "min"}).first()[0]
    change = mart.sources["product_updates"].limit(1).withColumns({"product_id": F.lit(product), "product_name": F.lit("renamed")})
    sink.apply(change, 0, "a")
    after = sink.current()
    folders = {f.rsplit("/", 1)[0] for f in old_files - set(after.inputFiles())}
    assert len(folders) == 1 and len({f.rsplit("/", 1)[0] for f in old_files}) > 1
    new = [r for r in after.collect() if r.product_key not in old_keys]
    assert after.count() == before.count() + 1
    assert [(r.product_id, r.product_name, r.is_current) for r in new] == [(product, "renamed", True)]
    assert new[0].product_key > max(old_keys)


def test_a_delivery_of_many_files_is_one_micro_batch(spark, sf_small):
    mart, run = MartBuilder(spark, sf_small), new_run_dir(spark, "many-files")
    sink = scd2_stream.Scd2StreamSink(spark, f"{run}/store", shop.PRODUCT_HISTORY, shop.PRODUCT_UPDATES, mart.sources["ref_codes"])
    sink.initialise(mart.dim_products)
    mart.sources["product_updates"].repartition(5).write.parquet(f"{run}/landing/first")
    scd2_stream.run_scd2_stream(spark, f"{run}/landing", f"{run}/checkpoint", sink)
    assert len(sinks.published_snapshots(spark, sink.store)) == 2
    logged = spark.read.parquet(sink.log_path).select(*shop.PRODUCT_UPDATES.names)
    assert logged.count() == mart.sources["product_updates"].distinct().count()
