"""Streaming Type 2 maintenance: change rows arrive as files and the dimension
follows them.

A file-source stream (declared schema, progress in a checkpoint) feeds a
``foreachBatch`` sink. Each micro-batch:

1. is skipped if its result was published before; otherwise its rows go to the
   sink's change log (a replay adds the same rows again, which count once);
2. recomputes the history of the business keys it touches from the base
   dimension and every logged row of those keys, exactly as the batch merge
   does -- so a row arriving after rows of a later batch still lands in stamp
   order;
3. keeps the surrogate key of every version that already existed (matched on
   business key and start of validity) and numbers new versions above the
   largest key so far;
4. writes the changed part of the dimension to a fresh folder and publishes it
   together with its ids, so readers see each micro-batch's result all at once or
   not at all, and a stop at any point leaves a micro-batch that can be run again.

Dimension and log are divided into buckets by a hash of the business key. A
micro-batch reads and writes the buckets of its own keys alone; a snapshot names the
folder of every other bucket as an earlier one left it.

No streaming state store or watermark is used and no row is dropped for
lateness: the dimension snapshot and the change log are the sink's only state.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.cleanse import conform
from starloom.operators.keys import assign_keys, next_key
from starloom.operators.scd import prepare_batches, scd2_apply
from starloom.operators.workspace import Workspace
from starloom.sources.sinks import (is_published, latest_snapshot, new_snapshot, publish_snapshot, read_text,
                                    write_table, write_text)
from starloom.spec import Scd2Spec, Table

DIMENSION = "dimension"
STATE = "state.json"
BUCKET = "key_bucket"


class Scd2StreamSink:
    """``foreachBatch`` target keeping one Type 2 dimension current.

    ``buckets`` is fixed when a store is initialised. Choose it so that one bucket
    of the dimension holds a few hundred megabytes."""

    def __init__(self, spark: SparkSession, store: str, spec: Scd2Spec, feed: Table, ref_codes: DataFrame,
                 buckets: int = 32):
        self.spark = spark
        self.store = store.rstrip("/")
        self.spec = spec
        self.feed = feed
        self.ref_codes = ref_codes
        self.buckets = buckets

    @property
    def log_path(self) -> str:
        return f"{self.store}/log"

    def initialise(self, base_dim: DataFrame) -> None:
        """Store the starting dimension and publish it, once."""
        if latest_snapshot(self.spark, self.store) is not None:
            return
        first = new_snapshot(self.store)
        folder = f"{first}/{DIMENSION}"
        self._write_buckets(conform(base_dim, self.spec.table), folder, self.buckets)
        base = self.spark.read.parquet(folder)
        self._publish(first, {
            "buckets": self.buckets, "base": folder, "next_key": next_key(base, self.spec.surrogate_key),
            "parts": {str(k): f"{folder}/{BUCKET}={k}" for k in _buckets_of(base)}})

    def current(self) -> DataFrame:
        """The dimension as last published."""
        return self._read(self._state()["parts"].values())

    def apply(self, micro: DataFrame, epoch_id: int, stream: str = "direct") -> None:
        """Bring the dimension up to date with one micro-batch of the named stream."""
        mark = f"{stream}-{epoch_id}"
        if is_published(self.spark, self.store, mark) or micro.isEmpty():
            return
        spec, bk, state = self.spec, self.spec.business_key, self._state()
        entry = f"{self.log_path}/entry={uuid4().hex}"
        self._write_buckets(conform(micro, self.feed).distinct(), entry, state["buckets"])
        rows = self.spark.read.parquet(entry)
        hit = _buckets_of(rows)
        touched = rows.select(bk).distinct()

        def of_touched(path: str, table: Table) -> DataFrame:
            found = self.spark.read.schema(table.schema).parquet(path).where(F.col(BUCKET).isin(hit))
            return found.select(*table.names).join(touched, bk, "left_semi")

        ws = Workspace.fresh(self.spark, "scd2-stream")
        batches = ws.stash(prepare_batches(of_touched(self.log_path, self.feed), spec, self.ref_codes), "batches")
        history, _ = scd2_apply(of_touched(state["base"], spec.table), batches, spec, ws)
        history = ws.stash(history, "touched")

        now = self._read(state["parts"][str(k)] for k in hit if str(k) in state["parts"])
        out = keep_keys(history, now.join(touched, bk, "left_semi"), spec, state["next_key"])
        result = conform(now.join(touched, bk, "left_anti"), spec.table).unionByName(out)
        snapshot = new_snapshot(self.store)
        folder = f"{snapshot}/{DIMENSION}"
        self._write_buckets(result, folder, state["buckets"])
        state["next_key"] = max(state["next_key"], next_key(self.spark.read.parquet(folder), spec.surrogate_key))
        state["parts"].update({str(k): f"{folder}/{BUCKET}={k}" for k in hit})
        self._publish(snapshot, state, mark)
        ws.drop()

    def _state(self) -> dict:
        """What the published snapshot consists of."""
        snapshot = latest_snapshot(self.spark, self.store)
        if snapshot is None:
            raise FileNotFoundError(f"nothing published under {self.store}")
        return json.loads(read_text(self.spark, f"{snapshot}/{STATE}"))

    def _publish(self, snapshot: str, state: dict, mark: str = "") -> None:
        write_text(self.spark, f"{snapshot}/{STATE}", json.dumps(state))
        publish_snapshot(self.spark, self.store, snapshot, mark)

    def _read(self, folders: Iterable[str]) -> DataFrame:
        folders, schema = list(folders), self.spec.table.schema
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def _write_buckets(self, df: DataFrame, path: str, buckets: int) -> None:
        """Write one folder per bucket. Rebalancing splits a large bucket over several tasks."""
        bucket = F.pmod(F.xxhash64(self.spec.business_key), F.lit(buckets)).cast("int")
        write_table(df.withColumn(BUCKET, bucket).hint("rebalance", BUCKET), path, partition_by=[BUCKET])


def _buckets_of(df: DataFrame) -> list[int]:
    """The buckets that a written table has rows in: never more than there are buckets."""
    return sorted(r[0] for r in df.select(BUCKET).distinct().collect())


def _valid_from(df: DataFrame, spec: Scd2Spec) -> DataFrame:
    w = Window.partitionBy(spec.business_key).orderBy(spec.end_date)
    return df.withColumn("_from", F.lag(spec.end_date).over(w))


def keep_keys(recomputed: DataFrame, previous: DataFrame, spec: Scd2Spec, start: int) -> DataFrame:
    """Give recomputed versions the key of the previous version with the same
    business key and start of validity; number the others from ``start``."""
    bk, key = spec.business_key, spec.surrogate_key
    rec = _valid_from(recomputed.drop(key), spec)
    old = _valid_from(previous, spec).select(F.col(bk).alias("_bk"), F.col("_from").alias("_ofrom"),
                                             F.col(key).alias("_okey"))
    cond = (F.col(bk) == F.col("_bk")) & F.col("_from").eqNullSafe(F.col("_ofrom"))
    matched = rec.join(old, cond, "left")
    kept = matched.where(F.col("_okey").isNotNull()).withColumn(key, F.col("_okey"))
    since = F.coalesce(F.unix_micros(F.col("_from").cast("timestamp")), F.lit(-(2 ** 62)))
    fresh = assign_keys(matched.where(F.col("_okey").isNull()).withColumn("_from_us", since),
                        key, ["_from_us", bk], start)
    return conform(kept, spec.table).unionByName(conform(fresh, spec.table))


def run_scd2_stream(spark: SparkSession, landing: str, checkpoint: str, sink: Scd2StreamSink,
                    max_bytes_per_trigger: int = 256 * 2 ** 20) -> None:
    """Process every file now under ``landing`` (one folder level of arrivals)
    and stop; progress is kept in ``checkpoint``, so a later call resumes with
    the files that arrived since.

    A micro-batch takes files up to a size, as its cost hardly depends on how many
    files a delivery was split into."""
    stream = (spark.readStream.schema(sink.feed.schema).option("maxBytesPerTrigger", max_bytes_per_trigger)
              .parquet(f"{landing.rstrip('/')}/*"))

    def apply(micro: DataFrame, epoch_id: int) -> None:
        # A checkpoint names its stream in the file that it starts with.
        sink.apply(micro, epoch_id, json.loads(read_text(spark, f"{checkpoint.rstrip('/')}/metadata"))["id"])

    query = (stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


__all__ = ["Scd2StreamSink", "keep_keys", "run_scd2_stream"]
