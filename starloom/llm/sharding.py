"""Even shards by consistent hashing with bounded loads.

Every shard owns many points on a ring of hash positions. A document belongs to the
shard that owns the next point clockwise. No shard takes more than its even part of
the rows: what a full shard cannot take goes on clockwise to the next shard with
room. So shards are even to a row, most documents stay where their hash puts them,
and a change in the number of shards moves few of them.

Only the number of documents at each point of the ring is gathered to place the
overflow; documents are then numbered in parallel, in parts of points.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from starloom.llm.text import free_name, quoted
from starloom.operators.workspace import Workspace

SHARDS = 8
POINTS_PER_SHARD = 512
# Positions on the ring. The table of their owners is broadcast: at most this many rows.
POSITIONS = 1 << 16
# The rows of one point are numbered in this many parts. The table of their sizes is
# broadcast: at most this many rows for each point.
PARTS_PER_POINT = 32


def ring(spark: SparkSession, shards: int, points_per_shard: int = POINTS_PER_SHARD) -> DataFrame:
    """(position, point, shard) for every position of the ring; ``point`` is the owner's position.

    Where points of several shards fall on one position, the lowest shard has it."""
    points = (spark.range(shards * points_per_shard)
              .select((F.col("id") % shards).cast("int").alias("shard"), F.floor(F.col("id") / shards).alias("k"))
              .select("shard", F.pmod(F.xxhash64("shard", "k"), F.lit(POSITIONS)).alias("position"))
              .groupBy("position").agg(F.min("shard").alias("shard")))
    owned = spark.range(POSITIONS).withColumnRenamed("id", "position").join(
        points.withColumn("point", F.col("position")), "position", "left")
    # Walking the ring backwards, the point seen last is the next one clockwise; past the
    # last point, the ring goes on at the first.
    backwards = Window.orderBy(F.desc("position")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    holds = F.when(F.col("point").isNotNull(), F.struct("point", "shard"))
    onwards = F.coalesce(F.last(holds, True).over(backwards), F.min(holds).over(Window.partitionBy()))
    return owned.select("position", onwards.alias("at")).select("position", "at.point", "at.shard")


def place(counts: list[tuple[int, int, int]], shards: int) -> list[tuple[int, int, int, int, int]]:
    """Where the documents of each point go: (point, from, to, shard, slot).

    ``counts`` holds (point, shard, documents) in ring order. A point's documents
    numbered from ``from`` up to ``to`` go to ``shard``, from ``slot`` on. First each
    shard takes its own, up to its even part; then the overflow goes on clockwise."""
    total = sum(n for _, _, n in counts)
    room = [total // shards + (k < total % shards) for k in range(shards)]
    used = [0] * shards
    placed, over = [], []

    def put(point: int, start: int, n: int, shard: int) -> int:
        n = min(n, room[shard] - used[shard])
        if n:
            placed.append((point, start, start + n, shard, used[shard]))
            used[shard] += n
        return n

    for k, (point, shard, n) in enumerate(counts):
        taken = put(point, 0, n, shard)
        if taken < n:
            over.append((k, point, taken, n))
    for k, point, start, end in over:
        step = k
        while start < end:
            step = (step + 1) % len(counts)
            start += put(point, start, end - start, counts[step][1])
    return placed


def _has_map(kind: DataType) -> bool:
    """Whether values of this type hold maps, which have no hash."""
    if isinstance(kind, ArrayType):
        return _has_map(kind.elementType)
    if isinstance(kind, StructType):
        return any(_has_map(f.dataType) for f in kind)
    return isinstance(kind, MapType)


def shard_evenly(docs: DataFrame, key: str = "doc_id", shards: int = SHARDS, shard: str = "shard", slot: str = "slot",
                 points_per_shard: int = POINTS_PER_SHARD) -> DataFrame:
    """``docs`` with the columns ``shard`` (int) and ``slot`` (bigint), which numbers a shard's rows from 0.

    Shards differ by one row at most. ``docs`` is read twice, once to count its rows.
    Rows with equal or NULL keys meet at one point of the ring, where they are numbered
    in parts by a hash of the whole row: a key that many rows share is no task's burden
    alone. An empty table gives an empty result. Columns of ``docs`` named like the new ones are
    replaced."""
    spark = docs.sparkSession
    names = [free_name(docs, x) for x in ("ring_position", "ring_point", "place_in_point", "point_from", "point_to", "point_shard",
                                          "point_slot", "of_point", "row_hash", "row_part", "counted_point", "counted_part", "part_from")]
    position, point, rank, lo, hi, to_shard, to_slot, of_point, row_hash, part, in_point, in_part, part_from = names
    owners = ring(spark, shards, points_per_shard)
    at: Column = F.pmod(F.xxhash64(F.col(quoted(key))), F.lit(POSITIONS))
    owner_of = owners.select(F.col("position").alias(position), F.col("point").alias(point))
    whole_row = F.xxhash64(*[F.col(quoted(f.name)) for f in docs.schema if not _has_map(f.dataType)])
    hashed = docs.withColumn(row_hash, whole_row).withColumn(part, F.pmod(F.col(row_hash), F.lit(PARTS_PER_POINT)))
    placed_rows = hashed.join(F.broadcast(owner_of), at == F.col(position))
    counted = Workspace.fresh(spark, "shards").stash(
        placed_rows.groupBy(F.col(point).alias(in_point), F.col(part).alias(in_part)).agg(F.count("*").alias("n")), "counted")
    per_point = owners.select("point", "shard").distinct().join(
        counted.groupBy(in_point).agg(F.sum("n").alias("n")), F.col("point") == F.col(in_point), "left").select(
        "point", "shard", F.coalesce("n", F.lit(0))).orderBy("point")
    # One row for each point of the ring, however many documents there are.
    placed = place([tuple(r) for r in per_point.collect()], shards)
    table = spark.range(1).select(F.explode(F.from_json(
        F.lit(json.dumps(placed)), "array<array<bigint>>")).alias("p")).select(
        *[F.col("p")[k].alias(name) for k, name in enumerate((of_point, lo, hi, to_shard, to_slot))])
    earlier = Window.partitionBy(in_point).orderBy(in_part).rowsBetween(Window.unboundedPreceding, -1)
    parts = counted.select(in_point, in_part, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias(part_from))
    in_order = Window.partitionBy(point, part).orderBy(position, quoted(key), row_hash)
    numbered = placed_rows.withColumn(rank, F.row_number().over(in_order) - 1).join(
        F.broadcast(parts), (F.col(point) == F.col(in_point)) & (F.col(part) == F.col(in_part))).withColumn(
        rank, F.col(rank) + F.col(part_from))
    spread = numbered.join(F.broadcast(table), (F.col(point) == F.col(of_point)) & (F.col(rank) >= F.col(lo)) & (F.col(rank) < F.col(hi)))
    kept = [c for c in docs.columns if c.lower() not in (shard.lower(), slot.lower())]
    return spread.select(*[F.col(quoted(c)) for c in kept], F.col(to_shard).cast("int").alias(shard),
                         (F.col(to_slot) + F.col(rank) - F.col(lo)).alias(slot))
