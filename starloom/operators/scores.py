"""Scores that rank rows among all others, in even groups."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.workspace import Workspace


def score_borders(df: DataFrame, column: str, groups: int, ws: Workspace) -> list:
    """The lowest value of ``column`` for each score from 2 to ``groups``; None for a score above all rows' scores.

    Distinct values with their counts are sorted in ranges and summed range by range, so no
    task holds more than one range, and a value that many rows share is one row."""
    counts = df.groupBy(F.col(column).alias("value")).agg(F.count("*").alias("rows"))
    ranged = ws.stash(counts.repartitionByRange("value").withColumn("_range", F.spark_partition_id()), f"{column}-values")
    per_range = ranged.groupBy("_range").agg(F.sum("rows").alias("rows"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_range.select("_range", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("_lower"),
                               F.sum("rows").over(Window.partitionBy()).alias("_all"))
    inside = Window.partitionBy("_range").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    smaller = F.col("_lower") + F.coalesce(F.col("_inside"), F.lit(0))
    # compared without a division, so that the borders are exact
    borders = [F.min(F.when(smaller * groups >= F.col("_all") * k, F.col("value"))).alias(f"b{k}") for k in range(1, groups)]
    return list(ranged.withColumn("_inside", F.sum("rows").over(inside)).join(F.broadcast(offsets), "_range").agg(*borders).first())


def add_scores(df: DataFrame, scores: Mapping[str, str], groups: int = 5) -> DataFrame:
    """``df`` with an int score from 1 to ``groups`` for each column of ``scores``, which names the new columns.

    A score is one plus the whole part of ``groups`` times the share of rows with a smaller
    value. Equal values score alike, so groups may differ in size. Values must not be NULL.
    ``df`` is written once."""
    ws = Workspace.fresh(df.sparkSession, "scores")
    out = df = ws.stash(df, "rows")
    for column, score in scores.items():
        reached = F.lit(1)
        for border in score_borders(df, column, groups, ws):
            if border is not None:
                reached = reached + (F.col(column) >= F.lit(border).cast(df.schema[column].dataType)).cast("int")
        out = out.withColumn(score, reached)
    return out
