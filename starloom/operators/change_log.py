"""A stored log of the values that change batches altered, and totals kept up to date from them.

Both start from the actions of a Type 2 merge (``scd2_apply``), which carry a member's
attributes before and after each batch that touched it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.cleanse import ntz
from starloom.functions.compare import differs
from starloom.operators.workspace import Workspace
from starloom.sources.sinks import materialize, new_snapshot, publish_snapshot, published_snapshots
from starloom.spec import Scd2Spec

LOG = "changes"
# What tells one action in the log from another.
ACTION_KEY = ("dimension", "business_id", "extracted_at")


def column_changes(actions: DataFrame, spec: Scd2Spec, dimension: str) -> DataFrame:
    """One row per action and attribute that it altered, with the old and the new value as text.

    A new member has NULL for its old values, and no row for attributes that are NULL."""
    values = F.array(*[F.struct(F.lit(c.lower()).alias("column_name"), F.col(f"before.{c}").cast("string").alias("old_value"),
                                F.col(f"after.{c}").cast("string").alias("new_value")) for c in spec.attributes])
    altered = F.filter(values, lambda v: differs(v.old_value, v.new_value))
    return actions.select(F.lit(dimension).alias("dimension"), F.col(spec.business_key).alias("business_id"),
                          "extracted_at", "action", F.inline(altered))


def read_log(spark: SparkSession, root: str) -> DataFrame | None:
    """The log stored under ``root``, or None before its first entry."""
    parts = [f"{folder}/{LOG}" for folder in published_snapshots(spark, root)]
    return spark.read.parquet(*parts) if parts else None


def append_changes(changes: DataFrame, root: str) -> DataFrame:
    """Add the changes of new actions to the log under ``root``; returns the rows added.

    Actions that the log holds already are left out, so a batch that is applied again adds
    nothing. Readers see all rows of an append or, while it runs or if it fails, none. A row
    that arrives late for an earlier batch adds its own changes; those logged stay."""
    spark = changes.sparkSession
    logged = read_log(spark, root)
    if logged is not None:
        known = logged.select(*[F.col(c).alias(f"_{c}") for c in ACTION_KEY]).distinct()
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ACTION_KEY]
        changes = changes.join(known, same, "left_anti")
    snapshot = new_snapshot(root)
    added = materialize(changes, f"{snapshot}/{LOG}")
    if not added.isEmpty():
        publish_snapshot(spark, root, snapshot)
    return added


def member_totals(members: DataFrame, by: str, value: str) -> DataFrame:
    """How many ``members`` each value of ``by`` has, and the sum of their ``value``."""
    return members.groupBy(by).agg(F.count("*").alias("members"), F.sum(value).cast("decimal(38,4)").alias("total"))


def batch_differences(actions: DataFrame, by: str, values: DataFrame, key: str, value: str) -> DataFrame:
    """What each batch adds to and takes from the totals of each value of the attribute ``by``.

    A member whose ``by`` changes takes its ``value`` along from the old group to the new.
    Only members that moved or are new meet ``values``, which has one row per ``key``."""
    moved = actions.where(F.col("before").isNull() | differs(F.col(f"before.{by}"), F.col(f"after.{by}")))
    worth = moved.join(values, key, "left").withColumn("_worth", F.coalesce(value, F.lit(0)))
    steps = F.array(F.when(F.col("before").isNotNull(), F.struct(F.col(f"before.{by}").alias(by), F.lit(-1).alias("step"))),
                    F.struct(F.col(f"after.{by}").alias(by), F.lit(1).alias("step")))
    each = worth.select("extracted_at", "_worth", F.explode(F.filter(steps, lambda s: s.isNotNull())).alias("_s"))
    return each.groupBy("extracted_at", F.col(f"_s.{by}").alias(by)).agg(
        F.sum("_s.step").alias("members"),
        F.sum(F.when(F.col("_s.step") > 0, F.col("_worth")).otherwise(-F.col("_worth"))).cast("decimal(38,4)").alias("total"))


def totals_after_batches(start: DataFrame, differences: DataFrame, stamps: Iterable[dt.datetime], by: str,
                         ws: Workspace) -> Iterator[DataFrame]:
    """The totals right after each batch of ``stamps``, in order, each written to ``ws``.

    ``start`` comes from ``member_totals``, ``differences`` from ``batch_differences``. A batch reads the
    totals before it and its own differences, nothing else; groups without members go."""
    totals = start
    for i, stamp in enumerate(stamps, 1):
        steps = differences.where(F.col("extracted_at") == ntz(stamp)).select(*start.columns)
        now = totals.unionByName(steps).groupBy(by).agg(
            F.sum("members").alias("members"), F.sum("total").cast("decimal(38,4)").alias("total"))
        totals = ws.stash(now.where("members > 0"), f"totals-{i}")
        yield totals.withColumn("extracted_at", ntz(stamp))
