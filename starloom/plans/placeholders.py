"""Placeholders for customers and products that sales name but no source describes.

Without a row in its dimension, such a member leaves its sales without a key, and they drop
out of every report that joins the dimension. A placeholder stands in until data arrive: one
current version, marked by ``MARK`` in the name column and listed in the mart's table
``placeholders``. A later refresh keeps its key: for the placeholder while nothing is known,
and for the member's current version once its data have come.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import shop
from starloom.functions.cleanse import NOT_AVAILABLE, apply_defaults, conform, ntz, typed_lit
from starloom.operators.keys import assign_keys, next_key
from starloom.operators.workspace import Workspace
from starloom.plans.mart import HISTORIES, PLACEHOLDERS, PLACEHOLDER_SCHEMA, MartBuilder
from starloom.plans.quality import new_mart, publish_if_clean
from starloom.plans.refresh import MERGED, published_placeholders, published_tables
from starloom.session import new_run_dir
from starloom.sources.sinks import latest_snapshot
from starloom.spec import Scd2Spec

MARK = "Not described yet"
# Per dimension: the source that describes its members, the column that shows the mark, and
# the source and column by which a fact row names its member.
NAMED = {"dim_customers": ("customers", "last_name", "shop_orders", "order_id"),
         "dim_products": ("products", "product_name", "order_items", "order_item_id")}


def missing_members(src: Mapping[str, DataFrame], name: str, history: DataFrame) -> DataFrame:
    """Members that order items name and ``history`` lacks: business_id, items and item_value.

    Each order item counts once, however often its row or its order's row is repeated."""
    bk = HISTORIES[name][0].business_key
    items = src["order_items"].select("order_item_id", "order_id", "product_id", "order_item_price")
    if name == "dim_customers":
        items = items.join(src["shop_orders"].select("order_id", "customer_id").distinct(), "order_id")
    unknown = items.where(F.col(bk).isNotNull()).join(history.select(bk).distinct(), bk, "left_anti")
    once = unknown.groupBy(F.col(bk).alias("business_id"), "order_item_id").agg(F.max("order_item_price").alias("price"))
    return once.groupBy("business_id").agg(
        F.count("*").alias("items"), F.coalesce(F.sum("price"), F.lit(0)).cast("decimal(29,4)").alias("item_value"))


def placeholder_versions(keyed: DataFrame, spec: Scd2Spec, shown: str) -> DataFrame:
    """One current version per row of ``keyed`` (business_id, surrogate_key) that breaks no declared rule."""
    filled = {c.name: typed_lit(NOT_AVAILABLE if c.dtype == shop.STR else 0, c.dtype) for c in spec.table.columns
              if c.required and c.name in spec.attributes}
    rows = keyed.select(F.col("business_id").alias(spec.business_key), F.col("surrogate_key").alias(spec.surrogate_key)).withColumns(
        filled | {shown: F.lit(MARK), spec.current_flag: F.lit(True), spec.end_date: ntz(spec.open_end)})
    return apply_defaults(rows, spec.table)


def take_over_keys(history: DataFrame, spec: Scd2Spec, earlier: DataFrame, before: DataFrame) -> DataFrame:
    """``history`` with the keys of ``earlier`` placeholders on the current versions of members described since.

    Versions new since ``before`` were numbered as if there were no placeholders, so they
    move above the placeholders' keys first."""
    key = spec.surrogate_key
    first_new = next_key(before, key)
    shift = max(next_key(earlier, "surrogate_key") - first_new, 0)
    taken = earlier.select(F.col("business_id").alias("_id"), F.col("surrogate_key").alias("_taken"))
    moved = F.when(F.col(key) >= first_new, F.col(key) + shift).otherwise(F.col(key))
    joined = history.join(taken, (F.col(spec.business_key) == F.col("_id")) & F.col(spec.current_flag), "left")
    return conform(joined.withColumn(key, F.coalesce("_taken", moved)), spec.table)


def key_unstaged_members(fact: DataFrame, src: Mapping[str, DataFrame], dims: Mapping[str, DataFrame]) -> DataFrame:
    """Fill the keys of members that have a version but no row in their source.

    Staging does not carry the ids of such members, so their fact rows are found by the
    order or order item that names them. Only rows without a key are joined."""
    columns = fact.columns
    for name, (source, _, naming, by) in NAMED.items():
        spec = HISTORIES[name][0]
        bk, key = spec.business_key, spec.surrogate_key
        unstaged = dims[name].where(spec.current_flag).join(src[source].select(bk), bk, "left_anti").select(bk, F.col(key).alias("_found"))
        found = src[naming].select(by, bk).join(unstaged, bk).groupBy(by).agg(F.min("_found").alias("_found"))
        filled = fact.where(F.col(key).isNull()).join(found, by, "left").withColumn(key, F.col("_found"))
        fact = fact.where(F.col(key).isNotNull()).unionByName(filled.select(*columns))
    return fact


def refresh_with_placeholders(spark: SparkSession, source_dir: str, mart_root: str,
                              sources: Mapping[str, DataFrame] | None = None) -> tuple[DataFrame, DataFrame]:
    """Refresh the mart so that every sale that names a customer or product finds it.

    A published mart is carried on with its keys and history; without one, this is a first
    load. The mart is published when it passes the five checks. Returns the gate rows and
    one row per placeholder: dimension, business_id, surrogate_key, items, item_value."""
    base, earlier = None, spark.createDataFrame([], PLACEHOLDER_SCHEMA)
    if latest_snapshot(spark, mart_root):
        base, earlier = published_tables(spark, mart_root), published_placeholders(spark, mart_root)
    m = new_mart(spark, source_dir, mart_root, base=base, sources=sources)
    whole = MartBuilder(spark, source_dir, m.ws, sources=sources, base=base)
    dims, listed = {}, None
    for name, history in MERGED.items():
        dims[name], standing = _with_placeholders(whole, name, getattr(whole, history), earlier.where(F.col("dimension") == name), m.out)
        listed = standing if listed is None else listed.unionByName(standing)
    listed = m.out.stash(listed, PLACEHOLDERS)
    dims |= {name: m.out.stash(getattr(whole, name), name) for name in ("dim_date", "dim_shipments", "dim_invoice_payments")}
    fact = whole.fact_over(dims)
    mart = dims | {"fact_orders": m.out.stash(key_unstaged_members(fact, whole.sources, dims), "fact_orders")}
    whole.write_state(m.out, merged=True)
    gate = publish_if_clean(m, mart, mart_root, merged=whole)
    m.ws.drop()
    return gate, listed


def _with_placeholders(m: MartBuilder, name: str, history: DataFrame, earlier: DataFrame, out: Workspace) -> tuple[DataFrame, DataFrame]:
    """The dimension with its placeholders, written to ``out``, and the list of them."""
    spec = HISTORIES[name][0]
    if m.base is not None:
        history = m.ws.stash(take_over_keys(history, spec, earlier, m.base[name]), f"{name}_taken_over")
    missing = m.ws.stash(missing_members(m.sources, name, history), f"{name}_missing")
    known = earlier.select("business_id", "surrogate_key")
    start = max(next_key(history, spec.surrogate_key), next_key(known, "surrogate_key"))
    added = assign_keys(missing.join(known, "business_id", "left_anti"), "surrogate_key", ["business_id"], start, m.ws)
    standing = missing.join(known, "business_id").unionByName(added).withColumn("dimension", F.lit(name))
    standing = m.ws.stash(standing, f"{name}_placeholders")
    whole = conform(history, spec.table).unionByName(placeholder_versions(standing, spec, NAMED[name][1]))
    return out.stash(whole, name), standing.select("dimension", "business_id", "surrogate_key", "items", "item_value")


# ---------------------------------------------------------------- jobs


def mart_placeholder_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers and products that only sales know, with the order items that name them and their value."""
    listed = refresh_with_placeholders(spark, source_dir, new_run_dir(spark, "mart-root"))[1]
    return listed.select(F.regexp_replace("dimension", "^dim_", "").alias("dimension"), "business_id", "items", "item_value")


MART_PLACEHOLDER_MEMBERS_SQL = """
WITH items AS (
    SELECT order_item_id, any_value(order_id) AS order_id, any_value(product_id) AS product_id,
           max(order_item_price) AS price
    FROM order_items GROUP BY order_item_id),
named AS (
    SELECT DISTINCT 'customers' AS dimension, o.customer_id AS business_id, i.order_item_id, i.price
    FROM items i JOIN shop_orders o USING (order_id)
    WHERE o.customer_id NOT IN (SELECT customer_id FROM customers UNION SELECT customer_id FROM customer_updates)
    UNION ALL
    SELECT 'products', product_id, order_item_id, price FROM items
    WHERE product_id NOT IN (SELECT product_id FROM products UNION SELECT product_id FROM product_updates))
SELECT dimension, business_id, count(*) AS items, CAST(coalesce(sum(price), 0) AS DECIMAL(29, 4)) AS item_value
FROM named GROUP BY dimension, business_id
"""
