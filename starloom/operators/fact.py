"""The order fact, with current dimension keys or those valid at order time."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom import shop
from starloom.functions.calendar import date_key
from starloom.operators.as_of import as_of_lookup
from starloom.operators.keys import assign_keys, lookup_key
from starloom.operators.staging import KEYS
from starloom.operators.workspace import Workspace

# Staging columns the fact copies besides its grain and natural keys.
FACT_MEASURES = ("order_id", "order_item_quantity", "order_item_price", "payment_amount", "order_details",
                 "date_order_placed", "payment_date", "shipment_date", "invoice_date")
# All staging columns that the fact reads.
FACT_COLUMNS = tuple(dict.fromkeys([*shop.FACT_GRAIN, "customer_id", "product_id", *FACT_MEASURES]))


def _grain_rows(staging: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    return staging.select(*dict.fromkeys([*FACT_COLUMNS, *extra]), *[k for k in KEYS if k in staging.columns])


def fact_grain(staging: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """One row per distinct (order item, shipment, invoice, payment) of staging.

    Stored payment methods only repeat rows at this grain, so ``distinct`` over
    the grain and the columns it determines removes them."""
    return _grain_rows(staging, extra).distinct()


def numbered_grain(staging: DataFrame, ws: Workspace | None = None, first_key: int = 0) -> DataFrame:
    """The fact's grain rows with ``fact_key`` from ``first_key`` on, in grain order.

    Rows are numbered before the lookups: every lookup is a left join to a table
    unique on its key, so it keeps the rows, and numbering reads the grain alone."""
    return assign_keys(_grain_rows(staging), "fact_key", list(shop.FACT_GRAIN), first_key, ws, distinct=True)


def key_of(rows: DataFrame, dim: DataFrame, on: dict[str, str], key: str) -> DataFrame:
    """(fact_key, ``key``): the dimension's key for each of the numbered rows."""
    return lookup_key(rows.select("fact_key", *on), dim, on, key).select("fact_key", key)


def with_found(rows: DataFrame, found: Iterable[DataFrame]) -> DataFrame:
    """Numbered rows with what was found for each fact_key. The rows are shuffled once for all
    lookups, which shuffle only the columns they need."""
    return reduce(lambda joined, one: joined.join(one, "fact_key"), found, rows)


def other_keys(rows: DataFrame, shipments: DataFrame, invoice_payments: DataFrame) -> list[DataFrame]:
    """The keys of the dimensions without history, each by fact_key, as far as the rows lack them."""
    named = rows.withColumn("_payment_or_0", F.coalesce(F.col("payment_id"), F.lit(0).cast("long")))
    return [key_of(named, dim, on, key) for dim, on, key in (
        (shipments, {"shipment_id": "shipment_id"}, "shipment_key"),
        (invoice_payments, {"invoice_number": "invoice_number", "_payment_or_0": "payment_id"}, "invoice_payment_key"))
        if key not in rows.columns]


def _fact_columns() -> list[Column]:
    dated = {"date_key": date_key(F.to_date(F.col("date_order_placed")))}
    return [dated.get(c.name, F.col(c.name)).cast(c.dtype).alias(c.name) for c in shop.FACT_ORDERS.columns]


def build_fact(staging: DataFrame, customers: DataFrame, products: DataFrame, shipments: DataFrame,
               invoice_payments: DataFrame, ws: Workspace | None = None, keep_grain: bool = False,
               first_key: int = 0) -> DataFrame:
    """The order fact: dimension keys by natural key (current versions for the
    history-keeping dimensions) and date key of the order date. Keys that staging
    carries are taken from there; the others are looked up for every row. ``keep_grain`` adds
    the grain columns that the fact itself leaves to its dimensions."""
    rows = numbered_grain(staging, ws, first_key)
    current = [key_of(rows, dim.where("is_current"), {member: member}, key) for dim, member, key in (
        (customers, "customer_id", "customer_key"), (products, "product_id", "product_key")) if key not in rows.columns]
    keyed = with_found(rows, [*current, *other_keys(rows, shipments, invoice_payments)])
    grain = [c for c in shop.FACT_GRAIN if keep_grain and c not in shop.FACT_ORDERS.names]
    return keyed.select(*_fact_columns(), *grain)


def build_fact_as_of(staging: DataFrame, customers: DataFrame, products: DataFrame, shipments: DataFrame,
                     invoice_payments: DataFrame) -> DataFrame:
    """The order fact with the customer and product versions valid when the order was placed.

    After the fact's columns come its grain, the natural keys, and the end dates of
    the versions found."""
    rows = numbered_grain(staging)
    found = other_keys(rows, shipments, invoice_payments)
    for label, history, spec in (("customer", customers, shop.CUSTOMER_HISTORY), ("product", products, shop.PRODUCT_HISTORY)):
        versions = as_of_lookup(rows.select("fact_key", spec.business_key, "date_order_placed"), "date_order_placed", history, spec,
                                [f"{label}_key", "end_date"])
        found.append(versions.select("fact_key", f"{label}_key", F.col("end_date").alias(f"{label}_end_date")))
    return with_found(rows, found).select(
        *_fact_columns(), "shipment_id", "invoice_number", "payment_id", "customer_id", "customer_end_date",
        "product_id", "product_end_date")
