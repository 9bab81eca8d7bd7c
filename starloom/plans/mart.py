"""Building the mart's tables from the sources, step by step.

``MartBuilder`` builds staging, each dimension, history and the fact on demand, writing every
finished table to its workspace so later steps scan files instead of re-running long plans.
Dimensions and the fact have only those columns staged that they read: full staging rows are
several times wider, and all of a mart's rows pass through staging.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from starloom import shop
from starloom.functions.calendar import calendar_over
from starloom.functions.cleanse import conform
from starloom.operators.change_log import append_changes, column_changes
from starloom.operators.dimensions import initial_history, load_dimension, plain_rows, upsert_dimension
from starloom.operators.fact import FACT_COLUMNS, build_fact
from starloom.operators.keys import next_key
from starloom.operators.scd import prepare_batches, scd2_apply
from starloom.operators.staging import flatten, nest, staged_members
from starloom.operators.workspace import Workspace
from starloom.sources import read_sources
from starloom.spec import DimSpec, Scd2Spec
from starloom.streaming.scd2_stream import keep_keys


# The dimensions with history and their change feeds. For each, a mart also keeps what a
# later refresh needs to place late change rows: the members as first loaded, the change
# rows merged so far, and the versions that readers do not see as they break a rule.
HISTORIES = {"dim_customers": (shop.CUSTOMER_HISTORY, shop.CUSTOMER_UPDATES),
             "dim_products": (shop.PRODUCT_HISTORY, shop.PRODUCT_UPDATES)}
FIRST, APPLIED, ASIDE = "first_{}", "applied_{}", "aside_{}"
# The dimensions that the fact looks up, in the order in which it takes them.
FACT_DIMENSIONS = ("dim_customers", "dim_products", "dim_shipments", "dim_invoice_payments")
# Where a mart lists the members that stand in its dimensions without data of their own.
PLACEHOLDERS = "placeholders"
PLACEHOLDER_SCHEMA = "dimension string, business_id bigint, surrogate_key bigint, items bigint, item_value decimal(29,4)"


class MartBuilder:
    """Lazily computed, written-once mart tables for one source folder.

    Work tables go to ``ws``, finished mart tables to ``out`` (the same place unless
    given). With ``base``, the tables of an earlier mart, its keys and history are
    carried on: new members are added, and change rows that it does not hold yet are merged
    in stamp order, late ones included."""

    def __init__(self, spark: SparkSession, source_dir: str, ws: Workspace | None = None,
                 sources: Mapping[str, DataFrame] | None = None, out: Workspace | None = None,
                 base: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self.ws = ws or Workspace.fresh(spark, "mart")
        self.out = out or self.ws
        self.base = base
        self._sources = sources

    @cached_property
    def sources(self) -> Mapping[str, DataFrame]:
        if self._sources is not None:
            return self._sources
        return read_sources(self.spark, self.source_dir, shop.ALL_SOURCES)

    @cached_property
    def ref_codes(self) -> DataFrame:
        return self.sources["ref_codes"].distinct()

    @property
    def _staging_sources(self) -> dict[str, DataFrame]:
        return {t.name: self.sources[t.name] for t in shop.STAGING_SOURCES}

    @cached_property
    def staging_items(self) -> DataFrame:
        """Nested staging with all columns, written once: one row per order item."""
        return self.ws.stash(nest(self._staging_sources, ws=self.ws), "staging_items")

    @cached_property
    def fact_items(self) -> DataFrame:
        """Nested staging in the columns that the fact reads, written once."""
        return self.ws.stash(nest(self._staging_sources, columns=FACT_COLUMNS, ws=self.ws), "fact_items")

    @property
    def staging(self) -> DataFrame:
        """Flat staging: every combination of shipments, invoices with payments, and payment methods."""
        return flatten(self.staging_items)

    @property
    def fact_staging(self) -> DataFrame:
        """Flat staging in the columns that the fact reads, without the payment methods, which it does not tell apart."""
        return flatten(self.fact_items)

    def keyed_staging(self, dims: Mapping[str, DataFrame]) -> DataFrame:
        """``fact_staging`` with the surrogate keys of the given dimensions. A load reads it once, so it is not written."""
        return flatten(nest(self._staging_sources, columns=FACT_COLUMNS, ws=self.ws, dims=dims))

    def fact_over(self, dims: Mapping[str, DataFrame], **kwargs) -> DataFrame:
        """The order fact with the keys of the given dimensions."""
        return build_fact(self.keyed_staging(dims), *[dims[name] for name in FACT_DIMENSIONS], ws=self.ws, **kwargs)

    def _members(self, spec: Scd2Spec) -> DataFrame:
        existing = None if self.base is None else self.base[spec.table.name]
        staged = staged_members(self._staging_sources, spec.source_columns)
        return self.ws.stash(initial_history(staged, spec, self.ws, existing), f"{spec.table.name}_initial")

    def _plain(self, spec: DimSpec, fills: dict[str, object] | None = None) -> DataFrame:
        name, staged = spec.table.name, staged_members(self._staging_sources, spec.source_columns.values())
        if self.base is None:
            rows = load_dimension(staged, spec, fills, self.ws)
        else:
            rows = upsert_dimension(self.base[name], plain_rows(staged, spec, fills), spec, self.ws)
        return self.out.stash(rows, name)

    def _first_versions(self, name: str) -> DataFrame:
        """The members of a dimension with history as they were first loaded."""
        members, bk = getattr(self, name), HISTORIES[name][0].business_key
        if self.base is None:
            return members
        added = members.join(self.base[name], bk, "left_anti")
        return self.base[FIRST.format(name)].join(added, bk, "left_anti").unionByName(added)

    def _applied(self, name: str, merged: bool) -> DataFrame:
        """The change rows in a dimension's history, with those of the sources if ``merged``."""
        feed = HISTORIES[name][1]
        rows = (self.spark.createDataFrame([], feed.schema) if self.base is None else self.base[APPLIED.format(name)])
        return rows.unionByName(self.sources[feed.name].select(*feed.names)).distinct() if merged else rows

    @cached_property
    def _touched(self) -> dict[str, DataFrame]:
        """Per dimension with history, the business keys that are new or have new change rows."""
        out = {}
        for name, (spec, feed) in HISTORIES.items():
            bk = spec.business_key
            rows = self.sources[feed.name].select(*feed.names).subtract(self.base[APPLIED.format(name)])
            added = getattr(self, name).join(self.base[name], bk, "left_anti")
            out[name] = self.ws.stash(rows.select(bk).unionByName(added.select(bk)).distinct(), f"{name}_touched")
        return out

    def _batches(self, name: str, label: str) -> DataFrame:
        """The prepared change rows to merge: all, or with ``base`` those of touched keys."""
        spec, feed = HISTORIES[name]
        rows = self.sources[feed.name]
        if self.base is not None:
            rows = self._applied(name, merged=True).join(self._touched[name], spec.business_key, "left_semi")
        return self.ws.stash(prepare_batches(rows, spec, self.ref_codes), label)

    @cached_property
    def dim_customers(self) -> DataFrame:
        return self._members(shop.CUSTOMER_HISTORY)

    @cached_property
    def dim_products(self) -> DataFrame:
        return self._members(shop.PRODUCT_HISTORY)

    @cached_property
    def dim_shipments(self) -> DataFrame:
        return self._plain(shop.SHIPMENT_DIM)

    @cached_property
    def dim_invoice_payments(self) -> DataFrame:
        return self._plain(shop.INVOICE_PAYMENT_DIM, {"payment_id": 0})

    @cached_property
    def dim_date(self) -> DataFrame:
        return self.out.stash(self.calendar, "dim_date")

    @property
    def calendar(self) -> DataFrame:
        return calendar_over(self.spark, self.sources["shop_orders"], "date_order_placed")

    @cached_property
    def customer_batches(self) -> DataFrame:
        return self._batches("dim_customers", "customer_batches")

    @cached_property
    def product_batches(self) -> DataFrame:
        return self._batches("dim_products", "product_batches")

    def _merge(self, dim: DataFrame, batches: DataFrame, spec, label: str) -> tuple[DataFrame, DataFrame]:
        if self.base is None:
            hist, actions = scd2_apply(dim, batches, spec, self.ws)
        else:
            name, bk = spec.table.name, spec.business_key
            touched = self._touched[name]
            first = self._first_versions(name).join(touched, bk, "left_semi")
            hist, actions = scd2_apply(first, batches, spec, self.ws)
            hist = keep_keys(self.ws.stash(hist, f"{name}_recomputed"), dim.join(touched, bk, "left_semi"), spec,
                             next_key(dim, spec.surrogate_key))
            hist = conform(dim.join(touched, bk, "left_anti"), spec.table).unionByName(hist)
        hist = self.out.stash(hist, f"dim_{label}s")
        actions = self.ws.stash(actions, f"{label}_actions")
        # the applied change batch is consumed: empty its staging table
        self.ws.truncate(f"{label}_batches", batches.schema)
        return hist, actions

    @cached_property
    def customer_merge(self) -> tuple[DataFrame, DataFrame]:
        return self._merge(self.dim_customers, self.customer_batches, shop.CUSTOMER_HISTORY, "customer")

    @cached_property
    def product_merge(self) -> tuple[DataFrame, DataFrame]:
        return self._merge(self.dim_products, self.product_batches, shop.PRODUCT_HISTORY, "product")

    @property
    def customer_history(self) -> DataFrame:
        return self.customer_merge[0]

    @property
    def product_history(self) -> DataFrame:
        return self.product_merge[0]

    def log_changes(self, root: str) -> None:
        """Add what the change batches altered in both histories to the log under ``root``."""
        customers = column_changes(self.customer_merge[1], shop.CUSTOMER_HISTORY, "customers")
        products = column_changes(self.product_merge[1], shop.PRODUCT_HISTORY, "products")
        append_changes(customers.unionByName(products), root)

    @cached_property
    def fact_orders(self) -> DataFrame:
        return self._fact(self.dim_customers, self.dim_products)

    @cached_property
    def fact_after_merges(self) -> DataFrame:
        return self._fact(self.customer_history, self.product_history)

    def _fact(self, customers: DataFrame, products: DataFrame) -> DataFrame:
        dims = dict(zip(FACT_DIMENSIONS, (customers, products, self.dim_shipments, self.dim_invoice_payments)))
        fact = self.fact_over(dims)
        # The numbered rows are in the work tables already; only a mart kept elsewhere needs its own copy.
        return fact if self.out is self.ws else self.out.stash(fact, "fact_orders")

    def initial_mart(self) -> dict[str, DataFrame]:
        """The mart from first loads only (no change batches applied)."""
        return {"dim_customers": self.dim_customers, "dim_products": self.dim_products,
                "dim_date": self.dim_date, "dim_shipments": self.dim_shipments,
                "dim_invoice_payments": self.dim_invoice_payments, "fact_orders": self.fact_orders}

    def merged_mart(self) -> dict[str, DataFrame]:
        """The mart with every change batch applied to the history-keeping dimensions."""
        return {"dim_customers": self.customer_history, "dim_products": self.product_history,
                "dim_date": self.dim_date, "dim_shipments": self.dim_shipments,
                "dim_invoice_payments": self.dim_invoice_payments, "fact_orders": self.fact_after_merges}

    def write_state(self, out: Workspace, merged: bool, aside: Mapping[str, DataFrame] | None = None) -> None:
        """Write to ``out`` what a later refresh needs besides the mart's tables.

        ``merged`` says whether the change rows of the sources are in the mart. ``aside``
        holds the versions left out of it. Members of which every version is left out
        count as missing, so that a later refresh loads them again."""
        for name, (spec, _) in HISTORIES.items():
            out.stash(self._first_versions(name), FIRST.format(name))
            out.stash(self._applied(name, merged), APPLIED.format(name))
            left_out = self.spark.createDataFrame([], spec.table.schema)
            if aside is not None:
                seen = self.spark.read.parquet(out.paths[name]).select(spec.business_key)
                left_out = aside[name].select(*spec.table.names).join(seen, spec.business_key, "left_semi")
            out.stash(conform(left_out, spec.table), ASIDE.format(name))

    def finished(self, mart: Mapping[str, DataFrame], merged: bool) -> dict[str, DataFrame]:
        """The tables of a mart, all of them written to ``out`` under their own names, with
        what a later refresh needs to go on from there (see ``write_state``)."""
        self.write_state(self.out, merged)
        return {name: df if name in self.out.paths else self.out.stash(df, name) for name, df in mart.items()}
