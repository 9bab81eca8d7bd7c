"""Denormalisation of the order-entry sources into staging.

Staging comes in two forms. The nested one has a row per order item, with all that hangs
off the item or its order in three arrays:

* ``shipped``: the existing shipments that hold the item,
* ``bills``: the invoices of its order, each with each of its payments,
* ``methods``: the stored payment methods of the order's customer.

The flat one has a row for every combination of their entries (56 columns); an empty
array counts as one entry of NULLs. It is derived from the nested one by ``flatten``,
which can expand some of the arrays only, so that a load that needs payments does not
read each of them once per shipment and payment method.

Most of a full staging row describes the customer, the product and the shipments. A load that
reads few columns has staging built of these alone (``nest`` with ``columns``), and one that
reads only what describes such a member gets it once, not once per order item (``staged_members``).
For the order fact, staging can carry the surrogate keys of the dimensions as well (``nest`` with ``dims``).
They are found where each member stands once, not for all the rows that name it.

Join plan: each array is built on its own key and joined as one row per key, so no join
multiplies rows. Item-level rows are shuffled by item and then by order. Code lists and
other small sides are broadcast by the optimizer from their statistics, and it splits
skewed keys (the guest-checkout customer, the gift-card product) at run time.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom import shop
from starloom.functions.cleanse import NOT_AVAILABLE, typed_lit
from starloom.functions.codes import resolve_codes
from starloom.operators.workspace import Workspace
from starloom.spec import CodeLookup


# Join key each source is deduplicated on. Hash-partitioning a table by the key
# of its next join satisfies both the de-duplication (which needs equal rows
# together) and that join, so the table is shuffled once instead of twice.
# Only keys with a bounded number of rows per value are listed: orders, customers and
# their payment methods are left to the optimizer because one customer (guest checkout)
# or none (NULL) can hold a large share, and only its own exchanges can be split when skewed.
DEDUPE_KEYS = {
    "order_items": "order_item_id",
    "invoices": "invoice_number",
    "shipments": "shipment_id",
    "shipment_items": "shipment_id",
}

# Staging columns that each array holds; all others belong to the item, its order or customer.
ARRAYS = {
    "shipped": ("shipment_id", "shipment_date", "shipment_tracking_number", "other_shipment_details",
                "shipment_order_item_id", "shipment_order_id", "shipment_item_id", "shipment_invoice_number"),
    "bills": ("invoice_date", "invoice_number", "invoice_order_id", "payment_id", "payment_amount", "payment_date",
              "rsc_invoice_status_code", "invoice_status_description"),
    "methods": ("payment_method_code", "payment_method_description", "customer_payment_id", "credit_card_number",
                "payment_method_details"),
}
ITEM_COLUMNS = tuple(n for n in shop.STAGING.names if not any(n in held for held in ARRAYS.values()))
# Surrogate keys that staging can carry: the dimension of each and the array that holds it, if any does.
KEYS = {"customer_key": ("dim_customers", None), "product_key": ("dim_products", None),
        "shipment_key": ("dim_shipments", "shipped"), "invoice_payment_key": ("dim_invoice_payments", "bills")}
# What stands for missing values.
FILLS = {"product_size": NOT_AVAILABLE, "payment_amount": 0, "payment_date": shop.NO_DATE}

SHIPMENT_NAMES = {"order_id": "shipment_order_id", "invoice_number": "shipment_invoice_number"}

# The columns that the sources are joined by.
LINKS = {
    "order_items": ("order_item_id", "order_id", "product_id"),
    "shop_orders": ("order_id", "customer_id"),
    "products": ("product_id",),
    "invoices": ("invoice_number", "order_id"),
    "payments": ("invoice_number",),
    "shipments": ("shipment_id",),
    "shipment_items": ("shipment_id", "order_item_id"),
    "customers": ("customer_id",),
    "customer_payment_methods": ("customer_id",),
    "ref_codes": ("code_set", "code", "description"),
}
# The staging columns that a source column gives, where they are not just the one of its name.
GIVES = {
    ("order_items", "order_item_status_code"): ("order_item_status_code", "order_item_status_description"),
    ("shop_orders", "order_status_code"): ("order_status_code", "order_status_description"),
    ("invoices", "invoice_status_code"): ("rsc_invoice_status_code", "invoice_status_description"),
    ("shipments", "order_id"): ("shipment_order_id",),
    ("shipments", "invoice_number"): ("shipment_invoice_number",),
    ("customer_payment_methods", "payment_method_code"): ("payment_method_code", "payment_method_description"),
}


def dedupe_sources(src: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Exact repeated rows count once."""
    out = {}
    for name, df in src.items():
        key = DEDUPE_KEYS.get(name)
        out[name] = (df.repartition(key) if key else df).distinct()
    return out


def _cut_to(src: Mapping[str, DataFrame], columns: Iterable[str]) -> dict[str, DataFrame]:
    """The sources with only what the given staging columns and the joins need of them."""
    wanted = set(columns)
    return {name: src[name].select(*[c for c in src[name].columns
                                     if c in links or wanted.intersection(GIVES.get((name, c), (c,)))])
            for name, links in LINKS.items()}


def _resolved(df: DataFrame, ref: DataFrame, *lookups: CodeLookup) -> DataFrame:
    """Code columns resolved, as far as ``df`` has them."""
    return resolve_codes(df, ref, [lookup for lookup in lookups if lookup.raw in df.columns])


def _gathered(rows: DataFrame, key: str, array: str, columns: Iterable[str]) -> DataFrame:
    """One row per ``_<array>_of``, the values of ``key``, with ``columns`` of its rows as an array."""
    return (rows.where(F.col(key).isNotNull()).groupBy(F.col(key).alias(f"_{array}_of"))
            .agg(F.collect_list(F.struct(*columns)).alias(array)))


def resolved_methods(methods: DataFrame, ref: DataFrame) -> DataFrame:
    """Stored payment methods with their codes resolved."""
    return _resolved(methods, ref, CodeLookup("payment_method_code", shop.PAYMENT_METHOD, "payment_method_code",
                                              "payment_method_description"))


def customers_with_methods(customers: DataFrame, methods: DataFrame, ref: DataFrame,
                           columns: Iterable[str] = ARRAYS["methods"]) -> DataFrame:
    """Each customer with an array of its stored payment methods."""
    held = _gathered(resolved_methods(methods, ref), "customer_id", "methods", columns)
    return customers.join(held, F.col("customer_id") == F.col("_methods_of"), "left").drop("_methods_of")


def bills(invoices: DataFrame, payments: DataFrame, ref: DataFrame) -> DataFrame:
    """Invoices with each of their payments."""
    i = invoices.withColumnRenamed("order_id", "invoice_order_id")
    p = payments.withColumnRenamed("invoice_number", "_p_invoice_number")
    joined = i.join(p, F.col("invoice_number") == F.col("_p_invoice_number"), "left").drop("_p_invoice_number")
    return _resolved(joined, ref, CodeLookup("invoice_status_code", shop.INVOICE_STATUS, "rsc_invoice_status_code",
                                             "invoice_status_description"))


def carried_shipments(links: DataFrame, shipments: DataFrame) -> DataFrame:
    """The existing shipments with each order item that they hold."""
    return links.join(shipments.withColumnsRenamed(SHIPMENT_NAMES), "shipment_id").withColumns({
        "shipment_item_id": F.col("shipment_id"), "shipment_order_item_id": F.col("order_item_id")})


def resolved_products(products: DataFrame, ref: DataFrame) -> DataFrame:
    """Products with their type codes resolved."""
    return _resolved(products, ref, CodeLookup("product_type_code", shop.PRODUCT_TYPE, "product_type_code"))


def with_key(members: DataFrame, dim: DataFrame, on: Mapping[str, Column], key: str) -> DataFrame:
    """``members`` with the dimension's ``key``, NULL where it has none. ``on`` gives the value to find for
    each column of its natural key; with history, the current version counts."""
    current = dim.where("is_current") if "is_current" in dim.columns else dim
    keys = current.select(F.col(key), *[F.col(c).alias(f"_of_{c}") for c in on])
    same = [value == F.col(f"_of_{c}") for c, value in on.items()]
    return members.join(keys, same, "left").drop(*[f"_of_{c}" for c in on])


def nest(src: Mapping[str, DataFrame], dedupe: bool = True, columns: Iterable[str] | None = None,
         ws: Workspace | None = None, dims: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Nested staging from the ten staging sources (by table name): one row per order item.

    With ``columns`` it holds those staging columns alone, and source rows that do not differ in them count once.
    With ``dims``, dimensions by table name, it also holds the surrogate key of each member."""
    wanted = set(shop.STAGING.names if columns is None else columns)
    arrays = {array: [c for c in held if c in wanted] for array, held in ARRAYS.items() if wanted.intersection(held)}
    s = dict(src) if columns is None else _cut_to(src, wanted)
    s = dedupe_sources(s) if dedupe else s
    keys = [k for k, (dim, _) in KEYS.items() if dim in (dims or {})]
    for key in keys:
        if KEYS[key][1] in arrays:
            arrays[KEYS[key][1]].append(key)

    def keyed(members: DataFrame, key: str, **on: Column) -> DataFrame:
        return with_key(members, dims[KEYS[key][0]], on, key) if key in keys else members

    ref, customers = s["ref_codes"], keyed(s["customers"], "customer_key", customer_id=F.col("customer_id"))
    products = keyed(s["products"], "product_key", product_id=F.col("product_id"))
    if "methods" in arrays:
        customers = customers_with_methods(customers, s["customer_payment_methods"], ref, arrays["methods"])
    # Joined from files, the customer with the most orders can be split over several tasks.
    customers = (ws or Workspace.fresh(ref.sparkSession, "staging")).stash(customers, "staged_customers")
    orders = _resolved(s["shop_orders"], ref, CodeLookup("order_status_code", shop.ORDER_STATUS, "order_status_code",
                                                         "order_status_description"))
    orders = orders.withColumnsRenamed({"order_id": "_o_order_id", "customer_id": "_o_customer_id"})
    orders = orders.join(customers, F.col("_o_customer_id") == F.col("customer_id"), "left")
    if "bills" in arrays:
        paid = keyed(bills(s["invoices"], s["payments"], ref), "invoice_payment_key", invoice_number=F.col("invoice_number"),
                     payment_id=F.coalesce("payment_id", F.lit(0).cast("long")))
        billed = _gathered(paid, "invoice_order_id", "bills", arrays["bills"])
        orders = orders.join(billed, F.col("_o_order_id") == F.col("_bills_of"), "left")
    items = s["order_items"].withColumnRenamed("product_id", "_i_product_id")
    if "shipped" in arrays:
        shipments = keyed(s["shipments"], "shipment_key", shipment_id=F.col("shipment_id"))
        carried = _gathered(carried_shipments(s["shipment_items"], shipments), "order_item_id", "shipped", arrays["shipped"])
        items = items.join(carried, F.col("order_item_id") == F.col("_shipped_of"), "left")
    items = items.join(products, F.col("_i_product_id") == F.col("product_id"), "left")
    items = _resolved(items, ref,
                      CodeLookup("product_type_code", shop.PRODUCT_TYPE, "product_type_code"),
                      CodeLookup("order_item_status_code", shop.ORDER_ITEM_STATUS, "order_item_status_code",
                                 "order_item_status_description"))
    joined = items.join(orders, F.col("order_id") == F.col("_o_order_id"), "left")
    return joined.select(*[_filled(n).alias(n) for n in ITEM_COLUMNS if n in wanted],
                         *[k for k in keys if KEYS[k][1] is None], *arrays)


def _filled(column: str, source: str | None = None) -> Column:
    value = F.col(source or column)
    return F.coalesce(value, typed_lit(FILLS[column], shop.STAGING.column(column).dtype)) if column in FILLS else value


def _as_declared(rows: DataFrame, source: Mapping[str, str]) -> DataFrame:
    """Staging columns in their order and types, then surrogate keys, each from the named column of ``rows``."""
    return rows.select(*[_filled(n, source[n]).cast(t).alias(n) for n, t in shop.STAGING_COLUMNS if n in source],
                       *[F.col(source[k]).alias(k) for k in KEYS if k in source])


def flatten(nested: DataFrame, arrays: Iterable[str] | None = None) -> DataFrame:
    """Flat staging rows: one for every combination of the entries of ``arrays``.

    By default all that ``nested`` has are expanded, in full staging to the 56 columns;
    otherwise the columns of the others are left out."""
    arrays = [a for a in ARRAYS if a in nested.columns] if arrays is None else list(arrays)
    items = [n for n in (*ITEM_COLUMNS, *KEYS) if n in nested.columns]
    fields = {n: f"{a}.{n}" for a in arrays for n in nested.schema[a].dataType.elementType.names}
    rows = nested.select(*items, *arrays)
    for array in arrays:
        rows = rows.withColumn(array, F.explode_outer(array))
    return _as_declared(rows, dict(zip(items, items)) | fields)


def staged_members(src: Mapping[str, DataFrame], columns: Iterable[str]) -> DataFrame:
    """The flat staging rows in ``columns``, in no certain number of copies.

    Columns that describe customers with their payment methods, products, shipments or invoices
    with their payments are read from these, for the members that some order item leads to."""
    columns = list(columns)
    s, wanted = _cut_to(src, columns), set(columns)
    ref, items = s["ref_codes"].distinct(), src["order_items"]

    def ordered(column: str) -> DataFrame:
        """Orders that have items."""
        return s["shop_orders"].join(items.select("order_id").distinct(), "order_id", "left_semi").select(column).distinct()

    if wanted <= {*shop.CUSTOMERS.names, *ARRAYS["methods"]}:
        rows = s["customers"].join(ordered("customer_id"), "customer_id", "left_semi")
        if wanted.intersection(ARRAYS["methods"]):
            methods = resolved_methods(s["customer_payment_methods"], ref).withColumnRenamed("customer_id", "_methods_of")
            rows = rows.join(methods, F.col("customer_id") == F.col("_methods_of"), "left")
    elif wanted <= set(shop.PRODUCTS.names):
        rows = resolved_products(s["products"], ref).join(items.select("product_id").distinct(), "product_id", "left_semi")
    elif wanted <= {SHIPMENT_NAMES.get(c, c) for c in shop.SHIPMENTS.names}:
        held = s["shipment_items"].join(items.select("order_item_id"), "order_item_id", "left_semi").select("shipment_id").distinct()
        rows = s["shipments"].withColumnsRenamed(SHIPMENT_NAMES).join(held, "shipment_id", "left_semi")
    elif wanted <= set(ARRAYS["bills"]):
        placed = ordered("order_id").withColumnRenamed("order_id", "invoice_order_id")
        billed = s["invoices"].join(placed, F.col("order_id") == F.col("invoice_order_id"), "left_semi")
        rows = bills(billed, s["payments"], ref)
    else:
        return flatten(nest(src, columns=columns))
    return _as_declared(rows, {n: n for n in columns})


def rows_with(nested: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Flat staging rows with only those arrays expanded that hold one of ``columns``."""
    wanted = set(columns)
    return flatten(nested, [array for array, held in ARRAYS.items() if wanted.intersection(held)])


def denormalize(src: dict[str, DataFrame], dedupe: bool = True) -> DataFrame:
    """The flat staging rows from the ten staging sources (by table name)."""
    return flatten(nest(src, dedupe))
