"""Analytic reports over the sources and the mart. Each job takes
``(spark, source_dir)``.

Reports count every order item once, however many invoices, shipments,
payments or stored payment methods it fans out to in staging: they aggregate
items per order first (a map-side combined group-by on the largest table) and
join the much smaller per-order results, instead of summing fanned-out rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom import shop
from starloom.functions.calendar import is_weekend
from starloom.functions.codes import resolve_codes
from starloom.operators.fact import fact_grain
from starloom.operators.scores import add_scores
from starloom.plans.loads import SOURCE_CTES, STAGING_CTE, _with
from starloom.operators.workspace import Workspace
from starloom.plans.mart import MartBuilder
from starloom.spec import CodeLookup

MONEY_SUM = "decimal(29,4)"


def _src(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return MartBuilder(spark, source_dir).sources


def distinct_items(src: dict[str, DataFrame]) -> DataFrame:
    return src["order_items"].distinct()


def items_per_order(items: DataFrame) -> DataFrame:
    """Per order: distinct items and their summed price (NULL prices ignored)."""
    return items.groupBy("order_id").agg(F.count_distinct("order_item_id").alias("items"),
                                         F.sum("order_item_price").alias("item_value"))


def dated_orders(src: dict[str, DataFrame]) -> DataFrame:
    return src["shop_orders"].distinct().where(F.col("date_order_placed").isNotNull())


def month_start(ts: str) -> F.Column:
    return F.trunc(F.to_date(F.col(ts)), "month")


def _zero(c: str) -> F.Column:
    return F.coalesce(F.col(c), F.lit(0)).cast(MONEY_SUM).alias(c)


def revenue_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, distinct items and item value per month of order placement."""
    src = _src(spark, source_dir)
    orders = dated_orders(src).select("order_id", month_start("date_order_placed").alias("month_start"))
    per_order = items_per_order(distinct_items(src))
    joined = orders.join(per_order, "order_id", "left")
    return joined.groupBy("month_start").agg(
        F.count(F.lit(1)).alias("orders"), F.coalesce(F.sum("items"), F.lit(0)).cast("long").alias("items"),
        F.coalesce(F.sum("item_value"), F.lit(0)).cast(MONEY_SUM).alias("item_value"))


def star_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Item value and quantity by order month, product type and customer country."""
    src = _src(spark, source_dir)
    ref = src["ref_codes"].distinct()
    items = distinct_items(src).select("order_item_id", "order_id", "product_id", "order_item_quantity",
                                       "order_item_price")
    orders = dated_orders(src).select("order_id", "customer_id", "date_order_placed")
    products = resolve_codes(src["products"].distinct().select("product_id", "product_type_code"), ref,
                             [CodeLookup("product_type_code", shop.PRODUCT_TYPE, "product_type_code")])
    customers = src["customers"].distinct().select("customer_id", "country")
    rows = (items.join(orders, "order_id", "inner")
            .join(products, "product_id", "left")
            .join(customers, "customer_id", "left"))
    return rows.groupBy(F.year("date_order_placed").alias("year"), F.month("date_order_placed").alias("month"),
                        "product_type_code", "country").agg(
        F.count_distinct("order_item_id").alias("items"),
        F.sum("order_item_quantity").cast("long").alias("quantity"),
        F.sum("order_item_price").cast(MONEY_SUM).alias("item_value"))


def top_products_by_revenue(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest item value (ties: smaller id first)."""
    src = _src(spark, source_dir)
    products = src["products"].distinct().select("product_id", "product_name")
    totals = (distinct_items(src).groupBy("product_id")
              .agg(F.sum("order_item_price").cast(MONEY_SUM).alias("item_value"),
                   F.count_distinct("order_item_id").alias("items"))
              .where(F.col("item_value").isNotNull())
              .join(products.select("product_id"), "product_id", "left_semi"))
    # top-k: each partition keeps its best k, then one small merge
    top = totals.orderBy(F.col("item_value").desc(), F.col("product_id").asc()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("item_value").desc(), F.col("product_id").asc())).cast("int"))
    return ranked.join(products, "product_id", "left").select("rank", "product_id", "product_name",
                                                              "item_value", "items")


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of products that orders hold both of, and how much more often than chance.

    Each order is paired with itself only; pairs are counted before they are shuffled
    on, and a lift of 1 means chance."""
    held = (_src(spark, source_dir)["order_items"].where("order_id IS NOT NULL AND product_id IS NOT NULL")
            .select("order_id", "product_id").distinct())
    held = Workspace.fresh(spark, "baskets").stash(held, "held")
    other = held.select("order_id", F.col("product_id").alias("other_product_id"))
    both = held.join(other, "order_id").where("product_id < other_product_id").groupBy(
        "product_id", "other_product_id").agg(F.count(F.lit(1)).alias("orders_both"))
    orders = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders_product"))
    others = orders.select(F.col("product_id").alias("other_product_id"), F.col("orders_product").alias("orders_other"))
    all_orders = held.select(F.count_distinct("order_id")).first()[0]
    lift = F.col("orders_both") * F.lit(float(all_orders)) / (F.col("orders_product") * F.col("orders_other"))
    return both.join(orders, "product_id").join(others, "other_product_id").select(
        "product_id", "other_product_id", "orders_both", "orders_product", "orders_other", lift.alias("lift"))


def customer_order_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per ordering customer: orders, items, item value, first and last order time."""
    src = _src(spark, source_dir)
    orders = src["shop_orders"].distinct().where(F.col("customer_id").isNotNull())
    per_order = items_per_order(distinct_items(src))
    joined = orders.join(per_order, "order_id", "left")
    return joined.groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.coalesce(F.sum("items"), F.lit(0)).cast("long").alias("items"),
        F.coalesce(F.sum("item_value"), F.lit(0)).cast(MONEY_SUM).alias("item_value"),
        F.min("date_order_placed").alias("first_order_at"), F.max("date_order_placed").alias("last_order_at"))


def customer_rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers scored from 1 to 5 by how recently, how often and for how much they ordered."""
    src = _src(spark, source_dir)
    per_order = items_per_order(distinct_items(src)).select("order_id", "item_value")
    customers = dated_orders(src).where("customer_id IS NOT NULL").join(per_order, "order_id", "left").groupBy("customer_id").agg(
        F.max("date_order_placed").alias("last_order_at"), F.count_distinct("order_id").alias("orders"),
        F.coalesce(F.sum("item_value"), F.lit(0)).cast(MONEY_SUM).alias("item_value"))
    return add_scores(customers, {"last_order_at": "recency_score", "orders": "frequency_score", "item_value": "monetary_score"})


def order_milestones(spark: SparkSession, source_dir: str) -> DataFrame:
    """When each order was placed, invoiced, paid in full, first shipped and shipped in full.

    Payments are added up in time order within their order; the first moment that covers
    the order's item value counts, whatever is refunded later."""
    src = _src(spark, source_dir)
    items = distinct_items(src)
    worth = items_per_order(items).select("order_id", "item_value")
    invoices = src["invoices"].distinct()
    invoiced = invoices.groupBy("order_id").agg(F.min("invoice_date").alias("invoiced_at"))
    paid = (src["payments"].distinct().where("payment_date IS NOT NULL AND payment_amount IS NOT NULL")
            .join(invoices.select("invoice_number", "order_id").distinct(), "invoice_number")
            .groupBy("order_id", "payment_date").agg(F.sum("payment_amount").alias("amount")))
    so_far = F.sum("amount").over(Window.partitionBy("order_id").orderBy("payment_date"))
    in_full = (paid.withColumn("so_far", so_far).join(worth, "order_id", "left")
               .where(F.col("so_far") >= F.coalesce("item_value", F.lit(0)))
               .groupBy("order_id").agg(F.min("payment_date").alias("paid_in_full_at")))
    dated = src["shipments"].where("shipment_date IS NOT NULL").select("shipment_id", "shipment_date")
    sent = src["shipment_items"].join(dated, "shipment_id").groupBy("order_item_id").agg(F.min("shipment_date").alias("sent_at"))
    shipped = (items.select("order_id", "order_item_id").distinct().join(sent, "order_item_id", "left").groupBy("order_id").agg(
        F.min("sent_at").alias("first_shipped_at"),
        F.when(F.count("*") == F.count("sent_at"), F.max("sent_at")).alias("shipped_in_full_at")))
    out = src["shop_orders"].distinct().select("order_id", F.col("date_order_placed").alias("placed_at"))
    for part in (invoiced, in_full, shipped):
        out = out.join(part, "order_id", "left")
    return out


def invoice_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per invoice: its order's item value, the amount paid, and the balance."""
    src = _src(spark, source_dir)
    invoices = src["invoices"].distinct().select("invoice_number", "order_id")
    per_order = items_per_order(distinct_items(src)).select("order_id", "item_value")
    paid = src["payments"].distinct().groupBy("invoice_number").agg(F.sum("payment_amount").alias("paid"))
    out = invoices.join(per_order, "order_id", "left").join(paid, "invoice_number", "left")
    return out.select("invoice_number", "order_id", _zero("item_value").alias("order_value"), _zero("paid"),
                      ).withColumn("balance", (F.col("order_value") - F.col("paid")).cast("decimal(30,4)"))


def unpaid_invoices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoices no payment row names."""
    src = _src(spark, source_dir)
    paid = src["payments"].select("invoice_number").where(F.col("invoice_number").isNotNull()).distinct()
    return (src["invoices"].distinct().join(paid, "invoice_number", "left_anti")
            .select("invoice_number", "order_id", "invoice_status_code", "invoice_date"))


def shipment_delay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar days from order placement to shipment."""
    src = _src(spark, source_dir)
    ships = src["shipments"].distinct().where(F.col("shipment_date").isNotNull()).select(
        "shipment_id", "order_id", "shipment_date")
    orders = dated_orders(src).select("order_id", "date_order_placed")
    return ships.join(orders, "order_id", "inner").select(
        "shipment_id", "order_id",
        F.datediff(F.to_date("shipment_date"), F.to_date("date_order_placed")).cast("int").alias("delay_days"))


def payment_delay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar days from invoice to payment."""
    src = _src(spark, source_dir)
    pays = src["payments"].distinct().where(F.col("payment_date").isNotNull()).select(
        "payment_id", "invoice_number", "payment_date")
    inv = src["invoices"].distinct().where(F.col("invoice_date").isNotNull()).select(
        "invoice_number", "invoice_date")
    return pays.join(inv, "invoice_number", "inner").select(
        "payment_id", "invoice_number",
        F.datediff(F.to_date("payment_date"), F.to_date("invoice_date")).cast("int").alias("delay_days"))


def fulfilment_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of items some existing shipment carries, per month of order placement."""
    src = _src(spark, source_dir)
    orders = dated_orders(src).select("order_id", month_start("date_order_placed").alias("month_start"))
    shipped = (src["shipment_items"].join(src["shipments"].select("shipment_id"), "shipment_id", "left_semi")
               .select("order_item_id").distinct().withColumn("_shipped", F.lit(True)))
    items = distinct_items(src).select("order_item_id", "order_id").join(orders, "order_id", "inner")
    flagged = items.join(shipped, "order_item_id", "left")
    out = flagged.groupBy("month_start").agg(
        F.count_distinct("order_item_id").alias("items"),
        F.count_distinct(F.when(F.col("_shipped"), F.col("order_item_id"))).alias("shipped_items"))
    return out.withColumn("shipped_share", F.col("shipped_items").cast("double") / F.col("items").cast("double"))


def order_status_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and item value per resolved order status (NULL included)."""
    src = _src(spark, source_dir)
    ref = src["ref_codes"].distinct()
    orders = resolve_codes(src["shop_orders"].distinct().select("order_id", "order_status_code"), ref,
                           [CodeLookup("order_status_code", shop.ORDER_STATUS, "order_status_code",
                                       "order_status_description")])
    per_order = items_per_order(distinct_items(src)).select("order_id", "item_value")
    joined = orders.join(per_order, "order_id", "left")
    return joined.groupBy("order_status_code", "order_status_description").agg(
        F.count(F.lit(1)).alias("orders"), F.coalesce(F.sum("item_value"), F.lit(0)).cast(MONEY_SUM).alias("item_value"))


def weekend_sales_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Item value of weekend against weekday orders, per year."""
    src = _src(spark, source_dir)
    orders = dated_orders(src).select("order_id", "date_order_placed")
    items = distinct_items(src).select("order_item_id", "order_id", "order_item_price")
    rows = items.join(orders, "order_id", "inner").withColumn(
        "_weekend", is_weekend(F.to_date("date_order_placed")))
    out = rows.groupBy(F.year("date_order_placed").alias("year")).agg(
        F.coalesce(F.sum(F.when(F.col("_weekend"), F.col("order_item_price"))), F.lit(0)).cast(MONEY_SUM)
        .alias("weekend_value"),
        F.coalesce(F.sum(F.when(~F.col("_weekend"), F.col("order_item_price"))), F.lit(0)).cast(MONEY_SUM)
        .alias("weekday_value"))
    total = F.col("weekend_value") + F.col("weekday_value")
    return out.withColumn("weekend_share", F.when(
        total != 0, F.col("weekend_value").cast("double") / total.cast("double")))


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers active each month after their first-order month, by cohort."""
    src = _src(spark, source_dir)
    active = (dated_orders(src).where(F.col("customer_id").isNotNull())
              .select("customer_id", month_start("date_order_placed").alias("m")).distinct())
    first = active.groupBy("customer_id").agg(F.min("m").alias("cohort_month"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    months = (F.year("m") * 12 + F.month("m")) - (F.year("cohort_month") * 12 + F.month("cohort_month"))
    per = (active.join(first, "customer_id").groupBy("cohort_month", months.cast("int").alias("months_since"))
           .agg(F.count(F.lit(1)).alias("customers")))
    return per.join(sizes, "cohort_month").select("cohort_month", "months_since", "customers",
                                                  F.col("cohort_size").cast("long"))


def payment_method_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored methods and customers per resolved payment method (NULL included)."""
    src = _src(spark, source_dir)
    ref = src["ref_codes"].distinct()
    methods = resolve_codes(src["customer_payment_methods"].distinct(), ref,
                            [CodeLookup("payment_method_code", shop.PAYMENT_METHOD, "payment_method_code",
                                        "payment_method_description")])
    return methods.groupBy("payment_method_code", "payment_method_description").agg(
        F.count_distinct("customer_payment_id").alias("stored_methods"),
        F.count_distinct("customer_id").alias("customers"))


def fact_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact measures reconciled: item value once per item against the inflated
    sum over fact rows, and payments once each."""
    rows = fact_grain(MartBuilder(spark, source_dir).fact_staging)
    zero = F.lit(0).cast(MONEY_SUM)
    over = rows.agg(F.count(F.lit(1)).alias("fact_rows"),
                    F.sum("order_item_price").cast(MONEY_SUM).alias("item_value_over_fact"))
    per_item = rows.groupBy("order_item_id").agg(F.max("order_item_price").alias("p"))
    once = per_item.agg(F.count(F.lit(1)).alias("items"), F.sum("p").cast(MONEY_SUM).alias("item_value_once"))
    per_pay = rows.where(F.col("payment_id").isNotNull()).groupBy("payment_id").agg(
        F.max("payment_amount").alias("a"))
    pays = per_pay.agg(F.sum("a").cast(MONEY_SUM).alias("payment_once"))
    cols = ["fact_rows", "items", "item_value_once", "item_value_over_fact", "payment_once"]
    parts = [
        over.select(F.col("fact_rows"), F.lit(0).cast("long").alias("items"), zero.alias("item_value_once"),
                    F.col("item_value_over_fact"), zero.alias("payment_once")),
        once.select(F.lit(0).cast("long").alias("fact_rows"), F.col("items"), F.col("item_value_once"),
                    zero.alias("item_value_over_fact"), zero.alias("payment_once")),
        pays.select(F.lit(0).cast("long").alias("fact_rows"), F.lit(0).cast("long").alias("items"),
                    zero.alias("item_value_once"), zero.alias("item_value_over_fact"), F.col("payment_once")),
    ]
    u = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return u.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long" if c in ("fact_rows", "items") else MONEY_SUM)
                   .alias(c) for c in cols])


# ---------------------------------------------------------------- approximate


def approx_distinct_customers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct ordering customers per month, estimated with HyperLogLog++
    (1% relative standard deviation) instead of an exact distinct count."""
    src = _src(spark, source_dir)
    orders = src["shop_orders"].where(F.col("customer_id").isNotNull() & F.col("date_order_placed").isNotNull())
    return orders.groupBy(month_start("date_order_placed").alias("month_start")).agg(
        F.approx_count_distinct("customer_id", rsd=0.01).cast("long").alias("customers_estimate"))


QUANTILES = (0.5, 0.9, 0.99)


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of order value from a quantile sketch
    (rank error about 1/10000), one row per quantile."""
    src = _src(spark, source_dir)
    orders = src["shop_orders"].select("order_id").distinct()
    per_order = (distinct_items(src).where(F.col("order_item_price").isNotNull())
                 .join(orders, "order_id", "left_semi")
                 .groupBy("order_id").agg(F.sum("order_item_price").cast("double").alias("v")))
    est = per_order.agg(F.percentile_approx("v", list(QUANTILES), 10000).alias("q"))
    return est.select(F.posexplode("q").alias("i", "order_value")).select(
        F.element_at(F.array(*[F.lit(x) for x in QUANTILES]), F.col("i") + 1).alias("quantile"),
        F.col("order_value").cast("double"))


# Products at or above this share of all items are reported.
TOP_SHARE = 0.015


def approx_top_products(spark: SparkSession, source_dir: str, share: float = TOP_SHARE) -> DataFrame:
    """Products carrying a large share of all order items.

    Per-product counts are combined map-side, so the shuffle carries one row per
    product and partition; products under ``share`` of all items are dropped."""
    src = _src(spark, source_dir)
    items = src["order_items"].where(F.col("product_id").isNotNull()).select("order_item_id", "product_id").distinct()
    counts = Workspace.fresh(spark, "top-products").stash(
        items.groupBy("product_id").agg(F.count(F.lit(1)).alias("items_estimate")), "counts")
    total = counts.agg(F.sum("items_estimate")).first()[0] or 0
    return counts.where(F.col("items_estimate") >= F.lit(share * total)).select(
        "product_id", F.col("items_estimate").cast("long"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

REVENUE_BY_MONTH_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders WHERE date_order_placed IS NOT NULL),
oi AS (SELECT DISTINCT * FROM order_items),
per AS (SELECT order_id, count(DISTINCT order_item_id) AS n, sum(order_item_price) AS v FROM oi GROUP BY order_id)
SELECT CAST(date_trunc('month', o.date_order_placed) AS DATE) AS month_start, CAST(count(*) AS BIGINT) AS orders,
  CAST(coalesce(sum(per.n), 0) AS BIGINT) AS items, CAST(coalesce(sum(per.v), 0) AS DECIMAL(29,4)) AS item_value
FROM o LEFT JOIN per ON per.order_id = o.order_id GROUP BY 1"""

STAR_ROLLUP_SQL = """
WITH oi AS (SELECT DISTINCT * FROM order_items),
o AS (SELECT DISTINCT * FROM shop_orders WHERE date_order_placed IS NOT NULL),
pr AS (SELECT DISTINCT product_id, product_type_code FROM products),
c AS (SELECT DISTINCT customer_id, country FROM customers),
rc AS (SELECT DISTINCT code, lower(rtrim(code)) AS k FROM ref_codes WHERE code_set = 'product_type')
SELECT CAST(year(o.date_order_placed) AS INTEGER) AS year, CAST(month(o.date_order_placed) AS INTEGER) AS month,
  rc.code AS product_type_code, c.country, CAST(count(DISTINCT oi.order_item_id) AS BIGINT) AS items,
  CAST(sum(oi.order_item_quantity) AS BIGINT) AS quantity, CAST(sum(oi.order_item_price) AS DECIMAL(29,4)) AS item_value
FROM oi JOIN o ON o.order_id = oi.order_id
LEFT JOIN pr ON pr.product_id = oi.product_id
LEFT JOIN rc ON rc.k = lower(rtrim(pr.product_type_code))
LEFT JOIN c ON c.customer_id = o.customer_id
GROUP BY 1, 2, 3, 4"""

TOP_PRODUCTS_BY_REVENUE_SQL = """
WITH oi AS (SELECT DISTINCT * FROM order_items),
pr AS (SELECT DISTINCT product_id, product_name FROM products),
t AS (SELECT product_id, CAST(sum(order_item_price) AS DECIMAL(29,4)) AS v, count(DISTINCT order_item_id) AS n
      FROM oi WHERE product_id IN (SELECT product_id FROM pr) GROUP BY product_id
      HAVING sum(order_item_price) IS NOT NULL),
r AS (SELECT *, row_number() OVER (ORDER BY v DESC, product_id) AS rk FROM t)
SELECT CAST(rk AS INTEGER) AS rank, r.product_id, pr.product_name, v AS item_value, CAST(n AS BIGINT) AS items
FROM r JOIN pr ON pr.product_id = r.product_id WHERE rk <= 10"""

CUSTOMER_ORDER_SUMMARY_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders WHERE customer_id IS NOT NULL),
oi AS (SELECT DISTINCT * FROM order_items),
per AS (SELECT order_id, count(DISTINCT order_item_id) AS n, sum(order_item_price) AS v FROM oi GROUP BY order_id)
SELECT o.customer_id, CAST(count(DISTINCT o.order_id) AS BIGINT) AS orders, CAST(coalesce(sum(per.n), 0) AS BIGINT) AS items,
  CAST(coalesce(sum(per.v), 0) AS DECIMAL(29,4)) AS item_value, min(o.date_order_placed) AS first_order_at,
  max(o.date_order_placed) AS last_order_at
FROM o LEFT JOIN per ON per.order_id = o.order_id GROUP BY o.customer_id"""

CUSTOMER_RFM_SCORES_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders WHERE customer_id IS NOT NULL AND date_order_placed IS NOT NULL),
per AS (SELECT order_id, sum(order_item_price) AS v FROM (SELECT DISTINCT * FROM order_items) GROUP BY order_id),
c AS (SELECT customer_id, max(date_order_placed) AS last_order_at, count(DISTINCT o.order_id) AS orders,
        CAST(coalesce(sum(v), 0) AS DECIMAL(29,4)) AS item_value
      FROM o LEFT JOIN per ON per.order_id = o.order_id GROUP BY customer_id)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_order_at) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
  CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
  CAST(1 + 5 * (rank() OVER (ORDER BY item_value) - 1) // count(*) OVER () AS INTEGER) AS monetary_score
FROM c"""

# For each payment moment and each item, looks all earlier payments and all shipments up again.
ORDER_MILESTONES_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders), oi AS (SELECT DISTINCT * FROM order_items),
i AS (SELECT DISTINCT * FROM invoices), s AS (SELECT DISTINCT * FROM shipments), si AS (SELECT DISTINCT * FROM shipment_items),
p AS (SELECT i.order_id, p.payment_date AS moment, p.payment_amount AS amount FROM (SELECT DISTINCT * FROM payments) p
      JOIN i ON i.invoice_number = p.invoice_number WHERE payment_date IS NOT NULL AND payment_amount IS NOT NULL),
w AS (SELECT o.order_id, coalesce(sum(oi.order_item_price), 0) AS v FROM o LEFT JOIN oi ON oi.order_id = o.order_id GROUP BY 1),
covered AS (SELECT a.order_id, a.moment FROM (SELECT DISTINCT order_id, moment FROM p) a
            JOIN p b ON b.order_id = a.order_id AND b.moment <= a.moment JOIN w ON w.order_id = a.order_id
            GROUP BY a.order_id, a.moment, w.v HAVING sum(b.amount) >= w.v),
x AS (SELECT oi.order_id, oi.order_item_id, min(s.shipment_date) AS moment FROM oi LEFT JOIN si ON si.order_item_id = oi.order_item_id
      LEFT JOIN s ON s.shipment_id = si.shipment_id GROUP BY 1, 2)
SELECT o.order_id, o.date_order_placed AS placed_at,
  (SELECT min(invoice_date) FROM i WHERE i.order_id = o.order_id) AS invoiced_at,
  (SELECT min(moment) FROM covered WHERE covered.order_id = o.order_id) AS paid_in_full_at,
  (SELECT min(moment) FROM x WHERE x.order_id = o.order_id) AS first_shipped_at,
  (SELECT CASE WHEN count(*) = count(moment) THEN max(moment) END FROM x WHERE x.order_id = o.order_id) AS shipped_in_full_at
FROM o"""

INVOICE_BALANCE_SQL = """
WITH i AS (SELECT DISTINCT * FROM invoices), oi AS (SELECT DISTINCT * FROM order_items),
p AS (SELECT DISTINCT * FROM payments),
per AS (SELECT order_id, sum(order_item_price) AS v FROM oi GROUP BY order_id),
paid AS (SELECT invoice_number, sum(payment_amount) AS a FROM p GROUP BY invoice_number)
SELECT i.invoice_number, i.order_id, CAST(coalesce(per.v, 0) AS DECIMAL(29,4)) AS order_value,
  CAST(coalesce(paid.a, 0) AS DECIMAL(29,4)) AS paid,
  CAST(coalesce(per.v, 0) - coalesce(paid.a, 0) AS DECIMAL(30,4)) AS balance
FROM i LEFT JOIN per ON per.order_id = i.order_id LEFT JOIN paid ON paid.invoice_number = i.invoice_number"""

UNPAID_INVOICES_SQL = """
SELECT DISTINCT invoice_number, order_id, invoice_status_code, invoice_date FROM invoices i
WHERE NOT EXISTS (SELECT 1 FROM payments p WHERE p.invoice_number = i.invoice_number)"""

SHIPMENT_DELAY_SQL = """
WITH s AS (SELECT DISTINCT * FROM shipments WHERE shipment_date IS NOT NULL),
o AS (SELECT DISTINCT * FROM shop_orders WHERE date_order_placed IS NOT NULL)
SELECT s.shipment_id, s.order_id,
  CAST(CAST(s.shipment_date AS DATE) - CAST(o.date_order_placed AS DATE) AS INTEGER) AS delay_days
FROM s JOIN o ON o.order_id = s.order_id"""

PAYMENT_DELAY_SQL = """
WITH p AS (SELECT DISTINCT * FROM payments WHERE payment_date IS NOT NULL),
i AS (SELECT DISTINCT * FROM invoices WHERE invoice_date IS NOT NULL)
SELECT p.payment_id, p.invoice_number,
  CAST(CAST(p.payment_date AS DATE) - CAST(i.invoice_date AS DATE) AS INTEGER) AS delay_days
FROM p JOIN i ON i.invoice_number = p.invoice_number"""

FULFILMENT_BY_MONTH_SQL = """
WITH oi AS (SELECT DISTINCT order_item_id, order_id FROM order_items),
o AS (SELECT DISTINCT * FROM shop_orders WHERE date_order_placed IS NOT NULL),
sh AS (SELECT DISTINCT si.order_item_id FROM shipment_items si JOIN shipments s ON s.shipment_id = si.shipment_id),
x AS (SELECT CAST(date_trunc('month', o.date_order_placed) AS DATE) AS month_start, oi.order_item_id,
             sh.order_item_id IS NOT NULL AS shipped
      FROM oi JOIN o ON o.order_id = oi.order_id LEFT JOIN sh ON sh.order_item_id = oi.order_item_id)
SELECT month_start, CAST(count(DISTINCT order_item_id) AS BIGINT) AS items,
  CAST(count(DISTINCT CASE WHEN shipped THEN order_item_id END) AS BIGINT) AS shipped_items,
  count(DISTINCT CASE WHEN shipped THEN order_item_id END) / count(DISTINCT order_item_id) AS shipped_share
FROM x GROUP BY month_start"""

ORDER_STATUS_SUMMARY_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders), oi AS (SELECT DISTINCT * FROM order_items),
rc AS (SELECT DISTINCT code, description, lower(rtrim(code)) AS k FROM ref_codes WHERE code_set = 'order_status'),
per AS (SELECT order_id, sum(order_item_price) AS v FROM oi GROUP BY order_id)
SELECT rc.code AS order_status_code, rc.description AS order_status_description, CAST(count(*) AS BIGINT) AS orders,
  CAST(coalesce(sum(per.v), 0) AS DECIMAL(29,4)) AS item_value
FROM o LEFT JOIN rc ON rc.k = lower(rtrim(o.order_status_code)) LEFT JOIN per ON per.order_id = o.order_id
GROUP BY 1, 2"""

WEEKEND_SALES_SHARE_SQL = """
WITH oi AS (SELECT DISTINCT * FROM order_items),
o AS (SELECT DISTINCT * FROM shop_orders WHERE date_order_placed IS NOT NULL),
x AS (SELECT year(o.date_order_placed) AS y, dayofweek(o.date_order_placed) IN (0, 6) AS w, oi.order_item_price AS p
      FROM oi JOIN o ON o.order_id = oi.order_id),
a AS (SELECT y, coalesce(sum(CASE WHEN w THEN p END), 0) AS we, coalesce(sum(CASE WHEN NOT w THEN p END), 0) AS wd
      FROM x GROUP BY y)
SELECT CAST(y AS INTEGER) AS year, CAST(we AS DECIMAL(29,4)) AS weekend_value, CAST(wd AS DECIMAL(29,4)) AS weekday_value,
  CASE WHEN we + wd <> 0 THEN CAST(we AS DOUBLE) / CAST(we + wd AS DOUBLE) END AS weekend_share
FROM a"""

CUSTOMER_COHORT_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', date_order_placed) AS DATE) AS m FROM shop_orders
           WHERE customer_id IS NOT NULL AND date_order_placed IS NOT NULL),
f AS (SELECT customer_id, min(m) AS c FROM a GROUP BY customer_id),
s AS (SELECT c, count(*) AS n FROM f GROUP BY c)
SELECT f.c AS cohort_month, CAST((year(a.m) * 12 + month(a.m)) - (year(f.c) * 12 + month(f.c)) AS INTEGER) AS months_since,
  CAST(count(*) AS BIGINT) AS customers, CAST(s.n AS BIGINT) AS cohort_size
FROM a JOIN f ON f.customer_id = a.customer_id JOIN s ON s.c = f.c GROUP BY 1, 2, 4"""

PAYMENT_METHOD_MIX_SQL = """
WITH m AS (SELECT DISTINCT * FROM customer_payment_methods),
rc AS (SELECT DISTINCT code, description, lower(rtrim(code)) AS k FROM ref_codes WHERE code_set = 'payment_method')
SELECT rc.code AS payment_method_code, rc.description AS payment_method_description,
  CAST(count(DISTINCT m.customer_payment_id) AS BIGINT) AS stored_methods,
  CAST(count(DISTINCT m.customer_id) AS BIGINT) AS customers
FROM m LEFT JOIN rc ON rc.k = lower(rtrim(m.payment_method_code)) GROUP BY 1, 2"""

FACT_TOTALS_SQL = _with(*SOURCE_CTES, STAGING_CTE, """g AS (
SELECT DISTINCT order_item_id, shipment_id, invoice_number, payment_id, customer_id, product_id, order_id,
  order_item_quantity, order_item_price, payment_amount, order_details, date_order_placed, payment_date,
  shipment_date, invoice_date FROM staging)""") + """
SELECT CAST(count(*) AS BIGINT) AS fact_rows,
  CAST((SELECT count(DISTINCT order_item_id) FROM g) AS BIGINT) AS items,
  CAST(coalesce((SELECT sum(p) FROM (SELECT order_item_id, max(order_item_price) AS p FROM g GROUP BY 1)), 0)
       AS DECIMAL(29,4)) AS item_value_once,
  CAST(coalesce(sum(order_item_price), 0) AS DECIMAL(29,4)) AS item_value_over_fact,
  CAST(coalesce((SELECT sum(a) FROM (SELECT payment_id, max(payment_amount) AS a FROM g
                 WHERE payment_id IS NOT NULL GROUP BY 1)), 0) AS DECIMAL(29,4)) AS payment_once
FROM g"""
PRODUCTS_BOUGHT_TOGETHER_SQL = """WITH h AS (
  SELECT DISTINCT order_id, product_id FROM order_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
n AS (SELECT product_id, count(*) AS k FROM h GROUP BY ALL)
SELECT a.product_id, b.product_id AS other_product_id, count(*) AS orders_both, any_value(x.k) AS orders_product,
  any_value(y.k) AS orders_other,
  count(*) * (SELECT CAST(count(DISTINCT order_id) AS DOUBLE) FROM h) / (any_value(x.k) * any_value(y.k)) AS lift
FROM h a JOIN h b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN n x ON x.product_id = a.product_id JOIN n y ON y.product_id = b.product_id
GROUP BY a.product_id, b.product_id"""
