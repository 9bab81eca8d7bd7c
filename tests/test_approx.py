"""Approximate queries against brute-force counts, within their stated bounds."""

import bisect

import pytest
from pyspark.sql import functions as F

from starloom.plans import reports


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, sf_small, odd_dir):
    return sf_small if request.param == "sf0.001" else odd_dir


def test_distinct_customers_within_five_percent(spark, folder):
    est = {r.month_start: r.customers_estimate
           for r in reports.approx_distinct_customers_by_month(spark, folder).collect()}
    orders = spark.read.parquet(f"{folder}/shop_orders.parquet").where(
        "customer_id is not null and date_order_placed is not null")
    exact = {r.m: r.n for r in orders.groupBy(F.trunc(F.to_date("date_order_placed"), "month").alias("m"))
             .agg(F.count_distinct("customer_id").alias("n")).collect()}
    assert set(est) == set(exact)
    for m, n in exact.items():
        assert abs(est[m] - n) <= (2 if n < 40 else 0.05 * n), m


def test_order_value_quantiles_within_rank_error(spark, folder):
    q = reports.approx_order_value_quantiles(spark, folder).collect()
    items = spark.read.parquet(f"{folder}/order_items.parquet").distinct().where("order_item_price is not null")
    orders = spark.read.parquet(f"{folder}/shop_orders.parquet").select("order_id").distinct()
    values = sorted(float(r.v) for r in items.join(orders, "order_id", "left_semi").groupBy("order_id")
                    .agg(F.sum("order_item_price").alias("v")).collect())
    assert [r.quantile for r in sorted(q)] == [0.5, 0.9, 0.99]
    last = None
    for r in sorted(q):
        share = bisect.bisect_right(values, r.order_value) / len(values)
        assert abs(share - r.quantile) <= 0.01
        assert last is None or r.order_value >= last
        last = r.order_value


def test_top_products_report_every_large_product(spark, folder):
    top = {r.product_id: r.items_estimate for r in reports.approx_top_products(spark, folder).collect()}
    items = (spark.read.parquet(f"{folder}/order_items.parquet").where("product_id is not null")
             .select("order_item_id", "product_id").distinct())
    n = items.count()
    exact = {r.product_id: r.c for r in items.groupBy("product_id").agg(F.count("*").alias("c")).collect()}
    assert {p for p, c in exact.items() if c >= 0.02 * n} <= set(top)
    assert not set(top) & {p for p, c in exact.items() if c < 0.01 * n}
    for p, e in top.items():
        assert abs(e - exact[p]) <= 0.002 * n
