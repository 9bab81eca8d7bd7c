"""Denormalisation on hand-made rows: fan-out, orphans and missing links."""

import datetime as dt
from decimal import Decimal

from starloom import shop
from starloom.operators.fact import fact_grain
from starloom.operators.staging import denormalize

T0 = dt.datetime(2023, 5, 1, 10, 0)


def sources(spark, **rows):
    base = {
        "order_items": [(1, 100, 7, "ok", 2, Decimal("10"))],
        "shop_orders": [(100, 500, "done", T0, None)],
        "products": [(7, "book ", "Atlas", Decimal("5"), "Black", None, "Brand")],
        "invoices": [(900, 100, "paid", T0)],
        "payments": [(61, 900, T0, Decimal("4")), (62, 900, None, None)],
        "shipments": [(300, 100, 900, "TRK1", T0, None), (301, 100, 900, "TRK2", T0, None)],
        "shipment_items": [(300, 1), (301, 1), (302, 1)],
        "customers": [(500, "P", None, "F", "Ann", None, "Lee", "a@example.com", "ann", "pw", "555",
                       "1 Main", None, None, None, "Town", "County", "Land")],
        "customer_payment_methods": [(71, 500, "cc", "4111", None), (72, 500, "XX", None, None)],
        "ref_codes": [("product_type", "BOOK", None), ("payment_method", "CC", "Card"),
                      ("order_status", "DONE", "Done"), ("order_item_status", "OK", "Fine"),
                      ("invoice_status", "PAID", "Paid")],
    }
    base.update(rows)
    return {t.name: spark.createDataFrame(base[t.name], t.schema) for t in shop.STAGING_SOURCES}


def test_fan_out_two_payments_two_shipments_two_methods(spark):
    st = denormalize(sources(spark))
    rows = st.collect()
    assert len(rows) == 8
    assert fact_grain(st).count() == 4
    r = next(x for x in rows if x.payment_id == 62)
    # missing payment amount and date get their stand-ins; product size is filled
    assert r.payment_amount == Decimal("0") and r.payment_date == dt.datetime(1900, 1, 1)
    assert r.product_size == "N/A" and r.product_type_code == "BOOK"
    # an unknown code comes out NULL with its description
    assert {(x.payment_method_code, x.payment_method_description) for x in rows} == {("CC", "Card"), (None, None)}
    # a link to a missing shipment carries nothing
    assert {x.shipment_id for x in rows} == {300, 301}


def test_orphan_item_gets_no_order_invoice_or_customer(spark):
    st = denormalize(sources(spark, order_items=[(2, 999, 7, "ok", 1, Decimal("3"))]))
    rows = st.collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.order_id == 999 and r.invoice_number is None and r.customer_id is None
    assert r.payment_amount == Decimal("0")


def test_order_without_items_never_appears(spark):
    st = denormalize(sources(spark, order_items=[(1, 101, 7, "ok", 1, Decimal("3"))]))
    assert {r.order_id for r in st.collect()} == {101}
    assert st.where("invoice_number is not null").count() == 0


def test_repeated_source_rows_count_once(spark):
    st = denormalize(sources(spark, payments=[(61, 900, T0, Decimal("4"))] * 3))
    assert st.count() == 4
