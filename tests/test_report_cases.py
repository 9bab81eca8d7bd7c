"""Reports on hand-made rows: repeated, orphaned and incomplete rows among them."""

import datetime as dt
from decimal import Decimal

import pytest

from starloom.plans import reports
from tests.test_staging_cases import sources

MONDAY, SATURDAY, NEXT_MONDAY = dt.datetime(2023, 5, 1, 10), dt.datetime(2023, 6, 3, 9), dt.datetime(2023, 6, 5, 8)
MAY, JUNE = dt.date(2023, 5, 1), dt.date(2023, 6, 1)
PERSON = ("P", None, "F", "Ann", None, "Lee", "a@example.com", "ann", "pw", "555", "1 Main", None, None, None, "Town", "County")


@pytest.fixture(scope="module")
def shop_dir(spark, tmp_path_factory):
    """Two customers and four orders; one order has no items, one no date, one item no order."""
    folder = tmp_path_factory.mktemp("shop")
    rows = dict(
        customers=[(500, *PERSON, "Land"), (501, *PERSON, None)],
        customer_payment_methods=[(71, 500, "cc", "4111", None), (72, 500, "XX", None, None), (73, 501, "CC ", None, None)],
        products=[(7, "book ", "Atlas", Decimal(5), None, None, None), (8, "MISC", "Globe", None, None, None, None)],
        shop_orders=[(100, 500, "done", MONDAY, None), (101, 500, "HOLD", SATURDAY, None),
                     (102, 501, "done", NEXT_MONDAY, None), (103, None, None, None, None)],
        order_items=[(1, 100, 7, "ok", 2, Decimal(10)), (1, 100, 7, "ok", 2, Decimal(10)), (2, 100, 8, "ok", 1, Decimal(5)),
                     (3, 101, 7, "ok", 1, Decimal(20)), (4, 999, 7, "ok", 1, Decimal(100)), (5, 103, 8, "ok", 1, None)],
        invoices=[(900, 100, "paid", dt.datetime(2023, 5, 2, 23)), (901, 101, "paid", None)],
        payments=[(61, 900, dt.datetime(2023, 5, 4, 1), Decimal(4)), (61, 900, dt.datetime(2023, 5, 4, 1), Decimal(4)),
                  (62, 900, None, None), (63, 999, MONDAY, Decimal(1))],
        shipments=[(300, 100, 900, "T", dt.datetime(2023, 5, 3, 1), None), (301, 101, None, None, None, None)],
        shipment_items=[(300, 1), (300, 1), (399, 2)])
    for name, df in sources(spark, **rows).items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


CASES = {
    reports.revenue_by_month: [(MAY, 1, 2, 15), (JUNE, 2, 1, 20)],
    reports.star_rollup: [(2023, 5, "BOOK", "Land", 1, 2, 10), (2023, 5, None, "Land", 1, 1, 5), (2023, 6, "BOOK", "Land", 1, 1, 20)],
    reports.top_products_by_revenue: [(1, 7, "Atlas", 130, 3), (2, 8, "Globe", 5, 2)],
    reports.products_bought_together: [(7, 8, 1, 3, 2, 4 / 6)],
    reports.customer_order_summary: [(500, 2, 3, 35, MONDAY, SATURDAY), (501, 1, 0, 0, NEXT_MONDAY, NEXT_MONDAY)],
    reports.invoice_balance: [(900, 100, 15, 4, 11), (901, 101, 20, 0, 20)],
    reports.unpaid_invoices: [(901, 101, "paid", None)],
    reports.shipment_delay: [(300, 100, 2)],
    reports.payment_delay: [(61, 900, 2)],
    reports.fulfilment_by_month: [(MAY, 2, 1, 0.5), (JUNE, 1, 0, 0.0)],
    reports.order_status_summary: [("DONE", "Done", 2, 15), (None, None, 2, 20)],
    reports.weekend_sales_share: [(2023, 20, 15, 20 / 35)],
    reports.customer_cohort_retention: [(MAY, 0, 1, 1), (MAY, 1, 1, 1), (JUNE, 0, 1, 1)],
    reports.payment_method_mix: [("CC", "Card", 2, 2), (None, None, 1, 1)],
    # Seven fact rows: the two items of order 100 stand once for each of its payments.
    reports.fact_totals: [(7, 5, 135, 150, 4)],
    reports.approx_top_products: [(7, 3), (8, 2)],
}


@pytest.mark.parametrize("report", CASES, ids=lambda report: report.__name__)
def test_report(spark, shop_dir, report):
    def key(row):
        return tuple((v is None, str(v)) for v in row[:3])

    found = [tuple(row) for row in report(spark, shop_dir).collect()]
    assert sorted(found, key=key) == sorted(CASES[report], key=key)
