"""Staging of a few columns has the rows of full staging, without what nobody asked for."""

import pytest

from starloom import shop
from starloom.operators.fact import FACT_COLUMNS
from starloom.operators.staging import denormalize, flatten, nest, staged_members
from starloom.plans.mart import MartBuilder
from tests.test_staging_cases import T0, sources

# Made-up orders: one without items and one that no source describes.
MORE = {"shop_orders": [(100, 500, "done", T0, None), (101, 501, "done", T0, None)],
        "order_items": [(1, 100, 7, "ok", 2, None), (1, 100, 7, "ok", 2, None), (2, 999, 8, "ok", 1, None)]}


def different(df, columns):
    return {tuple(r) for r in df.select(*columns).collect()}


@pytest.mark.parametrize("spec", [shop.CUSTOMER_HISTORY, shop.PRODUCT_HISTORY, shop.SHIPMENT_DIM, shop.INVOICE_PAYMENT_DIM],
                         ids=lambda spec: spec.table.name)
def test_members_are_those_of_full_staging(spark, spec):
    src, found = sources(spark, **MORE), spec.source_columns
    columns = list(found.values()) if isinstance(found, dict) else found
    members = staged_members(src, columns)
    key = columns[0]
    assert members.select(*columns).dtypes == denormalize(src).select(*columns).dtypes
    assert different(members, columns) == different(denormalize(src).where(f"{key} is not null"), columns)


def test_the_fact_is_staged_without_descriptions(spark, sf_small):
    src = sources(spark, **MORE)
    assert different(flatten(nest(src, columns=FACT_COLUMNS)), FACT_COLUMNS) == different(denormalize(src), FACT_COLUMNS)
    assert set(MartBuilder(spark, sf_small).fact_staging.columns) == set(FACT_COLUMNS)
