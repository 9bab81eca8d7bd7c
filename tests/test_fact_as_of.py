"""Fact keys as of order time name the version that was valid then."""

from starloom import shop
from starloom.operators.fact import build_fact_as_of
from starloom.plans.mart import MartBuilder


def test_keys_name_the_version_valid_at_order_time(spark, odd_dir):
    m = MartBuilder(spark, odd_dir)
    rows = build_fact_as_of(m.staging, m.customer_history, m.product_history, m.dim_shipments, m.dim_invoice_payments).collect()
    assert len(rows) == m.staging.select(*shop.FACT_GRAIN).distinct().count()
    assert sorted(r["fact_key"] for r in rows) == list(range(len(rows)))
    for label, history in (("customer", m.customer_history), ("product", m.product_history)):
        versions = {}
        for v in history.orderBy("end_date").collect():
            versions.setdefault(v[f"{label}_id"], []).append((v["end_date"], v[f"{label}_key"]))
        for r in rows:
            at = r["date_order_placed"]
            valid = next(((end, key) for end, key in versions.get(r[f"{label}_id"], []) if at and at < end), (None, None))
            assert (r[f"{label}_end_date"], r[f"{label}_key"]) == valid
