"""Creating the mart's tables is idempotent; appends match columns by name."""

import uuid

from starloom import shop
from starloom.session import new_run_dir
from starloom.sources.catalog import append_rows, create_mart


def test_create_mart_twice_and_append_by_name(spark):
    db = f"mart_{uuid.uuid4().hex[:8]}"
    location = new_run_dir(spark, "catalog-test")
    names = create_mart(spark, db, shop.MART_TABLES, location)
    assert names == [f"{db}.{t.name}" for t in shop.MART_TABLES]
    assert create_mart(spark, db, shop.MART_TABLES, location) == names
    target = f"{db}.dim_shipments"
    assert spark.table(target).schema == shop.DIM_SHIPMENTS.schema
    rows = spark.createDataFrame([("TRK9", 7, 1)], "shipment_tracking_number string, shipment_id long, shipment_key long")
    append_rows(rows, shop.DIM_SHIPMENTS, target)
    got = spark.table(target).collect()
    assert [(r.shipment_key, r.shipment_id, r.invoice_number, r.shipment_tracking_number) for r in got] == [
        (1, 7, None, "TRK9")]
    create_mart(spark, db, [shop.DIM_SHIPMENTS], location, replace=True)
    assert spark.table(target).count() == 0
