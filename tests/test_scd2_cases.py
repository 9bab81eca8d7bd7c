"""Type 2 merge on hand-made product rows: the as-written merge against the corrected one."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starloom import shop
from starloom.functions.cleanse import fill_na
from starloom.operators.scd import literal_merge_batch, scd2_apply

OPEN = dt.datetime(2999, 12, 31)
CLOSED = dt.datetime(2020, 1, 1)
AS_OF = dt.datetime(2021, 6, 1)

# (key, id, type, name, price, size, current)
TARGET = [
    (1, 10, "BOOK", "Atlas", 10, "M", True),
    (2, 20, "HOME", "Lamp", 20, "M", True),
    (3, 30, "WEAR", "Coat", 30, None, True),
    (4, 40, "HOME", "Desk", 40, "L", False),
    (5, 40, "HOME", "Desk", 45, "L", True),
    (6, 50, "HOME", "Vase", 50, "S", True),
    (7, 60, "HOME", "Mug", 60, "S", True),
    (8, 70, "WEAR", "Hat", 70, "S", True),
    (9, 80, "TOY", "Dice", 80, "S", False),
    (10, 80, "GAME", "Dice", 80, "S", True),
]
# (id, type, name, price, size)
SOURCE = [
    (10, "BOOK", "Atlas", 10, "M"),
    (20, "HOME", "Lamp", 25, "M"),
    (30, "WEAR", "Coat", 30, "L"),
    (40, "HOME", "Desk", 45, "L"),
    (60, "HOME", "MUG ", 60, "S"),
    (70, "WEAR", "Hat", 75, None),
    (80, "GAME", "Dice", 80, "S"),
    (90, "TOY", "Kite", 90, None),
]


def target(spark):
    rows = [(k, i, t, n, Decimal(p), "Black", s, "Brand", cur, OPEN if cur else CLOSED)
            for k, i, t, n, p, s, cur in TARGET]
    return spark.createDataFrame(rows, shop.DIM_PRODUCTS.schema)


def batch(spark, stamp=AS_OF):
    rows = [(i, t, n, Decimal(p), "Black", s, "Brand") for i, t, n, p, s in SOURCE]
    df = spark.createDataFrame(rows, "product_id long, product_type_code string, product_name string, "
                                     "product_price decimal(19,4), product_color string, product_size string, "
                                     "product_description string")
    return df.withColumn("extracted_at", F.lit(stamp.isoformat(sep=" ")).cast("timestamp_ntz"))


def as_rows(df):
    return sorted(df.select("product_key", "product_id", "product_size", "is_current", "end_date").collect())


def test_literal_merge_reproduces_the_defects(spark):
    out = literal_merge_batch(target(spark), batch(spark), shop.PRODUCT_HISTORY, AS_OF)
    rows = out.collect()
    assert len(rows) == 14
    assert sum(r.is_current for r in rows) == 10
    new = {r.product_key: r for r in rows if r.product_key > 10}
    assert {k: r.product_id for k, r in new.items()} == {11: 20, 12: 40, 13: 70, 14: 90}
    # a closed version differing in an unguarded column is expired again: two current rows for id 40
    assert sum(1 for r in rows if r.product_id == 40 and r.is_current) == 2
    # successors end on 2999-12-30 and are filled; the new member is not
    assert {new[k].end_date for k in (11, 12, 13)} == {dt.datetime(2999, 12, 30)}
    assert new[13].product_size == "N/A"
    assert new[14].product_size is None and new[14].end_date == OPEN
    # NULL -> value and a change in case or trailing blanks are missed
    by_key = {r.product_key: r for r in rows}
    assert by_key[3].is_current and by_key[7].is_current


def test_corrected_merge(spark):
    prepared = fill_na(batch(spark), shop.PRODUCT_HISTORY.fill_na)
    hist, actions = scd2_apply(target(spark), prepared, shop.PRODUCT_HISTORY)
    rows = hist.collect()
    assert len(rows) == 15
    assert sum(r.is_current for r in rows) == 9
    new = {r.product_key: r.product_id for r in rows if r.product_key > 10}
    assert new == {11: 20, 12: 30, 13: 60, 14: 70, 15: 90}
    assert {r.product_id: r.product_size for r in rows if r.product_key == 15} == {90: "N/A"}
    expired = {r.product_key for r in rows if not r.is_current and r.end_date == AS_OF}
    assert expired == {2, 3, 7, 8}
    assert sorted((a.product_id, a.action) for a in actions.collect()) == [
        (20, "UPDATE"), (30, "UPDATE"), (60, "UPDATE"), (70, "UPDATE"), (90, "INSERT")]


def test_corrected_merge_replay_changes_nothing(spark):
    prepared = fill_na(batch(spark), shop.PRODUCT_HISTORY.fill_na)
    hist, _ = scd2_apply(target(spark), prepared, shop.PRODUCT_HISTORY)
    later = fill_na(batch(spark, dt.datetime(2022, 1, 1)), shop.PRODUCT_HISTORY.fill_na)
    again, actions = scd2_apply(hist, later, shop.PRODUCT_HISTORY)
    assert actions.count() == 0
    assert as_rows(again) == as_rows(hist)


def test_batches_apply_in_stamp_order_whatever_the_row_order(spark):
    """A change that returns to the old value opens two versions, even when the
    later batch's row comes first in the input."""
    base = target(spark).where("product_id = 10")
    b1 = batch(spark, dt.datetime(2021, 1, 1)).where("product_id = 10").withColumn(
        "product_price", F.lit(11).cast("decimal(19,4)"))
    b2 = batch(spark, dt.datetime(2021, 2, 1)).where("product_id = 10")
    prepared = fill_na(b2.unionByName(b1), shop.PRODUCT_HISTORY.fill_na)
    hist, _ = scd2_apply(base, prepared, shop.PRODUCT_HISTORY)
    rows = sorted(hist.collect(), key=lambda r: r.end_date)
    assert [int(r.product_price) for r in rows] == [10, 11, 10]
    assert [r.product_key for r in rows] == [1, 2, 3]
    assert [r.is_current for r in rows] == [False, False, True]


def test_conflicting_rows_in_one_batch_fail(spark):
    from starloom.operators.scd import reduce_batches
    b = batch(spark).where("product_id = 20")
    two = b.unionByName(b.withColumn("product_name", F.lit("Lamp 2")))
    with pytest.raises(Exception, match="conflicting change rows"):
        reduce_batches(two, shop.PRODUCT_HISTORY).collect()
