"""The stored change log, and totals that follow from differences."""

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from starloom import shop
from starloom.functions.cleanse import fill_na
from starloom.operators.change_log import (append_changes, batch_differences, column_changes, member_totals,
                                           read_log, totals_after_batches)
from starloom.operators.scd import scd2_apply
from starloom.operators.workspace import Workspace
from starloom.session import new_run_dir
from starloom.sources.sinks import published_snapshots
from tests.test_scd2_cases import AS_OF, batch, target

SPEC = shop.PRODUCT_HISTORY


def changes_of(spark, batches):
    _, actions = scd2_apply(target(spark), fill_na(batches, SPEC.fill_na), SPEC)
    return column_changes(actions, SPEC, "products")


def test_every_altered_column_is_logged(spark):
    rows = {(r.business_id, r.action, r.column_name, r.old_value, r.new_value)
            for r in changes_of(spark, batch(spark)).collect()}
    assert rows == {
        (20, "UPDATE", "product_price", "20.0000", "25.0000"), (30, "UPDATE", "product_size", None, "L"),
        (60, "UPDATE", "product_name", "Mug", "MUG "), (70, "UPDATE", "product_price", "70.0000", "75.0000"),
        (70, "UPDATE", "product_size", "S", "N/A"), (90, "INSERT", "product_type_code", None, "TOY"),
        (90, "INSERT", "product_name", None, "Kite"), (90, "INSERT", "product_price", None, "90.0000"),
        (90, "INSERT", "product_color", None, "Black"), (90, "INSERT", "product_size", None, "N/A"),
        (90, "INSERT", "product_description", None, "Brand")}


def test_a_batch_applied_again_adds_nothing(spark):
    root = new_run_dir(spark, "log")
    assert read_log(spark, root) is None
    assert append_changes(changes_of(spark, batch(spark).limit(0)), root).count() == 0
    assert read_log(spark, root) is None
    assert append_changes(changes_of(spark, batch(spark)), root).count() == 11
    assert append_changes(changes_of(spark, batch(spark)), root).count() == 0
    later = batch(spark, AS_OF + dt.timedelta(days=1)).where("product_id = 20").withColumn(
        "product_price", F.lit(30).cast("decimal(19,4)"))
    added = append_changes(changes_of(spark, batch(spark).unionByName(later)), root).collect()
    assert [(r.old_value, r.new_value) for r in added] == [("25.0000", "30.0000")]
    assert read_log(spark, root).count() == 12


def test_totals_follow_members_that_move(spark):
    """Against totals counted anew after each batch; one color is NULL, one member sells nothing."""
    days = [AS_OF + dt.timedelta(days=n) for n in range(3)]
    colors = {10: ["Red", "Red", None], 20: ["Black", None, "Black"], 30: ["Red", "Blue", "Blue"], 90: ["Red", "Blue", "Red"]}
    batches = None
    for n, day in enumerate(days):
        color = F.create_map(*[F.lit(x) for k, v in colors.items() for x in (k, v[n])])[F.col("product_id").cast("int")]
        part = batch(spark, day).where(F.col("product_id").isin(list(colors))).withColumn("product_color", color)
        batches = part if batches is None else batches.unionByName(part)
    sold = {10: 5, 20: 7, 40: 11, 90: 13}
    values = spark.createDataFrame(list(sold.items()), "product_id long, sold long")
    _, actions = scd2_apply(target(spark), fill_na(batches, SPEC.fill_na), SPEC)
    start = target(spark).where("is_current").join(values, "product_id", "left").na.fill(0, ["sold"])
    steps = batch_differences(actions, "product_color", values, "product_id", "sold")
    after = totals_after_batches(member_totals(start, "product_color", "sold"), steps, days, "product_color",
                                 Workspace.fresh(spark, "totals"))
    members = {r.product_id: "Black" for r in start.collect()}
    for n, totals in enumerate(after):
        members |= {k: v[n] for k, v in colors.items()}
        want = defaultdict(lambda: (0, 0))
        for k, color in members.items():
            want[color] = (want[color][0] + 1, want[color][1] + sold.get(k, 0))
        assert {r.product_color: (r.members, int(r.total)) for r in totals.collect()} == dict(want)
        assert {r.extracted_at for r in totals.collect()} == {days[n]}
