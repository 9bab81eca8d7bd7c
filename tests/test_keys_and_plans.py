"""Surrogate keys do not depend on partitioning; plans stay on the JVM and never pair all rows."""

import re

from pyspark.sql import functions as F

from starloom import shop
from starloom.operators.fact import build_fact
from starloom.operators.keys import assign_keys, lookup_split
from starloom.operators.staging import denormalize
from starloom.plans.mart import MartBuilder
from starloom.sources import read_sources


def test_keys_are_dense_ordered_and_partition_independent(spark):
    ids = spark.range(0, 5000).select((F.col("id") * 7919 % 100003).alias("k")).distinct()
    a = assign_keys(ids.repartition(1), "key", ["k"], 1)
    b = assign_keys(ids.repartition(13), "key", ["k"], 1)
    ra = sorted((r.k, r.key) for r in a.collect())
    rb = sorted((r.k, r.key) for r in b.collect())
    assert ra == rb
    assert [key for _, key in ra] == list(range(1, len(ra) + 1))


def test_keys_at_the_partition_count_of_a_cluster(spark):
    ids = spark.range(0, 3000).select((F.col("id") * 7919 % 100003).alias("k"), F.lit(None).cast("int").alias("x"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "4096")
    try:
        keyed = assign_keys(ids, "key", ["x", "k"], 0).orderBy("k").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert [r.key for r in keyed] == list(range(3000))


def test_keys_continue_from_a_start(spark):
    df = spark.createDataFrame([(5,), (3,), (9,)], "k long")
    assert sorted((r.k, r.key) for r in assign_keys(df, "key", ["k"], 101).collect()) == [(3, 101), (5, 102), (9, 103)]


def test_repeated_rows_get_one_key(spark):
    rows = [(i % 40 or None, i % 3, f"text {i % 120}") for i in range(120)]
    df = spark.createDataFrame(rows * 4, "k long, part long, held string").repartition(7)
    keyed = assign_keys(df, "key", ["k", "part"], 0, distinct=True).collect()
    assert sorted(tuple(r)[:3] for r in keyed if r.k) == sorted(r for r in rows if r[0])
    assert [r.key for r in sorted(keyed, key=lambda r: (r.k or 0, r.part))] == list(range(120))


def test_lookup_split_covers_every_row_once(spark):
    rows = spark.createDataFrame([(1,), (2,), (3,), (3,)], "id long")
    dim = spark.createDataFrame([(2,), (3,), (4,)], "id long")
    matched, new = lookup_split(rows, dim, ["id"])
    assert sorted(r.id for r in matched.collect()) == [2, 3, 3]
    assert [r.id for r in new.collect()] == [1]


def test_staging_plan_has_no_python_and_no_pairing_of_all_rows(spark, sf_small):
    plan = denormalize(read_sources(spark, sf_small, shop.STAGING_SOURCES))._jdf.queryExecution() \
        .executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_the_fact_is_shuffled_once_for_all_its_lookups(spark, sf_small):
    m = MartBuilder(spark, sf_small)
    dims = m.dim_customers, m.dim_products, m.dim_shipments, m.dim_invoice_payments
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        execution = build_fact(m.fact_staging, *dims)._jdf.queryExecution()
        plan = spark._jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(execution, "formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    shuffled = re.findall(r"\) Exchange *\nInput[^\n]*", plan)
    assert len(shuffled) > 4 and sum("order_details" in columns for columns in shuffled) == 1


def test_keys_found_in_staging_save_the_fact_its_lookups(spark, sf_small):
    m = MartBuilder(spark, sf_small)
    dims = {"dim_customers": m.dim_customers, "dim_products": m.dim_products, "dim_shipments": m.dim_shipments,
            "dim_invoice_payments": m.dim_invoice_payments}
    looked_up = build_fact(m.fact_staging, *dims.values())
    fact = m.fact_over(dims)
    assert fact.count() == looked_up.count()
    assert fact.exceptAll(looked_up).isEmpty()
    plan = spark._jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(fact._jdf.queryExecution(), "formatted")
    # one join is left: of each range of rows with its first key
    assert len(re.findall(r"\(\d+\) \w*Join", plan)) == 1
