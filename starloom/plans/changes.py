"""Jobs on what change batches altered: the log of old and new values, and sales per
country kept right from batch to batch. Each job takes ``(spark, source_dir)``."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import shop
from starloom.operators.change_log import batch_differences, member_totals, read_log, totals_after_batches
from starloom.plans.history import BOTH_HISTORIES_WITH, CUSTOMER_HISTORY_WITH
from starloom.plans.mart import MartBuilder
from starloom.plans.reports import customer_order_summary
from starloom.spec import Scd2Spec


LOG_COLUMNS = ("dimension string, business_id long, extracted_at timestamp_ntz, action string, "
               "column_name string, old_value string, new_value string")


def scd2_change_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Old and new value of every column that a change batch altered in the customer and
    product dimensions, from a log stored with the run."""
    m = MartBuilder(spark, source_dir)
    root = m.ws.path("change_log")
    m.log_changes(root)
    found = read_log(spark, root)
    return m.ws.stash(found, "log") if found is not None else spark.createDataFrame([], LOG_COLUMNS)


def country_sales_by_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers and their item value per country right after each change batch.

    Sales are counted once, for the first load. After that a batch moves the values of the
    customers that it moves."""
    m = MartBuilder(spark, source_dir)
    values = m.ws.stash(customer_order_summary(spark, source_dir).select("customer_id", "item_value"), "customer_values")
    _, actions = m.customer_merge
    first = m.dim_customers.where("is_current").select("customer_id", "country").join(values, "customer_id", "left")
    start = m.ws.stash(member_totals(first.na.fill(0, ["item_value"]), "country", "item_value"), "first_totals")
    steps = m.ws.stash(batch_differences(actions, "country", values, "customer_id", "item_value"), "differences")
    stamps = sorted(r[0] for r in m.sources["customer_updates"].select("extracted_at").distinct().collect())
    after = list(totals_after_batches(start, steps, stamps, "country", m.ws))
    out = reduce(DataFrame.unionByName, after, start.limit(0).withColumn("extracted_at", F.lit(None).cast("timestamp_ntz")))
    return out.select("extracted_at", "country", F.col("members").alias("customers"),
                      F.col("total").cast("decimal(29,4)").alias("item_value"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

def _log_sql(rows: str, dimension: str, spec: Scd2Spec) -> str:
    """Every action of CTE ``rows`` against the version before it, one column after the other."""
    bk = spec.business_key
    pairs = ", ".join(f"{{'c': '{c}', 'o': CAST(lag({c}) OVER w AS VARCHAR), 'n': CAST({c} AS VARCHAR)}}" for c in spec.attributes)
    return f"""SELECT '{dimension}' AS dimension, business_id, extracted_at, action, v.c AS column_name, v.o AS old_value,
  v.n AS new_value
FROM (SELECT {bk} AS business_id, st AS extracted_at, CASE WHEN rn = 1 THEN 'INSERT' ELSE 'UPDATE' END AS action,
        unnest([{pairs}]) AS v FROM {rows} WINDOW w AS (PARTITION BY {bk} ORDER BY st NULLS FIRST))
WHERE extracted_at IS NOT NULL AND v.o IS DISTINCT FROM v.n"""


SCD2_CHANGE_LOG_SQL = (BOTH_HISTORIES_WITH + _log_sql("c_kept", "customers", shop.CUSTOMER_HISTORY)
                       + "\nUNION ALL\n" + _log_sql("p_kept", "products", shop.PRODUCT_HISTORY))

# Counts all sales again for every batch.
COUNTRY_SALES_BY_BATCH_SQL = CUSTOMER_HISTORY_WITH + """,
versions AS (
  SELECT customer_id, country, st AS since, nxt AS until FROM c_ver
  UNION ALL SELECT customer_id, country, NULL, NULL FROM dc WHERE is_current AND customer_id NOT IN (SELECT customer_id FROM c_b)),
sold AS (
  SELECT o.customer_id, sum(oi.order_item_price) AS v FROM o JOIN oi ON oi.order_id = o.order_id GROUP BY o.customer_id),
batches AS (SELECT DISTINCT extracted_at FROM customer_updates)
SELECT b.extracted_at, x.country, count(*) AS customers, CAST(coalesce(sum(sold.v), 0) AS DECIMAL(29,4)) AS item_value
FROM batches b
JOIN versions x ON (x.since IS NULL OR x.since <= b.extracted_at) AND (x.until IS NULL OR x.until > b.extracted_at)
LEFT JOIN sold ON sold.customer_id = x.customer_id
GROUP BY b.extracted_at, x.country"""
