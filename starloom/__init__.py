"""starloom: build and maintain a star-schema data mart on Spark.

Flatten normalised order-entry tables into a wide staging table, derive
dimensions with dense surrogate keys, keep Type 2 history for slowly changing
dimensions, generate a calendar, assemble the fact table, and check the mart
before publishing it.
"""
