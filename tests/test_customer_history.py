"""Rows of a customer are moved once, and large customers get the same features in pieces."""

from __future__ import annotations

from pyspark.sql import functions as F

from restock.operators.features import customer_history
from restock.sources.typed import typed_history


def test_rows_are_shuffled_once(spark, small_dir):
    plan = customer_history(typed_history(spark, small_dir))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_large_customers_get_the_same_features(spark):
    # Made-up rows: customer 0 has a third of all, some dates are null.
    rows = spark.range(900).select(
        F.lpad(F.conv((F.col("id") * 7919 % 900).cast("string"), 10, 16), 6, "0").alias("ID"),
        F.when(F.col("id") % 3 == 0, "0").otherwise((F.col("id") % 40).cast("string")).alias("CustomerID"),
        F.when(F.col("id") % 17 != 0, F.date_add(F.lit("2020-01-01").cast("date"), (F.col("id") % 60).cast("int"))).alias("OrderDate"),
        (F.col("id") % 8 * 0.25).alias("PurchasePrice"), (F.pmod(F.xxhash64("id"), F.lit(3)) == 0).cast("int").alias("Returned"))
    for first_gap in (0, None):
        whole, pieces = (customer_history(rows, segment_rows=n, first_gap=first_gap) for n in (1000, 50))
        assert sorted(map(str, whole.collect())) == sorted(map(str, pieces.select(*whole.columns).collect()))
