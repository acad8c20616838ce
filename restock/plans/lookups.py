"""Trained lookup queries and features of new scoring rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from restock.operators import lookups
from restock.plans.sql import with_features, with_stack_features
from restock.sources.sinks import output_dir, write_table
from restock.sources.typed import typed_history, typed_scoring


def customer_return_lookup(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Repeat-returner flag per customer, written beside the model for scoring."""
    table = lookups.customer_return_lookup(typed_history(spark, data_dir))
    path = write_table(table, f"{out_dir or output_dir(spark, data_dir, 'training')}/customer_return_lookup")
    return spark.read.parquet(path)


CUSTOMER_RETURN_LOOKUP_SQL = with_features("""
SELECT CustomerID, CAST(coalesce(sum(Returned), 0) > 1 AS INTEGER) AS RepeatReturnFlag
FROM typed_history WHERE CustomerID IS NOT NULL GROUP BY CustomerID""")


def department_return_lookup(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mean return label per department, written beside the model for scoring."""
    table = lookups.department_return_lookup(typed_history(spark, data_dir))
    path = write_table(table, f"{out_dir or output_dir(spark, data_dir, 'training')}/department_return_lookup", 1)
    return spark.read.parquet(path)


DEPARTMENT_RETURN_LOOKUP_SQL = with_features("""
SELECT ProductDepartment, avg(Returned) AS ProductReturnRate
FROM typed_history WHERE ProductDepartment IS NOT NULL GROUP BY ProductDepartment""")


def attach_trained_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scoring row with the trained customer flag and department rate (0 when unseen)."""
    history = typed_history(spark, data_dir)
    out = lookups.attach_trained_lookups(typed_scoring(spark, data_dir), lookups.customer_return_lookup(history),
                                         lookups.department_return_lookup(history))
    return out.select("ID", "CustomerID", "ProductDepartment", "RepeatReturnFlag", "ProductReturnRate")


ATTACH_TRAINED_LOOKUPS_SQL = with_features("""
, typed_scoring AS (SELECT ID, CustomerID, ProductDepartment FROM scoring_batch),
c AS (SELECT CustomerID, CAST(coalesce(sum(Returned), 0) > 1 AS INTEGER) AS f FROM typed_history
      WHERE CustomerID IS NOT NULL GROUP BY CustomerID),
d AS (SELECT ProductDepartment, avg(Returned) AS r FROM typed_history
      WHERE ProductDepartment IS NOT NULL GROUP BY ProductDepartment)
SELECT s.ID, s.CustomerID, s.ProductDepartment, coalesce(c.f, 0) AS RepeatReturnFlag,
  coalesce(d.r, 0) AS ProductReturnRate
FROM typed_scoring s LEFT JOIN c USING (CustomerID) LEFT JOIN d USING (ProductDepartment)""")


def scoring_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen features of every scoring row, drawing on the customers' history."""
    history = typed_history(spark, data_dir)
    out = lookups.scoring_features(history, typed_scoring(spark, data_dir),
                                   lookups.customer_return_lookup(history), lookups.department_return_lookup(history))
    return out.select(*lookups.SCORING_FEATURE_COLUMNS)


SCORING_FEATURE_ROWS_SQL = with_stack_features("""
, c AS (SELECT CustomerID, CAST(coalesce(sum(Returned), 0) > 1 AS INTEGER) AS f FROM history
        WHERE CustomerID IS NOT NULL GROUP BY CustomerID),
d AS (SELECT ProductDepartment, avg(Returned) AS r FROM history
      WHERE ProductDepartment IS NOT NULL GROUP BY ProductDepartment)
SELECT ID, CustomerID, coalesce(msrp, 0) AS msrp, coalesce(c.f, 0) AS RepeatReturnFlag,
  coalesce(MultiItemOrder, 0) AS MultiItemOrder, Season, coalesce(CustomerAge, 0) AS CustomerAge,
  coalesce(Holiday, 0) AS Holiday, coalesce(DaysSinceFirstOrder, 0) AS DaysSinceFirstOrder,
  coalesce(CustomerLifetimeValue, 0) AS CustomerLifetimeValue, coalesce(OrderFrequency, 0) AS OrderFrequency,
  coalesce(d.r, 0) AS ProductReturnRate, DayOfWeek, coalesce(RecentReturnRate, 0) AS RecentReturnRate,
  coalesce(PriceSensitivity, 0) AS PriceSensitivity, coalesce(DaysBetweenOrders, 0) AS DaysBetweenOrders,
  coalesce(AvgDaysBetweenOrders, 0) AS AvgDaysBetweenOrders
FROM features f LEFT JOIN c USING (CustomerID) LEFT JOIN d USING (ProductDepartment)
WHERE origin = 'test'""")
