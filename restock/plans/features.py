"""Feature queries over the typed purchase history.

Each function takes a session and the folder holding the tables and returns a
DataFrame; the `*_SQL` constants beside them state the same result in DuckDB SQL
and serve as test references.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restock.functions.calendar import age_in_years, holiday_flag as holiday_expr, season, weekday_name
from restock.functions.pricing import msrp, price_sensitivity
from restock.operators import features as feat
from restock.operators.pointintime import point_in_time_features as pit_features
from restock.operators.sequence import sequence_rows
from restock.plans.sql import SEQ_TIES, with_features
from restock.sources.typed import typed_history


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed history plus the fifteen features, as training derives them."""
    return feat.feature_table(typed_history(spark, data_dir))


FEATURE_TABLE_SQL = with_features(
    "SELECT ID, OrderID, CustomerID, CustomerState, CustomerBirthDate, OrderDate, ProductDepartment, ProductSize, "
    "ProductCost, DiscountPct, PurchasePrice, Returned, msrp, RepeatReturnFlag, MultiItemOrder, Season, "
    "CustomerAge, Holiday, DaysSinceFirstOrder, CustomerLifetimeValue, OrderFrequency, ProductReturnRate, "
    "DayOfWeek, RecentReturnRate, PriceSensitivity, DaysBetweenOrders, AvgDaysBetweenOrders FROM features")


def price_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """msrp and PriceSensitivity per history item."""
    df = typed_history(spark, data_dir).select("ID", msrp().alias("msrp"), "DiscountPct")
    return df.select("ID", "msrp", price_sensitivity().alias("PriceSensitivity"))


PRICE_FEATURES_SQL = with_features("SELECT ID, msrp, PriceSensitivity FROM row_features")


def order_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Meteorological season of each item's order date."""
    return typed_history(spark, data_dir).select("ID", "OrderDate", season("OrderDate").alias("Season"))


ORDER_SEASON_SQL = with_features("SELECT ID, OrderDate, Season FROM row_features")


def customer_age_at_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyer's age in completed years on each order date."""
    return typed_history(spark, data_dir).select(
        "ID", "CustomerBirthDate", "OrderDate", age_in_years("CustomerBirthDate", "OrderDate").alias("CustomerAge"))


CUSTOMER_AGE_AT_ORDER_SQL = with_features("SELECT ID, CustomerBirthDate, OrderDate, CustomerAge FROM row_features")


def holiday_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """1 for items ordered on an observed US federal holiday in 2017-2024."""
    return typed_history(spark, data_dir).select("ID", "OrderDate", holiday_expr("OrderDate").alias("Holiday"))


HOLIDAY_FLAG_SQL = with_features("SELECT ID, OrderDate, Holiday FROM row_features")


def order_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full English weekday name of each order date."""
    return typed_history(spark, data_dir).select("ID", "OrderDate", weekday_name("OrderDate").alias("DayOfWeek"))


ORDER_WEEKDAY_SQL = with_features("SELECT ID, OrderDate, DayOfWeek FROM row_features")


def order_size_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """1 for items whose order id occurs on more than one history row."""
    df = typed_history(spark, data_dir).select("ID", "OrderID")
    return feat.order_size_flag(df).select("ID", "OrderID", "MultiItemOrder")


ORDER_SIZE_FLAG_SQL = with_features("SELECT ID, OrderID, MultiItemOrder FROM features")


def customer_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """1-based position of each row in its customer's (OrderDate, ID) order."""
    df = typed_history(spark, data_dir).select("ID", "CustomerID", "OrderDate", "Returned")
    return sequence_rows(df).select("ID", "CustomerID", "OrderDate", F.col("seq").cast("int"))


CUSTOMER_SEQUENCE_SQL = with_features("SELECT ID, CustomerID, OrderDate, seq FROM features")


def recent_return_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean label over each row and the nine rows before it in its customer's order."""
    df = typed_history(spark, data_dir)
    return feat.customer_history(df).select("ID", "CustomerID", "OrderDate", "RecentReturnRate")


RECENT_RETURN_RATE_SQL = with_features("SELECT ID, CustomerID, OrderDate, RecentReturnRate FROM features")


def order_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previous row's order date, the gap to it in days, and the customer's mean gap."""
    df = typed_history(spark, data_dir)
    return feat.customer_history(df).select(
        "ID", "CustomerID", "PreviousOrderDate", "DaysBetweenOrders", "AvgDaysBetweenOrders")


ORDER_GAPS_SQL = with_features(
    "SELECT ID, CustomerID, PreviousOrderDate, DaysBetweenOrders, AvgDaysBetweenOrders FROM features")


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per customer: first order, spend, item rows, mean price, returns, flag, mean gap."""
    return feat.customer_profile(typed_history(spark, data_dir)).select(
        "CustomerID", "FirstOrderDate", "CustomerLifetimeValue", "OrderFrequency", "AvgPurchaseCost",
        "TotalReturns", "RepeatReturnFlag", "AvgDaysBetweenOrders")


CUSTOMER_PROFILE_SQL = with_features("""
SELECT CustomerID, min(OrderDate) AS FirstOrderDate, coalesce(sum(PurchasePrice), 0) AS CustomerLifetimeValue,
  count(*) AS OrderFrequency, avg(PurchasePrice) AS AvgPurchaseCost,
  CAST(coalesce(sum(Returned), 0) AS BIGINT) AS TotalReturns,
  CAST(coalesce(sum(Returned), 0) > 1 AS INTEGER) AS RepeatReturnFlag,
  coalesce(CAST(max(OrderDate) - min(OrderDate) AS INTEGER), 0) / count(*) AS AvgDaysBetweenOrders
FROM typed_history WHERE CustomerID IS NOT NULL GROUP BY CustomerID""")


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three label-based features from strictly earlier orders only."""
    return pit_features(typed_history(spark, data_dir)).select(
        "ID", "CustomerID", "OrderDate", "RepeatReturnFlag", "ProductReturnRate", "RecentReturnRate")


POINT_IN_TIME_FEATURES_SQL = with_features(f"""
, ordered AS (
  SELECT *, row_number() OVER (PARTITION BY CustomerID ORDER BY OrderDate ASC NULLS LAST, ID, {SEQ_TIES}) AS s
  FROM typed_history WHERE CustomerID IS NOT NULL)
SELECT t.ID, t.CustomerID, t.OrderDate,
  CASE WHEN t.OrderDate IS NULL OR t.CustomerID IS NULL THEN 0 ELSE CAST(coalesce((
    SELECT sum(Returned) FROM typed_history e WHERE e.CustomerID = t.CustomerID AND e.OrderDate < t.OrderDate), 0)
    > 1 AS INTEGER) END AS RepeatReturnFlag,
  CASE WHEN t.OrderDate IS NULL OR t.ProductDepartment IS NULL THEN NULL ELSE (
    SELECT avg(Returned) FROM typed_history e
    WHERE e.ProductDepartment = t.ProductDepartment AND e.OrderDate < t.OrderDate) END AS ProductReturnRate,
  CASE WHEN t.OrderDate IS NULL OR t.CustomerID IS NULL THEN NULL ELSE (
    SELECT avg(Returned) FROM (
      SELECT Returned FROM ordered e WHERE e.CustomerID = t.CustomerID AND e.OrderDate < t.OrderDate
      ORDER BY s DESC LIMIT 10)) END AS RecentReturnRate
FROM typed_history t""")
