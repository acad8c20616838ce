"""Trained lookups, features for new rows, and leak-free label features.

Training saves two lookups beside the model: a repeat-returner flag per customer
and a mean return rate per department.  Scoring attaches them to new rows (0 for
unseen keys) and recomputes the other features over history plus the new rows.
Leak-free label features are in `restock.operators.pointintime`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restock.operators import features as feat
from restock.operators.joins import broadcast_if_small, left_lookup
from restock.sources.typed import tagged_union

SCORING_FEATURE_COLUMNS = ["ID", "CustomerID", "msrp", "RepeatReturnFlag", "MultiItemOrder", "Season", "CustomerAge",
                           "Holiday", "DaysSinceFirstOrder", "CustomerLifetimeValue", "OrderFrequency",
                           "ProductReturnRate", "DayOfWeek", "RecentReturnRate", "PriceSensitivity",
                           "DaysBetweenOrders", "AvgDaysBetweenOrders"]
NUMERIC_FEATURES = ["msrp", "RepeatReturnFlag", "MultiItemOrder", "CustomerAge", "Holiday", "DaysSinceFirstOrder",
                    "CustomerLifetimeValue", "OrderFrequency", "ProductReturnRate", "RecentReturnRate",
                    "PriceSensitivity", "DaysBetweenOrders", "AvgDaysBetweenOrders"]


def customer_return_lookup(history: DataFrame) -> DataFrame:
    """(CustomerID, RepeatReturnFlag): 1 when the customer returned more than one item."""
    return feat.customer_profile(history).select("CustomerID", "RepeatReturnFlag")


def department_return_lookup(history: DataFrame) -> DataFrame:
    """(ProductDepartment, ProductReturnRate): mean non-null label per department."""
    return feat.department_rates(history)


def attach_trained_lookups(rows: DataFrame, customer_lookup: DataFrame, department_lookup: DataFrame) -> DataFrame:
    """Add RepeatReturnFlag and ProductReturnRate from the trained lookups; 0 when unseen.

    The customer lookup grows with the customer base, so it is joined by shuffle
    (null customers routed by row id, a hot customer split by AQE's skew handling);
    the department lookup is broadcast once its size is checked.
    """
    with_flag = left_lookup(rows, customer_lookup, "CustomerID", broadcast_rows=0)
    with_rate = with_flag.join(broadcast_if_small(department_lookup), "ProductDepartment", "left")
    return with_rate.withColumns({
        "RepeatReturnFlag": F.coalesce(F.col("RepeatReturnFlag"), F.lit(0)).cast("int"),
        "ProductReturnRate": F.coalesce(F.col("ProductReturnRate"), F.lit(0.0)),
    })


def scoring_features(history: DataFrame, scoring: DataFrame, customer_lookup: DataFrame,
                     department_lookup: DataFrame) -> DataFrame:
    """The fifteen features for each scoring row, drawing on the customers' history.

    History and new rows are stacked and the features computed over the stack; only
    the new rows are kept.  History is first cut down to the customers and orders the
    batch mentions (semi joins), which changes no value: other customers' rows never
    enter a new row's customer features, and order sizes only need the batch's
    orders.  The two trained features come from the lookups; numeric nulls become 0.
    """
    # A batch mentions far fewer customers and orders than the history holds; when the
    # measured key sets are small they are broadcast and the history is filtered in
    # place, without a shuffle.
    batch_customers = broadcast_if_small(
        scoring.where(F.col("CustomerID").isNotNull()).select("CustomerID").distinct())
    batch_orders = broadcast_if_small(scoring.where(F.col("OrderID").isNotNull()).select("OrderID").distinct())
    relevant = history.join(batch_customers, "CustomerID", "left_semi")
    stack = tagged_union(relevant, scoring)

    history_feats = feat.customer_history(stack)
    order_stack = tagged_union(history.join(batch_orders, "OrderID", "left_semi"), scoring)
    sized = left_lookup(history_feats.where(F.col("origin") == "test"), feat.order_sizes(order_stack),
                        "OrderID", broadcast_rows=0)
    sized = (sized.withColumn("MultiItemOrder", F.coalesce((F.col("_order_rows") > 1).cast("int"), F.lit(0)))
             .drop("_order_rows", "RepeatReturnFlag"))
    attached = attach_trained_lookups(sized, customer_lookup, department_lookup)
    filled = feat.row_features(attached).fillna(0, subset=NUMERIC_FEATURES)
    return filled.select(*SCORING_FEATURE_COLUMNS, *[c for c in scoring.columns if c not in SCORING_FEATURE_COLUMNS])
