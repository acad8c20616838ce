"""The fifteen item features and the customer profile behind them.

Feature set (all computed from typed item rows):

* per row: msrp, PriceSensitivity, Season, CustomerAge, Holiday, DayOfWeek
* per order: MultiItemOrder (the order has more than one item row)
* per customer: RepeatReturnFlag, CustomerLifetimeValue, OrderFrequency,
  DaysSinceFirstOrder, AvgDaysBetweenOrders
* per customer, in date order: RecentReturnRate (mean label of the last ten rows,
  the row itself included), DaysBetweenOrders (gap to the previous row)
* per department: ProductReturnRate (mean label)

The label-based features include the row's own label, as the original training
job defines them; `restock.operators.pointintime.point_in_time_features` gives the
leak-free variant.

Execution plan: a customer's rows are shuffled and sorted once, and windows give the
totals and the ordered features.  Only customers with more rows than a segment take the
longer way: totals from a grouped aggregate over *blocks* (customer, day, ID prefix) and
ordered features from bounded segments (see `restock.operators.sequence`).  The order
sizes come from a grouped count joined back on the order id, and the department rates
from a broadcast of a table whose size is checked.  Rows without a customer are customers
of their own and take a plain projection.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from restock.functions.calendar import HOLIDAY_END, HOLIDAY_START, age_in_years, holiday_flag, season, weekday_name
from restock.functions.pricing import msrp, price_sensitivity
from restock.operators.joins import broadcast_if_small, left_lookup
from restock.operators.pointintime import point_in_time_features
from restock.operators.sequence import NULL_DATE_KEY, in_day_order, segment_frame
from restock.sources.typed import HISTORY_COLUMNS

FEATURE_COLUMNS = ["msrp", "RepeatReturnFlag", "MultiItemOrder", "Season", "CustomerAge", "Holiday",
                   "DaysSinceFirstOrder", "CustomerLifetimeValue", "OrderFrequency", "ProductReturnRate",
                   "DayOfWeek", "RecentReturnRate", "PriceSensitivity", "DaysBetweenOrders",
                   "AvgDaysBetweenOrders"]

RECENT_ROWS = 10
LABEL_FEATURES = ["RepeatReturnFlag", "ProductReturnRate", "RecentReturnRate"]


def row_features(df: DataFrame, holiday_start: dt.date = HOLIDAY_START,
                 holiday_end: dt.date = HOLIDAY_END) -> DataFrame:
    """Features that depend on the row alone; plain expressions inside one codegen stage."""
    return df.withColumns({
        "msrp": msrp(),
        "Season": season("OrderDate"),
        "CustomerAge": age_in_years("CustomerBirthDate", "OrderDate"),
        "Holiday": holiday_flag("OrderDate", holiday_start, holiday_end),
        "DayOfWeek": weekday_name("OrderDate"),
    }).withColumn("PriceSensitivity", price_sensitivity())


def order_sizes(df: DataFrame, order: str = "OrderID") -> DataFrame:
    """Item rows per non-null order id; map-side partial counts before the shuffle."""
    return df.where(F.col(order).isNotNull()).groupBy(order).agg(F.count(F.lit(1)).alias("_order_rows"))


def order_size_flag(df: DataFrame, order: str = "OrderID", sizes: DataFrame | None = None) -> DataFrame:
    """Add MultiItemOrder: 1 when the order id occurs on more than one row of `df`.

    `sizes` (from `order_sizes`) may be computed from a narrower frame with the same
    rows, so the count reads only the order id column.
    """
    sizes = sizes if sizes is not None else order_sizes(df, order)
    joined = left_lookup(df, sizes, order, broadcast_rows=0)
    return (joined.withColumn("MultiItemOrder", F.coalesce((F.col("_order_rows") > 1).cast("int"), F.lit(0)))
            .drop("_order_rows"))


def department_rates(df: DataFrame, department: str = "ProductDepartment", label: str = "Returned") -> DataFrame:
    """Mean non-null label per non-null department; null where none is labelled."""
    return (df.where(F.col(department).isNotNull())
            .groupBy(department).agg(F.avg(F.col(label).cast("double")).alias("ProductReturnRate")))


def attach_department_rate(df: DataFrame, rates: DataFrame, department: str = "ProductDepartment") -> DataFrame:
    """Look up ProductReturnRate by exact department text (broadcast when small)."""
    return df.join(broadcast_if_small(rates), department, "left")


def customer_profile(df: DataFrame, customer: str = "CustomerID") -> DataFrame:
    """One row per non-null customer: totals over the whole history.

    A grouped aggregate with map-side partial aggregation, so a customer with a
    huge share of rows costs no more than any other.  AvgDaysBetweenOrders is the
    mean gap over the customer's rows in date order, first row counting 0; those
    gaps telescope, so their sum is last date minus first date.
    """
    return (df.where(F.col(customer).isNotNull()).groupBy(customer).agg(
        F.min("OrderDate").alias("FirstOrderDate"),
        F.coalesce(F.sum("PurchasePrice"), F.lit(0.0)).alias("CustomerLifetimeValue"),
        F.count(F.lit(1)).alias("OrderFrequency"),
        F.avg("PurchasePrice").alias("AvgPurchaseCost"),
        F.coalesce(F.sum("Returned"), F.lit(0)).cast("bigint").alias("TotalReturns"),
        F.max("OrderDate").alias("_last"),
    ).select(
        customer, "FirstOrderDate", "CustomerLifetimeValue", "OrderFrequency", "AvgPurchaseCost", "TotalReturns",
        (F.col("TotalReturns") > 1).cast("int").alias("RepeatReturnFlag"),
        (F.coalesce(F.datediff("_last", "FirstOrderDate"), F.lit(0)) / F.col("OrderFrequency"))
        .alias("AvgDaysBetweenOrders"),
    ))


def _whole_customers(known: DataFrame, customer: str, date: str, label: str, recent_rows: int) -> DataFrame:
    """Totals and in-order features of customers that each fit in a task: one shuffle and one sort."""
    w = Window.partitionBy(customer).orderBy("_day", *in_day_order(known))
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return known.select(
        "*",
        F.count(F.lit(1)).over(whole).alias("OrderFrequency"),
        F.coalesce(F.sum("PurchasePrice").over(whole), F.lit(0.0)).alias("CustomerLifetimeValue"),
        F.coalesce(F.sum(label).over(whole), F.lit(0)).alias("_total_ret"),
        F.min(date).over(whole).alias("FirstOrderDate"),
        F.max(date).over(whole).alias("_last_date"),
        F.count(date).over(whole).alias("_dated_rows"),
        F.row_number().over(w).cast("bigint").alias("seq"),
        F.lag(date).over(w).alias("PreviousOrderDate"),
        F.avg(F.col(label).cast("double")).over(w.rowsBetween(-(recent_rows - 1), 0)).alias("RecentReturnRate"),
    ).drop("_day")


def _large_customers(known: DataFrame, customer: str, date: str, label: str, prefix_len: int, segment_rows: int,
                     recent_rows: int) -> DataFrame:
    """The same for customers of any size, by blocks and segments (see `restock.operators.sequence`)."""
    block = [customer, "_day", "_pre"]
    known = known.withColumn("_pre", F.substring(F.col("ID"), 1, prefix_len))
    numbered = known.withColumn(
        "_r", F.row_number().over(Window.partitionBy(*block).orderBy(*in_day_order(known))))

    blocks = numbered.groupBy(*block).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("PurchasePrice").alias("_spend"),
        F.sum(label).alias("_ret"),
        F.min(date).alias("_first"),
        F.max(date).alias("_last"),
        F.count(date).alias("_dated"),
    )
    running = Window.partitionBy(customer).orderBy("_day", "_pre").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(customer)
    block_info = blocks.select(
        *block,
        F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_off"),
        F.sum("_n").over(whole).alias("OrderFrequency"),
        F.coalesce(F.sum("_spend").over(whole), F.lit(0.0)).alias("CustomerLifetimeValue"),
        F.coalesce(F.sum("_ret").over(whole), F.lit(0)).alias("_total_ret"),
        F.min("_first").over(whole).alias("FirstOrderDate"),
        F.max("_last").over(whole).alias("_last_date"),
        F.sum("_dated").over(whole).alias("_dated_rows"),
    )
    sequenced = (numbered.join(block_info, block, "inner")
                 .withColumn("seq", (F.col("_off") + F.col("_r")).cast("bigint"))
                 .drop("_r", "_off", "_day", "_pre"))

    framed, w = segment_frame(sequenced, customer, "seq", halo=recent_rows - 1, segment_rows=segment_rows)
    return (framed
            .withColumn("PreviousOrderDate", F.lag(date).over(w))
            .withColumn("RecentReturnRate",
                        F.avg(F.col(label).cast("double")).over(w.rowsBetween(-(recent_rows - 1), 0)))
            .where(~F.col("_halo")).drop("_halo", "_seg"))


def customer_history(df: DataFrame, customer: str = "CustomerID", date: str = "OrderDate",
                     label: str = "Returned", prefix_len: int = 2, segment_rows: int = 1_000_000,
                     recent_rows: int = RECENT_ROWS, first_gap: int | None = 0) -> DataFrame:
    """Add the per-customer and in-order features to every row.

    Adds seq, PreviousOrderDate, DaysBetweenOrders, AvgDaysBetweenOrders,
    RecentReturnRate, RepeatReturnFlag, CustomerLifetimeValue, OrderFrequency,
    FirstOrderDate and DaysSinceFirstOrder.

    `first_gap=0` (the training job's form) gives the first row, and any row next to
    a missing date, a gap of 0 that counts in the mean.  `first_gap=None` (the
    exploratory form) leaves those gaps null and out of the mean: the mean is then
    (last date - first date) / (dated rows - 1), null with fewer than two dated rows.
    """
    known = (df.where(F.col(customer).isNotNull())
             .withColumn("_day", F.coalesce(F.unix_date(F.col(date)), F.lit(NULL_DATE_KEY))))
    # Few customers, if any, have more rows than a segment; all others are moved and sorted once.
    large = [r[0] for r in known.groupBy(customer).count().where(F.col("count") > segment_rows).select(customer).collect()]
    ordered = _whole_customers(known.where(~F.col(customer).isin(large)) if large else known, customer, date, label, recent_rows)
    if large:
        ordered = ordered.unionByName(_large_customers(known.where(F.col(customer).isin(large)), customer, date, label, prefix_len,
                                                       segment_rows, recent_rows))
    span = F.datediff("_last_date", "FirstOrderDate")
    if first_gap is None:
        gap = F.datediff(date, "PreviousOrderDate")
        mean_gap = F.when(F.col("_dated_rows") >= 2, span / (F.col("_dated_rows") - 1))
    else:
        gap = F.coalesce(F.datediff(date, "PreviousOrderDate"), F.lit(first_gap))
        # Dated rows come first in customer order, so their gaps telescope to `span`;
        # every other row takes `first_gap`.
        filled = F.col("OrderFrequency") - F.greatest(F.col("_dated_rows") - 1, F.lit(0))
        mean_gap = (F.coalesce(span, F.lit(0)) + F.lit(first_gap) * filled) / F.col("OrderFrequency")
    known_out = ordered.select(
        *[c for c in ordered.columns if c not in ("_total_ret", "_last_date", "_dated_rows")],
        (F.col("_total_ret") > 1).cast("int").alias("RepeatReturnFlag"),
        gap.alias("DaysBetweenOrders"),
        mean_gap.alias("AvgDaysBetweenOrders"),
        F.datediff(date, "FirstOrderDate").alias("DaysSinceFirstOrder"),
    )

    lone_gap = F.lit(None).cast("int") if first_gap is None else F.lit(first_gap)
    anonymous = df.where(F.col(customer).isNull()).withColumns({
        "OrderFrequency": F.lit(1).cast("bigint"),
        "CustomerLifetimeValue": F.coalesce(F.col("PurchasePrice"), F.lit(0.0)),
        "FirstOrderDate": F.col(date),
        "seq": F.lit(1).cast("bigint"),
        "PreviousOrderDate": F.lit(None).cast("date"),
        "RecentReturnRate": F.col(label).cast("double"),
        "RepeatReturnFlag": F.lit(0),
        "DaysBetweenOrders": lone_gap,
        "AvgDaysBetweenOrders": lone_gap.cast("double"),
        "DaysSinceFirstOrder": F.when(F.col(date).isNotNull(), F.lit(0)),
    })
    return known_out.unionByName(anonymous)


def feature_table(df: DataFrame, department_lookup: DataFrame | None = None,
                  holiday_start: dt.date = HOLIDAY_START, holiday_end: dt.date = HOLIDAY_END,
                  prefix_len: int = 2, segment_rows: int = 1_000_000, point_in_time: bool = False) -> DataFrame:
    """The 12 typed columns plus the 15 features, one row per input row.

    `department_lookup` (ProductDepartment, ProductReturnRate) defaults to the rates
    of `df` itself, as in training.  With `point_in_time`, RepeatReturnFlag,
    ProductReturnRate and RecentReturnRate use only rows of strictly earlier days
    (`restock.operators.pointintime.point_in_time_features`), so no row sees its own or a
    later label; use it to judge model quality without leakage.
    """
    extra = [c for c in df.columns if c not in HISTORY_COLUMNS]
    present = [c for c in HISTORY_COLUMNS if c in df.columns]
    source = df
    if point_in_time:
        source = point_in_time_features(df).withColumnsRenamed(
            {c: f"_pit_{c}" for c in LABEL_FEATURES})
    rates = department_lookup if department_lookup is not None else department_rates(df)
    history = customer_history(source, prefix_len=prefix_len, segment_rows=segment_rows)
    with_orders = order_size_flag(history, sizes=order_sizes(df))
    if point_in_time:
        out = with_orders.drop(*LABEL_FEATURES).withColumnsRenamed({f"_pit_{c}": c for c in LABEL_FEATURES})
    else:
        out = attach_department_rate(with_orders, rates)
    # Last, so that the rows are moved without them.
    return row_features(out, holiday_start, holiday_end).select(*present, *FEATURE_COLUMNS, *extra)
