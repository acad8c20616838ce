"""Per-customer row order without funnelling a hot customer through one task.

Rolling and gap features need each customer's rows in (OrderDate, ID) order.  The
obvious `Window.partitionBy(customer).orderBy(...)` sorts a whole customer inside a
single task, and one business account can hold a large share of all rows.  Here
the order is built in pieces instead:

1. Rows are cut into *blocks*: (customer, order day, first characters of ID).  Blocks
   are contiguous runs of the customer order, because ID order refines prefix order.
   Each block is numbered internally with a window partitioned by the block key.
2. One row per block (a much smaller table) gets its running row offset with a
   window over the customer's blocks.
3. Offset plus in-block number gives `seq`, the row's 1-based position.  Blocks are
   joined back on the same key the block window hashed on, so that side is not
   shuffled again.
4. Rolling frames and lags then run in fixed-size *segments* of `seq` with a halo of
   the preceding rows duplicated in, so every task holds at most `segment_rows`
   plus a few rows no matter how big a customer is.

Ties on (OrderDate, ID) are broken by the label and then the other item columns
(nulls last), which makes the order total: only fully identical rows tie, and those
are interchangeable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NULL_DATE_KEY = 2147483647  # sorts null order dates after every real day

# Order of rows tied on (OrderDate, ID): label first, then the remaining item columns,
# all ascending with nulls last, so that the customer order is total and reproducible.
TIE_COLUMNS = ["Returned", "OrderID", "CustomerState", "CustomerBirthDate", "ProductDepartment", "ProductSize",
               "ProductCost", "DiscountPct", "PurchasePrice"]


def in_day_order(df: DataFrame, row_id: str = "ID") -> list[Column]:
    """Sort expressions for rows of one customer and day: ID, then the tie columns present."""
    return [F.col(row_id).asc()] + [F.col(c).asc_nulls_last() for c in TIE_COLUMNS if c in df.columns]


def _day_key(date_col: str) -> Column:
    return F.coalesce(F.unix_date(F.col(date_col)), F.lit(NULL_DATE_KEY))


def sequence_rows(df: DataFrame, customer: str = "CustomerID", date: str = "OrderDate",
                  row_id: str = "ID", label: str | None = "Returned", prefix_len: int = 2,
                  seq_col: str = "seq") -> DataFrame:
    """Add `seq`: the 1-based position of each row among its customer's rows.

    Order: `date` ascending with nulls last, then `row_id`, then `TIE_COLUMNS`.
    Rows whose customer is null are each a customer of their own and get 1.  The
    helper columns `_day` and `_pre` are left on the result for `segment_frame`.
    """
    keyed = (df.withColumn("_day", _day_key(date))
             .withColumn("_pre", F.substring(F.col(row_id), 1, prefix_len)))
    anonymous = keyed.where(F.col(customer).isNull()).withColumn(seq_col, F.lit(1).cast("bigint"))
    known = keyed.where(F.col(customer).isNotNull())

    block = [customer, "_day", "_pre"]
    numbered = known.withColumn("_r", F.row_number().over(Window.partitionBy(*block).orderBy(*in_day_order(known, row_id))))

    sizes = numbered.groupBy(*block).agg(F.count(F.lit(1)).alias("_n"))
    before = (Window.partitionBy(customer).orderBy("_day", "_pre")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select(*block, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))

    sequenced = (numbered.join(offsets, block, "inner")
                 .withColumn(seq_col, (F.col("_off") + F.col("_r")).cast("bigint"))
                 .drop("_r", "_off"))
    return sequenced.unionByName(anonymous)


def segment_frame(df: DataFrame, customer: str, seq_col: str, halo: int,
                  segment_rows: int = 1_000_000) -> tuple[DataFrame, Window]:
    """Prepare bounded windows over each customer's `seq` order.

    `df` must hold rows of known customers only.  Returns the rows, with the `halo`
    rows before each segment duplicated into it
    (flagged `_halo`), and the window to use.  Any frame reaching at most `halo`
    rows back is exact on the non-halo rows; drop the halo rows afterwards.
    Customers smaller than a segment produce no duplicates at all.
    """
    pos = F.col(seq_col) - 1
    seg = F.floor(pos / segment_rows)
    # One pass: each row goes to its own segment and, as halo, to every later segment
    # whose first row lies at most `halo` rows after it.
    targets = F.sequence(seg, F.floor((pos + halo) / segment_rows))
    framed = (df.withColumn("_seg", F.explode(targets))
              .withColumn("_halo", F.col("_seg") != seg))
    window = Window.partitionBy(customer, "_seg").orderBy(seq_col)
    return framed, window
