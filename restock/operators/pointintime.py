"""Label-based features computed from strictly earlier days only.

The training features include each row's own label (and later ones); these
variants only look at rows of earlier order days, so they can be used to judge a
model without leakage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from restock.operators.joins import left_lookup
from restock.operators.sequence import NULL_DATE_KEY, in_day_order, segment_frame


def point_in_time_features(df: DataFrame, customer: str = "CustomerID", department: str = "ProductDepartment",
                           date: str = "OrderDate", label: str = "Returned", prefix_len: int = 2,
                           segment_rows: int = 1_000_000) -> DataFrame:
    """RepeatReturnFlag, ProductReturnRate and RecentReturnRate from strictly earlier days.

    Rows of the same day, the row itself and its repeats never count.  All three come
    from per-(key, day) tables, which are small next to the rows: running label sums
    over earlier days per customer and per department, and for the recent rate the
    mean label of the ten rows just before the day's first row in customer order.
    A null date or key gives flag 0 and null rates.
    """
    lab = F.col(label)
    dated = df.where(F.col(date).isNotNull())
    earlier = Window.orderBy(date).rowsBetween(Window.unboundedPreceding, -1)

    cust_days = (dated.where(F.col(customer).isNotNull()).groupBy(customer, date)
                 .agg(F.sum(lab).alias("_ret"), F.count(F.lit(1)).alias("_rows")))
    cust_days = cust_days.select(
        customer, date,
        (F.coalesce(F.sum("_ret").over(earlier.partitionBy(customer)), F.lit(0)) > 1).cast("int")
        .alias("_pit_flag"))

    dept_days = (dated.where(F.col(department).isNotNull()).groupBy(department, date)
                 .agg(F.sum(lab).alias("_ret"), F.count(lab).alias("_lab")))
    w_dept = earlier.partitionBy(department)
    dept_days = dept_days.select(
        department, date,
        F.try_divide(F.sum("_ret").over(w_dept).cast("double"), F.sum("_lab").over(w_dept)).alias("_pit_rate"))

    # Recent rate: number each customer's rows (see restock.operators.sequence), then on
    # the first row of every day average the ten rows before it.
    known = (dated.where(F.col(customer).isNotNull())
             .withColumn("_day", F.coalesce(F.unix_date(F.col(date)), F.lit(NULL_DATE_KEY)))
             .withColumn("_pre", F.substring(F.col("ID"), 1, prefix_len))
             .select(customer, date, "_day", "_pre", *[c for c in df.columns if c not in (customer, date)]))
    block = [customer, "_day", "_pre"]
    numbered = known.withColumn(
        "_r", F.row_number().over(Window.partitionBy(*block).orderBy(*in_day_order(known))))
    sizes = numbered.groupBy(*block).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(*block, F.coalesce(F.sum("_n").over(
        Window.partitionBy(customer).orderBy("_day", "_pre").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_off"))
    seqd = numbered.join(offsets, block).withColumn("seq", (F.col("_off") + F.col("_r")).cast("bigint"))
    framed, w = segment_frame(seqd, customer, "seq", halo=10, segment_rows=segment_rows)
    starts = (framed.withColumn("_prev10", F.avg(lab.cast("double")).over(w.rowsBetween(-10, -1)))
              .where(~F.col("_halo") & (F.col("_r") == 1))
              .withColumn("_first_of_day", F.min("seq").over(Window.partitionBy(customer, "_day")))
              .where(F.col("seq") == F.col("_first_of_day"))
              .select(customer, date, "_prev10"))
    cust_days = cust_days.join(starts, [customer, date], "left")

    out = left_lookup(left_lookup(df, cust_days, [customer, date], broadcast_rows=0), dept_days, [department, date])
    return out.withColumns({
        "RepeatReturnFlag": F.coalesce(F.col("_pit_flag"), F.lit(0)),
        "ProductReturnRate": F.col("_pit_rate"),
        "RecentReturnRate": F.col("_prev10"),
    }).drop("_pit_flag", "_pit_rate", "_prev10")
