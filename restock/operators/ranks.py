"""Exact positions in sorted order without a task that holds a whole column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from restock.sources.sinks import scratch_table


def with_totals_before(rows: DataFrame, key: str, order: str | list[str], amounts: list[str]) -> DataFrame:
    """Add `<amount>_before`: the sum of each amount over the rows of the same key with a smaller `order`.

    `order` names one or more columns, unique together within a key.  Rows are range-partitioned by key and order.  The totals
    of each part are a small table that tells what lies before it, and only within
    a part are rows added up one by one.
    """
    order = [order] if isinstance(order, str) else order
    parts = scratch_table(rows.repartitionByRange(key, *order).withColumn("_part", F.spark_partition_id()))
    earlier = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.groupBy(key, "_part").agg(*(F.sum(a).alias(a) for a in amounts)).select(
        key, "_part", *(F.coalesce(F.sum(a).over(earlier), F.lit(0)).alias(f"_{a}") for a in amounts))
    smaller = Window.partitionBy(key, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (parts.join(offsets, [key, "_part"])
            .withColumns({f"{a}_before": F.col(f"_{a}") + F.coalesce(F.sum(a).over(smaller), F.lit(0)) for a in amounts})
            .drop("_part", *(f"_{a}" for a in amounts)))


def quantiles(values: DataFrame, key: str, value: str, shares: list[float]) -> DataFrame:
    """Exact quantiles per key with linear interpolation: `key` and `quantiles`, an array in the order of `shares`.

    Equal values are counted first, so a column of few values costs next to nothing.  Nulls are left out.
    """
    counts = values.where(F.col(value).isNotNull()).groupBy(key, F.col(value).alias("_value")).agg(F.count("*").alias("_n"))
    placed = with_totals_before(counts, key, "_value", ["_n"])
    sizes = placed.groupBy(key).agg(F.sum("_n").alias("_size"))

    def at(place: Column) -> Column:
        return F.max(F.when((F.col("_n_before") <= place) & (place < F.col("_n_before") + F.col("_n")), F.col("_value")))

    ends = []
    for share in shares:
        place = (F.col("_size") - 1) * F.lit(share)
        ends.append(F.struct(at(F.floor(place)).alias("low"), at(F.ceil(place)).alias("high"),
                             F.max(place - F.floor(place)).alias("part")))
    found = placed.join(sizes, key).groupBy(key).agg(F.array(*ends).alias("_ends"))
    return found.select(key, F.transform("_ends", lambda e: e["low"] + (e["high"] - e["low"]) * e["part"]).alias("quantiles"))


def distribution_distance(values: DataFrame, key: str, value: str, side: str) -> DataFrame:
    """Largest difference between the cumulative shares of two sides, per key: `key`, `distance`.

    `side` is true or false.  The distance is null where one side has no value; nulls are left out.
    """
    counts = values.where(F.col(value).isNotNull()).groupBy(key, F.col(value).alias("_value")).agg(
        F.count_if(side).alias("_a"), F.count_if(~F.col(side)).alias("_b"))
    placed = with_totals_before(counts, key, "_value", ["_a", "_b"])
    sizes = placed.groupBy(key).agg(F.sum("_a").alias("_all_a"), F.sum("_b").alias("_all_b"))

    def share(c: str) -> Column:
        return F.try_divide(F.col(f"{c}_before") + F.col(c), F.col(f"_all{c}"))

    return placed.join(sizes, key).groupBy(key).agg(F.max(F.abs(share("_a") - share("_b"))).alias("distance"))
