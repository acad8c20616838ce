"""Profiling aggregates: summaries, counts, histograms, box statistics and densities.

Multi-column profiles first `unpivot` the columns to (column, value) pairs, so one
scan and one grouped aggregate serve any number of columns; every aggregate here
combines map-side before its shuffle.  Where a statistic needs a global scalar
(a histogram's range, a density's bandwidth), that scalar is aggregated first and
read back as a literal: a bounded, one-row result.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from restock.operators.ranks import quantiles

QUARTILES = [0.25, 0.5, 0.75]


def unpivot_values(df: DataFrame, columns: list[str], ids: list[str] | None = None,
                   value_type: str = "double") -> DataFrame:
    """Long form: one row per input row and column, as (ids..., column, value)."""
    ids = ids or []
    cast = df.select(*ids, *[F.col(c).cast(value_type).alias(c) for c in columns])
    return cast.unpivot(ids, columns, "column", "value")


def numeric_summary(df: DataFrame, columns: list[str], by: list[str] | None = None) -> DataFrame:
    """count, mean, sample std, min, exact linear-interpolated quartiles and max per column."""
    by = by or []
    long = unpivot_values(df, columns, ids=by).select(F.struct(*by, "column").alias("key"), "value")
    value = F.col("value")
    moments = long.groupBy("key").agg(F.count(value).alias("count"), F.avg(value).alias("mean"), F.stddev_samp(value).alias("std"),
                                      F.min(value).alias("min"), F.max(value).alias("max"))
    quartiles = quantiles(long, "key", "value", QUARTILES)
    return moments.join(quartiles, "key", "left").select(
        "key.*", "count", "mean", "std", "min", *(F.col("quantiles")[i].alias(p) for i, p in enumerate(("p25", "p50", "p75"))), "max")


def approx_quartiles(df: DataFrame, columns: list[str], accuracy: int = 10_000) -> DataFrame:
    """Quartiles within a rank error of 1/accuracy (Greenwald-Khanna sketches); exact count."""
    long = unpivot_values(df, columns)
    q = F.percentile_approx("value", QUARTILES, accuracy)
    return long.groupBy("column").agg(
        F.count("value").alias("count"), q.getItem(0).alias("p25"), q.getItem(1).alias("p50"),
        q.getItem(2).alias("p75"))


def categorical_summary(df: DataFrame, columns: list[str]) -> DataFrame:
    """count, distinct values, most frequent value (smallest on ties) and its frequency per column.

    Two grouped aggregates: (column, value) counts, then per column.  The second one
    combines map-side too, so a column with billions of distinct values does not end
    up in one task.  A column of nulls keeps its row, without a most frequent value.
    """
    long = unpivot_values(df, columns, value_type="string")
    counts = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    known = F.col("value").isNotNull()
    best = F.min(F.when(known, F.struct((-F.col("n")).alias("neg"), F.col("value").alias("v"))))
    return counts.groupBy("column").agg(
        F.sum(F.when(known, F.col("n")).otherwise(0)).alias("count"),
        F.count("value").alias("unique"),
        best.alias("_best"),
    ).select("column", "count", "unique", F.col("_best.v").alias("top"), (-F.col("_best.neg")).alias("freq"))


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Rows per non-null value (shown as text), most frequent first, value ascending on ties."""
    v = F.col(column).cast("string")
    return (df.where(v.isNotNull()).groupBy(v.alias("value")).agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.desc("count"), F.asc("value")))


def label_counts(df: DataFrame, column: str, label: str = "Returned") -> DataFrame:
    """(value, Kept, Returned): label 0 and 1 counts per non-null value, null labels left out."""
    v = F.col(column).cast("string")
    lab = F.col(label)
    return (df.where(v.isNotNull() & lab.isNotNull()).groupBy(v.alias("value"))
            .agg(F.count_if(lab == 0).alias("Kept"), F.count_if(lab == 1).alias("Returned")))


def label_contingency(df: DataFrame, column: str, label: str = "Returned") -> DataFrame:
    """One row per value and label 0 / 1 with its item count, zero cells included."""
    wide = label_counts(df, column, label)
    return (wide.select("value", F.explode(F.array(
        F.struct(F.lit(0).alias("Returned"), F.col("Kept").alias("items")),
        F.struct(F.lit(1).alias("Returned"), F.col("Returned").alias("items")))).alias("c"))
        .select("value", "c.Returned", "c.items"))


def return_rate_by_category(df: DataFrame, column: str, label: str = "Returned") -> DataFrame:
    """Percent returned per value, highest first, value ascending on ties."""
    wide = label_counts(df, column, label)
    return (wide.withColumn("PercentReturned", 100.0 * F.col("Returned") / (F.col("Kept") + F.col("Returned")))
            .orderBy(F.desc("PercentReturned"), F.asc("value")))


def label_share(df: DataFrame, column: str, label: str = "Returned") -> DataFrame:
    """Share of label 0 and 1 rows within each value (row-normalised crosstab)."""
    cells = label_contingency(df, column, label)
    total = F.sum("items").over(Window.partitionBy("value"))
    return cells.select(F.col("value").alias(column), "Returned", (F.col("items") / total).alias("share"))


def _bin_expr(value: Column, lo: float, hi: float, bins: int) -> Column:
    return F.least(F.lit(bins), (F.lit(1) + F.floor(F.lit(float(bins)) * (value - F.lit(lo)) / F.lit(hi - lo)))
                   .cast("int"))


def equal_width_histogram(spark: SparkSession, df: DataFrame, column: str, bins: int = 30) -> DataFrame:
    """Equal-width histogram over the column's own range, empty bins included.

    A constant column gets the range value - 0.5 to value + 0.5.  Values fall in
    bin min(bins, 1 + floor(bins * (v - lo) / (hi - lo))), so the top edge belongs
    to the last bin.
    """
    v = F.col(column).cast("double")
    stats = df.agg(F.min(v).alias("lo"), F.max(v).alias("hi")).first()
    schema = "bin int, lower double, upper double, count bigint"
    if stats["lo"] is None:
        return spark.createDataFrame([], schema)
    lo, hi = float(stats["lo"]), float(stats["hi"])
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    counts = (df.where(v.isNotNull()).groupBy(_bin_expr(v, lo, hi, bins).alias("bin"))
              .agg(F.count(F.lit(1)).alias("count")))
    edges = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    width = F.lit(hi - lo) / F.lit(float(bins))
    return (edges.join(F.broadcast(counts), "bin", "left")
            .select("bin", (F.lit(lo) + (F.col("bin") - 1) * width).alias("lower"),
                    (F.lit(lo) + F.col("bin") * width).alias("upper"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")))


def grouped_histograms(spark: SparkSession, df: DataFrame, group: str, columns: list[str],
                       bins: int = 30) -> DataFrame:
    """Per group and column: an equal-width histogram over that group's own range.

    Output: group, column, bin, lower, upper, count, density; density is
    count / (n * width), null for a constant column whose range was widened.
    """
    long = unpivot_values(df, columns, ids=[group]).where(F.col("value").isNotNull() & F.col(group).isNotNull())
    ranges = long.groupBy(group, "column").agg(F.min("value").alias("lo0"), F.max("value").alias("hi0"),
                                               F.count(F.lit(1)).alias("n"))
    ranges = ranges.select(
        group, "column", "n", (F.col("lo0") == F.col("hi0")).alias("widened"),
        F.when(F.col("lo0") == F.col("hi0"), F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
        F.when(F.col("lo0") == F.col("hi0"), F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi"))
    # One row per (group, column): a small table, broadcast to bin every value.
    binned = long.join(F.broadcast(ranges), [group, "column"]).select(
        group, "column",
        F.least(F.lit(bins), (F.lit(1) + F.floor(F.lit(float(bins)) * (F.col("value") - F.col("lo"))
                                                 / (F.col("hi") - F.col("lo")))).cast("int")).alias("bin"))
    counts = binned.groupBy(group, "column", "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = ranges.select("*", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    out = grid.join(counts, [group, "column", "bin"], "left").select(
        group, "column", "bin",
        (F.col("lo") + (F.col("bin") - 1) * width).alias("lower"),
        (F.col("lo") + F.col("bin") * width).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"), "n", "widened")
    return out.select(group, "column", "bin", "lower", "upper", "count",
                      F.when(~F.col("widened"), F.col("count") / (F.col("n") * (F.col("upper") - F.col("lower"))))
                      .alias("density"))


def year_distribution(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows per calendar year of each date column; null dates left out."""
    years = df.select(*[F.year(c).alias(c) for c in columns])
    long = years.unpivot([], columns, "column", "year").where(F.col("year").isNotNull())
    return long.groupBy("column", "year").agg(F.count(F.lit(1)).alias("items"))


def box_statistics(df: DataFrame, column: str, label: str = "Returned") -> DataFrame:
    """Quartiles, 1.5 IQR whiskers and outlier counts overall ('all') and per label.

    Pass one aggregates exact quartiles per group; pass two joins the (tiny) fence
    table back by broadcast and takes the whiskers and outlier counts.
    """
    v = F.col(column).cast("double")
    groups = F.explode(F.when(F.col(label).isNull(), F.array(F.lit("all")))
                       .otherwise(F.array(F.lit("all"), F.col(label).cast("string"))))
    long = df.where(v.isNotNull()).select(groups.alias("group_name"), v.alias("v"))
    quart = quantiles(long, "group_name", "v", QUARTILES).select(
        "group_name", *(F.col("quantiles")[i].alias(name) for i, name in enumerate(("q1", "median", "q3"))))
    quart = quart.withColumn("iqr", F.col("q3") - F.col("q1")).withColumns({
        "_lo": F.col("q1") - 1.5 * F.col("iqr"), "_hi": F.col("q3") + 1.5 * F.col("iqr")})
    # Values below the lower whisker are exactly those below the lower fence (the
    # whisker is the smallest value at or above it), and likewise above.
    fenced = long.join(F.broadcast(quart), "group_name")
    return fenced.groupBy("group_name").agg(
        F.first("q1").alias("q1"), F.first("median").alias("median"), F.first("q3").alias("q3"),
        F.first("iqr").alias("iqr"),
        F.min(F.when(F.col("v") >= F.col("_lo"), F.col("v"))).alias("lower_whisker"),
        F.max(F.when(F.col("v") <= F.col("_hi"), F.col("v"))).alias("upper_whisker"),
        F.count_if((F.col("v") < F.col("_lo")) | (F.col("v") > F.col("_hi"))).cast("bigint").alias("outliers"))


def kernel_density(spark: SparkSession, df: DataFrame, column: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density on an even grid from min - 3h to max + 3h.

    h = s * n^(-1/5) (Scott's rule, s the sample std).  Values are first counted per
    distinct value; every Arrow batch of (value, count) rows then adds its kernels at
    all grid points with NumPy, and Spark sums the per-batch vectors with a tree
    aggregation.  No join of values against the grid, and only the grid reaches the
    driver.
    """
    v = F.col(column).cast("double")
    stats = df.where(v.isNotNull()).agg(F.count(v).alias("n"), F.stddev_samp(v).alias("s"),
                                        F.min(v).alias("lo"), F.max(v).alias("hi")).first()
    schema = "point int, x double, density double"
    n, s = stats["n"], stats["s"]
    if not n or n < 2 or s is None or s == 0:
        return spark.createDataFrame([], schema)
    h = s * n ** (-0.2)
    start, stop = stats["lo"] - 3 * h, stats["hi"] + 3 * h
    step = (stop - start) / (points - 1)
    grid = np.array([start + i * step for i in range(points)])

    def partial(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            z = (grid[None, :] - pdf["v"].to_numpy()[:, None]) / h
            yield pd.DataFrame({"d": [(pdf["c"].to_numpy()[:, None] * np.exp(-z * z / 2)).sum(axis=0)]})

    counts = df.where(v.isNotNull()).groupBy(v.alias("v")).agg(F.count(F.lit(1)).cast("double").alias("c"))
    sums = counts.mapInPandas(partial, "d array<double>").select(array_to_vector("d").alias("d"))
    total = sums.agg(Summarizer.sum(F.col("d")).alias("t")).first()["t"].toArray()
    norm = n * h * math.sqrt(2 * math.pi)
    rows = [(i, float(x), float(d / norm)) for i, (x, d) in enumerate(zip(grid, total))]
    return spark.createDataFrame(rows, schema)
