"""Significance tests of a feature against the return label.

The test statistics are Spark aggregates over the rows; only the final tail
probability is evaluated in Python, on the one-row-per-feature result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from restock.functions.distributions import chi2_p_value, t_p_value
from restock.operators.profile import label_counts


def chi_square_statistic(df: DataFrame, column: str, label: str = "Returned") -> DataFrame:
    """One row: feature, statistic, dof for the value-by-label contingency table.

    Expected counts are row total * column total / n over the k x 2 table (zero cells
    kept); with one degree of freedom each |O - E| is first reduced by 0.5, not below
    0 (Yates).  Fewer than two values give statistic 0 and dof 0.  A label that never
    occurs leaves expected counts of 0 and an undefined (null) statistic.
    """
    cells = label_counts(df, column, label)
    everything = Window.partitionBy()  # the contingency table has one row per category value
    t = cells.select(
        "Kept", "Returned",
        (F.col("Kept") + F.col("Returned")).alias("row"),
        F.sum("Kept").over(everything).alias("c0"),
        F.sum("Returned").over(everything).alias("c1"),
        F.count(F.lit(1)).over(everything).alias("k"),
    ).withColumn("n", F.col("c0") + F.col("c1"))
    e0 = F.col("row") * F.col("c0") / F.col("n")
    e1 = F.col("row") * F.col("c1") / F.col("n")
    yates = F.when(F.col("k") == 2, F.lit(0.5)).otherwise(F.lit(0.0))

    def term(obs, exp):
        diff = F.greatest(F.abs(F.col(obs) - exp) - yates, F.lit(0.0))
        return F.try_divide(diff * diff, exp)

    terms = t.select("k", (term("Kept", e0) + term("Returned", e1)).alias("term"),
                     ((e0 == 0) | (e1 == 0)).alias("zero"))
    agg = terms.agg(F.sum("term").alias("s"), F.max("k").alias("k"), F.max("zero").alias("zero"))
    return agg.select(
        F.lit(column).alias("feature"),
        F.when(F.coalesce(F.col("k"), F.lit(0)) < 2, F.lit(0.0))
         .when(F.col("zero"), F.lit(None).cast("double")).otherwise(F.col("s")).alias("statistic"),
        F.greatest(F.coalesce(F.col("k"), F.lit(0)) - 1, F.lit(0)).cast("int").alias("dof"))


def chi_square_test(df: DataFrame, column: str, label: str = "Returned") -> DataFrame:
    """feature, statistic, dof, p_value (upper chi-square tail; 1 when dof is 0)."""
    stat = chi_square_statistic(df, column, label)
    return stat.withColumn("p_value", F.when(F.col("dof") == 0, F.lit(1.0))
                           .otherwise(chi2_p_value(F.col("statistic"), F.col("dof"))))


def welch_statistic(df: DataFrame, column: str, label: str = "Returned") -> DataFrame:
    """One row: feature, statistic t (kept minus returned) and Welch-Satterthwaite dof.

    Null when a group has fewer than two values or both sample variances are 0.
    """
    v = F.col(column).cast("double")
    lab = F.col(label)
    a = F.when(lab == 0, v)
    b = F.when(lab == 1, v)
    s = df.agg(F.count(a).alias("na"), F.avg(a).alias("ma"), F.var_samp(a).alias("va"),
               F.count(b).alias("nb"), F.avg(b).alias("mb"), F.var_samp(b).alias("vb"))
    sa = F.col("va") / F.col("na")
    sb = F.col("vb") / F.col("nb")
    ok = (F.col("na") >= 2) & (F.col("nb") >= 2) & ((F.col("va") > 0) | (F.col("vb") > 0))
    t = (F.col("ma") - F.col("mb")) / F.sqrt(sa + sb)
    dof = (sa + sb) * (sa + sb) / (sa * sa / (F.col("na") - 1) + sb * sb / (F.col("nb") - 1))
    return s.select(F.lit(column).alias("feature"), F.when(ok, t).alias("statistic"), F.when(ok, dof).alias("dof"))


def welch_t_test(df: DataFrame, column: str, label: str = "Returned") -> DataFrame:
    """feature, statistic, dof, p_value (two-sided Student t tail)."""
    stat = welch_statistic(df, column, label)
    return stat.withColumn("p_value", t_p_value(F.col("statistic"), F.col("dof")))


CATEGORICAL_SCREEN = ["ProductDepartment", "ProductSize", "CustomerState", "Season", "DayOfWeek", "Holiday",
                      "MultiItemOrder", "RepeatReturnFlag"]
NUMERIC_SCREEN = ["ProductCost", "DiscountPct", "PurchasePrice", "msrp", "PriceSensitivity", "CustomerAge",
                  "DaysSinceFirstOrder", "CustomerLifetimeValue", "OrderFrequency", "ProductReturnRate",
                  "RecentReturnRate", "DaysBetweenOrders", "AvgDaysBetweenOrders"]


def significance_screen(features: DataFrame, categorical: list[str] = CATEGORICAL_SCREEN,
                        numeric: list[str] = NUMERIC_SCREEN, label: str = "Returned") -> DataFrame:
    """Chi-square for categorical and Welch t for numeric features, by ascending p-value.

    All categorical features share one scan: the rows are unpivoted to
    (feature, value) before counting; the numeric ones share another.
    """
    lab = F.col(label)
    cat_long = (features.where(lab.isNotNull())
                .select(lab.alias("_y"), *[F.col(c).cast("string").alias(c) for c in categorical])
                .unpivot(["_y"], categorical, "feature", "value").where(F.col("value").isNotNull()))
    cells = cat_long.groupBy("feature", "value").agg(F.count_if(F.col("_y") == 0).alias("o0"),
                                                     F.count_if(F.col("_y") == 1).alias("o1"))
    per = Window.partitionBy("feature")
    t = cells.select("feature", "o0", "o1", (F.col("o0") + F.col("o1")).alias("row"),
                     F.sum("o0").over(per).alias("c0"), F.sum("o1").over(per).alias("c1"),
                     F.count(F.lit(1)).over(per).alias("k"))
    n = F.col("c0") + F.col("c1")
    e0, e1 = F.col("row") * F.col("c0") / n, F.col("row") * F.col("c1") / n
    yates = F.when(F.col("k") == 2, F.lit(0.5)).otherwise(F.lit(0.0))

    def term(obs, exp):
        diff = F.greatest(F.abs(F.col(obs) - exp) - yates, F.lit(0.0))
        return F.try_divide(diff * diff, exp)

    chi = (t.groupBy("feature").agg(F.sum(term("o0", e0) + term("o1", e1)).alias("s"), F.max("k").alias("k"),
                                    F.max((e0 == 0) | (e1 == 0)).alias("zero"))
           .select("feature",
                   F.when(F.col("k") < 2, F.lit(0.0)).when(F.col("zero"), F.lit(None).cast("double"))
                   .otherwise(F.col("s")).alias("statistic"),
                   F.greatest(F.col("k") - 1, F.lit(0)).alias("dof")))
    chi = chi.select("feature", F.lit("chi-square").alias("test_type"),
                     F.when(F.col("dof") == 0, F.lit(1.0)).otherwise(chi2_p_value(F.col("statistic"), F.col("dof")))
                     .alias("p_value"))
    # Features whose values are all null have no cells; they test as k = 0.
    present = chi.select("feature")
    absent = (features.sparkSession.createDataFrame([(c,) for c in categorical], "feature string")
              .join(present, "feature", "left_anti")
              .select("feature", F.lit("chi-square").alias("test_type"), F.lit(1.0).alias("p_value")))

    num_long = (features.where(lab.isNotNull())
                .select(lab.alias("_y"), *[F.col(c).cast("double").alias(c) for c in numeric])
                .unpivot(["_y"], numeric, "feature", "v").where(F.col("v").isNotNull()))
    a, b = F.when(F.col("_y") == 0, F.col("v")), F.when(F.col("_y") == 1, F.col("v"))
    s = num_long.groupBy("feature").agg(F.count(a).alias("na"), F.avg(a).alias("ma"), F.var_samp(a).alias("va"),
                                        F.count(b).alias("nb"), F.avg(b).alias("mb"), F.var_samp(b).alias("vb"))
    sa, sb = F.col("va") / F.col("na"), F.col("vb") / F.col("nb")
    ok = (F.col("na") >= 2) & (F.col("nb") >= 2) & ((F.col("va") > 0) | (F.col("vb") > 0))
    tstat = F.when(ok, (F.col("ma") - F.col("mb")) / F.sqrt(sa + sb))
    dof = F.when(ok, (sa + sb) * (sa + sb) / (sa * sa / (F.col("na") - 1) + sb * sb / (F.col("nb") - 1)))
    welch = s.select("feature", F.lit("t-test").alias("test_type"), t_p_value(tstat, dof).alias("p_value"))
    num_absent = (features.sparkSession.createDataFrame([(c,) for c in numeric], "feature string")
                  .join(welch.select("feature"), "feature", "left_anti")
                  .select("feature", F.lit("t-test").alias("test_type"), F.lit(None).cast("double").alias("p_value")))

    out = chi.unionByName(absent).unionByName(welch).unionByName(num_absent)
    band = (F.when(F.col("p_value") < 0.001, "<0.001").when(F.col("p_value") < 0.05, "<0.05")
            .when(F.col("p_value").isNotNull(), "not significant"))
    return out.withColumn("band", band).orderBy(F.asc_nulls_last("p_value"), "feature")
