"""Profiling, reporting and significance queries over the purchase history.

Each function takes a session and the folder holding the tables and returns a
DataFrame; `*_SQL` constants state the same results in DuckDB SQL for tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from restock.operators import features as feat
from restock.operators import metrics, profile, stattests
from restock.plans.ingest import AS_OF
from restock.plans.sql import DISTINCT_HISTORY_SQL, with_features
from restock.sources.tables import read_table
from restock.sources.typed import DATE_COLUMNS, TEXT_COLUMNS, typed_history, typed_items

NUMERIC_COLUMNS = ["ProductCost", "DiscountPct", "PurchasePrice", "Returned"]
AMOUNT_COLUMNS = ["ProductCost", "DiscountPct", "PurchasePrice"]
CLASS_PROFILE_COLUMNS = ["ProductCost", "DiscountPct", "PurchasePrice", "msrp", "PriceSensitivity", "CustomerAge",
                         "RecentReturnRate", "ProductReturnRate"]


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.feature_table(typed_history(spark, data_dir))


# ---------------------------------------------------------------- return rates

def department_return_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rate per department and the mean recent return rate of its rows."""
    rows = feat.customer_history(typed_history(spark, data_dir))
    lab = F.col("Returned")
    return (rows.where(F.col("ProductDepartment").isNotNull()).groupBy("ProductDepartment").agg(
        F.count(F.lit(1)).alias("Items"),
        F.count_if(lab == 1).alias("Returned"),
        F.count_if(lab.isin(0, 1)).alias("_labelled"),
        F.avg("RecentReturnRate").alias("MeanRecentReturnRate"))
        .select("ProductDepartment", "Items", "Returned",
                F.when(F.col("_labelled") > 0, 100.0 * F.col("Returned") / F.col("_labelled")).alias("PercentReturned"),
                "MeanRecentReturnRate")
        .orderBy(F.desc_nulls_last("PercentReturned"), F.asc("ProductDepartment")))


DEPARTMENT_RETURN_REPORT_SQL = with_features("""
SELECT ProductDepartment, count(*) AS Items, count(*) FILTER (WHERE Returned = 1) AS Returned,
  100.0 * count(*) FILTER (WHERE Returned = 1) / NULLIF(count(*) FILTER (WHERE Returned IN (0, 1)), 0)
    AS PercentReturned,
  avg(RecentReturnRate) AS MeanRecentReturnRate
FROM features WHERE ProductDepartment IS NOT NULL GROUP BY ProductDepartment""")


def return_rate_by_category(spark: SparkSession, data_dir: str, column: str = "ProductSize") -> DataFrame:
    """Percent of items returned per category value, highest first."""
    src = typed_history(spark, data_dir)
    if column not in src.columns:
        src = _features(spark, data_dir)
    return profile.return_rate_by_category(src, column)


RETURN_RATE_BY_CATEGORY_SQL = with_features("""
SELECT CAST(ProductSize AS VARCHAR) AS value, count(*) FILTER (WHERE Returned = 0) AS Kept,
  count(*) FILTER (WHERE Returned = 1) AS Returned,
  100.0 * count(*) FILTER (WHERE Returned = 1) / count(*) AS PercentReturned
FROM typed_history WHERE ProductSize IS NOT NULL AND Returned IS NOT NULL GROUP BY ProductSize""")


def season_return_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of returned and kept items within each order season."""
    rows = feat.row_features(typed_history(spark, data_dir))
    return profile.label_share(rows, "Season")


SEASON_RETURN_SHARE_SQL = with_features("""
SELECT Season, y AS Returned, count(*) FILTER (WHERE Returned = y) / count(*) AS share
FROM row_features, (SELECT unnest([0, 1]) AS y) l
WHERE Season IS NOT NULL AND Returned IS NOT NULL GROUP BY Season, y""")


def customers_by_return_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of customers per total count of returned items, zero included."""
    prof = feat.customer_profile(typed_history(spark, data_dir))
    return (prof.groupBy(F.col("TotalReturns").alias("total_returns"))
            .agg(F.count(F.lit(1)).alias("customers")).orderBy("total_returns"))


CUSTOMERS_BY_RETURN_COUNT_SQL = with_features("""
SELECT total_returns, count(*) AS customers FROM (
  SELECT CustomerID, CAST(coalesce(sum(Returned), 0) AS BIGINT) AS total_returns
  FROM typed_history WHERE CustomerID IS NOT NULL GROUP BY CustomerID) GROUP BY total_returns""")


# ---------------------------------------------------------------- profiles

def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, sample std, min, exact quartiles and max of each numeric column."""
    return profile.numeric_summary(typed_history(spark, data_dir), NUMERIC_COLUMNS)


def _summary_sql(source: str, columns: list[str], by: str = "") -> str:
    parts = []
    for c in columns:
        sel = f"{by + ', ' if by else ''}'{c}' AS \"column\", count({c}) AS count, avg({c}) AS mean, " \
              f"stddev_samp({c}) AS std, min({c}) AS min, quantile_cont({c}, 0.25) AS p25, " \
              f"quantile_cont({c}, 0.5) AS p50, quantile_cont({c}, 0.75) AS p75, max({c}) AS max"
        parts.append(f"SELECT {sel} FROM {source}{' GROUP BY ' + by if by else ''}")
    return "\nUNION ALL\n".join(parts)


NUMERIC_SUMMARY_SQL = with_features(_summary_sql("typed_history", NUMERIC_COLUMNS))


def categorical_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, distinct values, most frequent value and its frequency of each text column."""
    return profile.categorical_summary(typed_history(spark, data_dir), TEXT_COLUMNS)


CATEGORICAL_SUMMARY_SQL = with_features("\nUNION ALL\n".join(
    f"""SELECT '{c}' AS "column", (SELECT count({c}) FROM typed_history) AS count,
  (SELECT count(DISTINCT {c}) FROM typed_history) AS unique,
  (SELECT {c} FROM typed_history WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1) AS top,
  (SELECT count(*) FROM typed_history WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC LIMIT 1) AS freq"""
    for c in TEXT_COLUMNS))


def value_counts(spark: SparkSession, data_dir: str, column: str = "CustomerState") -> DataFrame:
    """Rows per value of a column, most frequent first, nulls dropped."""
    src = typed_history(spark, data_dir)
    if column not in src.columns:
        src = _features(spark, data_dir)
    return profile.value_counts(src, column)


VALUE_COUNTS_SQL = with_features("""
SELECT CAST(CustomerState AS VARCHAR) AS value, count(*) AS count FROM typed_history
WHERE CustomerState IS NOT NULL GROUP BY CustomerState""")


def label_contingency(spark: SparkSession, data_dir: str, column: str = "ProductSize") -> DataFrame:
    """Rows per category value and label, zero cells included."""
    src = typed_history(spark, data_dir)
    if column not in src.columns:
        src = _features(spark, data_dir)
    return profile.label_contingency(src, column)


LABEL_CONTINGENCY_SQL = with_features("""
SELECT CAST(ProductSize AS VARCHAR) AS value, y AS Returned, count(*) FILTER (WHERE Returned = y) AS items
FROM typed_history, (SELECT unnest([0, 1]) AS y) l
WHERE ProductSize IS NOT NULL AND Returned IS NOT NULL GROUP BY ProductSize, y""")


def equal_width_histogram(spark: SparkSession, data_dir: str, column: str = "PurchasePrice",
                          bins: int = 30) -> DataFrame:
    """Equal-width histogram of a numeric column over its own range, empty bins included."""
    return profile.equal_width_histogram(spark, typed_history(spark, data_dir), column, bins)


def _histogram_sql(column: str, bins: int) -> str:
    return with_features(f"""
, r AS (SELECT CASE WHEN min({column}) = max({column}) THEN min({column}) - 0.5 ELSE min({column}) END AS lo,
               CASE WHEN min({column}) = max({column}) THEN max({column}) + 0.5 ELSE max({column}) END AS hi
        FROM typed_history HAVING count({column}) > 0),
b AS (SELECT least({bins}, 1 + CAST(floor({bins}.0 * ({column} - lo) / (hi - lo)) AS INTEGER)) AS bin
      FROM typed_history, r WHERE {column} IS NOT NULL)
SELECT CAST(g.bin AS INTEGER) AS bin, lo + (g.bin - 1) * (hi - lo) / {bins} AS lower,
       lo + g.bin * (hi - lo) / {bins} AS upper, (SELECT count(*) FROM b WHERE b.bin = g.bin) AS count
FROM r, range(1, {bins} + 1) g(bin)""")


EQUAL_WIDTH_HISTOGRAM_SQL = _histogram_sql("PurchasePrice", 30)


def year_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per calendar year of birth date and of order date."""
    return profile.year_distribution(typed_history(spark, data_dir), DATE_COLUMNS)


YEAR_DISTRIBUTION_SQL = with_features("\nUNION ALL\n".join(
    f"""SELECT '{c}' AS "column", CAST(year({c}) AS INTEGER) AS year, count(*) AS items FROM typed_history
WHERE {c} IS NOT NULL GROUP BY year({c})""" for c in DATE_COLUMNS))


def box_statistics(spark: SparkSession, data_dir: str, column: str = "PurchasePrice") -> DataFrame:
    """Quartiles, whiskers and outlier counts overall and per label."""
    return profile.box_statistics(typed_history(spark, data_dir), column)


BOX_STATISTICS_SQL = with_features("""
, g AS (SELECT 'all' AS group_name, PurchasePrice AS v FROM typed_history WHERE PurchasePrice IS NOT NULL
        UNION ALL SELECT CAST(Returned AS VARCHAR), PurchasePrice FROM typed_history
        WHERE PurchasePrice IS NOT NULL AND Returned IS NOT NULL),
q AS (SELECT group_name, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM g GROUP BY group_name)
SELECT q.group_name, q1, median, q3, q3 - q1 AS iqr,
  min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
  max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
  count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS outliers
FROM g JOIN q USING (group_name) GROUP BY q.group_name, q1, median, q3""")


def kernel_density(spark: SparkSession, data_dir: str, column: str = "PurchasePrice") -> DataFrame:
    """Gaussian kernel density estimate on a 200-point grid."""
    return profile.kernel_density(spark, typed_history(spark, data_dir), column)


KERNEL_DENSITY_SQL = with_features("""
, s AS (SELECT count(PurchasePrice) AS n, stddev_samp(PurchasePrice) * pow(count(PurchasePrice), -0.2) AS h,
               min(PurchasePrice) AS lo, max(PurchasePrice) AS hi FROM typed_history),
grid AS (SELECT CAST(i AS INTEGER) AS point, lo - 3 * h + i * ((hi + 3 * h) - (lo - 3 * h)) / 199 AS x, n, h
         FROM s, range(200) t(i) WHERE n >= 2 AND h > 0)
SELECT point, x, sum(exp(-pow((x - PurchasePrice) / h, 2) / 2)) / (n * h * sqrt(2 * pi())) AS density
FROM grid, typed_history WHERE PurchasePrice IS NOT NULL GROUP BY point, x, n, h""")


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles of each amount column within a 0.0001 rank error."""
    return profile.approx_quartiles(typed_history(spark, data_dir), AMOUNT_COLUMNS)


def class_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """numeric_summary statistics of the numeric features, separately per label."""
    rows = _features(spark, data_dir).where(F.col("Returned").isNotNull())
    return profile.numeric_summary(rows, CLASS_PROFILE_COLUMNS, by=["Returned"])


CLASS_PROFILE_SQL = with_features(_summary_sql("(SELECT * FROM features WHERE Returned IS NOT NULL)",
                                               CLASS_PROFILE_COLUMNS, by="Returned"))


def class_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per label, a 30-bin histogram with density of each numeric feature."""
    rows = _features(spark, data_dir).where(F.col("Returned").isNotNull())
    return profile.grouped_histograms(spark, rows, "Returned", CLASS_PROFILE_COLUMNS, 30)


CLASS_HISTOGRAMS_SQL = with_features("""
, long AS (UNPIVOT (SELECT Returned, """ + ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in CLASS_PROFILE_COLUMNS)
    + """ FROM features WHERE Returned IS NOT NULL) ON """ + ", ".join(CLASS_PROFILE_COLUMNS) + """
    INTO NAME "column" VALUE v),
r AS (SELECT Returned, "column", count(*) AS n, min(v) = max(v) AS widened,
             CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
             CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi
      FROM long WHERE v IS NOT NULL GROUP BY Returned, "column"),
b AS (SELECT l.Returned, l."column", least(30, 1 + CAST(floor(30.0 * (v - lo) / (hi - lo)) AS INTEGER)) AS bin
      FROM long l JOIN r USING (Returned, "column") WHERE v IS NOT NULL),
c AS (SELECT Returned, "column", bin, count(*) AS cnt FROM b GROUP BY ALL)
SELECT r.Returned, r."column", CAST(g.bin AS INTEGER) AS bin, lo + (g.bin - 1) * (hi - lo) / 30 AS lower,
  lo + g.bin * (hi - lo) / 30 AS upper, coalesce(cnt, 0) AS count,
  CASE WHEN NOT widened THEN coalesce(cnt, 0) / (n * ((lo + g.bin * (hi - lo) / 30) - (lo + (g.bin - 1) * (hi - lo) / 30)))
  END AS density
FROM r CROSS JOIN range(1, 31) g(bin) LEFT JOIN c ON c.Returned = r.Returned AND c."column" = r."column"
  AND c.bin = g.bin""")


# ---------------------------------------------------------------- tests and metrics

def chi_square_test(spark: SparkSession, data_dir: str, column: str = "ProductDepartment") -> DataFrame:
    """Chi-square independence test of a categorical feature and the label."""
    return stattests.chi_square_test(_features(spark, data_dir), column)


def welch_t_test(spark: SparkSession, data_dir: str, column: str = "PurchasePrice") -> DataFrame:
    """Welch two-sample t-test of a numeric feature between kept and returned items."""
    return stattests.welch_t_test(_features(spark, data_dir), column)


def significance_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square and Welch t screens of 21 features, ordered by p-value and banded."""
    return stattests.significance_screen(_features(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str, score: str = "RecentReturnRate") -> DataFrame:
    """AUC of a score column against the label over the feature table."""
    out = metrics.roc_auc(_features(spark, data_dir), score)
    return out.select(F.lit(score).alias("score"), "positives", "negatives", "auc")


ROC_AUC_SQL = with_features("""
, s AS (SELECT RecentReturnRate AS s, Returned AS y FROM features
        WHERE RecentReturnRate IS NOT NULL AND Returned IS NOT NULL)
SELECT 'RecentReturnRate' AS score, count(*) FILTER (WHERE y = 1) AS positives,
  count(*) FILTER (WHERE y = 0) AS negatives,
  CASE WHEN count(*) FILTER (WHERE y = 1) > 0 AND count(*) FILTER (WHERE y = 0) > 0 THEN
    (sum(r) FILTER (WHERE y = 1) - count(*) FILTER (WHERE y = 1) * (count(*) FILTER (WHERE y = 1) + 1) / 2.0)
    / (count(*) FILTER (WHERE y = 1) * count(*) FILTER (WHERE y = 0)) END AS auc
FROM (SELECT y, (rank() OVER (ORDER BY s) + count(*) OVER (PARTITION BY s) - 1 + rank() OVER (ORDER BY s)) / 2.0
        AS r FROM s)""")


def classification_metrics(spark: SparkSession, data_dir: str, score: str = "RecentReturnRate") -> DataFrame:
    """Accuracy, precision, recall and F1 of class 1 for the score above 0.5."""
    out = metrics.classification_metrics(_features(spark, data_dir), score)
    return out.select(F.lit(score).alias("score"), "n", "accuracy", "precision", "recall", "f1")


CLASSIFICATION_METRICS_SQL = with_features("""
, c AS (SELECT count(*) AS n, count(*) FILTER (WHERE s > 0.5 AND y = 1) AS tp,
          count(*) FILTER (WHERE s > 0.5 AND y = 0) AS fp, count(*) FILTER (WHERE s <= 0.5 AND y = 1) AS fn,
          count(*) FILTER (WHERE s <= 0.5 AND y = 0) AS tn
        FROM (SELECT RecentReturnRate AS s, Returned AS y FROM features
              WHERE RecentReturnRate IS NOT NULL AND Returned IS NOT NULL)),
m AS (SELECT n, CASE WHEN n > 0 THEN (tp + tn) / n ELSE 0 END AS accuracy,
        CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
        CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall FROM c)
SELECT 'RecentReturnRate' AS score, n, accuracy, precision, recall,
  CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1 FROM m""")


def brier_score(spark: SparkSession, data_dir: str, score: str = "RecentReturnRate") -> DataFrame:
    """Brier score of a probability column and its negation."""
    out = metrics.brier_score(_features(spark, data_dir), score)
    return out.select(F.lit(score).alias("score"), "n", "brier", "neg_brier")


BRIER_SCORE_SQL = with_features("""
SELECT 'RecentReturnRate' AS score, count(*) AS n, avg(pow(RecentReturnRate - Returned, 2)) AS brier,
  -avg(pow(RecentReturnRate - Returned, 2)) AS neg_brier
FROM features WHERE RecentReturnRate IS NOT NULL AND Returned IS NOT NULL""")


def label_leakage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC of each label-based feature as a score, as trained and point in time.

    The trained features include the row's own label, so their AUC overstates what a
    model can learn; the point-in-time forms use strictly earlier days only.  One row
    per feature and form, from one grouped AUC pass over the unpivoted scores.
    """
    history = typed_history(spark, data_dir)
    names = ["RecentReturnRate", "ProductReturnRate", "RepeatReturnFlag"]
    trained = feat.feature_table(history).select("Returned", *[F.col(c).cast("double").alias(c) for c in names])
    pit = feat.feature_table(history, point_in_time=True).select(
        "Returned", *[F.col(c).cast("double").alias(c) for c in names])
    long = (trained.unpivot(["Returned"], names, "feature", "score").withColumn("form", F.lit("as_trained"))
            .unionByName(pit.unpivot(["Returned"], names, "feature", "score")
                         .withColumn("form", F.lit("point_in_time"))))
    return metrics.roc_auc(long, "score", "Returned", by=["feature", "form"]).orderBy("feature", "form")


def monthly_refund_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What returns cost: sales, refunds and refund rate per month and product department.

    A delivered row that repeats another in every column is the same sale.
    """
    returned = F.coalesce(F.col("Returned") == 1, F.lit(False))
    totals = (typed_items(read_table(spark, data_dir, "purchase_history").distinct())
              .groupBy(F.trunc("OrderDate", "month").alias("month"), "ProductDepartment")
              .agg(F.count("*").alias("Items"), F.coalesce(F.sum("PurchasePrice"), F.lit(0.0)).alias("Sales"),
                   F.coalesce(F.sum(F.when(returned, F.col("PurchasePrice"))), F.lit(0.0)).alias("Refunds")))
    return totals.withColumn("RefundPercent", F.when(F.col("Sales") > 0, 100 * F.col("Refunds") / F.col("Sales")))


MONTHLY_REFUND_REPORT_SQL = f"""
SELECT CAST(date_trunc('month', OrderDate) AS DATE) AS month, ProductDepartment, count(*) AS Items,
       coalesce(sum(PurchasePrice), 0) AS Sales,
       coalesce(sum(PurchasePrice) FILTER (Returned = 1), 0) AS Refunds,
       CASE WHEN sum(PurchasePrice) > 0
            THEN 100 * coalesce(sum(PurchasePrice) FILTER (Returned = 1), 0) / sum(PurchasePrice) END AS RefundPercent
FROM ({DISTINCT_HISTORY_SQL}) GROUP BY ALL
"""


def cohort_net_value(spark: SparkSession, data_dir: str, until: dt.date = AS_OF) -> DataFrame:
    """How long the customers won in each month keep buying, and what they are worth after returns.

    One row per cohort (the month of a customer's first order) and month in which any of it ordered.
    Sales of returned items do not count.  Rows without a customer or a date up to `until` are left out.
    """
    kept = F.when(~F.coalesce(F.col("Returned") == 1, F.lit(False)), F.col("PurchasePrice"))
    # One row per customer and month, so a customer with very many items is summed before it is moved.
    months = (typed_items(read_table(spark, data_dir, "purchase_history").distinct())
              .where(F.col("CustomerID").isNotNull() & (F.col("OrderDate") <= F.lit(until)))
              .groupBy("CustomerID", F.trunc("OrderDate", "month").alias("month"))
              .agg(F.coalesce(F.sum(kept), F.lit(0.0)).alias("net")))
    cohorts = (months.withColumn("cohort", F.min("month").over(Window.partitionBy("CustomerID")))
               .groupBy("cohort", "month").agg(F.count("*").alias("active"), F.sum("net").alias("net_sales")))
    so_far = Window.partitionBy("cohort").orderBy("month")
    # All customers of a cohort order in its first month.
    sized = cohorts.withColumn("customers", F.first("active").over(so_far))
    return sized.select("cohort", "month", "customers", "active", "net_sales",
                        (F.sum("net_sales").over(so_far) / F.col("customers")).alias("value_per_customer"))


COHORT_NET_VALUE_SQL = f"""
WITH items AS (SELECT * FROM ({DISTINCT_HISTORY_SQL}) WHERE CustomerID IS NOT NULL AND OrderDate <= DATE '{AS_OF}'),
won AS (SELECT CustomerID, CAST(date_trunc('month', min(OrderDate)) AS DATE) AS cohort FROM items GROUP BY ALL),
sizes AS (SELECT cohort, count(*) AS customers FROM won GROUP BY ALL),
sales AS (
  SELECT cohort, CAST(date_trunc('month', OrderDate) AS DATE) AS month, count(DISTINCT CustomerID) AS active,
         coalesce(sum(PurchasePrice) FILTER (Returned IS DISTINCT FROM 1), 0) AS net_sales
  FROM items JOIN won USING (CustomerID) GROUP BY ALL)
SELECT cohort, month, customers, active, net_sales,
       (SELECT sum(e.net_sales) FROM sales e WHERE e.cohort = s.cohort AND e.month <= s.month) / customers AS value_per_customer
FROM sales s JOIN sizes USING (cohort)
"""
