"""Encoder and scaler queries: the fitted vocabularies, codes and scaled values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restock.operators import encoding
from restock.operators import features as feat
from restock.plans.sql import with_features
from restock.sources.sinks import scratch_table
from restock.sources.tables import read_table
from restock.sources.typed import typed_history


def feature_roles(spark: SparkSession, data_dir: str) -> dict[str, list[str]]:
    """Feature names by role ('required', 'categorical', 'continuous'), in Position order."""
    rows = read_table(spark, data_dir, "feature_roles").orderBy("Position").collect()
    out: dict[str, list[str]] = {"required": [], "categorical": [], "continuous": []}
    for r in rows:
        out.setdefault(r["Role"], []).append(r["ColumnName"])
    return out


def label_encoding(spark: SparkSession, data_dir: str, column: str = "ProductDepartment") -> DataFrame:
    """Integer codes 0..k-1 of a column's values in code-point order."""
    return encoding.sorted_codes(typed_history(spark, data_dir), [column]).select("value", "code")


LABEL_ENCODING_SQL = with_features("""
SELECT value, CAST(row_number() OVER (ORDER BY value) - 1 AS INTEGER) AS code FROM (
  SELECT DISTINCT ProductDepartment AS value FROM typed_history WHERE ProductDepartment IS NOT NULL)""")

ORDINAL_COLUMNS = ["ProductDepartment", "ProductSize", "CustomerState"]


def ordinal_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted-order codes as doubles for several columns at once."""
    codes = encoding.sorted_codes(typed_history(spark, data_dir), ORDINAL_COLUMNS)
    return codes.select("column", "value", F.col("code").cast("double").alias("code"))


ORDINAL_ENCODING_SQL = with_features("\nUNION ALL\n".join(
    f"""SELECT '{c}' AS "column", value, CAST(row_number() OVER (ORDER BY value) - 1 AS DOUBLE) AS code FROM (
  SELECT DISTINCT {c} AS value FROM typed_history WHERE {c} IS NOT NULL)""" for c in ORDINAL_COLUMNS))


def one_hot_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one-hot vocabulary of the categorical features, fitted on the feature table."""
    cats = feature_roles(spark, data_dir)["categorical"]
    rows = feat.feature_table(typed_history(spark, data_dir))
    return encoding.onehot_vocabulary(rows, cats)


def _onehot_sql(cats: list[str]) -> str:
    parts = [f"""SELECT '{c}' AS "column", {i} AS ci, value FROM (
  SELECT DISTINCT CAST({c} AS VARCHAR) AS value FROM features WHERE {c} IS NOT NULL)""" for i, c in enumerate(cats)]
    return with_features(", v AS (" + "\nUNION ALL\n".join(parts) + """)
SELECT "column", value, 'onehot__' || "column" || '_' || value AS feature_name,
  CAST(row_number() OVER (ORDER BY ci, value) AS INTEGER) AS position FROM v""")


ONE_HOT_ENCODING_SQL = _onehot_sql(["ProductDepartment", "ProductSize", "RepeatReturnFlag", "MultiItemOrder",
                                    "CustomerState"])


def binary_encoding(spark: SparkSession, data_dir: str, column: str = "ProductDepartment") -> DataFrame:
    """Binary codes by first appearance (smallest ID), high bit first."""
    return encoding.binary_codes(typed_history(spark, data_dir), column)


BINARY_ENCODING_SQL = with_features("""
, c AS (SELECT value, CAST(row_number() OVER (ORDER BY first_id, value) AS INTEGER) AS code FROM (
  SELECT ProductDepartment AS value, min(ID) AS first_id FROM typed_history
  WHERE ProductDepartment IS NOT NULL GROUP BY ProductDepartment)),
w AS (SELECT CAST(ceil(log2(count(*) + 1)) AS INTEGER) AS width FROM c)
SELECT value, code, lpad(bin(code), width, '0') AS bits FROM c, w""")


def frequency_encoding(spark: SparkSession, data_dir: str, column: str = "ProductDepartment") -> DataFrame:
    """Share of all rows holding each value."""
    return encoding.frequency_table(typed_history(spark, data_dir), column)


FREQUENCY_ENCODING_SQL = with_features("""
SELECT ProductDepartment AS value, count(*) / (SELECT count(*) FROM typed_history) AS frequency
FROM typed_history WHERE ProductDepartment IS NOT NULL GROUP BY ProductDepartment""")


def target_encoding(spark: SparkSession, data_dir: str, column: str = "ProductDepartment") -> DataFrame:
    """Smoothed mean label per value, shrunk toward the overall rate for small values."""
    return encoding.target_table(typed_history(spark, data_dir), column)


TARGET_ENCODING_SQL = with_features("""
, l AS (SELECT * FROM typed_history WHERE Returned IS NOT NULL),
p AS (SELECT avg(Returned) AS prior FROM l)
SELECT ProductDepartment AS value, count(*) AS n,
  prior + (1 / (1 + exp(-(count(*) - 20) / 10.0))) * (avg(Returned) - prior) AS encoding
FROM l, p WHERE ProductDepartment IS NOT NULL GROUP BY ProductDepartment, prior""")


def hash_encoding(spark: SparkSession, data_dir: str, columns: tuple[str, ...] = ("ProductDepartment",)
                  ) -> DataFrame:
    """Eight shared hash-bucket count columns per row."""
    out = encoding.hash_counts(typed_history(spark, data_dir), list(columns))
    return out.select("ID", *[f"col_{b}" for b in range(8)])


HASH_ENCODING_SQL = with_features("""
, h AS (SELECT ID, CASE WHEN ProductDepartment IS NULL THEN NULL
                        ELSE (('0x' || right(md5(ProductDepartment), 1))::INTEGER) % 8 END AS b FROM typed_history)
SELECT ID, """ + ", ".join(f"CAST(coalesce(b = {i}, false) AS INTEGER) AS col_{i}" for i in range(8)) + " FROM h")


def standard_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuous features standardised with their mean and population standard deviation."""
    conts = feature_roles(spark, data_dir)["continuous"]
    # Stored, since both the moments and the result read the features.
    rows = scratch_table(feat.feature_table(typed_history(spark, data_dir)).select("ID", *conts))
    moments = encoding.scaler_moments(rows, conts).collect()
    return rows.select("ID", *encoding.scaled_columns(moments, conts))


STANDARD_SCALING_SQL = with_features("""
, m AS (SELECT """ + ", ".join(
    f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in
    ["RecentReturnRate", "ProductReturnRate", "msrp", "PriceSensitivity", "CustomerAge"]) + """ FROM features)
SELECT ID, """ + ", ".join(
    f"CASE WHEN s_{c} = 0 THEN CASE WHEN {c} IS NOT NULL THEN 0.0 END ELSE ({c} - m_{c}) / s_{c} END AS {c}"
    for c in ["RecentReturnRate", "ProductReturnRate", "msrp", "PriceSensitivity", "CustomerAge"])
    + " FROM features, m")
