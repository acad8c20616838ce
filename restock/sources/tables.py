"""Declared schemas of the item tables and the configuration tables, and their readers.

Every table is read with its declared schema, never an inferred one, so a renamed or
retyped column fails at the scan instead of deep inside a job.  Parquet is the
storage format; Catalyst prunes the columns a job does not use and pushes its
filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Raw item columns as delivered: dates are still text, amounts doubles that may hold NaN.
RAW_ITEM_FIELDS = [
    T.StructField("ID", T.StringType()),
    T.StructField("OrderID", T.StringType()),
    T.StructField("CustomerID", T.StringType()),
    T.StructField("CustomerState", T.StringType()),
    T.StructField("CustomerBirthDate", T.StringType()),
    T.StructField("OrderDate", T.StringType()),
    T.StructField("ProductDepartment", T.StringType()),
    T.StructField("ProductSize", T.StringType()),
    T.StructField("ProductCost", T.DoubleType()),
    T.StructField("DiscountPct", T.DoubleType()),
    T.StructField("PurchasePrice", T.DoubleType()),
]

PURCHASE_HISTORY_SCHEMA = T.StructType(RAW_ITEM_FIELDS + [T.StructField("Returned", T.IntegerType())])
SCORING_BATCH_SCHEMA = T.StructType(RAW_ITEM_FIELDS + [T.StructField("ReceivedAt", T.TimestampType())])

MODEL_CATALOG_SCHEMA = T.StructType([
    T.StructField("Model", T.StringType()),
    T.StructField("Position", T.IntegerType()),
    T.StructField("Family", T.StringType()),
    T.StructField("InComparison", T.BooleanType()),
    T.StructField("Parameters", T.StringType()),
])

SEARCH_SPACE_SCHEMA = T.StructType([
    T.StructField("Model", T.StringType()),
    T.StructField("Param", T.StringType()),
    T.StructField("Kind", T.StringType()),
    T.StructField("Low", T.DoubleType()),
    T.StructField("High", T.DoubleType()),
    T.StructField("Choices", T.ArrayType(T.StringType())),
])

FEATURE_ROLES_SCHEMA = T.StructType([
    T.StructField("ColumnName", T.StringType()),
    T.StructField("Role", T.StringType()),
    T.StructField("Position", T.IntegerType()),
])

SCHEMAS = {
    "purchase_history": PURCHASE_HISTORY_SCHEMA,
    "scoring_batch": SCORING_BATCH_SCHEMA,
    "model_catalog": MODEL_CATALOG_SCHEMA,
    "search_space": SEARCH_SPACE_SCHEMA,
    "feature_roles": FEATURE_ROLES_SCHEMA,
}


class MissingInputError(RuntimeError):
    """An input table is absent or holds no rows."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, require_rows: bool = False) -> DataFrame:
    """Read one table of `data_dir` with its declared schema.

    With `require_rows`, an absent or empty table raises `MissingInputError`; the
    emptiness probe reads at most one row.
    """
    path = table_path(data_dir, name)
    schema = SCHEMAS[name]
    try:
        df = spark.read.schema(schema).parquet(path)
    except Exception as exc:  # AnalysisException for a missing path
        raise MissingInputError(f"input table {name!r} cannot be read from {path}: {exc}") from exc
    if require_rows:
        try:
            empty = df.isEmpty()
        except Exception as exc:
            raise MissingInputError(f"input table {name!r} cannot be read from {path}: {exc}") from exc
        if empty:
            raise MissingInputError(f"input table {name!r} at {path} has no rows")
    return df


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a CSV export with a header row and the declared schema of table `name`.

    Malformed rows stop the read (FAILFAST); an absent file or one with no data rows
    raises `MissingInputError`.  Values arrive as the declared types, dates as text.
    """
    try:
        df = (spark.read.schema(SCHEMAS[name]).option("header", True).option("mode", "FAILFAST")
              .option("enforceSchema", False).csv(path))
        empty = df.isEmpty()
    except Exception as exc:
        raise MissingInputError(f"CSV table {name!r} cannot be read from {path}: {exc}") from exc
    if empty:
        raise MissingInputError(f"CSV table {name!r} at {path} has no rows")
    return df
