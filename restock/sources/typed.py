"""Typed item tables: the working types every job starts from.

`typed_items` casts leniently (bad date text becomes null, NaN becomes null, text is
left exactly as delivered, no row is dropped); `strict_typed_items` instead refuses
to load when any non-null date text does not parse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restock.functions.calendar import parse_strict_date
from restock.sources.tables import read_table

TEXT_COLUMNS = ["ID", "OrderID", "CustomerID", "CustomerState", "ProductDepartment", "ProductSize"]
DATE_COLUMNS = ["CustomerBirthDate", "OrderDate"]
AMOUNT_COLUMNS = ["ProductCost", "DiscountPct", "PurchasePrice"]
ITEM_COLUMNS = ["ID", "OrderID", "CustomerID", "CustomerState", "CustomerBirthDate", "OrderDate",
                "ProductDepartment", "ProductSize", "ProductCost", "DiscountPct", "PurchasePrice"]
HISTORY_COLUMNS = ITEM_COLUMNS + ["Returned"]


class DateParseError(ValueError):
    """A date column is absent or holds text that is not a yyyy-MM-dd calendar day."""


def typed_items(raw: DataFrame) -> DataFrame:
    """Cast raw item rows to working types, keeping every row and column order."""
    exprs = []
    for name in raw.columns:
        if name in DATE_COLUMNS:
            exprs.append(parse_strict_date(F.col(name)).alias(name))
        elif name in AMOUNT_COLUMNS:
            exprs.append(F.nanvl(F.col(name).cast("double"), F.lit(None).cast("double")).alias(name))
        elif name == "Returned":
            exprs.append(F.col(name).cast("int").alias(name))
        else:
            exprs.append(F.col(name))
    return raw.select(*exprs)


def typed_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """purchase_history with working types."""
    return typed_items(read_table(spark, data_dir, "purchase_history"))


def typed_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """scoring_batch with working types; ReceivedAt is kept unchanged."""
    return typed_items(read_table(spark, data_dir, "scoring_batch"))


def check_strict_dates(raw: DataFrame, columns: list[str] = DATE_COLUMNS) -> None:
    """Raise `DateParseError` naming the first column that is absent or has bad date text.

    One aggregation pass counts the bad values of all date columns together.
    """
    for name in columns:
        if name not in raw.columns:
            raise DateParseError(f"required date column {name!r} is missing")
    bad = raw.agg(*[
        F.count_if(F.col(c).isNotNull() & parse_strict_date(F.col(c)).isNull()).alias(c)
        for c in columns
    ]).first()
    for name in columns:
        if bad[name]:
            raise DateParseError(f"column {name!r} holds {bad[name]} value(s) that are not yyyy-MM-dd dates")


def strict_typed_items(raw: DataFrame) -> DataFrame:
    """Typed rows, only when every non-null date parses; otherwise `DateParseError`."""
    check_strict_dates(raw)
    return typed_items(raw)


def tagged_union(history: DataFrame, scoring: DataFrame, tag: str = "origin") -> DataFrame:
    """Stack typed history ('train') and typed scoring rows ('test') by column name.

    Columns present in one input only are null on the other's rows.  A union is a
    narrow operation: no shuffle, partitions are simply concatenated.
    """
    left = history.select(F.lit("train").alias(tag), *history.columns)
    right = scoring.select(F.lit("test").alias(tag), *scoring.columns)
    return left.unionByName(right, allowMissingColumns=True)
