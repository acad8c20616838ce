"""Data-quality counts over raw item rows.

Rules (per dataset, column and rule; violations are counted, never dropped):

* unparseable - date text that is null or not an exact yyyy-MM-dd calendar day
* future      - parseable dates later than `as_of`
* missing     - nulls in ID, OrderID, CustomerID, ProductDepartment
* duplicate   - rows minus distinct values, a null counting as one value
* negative    - amounts below 0
* over_limit  - DiscountPct above `discount_limit`

NaN amounts count as neither negative nor over the limit.  Every rule of a dataset
is one aggregate expression, so a dataset costs one scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from restock.functions.calendar import parse_strict_date
from restock.operators.joins import left_lookup

DATE_RULE_COLUMNS = ["CustomerBirthDate", "OrderDate"]
MISSING_COLUMNS = ["ID", "OrderID", "CustomerID", "ProductDepartment"]
DUPLICATE_COLUMNS = ["ID", "OrderID", "CustomerID"]
AMOUNT_COLUMNS = ["ProductCost", "DiscountPct", "PurchasePrice"]
DEFAULT_DISCOUNT_LIMIT = 100.0


def row_rules(columns: list[str], as_of: dt.date, discount_limit: float = DEFAULT_DISCOUNT_LIMIT) -> list[tuple[str, str, Column]]:
    """(column, rule, condition) for every rule that a row breaks by itself; absent columns are skipped."""
    rules: list[tuple[str, str, Column]] = []
    for c in DATE_RULE_COLUMNS:
        if c in columns:
            parsed = parse_strict_date(F.col(c))
            rules.append((c, "unparseable", parsed.isNull()))
            rules.append((c, "future", parsed > F.lit(as_of)))
    for c in MISSING_COLUMNS:
        if c in columns:
            rules.append((c, "missing", F.col(c).isNull()))
    for c in AMOUNT_COLUMNS:
        if c in columns:
            v = F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double"))
            rules.append((c, "negative", v < 0))
            if c == "DiscountPct":
                rules.append((c, "over_limit", v > F.lit(discount_limit)))
    return rules


def rule_expressions(columns: list[str], as_of: dt.date, discount_limit: float = DEFAULT_DISCOUNT_LIMIT
                     ) -> list[tuple[str, str, Column]]:
    """(column, rule, aggregate) for every rule whose column is present; absent columns are skipped."""
    rules = [(c, rule, F.count_if(broken)) for c, rule, broken in row_rules(columns, as_of, discount_limit)]
    for c in DUPLICATE_COLUMNS:
        if c in columns:
            distinct = F.count_distinct(F.col(c)) + F.max(F.col(c).isNull().cast("int"))
            rules.append((c, "duplicate", F.count(F.lit(1)) - F.coalesce(distinct, F.lit(0))))
    return rules


def quality_counts(raw: DataFrame, dataset: str, as_of: dt.date,
                   discount_limit: float = DEFAULT_DISCOUNT_LIMIT) -> DataFrame:
    """(dataset, column, rule, violations) rows, zero counts included."""
    rules = rule_expressions(raw.columns, as_of, discount_limit)
    wide = raw.agg(*[agg.cast("bigint").alias(f"r{i}") for i, (_, _, agg) in enumerate(rules)])
    cells = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.lit(r).alias("rule"), F.col(f"r{i}").alias("violations"))
        for i, (c, r, _) in enumerate(rules)]))
    return wide.select(cells.alias("x")).select(F.lit(dataset).alias("dataset"), "x.column", "x.rule",
                                                "x.violations")


def row_faults(raw: DataFrame, as_of: dt.date, discount_limit: float = DEFAULT_DISCOUNT_LIMIT) -> DataFrame:
    """Add `reasons`, the sorted faults of each row as `column:rule`; sound rows have none.

    The rules are those of the counts, with two differences.  A missing birth date is no fault,
    as business buyers have none.  `ID:duplicate` marks what can't be told apart: of rows that
    are equal in all but their time of receipt, all after the first; and every row of an ID whose rows differ.
    """
    faults = []
    for c in DATE_RULE_COLUMNS:
        parsed = parse_strict_date(F.col(c))
        faults += [(f"{c}:unparseable", parsed.isNull() & (F.col(c).isNotNull() if c == "CustomerBirthDate" else F.lit(True))),
                   (f"{c}:future", parsed > F.lit(as_of))]
    faults += [(f"{c}:missing", F.col(c).isNull()) for c in MISSING_COLUMNS]
    for c in AMOUNT_COLUMNS:
        value = F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double"))
        faults.append((f"{c}:negative", value < 0))
        if c == "DiscountPct":
            faults.append((f"{c}:over_limit", value > F.lit(discount_limit)))
    compared = [c for c in raw.columns if c != "ReceivedAt"]
    rows = raw.withColumn("_content", F.xxhash64(*compared, *(F.col(c).isNull() for c in compared)))
    differing = (rows.where(F.col("ID").isNotNull()).groupBy("ID").agg((F.min("_content") < F.max("_content")).alias("_differs"))
                 .where("_differs"))
    received = F.col("ReceivedAt") if "ReceivedAt" in raw.columns else F.lit(0)
    copy = F.row_number().over(Window.partitionBy("ID", "_content").orderBy(received))
    rows = left_lookup(rows.withColumn("_copy", copy), differing, "ID", broadcast_rows=0)
    faults.append(("ID:duplicate", (F.col("_copy") > 1) | F.coalesce("_differs", F.lit(False))))
    reasons = F.array_compact(F.array(*(F.when(broken, name) for name, broken in sorted(faults, key=lambda f: f[0]))))
    return rows.select(*raw.columns, reasons.alias("reasons"))


def null_counts(raw: DataFrame) -> DataFrame:
    """(column, nulls) for every column; NaN counts as null in double columns."""
    aggs = []
    for name, dtype in raw.dtypes:
        c = F.col(name)
        missing = (c.isNull() | F.isnan(c)) if dtype in ("double", "float") else c.isNull()
        aggs.append(F.count_if(missing).alias(name))
    wide = raw.agg(*aggs)
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("column"), F.col(n).cast("bigint").alias("nulls")) for n in raw.columns])).alias("x")
    ).select("x.column", "x.nulls")


def key_profile(df: DataFrame, table_name: str, columns: list[str]) -> DataFrame:
    """(table_name, column, rows, distinct_values, is_key) for each column."""
    wide = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_distinct(c).alias(c) for c in columns])
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col("_rows").alias("rows"), F.col(c).alias("distinct_values"))
        for c in columns])).alias("x")).select(
        F.lit(table_name).alias("table_name"), "x.column", "x.rows", "x.distinct_values",
        (F.col("x.distinct_values") == F.col("x.rows")).alias("is_key"))


def schema_profile(df: DataFrame) -> DataFrame:
    """(column, position, data_type, non_null) for every column."""
    wide = df.agg(*[F.count(c).alias(c) for c in df.columns])
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("column"), F.lit(i + 1).alias("position"), F.lit(dtype).alias("data_type"),
                 F.col(name).alias("non_null"))
        for i, (name, dtype) in enumerate(df.dtypes)])).alias("x")).select("x.*")
