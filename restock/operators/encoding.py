"""Categorical encoders and the standard scaler, as fit / apply pairs.

Fitting produces a table: a vocabulary, per-value statistics or per-column moments.
Applying joins the table to the rows by value, so a vocabulary may grow with the data:
it never passes through the driver, and Spark broadcasts it where it is small.  The
moments, one row per column, become plain column expressions.

Fitted state is saved as Parquet tables beside the model (see
`restock.plans.bundle`), so scoring reuses it without refitting.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from restock.operators.ranks import with_totals_before

ONEHOT_PREFIX = "onehot__"


class EncodingError(ValueError):
    """Unknown encoding method or a missing target column."""


def _text(c: str) -> Column:
    return F.col(c).cast("string")


def looked_up(df: DataFrame, table: DataFrame, column: str, result: str, name: str) -> DataFrame:
    """Add `name`: the `result` that `table` holds for the row's value of `column`, null where it holds none.

    `table` has one row per `value`.  In a shuffled join all rows without a value would meet in one
    task, so the second join key spreads them by their content.
    """
    key = _text(column)
    known = table.select(F.col("value").alias("_value"), F.xxhash64("value").alias("_hash"), F.col(result).alias(name))
    spread = F.when(key.isNull(), F.xxhash64(*df.columns)).otherwise(F.xxhash64(key))
    return df.join(known, (key == F.col("_value")) & (spread == F.col("_hash")), "left").drop("_value", "_hash")


def replaced(df: DataFrame, table: DataFrame, column: str, result: str, default: Column | None = None) -> DataFrame:
    """`df` with the values of `column` replaced by their `result` in `table`, and by `default` where it holds none."""
    found = F.col("_result") if default is None else F.coalesce("_result", default)
    return looked_up(df, table, column, result, "_result").withColumn(column, found).drop("_result")


# ------------------------------------------------------------ sorted codes

def sorted_codes(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column, value, code): 0-based rank of each distinct non-null value in code-point order."""
    values = (df.select(*[_text(c).alias(c) for c in columns]).unpivot([], columns, "column", "value")
              .where(F.col("value").isNotNull()).distinct())
    ranked = with_totals_before(values.withColumn("_n", F.lit(1)), "column", "value", ["_n"])
    return ranked.select("column", "value", F.col("_n_before").cast("int").alias("code"))


def apply_codes(df: DataFrame, vocab: DataFrame, columns: list[str], as_double: bool = False) -> DataFrame:
    """Replace each column by its code; null and unseen values become null."""
    codes = vocab.withColumn("code", F.col("code").cast("double" if as_double else "int"))
    for c in columns:
        df = replaced(df, codes.where(F.col("column") == c), c, "code")
    return df


# ------------------------------------------------------------ one-hot

def onehot_vocabulary(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column, value, feature_name, position): one indicator per column value.

    Columns keep the given order, values ascend by code point; positions count
    from 1 across all columns.
    """
    codes = sorted_codes(df, columns)
    place = F.array_position(F.array(*map(F.lit, columns)), F.col("column"))
    # One row per column, so a single window is enough.
    earlier = Window.orderBy(place).rowsBetween(Window.unboundedPreceding, -1)
    starts = codes.groupBy("column").agg(F.count("*").alias("_n")).select(
        "column", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    return codes.join(F.broadcast(starts), "column").select(
        "column", "value", F.concat(F.lit(ONEHOT_PREFIX), "column", F.lit("_"), "value").alias("feature_name"),
        (F.col("_start") + F.col("code") + 1).cast("int").alias("position"))


def onehot_positions(df: DataFrame, vocabulary: DataFrame, columns: list[str], name: str) -> DataFrame:
    """Add `name`: the ascending positions of the indicators that are 1 for the row; null and unseen values have none.

    `columns` are those of the vocabulary, in its order.
    """
    found = [f"_position_{i}" for i in range(len(columns))]
    for c, position in zip(columns, found, strict=True):
        df = looked_up(df, vocabulary.where(F.col("column") == c), c, "position", position)
    return df.withColumn(name, F.array_compact(F.array(*found)).cast("array<int>")).drop(*found)


def onehot_columns(vocab_rows: list, source: dict[str, Column] | None = None) -> list[Column]:
    """Indicator expressions (1.0 when equal, else 0.0; null gives 0.0) in position order.

    This makes a table with a column per value, for vocabularies that a schema can hold;
    `onehot_positions` serves any size.  Each is named by its feature name.  Spark resolves column names without regard to
    case, so values that differ only in case ('Mens', 'MENS') need other aliases or `spark.sql.caseSensitive` to be selected by name.
    """
    exprs = []
    for r in sorted(vocab_rows, key=lambda r: r["position"]):
        src = (source or {}).get(r["column"], _text(r["column"]))
        exprs.append(F.coalesce((src == F.lit(r["value"])).cast("double"), F.lit(0.0)).alias(r["feature_name"]))
    return exprs


# ------------------------------------------------------------ binary

def binary_codes(df: DataFrame, column: str, row_id: str = "ID") -> DataFrame:
    """(value, code, bits): codes 1..k by first appearance (smallest id), bits high first."""
    first = (df.where(F.col(column).isNotNull()).groupBy(_text(column).alias("value"))
             .agg(F.min(row_id).alias("_first"), F.lit(1).alias("_n")).withColumn("_all", F.lit(0)))
    ranked = with_totals_before(first, "_all", ["_first", "value"], ["_n"])
    width = ranked.count().bit_length()
    code = (F.col("_n_before") + 1).cast("int")
    return ranked.select("value", code.alias("code"), F.lpad(F.bin(code), width, "0").alias("bits"))


def apply_binary(df: DataFrame, codes: DataFrame, column: str) -> DataFrame:
    """Add column_1 .. column_width bit columns; null and unseen values are all zeros."""
    width = codes.agg(F.max(F.length("bits"))).first()[0] or 0
    code = F.coalesce("_code", F.lit(0))
    return looked_up(df, codes, column, "code", "_code").withColumns(
        {f"{column}_{i + 1}": F.shiftright(code, width - 1 - i).bitwiseAND(1).cast("int") for i in range(width)}).drop("_code")


# ------------------------------------------------------------ frequency and target

def frequency_table(df: DataFrame, column: str) -> DataFrame:
    """(value, frequency): rows with the value over all rows, null rows included."""
    total = df.count()
    return (df.where(F.col(column).isNotNull()).groupBy(_text(column).alias("value"))
            .agg((F.count(F.lit(1)) / F.lit(float(total))).alias("frequency")))


def target_table(df: DataFrame, column: str, label: str = "Returned", min_samples: float = 20.0,
                 smoothing: float = 10.0) -> DataFrame:
    """(value, n, encoding): prior + w * (mean - prior), w = 1 / (1 + exp(-(n - 20) / 10))."""
    labelled = df.where(F.col(label).isNotNull())
    prior = labelled.agg(F.avg(F.col(label).cast("double"))).first()[0]
    prior = 0.0 if prior is None else prior
    per = (labelled.where(F.col(column).isNotNull()).groupBy(_text(column).alias("value"))
           .agg(F.count(F.lit(1)).alias("n"), F.avg(F.col(label).cast("double")).alias("m")))
    w = 1.0 / (1.0 + F.exp(-(F.col("n") - min_samples) / smoothing))
    return per.select("value", "n", (F.lit(prior) + w * (F.col("m") - F.lit(prior))).alias("encoding"))


# ------------------------------------------------------------ hashing

def hash_bucket(value: Column, buckets: int = 8) -> Column:
    """MD5 digest of the UTF-8 text as an unsigned big-endian integer, modulo `buckets` (a power of 2)."""
    bits = int(math.log2(buckets))
    hex_digits = max(1, math.ceil(bits / 4))
    tail = F.conv(F.substring(F.md5(value.cast("string")), 33 - hex_digits, hex_digits), 16, 10).cast("int")
    return tail % buckets


def hash_counts(df: DataFrame, columns: list[str], buckets: int = 8) -> DataFrame:
    """Add col_0 .. col_{buckets-1}: per row, how many chosen values fall in each bucket."""
    hits = [hash_bucket(F.col(c), buckets) for c in columns]
    return df.withColumns({
        f"col_{b}": sum((F.coalesce((h == b).cast("int"), F.lit(0)) for h in hits), F.lit(0)).cast("int")
        for b in range(buckets)})


# ------------------------------------------------------------ scaler

def scaler_moments(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column, mean, std): mean and population standard deviation of the non-null values."""
    long = df.select(*[F.col(c).cast("double").alias(c) for c in columns]).unpivot([], columns, "column", "value")
    return long.groupBy("column").agg(F.avg("value").alias("mean"), F.stddev_pop("value").alias("std"))


def scaled_columns(moment_rows: list, columns: list[str]) -> list[Column]:
    """(value - mean) / std per column; 0 when std is 0; null stays null."""
    by_col = {r["column"]: r for r in moment_rows}
    out = []
    for c in columns:
        m = by_col.get(c)
        mean = m["mean"] if m and m["mean"] is not None else 0.0
        std = m["std"] if m and m["std"] is not None else 0.0
        v = F.col(c).cast("double")
        expr = (v - F.lit(mean)) / F.lit(std) if std != 0 else F.when(v.isNotNull(), F.lit(0.0))
        out.append(expr.alias(c))
    return out


# ------------------------------------------------------------ single entry point

def encode_columns(df: DataFrame, columns: list[str], method: str = "onehot", target: str | None = None
                   ) -> DataFrame:
    """Fit and apply one encoding to `columns` of `df` (all fitted on `df` itself).

    Methods: label, ordinal, onehot, binary, frequency, target, hash.  An unknown
    method, or 'target' without a target column, raises `EncodingError`.
    """
    if method in ("label", "ordinal"):
        return apply_codes(df, sorted_codes(df, columns), columns, as_double=(method == "ordinal"))
    if method == "onehot":
        vocab = onehot_vocabulary(df, columns).collect()
        keep = [c for c in df.columns if c not in columns]
        return df.select(*onehot_columns(vocab), *keep)
    if method == "binary":
        for c in columns:
            df = apply_binary(df, binary_codes(df, c), c).drop(c)
        return df
    if method == "frequency":
        for c in columns:
            df = replaced(df, frequency_table(df, c), c, "frequency")
        return df
    if method == "target":
        if not target:
            raise EncodingError("target encoding needs a target column")
        prior = df.agg(F.avg(F.col(target).cast("double"))).first()[0]
        for c in columns:
            df = replaced(df, target_table(df, c, target), c, "encoding", F.lit(prior).cast("double"))
        return df
    if method == "hash":
        return hash_counts(df, columns).drop(*columns)
    raise EncodingError(f"unknown encoding method {method!r}")
