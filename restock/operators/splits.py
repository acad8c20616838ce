"""Seeded holdout splits and shuffled stratified folds that do not depend on partitioning.

Both derive from a 64-bit hash of the seed and the row's content, so identical
rows are treated alike and reruns, reorderings and repartitionings agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from restock.operators.ranks import with_totals_before


def content_hash(seed: int, columns: list[str]) -> Column:
    """Deterministic 64-bit hash of the seed and the given columns."""
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in columns])


def unit_interval(h: Column) -> Column:
    """Map a 64-bit hash to [0, 1): its top 53 bits as a fraction."""
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(2 ** 53))


def holdout_split(df: DataFrame, test_share: float = 0.4, seed: int = 42, columns: list[str] | None = None,
                  side_col: str = "side") -> DataFrame:
    """Add `side` = 'test' for a seeded `test_share` of rows, else 'train'."""
    cols = columns or df.columns
    u = unit_interval(content_hash(seed, cols))
    return df.withColumn(side_col, F.when(u < F.lit(test_share), F.lit("test")).otherwise(F.lit("train")))


def stratified_folds(df: DataFrame, label: str = "Returned", k: int = 8, seed: int = 50,
                     columns: list[str] | None = None, fold_col: str = "fold",
                     chunk_rows: int = 1_000_000, extra_folds: dict[str, int] | None = None) -> DataFrame:
    """One row per input row with `fold` in 0..k-1; per label, fold sizes differ by at most 1.

    Rows are shuffled by a hash of the seed and their content (`columns`, default
    all) and dealt round-robin: fold = rank within the label mod k.  Identical rows
    are first counted together, so copies take consecutive ranks and a large group
    of copies is one row until the end.  Ranks come from range partitions whose number
    follows the data (`restock.operators.ranks`); copies are then expanded in chunks of at most `chunk_rows`, spread over all tasks.
    `extra_folds` adds more fold columns (name -> fold count) dealt from the same
    shuffled order.
    """
    cols = columns or df.columns
    keyed = df.withColumn("_h", content_hash(seed, cols))
    groups = keyed.groupBy(label, "_h", *[c for c in cols if c != label]).agg(F.count(F.lit(1)).alias("_m"))
    ranked = with_totals_before(groups, label, ["_h", *(c for c in cols if c != label)], ["_m"]).withColumnRenamed("_m_before", "_r0")
    chunks = (ranked.withColumn("_c", F.explode(F.sequence(F.lit(0), F.floor((F.col("_m") - 1) / chunk_rows))))
              .withColumn("_start", F.col("_r0") + F.col("_c") * chunk_rows)
              .withColumn("_len", F.least(F.lit(chunk_rows), F.col("_m") - F.col("_c") * chunk_rows)))
    if chunk_rows > 0:
        chunks = chunks.repartition(F.col("_h"), F.col("_c"))
    expanded = chunks.withColumn("_rank", F.explode(F.sequence(F.col("_start"), F.col("_start") + F.col("_len") - 1)))
    extra = [(F.col("_rank") % n).cast("int").alias(name) for name, n in (extra_folds or {}).items()]
    return expanded.select(*cols, (F.col("_rank") % k).cast("int").alias(fold_col), *extra)
