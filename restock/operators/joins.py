"""Join helpers that keep null keys and small lookups from becoming hot spots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookups up to this many rows are broadcast; the size is measured, not assumed.
DEFAULT_BROADCAST_ROWS = 100_000


def broadcast_if_small(table: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """A broadcast copy of `table` when it has at most `max_rows` rows, else `table` unchanged.

    At most `max_rows + 1` rows are fetched.  When the table is within the bound, the
    fetched rows themselves are broadcast, so the (often aggregated) table is
    computed once, not again for the join.  Above the bound the caller's join falls
    back to a shuffle join, where AQE's skew handling splits hot partitions.
    """
    if max_rows <= 0:
        return table
    rows = table.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        return table
    return F.broadcast(table.sparkSession.createDataFrame(rows, table.schema))


def left_lookup(rows: DataFrame, table: DataFrame, keys: str | list[str],
                broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Left join `table` (at most one row per non-null key) onto `rows`.

    Rows with a null key never match.  In a shuffle join they would all hash to one
    partition, so an extra join column spreads them by their row `ID`: it is 0 for
    every row with a complete key and on the table side, and a hash of `ID`
    otherwise.  The table is broadcast instead when it is measured small.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    small = broadcast_if_small(table, broadcast_rows)
    if small is not table:
        return rows.join(small, keys, "left")
    has_null = F.lit(False)
    for k in keys:
        has_null = has_null | F.col(k).isNull()
    lhs = rows.withColumn("_spread", F.when(has_null, F.xxhash64("ID")).otherwise(F.lit(0)))
    rhs = table.withColumn("_spread", F.lit(0).cast("bigint"))
    return lhs.join(rhs, keys + ["_spread"], "left").drop("_spread")
