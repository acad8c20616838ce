"""Placing documents on the shards of a region / rack / shard tree by weighted hash draws."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: region -> rack -> shard -> weight
Tree = dict[str, dict[str, dict[int, float]]]

#: A bucket of one shard is numbered by a single task; it gets about this many rows.
ROWS_PER_BUCKET = 50_000
_UNIT = float(1 << 52)


def uniform_tree(shards: int, per_rack: int = 4, racks_per_region: int = 2) -> Tree:
    """A tree of equally weighted shards 0 to `shards` - 1 that fills racks and regions in order."""
    tree: Tree = {}
    for shard in range(shards):
        rack = shard // per_rack
        region = rack // racks_per_region
        tree.setdefault(f"region{region}", {}).setdefault(f"rack{rack}", {})[shard] = 1.0
    return tree


def _weight(node: dict | float) -> float:
    return sum(map(_weight, node.values())) if isinstance(node, dict) else float(node)


def _draw(key: Column, nodes: dict) -> Column:
    """The child with the smallest exponential draw, whose rate is the child's weight.

    The draw of a child depends on the key, the child's name and its weight alone.  So a
    heavier child only takes keys from its siblings, and a lighter one only gives some up.
    """
    draws = []
    for name, child in nodes.items():
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(str(name))), 12)
        wait = -F.log((bits.cast("double") + 0.5) / F.lit(_UNIT)) / F.lit(_weight(child))
        draws.append(F.struct(wait.alias("wait"), F.lit(name).alias("name")))
    return (F.least(*draws) if len(draws) > 1 else draws[0])["name"]


def _descend(key: Column, nodes: dict) -> Column:
    """Shard of a key below `nodes`: draw a child, then go on inside that child only."""
    if not isinstance(next(iter(nodes.values())), dict):
        return _draw(key, nodes).cast("int")
    chosen, shard = _draw(key, nodes), None
    for name, child in nodes.items():
        below = _descend(key, child)
        shard = F.when(chosen == name, below) if shard is None else shard.when(chosen == name, below)
    return shard


def hash_tree_shard(key: Column, tree: Tree) -> Column:
    """Shard of `key` in the weighted tree; nodes without weight get nothing.

    Changing weights below one region moves keys into, out of or within that region only.
    A null key counts as a key of its own.
    """
    def pruned(nodes: dict) -> dict:
        kept = {n: pruned(c) if isinstance(c, dict) else c for n, c in nodes.items() if _weight(c) > 0}
        if not kept:
            raise ValueError("the tree has no shard with a weight above 0")
        return kept

    return _descend(F.coalesce(key.cast("string"), F.lit("\0null")), pruned(tree))


def assign_shards(docs: DataFrame, tree: Tree, grown: Tree | None = None,
                  order: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Shard, size and position of every document: doc_id, size, text_crc32, shard, slot, grown_shard.

    `size` is the UTF-8 length of the text (null: none) plus 16.  `slot` counts from 0
    within the shard, without gaps.  `grown_shard` is the shard in the tree `grown`, null
    without one.  Rows with a null doc_id share a shard, rows that repeat a doc_id go to
    the same shard and get a slot each; an empty table gives an empty result.

    A shard holds a fixed share of all rows, so rows are numbered within hash buckets of
    bounded size, and each bucket starts where the buckets before it end.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"))
    buckets = max(1, docs.count() // (ROWS_PER_BUCKET * 8))
    rows = rows.select(
        "*", hash_tree_shard(F.col("doc_id"), tree).alias("shard"),
        (hash_tree_shard(F.col("doc_id"), grown) if grown else F.lit(None).cast("int")).alias("grown_shard"),
        F.pmod(F.xxhash64("doc_id", "size", "text_crc32"), F.lit(buckets)).alias("bucket"))
    before = (rows.groupBy("shard", "bucket").count().select(
        "shard", "bucket", (F.sum("count").over(Window.partitionBy("shard").orderBy("bucket")) - F.col("count")).alias("before")))
    within = F.row_number().over(Window.partitionBy("shard", "bucket").orderBy(*order, "size", "text_crc32"))
    return (rows.withColumn("within", within).join(before, ["shard", "bucket"])
            .select("doc_id", "size", "text_crc32", "shard",
                    (F.col("before") + F.col("within") - 1).cast("long").alias("slot"), "grown_shard"))
