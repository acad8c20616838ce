"""Mixing documents to target weights over a domain / language / source tree."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from restock.llm.storage import stored

LEVELS = ("domain", "lang", "source")
_NONE = "(none)"
#: Positions in a seeded order are 63-bit numbers; the top 12 bits name one of 4,096 buckets.
_BUCKET_BITS = 51

#: Factors per level: a name's target share among its siblings is its natural share of
#: tokens times its factor.  Names that are not listed have factor 1.
Factors = Mapping[str, Mapping[str, float]]


def word_tokens(text: Column) -> Column:
    """Words of a text plus one for its end, so that an empty or null text counts 1."""
    return (F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)) + 1).cast("long")


def _factor(level: str, factors: Factors) -> Column:
    column = F.lit(1.0)
    for name, factor in factors.get(level, {}).items():
        column = F.when(F.col(level) == name, F.lit(float(factor))).otherwise(column)
    return column


def _share_out(nodes: DataFrame, parents: list[str]) -> DataFrame:
    """Split each parent's `budget` over its children by `weight`, none above its `capacity`.

    What a full child cannot take goes to its siblings by weight.  Children fill up in the
    order of capacity per weight, so running sums in that order tell which ones are full.
    """
    siblings = Window.partitionBy(*parents)
    order = siblings.orderBy(F.col("capacity") / F.col("weight"), *LEVELS[: len(parents)])
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    taken = F.coalesce(F.sum("capacity").over(earlier), F.lit(0))
    weight_left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    nodes = nodes.withColumn("full", F.col("capacity") * weight_left <= F.col("weight") * (F.col("budget") - taken))
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(siblings)
    full_capacity = F.coalesce(F.sum(F.when(F.col("full"), F.col("capacity"))).over(siblings), F.lit(0))
    return nodes.withColumn("budget", F.when(F.col("full"), F.col("capacity").cast("double")).otherwise(
        F.col("weight") * (F.col("budget") - full_capacity) / open_weight)).drop("full")


def leaf_budgets(leaves: DataFrame, factors: Factors, corpus_share: float | None, max_epochs: int) -> DataFrame:
    """Tokens to take from every leaf: domain, lang, source, available, budget.

    The budget is passed down the tree level by level.  No node gets more than `max_epochs`
    times its tokens; its siblings take the rest, and only when they are all full does a
    shortage reach the level above.  The whole budget is `corpus_share` times the corpus;
    without that, it is the smallest one that takes every document at least once.
    """
    weighted = leaves.withColumn("target", F.lit(1.0))
    for depth, level in enumerate(LEVELS):
        # Target share within the whole corpus, if no node were ever full.
        siblings = Window.partitionBy("root", *LEVELS[:depth])
        node = Window.partitionBy("root", *LEVELS[: depth + 1])
        weighted = (weighted.withColumn("node_weight", F.sum("available").over(node) * _factor(level, factors))
                    .withColumn("leaf_part", F.col("available") / F.sum("available").over(node))
                    .withColumn("target", F.col("target") * F.col("node_weight")
                                / F.sum(F.col("node_weight") * F.col("leaf_part")).over(siblings))
                    .withColumnRenamed("node_weight", f"weight_{level}"))
    total = (F.max(F.col("available") / F.col("target")).over(Window.partitionBy("root"))
             if corpus_share is None else F.sum("available").over(Window.partitionBy("root")) * float(corpus_share))
    nodes = weighted.withColumn("budget", total).withColumn("capacity", F.col("available") * max_epochs)
    for depth, level in enumerate(LEVELS):
        keys = ["root", *LEVELS[:depth]]
        level_nodes = _share_out(nodes.groupBy(*keys, level).agg(
            F.sum("capacity").alias("capacity"), F.first(f"weight_{level}").alias("weight"),
            F.first("budget").alias("budget")), keys).select(*keys, level, "budget")
        nodes = nodes.drop("budget").join(level_nodes, [*keys, level])
    return nodes.select(*LEVELS, "available", "budget")


def mix_sources(docs: DataFrame, domain: Column, factors: Factors, corpus_share: float | None = None,
                max_epochs: int = 2, seed: int = 0, tokens: Column | None = None) -> DataFrame:
    """Documents of the mixture: doc (the whole input row), domain, lang, source, epoch.

    A leaf's documents are read in whole epochs, each in its own seeded order; the last one
    is cut where the leaf's budget ends, after the last document that fits whole.  So a row
    can appear once for each epoch, with `epoch` counted from 0.  `tokens` measures a
    document (default: words plus one).

    A null language, source or domain counts as "(none)".  Rows that repeat a doc_id share
    their place in the order, and are taken or left together; an empty table gives an empty
    mixture.  The order depends on doc_id and the seed only.
    """
    keyed = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("key"),
                        *(F.coalesce(c.cast("string"), F.lit(_NONE)).alias(n)
                          for n, c in zip(LEVELS, (domain, F.col("lang"), F.col("source")), strict=True)))
    measured = tokens if tokens is not None else word_tokens(F.col("text"))
    rows = stored(docs.select(
        F.col("doc_id").alias("key"), measured.alias("tokens"),
        *(F.coalesce(c.cast("string"), F.lit(_NONE)).alias(n)
          for n, c in zip(LEVELS, (domain, F.col("lang"), F.col("source")), strict=True))))
    leaves = rows.groupBy(*LEVELS).agg(F.sum("tokens").alias("available")).withColumn("root", F.lit(0))
    plan = stored(leaf_budgets(stored(leaves), factors, corpus_share, max_epochs)
                  # A leaf that is full must not lose its last document to rounding.
                  .withColumn("budget", F.floor(F.col("budget") + 1e-6 * F.col("available").cast("double")))
                  .withColumn("epochs", F.floor(F.col("budget") / F.col("available")))
                  .withColumn("rest", F.col("budget") - F.col("epochs") * F.col("available")))

    place = F.shiftrightunsigned(F.xxhash64("key", F.lit(seed), "epochs"), 1)
    placed = rows.join(plan.where("rest > 0"), list(LEVELS)).withColumn("place", place).withColumn(
        "bucket", F.shiftright("place", _BUCKET_BITS))
    by_bucket = Window.partitionBy(*LEVELS).orderBy("bucket")
    cut_buckets = (placed.groupBy(*LEVELS, "bucket", "rest").agg(F.sum("tokens").alias("t"))
                   .withColumn("upto", F.sum("t").over(by_bucket))
                   .where("upto > rest AND upto - t <= rest")
                   .select(*LEVELS, "bucket", (F.col("rest") - F.col("upto") + F.col("t")).alias("room")))
    by_place = Window.partitionBy(*LEVELS).orderBy("place")
    cuts = (placed.join(cut_buckets, [*LEVELS, "bucket"])
            .withColumn("upto", F.sum("tokens").over(by_place))
            .groupBy(*LEVELS).agg(
                F.coalesce(F.max(F.when(F.col("upto") <= F.col("room"), F.col("place"))),
                           F.shiftleft(F.min("bucket"), _BUCKET_BITS) - 1).alias("cut")))
    plan = stored(plan.join(cuts, list(LEVELS), "left").select(*LEVELS, "epochs", F.coalesce("cut", F.lit(-1)).alias("cut")))
    whole = F.col("epochs").cast("int")
    times = whole + F.when(place <= F.col("cut"), 1).otherwise(0)
    return (keyed.join(plan, list(LEVELS)).withColumn("times", times).where("times > 0")
            .select("doc", *LEVELS, F.explode(F.sequence(F.lit(0), F.col("times") - 1)).alias("epoch")))
