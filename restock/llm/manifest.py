"""Merkle manifest of a dataset: one hash vouches for all rows, and a short proof for each of them."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from restock.llm.storage import stored

#: Children of a node, and how many levels are hashed in one step, so that a step has 8 slots.
FANOUT = 2
LEVELS = 3
SLOTS = FANOUT ** LEVELS


def row_hash(*values: Column) -> Column:
    """Hash of a row: each value as its length in bytes, a colon and its text, or `-` for null."""
    texts = [v.cast("string") for v in values]
    fields = [F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts]
    return F.sha2(F.concat(*fields).cast("binary"), 256)


def _joined_hash(nodes: Sequence[Column]) -> Column:
    """Hash of the digests of a run of nodes; absent ones are null."""
    return F.sha2(F.concat_ws("", *nodes).cast("binary"), 256)


def _numbered(leaves: DataFrame) -> DataFrame:
    """Leaves sorted by `key` and `node`, with `at`, their place in their tree from 0, and `height`, the levels above them there.

    Rows are range-partitioned and sorted; each part's run of a tree starts where the runs
    before it end, so no task needs to see a whole tree.
    """
    keys = [F.asc_nulls_first(c) for c in ("tree", "key", "node")]
    rows = stored(leaves.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("id", F.monotonically_increasing_id())
                  .withColumn("part", F.shiftright("id", 33)))
    tree = Window.partitionBy("tree")
    runs = (rows.groupBy("tree", "part").agg(F.min("id").alias("first"), F.count("*").alias("n"))
            .withColumn("before", F.sum("n").over(tree.orderBy("part")) - F.col("n")).withColumn("size", F.sum("n").over(tree)))
    # With two children a node, the height is the number of binary digits of the last place.
    height = F.when(F.col("size") == 1, 0).otherwise(F.length(F.bin(F.col("size") - 1)))
    return (rows.join(runs.select("tree", "part", "first", "before", height.alias("height")), ["tree", "part"])
            .withColumn("at", F.col("id") - F.col("first") + F.col("before")).select("tree", "height", "at", "node", "row"))


def _parents(nodes: DataFrame) -> DataFrame:
    """One row per `SLOTS` neighbouring nodes, with `node`, what they hash to after `LEVELS` levels at most.

    Conditional aggregates spread the nodes over slot columns.  Runs of `FANOUT` columns make
    the columns of the next level; leaving a node's own column out of its run gives its siblings.
    `children` holds for each node its place, itself and its `row`, and the `path` of its siblings.
    """
    slot, values = F.col("at") % SLOTS, F.struct("node", "row")
    names = [f"slot{i}" for i in range(SLOTS)]
    rows = nodes.groupBy("tree", "height", F.floor(F.col("at") / SLOTS).alias("parent")).agg(
        *(F.first(F.when(slot == i, values), ignorenulls=True).alias(name) for i, name in enumerate(names)))
    columns = [[F.col(name)["node"] for name in names]]
    for level in range(1, LEVELS + 1):
        below, above = columns[-1], [f"level{level}_{i}" for i in range(len(columns[-1]) // FANOUT)]
        runs = [below[i * FANOUT:(i + 1) * FANOUT] for i in range(len(above))]
        rows = rows.withColumns({name: F.when(run[0].isNotNull() & (F.col("height") >= level), _joined_hash(run)).otherwise(run[0])
                                 for name, run in zip(above, runs, strict=True)})
        columns.append([F.col(name) for name in above])

    def child(i: int) -> Column:
        steps = []
        for level in range(LEVELS):
            own = i // FANOUT ** level
            first = own - own % FANOUT
            run = columns[level][first:first + FANOUT]
            steps.append(F.struct(F.concat_ws("", *run[:own - first]).alias("before"), F.concat_ws("", *run[own - first + 1:]).alias("after")))
        path = F.slice(F.array(*steps), F.lit(1), F.least(F.col("height"), F.lit(LEVELS)))
        return F.when(F.col(names[i]).isNotNull(), F.struct((F.col("parent") * SLOTS + i).alias("at"), F.col(names[i]).alias("values"), path.alias("path")))

    return rows.select("tree", F.greatest(F.col("height") - LEVELS, F.lit(0)).alias("height"), F.col("parent").alias("at"),
                       columns[-1][0].alias("node"), F.array_compact(F.array(*map(child, range(SLOTS)))).alias("children"))


def _grow(leaves: DataFrame) -> list[DataFrame]:
    """The steps of all trees from the leaves to their tops."""
    steps = [stored(_parents(leaves))]
    while steps[-1].where("height > 0").head(1):
        steps.append(stored(_parents(steps[-1].drop("children").withColumn("row", F.lit(None).cast("int")))))
    return steps


def _descend(steps: list[DataFrame], tops: DataFrame) -> DataFrame:
    """`node` and `row` of the leaves with the columns of `tops`, which has a row per tree; `path` grows down to each leaf."""
    kept = [c for c in tops.columns if c not in ("tree", "path")]
    above = tops.withColumn("at", F.lit(0).cast("long"))
    for step in reversed(steps):
        found = step.select("tree", "at", "children").join(above, ["tree", "at"]).withColumn("child", F.explode("children"))
        leaves = found.select("tree", "child.at", F.concat("child.path", "path").alias("path"), "child.values.*", *kept)
        above = leaves.drop("node", "row")
    return leaves.select("node", "row", "path", *kept)


def merkle_proofs(rows: DataFrame, tree: str, order: str, leaf: str, carried: Sequence[str] = ()) -> DataFrame:
    """Proof of every row: `order`, `leaf`, `carried`, subroot, root and path.

    Rows with the same value of the column `tree` form a tree, sorted by `order`.  While a
    level has several nodes, every two consecutive ones are hashed into one; a last one without
    a partner is hashed alone.  The tops of the trees, `subroot`, are ordered by `tree` and form the
    last tree in the same way, up to `root`.  `path` holds the digests `before` and `after` the
    row's own at each level, from the leaf to the root, as `folded_root` takes them.

    Null values of `tree` form the first tree, and rows with a null `order` come first in theirs;
    rows that repeat an `order` are sorted by `leaf`.  An empty table gives an empty result.
    """
    named = F.when(F.col(tree).isNull(), "").otherwise(F.concat(F.lit("="), F.col(tree).cast("string")))
    steps = _grow(_numbered(rows.select(named.alias("tree"), F.col(order).alias("key"), F.col(leaf).alias("node"),
                                        F.struct(order, *carried).alias("row"))))
    subroots = steps[-1].select(F.lit("").alias("tree"), F.col("tree").alias("key"), "node", F.col("tree").alias("row"))
    last = _grow(_numbered(subroots))
    no_path = F.array().cast("array<struct<before: string, after: string>>")
    tops = _descend(last, last[-1].select("tree", F.col("node").alias("root"), no_path.alias("path")))
    proofs = _descend(steps, tops.select(F.col("row").alias("tree"), F.col("node").alias("subroot"), "root", "path"))
    return proofs.select(f"row.{order}", F.col("node").alias(leaf), *(f"row.{c}" for c in carried), "subroot", "root", "path")


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to with the siblings of a path."""
    return F.aggregate(path, leaf, lambda node, step: _joined_hash([step["before"], node, step["after"]]))


def proof_hash(path: Column) -> Column:
    """Hash of all siblings of a path, from the leaf to the root."""
    return _joined_hash([F.transform(path, lambda step: F.concat(step["before"], step["after"]))])
