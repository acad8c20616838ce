"""Gradient boosting of decision trees on all rows, by sums over bins.

The rows stay spread over the cluster in blocks of binned vector entries.  For each level of a
tree, every task adds up its rows' gradients by node and bin, and the sums of all tasks tell the
best splits.  Only the smaller part of a split node is added up; the other is what is left of the
node.  Features that hardly ever occur together, such as the indicators of one category, share a
line of a block, so a category costs no more than a number, however many values it takes.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.linalg import DenseVector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rows that the bounds of the bins are read from; with fewer rows, all.  Every row is binned and fitted.
BOUND_ROWS = 200_000
#: Rows of a block.  Their number and the sum of their gradients fit into one double (see `_sums`).
BLOCK_ROWS = 30_000
#: Combinations of bins up to which lines are added up together.
JOINT_BINS = 4096
#: Rows that one task goes through at most in a pass.
PART_ROWS = 4_000_000
#: Nodes up to which all rows of a block are tried at each node.
SMALL_TREE = 255
#: Trees after which the rows' scores are stored anew.
STORED_TREES = 5
#: Gradients are whole multiples of this, so that their sums do not depend on how the rows lie.
UNIT = 2.0**-22
TREE_SCHEMA = "tree int, node int, feature int, bound double, left int, value double, gain double"


class Tree(NamedTuple):
    """Nodes in order: rows with at most `bound` in `feature` go to `left`, others to `left` + 1; leaves have left 0."""

    feature: np.ndarray
    bound: np.ndarray
    left: np.ndarray
    value: np.ndarray
    gain: np.ndarray

    def ends(self, n: int, passes: Callable) -> np.ndarray:
        """The leaf of each of `n` rows; `passes` tells which rows, of all or of some, have at most a bound in a feature."""
        if len(self.left) <= SMALL_TREE:
            # From the leaves up, with all rows at every node: sums of small numbers are faster than sorting rows out.
            found = list(np.arange(len(self.left), dtype=np.int16))
            for node in np.flatnonzero(self.left)[::-1]:
                first, other = found[self.left[node]], found[self.left[node] + 1]
                found[node] = other + passes(self.feature[node], self.bound[node]) * (first - other)
            return np.broadcast_to(found[0], n)
        found, rows = np.empty(n, np.int32), {0: np.arange(n)}
        for node, left in enumerate(self.left):
            here = rows.pop(node)
            if left:
                first = passes(self.feature[node], self.bound[node], here)
                rows[left], rows[left + 1] = here[first], here[~first]
            else:
                found[here] = node
        return found


def scores_after(raw: np.ndarray, trees: list[Tree], passes: Callable) -> np.ndarray:
    """The scores `raw` with those of `trees` added."""
    for tree in trees:
        raw = raw + tree.value[tree.ends(len(raw), passes)]
    return raw


class Entries:
    """Vector entries other than 0, ordered by feature: their rows and values."""

    def __init__(self, vectors: pa.StructArray, size: int):
        indices, values = vectors.field("indices"), vectors.field("values")
        features = indices.flatten().to_numpy(zero_copy_only=False)
        order = np.argsort(features, kind="stable")
        rows = np.repeat(np.arange(len(vectors), dtype=np.int32), np.diff(indices.offsets.to_numpy()))
        self.n, self.rows, self.values = len(vectors), rows[order], values.flatten().to_numpy(zero_copy_only=False)[order]
        self.starts = np.searchsorted(features[order], np.arange(size + 1))

    def passes(self) -> Callable:
        """A function that tells which rows, of all or of some, have at most a bound in a feature."""
        known: dict[int, np.ndarray] = {}

        def passes(feature: int, bound: float, rows: np.ndarray | slice = slice(None)) -> np.ndarray:
            if feature not in known:
                own = slice(self.starts[feature], self.starts[feature + 1])
                known[feature] = np.zeros(self.n)
                known[feature][self.rows[own]] = self.values[own]
            return known[feature][rows] <= bound

        return passes


class Bins:
    """Bins of all features, numbered through: a feature's bin ends at each of its bounds, and a last one follows.

    In a block, a row's bins lie on the lines of their features.  Where another bin is there already, an added line takes it.
    """

    def __init__(self, sample: Entries, size: int, most: int):
        self.bounds = []
        for feature in range(size):
            values = sample.values[sample.starts[feature]:sample.starts[feature + 1]]
            values = np.concatenate([values, np.zeros(sample.n - len(values))])
            distinct = np.unique(values)
            if len(distinct) > most:
                distinct = np.unique([*np.quantile(values, np.arange(1, most) / most, method="lower"), distinct[-1]])
            # An indicator that the sample lacks is still told from its absence.
            self.bounds.append(distinct[:-1] if len(distinct) > 1 else np.zeros(1))
        sizes = np.array([len(b) + 1 for b in self.bounds])
        self.starts, self.total = np.cumsum(sizes) - sizes, int(sizes.sum())
        self.feature = np.repeat(np.arange(size), sizes)
        self.zero = self.starts + [np.searchsorted(b, 0.0) for b in self.bounds]
        self.splits = np.ones(self.total, bool)
        self.splits[self.starts + sizes - 1] = False

        self.ends = self.starts + sizes
        self.line, self.kind = np.zeros(size, int), np.uint16 if self.total < 1 << 16 else np.uint32
        taken = np.zeros(sample.n, bool)
        for feature in range(size):
            own = sample.rows[sample.starts[feature]:sample.starts[feature + 1]]
            apart = taken[own].any()
            taken[:] &= not apart
            taken[own] = True
            self.line[feature] = self.line[feature - 1] + apart if feature else 0
        # No more lines than a row has entries, even where features are not grouped.
        self.line %= max(1, np.bincount(sample.rows).max(initial=1))
        self.lines = int(self.line.max(initial=0)) + 1

        #: Lines that are added up together, since their bins have few combinations: each with its bins.
        self.groups: list[list[tuple[int, np.ndarray]]] = []
        on_line = [np.append(np.flatnonzero(self.line[self.feature] == line), self.total) for line in range(self.lines)]
        for line in sorted(range(self.lines), key=lambda line: -len(on_line[line])):
            fitting = (g for g in self.groups if np.prod([len(own) for _, own in g]) * len(on_line[line]) <= JOINT_BINS)
            group = next(fitting, None)
            if group is None:
                self.groups.append(group := [])
            group.append((line, on_line[line]))
        self.largest = max(len(own) for own in on_line)

    def apply(self, entries: Entries) -> np.ndarray:
        """Lines with the bins of every row; `total` stands where there is none."""
        found = [np.full(entries.n, self.total, self.kind) for _ in range(self.lines)]
        for feature in np.flatnonzero(np.diff(entries.starts)):
            own = slice(entries.starts[feature], entries.starts[feature + 1])
            rows, bins = entries.rows[own], self.starts[feature] + np.searchsorted(self.bounds[feature], entries.values[own])
            line = self.line[feature]
            while len(rows):
                if line == len(found):
                    found.append(np.full(entries.n, self.total, self.kind))
                free = found[line][rows] == self.total
                found[line][rows[free]] = bins[free]
                rows, bins, line = rows[~free], bins[~free], max(line + 1, self.lines)
        return np.array(found)

    def joint(self, lines: np.ndarray) -> np.ndarray:
        """For each group of lines, the combination of bins that every row has."""
        found = np.zeros((len(self.groups), lines.shape[1]), np.uint16 if self.largest <= 1 << 16 else np.uint32)
        for joint, group in zip(found, self.groups, strict=True):
            for line, own in group:
                joint *= joint.dtype.type(len(own) if len(group) > 1 else 0)
                joint += np.searchsorted(own, lines[line]).astype(joint.dtype)
        return found

    def passes(self, lines: np.ndarray) -> Callable:
        """A function that tells which rows, of all or of some, have at most a given bin in a feature."""

        def passes(feature: int, bound: int, rows: np.ndarray | slice = slice(None)) -> np.ndarray:
            # Rows without an entry have a 0, so the entries on the other side of the bound are looked for.
            beyond = self.zero[feature] <= bound
            low, high = (bound + 1, self.ends[feature]) if beyond else (self.starts[feature], bound + 1)
            found = beyond
            for line in (self.line[feature], *range(self.lines, len(lines))):
                found = found ^ (lines[line][rows] - self.kind(low) < self.kind(high - low))  # below `low`, the difference wraps around
            return found

        return passes


class Block(NamedTuple):
    """Some rows: lines of bins and their combinations, labels, draws for the sampling of rows, and scores so far (log-odds)."""

    lines: np.ndarray
    joint: np.ndarray
    y: np.ndarray
    draw: np.ndarray
    raw: np.ndarray


class BoostedTrees:
    """A fitted model; `transform` adds the probability of label 1."""

    def __init__(self, size: int, start: float, trees: list[Tree]):
        self.size, self.start, self.trees = size, start, trees

    @property
    def featureImportances(self) -> DenseVector:
        """Share of each feature in the gains of all splits."""
        gains = np.zeros(self.size)
        for t in self.trees:
            np.add.at(gains, t.feature[t.left > 0], t.gain[t.left > 0])
        return DenseVector(gains / (gains.sum() or 1.0))

    def transform(self, df: DataFrame) -> DataFrame:
        size, start, trees = self.size, self.start, self.trees

        @F.arrow_udf("double")
        def probability(vectors: pa.Array) -> pa.Array:
            entries = Entries(vectors, size)
            return pa.array(_share(scores_after(np.full(len(vectors), start), trees, entries.passes())))

        return df.withColumn("probability", probability("features"))

    def save(self, path: str) -> None:
        """Write the trees, one row per node; the row of tree -1 holds the vector size and the start value."""
        rows = [(-1, 0, self.size, 0.0, 0, float(self.start), 0.0)]
        for i, t in enumerate(self.trees):
            rows += [(i, k, *row) for k, row in enumerate(zip(*(c.tolist() for c in t), strict=True))]
        SparkSession.active().createDataFrame(rows, TREE_SCHEMA).coalesce(1).write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, path: str) -> BoostedTrees:
        nodes = SparkSession.active().read.schema(TREE_SCHEMA).parquet(path).toPandas().sort_values(["tree", "node"])
        head, nodes = nodes.iloc[0], nodes.iloc[1:]
        return cls(int(head["feature"]), float(head["value"]), [Tree(*(g[c].to_numpy() for c in Tree._fields)) for _, g in nodes.groupby("tree")])


def _share(raw: np.ndarray) -> np.ndarray:
    share = np.clip(raw, -500, 500)
    np.exp(np.negative(share, out=share), out=share)
    share += 1
    return np.divide(1, share, out=share)


class Boosting(NamedTuple):
    """Settings of a gradient boosting classifier for two classes."""

    trees: int = 100
    rate: float = 0.1
    depth: int = 3
    bins: int = 32
    min_rows: int = 1
    rows: float = 1.0      # share of the rows for each tree
    features: float = 1.0  # share of the features for each tree
    seed: int = 7

    def fit(self, matrix: DataFrame) -> BoostedTrees:
        """Fit the sparse vectors in `features` to `label` (0 or 1); the other columns only tell rows apart."""
        spark = matrix.sparkSession
        draw = F.xxhash64(F.lit(self.seed), *(c for c in matrix.columns if c != "features"))
        count, ones = matrix.agg(F.count("*"), F.sum("label")).first()
        if not count:
            raise ValueError("no rows to fit")
        share = min(ones / count * (1 - 2e-6) + 1e-6, 1 - 1e-6)
        start = float(np.log(share / (1 - share)))
        near = F.pmod(draw, F.lit(1 << 30)) < F.lit(int((1 << 30) * min(1.0, BOUND_ROWS / count)))
        sample = matrix.where(near).select("features").toArrow()["features"].combine_chunks()
        size = matrix.select("features").first()[0].size
        bins = Bins(Entries(sample, size), size, self.bins)

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
            waiting: list[pa.RecordBatch] = []

            def blocks() -> Iterator[Block]:
                table = pa.Table.from_batches(waiting).combine_chunks()
                waiting.clear()
                for begin in range(0, len(table), BLOCK_ROWS):
                    part = table.slice(begin, BLOCK_ROWS)
                    lines = bins.apply(Entries(part["features"].chunk(0), size))
                    yield Block(lines, bins.joint(lines), part["label"].to_numpy() > 0.5,
                                part["draw"].to_numpy().view(np.uint64), np.full(len(part), start))

            for batch in batches:
                if len(batch):
                    waiting.append(batch)
                if sum(map(len, waiting)) >= 8 * BLOCK_ROWS:
                    yield from blocks()
            if waiting:
                yield from blocks()

        blocks = _stored(_packed(matrix.select("features", F.col("label").cast("double").alias("label"), draw.alias("draw")), pack, count))
        trees: list[Tree] = []
        recent: list[Tree] = []  # trees that the stored scores lack, by bin
        rng = np.random.default_rng(self.seed)
        for number in range(self.trees):
            usable = bins.splits
            if self.features < 1:
                usable = usable & (rng.permutation(size) < np.ceil(self.features * size))[bins.feature]
            tree = self._grow(blocks, bins, recent, number, usable)
            recent.append(tree)
            bound = [bins.bounds[f][int(b) - bins.starts[f]] if left else 0.0 for f, b, left in zip(tree.feature, tree.bound, tree.left, strict=True)]
            trees.append(tree._replace(bound=np.array(bound)))
            if len(recent) == STORED_TREES and number + 1 < self.trees:
                known, recent = recent, []
                later = _stored(blocks.map(lambda b, known=known: b._replace(raw=scores_after(b.raw, known, bins.passes(b.lines)))))
                blocks.unpersist()
                blocks = later
        blocks.unpersist()
        return BoostedTrees(size, start, trees)

    def _grow(self, blocks: RDD, bins: Bins, recent: list[Tree], number: int, usable: np.ndarray) -> Tree:
        """The next tree, level by level; its bounds are bins."""
        feature, bound, left, value, gain = [0], [0], [0], [0.0], [0.0]
        # `counted` are the nodes of a level whose rows are added up; each of `rest` is what is left of its parent.
        least, counted, rest, known = max(1, self.min_rows), [0], {}, {}
        for _ in range(self.depth):
            found = blocks.mapPartitions(_sums(bins, recent, Tree(*map(np.array, (feature, bound, left, value, gain))), counted, number, self.rows))
            by_bin = found.treeReduce(np.add, 1 if found.getNumPartitions() <= 64 else 2)
            parents, known = known, {node: by_bin[:, k] for k, node in enumerate(counted)}
            known |= {node: parents[parent] - known[other] for node, (parent, other) in rest.items()}
            counted, rest = [], {}
            for node in sorted(known):
                totals, sums = known[node][:, -1:], known[node][:, :-1].copy()
                # Rows without an entry have a 0.
                sums[:, bins.zero] += totals - np.add.reduceat(sums, bins.starts, axis=1)
                upto = np.cumsum(sums, axis=1)
                passing = upto - (upto - sums)[:, bins.starts][:, bins.feature]
                others = totals - passing
                if node == 0:
                    value[0] = self._step(totals[:, 0])
                with np.errstate(divide="ignore", invalid="ignore"):
                    gains = passing[1]**2 / passing[0] + others[1]**2 / others[0] - totals[1]**2 / totals[0]
                gains[~usable | (passing[0] < least) | (others[0] < least)] = 0
                best = int(np.argmax(gains))
                if gains[best] > 1e-9 * totals[0, 0]:
                    feature[node], bound[node], left[node], gain[node] = int(bins.feature[best]), best, len(left), float(gains[best])
                    small = len(left) + int(others[0, best] < passing[0, best])
                    counted.append(small)
                    rest[2 * len(left) + 1 - small] = node, small
                    for column in (feature, bound, left, gain):
                        column += [0, 0]
                    value += [self._step(passing[:, best]), self._step(others[:, best])]
            if not counted:
                break
        return Tree(*map(np.array, (feature, bound, left, np.array(value, float), np.array(gain, float))))

    def _step(self, totals: np.ndarray) -> float:
        """What a leaf adds to the scores of its rows."""
        return self.rate * float(totals[1] / max(totals[2], UNIT))


def _packed(rows: DataFrame, pack: Callable, count: int) -> RDD:
    """An RDD of blocks with a part for each task that can run at once, or more if these would grow too large."""
    blocks = rows.mapInArrow(lambda batches: (pa.RecordBatch.from_pydict({"block": [pickle.dumps(b, 5)]}) for b in pack(batches)), "block binary").rdd
    wanted = max(rows.sparkSession.sparkContext.defaultParallelism, -(-count // PART_ROWS))
    return (blocks.coalesce(wanted) if blocks.getNumPartitions() >= wanted else blocks.repartition(wanted)).map(lambda r: pickle.loads(r["block"]))


def _stored(blocks: RDD) -> RDD:
    """Blocks kept in the executors' memory, computed at once."""
    blocks = blocks.persist(StorageLevel.MEMORY_AND_DISK)
    blocks.count()
    return blocks


def _sums(bins: Bins, recent: list[Tree], grown: Tree, nodes: list[int], number: int, share: float) -> Callable:
    """For one task's blocks: rows, gradients and curvature of each of the `nodes`, by bin and, last, in all."""

    def sums(blocks: Iterator[Block]) -> Iterator[np.ndarray]:
        width, row = bins.total + 1, 2.0**38
        found = np.zeros((3, len(nodes) * width))
        for block in blocks:
            passes = bins.passes(block.lines)
            p = _share(scores_after(block.raw, recent, passes))
            # A row counts as 2^38, which is more than twice what the gradients of a block can add up to in units.
            g, curve = block.y - p, 1 - p
            g /= UNIT
            np.rint(g, out=g)
            g += row
            curve *= p
            curve /= UNIT
            np.maximum(np.rint(curve, out=curve), 1, out=curve)
            at = grown.ends(len(p), passes)
            if share < 1:
                mixed = (block.draw ^ np.uint64(number + 1)) * np.uint64(0x9E3779B97F4A7C15)
                mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
                at = np.where((mixed >> np.uint64(11)) / 2.0**53 < share, at, -1)
            own = [np.flatnonzero(at == node) for node in nodes]
            rows = np.concatenate(own)
            node = np.repeat(np.arange(len(nodes)), [*map(len, own)])
            place = node * width
            g, curve, both, curves = g[rows], curve[rows], np.zeros(found.shape[1]), np.zeros(found.shape[1])
            alone = [*range(bins.lines, len(block.lines))]
            for joint, group in zip(block.joint, bins.groups, strict=True):
                sizes = [len(bins_of_line) for _, bins_of_line in group]
                size = math.prod(sizes)
                if len(group) == 1 or len(nodes) * size > len(rows):
                    alone += [line for line, _ in group]
                    continue
                key = joint.take(rows).astype(np.intp)
                if len(nodes) > 1:
                    key += node * size
                for weights, sums_by_bin in ((g, both), (curve, curves)):
                    table = np.bincount(key, weights, len(nodes) * size).reshape(len(nodes), *sizes)
                    for axis, (_, bins_of_line) in enumerate(group, 1):
                        others = tuple(a for a in range(1, len(group) + 1) if a != axis)
                        sums_by_bin.reshape(-1, width)[:, bins_of_line] += table.sum(axis=others)
            for line in alone:
                key = place + block.lines[line].take(rows)
                both += np.bincount(key, g, len(both))
                curves += np.bincount(key, curve, len(both))
            # The last place, where rows without an entry were counted, takes all rows.
            both[bins.total::width] = np.bincount(place // width, g, len(nodes))
            curves[bins.total::width] = np.bincount(place // width, curve, len(nodes))
            n = np.round(both / row)
            found += [n, (both - n * row) * UNIT, curves * UNIT]
        yield found.reshape(3, len(nodes), width)

    return sums
