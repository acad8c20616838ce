"""Forests of fully grown decision trees on all rows.

Near the root, where a node has more rows than a task should hold, the tasks add up their rows by
node and bin, and the sums tell the best splits.  From there on each node's rows meet in one task,
which grows the rest of the tree, all nodes of a level at once.  The grown parts stay in a table, as
a deep forest is larger than its data; rows to score are dealt to them in the same way.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.ml.linalg import DenseVector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restock.operators.boosting import BOUND_ROWS, Bins, Entries, _packed, _stored
from restock.sources.sinks import scratch_table

#: Rows of a block.
BLOCK_ROWS = 100_000
#: Rows (with repeats) up to which the rest of a tree is grown in one task.
PART_ROWS = 1_000_000
#: Labels are counted in units of this beside the rows, so that one double holds both.
ONE = 2.0**26
#: A row is drawn so many times or fewer with these chances (Poisson with mean 1).
DRAWS = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
#: Leaf values are whole multiples of this, so that their sum does not depend on its order.
UNIT = 2.0**-40
PART_SCHEMA = "part int, tree binary"


class Tree(NamedTuple):
    """Nodes in order: rows that pass `cut` go to `left`, others to `left` + 1; leaves have left 0."""

    cut: np.ndarray
    left: np.ndarray
    value: np.ndarray


class Grid:
    """Rows as lines of bins: one line for each number, then as many as a row has indicators that are set."""

    def __init__(self, sample: Entries, size: int, most: int = 32):
        bins = Bins(sample, size, most)
        self.size, self.bounds, self.starts, self.zero, self.feature = size, bins.bounds, bins.starts, bins.zero, bins.feature
        #: Stands where a row has no further indicator.
        self.none, self.kind = bins.total, bins.kind
        numbers = np.flatnonzero([len(b) > 1 for b in self.bounds])
        self.numbers, self.line = len(numbers), np.full(size, -1)
        self.line[numbers] = np.arange(len(numbers))
        self.absent = self.zero[numbers]

    def apply(self, entries: Entries) -> np.ndarray:
        feature = np.repeat(np.arange(self.size), np.diff(entries.starts))
        found = np.concatenate([np.zeros(0, np.int64), *(
            self.starts[f] + np.searchsorted(self.bounds[f], entries.values[entries.starts[f]:entries.starts[f + 1]])
            for f in np.flatnonzero(np.diff(entries.starts)))])
        own = self.line[feature]
        marks = np.flatnonzero((own < 0) & (found != self.zero[feature]))
        marks = marks[np.argsort(entries.rows[marks], kind="stable")]
        rows = entries.rows[marks]
        place = np.arange(len(rows)) - np.searchsorted(rows, rows)
        lines = np.full((self.numbers + max(1, int(place.max(initial=0)) + 1), entries.n), self.none, self.kind)
        lines[:self.numbers] = self.absent[:, None]
        lines[own[own >= 0], entries.rows[own >= 0]] = found[own >= 0]
        lines[self.numbers + place, rows] = found[marks]
        return lines

    def reach(self, cut: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first bin that passes each cut, and how many more do: a number's bins up to `cut`, or an indicator alone."""
        feature = self.feature[cut]
        low = np.where(self.line[feature] < 0, cut, self.starts[feature])
        return low.astype(self.kind), (cut - low).astype(self.kind)

    def ends(self, lines: np.ndarray, tree: Tree, at: np.ndarray) -> np.ndarray:
        """The leaf that each row reaches from its node in `at`."""
        found, rows = at.copy(), np.arange(len(at))
        low, span = self.reach(tree.cut)
        while len(rows):
            found[rows] = at
            moving = tree.left[at] > 0
            if np.count_nonzero(moving) < 0.8 * len(rows):
                rows, at, lines, moving = rows[moving], at[moving], lines[:, moving], True
            at = np.where(moving, tree.left[at] + ~passes(lines, low[at], span[at]), at)
        return found


def passes(lines: np.ndarray, low: np.ndarray, span: np.ndarray) -> np.ndarray:
    """Whether a bin of each row is one of those from `low` on; below `low`, the difference wraps around."""
    found = np.zeros(len(low), bool)
    for line in lines:
        found |= line - low <= span
    return found


class Block(NamedTuple):
    """Some rows: lines of bins, labels (or row numbers, when scored) and draws for the bootstrap."""

    lines: np.ndarray
    y: np.ndarray
    draw: np.ndarray


def _mixed(x: np.ndarray, y: np.ndarray | int) -> np.ndarray:
    """Numbers from 0 to 1 that look random, from pairs of whole numbers."""
    with np.errstate(over="ignore"):
        x = (x.astype(np.uint64) ^ (np.asarray(y).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))) * np.uint64(0x9E3779B97F4A7C15)
        x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)
    return (x >> np.uint64(11)) / 2.0**53


def _first_peaks(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Where each run of `values` first has its highest value."""
    run = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(values)))
    peaks = np.flatnonzero(values == np.maximum.reduceat(values, starts)[run])
    return peaks[np.searchsorted(run[peaks], np.arange(len(starts)))]


def _runs(keys: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(keys, prepend=-1))


def best_splits(grid: Grid, place: np.ndarray, sums: np.ndarray, totals: np.ndarray, path: np.ndarray, least: int, drawn: int) -> tuple:
    """The nodes that can be split, their best cuts, what passes these, and the gains.

    `sums` are the rows and labels at each `place`, which is node * (bins + 1) + bin, ascending; `totals` are those of the
    nodes.  Each node takes the best of `drawn` features, out of those that can split it; `path` tells which.
    """
    node, cut = np.divmod(place, grid.none + 1)
    real = cut < grid.none
    node, cut, sums = node[real], cut[real], sums[real]
    none = np.zeros(0, np.int64)
    if not len(node):
        return none, none, np.zeros(0), np.zeros(0)
    column = node * grid.size + grid.feature[cut]
    starts = _runs(column)
    upto = np.cumsum(sums)
    passing = upto - np.repeat(upto[starts] - sums[starts], np.diff(starts, append=len(column)))
    ones, n = np.divmod(passing, ONE)
    all_ones, all_n = (x[node] for x in np.divmod(totals, ONE))
    with np.errstate(divide="ignore", invalid="ignore"):
        gains = ones**2 / n + (all_ones - ones)**2 / (all_n - n) - all_ones**2 / all_n
    gains[(n < least) | (all_n - n < least)] = -1
    best = _first_peaks(gains, starts)
    best = best[gains[best] >= 0]
    if not len(best):
        return none, none, np.zeros(0), np.zeros(0)
    many = np.flatnonzero((np.bincount(node[best]) > drawn)[node[best]])
    if len(many):
        own = node[best[many]]
        order = np.lexsort((_mixed(path[own], grid.feature[cut[best[many]]]), own))
        rank = np.arange(len(own)) - np.searchsorted(own, own)  # `own` ascends, so it is the same in this order
        best = np.delete(best, many[order[rank >= drawn]])
    best = best[_first_peaks(gains[best], _runs(node[best]))]
    best = best[gains[best] > 1e-9]
    return node[best], cut[best], passing[best], gains[best]


def _by_bin(lines: np.ndarray, at: np.ndarray, nodes: int, mass: np.ndarray, width: int) -> np.ndarray:
    """The sums of every node and bin."""
    sums, first = np.zeros(nodes * width), at * width
    for line in lines:
        sums += np.bincount(first + line, mass, len(sums))
    return sums.reshape(nodes, width)


def _by_place(lines: np.ndarray, at: np.ndarray, mass: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Only the places (see `best_splits`) with rows, and the sums there, for many small nodes."""
    # The rows are sorted by place, with their number and label in the last bits.
    ones, n = np.divmod(mass, ONE)
    keys = ((at * width + lines) << 5) + (n * 2 + (ones > 0)).astype(np.int64)
    keys = keys[lines < width - 1]
    keys.sort()
    place, n = keys >> 5, (keys >> 1) & 15
    starts = _runs(place)
    return place[starts], np.add.reduceat(n + (keys & 1) * n * ONE, starts) if len(starts) else np.zeros(0)


class Forest(NamedTuple):
    """Settings of a forest for two classes."""

    trees: int = 100
    depth: int = 30
    min_rows: int = 1
    features: str = "sqrt"  # sqrt or log2 of the features are tried at each split, or all
    bootstrap: bool = True
    seed: int = 7

    def getMaxDepth(self) -> int:
        """The deepest level of a tree, named as in Spark ML."""
        return self.depth

    def fit(self, matrix: DataFrame) -> GrownForest:
        """Fit the sparse vectors in `features` to `label` (0 or 1); the other columns only tell rows apart."""
        draw = F.xxhash64(F.lit(self.seed), *(c for c in matrix.columns if c != "features"))
        count, ones = matrix.agg(F.count("*"), F.sum("label")).first()
        if not count:
            raise ValueError("no rows to fit")
        near = F.pmod(draw, F.lit(1 << 30)) < F.lit(int((1 << 30) * min(1.0, BOUND_ROWS / count)))
        size = matrix.select("features").first()[0].size
        grid = Grid(Entries(matrix.where(near).select("features").toArrow()["features"].combine_chunks(), size), size)
        blocks = _stored(_packed(matrix.select("features", F.col("label").cast("double").alias("y"), draw.alias("draw")), _blocks(grid), count))
        tops, paths, gains = self._tops(blocks, grid)
        parts, roots = _parts(tops)
        share = ones / count

        def grown(part: int, dealt: Iterator) -> Iterator[tuple]:
            tree = roots[part][0]
            chunks = [chunk for _, chunk in dealt]
            depth = max((len(c[0]) for c in chunks), default=grid.numbers + 1)
            lines = np.concatenate([np.zeros((depth, 0), grid.kind), *(
                np.pad(c[0], ((0, depth - len(c[0])), (0, 0)), constant_values=grid.none) for c in chunks)], axis=1)
            at = np.concatenate([np.zeros(0, np.int64), *(c[1] for c in chunks)]).astype(np.int64)
            mass = np.concatenate([np.zeros(0), *(c[2] for c in chunks)])
            chunks.clear()
            yield part, pickle.dumps(self.grow(grid, lines, at, mass, paths[tree][roots[part][1]], tree, share), 5)

        def deal(block: Block) -> Iterator[tuple]:
            for tree in range(self.trees):
                mass = self._mass(block, tree)
                yield from _dealt(grid, block, tops[tree], parts[tree], np.flatnonzero(mass), mass)

        dealt = blocks.flatMap(deal).partitionBy(len(roots), int)
        table = scratch_table(matrix.sparkSession.createDataFrame(dealt.mapPartitionsWithIndex(grown), PART_SCHEMA))
        blocks.unpersist()
        return GrownForest(grid, tops, gains, table)

    def _mass(self, block: Block, tree: int) -> np.ndarray:
        """How often each row counts for a tree, with its label."""
        n = np.searchsorted(DRAWS[:-1], _mixed(block.draw, tree + 1), side="right") if self.bootstrap else 1
        return n * (1 + ONE * block.y)

    def _drawn(self, size: int) -> int:
        return max(1, int({"sqrt": math.sqrt, "log2": math.log2}.get(self.features, lambda n: n)(size)))

    def _seeded(self, path: np.ndarray, tree: int) -> np.ndarray:
        return path.astype(np.int64) + ((self.seed * 100_003 + tree) << 31)

    def _tops(self, blocks: RDD, grid: Grid) -> tuple[list[Tree], list[np.ndarray], np.ndarray]:
        """The nodes of each tree down to those with at most `PART_ROWS` rows, the paths to them (1, then a bit for each side), and gains.

        The nodes' values are their numbers of rows.
        """
        sized = blocks.map(lambda b: np.array([self._mass(b, t).sum() for t in range(self.trees)])).reduce(np.add)
        totals = [[s] for s in sized]
        cut, left, path = ([[x] for _ in sized] for x in (0, 0, 1))
        waiting, gains, width = [(t, 0) for t in range(self.trees)], np.zeros(grid.size), grid.none + 1
        while waiting := [(t, k) for t, k in waiting if totals[t][k] % ONE > PART_ROWS and path[t][k] < 1 << self.depth]:
            tops = [Tree(*map(np.array, x)) for x in zip(cut, left, totals, strict=True)]

            def sums(part: Iterator[Block], tops=tops, waiting=waiting) -> Iterator[np.ndarray]:
                found = np.zeros((len(waiting), width))
                for block in part:
                    for tree in sorted({t for t, _ in waiting}):
                        at, mass = grid.ends(block.lines, tops[tree], np.zeros(len(block.y), np.int64)), self._mass(block, tree)
                        for i, (t, node) in enumerate(waiting):
                            if t == tree:
                                rows = np.flatnonzero((at == node) & (mass > 0))
                                for line in block.lines:
                                    found[i] += np.bincount(line[rows], mass[rows], width)
                yield found.ravel()

            by_bin = blocks.mapPartitions(sums).treeReduce(np.add)
            place = np.flatnonzero(by_bin)
            own = np.array([self._seeded(np.array(path[t][k]), t) for t, k in waiting])
            split = best_splits(grid, place, by_bin[place], np.array([totals[t][k] for t, k in waiting]), own, self.min_rows, self._drawn(grid.size))
            later = []
            for i, best, passing, gain in zip(*split, strict=True):
                t, k = waiting[i]
                gains[grid.feature[best]] += gain
                cut[t][k], left[t][k] = best, len(left[t])
                later += [(t, len(left[t])), (t, len(left[t]) + 1)]
                totals[t] += [passing, totals[t][k] - passing]
                path[t] += [2 * path[t][k], 2 * path[t][k] + 1]
                cut[t] += [0, 0]
                left[t] += [0, 0]
            waiting = later
        return [Tree(np.array(c), np.array(k), np.array(n) % ONE) for c, k, n in zip(cut, left, totals, strict=True)], [*map(np.array, path)], gains

    def grow(self, grid: Grid, lines: np.ndarray, at: np.ndarray, mass: np.ndarray, path: np.ndarray, tree: int, share: float) -> tuple[Tree, np.ndarray]:
        """The rest of a tree below some nodes, and the gains by feature; `at` is each row's node, `path` the way to each node."""
        drawn, gains, width = self._drawn(grid.size), np.zeros(grid.size), grid.none + 1
        totals, levels, first, above = np.bincount(at, mass, len(path)), [], 0, None
        while True:
            ones, n = np.divmod(totals, ONE)
            cut, left = np.zeros(len(path), np.int32), np.zeros(len(path), np.int32)
            levels.append(Tree(cut, left, np.round(np.where(n > 0, ones / np.maximum(n, 1), share) / UNIT) * UNIT))
            first += len(path)
            nodes = np.flatnonzero((ones > 0) & (ones < n) & (n >= 2 * self.min_rows) & (path < 1 << self.depth))
            if not len(nodes):
                return Tree(*map(np.concatenate, zip(*levels, strict=True))), gains
            dense, sums = len(path) * width <= 2 * len(at), None
            if dense and above is not None:
                # Only the smaller part of a split node is added up; the other is what is left of the node.
                pair, small = np.arange(len(above)), (n[1::2] < n[::2]).astype(int)
                counted = np.zeros(len(path) + 1, bool)
                counted[2 * pair + small] = True
                rows = np.flatnonzero(counted[at])
                both = np.empty((len(above), 2, width))
                both[pair, small] = _by_bin(lines[:, rows], at[rows] >> 1, len(above), mass[rows], width)
                both[pair, 1 - small] = above - both[pair, small]
                sums = both.reshape(-1, width)[nodes]
            # Only nodes that may be split, and their rows, are looked at from here on.
            numbered = np.full(len(path) + 1, -1)
            numbered[nodes] = np.arange(len(nodes))
            at = numbered[at]
            rows = np.flatnonzero(at >= 0)
            if len(rows) < len(at):
                lines, at, mass = lines[:, rows], at[rows], mass[rows]
            if dense:
                sums = _by_bin(lines, at, len(nodes), mass, width) if sums is None else sums
                place = np.flatnonzero(sums)
                found = place, sums.ravel()[place]
            else:
                found = _by_place(lines, at, mass, width)
            split, best, passing, gain = best_splits(grid, *found, totals[nodes], self._seeded(path[nodes], tree), self.min_rows, drawn)
            np.add.at(gains, grid.feature[best], gain)
            own, above = nodes[split], sums[split] if dense else None
            cut[own], left[own] = best, first + 2 * np.arange(len(split))
            if not len(split):
                return Tree(*map(np.concatenate, zip(*levels, strict=True))), gains
            child = np.full(len(nodes), -1)
            child[split] = np.arange(len(split))
            child = child[at]
            low, span = grid.reach(best)
            at = np.where(child >= 0, 2 * child + ~passes(lines, low[child], span[child]), -1)
            totals, path = (np.stack(x, axis=1).ravel() for x in ((passing, totals[own] - passing), (2 * path[own], 2 * path[own] + 1)))


def _parts(tops: list[Tree]) -> tuple[list[np.ndarray], list[tuple[int, np.ndarray]]]:
    """Each tree's nodes' parts and places there, and each part's tree and nodes: those at which a top ends, up to `PART_ROWS` rows together."""
    parts, roots = [], []
    for tree, top in enumerate(tops):
        parts.append(np.zeros((2, len(top.left)), np.int64))
        waiting, rows = [], 0
        for node in np.flatnonzero(top.left == 0):
            if waiting and rows + top.value[node] > PART_ROWS:
                roots.append((tree, np.array(waiting)))
                waiting, rows = [], 0
            parts[-1][:, node] = len(roots), len(waiting)
            waiting.append(node)
            rows += top.value[node]
        roots.append((tree, np.array(waiting)))
    return parts, roots


def _dealt(grid: Grid, block: Block, top: Tree, parts: np.ndarray, rows: np.ndarray, column: np.ndarray) -> Iterator[tuple]:
    """Some rows of a block, apart by the part of the tree that they belong to: lines, nodes and `column`."""
    part, node = parts[:, grid.ends(block.lines, top, np.zeros(len(block.y), np.int64))[rows]]
    for own in np.unique(part):
        here = part == own
        yield int(own), (block.lines[:, rows[here]], node[here].astype(np.int32), column[rows[here]])


def _blocks(grid: Grid) -> Callable:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
        waiting: list[pa.RecordBatch] = []

        def block() -> Block:
            table = pa.Table.from_batches(waiting).combine_chunks()
            waiting.clear()
            return Block(grid.apply(Entries(table["features"].chunk(0), grid.size)), table["y"].to_numpy(), table["draw"].to_numpy().view(np.uint64))

        for batch in batches:
            if len(batch):
                waiting.append(batch)
            if sum(map(len, waiting)) >= BLOCK_ROWS:
                yield block()
        if waiting:
            yield block()

    return pack


class GrownForest:
    """A fitted forest; `transform` adds the probability of label 1."""

    def __init__(self, grid: Grid, tops: list[Tree], gains: np.ndarray, table: DataFrame):
        self.grid, self.tops, self.gains, self.table = grid, tops, gains, table

    @property
    def featureImportances(self) -> DenseVector:
        """Share of each feature in the gains of all splits."""
        gains = self.gains + self.table.rdd.map(lambda r: pickle.loads(r["tree"])[1]).treeReduce(np.add)
        return DenseVector(gains / (gains.sum() or 1.0))

    def transform(self, df: DataFrame) -> DataFrame:
        grid, tops, (parts, roots) = self.grid, self.tops, _parts(self.tops)
        rows = scratch_table(df.withColumn("_row", F.monotonically_increasing_id()))
        blocks = _packed(rows.select("features", F.col("_row").alias("y"), F.lit(0).cast("long").alias("draw")), _blocks(grid), 0)

        def deal(block: Block) -> Iterator[tuple]:
            for tree, top in enumerate(tops):
                for part, (lines, at, row) in _dealt(grid, block, top, parts[tree], np.arange(len(block.y)), block.y):
                    yield part, (lines, at, row, int(block.y[0]))

        def scored(dealt: Iterator) -> Iterator[tuple]:
            waiting, tree = [], None
            for _, chunk in dealt:
                if isinstance(chunk, bytes):
                    tree = pickle.loads(chunk)[0]
                else:
                    waiting.append(chunk)
            for lines, at, row, block in waiting:
                yield block, (row, tree.value[grid.ends(lines, tree, at.astype(np.int64))])

        def added(dealt: Iterator) -> Iterator[tuple]:
            found: dict[int, list] = {}
            for block, chunk in dealt:
                found.setdefault(block, []).append(chunk)
            for chunks in found.values():
                row, place = np.unique(np.concatenate([c[0] for c in chunks]), return_inverse=True)
                yield (pickle.dumps((row, np.bincount(place, np.concatenate([c[1] for c in chunks])) / len(tops)), 5),)

        def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block in batch["block"].to_pylist():
                    row, p = pickle.loads(block)
                    yield pa.RecordBatch.from_pydict({"_row": row, "probability": p})

        grown = self.table.rdd.map(lambda r: (r["part"], bytes(r["tree"])))
        # Blocks are named by their first row number, which alone would deal them unevenly.
        by_block = grown.union(blocks.flatMap(deal)).partitionBy(len(roots), int).mapPartitions(scored).partitionBy(
            max(1, blocks.getNumPartitions()), lambda block: block % 1_000_003)
        sums = by_block.mapPartitions(added)
        scores = df.sparkSession.createDataFrame(sums, "block binary").mapInArrow(unpacked, "_row long, probability double")
        return rows.join(scores, "_row").drop("_row")

    def save(self, path: str) -> None:
        """Write the parts of the trees; part -1 holds the bins and the tops."""
        head = self.table.sparkSession.createDataFrame([(-1, pickle.dumps((self.grid, self.tops, self.gains), 5))], PART_SCHEMA)
        self.table.unionByName(head).write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, path: str) -> GrownForest:
        table = SparkSession.active().read.schema(PART_SCHEMA).parquet(path)
        return cls(*pickle.loads(table.where("part = -1").first()["tree"]), table.where("part >= 0"))
