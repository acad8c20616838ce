"""Exact nearest vectors by inner product, with whole blocks skipped where they cannot matter."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from restock.llm.storage import stored

#: Vectors per block and queries per group; a block of 128 components takes 2 MB.
BLOCK_ROWS = 2048
QUERY_ROWS = 256
_BLOCK = "part int, block int, width int, ids binary, vectors binary"


def integer_vectors(rows: DataFrame, scale: int = 1024) -> DataFrame:
    """vec_id and `vector`: each component x becomes floor(scale * x) as a long.

    Vectors that are null, or hold a null, infinite or NaN component, are left out, and so are
    rows without a vec_id.
    """
    x = F.col("embedding")
    finite = F.forall(x, lambda v: F.coalesce(F.abs(v.cast("double")) < float("inf"), F.lit(False)))
    return (rows.select("vec_id", "embedding").where(F.col("vec_id").isNotNull() & x.isNotNull() & finite)
            .select("vec_id", F.transform(x, lambda v: F.floor(v.cast("double") * scale)).alias("vector")))


def _pack(rows: DataFrame, size: int) -> DataFrame:
    """Rows packed into blocks of `size` vectors of one width, within ranges of vec_id."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, number = TaskContext.get().partitionId(), 0
        waiting: dict[int, tuple[list, list]] = {}

        def block(width: int) -> pa.RecordBatch:
            nonlocal number
            ids, vectors = waiting.pop(width)
            number += 1
            return pa.RecordBatch.from_pylist([{
                "part": part, "block": number, "width": width, "ids": np.array(ids, dtype="<i8").tobytes(),
                "vectors": np.array(vectors, dtype="<i8").tobytes()}], schema=schema)

        schema = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("width", pa.int32()),
                            ("ids", pa.binary()), ("vectors", pa.binary())])
        for batch in batches:
            for i, v in zip(batch["vec_id"].to_pylist(), batch["vector"].to_pylist(), strict=True):
                ids, vectors = waiting.setdefault(len(v), ([], []))
                ids.append(i)
                vectors.append(v)
                if len(ids) == size:
                    yield block(len(v))
        for width in list(waiting):
            yield block(width)

    return rows.repartitionByRange("vec_id").mapInArrow(pack, _BLOCK)


def _matrix(row: dict, width: int) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(row["ids"], dtype="<i8")
    return ids, np.frombuffer(row["vectors"], dtype="<i8").reshape(len(ids), width)


def _products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Integer inner products; through floating point wherever every sum is exact there."""
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * vectors.shape[1]
    if largest < 2**53:
        return (queries.astype(float) @ vectors.T.astype(float)).astype(np.int64)
    return queries @ vectors.T


def _bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The highest score each query could reach in a block, from the block's term minima and maxima."""
    for batch in batches:
        for row in batch.to_pylist():
            ids, q = _matrix({"ids": row["q_ids"], "vectors": row["q_vectors"]}, row["width"])
            high, low = (np.frombuffer(row[k], dtype="<i8") for k in ("high", "low"))
            bound = np.maximum(q, 0).astype(float) @ high + np.minimum(q, 0).astype(float) @ low
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids), pa.array(np.full(len(ids), row["part"]), pa.int32()),
                 pa.array(np.full(len(ids), row["block"]), pa.int32()), pa.array(bound + 1)],
                ["query_id", "part", "block", "bound"])


def _extremes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = batch.to_pylist()
        found = [_matrix(r, r["width"])[1] for r in rows]
        yield pa.RecordBatch.from_arrays(
            [batch["part"], batch["block"], batch["width"], pa.array([v.max(axis=0).tobytes() for v in found], pa.binary()),
             pa.array([v.min(axis=0).tobytes() for v in found], pa.binary())], ["part", "block", "width", "high", "low"])


def _scorer(k: int):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, vectors = _matrix(row, row["width"])
                q_ids = np.array([q["query_id"] for q in row["queries"]])
                q = np.array([q["vector"] for q in row["queries"]], dtype=np.int64).reshape(len(q_ids), row["width"])
                scores = _products(q, vectors)
                out = [[], [], []]
                for i, own in enumerate(q_ids):
                    others = np.flatnonzero(ids != own)
                    best = others[np.lexsort((ids[others], -scores[i, others]))[:k]]
                    for column, values in zip(out, (np.full(len(best), own), ids[best], scores[i, best]), strict=True):
                        column.append(values)
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c).astype(np.int64)) for c in out],
                                                 ["query_id", "vec_id", "score"])

    return score


def _score(pairs: DataFrame, queries: DataFrame, blocks: DataFrame, groups: int, k: int) -> DataFrame:
    """The k best rows of each paired block for each query: query_id, vec_id, score.

    A block meets its queries in up to `groups` rows, so that no row grows with the number of queries.
    """
    group = F.pmod(F.xxhash64("query_id"), F.lit(groups))
    grouped = (pairs.join(queries.select(F.col("vec_id").alias("query_id"), "vector"), "query_id")
               .groupBy("part", "block", group.alias("group")).agg(F.collect_list(F.struct("query_id", "vector")).alias("queries")))
    return grouped.join(blocks, ["part", "block"]).drop("group").mapInArrow(_scorer(k), "query_id long, vec_id long, score long")


def _best(scores: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_k(rows: DataFrame, is_query: Column, k: int = 10, scale: int = 1024) -> DataFrame:
    """Each query's k best other rows: query_id, rank (from 1), vec_id, score.

    Rows are packed into blocks with the minimum and maximum of each component, which bound
    a query's scores there.  Each query first scores its most promising block; the k-th best
    score found then rules out every block whose bound is lower, and the rest are scored.
    The result is exact.  Ties go to the smaller vec_id.  Vectors meet only vectors of the
    same width, rows that share the query's vec_id are its own, and a query with fewer than
    k others gets them all.  If several rows have a query's vec_id, the smallest vector, compared
    component by component, asks for all of them; as neighbours of others each row counts.
    Rows without a vec_id are left out.  Empty tables give an empty result.
    """
    vectors = integer_vectors(rows, scale)
    blocks = stored(_pack(vectors, BLOCK_ROWS))
    queries = stored(vectors.where(is_query).groupBy("vec_id").agg(F.min("vector").alias("vector")))
    groups = -(-queries.count() // QUERY_ROWS) or 1
    # Most tables have one width, so blocks and queries meet by the part of the blocks, too.
    parts = F.sequence(F.lit(0), F.lit(blocks.agg(F.max("part")).first()[0] or 0))
    packed = _pack(queries, QUERY_ROWS).select("width", F.explode(parts).alias("part"), F.col("ids").alias("q_ids"),
                                               F.col("vectors").alias("q_vectors"))
    extremes = blocks.mapInArrow(_extremes, "part int, block int, width int, high binary, low binary")
    bounds = stored(extremes.join(packed, ["width", "part"]).mapInArrow(
        _bounds, "query_id long, part int, block int, bound double"))
    first = bounds.groupBy("query_id").agg(F.max_by(F.struct("part", "block"), "bound").alias("b")).select("query_id", "b.*")
    seen = stored(_best(_score(first, queries, blocks, groups, k), k))
    kth = seen.where(F.col("rank") == k).select("query_id", F.col("score").alias("kth"))
    rest = (bounds.join(first, ["query_id", "part", "block"], "left_anti").join(kth, "query_id", "left")
            .where(F.col("kth").isNull() | (F.col("bound") >= F.col("kth"))).select("query_id", "part", "block"))
    found = seen.drop("rank").unionByName(_score(rest, queries, blocks, groups, k))
    return _best(found, k).select("query_id", "rank", "vec_id", "score")
