"""Exact ranked retrieval: impact-sorted posting lists are read until no score is open any more."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from restock.llm.storage import stored

#: Query terms that are searched for at once; they go to every task, about 20 bytes each.
QUERY_TERMS = 200_000
#: A task indexes its documents in blocks of at most so many postings and documents.
BLOCK_POSTINGS = 1_000_000
BLOCK_DOCS = 32_768

#: Terms are runs of ASCII letters, digits and all bytes of other characters; A-Z count as a-z.
_LETTERS = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text in order, with repeats."""
    return text.translate(_LETTERS).split() if text else []


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        terms = [sorted(set(terms_of(text.as_py()))) for text in batch["text"]]
        yield pa.RecordBatch.from_arrays([batch["query"], pa.array(terms, pa.list_(pa.binary()))], ["query", "terms"])


def _indexer(numbers: dict[bytes, int]):
    """Length of each document, and the numbers and frequencies of the known terms in it."""
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, terms, counts = [], [], []
            for text in batch["text"]:
                found = Counter(terms_of(text.as_py()))
                lengths.append(found.total())
                known = [(numbers[t], n) for t, n in found.items() if t in numbers]
                terms.append(np.array([t for t, _ in known], "<i4").tobytes())
                counts.append(np.array([n for _, n in known], "<i4").tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(lengths, pa.int64()), pa.array(terms, pa.binary()), pa.array(counts, pa.binary())],
                ["doc_id", "length", "terms", "counts"])

    return index


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = Counter()
    for batch in batches:
        terms, n = np.unique(np.frombuffer(b"".join(batch["terms"].to_pylist()), "<i4"), return_counts=True)
        total.update(dict(zip(terms.tolist(), n.tolist(), strict=True)))
    yield pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.int32()), pa.array(total.values(), pa.int64())], ["term", "docs"])


def read_until_resolved(lists: list[tuple[np.ndarray, np.ndarray]], n_docs: int, k: int, floor: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Documents that may be among the k best, ties included, and their exact scores.

    `lists` holds one list per term: documents and their scores for it, highest first.  All
    lists are read down to a level that falls step by step.  What a document has so far is
    the lower end of its score; what the unread parts can still add makes the upper end.
    Once a document not met yet can't reach the k-th best lower end (or `floor`) any more,
    only those whose upper end reaches it are followed.  Reading ends when none of these has
    an open interval.
    """
    low, met = np.zeros(n_docs, np.int64), np.zeros(n_docs, np.int64)
    lists = [x for x in lists if len(x[0])]
    at = [0] * len(lists)
    level = max((int(scores[0]) for _, scores in lists), default=0)
    followed: np.ndarray | None = None
    while True:
        level //= 2
        heads = []
        for i, (docs, scores) in enumerate(lists):
            stop = at[i] + int(np.searchsorted(-scores[at[i]:], -level, side="right"))
            docs, gains = docs[at[i]:stop], scores[at[i]:stop]
            if followed is not None:
                wanted = followed[docs]
                docs, gains = docs[wanted], gains[wanted]
            low[docs] += gains
            met[docs] += 1
            at[i] = stop
            if stop < len(lists[i][0]):
                heads.append(int(scores[stop]))
        kth = max(floor, int(np.partition(low, n_docs - k)[n_docs - k]) if n_docs >= k else 0)
        left = np.minimum(sum(heads), (len(lists) - met) * max(heads, default=0))
        possible = low + left >= kth
        if followed is not None or sum(heads) < kth:
            followed = possible if followed is None else followed & possible
            if not left[followed].any():
                found = np.flatnonzero(followed)
                return found, low[found]


def _searcher(queries: list[tuple[int, np.ndarray]], weights: np.ndarray, n_docs: int, n_terms: int, k: int):
    """The best documents of a task's blocks for each query."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        floors = [1] * len(queries)

        def best(rows: pa.Table) -> Iterator[pa.RecordBatch]:
            terms, counts = (np.frombuffer(b"".join(rows[c].to_pylist()), "<i4").astype(np.int64) for c in ("terms", "counts"))
            docs = np.repeat(np.arange(len(rows)), pc.binary_length(rows["terms"]).to_numpy() // 4)
            norms = 50 + (50 * rows["length"].to_numpy() * n_docs) // n_terms
            scores = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 20 * norms[docs]))
            order = np.lexsort((-scores, terms))
            terms, docs, scores = terms[order], docs[order], scores[order]
            for i, (query, wanted) in enumerate(queries):
                starts, ends = np.searchsorted(terms, wanted), np.searchsorted(terms, wanted, side="right")
                lists = [(docs[s:e], scores[s:e]) for s, e in zip(starts, ends, strict=True)]
                found, totals = read_until_resolved(lists, len(rows), k, floors[i])
                if len(found):
                    ids = rows["doc_id"].take(pa.array(found)).combine_chunks()
                    ranked = pa.table({"doc_id": ids, "score": totals}).sort_by([("score", "descending"), ("doc_id", "ascending")])[:k]
                    if len(ranked) == k:
                        floors[i] = max(floors[i], ranked["score"][k - 1].as_py())
                    yield from ranked.add_column(0, "query", pa.array([query] * len(ranked), pa.int64())).to_batches()

        waiting, postings, n = [], 0, 0
        for batch in batches:
            for start in range(0, len(batch), 1024):
                waiting.append(batch[start:start + 1024])
                postings += pc.sum(pc.binary_length(waiting[-1]["terms"])).as_py() // 4
                n += len(waiting[-1])
                if postings >= BLOCK_POSTINGS or n >= BLOCK_DOCS:
                    yield from best(pa.Table.from_batches(waiting))
                    waiting, postings, n = [], 0, 0
        if waiting:
            yield from best(pa.Table.from_batches(waiting))

    return search


def ranked_documents(docs: DataFrame, queries: DataFrame, k: int = 50) -> DataFrame:
    """The k best documents for the text of each query: item_id, rank (from 1), doc_id, score.

    A term weighs 1000 ln((2N + 2) / (2 df + 1)), rounded down, for N documents with terms and df
    with this one.  It adds that weight times tf / (tf + 0.02 m), in billionths of a thousand,
    where m is 50 plus 50 times the document's length over the mean.  Only scores above 0 count;
    ties go to the smaller doc_id, null last.

    Every task indexes its documents in blocks and answers all queries there with the threshold
    method of `read_until_resolved`; the best of all blocks are then ranked together.  Queries
    go to the tasks in groups of about `QUERY_TERMS` terms, one group after the other.

    A null text, or one without terms, neither finds nor is found.  Each row counts by itself: a
    repeated doc_id can take several ranks, and a repeated item_id has a ranking for each row.
    Empty tables give an empty result.
    """
    asked = stored(queries.select("item_id", F.col("text").cast("binary").alias("text"))
                   .withColumn("query", F.monotonically_increasing_id()))
    terms = stored(asked.select("query", "text").mapInArrow(_query_terms, "query long, terms array<binary>"))
    groups = 1 + (terms.agg(F.sum(F.size("terms"))).first()[0] or 0) // QUERY_TERMS
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    found = None
    for group in range(groups):
        rows = terms.where(F.pmod(F.xxhash64("query"), F.lit(groups)) == group).collect()
        numbers = {t: i for i, t in enumerate(sorted({bytes(t) for r in rows for t in r.terms}))}
        index = stored(texts.mapInArrow(_indexer(numbers), f"doc_id {id_type}, length long, terms binary, counts binary")
                       .where("length > 0"))
        n_docs, n_terms = index.agg(F.count("*"), F.sum("length")).first()
        counts = index.select("terms").mapInArrow(_document_counts, "term int, docs long").groupBy("term").agg(F.sum("docs")).collect()
        weights = np.zeros(len(numbers), np.int64)
        for term, n in counts:
            weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1)))
        wanted = [(r["query"], np.array([numbers[bytes(t)] for t in r.terms], np.int64)) for r in rows if r.terms]
        best = index.mapInArrow(_searcher(wanted, weights, n_docs, n_terms or 1, k), f"query long, doc_id {id_type}, score long")
        found = best if found is None else found.unionByName(best)
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.join(asked.select("query", "item_id"), "query").select("item_id", "rank", "doc_id", "score")
