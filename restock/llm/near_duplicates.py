"""Groups of near-duplicate documents by MinHash, confirmed on their whole shingle sets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from restock.llm.components import connected_components
from restock.llm.storage import stored
from restock.llm.wordhash import U64, run_hashes, word_hashes

SHINGLE_WORDS = 5
#: Coordinates of a signature, and how many two documents must share to be compared.  At a
#: similarity of 0.75 a pair shares 48 on average and fewer than 28 once in 40 million times.
COORDINATES = 64
MATCHES = 28
#: Two documents are linked if 100 * |A and B| >= PERCENT * |A or B|.
PERCENT = 75
#: Candidate groups above this many documents are compared in pairs of blocks.
BLOCK = 1500
_GROUP = 200

_RANDOM = np.random.Generator(np.random.PCG64(23))
_FLIP = _RANDOM.integers(0, 1 << 64, COORDINATES, dtype=U64)[:, None]
_FACTOR = _RANDOM.integers(0, 1 << 63, COORDINATES, dtype=U64)[:, None] * U64(2) + U64(1)


def shingle_sets(texts: list[str | None]) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each text's 5-word shingles, A-Z in lower case.

    A text with fewer words has one shingle, its whole sequence; one without words has none.
    """
    for begin in range(0, len(texts), _GROUP):
        words, bounds = word_hashes([(t or "").encode().lower() for t in texts[begin : begin + _GROUP]])
        for start, end in zip(bounds[:-1], bounds[1:], strict=True):
            runs = np.sort(run_hashes(words[start:end], min(SHINGLE_WORDS, max(1, end - start))))
            yield runs[np.append(True, runs[1:] != runs[:-1])] if len(runs) else runs


def signature(shingles: np.ndarray) -> np.ndarray:
    """Smallest hash of the set under each of the signature's hash functions.

    Hashes have 64 bits, so different shingles hardly ever share one, however large the corpus.
    """
    low = np.full(COORDINATES, 0xFFFFFFFFFFFFFFFF, dtype=U64)
    for begin in range(0, len(shingles), 2048):
        low = np.minimum(low, ((shingles[begin : begin + 2048] ^ _FLIP) * _FACTOR).min(axis=1))
    return low


def _set_sums(shingles: np.ndarray) -> tuple[int, int]:
    """Two independent sums that name a set: equal sets, equal sums."""
    return (int(shingles.sum(dtype=U64).view(np.int64)),
            int(((shingles ^ (shingles >> U64(29))) * (shingles | U64(1))).sum(dtype=U64).view(np.int64)))


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, first, second, marks = [], [], [], []
        for s in shingle_sets(batch["text"].to_pylist()):
            sizes.append(len(s))
            for column, value in zip((first, second), _set_sums(s), strict=True):
                column.append(value)
            marks.append(signature(s).view(np.int64) if len(s) else None)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(first, pa.int64()), pa.array(second, pa.int64()),
             pa.array(marks, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "set1", "set2", "signature"])


def _candidate_links(classes: DataFrame) -> DataFrame:
    """Links a, b that connect all documents which may share MATCHES coordinates.

    Documents are posted under their coordinate-value pairs.  Two that share MATCHES of
    them also share one among the COORDINATES - MATCHES + 1 rarest of each, so only those
    prefixes are merged and the long lists of common values are skipped.  Values of a single
    document fill its prefix but need no list; most documents drop out here.
    """
    postings = classes.select("rep", F.posexplode("signature").alias("at", "value")).select(
        "rep", F.xxhash64("at", "value").alias("key"))
    shared = postings.groupBy("key").agg(F.count("*").alias("documents")).where("documents > 1")
    by_rarity = Window.partitionBy("rep").orderBy("documents", "key")
    prefix = stored(
        postings.join(shared, "key")
        .withColumn("place", F.row_number().over(by_rarity) + COORDINATES - F.count("*").over(Window.partitionBy("rep")))
        .where(F.col("place") <= COORDINATES - MATCHES + 1).select("rep", "key"))
    heads = prefix.groupBy("key").agg(F.min("rep").alias("head"), F.count("*").alias("n")).where("n > 1")
    return prefix.join(heads, "key").where("rep > head").select(F.col("rep").alias("a"), F.col("head").alias("b")).distinct()


def _links_in_group(ids: np.ndarray, marks: np.ndarray, sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect everything which is linked within one group of documents.

    For each document, collisions with the others are counted through the lists of its
    coordinates' values; those with enough are confirmed by the exact size of the
    intersection, counted the same way through the lists of its shingles.
    """
    count = len(ids)
    sizes = np.fromiter(map(len, sets), dtype=np.int64, count=count)
    owner = np.repeat(np.arange(count), sizes)
    every = np.concatenate(sets)
    order = np.argsort(every, kind="stable")
    every, owner = every[order], owner[order]
    root = np.arange(count)
    links = []
    for i in range(count - 1):
        rivals = i + 1 + np.flatnonzero(root[i + 1 :] != root[i])
        rivals = rivals[(marks[rivals] == marks[i]).sum(axis=1) >= MATCHES]
        if not len(rivals):
            continue
        if len(rivals) < 20:
            common = np.array([np.isin(sets[j], sets[i], assume_unique=True, kind="sort").sum() for j in rivals])
        else:
            low, high = np.searchsorted(every, sets[i]), np.searchsorted(every, sets[i], side="right")
            at = np.repeat(low - np.cumsum(high - low) + (high - low), high - low) + np.arange((high - low).sum())
            common = np.bincount(owner[at], minlength=count)[rivals]
        for j in rivals[100 * common >= PERCENT * (sizes[i] + sizes[rivals] - common)]:
            if root[j] != root[i]:
                links.append((int(ids[i]), int(ids[j])))
                root[root == root[j]] = root[i]
    return links


def _confirm(group):
    import pandas as pd

    group = group.drop_duplicates("rep").sort_values("rep")
    links = _links_in_group(group["rep"].to_numpy(), np.stack(group["signature"].to_numpy()),
                            [np.frombuffer(s, dtype=U64) for s in group["shingles"]])
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def _confirmed_links(docs: DataFrame, classes: DataFrame, groups: DataFrame) -> DataFrame:
    """Links between documents of a candidate group whose whole shingle sets are similar enough.

    A group of up to BLOCK documents is compared in one task.  A larger one is cut into
    blocks, and each pair of blocks is a task of its own, so memory stays bounded.
    """
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Of rows that repeat a doc_id, only those with the set of the class speak for it.
            found = list(shingle_sets(batch["text"].to_pylist()))
            own = pa.array([_set_sums(s) == (a.as_py(), b.as_py()) for s, a, b in zip(found, batch["set1"], batch["set2"], strict=True)], pa.bool_())
            packed = pa.array([s.tobytes() for s in found], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["rep"], batch["component"], batch["blocks"], packed],
                                             ["rep", "component", "blocks", "shingles"]).filter(own)

    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = groups.join(sizes, "component").withColumnRenamed("node", "rep")
    wanted = members.join(classes.select("rep", "first_id", "set1", "set2"), "rep")
    rows = (docs.select(F.col("doc_id").alias("first_id"), "text").join(wanted, "first_id")
            .select("rep", "component", "blocks", "set1", "set2", "text")
            .mapInArrow(sets, "rep long, component long, blocks int, shingles binary")
            .join(classes.select("rep", "signature"), "rep"))
    own = F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int")
    paired = (rows.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")))
    return (paired.select("component", "low", "high", "rep", "signature", "shingles")
            .groupBy("component", "low", "high").applyInPandas(_confirm, "a long, b long"))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Near-duplicate group of every document: doc_id, n_shingles, component_id, kept.

    `component_id` is the smallest doc_id that a chain of links reaches, and `kept` is true
    for that document alone.  Equal shingle sets are one class from the start, so copies are
    never compared.  Documents without words are linked with nothing.  doc_id is an integer;
    rows that repeat one share their fate, a row without one is kept, and an empty table gives
    an empty result.
    """
    marked = stored(docs.select("doc_id", "text").mapInArrow(
        _signatures, "doc_id long, n_shingles long, set1 long, set2 long, signature array<long>"))
    same = ["set1", "set2", "n_shingles"]
    classes = stored(marked.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*same).agg(
        F.min("doc_id").alias("first_id"), F.first("signature").alias("signature")).withColumn("rep", F.monotonically_increasing_id()))
    groups = connected_components(_candidate_links(classes))
    members = marked.drop("signature").join(classes.select(*same, "rep"), same, "left")
    by_id = members.groupBy("doc_id").agg(F.min("rep").alias("a"), F.max("rep").alias("last")).where("a < last")
    repeated = members.join(by_id, "doc_id").where("a < rep").select("a", F.col("rep").alias("b")).distinct()
    linked = connected_components(_confirmed_links(docs, classes, groups).union(repeated)).withColumnRenamed("node", "rep")
    named = classes.join(linked, "rep", "left").select("rep", "first_id", F.coalesce("component", "rep").alias("component"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("smallest"))
    labels = named.join(smallest, "component").select("rep", "smallest")
    return (members.join(labels, "rep", "left")
            .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("smallest", "doc_id")))
            .select("doc_id", "n_shingles", "component_id",
                    F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept")))
