"""Removing passages that earlier documents already hold, by parsing each text against them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from restock.llm.storage import stored
from restock.llm.wordhash import run_hashes, word_hashes

#: A factor shorter than this many words is not a duplicate.
WINDOW_WORDS = 13
#: Words of the short runs that lead from a document to the reference blocks.
SEED_WORDS = 4
_GROUP = 200
#: What names a text: rows may repeat a doc_id, and those with different texts are cut apart.
_TEXT = ["doc_id", "text_hash"]
_CUT = "n_words long, n_removed long, kept_text string, spans array<struct<start:int,end:int>>"


def _window_seeds(words: np.ndarray) -> np.ndarray:
    """For every window of WINDOW_WORDS the smallest hash of the short runs inside it.

    It depends on the window's words alone, so equal windows have equal seeds, while a text
    has far fewer different seeds than windows.
    """
    low, span = run_hashes(words, SEED_WORDS), 1
    wanted = WINDOW_WORDS - SEED_WORDS + 1
    while span < wanted:
        step = min(span, wanted - span)
        low = np.minimum(low[:-step], low[step:]) if len(low) > step else low[:0]
        span += step
    return low


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Batches of a few hundred documents with the word hashes of each."""
    for whole in batches:
        for begin in range(0, len(whole), _GROUP):
            batch = whole.slice(begin, _GROUP)
            words, bounds = word_hashes([(t or "").encode() for t in batch["text"].to_pylist()])
            yield batch, np.split(words, bounds[1:-1])


def _seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, documents in _documents(batches):
        found = [np.unique(_window_seeds(w)) for w in documents]
        names = [pa.array(np.repeat(batch[c].to_numpy(), [len(f) for f in found])) for c in _TEXT]
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64)), *names], ["seed", *_TEXT])


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash and place of every window whose seed also lies in another document."""
    for batch, documents in _documents(batches):
        hashes, places = [], []
        for words, seeds in zip(documents, batch["seeds"], strict=True):
            known = np.sort(np.array(seeds.as_py() or [], dtype=np.int64))
            own = _window_seeds(words).view(np.int64)
            at = np.flatnonzero(known[np.minimum(np.searchsorted(known, own), len(known) - 1)] == own) if len(known) else own[:0]
            places.append(at)
            hashes.append(run_hashes(words, WINDOW_WORDS)[at] if len(at) else np.zeros(0, dtype=np.uint64))
        names = [pa.array(np.repeat(batch[c].to_numpy(), [len(p) for p in places])) for c in _TEXT]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(hashes).view(np.int64)), *names, pa.array(np.concatenate(places).astype(np.int32))],
            ["window", *_TEXT, "at"])


def parse_factors(matches: list[int]) -> list[tuple[int, int]]:
    """Spans of words, end excluded, that a greedy parse copies from the reference.

    `matches` are the places whose window the reference holds.  A factor goes on as long as
    the window at the next word is known too.  Where one ends, the windows across its end
    have been looked up like all others, so a factor that starts inside it joins its span.
    """
    spans: list[tuple[int, int]] = []
    for at in sorted(matches):
        if spans and at <= spans[-1][1]:
            spans[-1] = (spans[-1][0], at + WINDOW_WORDS)
        else:
            spans.append((at, at + WINDOW_WORDS))
    return spans


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    spans_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    for whole in batches:
        for begin in range(0, len(whole), _GROUP):
            batch = whole.slice(begin, _GROUP)
            counts, removed, texts, every = [], [], [], []
            for text, matches in zip(batch["text"].to_pylist(), batch["matches"].to_pylist(), strict=True):
                words = (text or "").encode().split()
                spans = parse_factors(matches or [])
                kept, done = [], 0
                for start, end in spans:
                    kept += words[done:start]
                    done = end
                kept += words[done:]
                counts.append(len(words))
                removed.append(len(words) - len(kept))
                texts.append(b" ".join(kept).decode())
                every.append([{"start": s, "end": e} for s, e in spans])
            same = [c for c in batch.schema.names if c not in ("text", "matches")]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in same), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(texts, pa.string()), pa.array(every, spans_type)],
                [*same, "n_words", "n_removed", "kept_text", "spans"])


def remove_repeated_passages(docs: DataFrame, with_row: bool = False) -> DataFrame:
    """Texts without the passages that a document with a smaller doc_id holds.

    Columns: doc_id, n_words, n_removed, kept_text (the other words, joined by one space) and
    spans (removed word ranges, end excluded).  A word goes if it lies in 13 consecutive
    words that also occur in an earlier document, as the input has it.  `with_row` adds `row`,
    the input row as a struct, so that its other columns need no join.

    The reference is all earlier text, indexed in blocks by hash.  Short seeds first tell
    which windows can occur elsewhere at all, and only these are looked up.  A null or empty
    text has no words.  Every input row gives one row.  Rows that repeat a doc_id do not match
    each other, and each is cut where its own text repeats an earlier document; rows without
    a doc_id are left as they are; an empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"),
                       F.struct(*(docs.columns if with_row else ["text"])).alias("row"))
    texts = docs.select(*_TEXT, "row.text")
    seeds = texts.where("doc_id IS NOT NULL").mapInArrow(_seeds, "seed long, doc_id long, text_hash long")
    shared = seeds.groupBy("seed").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high").select("seed")
    routes = stored(seeds.join(shared, "seed").groupBy(*_TEXT).agg(F.collect_set("seed").alias("seeds")))
    # Windows are cheap to make and large to keep, so each of the two steps makes them anew.
    windows = (texts.join(routes, _TEXT).select(*_TEXT, "text", "seeds")
               .mapInArrow(_windows, "window long, doc_id long, text_hash long, at int"))
    first = stored(windows.groupBy("window").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
                   .where("low < high").select("window", "low"))
    matches = stored(windows.join(first, "window").where("doc_id > low")
                     .groupBy(*_TEXT).agg(F.collect_set("at").alias("matches")))
    rows = docs.join(matches, _TEXT, "left").select("doc_id", "row.text", "matches", *(["row"] if with_row else []))
    schema = StructType([f for f in rows.schema if f.name not in ("text", "matches")] + StructType.fromDDL(_CUT).fields)
    return rows.mapInArrow(_cut, schema)
