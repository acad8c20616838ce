"""Removing repeated strings of bytes by prefix-free parsing into overlapping phrases."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restock.llm.storage import stored
from restock.llm.wordhash import U64, mix

#: Strings of this many bytes that occurred before are removed.
REPEAT_BYTES = 100
#: The trigger of a string is its substring of this many bytes with the smallest hash.
TRIGGER_BYTES = 32
#: Texts are parsed in stretches of this many starts; a start fits in the low bits of a hash.
_STRETCH = 1 << 18
_PLACE = U64((1 << 20) - 1)
_BASE = 0x9E3779B97F4A7C15
_BYTE = np.random.Generator(np.random.PCG64(31)).integers(0, 1 << 63, 256, dtype=U64) * U64(2) + U64(1)
#: Dictionary phrases that one task sorts.
_PHRASES_PER_TASK = 100_000


def string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash of every string of `length` bytes, put together from strings of doubling length."""
    if len(data) < length:
        return np.zeros(0, dtype=U64)
    count = len(data) - length + 1
    part, size, taken = _BYTE[data], 1, 0
    total = np.zeros(count, dtype=U64)
    while True:
        if length & size:
            total = total * U64(pow(_BASE, size, 1 << 64)) + part[taken : taken + count]
            taken += size
        if 2 * size > length:
            return total
        part = part[:-size] * U64(pow(_BASE, size, 1 << 64)) + part[size:]
        size *= 2


class Phrases(NamedTuple):
    """Phrases of a batch: trigger, name (a hash of the phrase), text number, first start and number of starts."""

    trigger: np.ndarray
    name: np.ndarray
    text: np.ndarray
    at: np.ndarray
    starts: np.ndarray


def parse_phrases(texts: list[bytes]) -> Phrases:
    """Cut texts into phrases that overlap by REPEAT_BYTES - 1 bytes.

    Neighbouring strings of REPEAT_BYTES with the same trigger place form a phrase, so each
    such string lies whole in one phrase, and equal strings have equal triggers.
    """
    sizes = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
    ends = np.cumsum(sizes)
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    span = REPEAT_BYTES - TRIGGER_BYTES + 1
    found = []
    for begin in range(0, len(data) - REPEAT_BYTES + 1, _STRETCH):
        hashes = string_hashes(data[begin : begin + _STRETCH + REPEAT_BYTES - 1], TRIGGER_BYTES)
        low, reach = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=U64), 1
        while reach < span:
            step = min(reach, span - reach)
            low = np.minimum(low[:-step], low[step:])
            reach += step
        inner = ends[np.searchsorted(ends, begin) : np.searchsorted(ends, begin + len(low))] - begin
        edge = np.append(True, low[1:] != low[:-1])
        edge[inner[inner < len(low)]] = True
        first = np.flatnonzero(edge)
        text = np.searchsorted(ends, first + begin, side="right")
        starts = np.minimum(np.append(first[1:], len(low)), ends[text] - begin - REPEAT_BYTES + 1) - first
        first, text, starts = (x[starts > 0] for x in (first, text, starts))
        # The first and the last string of a phrase cover it, and four triggers cover a string.
        name = starts.astype(U64)
        for at in (first, first + starts - 1):
            for shift in (0, 32, 64, REPEAT_BYTES - TRIGGER_BYTES):
                name = mix(name * U64(_BASE) + hashes[at + shift])
        found.append((hashes[(low[first] & _PLACE).astype(np.int64)], name, text, first + begin - (ends - sizes)[text], starts))
    if not found:
        return Phrases(*(np.zeros(0, dtype=t) for t in (U64, U64, int, int, int)))
    return Phrases(*map(np.concatenate, zip(*found, strict=True)))


def _phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Where every phrase stands, and whether it opens there: is the first such one of its document."""
    for whole in batches:
        for begin in range(0, len(whole), 200):
            batch = whole.slice(begin, 200)
            trigger, name, text, at, starts = parse_phrases([(t or "").encode() for t in batch["text"].to_pylist()])
            opens = np.zeros(len(name), dtype=bool)
            opens[np.unique(mix(name + text.astype(U64)), return_index=True)[1]] = True
            yield pa.RecordBatch.from_arrays(
                [pa.array(trigger.view(np.int64)), pa.array(name.view(np.int64)), pa.array(batch["doc_id"].to_numpy()[text]),
                 pa.array(at), pa.array(starts.astype(np.int32)), pa.array(opens)],
                ["trigger", "name", "doc_id", "at", "starts", "opens"])


def _read_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the phrases that `entries` lists for each text."""
    for batch in batches:
        for doc_id, text, entries in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "entries")), strict=True):
            data = (text or "").encode()
            yield pa.RecordBatch.from_arrays(
                [pa.array([e["task"] for e in entries], pa.int64()), pa.array([doc_id] * len(entries), pa.int64()),
                 pa.array([e["at"] for e in entries], pa.int64()),
                 pa.array([data[e["at"] : e["at"] + e["starts"] + REPEAT_BYTES - 1] for e in entries], pa.binary())],
                ["task", "doc_id", "at", "phrase"])


def _sort_dictionary(group):
    """Byte ranges of the dictionary's phrases whose strings occur earlier in another phrase.

    All suffixes of the phrases with REPEAT_BYTES or more are sorted by their first
    REPEAT_BYTES, so equal strings are neighbours; ties stay in corpus order.
    """
    import pandas as pd

    group = group.sort_values(["doc_id", "at"]).drop_duplicates(["doc_id", "at"])
    hashes = [string_hashes(np.frombuffer(p, dtype=np.uint8), REPEAT_BYTES) for p in group["phrase"]]
    sizes = np.fromiter(map(len, hashes), dtype=np.int64, count=len(hashes))
    phrase = np.repeat(np.arange(len(hashes)), sizes)
    place = group["at"].to_numpy()[phrase] + np.arange(len(phrase)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    strings = np.concatenate(hashes)
    order = np.argsort(strings, kind="stable")
    seen = np.sort(order[1:][strings[order][1:] == strings[order][:-1]])
    begins = (np.diff(seen, prepend=-2) != 1) | (np.diff(phrase[seen], prepend=-1) != 0)
    first, last = seen[begins], seen[np.roll(begins, -1)]
    return pd.DataFrame({"doc_id": group["doc_id"].to_numpy()[phrase[first]], "start": place[first], "end": place[last] + REPEAT_BYTES})


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for whole in batches:
        for begin in range(0, len(whole), 200):
            batch = whole.slice(begin, 200)
            sizes, kept, every = [], [], []
            for text, matches in zip(batch["text"].to_pylist(), batch["matches"].to_pylist(), strict=True):
                data, spans, rest, done = (text or "").encode(), [], [], 0
                for start, end in sorted((m["start"], m["end"]) for m in matches or []):
                    if spans and start <= spans[-1]["end"]:
                        spans[-1]["end"] = max(end, spans[-1]["end"])
                    else:
                        spans.append({"start": start, "end": end})
                for span in spans:
                    rest.append(data[done : span["start"]])
                    done = span["end"]
                sizes.append(len(data))
                kept.append(b"".join(rest) + data[done:])
                every.append(spans)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(kept, pa.binary()), pa.array(every, spans_type)],
                ["doc_id", "n_bytes", "kept", "spans"])


def remove_repeated_strings(docs: DataFrame) -> DataFrame:
    """UTF-8 texts without strings of 100 bytes that started earlier in the corpus.

    Columns: doc_id, n_bytes, kept (the remaining bytes) and spans (removed byte ranges, end
    excluded).  Earlier means a smaller doc_id, or the same document and an earlier start;
    strings are compared as the input has them, and never across documents.

    Texts are parsed into phrases at triggers.  Equal phrases are one entry of a dictionary,
    and every occurrence but the first goes whole.  For the first ones, sorting the
    dictionary's suffixes shows which of their strings stand in an earlier phrase.  Equal
    strings have equal triggers, so a phrase is looked up only if its trigger occurs more
    than once in the corpus, and its bytes are read only if other phrases share the trigger.

    A null or empty text has no bytes.  doc_id must not repeat; rows without one are left as
    they are; an empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    phrases = docs.where("doc_id IS NOT NULL").mapInArrow(
        _phrases, "trigger long, name long, doc_id long, at long, starts int, opens boolean")
    common = stored(phrases.groupBy("trigger").agg(F.count("*").alias("times")).where("times > 1").select("trigger"))
    repeated = stored(phrases.join(common, "trigger"))
    firsts = stored(repeated.where("opens").groupBy("trigger", "name").agg(
        F.min_by("at", "doc_id").alias("at"), F.first("starts").alias("starts"), F.min("doc_id").alias("doc_id")))

    shared = firsts.groupBy("trigger").agg(F.count("*").alias("phrases")).where("phrases > 1").select("trigger")
    tasks = firsts.count() // _PHRASES_PER_TASK + 1
    entries = (firsts.join(shared, "trigger").withColumn("task", F.pmod(F.xxhash64("trigger"), F.lit(tasks)))
               .groupBy("doc_id").agg(F.collect_list(F.struct("task", "at", "starts")).alias("entries")))
    partly = (docs.join(entries, "doc_id").select("doc_id", "text", "entries")
              .mapInArrow(_read_phrases, "task long, doc_id long, at long, phrase binary")
              .groupBy("task").applyInPandas(_sort_dictionary, "doc_id long, start long, end long"))
    # By place, not by phrase: a phrase that stands everywhere would be one hot key.
    whole = (repeated.join(firsts, ["doc_id", "at"], "left_anti")
             .select("doc_id", F.col("at").alias("start"), (F.col("at") + F.col("starts") + REPEAT_BYTES - 1).alias("end")))
    matches = stored(whole.unionByName(partly).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("matches")))
    return docs.join(matches, "doc_id", "left").select("doc_id", "text", "matches").mapInArrow(
        _cut, "doc_id long, n_bytes long, kept binary, spans array<struct<start:long,end:long>>")
