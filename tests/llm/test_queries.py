"""The text queries over whole tables: columns, one row per input row, and values checked against plain Python."""

from __future__ import annotations

import hashlib
import os
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from restock.llm import queries


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def texts(folder):
    """Text and id of every document."""
    return [(r["doc_id"], r["text"]) for r in pq.read_table(f"{folder}/documents.parquet", columns=["doc_id", "text"]).to_pylist()]


COLUMNS = {
    queries.document_shards: "doc_id size text_crc32 law shard slot grown_shard",
    queries.near_duplicates: "doc_id n_shingles component_id kept",
    queries.repeated_passages: "doc_id n_words n_removed kept_sha256",
    queries.quality_rules: "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept",
    queries.toxicity_scores: "doc_id held_out score predicted",
    queries.repeated_strings: "doc_id n_bytes n_removed n_spans kept_sha256",
    queries.dataset_manifest: "doc_id leaf subroot root proof_sha256 folded_root verified",
}


@pytest.mark.parametrize("query", COLUMNS, ids=lambda q: q.__name__)
def test_one_row_per_document(spark, folder, texts, query):
    found = query(spark, folder)
    assert set(COLUMNS[query].split()) <= set(found.columns)
    rows = found.collect()
    assert Counter(r["doc_id"] for r in rows) == Counter(i for i, _ in texts)
    by_text = {i: (t or "").encode() for i, t in texts if sum(i == other for other, _ in texts) == 1}
    for r in rows:
        data = by_text.get(r["doc_id"])
        if data is None:
            continue
        if query is queries.document_shards:
            assert (r["size"], r["text_crc32"], r["law"]) == (len(data) + 16, zlib.crc32(data), "key")
        if query is queries.repeated_strings and not r["n_removed"]:
            assert (r["n_bytes"], r["n_spans"], r["kept_sha256"]) == (len(data), 0, hashlib.sha256(data).hexdigest())
        if query is queries.repeated_passages and not r["n_removed"]:
            words = data.split()
            assert (r["n_words"], r["kept_sha256"]) == (len(words), hashlib.sha256(b" ".join(words)).hexdigest())
        if query is queries.toxicity_scores:
            assert r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0) and r["predicted"] == (r["score"] >= 0.5)
        if query is queries.dataset_manifest and not zlib.crc32(str(r["doc_id"]).encode()) % 7 == 0:
            assert r["verified"]


def test_pieces_cover_every_document(spark, folder, texts):
    rows = queries.packed_sequences(spark, folder).collect()
    covered = Counter()
    for r in rows:
        covered[r["doc_id"]] += r["length"]
        assert r["offset"] + r["length"] <= 2048
    assert set(covered) == {i for i, _ in texts}


def test_pages_and_searches(spark, folder):
    pages = queries.main_texts(spark, folder)
    assert pages.columns == ["page_id", "url", "text", "n_chars"]
    assert pages.count() == pq.read_metadata(f"{folder}/pages.parquet").num_rows
    ranked = queries.benchmark_matches(spark, folder)
    assert ranked.columns == ["item_id", "rank", "doc_id", "score"] and ranked.where("rank > 50 OR score <= 0").isEmpty()
    nearest = queries.nearest_vectors(spark, folder)
    assert nearest.columns == ["query_id", "rank", "vec_id", "score"] and nearest.where("query_id % 100 <> 0 OR rank > 10").isEmpty()


def test_histogram_and_mixture_count_every_document(spark, folder, texts):
    lengths = queries.context_limit_histogram(spark, folder).agg({"documents": "sum"}).first()[0]
    assert lengths == len(texts)
    assert queries.source_mixture(spark, folder).where("epoch > 3").isEmpty()
