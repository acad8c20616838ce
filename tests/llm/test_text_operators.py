"""The text operators against brute force, on small rows that hold every odd case."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from restock.llm import encoding, packing, repeats
from restock.llm.components import connected_components
from restock.llm.mixing import mix_sources
from restock.llm.near_duplicates import near_duplicate_groups
from restock.llm.passages import remove_repeated_passages
from restock.llm.quality_rules import quality_verdicts
from restock.llm.search import top_k
from restock.llm.sharding import assign_shards, uniform_tree
from restock.llm.token_counts import encoded_lengths, length_histogram
from restock.llm.toxicity import toxicity_score, train_toxicity

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, component string, kept int, slot double"


def made_up_texts() -> list[str | None]:
    """Invented word salad with copies, near copies, shared passages and odd texts."""
    rng = random.Random(4)
    words = [f"w{i}" for i in range(3000)]
    texts: list[str | None] = [" ".join(rng.choices(words, k=rng.randint(30, 200))) for _ in range(40)]
    passage = " ".join(rng.choices(words, k=40))
    for i in range(12):
        changed = texts[i].split(" ")
        changed[rng.randrange(len(changed))] = "changed"
        texts.append(" ".join(changed))
        texts.append(f"{' '.join(rng.choices(words, k=20))} {passage}\n{' '.join(rng.choices(words, k=i))}")
    base = rng.choices(words, k=120)
    for _ in range(30):
        copy = list(base)
        for _ in range(rng.randint(1, 5)):
            copy[rng.randrange(120)] = rng.choice(words)
        texts.append(" ".join(copy))
    texts += [texts[3], texts[3], None, "", " \t\n", "one", "One", "a b c", "ab " * 300, "x" * 500, "äöü ß é  <|endoftext|> z",
              " ".join(rng.choices(words, k=20_000)), "\x0b\x0cq\rr  s   t\n\n\nu "]
    return texts


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Extra columns carry names that the operators use themselves."""
    rows = [(i, t, ("en", "de", None)[i % 3], ("s0", "s1", None)[i % 7 % 3], len(t or ""), "x", 7, 0.5) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def test_sharding_is_gapless_and_grows_into_the_new_shard(docs, no_docs, texts):
    rows = assign_shards(docs, uniform_tree(40), uniform_tree(41)).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    by_shard: dict[int, list[int]] = {}
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 16, zlib.crc32(data))
        assert r.grown_shard in (r.shard, 40)
        by_shard.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(slots) == list(range(len(slots))) for slots in by_shard.values())
    assert assign_shards(no_docs, uniform_tree(3)).count() == 0


def test_weights_of_one_region_move_no_key_between_others(spark):
    before, after = uniform_tree(24), uniform_tree(24)
    after["region0"]["rack1"][5] = 3.0
    keys = spark.range(5000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"))
    moved = assign_shards(keys, before, after).where("shard <> grown_shard").collect()
    assert moved and all(r.grown_shard < 8 for r in moved)


def test_ids_equal_the_tokenizers_library(texts):
    from tokenizers import Tokenizer

    expected = Tokenizer.from_file(TOKENIZER)
    encoder = encoding.text_encoder(TOKENIZER)
    for text in texts:
        assert encoder.encode(text).tolist() == (expected.encode(text, add_special_tokens=False).ids if text else [])


def test_histogram_answers_every_limit(docs, no_docs, texts):
    lengths = [len(encoding.text_encoder(TOKENIZER).encode(t)) for t in texts]
    rows = length_histogram(encoded_lengths(docs, TOKENIZER)).collect()
    assert {r.length: r.documents for r in rows} == Counter(lengths)
    for r in rows:
        assert r.tokens_kept == sum(min(n, r.length) for n in lengths)
        assert r.tokens_cut == sum(lengths) - r.tokens_kept
        assert r.share_whole == pytest.approx(sum(n <= r.length for n in lengths) / len(lengths))
    assert length_histogram(encoded_lengths(no_docs, TOKENIZER)).count() == 0


def test_mixture_follows_targets_and_passes_shortages_to_siblings(spark):
    rows = [(i, "t", "en" if i % 2 else "de", f"s{i % 10 // 5}") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    domain = F.lit("all")
    half = Counter(r.lang for r in mix_sources(docs, domain, {"lang": {"de": 3.0}}, 0.5, tokens=F.lit(1)).collect())
    assert half["de"] == pytest.approx(1500, abs=4) and half["en"] == pytest.approx(500, abs=4)
    # German is full at two epochs; English takes what is left of the budget.
    full = Counter(r.lang for r in mix_sources(docs, domain, {"lang": {"de": 99.0}}, 1.5, tokens=F.lit(1)).collect())
    assert full["de"] == 4000 and full["en"] == pytest.approx(2000, abs=4)


def test_mixture_without_budget_takes_every_document(docs, no_docs, texts):
    mixed = mix_sources(docs, F.col("source"), {"lang": {"de": 1.5}})
    assert {r.doc.doc_id for r in mixed.collect()} == set(range(len(texts)))
    assert mixed.select("doc.*").columns == docs.columns
    assert mix_sources(no_docs, F.col("source"), {}).count() == 0


def brute_components(texts):
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                old, new = sorted((label[i], label[j]), reverse=True)
                label = [new if x == old else x for x in label]
    return [len(s) for s in sets], label


def test_near_duplicates_match_all_pairs(docs, no_docs, texts, monkeypatch):
    sizes, label = brute_components(texts)
    rows = {r.doc_id: r for r in near_duplicate_groups(docs).collect()}
    assert [rows[i].n_shingles for i in range(len(texts))] == sizes
    assert [rows[i].component_id for i in range(len(texts))] == label
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows.values())
    monkeypatch.setattr("restock.llm.near_duplicates.BLOCK", 7)
    assert {r.doc_id: r.component_id for r in near_duplicate_groups(docs).collect()} == dict(enumerate(label))
    assert near_duplicate_groups(no_docs).count() == 0


def test_near_duplicates_that_share_few_coordinates(spark):
    """Both pairs have a similarity of exactly 0.75, but share only 35 and 32 of 64 coordinates."""
    texts = [" ".join(f"{n}w{i}" for i in range(words)) for n in (5364, 7223) for words in (64, 84)]
    rows = near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in rows} == {0: 0, 1: 0, 2: 2, 3: 2}


def test_components_of_a_long_chain(spark):
    chain = spark.range(1, 60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    rows = connected_components(chain.union(spark.createDataFrame([(100, 99)], "a long, b long"))).collect()
    assert {r.node: r.component for r in rows} == {i: 1 for i in range(1, 61)} | {99: 99, 100: 99}


def test_packing_holds_every_token_once(docs, no_docs, texts):
    rows = packing.pack_documents(docs, TOKENIZER, length=256).collect()
    encoder = encoding.text_encoder(TOKENIZER)
    pieces: dict[int, list] = {}
    fill: dict[int, list] = {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append(r)
        fill.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids = np.concatenate([np.frombuffer(p.ids, dtype="<u4") for p in sorted(pieces[i], key=lambda p: p.start)])
        assert ids.tolist() == [*encoder.encode(text).tolist(), 1]
    for parts in fill.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end == 256 or end & (end - 1) == 0
    assert packing.pack_documents(no_docs, TOKENIZER).count() == 0


def test_hilbert_curve_visits_neighbours():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    keys = packing.hilbert_key(grid, bits=3)
    assert sorted(keys.tolist()) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_passages_match_brute_force(docs, no_docs, texts):
    first: dict[tuple, int] = {}
    rows = {r.doc_id: r for r in remove_repeated_passages(docs).collect()}
    for i, text in enumerate(texts):
        words, gone = words_of(text), set()
        for k in range(len(words) - 12):
            if first.setdefault(tuple(words[k : k + 13]), i) < i:
                gone.update(range(k, k + 13))
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone).decode()
        assert (rows[i].n_words, rows[i].n_removed, rows[i].kept_text) == (len(words), len(gone), kept)
    assert sum(r.n_removed for r in rows.values()) > 500
    assert remove_repeated_passages(no_docs).count() == 0


def test_passages_of_rows_that_share_an_id(spark):
    import corpus_pipeline

    passage, other, third = (" ".join(f"{c}{i}" for i in range(20)) for c in "abc")
    rows = [(1, passage), (2, f"{passage} x"), (2, f"{other}  {third}"), (2, f"{passage} x"), (2, f"y {passage}"), (2, None),
            (3, f"{third} z"), (None, passage), (None, other)]
    left = [(1, passage), (2, "x"), (2, f"{other}  {third}"), (2, "x"), (2, "y"), (2, None), (3, "z"), (None, passage), (None, other)]
    docs = spark.createDataFrame([(i, t, len(t or ""), n) for n, (i, t) in enumerate(rows)], "doc_id long, text string, n_chars long, n int")
    cut = corpus_pipeline.cut_repeated_passages(spark, docs.repartition(3), "").orderBy("n").collect()
    assert [tuple(r) for r in cut] == [(i, t, len(t or ""), n) for n, (i, t) in enumerate(left)]
    removed = remove_repeated_passages(docs).where("n_removed > 0").select("doc_id", "n_removed", "kept_text").collect()
    assert sorted(map(tuple, removed)) == [(2, 20, "x"), (2, 20, "x"), (2, 20, "y"), (3, 20, "z")]


def test_repeated_strings_match_brute_force(docs, no_docs, texts):
    seen: set[bytes] = set()
    rows = {r.doc_id: r for r in repeats.remove_repeated_strings(docs).collect()}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data), dtype=bool)
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone[k : k + 100] = True
            seen.add(data[k : k + 100])
        assert bytes(rows[i].kept) == np.frombuffer(data, dtype=np.uint8)[~gone].tobytes()
        assert sum(s.end - s.start for s in rows[i].spans) == gone.sum()
    assert repeats.remove_repeated_strings(no_docs).count() == 0


def test_quality_measures_match_plain_python(docs, no_docs, texts):
    rows = {r.doc_id: r for r in quality_verdicts(docs).collect()}
    for i, text in enumerate(texts):
        text, words = text or "", words_of(text)
        lines = [x for x in text.split("\n") if words_of(x)]
        windows = Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
        repeated = {k + j for k in range(len(words) - 4) if windows[tuple(words[k : k + 5])] > 1 for j in range(5)}
        expected = (len(words), sum(len(w.decode()) for w in words), sum(c in "#*$%&|<>" for c in text),
                    len(lines) - len(set(lines)), len(repeated))
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert not (r.base_failed and r.kept)
    assert quality_verdicts(no_docs).count() == 0


def test_quality_rules_run_no_python(docs):
    plan = quality_verdicts(docs)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Exchange hash" not in plan


def test_toxicity_learns_planted_words(spark, no_docs):
    """The texts and the two telling words are made up for this test."""
    rng = random.Random(9)
    rows = []
    for i in range(1500):
        words, toxic = [f"w{rng.randrange(400)}" for _ in range(40)], i % 5 == 0
        if toxic:
            words[rng.randrange(40)] = rng.choice(["grumph", "snark"])
        rows.append((i, " ".join(words), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    weights = train_toxicity(docs.where("doc_id < 1000"))
    test = docs.where("doc_id >= 1000").select("toxic", toxicity_score(F.col("text"), weights).alias("score")).collect()
    assert np.mean([(r.score >= 0.5) == (r.toxic == 1) for r in test]) > 0.95
    odd = spark.createDataFrame([(None,), ("",)], "text string").select(toxicity_score(F.col("text"), weights).alias("s")).collect()
    assert all(0 <= r.s < 0.5 for r in odd)
    untrained = train_toxicity(no_docs.select("doc_id", "text", F.lit(1).alias("toxic")))
    assert len(untrained.index) == 0 and untrained.bias == 0


def test_top_k_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr("restock.llm.search.BLOCK_ROWS", 16)
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(size=6).round(1).tolist()) for i in range(300)]
    rows += [(300, rows[0][1]), (301, None), (302, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (303, [float("nan")] * 6), (304, [float("inf")] * 6)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got: dict[int, list] = {}
    for r in top_k(table, F.col("vec_id") % 50 == 0, k=5).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    vectors = {i: np.floor(1024 * np.float32(v).astype(float)).astype(int) for i, v in rows[:301]}
    for q in range(0, 301, 50):
        scores = sorted((-int(v @ vectors[q]), i) for i, v in vectors.items() if i != q)[:5]
        assert got.pop(q) == [(i, -s) for s, i in scores]
    assert not got
    assert top_k(table.where("vec_id < 0"), F.lit(True)).count() == 0


def test_top_k_with_repeated_and_missing_ids(spark, monkeypatch):
    monkeypatch.setattr("restock.llm.search.BLOCK_ROWS", 16)
    numbers = np.random.default_rng(7)
    rows = [(i, numbers.normal(size=8).tolist()) for i in range(200)]
    rows += [(i, numbers.normal(size=8).tolist()) for i in (0, 0, 50, 120)] + [(None, [9.0] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    vectors = [(i, np.floor(1024 * np.float32(v).astype(float)).astype(int).tolist()) for i, v in rows if i is not None]
    found = top_k(table, F.col("vec_id") % 50 == 0, k=6).orderBy("query_id", "rank").collect()
    expected = []
    for q in range(0, 200, 50):
        asked = min(v for i, v in vectors if i == q)
        best = sorted((-int(np.dot(v, asked)), i) for i, v in vectors if i != q)[:6]
        expected += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert [tuple(r) for r in found] == expected


def test_pipeline_stages_keep_columns_and_clean_documents(spark, data_root):
    import corpus_pipeline

    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder)
        assert after.columns == docs.columns, name
        assert after.select("doc_id").distinct().count() > 0.8 * docs.select("doc_id").distinct().count()
        docs = after
    last = corpus_pipeline.run(spark, folder)
    assert last.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_pipeline_keeps_everything_when_nothing_is_labelled(spark, docs, tmp_path):
    import corpus_pipeline

    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).count() == docs.count()
