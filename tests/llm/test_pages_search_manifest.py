"""Page texts, ranked search and the manifest, on small rows with every odd case."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from restock.llm import encoding, ranked_search
from restock.llm.main_text import Page, extract_main_text
from restock.llm.manifest import folded_root, merkle_proofs, proof_hash, row_hash
from restock.llm.near_duplicates import near_duplicate_groups
from restock.llm.token_counts import encoded_lengths

#: All pages are made up for these tests.
ARTICLE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="has-sidebar">
<header><h1>The site</h1></header><nav><ul><li><a href="/">Home</a></li></ul></nav><div class="cookie-notice">We use cookies</div>
<div class="post-%d post">%s</div><div class="side-%d">%s</div><section id="comments"><article>A long comment. %s</article></section>
<form>Search</form><footer>&copy; us</footer><script>if (a < b) "</p>";</script></body></html>"""


def own_text(html: str) -> str:
    page = Page(html)
    return page.text(page.best_path())


@pytest.mark.parametrize(("html", "text"), [
    ("", ""), ("no markup at all", "no markup at all"), ("<p>a<p>b", "a\n\nb"), ("<article><h1>T</h1></article><footer>f</footer>", "T"),
    ("<article>a &lt;b&gt; &amp;amp; &#233;&nbsp; c\n\t d < e<br>f</article>", "a <b> &amp; é c d < e f"),
    ("<article><p>one <b>two<p>three</b> four</p></article>tail", "one two\n\nthree four"),
    ("<article><header><h1>Head</h1><p>by me</p></header><p>Text<div class=ad>Buy</div><ul><li>x<li class='share'>y<li>z</ul></article>", "Head\n\nText\n\nx\n\nz"),
    ("<article>a<!-- <p>no</p> -->b<!--> c<script>'</article>'</script></article>", "ab c"),
    ("<article title='a > b'>in</article><aside>out</aside>", "in"), ('<article>a<p class="open>b</p></article>', "a\n\nb"),
    ("<article>a<!-- never closed <p>b", "a"), ("<article>a<script>never closed", "a"), ("<nav>only a menu</nav>", ""),
    ("<article><section><p>First part of it.</p></section><section><p>Second one.</p></section></article>", "First part of it.\n\nSecond one."),
])
def test_text_of_one_page(html, text):
    assert own_text(html) == text


@pytest.mark.parametrize("html", ['<a b="' * 100_000, "<div><h1>x</h1>" * 30_000, "<div class='x'>" * 30_000 + "</p>" * 30_000, "<" * 100_000, "</x" * 100_000])
def test_broken_pages_take_linear_time(html):
    own_text(html)


def test_pages_of_a_host_agree_where_their_text_is(spark):
    long, short, aside = "A sentence of the article. " * 9, "Short.", "Words beside the article, more of them than it has. " * 3
    rows = [(i, f"https://News.example/{i}", ARTICLE % (i, long, i, aside, long), "x") for i in range(12)]
    rows += [(12, "https://news.example/12", ARTICLE % (12, short, 12, aside, ""), "x"), (12, "https://news.example/12", None, None),
             (13, "not a url", ARTICLE % (1, short, 1, aside, ""), "x"), (None, None, "", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string").repartition(4)
    found = Counter((r.page_id, r.text) for r in extract_main_text(pages).collect())
    expected = [(i, long.strip()) for i in range(12)] + [(12, short), (12, ""), (13, aside.strip()), (None, "")]
    assert found == Counter(expected)
    assert extract_main_text(pages.where("page_id < 0")).count() == 0


def brute_ranking(docs: list[tuple], query: str | None, k: int) -> list[tuple]:
    def terms(text: str | None) -> list[str]:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)

    counts = [(i, Counter(terms(t))) for i, t in docs]
    counts = [(i, c, c.total()) for i, c in counts if c]
    n_docs, n_terms = len(counts), sum(n for *_, n in counts)
    scores = []
    for i, c, n in counts:
        score, m = 0, 50 + 50 * n * n_docs // n_terms
        for t in set(terms(query)) & set(c):
            weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in other for _, other, _ in counts) + 1)))
            score += weight * (10**9 * c[t] // (1000 * c[t] + 20 * m))
        if score > 0:
            scores.append((-score, i is None, i))
    return [(rank, i, -s) for rank, (s, _, i) in enumerate(sorted(scores, key=lambda x: (x[0], x[1], x[2] or 0))[:k], 1)]


def test_ranking_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "BLOCK_DOCS", 40)
    rng = random.Random(5)
    words = [f"Wört{i}" for i in range(60)] + ["the"] * 30
    docs = [(i, " ".join(rng.choices(words, k=rng.randint(1, 60)))) for i in range(300)]
    docs += [(i, docs[7][1]) for i in range(300, 340)] + [(5, "wört1 WÖRT1 wört2"), (None, docs[7][1]), (341, None), (342, ""), (343, "-- _ \n")]
    items = [(0, docs[7][1]), (1, "the"), (2, "wört1 Wört1, wört3"), (3, None), (4, "unknown"), (5, ""), (6, " ".join(words)), (None, "wört5"), (1, "wört9")]
    table = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, query string, score int").repartition(3)
    queries = spark.createDataFrame(items, "item_id long, text string")
    expected = Counter((i, *row) for i, text in items for row in brute_ranking(docs, text, 20))
    assert Counter(map(tuple, ranked_search.ranked_documents(table, queries, k=20).collect())) == expected
    monkeypatch.setattr(ranked_search, "QUERY_TERMS", 40)
    assert Counter(map(tuple, ranked_search.ranked_documents(table, queries, k=20).collect())) == expected
    assert ranked_search.ranked_documents(table.where("doc_id < 0"), queries).count() == 0
    assert ranked_search.ranked_documents(table, queries.where("item_id < 0")).count() == 0


def test_reading_stops_before_the_lists_end():
    class Counted(np.ndarray):
        """Counts how many entries of a list of scores are read."""
        read = 0

        def __getitem__(self, key):
            if isinstance(key, slice) and key.stop is not None:
                Counted.read += key.stop - (key.start or 0)
            return super().__getitem__(key)

    scores = np.arange(100_000, 0, -1) ** 2
    found, totals = ranked_search.read_until_resolved([(np.arange(100_000), scores.view(Counted))], 100_000, 10)
    assert set(range(10)) <= set(found.tolist()) and totals[:10].tolist() == scores[:10].tolist()
    assert Counted.read < 50_000


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def brute_tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The top of a tree, and for each leaf the digests before and after its own at each level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at, strict=True):
            path.append((nodes[i - 1], "") if i % 2 else ("", nodes[i + 1] if i + 1 < len(nodes) else ""))
        nodes, at = [digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)], [i // 2 for i in at]
    return nodes[0], paths


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 1, "": 2, "b": 3}, {None: 37, "é": 64, "z": 65, "Z": 9, "x": 8, "": 1}])
def test_manifest_matches_a_tree_built_by_hand(spark, sizes):
    rows, expected = [], Counter()
    ordered = sorted(sizes, key=lambda x: (x is not None, (x or "").encode()))
    trees = {}
    for lang in ordered:
        ids = [None, *range(sizes[lang])][: sizes[lang]]
        ids = [3 if i == 4 else i for i in ids]  # a repeated id
        rows += [(i, lang, f"{lang}{n}", 0) for n, i in enumerate(ids)]
        leaves = sorted(((i is not None, i or 0), digest("-" if i is None else f"{len(str(i))}:{i}", f"{len(f'{lang}{n}'.encode())}:{lang}{n}"))
                        for n, i in enumerate(ids))
        trees[lang] = ([x for _, x in leaves], *brute_tree([x for _, x in leaves]))
    root, above = brute_tree([trees[lang][1] for lang in ordered])
    for lang, upper in zip(ordered, above, strict=True):
        leaves, subroot, paths = trees[lang]
        for leaf, path in zip(leaves, paths, strict=True):
            expected[leaf, subroot, root, digest(*(s for step in path + upper for s in step)), root] += 1
    docs = spark.createDataFrame(rows, "id long, lang string, text string, node int").repartition(3)
    leaves = docs.select("*", row_hash(F.col("id"), F.col("text")).alias("leaf"))
    proofs = merkle_proofs(leaves, "lang", "id", "leaf", ["text"])
    found = proofs.select("leaf", "subroot", "root", proof_hash(F.col("path")), folded_root(F.col("leaf"), F.col("path")))
    assert Counter(map(tuple, found.collect())) == expected
    false = proofs.where(folded_root(F.sha2(F.lit("x"), 256), F.col("path")) == F.col("root"))
    assert false.count() == 0


def test_manifest_of_nothing(spark):
    nothing = spark.createDataFrame([], "id long, lang string, leaf string")
    assert merkle_proofs(nothing, "lang", "id", "leaf").count() == 0


def test_a_million_spaces_are_encoded_as_the_library_does(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    text = "a" + " " * 999_999 + "b"
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert encoding.text_encoder(path).encode(text).tolist() == expected
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert encoded_lengths(docs, path).first().n_tokens == len(expected)


def test_near_duplicates_with_repeated_ids(spark):
    """Rows that share an id share their group, whatever their order."""
    first, second, third = (" ".join(f"{c}{i}" for i in range(60)) for c in "abc")
    rows = [(5, first), (5, second), (2, f"{first} x"), (7, f"{second} y"), (9, third), (9, third), (None, third)]
    for seed in range(3):
        random.Random(seed).shuffle(rows)
        docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(seed + 1)
        found = {(r.doc_id, r.component_id, r.kept) for r in near_duplicate_groups(docs).collect()}
        assert found == {(5, 2, False), (2, 2, True), (7, 2, False), (9, 9, True), (None, None, True)}
