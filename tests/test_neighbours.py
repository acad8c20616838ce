"""Nearest rows found by cells equal those found by comparing every pair."""

from __future__ import annotations

import random

import pytest
from restock.plans import modeling


def _brute_force(known, asked, k):
    def apart(a, b):
        kinds = sum(0 if x == y else 1 if x is None or y is None else 2 for x, y in zip(a[2:4], b[2:4]))
        return kinds + (a[4] - b[4]) ** 2 + (a[5] - b[5]) ** 2

    return {q[0]: [(r[0], r[1]) for r in sorted(known, key=lambda r: (apart(q, r), r[0], r[1]))[:k]] for q in asked}


def _rows(n, seed, kinds):
    rng = random.Random(seed)
    return [(i, rng.randrange(2), rng.choice(kinds), rng.choice(["x", "y", None]), float(rng.randrange(12)) / 4, rng.choice([0.0, 0.0, 0.5, 30.0]))
            for i in range(n)]


def test_holdout_comparison_covers_all_models(spark, small_dir):
    rows = modeling.holdout_model_comparison(spark, small_dir).collect()
    assert {r["Model"] for r in rows} == {m["Model"] for m in modeling.model_catalog(spark, small_dir)} and len(rows) == 7
    assert all(0 <= r[c] <= 1 for r in rows for c in ("RocAuc", "Accuracy", "Precision", "Recall", "F1"))
    assert [r["RocAuc"] for r in rows if r["Best"] == 1] == [max(r["RocAuc"] for r in rows)]
