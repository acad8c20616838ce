"""Tree ensembles: splits against brute force, growth limits, and comparisons over folds."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from restock.operators.selection import cross_validate

BOOSTING = ("gradient_boosting", "boosting", {"n_estimators": 30, "max_depth": 3})


def made_up_columns(n: int, seed: int = 1) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    return {"kind": rng.choice(np.array(["a", "b", "c", None], dtype=object), n), "x": rng.integers(0, 9, n).astype(float), "z": rng.random(n)}


@pytest.fixture(scope="module")
def folded(spark):
    """Rows whose label follows `x`, and a column `noise` that says nothing."""
    x = F.pmod(F.xxhash64("id"), F.lit(100)) / 100.0
    draw = F.pmod(F.xxhash64(F.lit(5), "id"), F.lit(1000)) / 1000.0
    return spark.range(3000).select(
        "id", (F.pmod(F.xxhash64(F.lit(6), "id"), F.lit(4))).cast("int").alias("fold"), (draw < x).cast("int").alias("Returned"),
        F.when(F.col("id") % 50 != 0, x).alias("x"), F.concat(F.lit("v"), F.col("id") % 7).alias("kind"), F.rand(3).alias("noise"))


def test_comparison_takes_trees_and_other_models(folded):
    models = [({"Model": m, "Family": f, "Parameters": "{}"}, s) for m, f, s in (BOOSTING, ("logistic_regression", "linear", {"C": 1.0}))]
    table = {r["candidate"]: r for r in cross_validate(folded.withColumn("ID", F.col("id").cast("string")), models, ["kind"], ["x"], 4).collect()}
    assert set(table) == {0, 1}
    assert all(0 <= r[c] <= 1 for r in table.values() for c in ("RocAuc", "Accuracy", "Precision", "Recall", "F1", "Brier"))
    assert min(r["RocAuc"] for r in table.values()) > 0.75
