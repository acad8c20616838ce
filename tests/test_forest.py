"""Forests give the same trees wherever the rows lie, fit every row when grown without samples, and come back from disk unchanged."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from restock.operators import forest
from restock.operators.forest import Forest, GrownForest
from restock.operators.models import sparse_vector


@pytest.fixture(scope="module")
def matrix(spark):
    """Made-up rows: one of 40 indicators, and a number; the label follows both without exception."""
    x = F.pmod(F.xxhash64("id"), F.lit(9)) / 4.0 - 1
    entries = F.array(F.struct((F.col("id") % 40).cast("int").alias("index"), F.lit(1.0).alias("value")), F.struct(F.lit(40).alias("index"), x.alias("value")))
    rows = spark.range(3000).withColumn("x", x).withColumn("label", ((F.col("x") > 0.3) != (F.col("id") % 40 < 7)).cast("double"))
    return rows.select("id", "label", sparse_vector(41, F.filter(entries, lambda e: e["value"] != 0)).alias("features")).cache()


def _scores(model: GrownForest, matrix) -> dict:
    return {r["id"]: r["probability"] for r in model.transform(matrix).select("id", "probability").collect()}


def test_full_trees_fit_every_row(matrix):
    scores = _scores(Forest(trees=5, bootstrap=False).fit(matrix), matrix)
    assert scores == {r["id"]: r["label"] for r in matrix.collect()}


def test_large_nodes_are_split_by_all_tasks_alike(matrix, monkeypatch, tmp_path):
    settings = Forest(trees=6, depth=8, min_rows=3)
    whole = settings.fit(matrix.repartition(1))
    monkeypatch.setattr(forest, "PART_ROWS", 400)
    spread = settings.fit(matrix.repartition(5))
    assert max(len(t.left) for t in whole.tops) == 1 and min(len(t.left) for t in spread.tops) > 3
    spread.save(str(tmp_path / "forest"))
    scores = _scores(whole, matrix)
    assert scores == _scores(spread, matrix) == _scores(GrownForest.load(str(tmp_path / "forest")), matrix)
    assert len(set(scores.values())) > 20
    assert spread.featureImportances.toArray() == pytest.approx(whole.featureImportances.toArray())
