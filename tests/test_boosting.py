"""Boosted trees split where the gain is highest, whatever way the rows lie, and come back from disk unchanged."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from restock.operators import boosting
from restock.operators.boosting import BoostedTrees, Bins, Boosting, Entries
from restock.operators.models import sparse_vector


@pytest.fixture(scope="module")
def matrix(spark):
    """Made-up rows: one of 300 indicators, and a number that the label follows; a ninth of the numbers are 0."""
    x = F.pmod(F.xxhash64("id"), F.lit(9)) / 4.0 - 1
    entries = F.array(F.struct((F.col("id") % 300).cast("int").alias("index"), F.lit(1.0).alias("value")), F.struct(F.lit(300).alias("index"), x.alias("value")))
    rows = spark.range(4000).withColumn("x", x).withColumn("label", (F.pmod(F.xxhash64("id", F.lit(1)), F.lit(10)) / 10 < F.when(F.col("x") > 0.3, 0.8).otherwise(0.3)).cast("double"))
    return rows.select("id", "x", "label", sparse_vector(301, F.filter(entries, lambda e: e["value"] != 0)).alias("features")).cache()


def test_first_split_is_the_best_of_all(matrix):
    model = Boosting(trees=1, depth=1, rate=1.0).fit(matrix)
    rows = matrix.select("id", "x", "label").toPandas()
    y = rows["label"].to_numpy()
    tried = [rows["x"].to_numpy() <= v for v in sorted(rows["x"].unique())[:-1]] + [(rows["id"] % 300 != i).to_numpy() for i in range(300)]

    def left_over(passes):
        return sum(((y[side] - y[side].mean()) ** 2).sum() for side in (passes, ~passes))

    best = min(tried, key=left_over)
    scored = model.transform(matrix).select("id", "probability").toPandas().set_index("id")["probability"].loc[rows["id"]].to_numpy()
    p = y.mean()
    for side in (best, ~best):
        step = (y[side] - p).sum() / (side.sum() * p * (1 - p))
        assert scored[side] == pytest.approx(np.full(side.sum(), 1 / (1 + np.exp(-np.log(p / (1 - p)) - step))), abs=1e-5)
    assert model.featureImportances[300] == 1


def test_fit_does_not_depend_on_partitions(matrix, tmp_path):
    settings = Boosting(trees=12, depth=3, rows=0.7, features=0.5, min_rows=20)
    models = [settings.fit(matrix.repartition(n)) for n in (1, 5)]
    models[1].save(str(tmp_path / "model"))
    models.append(BoostedTrees.load(str(tmp_path / "model")))
    scores = [m.transform(matrix).select("id", "probability").orderBy("id").collect() for m in models]
    assert scores[0] == scores[1] == scores[2]
    assert len({r.probability for r in scores[0]}) > 5


def test_labels_of_one_kind(matrix):
    scored = Boosting(trees=3).fit(matrix.where("label = 1")).transform(matrix)
    assert scored.agg(F.min("probability")).first()[0] > 0.99


def test_only_the_smaller_part_of_a_node_is_added_up(matrix, monkeypatch):
    added, sums = [], boosting._sums
    monkeypatch.setattr(boosting, "_sums", lambda *a: added.append(len(a[3])) or sums(*a))
    Boosting(trees=1, depth=3).fit(matrix)
    assert added == [1, 1, 2]


def test_entries_that_share_a_line_are_all_kept():
    """Made-up vectors: features 0 and 1 never meet in the sample, but do in a later row."""
    def entries(*rows: list[int]) -> Entries:
        return Entries(pa.array([{"indices": r, "values": [1.0] * len(r)} for r in rows], pa.struct([("indices", pa.list_(pa.int32())), ("values", pa.list_(pa.float64()))])), 3)

    bins = Bins(entries([0, 2], [1, 2], [2], []), 3, 32)
    assert bins.line.tolist() == [0, 0, 1]
    lines = bins.apply(entries([0, 1, 2], [1], []))
    absent = [bins.passes(lines)(feature, bins.zero[feature]).tolist() for feature in range(3)]
    assert absent == [[False, True, True], [False, False, True], [False, True, True]]


def test_lines_added_up_together_give_the_same_sums():
    """Made-up vectors of four numbers, whose lines form groups."""
    rng = np.random.default_rng(3)
    values = rng.integers(1, 9, (5000, 4)).astype(float)
    vectors = pa.array([{"indices": [0, 1, 2, 3], "values": v.tolist()} for v in values],
                       pa.struct([("indices", pa.list_(pa.int32())), ("values", pa.list_(pa.float64()))]))
    entries = Entries(vectors, 4)
    bins = Bins(entries, 4, 32)
    lines, y = bins.apply(entries), rng.random(5000) < 0.4
    assert len(bins.groups) < bins.lines == 4
    block = boosting.Block(lines, bins.joint(lines), y, np.zeros(5000, np.uint64), np.zeros(5000))
    root = boosting.Tree(*np.zeros((2, 1), int), np.zeros(1, int), *np.zeros((2, 1)))
    rows, gradients, _ = next(boosting._sums(bins, [], root, [0], 0, 1.0)(iter([block])))[:, 0]
    for feature in range(4):
        for value in range(1, 9):
            own, place = values[:, feature] == value, bins.starts[feature] + np.searchsorted(bins.bounds[feature], value)
            assert rows[place] == own.sum() and gradients[place] == (y[own] - 0.5).sum()
