"""Positions in sorted order against plain Python."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from restock.operators.ranks import distribution_distance, quantiles


@pytest.fixture(scope="module")
def values(spark):
    """A column of many values, one of few, one with a single value and one of nulls alone."""
    rng = random.Random(8)
    rows = [("many", rng.gauss(0, 1), i % 3 == 0) for i in range(4001)] + [("few", float(i % 3), i % 2 == 0) for i in range(1000)]
    rows += [("one", 4.0, True), ("none", None, True), ("few", None, False), (None, 1.0, True), (None, 2.0, False)]
    return rows, spark.createDataFrame(rows, "name string, value double, side boolean").repartition(7)


def test_quantiles_interpolate(values):
    rows, table = values
    keyed = table.withColumn("key", F.struct("name"))
    found = {r["key"]["name"]: r["quantiles"] for r in quantiles(keyed, "key", "value", [0.0, 0.25, 0.5, 0.9, 1.0]).collect()}
    for name in ("many", "few", "one", None):
        own = [v for n, v, _ in rows if n == name and v is not None]
        assert found.pop(name) == pytest.approx(np.quantile(own, [0.0, 0.25, 0.5, 0.9, 1.0]).tolist())
    assert not found


def test_largest_difference_of_cumulative_shares(values):
    rows, table = values
    found = {r["name"]: r["distance"] for r in distribution_distance(table.where("name IS NOT NULL"), "name", "value", "side").collect()}
    for name in ("many", "few"):
        a, b = (np.array([v for n, v, s in rows if n == name and v is not None and s == side]) for side in (True, False))
        expected = max(abs((a <= v).mean() - (b <= v).mean()) for v in {*a, *b})
        assert found.pop(name) == pytest.approx(expected)
    assert found == {"one": None}


def test_no_task_holds_a_column(values):
    plan = quantiles(values[1], "name", "value", [0.5])._jdf.queryExecution().optimizedPlan().toString()
    assert "percentile" not in plan and "collect" not in plan
