"""Rules that keep training honest: no label in the split, no silent limits, no precision lost."""

from __future__ import annotations

import math

import pytest

from restock.functions.distributions import chi2_sf, t_two_sided
from restock.operators.models import UnsupportedSetting, estimator_for
from restock.operators.profile import categorical_summary
from restock.operators.sequence import sequence_rows
from restock.plans import modeling, training


def test_forests_grow_to_the_deepest_level_and_reject_more():
    assert estimator_for("forest", "random_forest", {}).getMaxDepth() == 30
    with pytest.raises(UnsupportedSetting):
        estimator_for("forest", "random_forest", {"max_depth": 31})


def test_column_of_nulls_keeps_its_row(spark):
    rows = spark.createDataFrame([("a", None), ("a", None), (None, None)], "x string, y string")
    found = {r["column"]: tuple(r)[1:] for r in categorical_summary(rows, ["x", "y"]).collect()}
    assert found == {"x": (2, 1, "a", 2), "y": (0, 0, None, None)}


def test_positions_are_long(spark):
    rows = spark.createDataFrame([("i", "c", None, 1)], "ID string, CustomerID string, OrderDate date, Returned int")
    assert dict(sequence_rows(rows).dtypes)["seq"] == "bigint"


def test_tail_probabilities():
    for x in (0.5, 2.0, 6.0):
        assert t_two_sided(x, 1e12) == pytest.approx(math.erfc(x / math.sqrt(2)), rel=1e-8)
        assert t_two_sided(x, 1) == pytest.approx(1 - 2 / math.pi * math.atan(x), rel=1e-10)
        assert chi2_sf(x, 1) == pytest.approx(math.erfc(math.sqrt(x / 2)), rel=1e-12)
        assert chi2_sf(x, 4) == pytest.approx(math.exp(-x / 2) * (1 + x / 2), rel=1e-12)


def test_changed_input_files_get_a_new_training_folder(spark, small_dir, tmp_path):
    for table in ("purchase_history", "model_catalog", "search_space", "feature_roles"):
        spark.read.parquet(f"{small_dir}/{table}.parquet").write.parquet(f"{tmp_path}/{table}.parquet")
    before = training.training_dir(spark, str(tmp_path))
    assert training.training_dir(spark, str(tmp_path)) == before
    spark.range(1).write.mode("append").parquet(f"{tmp_path}/search_space.parquet")
    assert training.training_dir(spark, str(tmp_path)) != before


def test_quality_check_computes_features_once_per_form(spark, small_dir, monkeypatch):
    seen = []

    def compared(train, test, models, *_, **__):
        seen.append(train._jdf.queryExecution().optimizedPlan().toString())
        return spark.createDataFrame([(models[0]["Model"], *[0.5] * 5)], "Model string, RocAuc double, Accuracy double, Precision double, Recall double, F1 double")

    monkeypatch.setattr(modeling.selection, "holdout_comparison", compared)
    assert modeling.point_in_time_model_quality(spark, small_dir).count() == 2
    assert len(seen) == 2 and not any("Window" in plan or "Join" in plan for plan in seen)
