"""Reports and fits that have no reference SQL, by what they promise."""

from __future__ import annotations

import pytest
from restock.operators.selection import _mark_best
from restock.plans import reports, training
from restock.sources.typed import typed_history


def test_best_model_has_the_highest_auc_and_smallest_position(spark):
    rows = [("a", 3, 0.8), ("b", 2, 0.9), ("c", 1, 0.7), ("d", 1, None), ("e", 5, 0.9)]
    table = _mark_best(spark.createDataFrame(rows, "Model string, Position int, RocAuc double"), "Best")
    assert {r["Model"]: r["Best"] for r in table.collect()} == {"a": 0, "b": 1, "c": 0, "d": 0, "e": 0}


def test_screen_orders_features_by_p_value(spark, small_dir):
    rows = reports.significance_screen(spark, small_dir).collect()
    p_values = [r["p_value"] for r in rows if r["p_value"] is not None]
    assert len(rows) == 21 and p_values == sorted(p_values) and all(0 <= p <= 1 for p in p_values)


def test_own_labels_leak_into_the_trained_features(spark, data_root):
    rows = reports.label_leakage_report(spark, f"{data_root}/sf0.01").where("feature = 'RecentReturnRate'").collect()
    recent = [v for r in rows for v in r.asDict().values() if isinstance(v, float)]
    assert max(recent) > 0.75 and min(recent) < 0.65


def test_exported_matrix_has_a_name_for_each_column(spark, small_dir):
    matrix = training.training_matrix_export(spark, small_dir)
    names = spark.read.parquet(f"{training.training_dir(spark, small_dir)}/feature_names")
    assert matrix.count() == typed_history(spark, small_dir).where("Returned IS NOT NULL").count()
    assert matrix.first()["features"].size == names.count() == names.select("feature").distinct().count()
