"""Properties that must hold whatever the data: determinism, balance, normalisation."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from restock.operators import encoding, splits
from restock.operators import features as feat
from restock.operators.search import draw_trials, validate_search_space
from restock.sources.tables import MODEL_CATALOG_SCHEMA, SEARCH_SPACE_SCHEMA
from restock.sources.typed import HISTORY_COLUMNS, typed_history


@pytest.fixture(scope="module")
def history(spark, small_dir):
    return typed_history(spark, small_dir).cache()


def _multiset(df, cols):
    return Counter(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_holdout_split_ignores_partitioning(history):
    a = splits.holdout_split(history, columns=HISTORY_COLUMNS)
    b = splits.holdout_split(history.repartition(7, "OrderID"), columns=HISTORY_COLUMNS)
    assert _multiset(a, ["ID", "Returned", "side"]) == _multiset(b, ["ID", "Returned", "side"])
    n = a.count()
    test = a.where(F.col("side") == "test").count()
    assert abs(test - 0.4 * n) <= max(3 * math.sqrt(0.24 * n), 0.01 * n)


def test_holdout_seed_changes_split(history):
    a = _multiset(splits.holdout_split(history, seed=42), ["ID", "side"])
    b = _multiset(splits.holdout_split(history, seed=43), ["ID", "side"])
    assert a != b


def test_stratified_folds_are_balanced_and_stable(history):
    labelled = history.where(F.col("Returned").isNotNull())
    folds = splits.stratified_folds(labelled, "Returned", 8, 50, HISTORY_COLUMNS)
    assert folds.count() == labelled.count()
    for label in (0, 1):
        sizes = [r["count"] for r in folds.where(F.col("Returned") == label).groupBy("fold").count().collect()]
        assert len(sizes) == 8 and max(sizes) - min(sizes) <= 1
    again = splits.stratified_folds(labelled.repartition(5), "Returned", 8, 50, HISTORY_COLUMNS)
    assert _multiset(folds, ["ID", "Returned", "fold"]) == _multiset(again, ["ID", "Returned", "fold"])


def test_folds_split_a_large_group_of_copies(spark):
    # One row repeated 1,000 times plus a few others: copies are dealt over every fold.
    rows = [("same", 1)] * 1000 + [(f"r{i}", i % 2) for i in range(20)]
    df = spark.createDataFrame(rows, "ID string, Returned int")
    folds = splits.stratified_folds(df, "Returned", 8, 50, ["ID", "Returned"], chunk_rows=64)
    sizes = Counter(r["fold"] for r in folds.where(F.col("Returned") == 1).collect())
    assert folds.count() == 1020 and max(sizes.values()) - min(sizes.values()) <= 1


def test_feature_table_ignores_partitioning(history):
    cols = ["ID", "RecentReturnRate", "DaysBetweenOrders", "OrderFrequency", "MultiItemOrder"]
    a = _multiset(feat.feature_table(history), cols)
    b = _multiset(feat.feature_table(history.repartition(3, "ProductSize")), cols)
    assert a == b


def test_onehot_groups_sum_to_one_or_zero(history):
    cats = ["ProductDepartment", "ProductSize"]
    vocab = sorted(encoding.onehot_vocabulary(history, cats).collect(), key=lambda r: r["position"])
    # Dirty values can differ only in case, so indicators are selected by position.
    exprs = [e.alias(f"i{k}") for k, e in enumerate(encoding.onehot_columns(vocab))]
    encoded = history.select("ProductDepartment", "ProductSize", *exprs)
    for c in cats:
        total = sum(F.col(f"i{k}") for k, r in enumerate(vocab) if r["column"] == c)
        sums = {r[0] for r in encoded.select(total).distinct().collect()}
        assert sums <= {0.0, 1.0}
        assert encoded.where(F.col(c).isNull() & (total != 0)).count() == 0


def test_scaled_columns_have_unit_moments(history):
    rows = feat.row_features(history)
    moments = encoding.scaler_moments(rows, ["msrp", "CustomerAge"]).collect()
    scaled = rows.select(*encoding.scaled_columns(moments, ["msrp", "CustomerAge"]))
    for c in ["msrp", "CustomerAge"]:
        m = scaled.agg(F.avg(c).alias("m"), F.stddev_pop(c).alias("s")).first()
        assert abs(m["m"]) < 1e-9 and abs(m["s"] - 1) < 1e-9


def test_search_space_validation_reasons(spark):
    catalog = spark.createDataFrame([("gb", 1, "boosting", True, "{}")], MODEL_CATALOG_SCHEMA)
    # Search-space rows made up for the test, each with one defect.
    space = spark.createDataFrame([
        ("gb", "n_estimators", "randint", 10.0, 20.0, None),
        ("gb", "subsample", "uniform", 0.5, 1.6, None),
        ("gb", "max_depth", "randint", 5.0, 5.0, None),
        ("gb", "learning_rate", "uniform", None, 0.3, None),
        ("gb", "max_features", "choice", None, None, []),
        ("gb", "min_samples_split", "randint", 2.0, 10.0, None),
        ("gb", "loss", "gaussian", 0.0, 1.0, None),
        ("xx", "n_estimators", "randint", 1.5, 9.0, None),
    ], SEARCH_SPACE_SCHEMA)
    got = {(r["Model"], r["Param"], r["reason"]) for r in validate_search_space(space, catalog).collect()}
    assert got == {("gb", "subsample", "fraction_out_of_range"), ("gb", "max_depth", "bad_range"),
                   ("gb", "learning_rate", "bad_range"), ("gb", "max_features", "no_choices"),
                   ("gb", "min_samples_split", "unsupported"), ("gb", "loss", "unknown_kind"),
                   ("xx", "n_estimators", "unknown_model"), ("xx", "n_estimators", "bad_range")}


def test_draws_stay_in_range():
    entries = [{"Param": "n", "Kind": "randint", "Low": 2.0, "High": 5.0, "Choices": None},
               {"Param": "lr", "Kind": "uniform", "Low": 0.1, "High": 0.2, "Choices": None},
               {"Param": "mf", "Kind": "choice", "Low": None, "High": None, "Choices": ["sqrt", "log2"]}]
    trials = draw_trials(entries, 200, seed=1)
    assert {t["n"] for t in trials} == {2, 3, 4}
    assert all(0.1 <= t["lr"] <= 0.2 for t in trials)
    assert {t["mf"] for t in trials} == {"sqrt", "log2"}
    assert draw_trials(entries, 5, seed=1) == trials[:5]


def test_approx_quartiles_within_rank_error(spark, data_root):
    from restock.plans.reports import approx_quartiles
    data_dir = f"{data_root}/sf0.01"
    rows = typed_history(spark, data_dir)
    got = {r["column"]: r for r in approx_quartiles(spark, data_dir).collect()}
    for column in ["ProductCost", "DiscountPct", "PurchasePrice"]:
        values = sorted(r[0] for r in rows.select(column).collect() if r[0] is not None)
        n = len(values)
        assert got[column]["count"] == n
        for q, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75")]:
            v = got[column][name]
            assert v in set(values)
            at_or_below = sum(1 for x in values if x <= v) / n
            below = sum(1 for x in values if x < v) / n
            assert at_or_below >= q - 0.01 and below <= q + 0.01


def test_hot_customer_spans_segments_exactly(spark, data_root, tmp_path):
    from oracle import assert_same_rows, run_sql
    from restock.plans.features import FEATURE_TABLE_SQL
    from restock.sources.tables import read_table
    from restock.sources.typed import typed_items
    raw = read_table(spark, f"{data_root}/sf0.01", "purchase_history")
    # A made-up hot account: a third of the rows move to one customer.
    hot = raw.withColumn("CustomerID", F.when(F.abs(F.xxhash64("ID")) % 3 == 0, F.lit("HOT-ACCOUNT"))
                         .otherwise(F.col("CustomerID")))
    hot.coalesce(2).write.parquet(str(tmp_path / "purchase_history.parquet"))
    df = typed_items(spark.read.parquet(str(tmp_path / "purchase_history.parquet")))
    out = feat.feature_table(df, segment_rows=500, prefix_len=1)
    assert_same_rows(out, run_sql(str(tmp_path), FEATURE_TABLE_SQL))


def test_left_lookup_spreads_null_keys(spark):
    from restock.operators.joins import broadcast_if_small, left_lookup
    rows = spark.createDataFrame([("a", "k1"), ("b", None), ("c", None), ("d", "k9"), ("e", "k1")],
                                 "ID string, key string")
    table = spark.createDataFrame([("k1", 10), ("k2", 20)], "key string, v int")
    for rows_bound in (0, 100):  # shuffle join, then the broadcast of a measured-small table
        got = {r["ID"]: r["v"] for r in left_lookup(rows, table, "key", broadcast_rows=rows_bound).collect()}
        assert got == {"a": 10, "b": None, "c": None, "d": None, "e": 10}
    assert broadcast_if_small(table, 1) is table


def test_feature_plan_stays_in_the_jvm_and_partitioned(history):
    plan = feat.feature_table(history)._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "SinglePartition" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_history_plans_have_no_single_partition_steps(spark, small_dir, history):
    from restock.operators.lookups import customer_return_lookup, department_return_lookup, scoring_features
    from restock.operators.pointintime import point_in_time_features
    from restock.sources.typed import typed_scoring
    scoring = scoring_features(history, typed_scoring(spark, small_dir), customer_return_lookup(history),
                               department_return_lookup(history))
    for df in (point_in_time_features(history), scoring):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "SinglePartition" not in plan and "CartesianProduct" not in plan
