"""Models learn a planted label, metrics stay in range, and a saved bundle scores identically."""

from __future__ import annotations

import json
import tempfile

import pytest
from pyspark.sql import functions as F

from restock.operators import selection, splits
from restock.operators import features as feat
from restock.operators.models import MatrixSpec
from restock.sources.typed import HISTORY_COLUMNS, typed_history

CATS = ["ProductDepartment", "ProductSize", "RepeatReturnFlag", "MultiItemOrder", "CustomerState"]
CONTS = ["RecentReturnRate", "ProductReturnRate", "msrp", "PriceSensitivity", "CustomerAge", "DiscountPct"]


@pytest.fixture(scope="module")
def planted(spark, data_root):
    # The history's own label carries little signal, so the test plants one: a return
    # probability rising with the discount, higher in two departments, drawn from a hash
    # of the row id.
    rows = typed_history(spark, f"{data_root}/sf0.01").where(F.col("Returned").isNotNull())
    p = F.lit(0.05) + 3 * F.coalesce(F.col("DiscountPct"), F.lit(0.0)) \
        + F.when(F.lower(F.trim("ProductDepartment")).isin("womens", "mens"), 0.2).otherwise(0.0)
    u = F.conv(F.substring(F.md5(F.concat(F.lit("label:"), F.col("ID"))), 1, 8), 16, 10).cast("double") / 2 ** 32
    labelled = rows.withColumn("Returned", (u < p).cast("int"))
    feats = feat.feature_table(labelled)
    return splits.holdout_split(feats, 0.4, 42, HISTORY_COLUMNS).cache()


def _model(family: str, params: dict) -> dict:
    return {"Model": family, "Family": family, "Position": 1, "InComparison": True, "Parameters": json.dumps(params)}


def test_unseen_categories_encode_as_zeros(spark, planted):
    spec = MatrixSpec.fit(planted, ["ProductDepartment"], ["msrp"])
    # A department never seen in training, made up for the test.
    row = spark.createDataFrame([("x", "Home", 10.0)], "ID string, ProductDepartment string, msrp double")
    values = spec.transform(row, ["ID"]).first()["features"].toArray()
    assert len(values) == spec.size > 2 and not values[:-1].any() and values[-1] != 0
    with pytest.raises(ValueError):
        spec.transform(row.drop("msrp"), ["ID"])


def test_logistic_regression_reaches_the_minimiser(spark, small_dir):
    import numpy as np
    from pyspark.ml.functions import vector_to_array
    from restock.plans.modeling import logistic_regression_fit
    got = {r["term"]: r["coefficient"] for r in logistic_regression_fit(spark, small_dir).collect()}
    rows = feat.feature_table(typed_history(spark, small_dir)).where(F.col("Returned").isNotNull())
    cats = ["ProductDepartment", "ProductSize", "RepeatReturnFlag", "MultiItemOrder", "CustomerState"]
    conts = ["RecentReturnRate", "ProductReturnRate", "msrp", "PriceSensitivity", "CustomerAge"]
    spec = MatrixSpec.fit(rows, cats, conts)
    m = selection.fit_matrix(rows, spec).select("label", vector_to_array("features").alias("x")).toPandas()
    x = np.column_stack([np.vstack(m["x"].to_numpy()), np.ones(len(m))])
    y = np.where(m["label"].to_numpy() > 0.5, 1.0, -1.0)
    w = np.zeros(x.shape[1])
    penal = np.ones(x.shape[1])
    penal[-1] = 0.0  # the intercept is not penalised
    for _ in range(50):  # Newton's method on sum log(1 + exp(-y x.w)) + |w|^2 / 2
        z = y * (x @ w)
        s = 1.0 / (1.0 + np.exp(z))
        grad = -(x.T @ (y * s)) + penal * w
        hess = (x.T * (s * (1 - s))) @ x + np.diag(penal)
        w -= np.linalg.solve(hess, grad)
    names = [r["feature"] for r in spec.feature_names().orderBy("position").collect()]
    expected = dict(zip(names + ["intercept"], w, strict=True))
    for term, value in expected.items():
        assert got[term] == pytest.approx(value, rel=1e-4, abs=1e-6), term


def test_scores_are_computed_once_for_all_metrics(spark):
    """Made-up rows, scored by a function that counts them."""
    rows = spark.createDataFrame([(str(i), "ab"[i % 2], float(i), i % 2) for i in range(40)], "ID string, kind string, x double, Returned int")
    scored = spark.sparkContext.accumulator(0)

    def fitter(train, test, spec):
        def score(batches):
            for b in batches:
                scored.add(len(b))
                yield b
        return test.select("ID", (F.col("x") / 40).alias("probability"), "y").mapInArrow(score, "ID string, probability double, y int")

    table = selection.holdout_comparison(rows, rows, [_model("linear", {}) | {"Model": "m"}], ["kind"], ["x"], {"m": fitter})
    assert table.count() == 1 and scored.value == 40


def test_logistic_regression_visits_entries_only():
    """Made-up vectors of 1,000 features, with two entries, one and none."""
    import pyarrow as pa
    from restock.operators.logistic import _entries
    vectors = pa.array([{"indices": [3, 998], "values": [1.0, 2.0]}, {"indices": [7], "values": [3.0]}, {"indices": [], "values": []}],
                       pa.struct([("indices", pa.list_(pa.int32())), ("values", pa.list_(pa.float64()))]))
    at, x = _entries(vectors, 1001)
    assert at.tolist() == [[3, 7, 0], [998, 0, 0], [1000] * 3] and x.tolist() == [[1, 3, 0], [2, 0, 0], [1, 1, 1]]


def test_scaling_reads_stored_features(spark, small_dir):
    from restock.plans.encoders import standard_scaling
    assert "Window" not in standard_scaling(spark, small_dir)._jdf.queryExecution().toString()
