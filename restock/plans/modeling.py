"""Model queries: splits, search-space checks, candidate fits and comparisons."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restock.operators import features as feat
from restock.operators import search, selection, splits
from restock.operators.ensembles import cross_validated_scores
from restock.operators.logistic import fit_l2_logistic
from restock.operators.models import MatrixSpec
from restock.operators.neighbours import neighbour_scores
from restock.plans.encoders import feature_roles
from restock.sources.sinks import scratch_table
from restock.sources.tables import read_table
from restock.sources.typed import HISTORY_COLUMNS, ITEM_COLUMNS, typed_history

HOLDOUT_SEED = 42
HOLDOUT_TEST_SHARE = 0.4
FOLD_SEED = 50


def model_catalog(spark: SparkSession, data_dir: str) -> list[dict]:
    """Catalog rows as dicts, in Position order (a handful of rows)."""
    return [r.asDict() for r in read_table(spark, data_dir, "model_catalog").orderBy("Position").collect()]


def labelled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature-table rows (computed over the whole history) whose label is known."""
    return feat.feature_table(typed_history(spark, data_dir)).where(F.col("Returned").isNotNull())


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 60 / 40 train / test side of each labelled history row, by row content without the label."""
    rows = typed_history(spark, data_dir).where(F.col("Returned").isNotNull())
    return splits.holdout_split(rows, HOLDOUT_TEST_SHARE, HOLDOUT_SEED, ITEM_COLUMNS).select("ID", "side")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shuffled stratified folds (seed 50) of the labelled history rows."""
    rows = typed_history(spark, data_dir).where(F.col("Returned").isNotNull())
    return splits.stratified_folds(rows, "Returned", 8, FOLD_SEED, HISTORY_COLUMNS).select("ID", "Returned", "fold")


def search_space_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search-space entries that cannot be searched, with the reason."""
    return search.validate_search_space(read_table(spark, data_dir, "search_space"),
                                        read_table(spark, data_dir, "model_catalog"))


def _holdout_sides(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    # Stored, since the encoder, the scaler, the fit and the scoring each read the features.
    rows = scratch_table(splits.holdout_split(labelled_features(spark, data_dir), HOLDOUT_TEST_SHARE, HOLDOUT_SEED,
                                              ITEM_COLUMNS))
    return rows.where(F.col("side") == "train"), rows.where(F.col("side") == "test")


def candidate_fit(spark: SparkSession, data_dir: str, model_name: str) -> DataFrame:
    """Fit one catalog candidate on the holdout train side; score the test side.

    Returns ID, probability (of a return), Returned (1 when probability > 0.5).
    """
    roles = feature_roles(spark, data_dir)
    model = {m["Model"]: m for m in model_catalog(spark, data_dir)}[model_name]
    train, test = _holdout_sides(spark, data_dir)
    spec = MatrixSpec.fit(train, roles["categorical"], roles["continuous"])
    matrix = selection.fit_matrix(train, spec).cache()
    fitted = selection.fit_model(matrix, model, rows=matrix.count())
    matrix.unpersist()
    return selection.score(fitted, spec, test, ["ID"])


def random_forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest (bootstrap samples, square-root share of features per split)."""
    return candidate_fit(spark, data_dir, "random_forest")


def gradient_boosting_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient boosting: 100 rounds of depth-3 trees at learning rate 0.1."""
    return candidate_fit(spark, data_dir, "gradient_boosting")


def extra_trees_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest grown without bootstrap samples (binned, not randomised, split thresholds)."""
    return candidate_fit(spark, data_dir, "extra_trees")


def deep_boosting_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosting with depth-6 trees at learning rate 0.3."""
    return candidate_fit(spark, data_dir, "deep_boosting")


def binned_boosting_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosting with up to 255 bins per feature, depth 5 and at least 20 rows per leaf."""
    return candidate_fit(spark, data_dir, "binned_boosting")


def logistic_regression_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2 logistic regression with C = 1 on all labelled rows: one coefficient per feature and the intercept.

    Minimises sum(log(1 + exp(-y (w.x + b)))) + |w|^2 / 2 exactly, by distributed
    Newton steps (see `restock.operators.logistic`).
    """
    roles = feature_roles(spark, data_dir)
    # Stored, since the encoder, the scaler and the matrix each read the features.
    rows = scratch_table(labelled_features(spark, data_dir).select("ID", "Returned", *roles["categorical"], *roles["continuous"]))
    spec = MatrixSpec.fit(rows, roles["categorical"], roles["continuous"])
    matrix = selection.fit_matrix(rows, spec).cache()
    coefficients, intercept = fit_l2_logistic(matrix, spec.size, c=1.0)
    matrix.unpersist()
    terms = spec.named(coefficients).toDF("term", "coefficient")
    return terms.unionByName(spark.createDataFrame([("intercept", intercept)], "term string, coefficient double"))


def holdout_model_comparison(spark: SparkSession, data_dir: str, parallelism: int = 16) -> DataFrame:
    """All catalog models, fitted on the holdout train side and compared on the test side.

    Tree ensembles are fitted as in a search (`restock.operators.ensembles`): one fit is a few tasks, on at most `FIT_ROWS` rows.
    """
    roles = feature_roles(spark, data_dir)
    models = model_catalog(spark, data_dir)
    train, test = _holdout_sides(spark, data_dir)

    def neighbours(model: dict):
        k = json.loads(model["Parameters"])["n_neighbors"]
        return lambda known, rows, spec: neighbour_scores(known, rows, spec.categorical, spec.continuous, spec.moment_rows, k, ["ID", "y"])

    def trees(model: dict):
        return lambda known, rows, spec: cross_validated_scores(
            known.withColumn("fold", F.lit(0)).unionByName(rows.drop("y").withColumn("fold", F.lit(1))),
            [selection.settings_of_model(model)], spec.categorical, spec.continuous, [1])

    kinds = {"neighbours": neighbours, "forest": trees, "boosting": trees}
    fitters = {m["Model"]: kinds[m["Family"]](m) for m in models if m["Family"] in kinds}
    return selection.holdout_comparison(train, test, models, roles["categorical"], roles["continuous"], fitters,
                                        parallelism=parallelism)


def point_in_time_model_quality(spark: SparkSession, data_dir: str, model_name: str = "gradient_boosting",
                                parallelism: int = 2) -> DataFrame:
    """Holdout metrics of one candidate trained on as-trained and on point-in-time features.

    The as-trained label features include each row's own label, which inflates the
    holdout AUC; the point-in-time features use strictly earlier days only.  Both
    forms use the same seeded holdout split and the same model settings; one row
    per form: form, RocAuc, Accuracy, Precision, Recall, F1.
    """
    roles = feature_roles(spark, data_dir)
    model = {m["Model"]: m for m in model_catalog(spark, data_dir)}[model_name]
    history = typed_history(spark, data_dir)
    parts = []
    for form, pit in (("as_trained", False), ("point_in_time", True)):
        rows = feat.feature_table(history, point_in_time=pit).where(F.col("Returned").isNotNull())
        rows = scratch_table(splits.holdout_split(rows, HOLDOUT_TEST_SHARE, HOLDOUT_SEED, ITEM_COLUMNS))
        table = selection.holdout_comparison(
            rows.where(F.col("side") == "train"), rows.where(F.col("side") == "test"),
            [{**model, "Model": form}], roles["categorical"], roles["continuous"], parallelism=parallelism)
        parts.append(table.select(F.col("Model").alias("form"), "RocAuc", "Accuracy", "Precision", "Recall", "F1"))
    return parts[0].unionByName(parts[1])
