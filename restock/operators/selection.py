"""Model comparison, cross-validation and random search over the candidate classifiers.

A model for use is a distributed fit on all of its rows.  Comparisons over folds
and settings need hundreds of fits; their tree ensembles are fitted in one job
(`restock.operators.ensembles`).  Metrics for all (model, fold) pairs are aggregated
in one grouped pass.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from restock.operators import metrics
from restock.operators.ensembles import cross_validated_scores
from restock.operators.models import MatrixSpec, estimator_for, probability_of_return
from restock.sources.sinks import scratch_table

DEFAULT_PARALLELISM = 16


def fit_matrix(train: DataFrame, spec: MatrixSpec, label: str = "Returned") -> DataFrame:
    """The assembled training matrix: features vector and a double `label`."""
    return spec.transform(train, ["ID", label]).select("ID", F.col(label).cast("double").alias("label"), "features")


def fit_model(matrix: DataFrame, model: dict, rows: int | None = None, overrides: dict | None = None,
              seed: int = 7):
    """Fit one catalog candidate (with optional setting overrides) on an assembled matrix."""
    params = dict(json.loads(model["Parameters"]))
    params.update(overrides or {})
    est = estimator_for(model["Family"], model["Model"], params, rows=rows, seed=seed)
    return est.fit(matrix)


def score(fitted, spec: MatrixSpec, rows: DataFrame, keep: list[str]) -> DataFrame:
    """keep columns + probability (of a return) + Returned (predicted class)."""
    scored = probability_of_return(fitted.transform(spec.transform(rows, keep)))
    return scored.select(*[c for c in keep if c != "Returned"], "probability", "Returned")


def settings_of_model(model: dict, changed: dict | None = None) -> tuple[str, str, dict]:
    """Name, family and settings of a catalog model, with some settings replaced."""
    return model["Model"], model["Family"], {**json.loads(model["Parameters"]), **(changed or {})}


def metric_table(scored: DataFrame, by: list[str]) -> DataFrame:
    """RocAuc, Accuracy, Precision, Recall, F1 and Brier per group of rows with `probability` and `y`."""
    auc = metrics.roc_auc(scored, "probability", "y", by=by).select(*by, F.col("auc").alias("RocAuc"))
    cls = metrics.classification_metrics(scored, "probability", "y", by=by).select(
        *by, F.col("accuracy").alias("Accuracy"), F.col("precision").alias("Precision"),
        F.col("recall").alias("Recall"), F.col("f1").alias("F1"))
    brier = metrics.brier_score(scored, "probability", "y", by=by).select(*by, F.col("brier").alias("Brier"))
    return auc.join(cls, by).join(brier, by)


def holdout_comparison(train: DataFrame, test: DataFrame, models: list[dict], categorical: list[str],
                       continuous: list[str], fitters: dict | None = None,
                       parallelism: int = DEFAULT_PARALLELISM) -> DataFrame:
    """Fit every model on `train` and report RocAuc, Accuracy, Precision, Recall, F1, Best on `test`.

    `fitters` maps a model name to a function (train_rows, test_rows, spec) ->
    scored test rows (ID, probability, y) for candidates outside Spark ML's
    estimators, such as nearest neighbours.
    """
    spec = MatrixSpec.fit(train, categorical, continuous)
    train_m = fit_matrix(train, spec).persist(StorageLevel.MEMORY_AND_DISK)
    n = train_m.count()
    test_rows = test.withColumn("y", F.col("Returned"))

    def run(model):
        if fitters and model["Model"] in fitters:
            out = fitters[model["Model"]](train, test_rows, spec)
        else:
            fitted = fit_model(train_m, model, rows=n)
            out = score(fitted, spec, test_rows, ["ID", "y"])
        return out.select(F.lit(model["Model"]).alias("Model"), "probability", "y")

    with ThreadPoolExecutor(max(1, parallelism)) as pool:
        scored = list(pool.map(run, models))
    # Stored, since each metric reads the scores, some of which take a search among all rows.
    union = scratch_table(reduce(DataFrame.unionByName, scored))
    table = metric_table(union, ["Model"]).drop("Brier")
    positions = train.sparkSession.createDataFrame([(m["Model"], m["Position"]) for m in models],
                                                   "Model string, Position int")
    out = _mark_best(table.join(F.broadcast(positions), "Model"), "Best").drop("Position")
    result = out.select("Model", "RocAuc", "Accuracy", "Precision", "Recall", "F1", "Best")
    result = result.cache()
    result.count()
    train_m.unpersist()
    return result


def _mark_best(table: DataFrame, flag: str) -> DataFrame:
    """flag = 1 on the row with the highest RocAuc, smaller Position winning ties; the table is tiny."""
    order = Window.orderBy(F.desc_nulls_last("RocAuc"), F.asc("Position"))
    return table.withColumn(flag, (F.row_number().over(order) == 1).cast("int"))


def cross_validate(rows: DataFrame, candidates: list[tuple[dict, dict]], categorical: list[str], continuous: list[str],
                   folds: int, fold_col: str = "fold") -> DataFrame:
    """Mean over folds of RocAuc, Accuracy, Precision, Recall, F1 and Brier per candidate: candidate, metrics.

    A candidate is a catalog model with the settings that replace the catalog's; `candidate`
    is its place in the list.  Tree ensembles are fitted all at once
    (`restock.operators.ensembles`), other models one after the other.  Encoders and
    scalers see a fold's training rows only; every held-out row is scored.
    """
    named = [settings_of_model(*c) for c in candidates]
    trees = [i for i, (_, family, _) in enumerate(named) if family in ("forest", "boosting")]
    parts = []
    if trees:
        scored = cross_validated_scores(rows, [named[i] for i in trees], categorical, continuous, range(folds), fold_col)
        parts.append(scored.withColumn("candidate", F.element_at(F.array(*map(F.lit, trees)), F.col("candidate") + 1)))
    for i, (model, changed) in enumerate(candidates):
        for fold in range(folds) if i not in trees else ():
            train, held = rows.where(F.col(fold_col) != fold), rows.where(F.col(fold_col) == fold).withColumn("y", F.col("Returned"))
            spec = MatrixSpec.fit(train, categorical, continuous)
            matrix = fit_matrix(train, spec).persist(StorageLevel.MEMORY_AND_DISK)
            fitted = fit_model(matrix, model, rows=matrix.count(), overrides=changed)
            matrix.unpersist()
            parts.append(score(fitted, spec, held, ["y"]).select(F.lit(i).alias("candidate"), F.lit(fold).alias("fold"), "probability", "y"))
    scored = scratch_table(reduce(DataFrame.unionByName, parts))
    per_fold = metric_table(scored, ["candidate", "fold"])
    return per_fold.groupBy("candidate").agg(*(F.avg(c).alias(c) for c in ("RocAuc", "Accuracy", "Precision", "Recall", "F1", "Brier")))
