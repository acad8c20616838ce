"""The training job and its parts: matrix export, comparison, random search, refit.

`training_run` writes, under this input's `training` folder in the work folder:

* ``customer_return_lookup``, ``department_return_lookup`` - trained lookups
* ``folded_features``   - labelled feature rows with their fold numbers (cuts lineage:
                          every fit reads this table instead of recomputing features)
* ``training_matrix``   - ID, label and the feature vector of every labelled row, as
                          the trained encoder and scaler produce them, plus
                          ``feature_names`` giving each vector position its name
* ``comparison-<folds>`` - cross-validated metrics per candidate
* ``search-<trials>-<folds>-<seed>`` - ``best_model``, the tuned winner's row, and
                          ``bundle``, the refitted, reloadable model bundle
"""

from __future__ import annotations

import hashlib
import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restock.operators import features as feat
from restock.operators import lookups, search, selection, splits
from restock.operators.models import MatrixSpec
from restock.plans.bundle import fit_bundle
from restock.plans.encoders import feature_roles
from restock.plans.modeling import FOLD_SEED, model_catalog
from restock.sources.sinks import output_dir, write_table
from restock.sources.tables import read_table, table_path
from restock.sources.typed import typed_history

COMPARISON_FOLDS = 8
SEARCH_TRIALS = 50
SEARCH_FOLDS = 5
SEARCH_SEED = 42
FAMILY_TRIALS = 100
FAMILY_FOLDS = 3
METRICS = ["RocAuc", "Accuracy", "Precision", "Recall", "F1", "Brier"]


def _fingerprint(spark: SparkSession, data_dir: str) -> str:
    """Digest of the names, sizes and times of the files training reads."""
    jvm = spark.sparkContext._jvm
    digest = hashlib.sha256()
    for table in ("purchase_history", "model_catalog", "search_space", "feature_roles"):
        path = jvm.org.apache.hadoop.fs.Path(table_path(data_dir, table))
        files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(path, True)
        found = []
        while files.hasNext():
            status = files.next()
            found.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
        digest.update(repr(sorted(found)).encode())
    return digest.hexdigest()[:16]


def training_dir(spark: SparkSession, data_dir: str) -> str:
    """Folder of all training outputs; changed input files lead to a new one, never to old results."""
    return output_dir(spark, data_dir, f"training-{_fingerprint(spark, data_dir)}")


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.exists(jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS"))


def folded_features(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Labelled feature rows with `fold` (8 folds) and `fold5` (5 folds), written once and read back."""
    out = out or training_dir(spark, data_dir)
    path = f"{out}/folded_features"
    if not _path_exists(spark, path):
        rows = feat.feature_table(typed_history(spark, data_dir)).where(F.col("Returned").isNotNull())
        folded = splits.stratified_folds(rows, "Returned", COMPARISON_FOLDS, FOLD_SEED,
                                         extra_folds={"fold5": SEARCH_FOLDS, "fold3": FAMILY_FOLDS})
        write_table(folded, path)
    return spark.read.parquet(path)


def training_matrix_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """ID, label and feature vector of every labelled row, with encoder and scaler fitted on them.

    Also writes the matrix and a (position, feature) names table to the training folder.
    """
    out = training_dir(spark, data_dir)
    roles = feature_roles(spark, data_dir)
    rows = folded_features(spark, data_dir, out)
    spec = MatrixSpec.fit(rows, roles["categorical"], roles["continuous"])
    matrix = selection.fit_matrix(rows, spec).withColumnRenamed("label", "Returned")
    write_table(matrix, f"{out}/training_matrix")
    write_table(spec.feature_names(), f"{out}/feature_names")
    return spark.read.parquet(f"{out}/training_matrix")


def compare_models(spark: SparkSession, data_dir: str, folds: int = COMPARISON_FOLDS, reuse: bool = True) -> DataFrame:
    """Cross-validated metrics of the compared catalog models, with the chosen one flagged.

    With `reuse`, the table that an earlier run wrote for the same input and folds is returned.
    """
    out = training_dir(spark, data_dir)
    path = f"{out}/comparison-{folds}"
    if reuse and _path_exists(spark, path):
        return spark.read.parquet(path)
    roles = feature_roles(spark, data_dir)
    models = [m for m in model_catalog(spark, data_dir) if m["InComparison"]]
    rows = folded_features(spark, data_dir, out)
    fold_col = "fold" if folds == COMPARISON_FOLDS else f"fold{folds}"
    cv = selection.cross_validate(rows, [(m, {}) for m in models], roles["categorical"], roles["continuous"], folds, fold_col)
    names = spark.createDataFrame([(i, m["Model"], m["Position"]) for i, m in enumerate(models)],
                                  "candidate int, Model string, Position int")
    table = cv.join(F.broadcast(names), "candidate")
    table = selection._mark_best(table, "Chosen").select("Model", *METRICS, "Chosen")
    write_table(table, path, 1)
    return spark.read.parquet(path)


def _search_entries(spark: SparkSession, data_dir: str, model: str) -> list[dict]:
    problems = search.validate_search_space(read_table(spark, data_dir, "search_space"),
                                            read_table(spark, data_dir, "model_catalog"))
    bad = problems.where(F.col("Model") == model).collect()
    if bad:
        detail = ", ".join(f"{r['Param']} ({r['reason']})" for r in bad)
        raise search.InvalidSearchSpace(f"search space of model {model!r} cannot be searched: {detail}")
    space = read_table(spark, data_dir, "search_space").where(F.col("Model") == model).dropDuplicates(["Param"])
    return [r.asDict() for r in space.collect()]


def _best_trial(rows: DataFrame, model: dict, entries: list[dict], trials: int, folds: int, seed: int, roles: dict) -> tuple[dict, dict]:
    """Settings and mean metrics of the trial with the highest RocAuc, the earliest on ties."""
    drawn = search.draw_trials(entries, trials, seed)
    cv = selection.cross_validate(rows, [(model, settings) for settings in drawn], roles["categorical"], roles["continuous"], folds,
                                  "fold" if folds == COMPARISON_FOLDS else f"fold{folds}")
    best = cv.orderBy(F.desc_nulls_last("RocAuc"), F.asc("candidate")).first()
    return drawn[best["candidate"]], best.asDict()


def search_dir(out: str, trials: int = SEARCH_TRIALS, folds: int = SEARCH_FOLDS, seed: int = SEARCH_SEED) -> str:
    """Folder of a search's best row and bundle, one for each budget and seed."""
    return f"{out}/search-{trials}-{folds}-{seed}"


def random_search_tuning(spark: SparkSession, data_dir: str, trials: int = SEARCH_TRIALS,
                         folds: int = SEARCH_FOLDS, seed: int = SEARCH_SEED, reuse: bool = True) -> DataFrame:
    """Random search on the chosen model; the best trial is refitted on all labelled rows and saved.

    Returns one row: Model, RocAuc, Brier, Parameters (sorted-key JSON of the drawn settings).
    All trials and folds are fitted in one job.  With `reuse`, a completed earlier search of the
    same input, trials, folds and seed is returned as it is.
    """
    out = training_dir(spark, data_dir)
    found = search_dir(out, trials, folds, seed)
    if reuse and _path_exists(spark, f"{found}/best_model"):
        return spark.read.parquet(f"{found}/best_model")
    roles = feature_roles(spark, data_dir)
    chosen = compare_models(spark, data_dir).where(F.col("Chosen") == 1).first()["Model"]
    model = {m["Model"]: m for m in model_catalog(spark, data_dir)}[chosen]
    entries = _search_entries(spark, data_dir, chosen)
    rows = folded_features(spark, data_dir, out)
    settings, best = _best_trial(rows, model, entries, trials, folds, seed, roles)
    fit_bundle(typed_history(spark, data_dir), rows, model, settings, roles["categorical"], roles["continuous"]).save(f"{found}/bundle")
    best_row = spark.createDataFrame([(chosen, float(best["RocAuc"]), float(best["Brier"]), search.settings_json(settings))],
                                     "Model string, RocAuc double, Brier double, Parameters string")
    write_table(best_row, f"{found}/best_model", 1)  # last, so that it marks the search complete
    return spark.read.parquet(f"{found}/best_model")


def cross_family_search(spark: SparkSession, data_dir: str, trials: int = FAMILY_TRIALS, folds: int = FAMILY_FOLDS,
                        seed: int = SEARCH_SEED) -> DataFrame:
    """Random search in every compared family with a valid space; the overall best is refitted and saved.

    Each family's result is written when it is done, so a search that was stopped goes on with the next family.
    """
    out = f"{search_dir(training_dir(spark, data_dir), trials, folds, seed)}-families"
    roles = feature_roles(spark, data_dir)
    problems = {r["Model"] for r in search.validate_search_space(
        read_table(spark, data_dir, "search_space"), read_table(spark, data_dir, "model_catalog")).collect()}
    models = {m["Model"]: m for m in model_catalog(spark, data_dir) if m["InComparison"] and m["Model"] not in problems}
    rows = folded_features(spark, data_dir)
    tables = []
    for name, m in models.items():
        path = f"{out}/{name}"
        if not _path_exists(spark, path):
            settings, best = _best_trial(rows, m, _search_entries(spark, data_dir, name), trials, folds, seed, roles)
            write_table(spark.createDataFrame([(name, m["Position"], float(best["RocAuc"]), search.settings_json(settings))],
                                              "Model string, Position int, RocAuc double, Parameters string"), path, 1)
        tables.append(spark.read.parquet(path))
    if not tables:
        return spark.createDataFrame([], "Model string, RocAuc double, Parameters string, Overall int")
    table = selection._mark_best(reduce(DataFrame.unionByName, tables), "Overall").drop("Position")
    best = table.where("Overall = 1").first()
    fit_bundle(typed_history(spark, data_dir), rows, models[best["Model"]], json.loads(best["Parameters"]), roles["categorical"],
               roles["continuous"]).save(f"{out}/bundle")
    write_table(table, f"{out}/summary", 1)
    return spark.read.parquet(f"{out}/summary")


def training_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the return classifier end to end and return the cross-validated comparison table."""
    out = training_dir(spark, data_dir)
    history = typed_history(spark, data_dir)
    write_table(lookups.customer_return_lookup(history), f"{out}/customer_return_lookup")
    write_table(lookups.department_return_lookup(history), f"{out}/department_return_lookup", 1)
    training_matrix_export(spark, data_dir)
    comparison = compare_models(spark, data_dir)
    random_search_tuning(spark, data_dir)
    return comparison
