"""Candidate classifiers as estimators, the feature matrix they train on,
and the saved model bundle.

The catalog names seven candidates with settings written in the vocabulary of
single-machine libraries.  Each maps onto a distributed estimator:

* random_forest        -> `restock.operators.forest` (bootstrap samples, sqrt features per split)
* extra_trees          -> the same without bootstrap.  Split thresholds are chosen by
                          binned search, not at random, so this is a forest of
                          full-sample trees rather than randomised-threshold extra trees.
* gradient_boosting    -> `restock.operators.boosting` (shallow trees)
* deep_boosting        -> the same with deeper trees and a larger step; the minimum child
                          weight maps to a minimum number of rows
* binned_boosting      -> the same with up to 255 bins and a minimum leaf size; a leaf
                          budget of n leaves maps to a depth of ceil(log2(n))
* logistic_regression  -> LogisticRegression, L2 with regParam = 1 / (C * rows), unstandardised
* nearest_neighbours   -> no estimator, but an exact search (`restock.operators.neighbours`)

`min_samples_split` has no Spark equivalent and is rejected.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from restock.operators import encoding
from restock.operators.boosting import Boosting
from restock.operators.forest import Forest
from restock.sources.sinks import scratch_table

MAX_TREE_DEPTH = 30
DEFAULT_SEED = 7


class UnsupportedSetting(ValueError):
    """A model setting with no cluster equivalent."""


def _depth(v) -> int:
    if not 1 <= int(v) <= MAX_TREE_DEPTH:
        raise UnsupportedSetting(f"tree depth {v} is outside 1 to {MAX_TREE_DEPTH}")
    return int(v)


def estimator_for(family: str, model: str, params: dict, rows: int | None = None, seed: int = DEFAULT_SEED,
                  features_col: str = "features", label_col: str = "label"):
    """An estimator for one candidate and its settings (see the module notes)."""
    p = dict(params)
    if family == "forest":
        kw = {"trees": int(p.pop("n_estimators", 100)), "bootstrap": bool(p.pop("bootstrap", True)),
              "features": str(p.pop("max_features", "sqrt")), "depth": _depth(p.pop("max_depth", MAX_TREE_DEPTH)),
              "min_rows": int(p.pop("min_samples_leaf", 1)), "seed": seed}
        _reject(p)
        return Forest(**kw)
    if family == "boosting":
        kw = {"trees": int(p.pop("n_estimators", 100)), "rate": float(p.pop("learning_rate", 0.1)),
              "depth": _depth(p.pop("max_depth", 3)), "seed": seed}
        if "num_leaves" in p:
            kw["depth"] = _depth(math.ceil(math.log2(max(2, int(p.pop("num_leaves"))))))
        if "max_bins" in p:
            kw["bins"] = int(p.pop("max_bins"))
        for name in ("min_samples_leaf", "min_child_samples", "min_child_weight"):
            if name in p:
                kw["min_rows"] = max(1, int(float(p.pop(name))))
        if "subsample" in p:
            kw["rows"] = float(p.pop("subsample"))
        if "colsample_bytree" in p:
            kw["features"] = float(p.pop("colsample_bytree"))
        _reject(p)
        return Boosting(**kw)
    if family == "linear":
        c = float(p.pop("C", 1.0))
        _reject(p)
        reg = 1.0 / (c * max(1, rows or 1))
        return LogisticRegression(featuresCol=features_col, labelCol=label_col, regParam=reg, elasticNetParam=0.0, standardization=False,
                                  fitIntercept=True, maxIter=1000, tol=1e-12)
    raise UnsupportedSetting(f"model {model!r} of family {family!r} has no Spark ML estimator")


def _reject(rest: dict) -> None:
    if "min_samples_split" in rest:
        raise UnsupportedSetting("setting 'min_samples_split' has no cluster equivalent")
    unknown = [k for k in rest]
    if unknown:
        raise UnsupportedSetting(f"settings {unknown} have no cluster equivalent")


# ------------------------------------------------------------------ feature matrix

def sparse_vector(size: int, entries: Column) -> Column:
    """A Spark ML vector of `size` from an array of (index, value) structs with ascending indices.

    No built-in function makes a sparse vector, but the JSON reader can return one.
    """
    vector = F.struct(F.lit(0).alias("type"), F.lit(size).alias("size"), entries["index"].alias("indices"), entries["value"].alias("values"))
    return F.from_json(F.to_json(F.struct(vector.alias("v"))), StructType([StructField("v", VectorUDT())]))["v"]


class MatrixSpec:
    """Fitted encoder and scaler state, and the feature vectors it gives.

    `vocabulary` is a stored table with one row per category value (`encoding.onehot_vocabulary`), which is
    joined to the rows; `moment_rows` holds one row per continuous column.
    """

    def __init__(self, categorical: list[str], continuous: list[str], vocabulary: DataFrame, moment_rows: list):
        self.categorical = categorical
        self.continuous = continuous
        self.vocabulary = vocabulary
        self.moment_rows = moment_rows
        self.indicators = vocabulary.count()

    @classmethod
    def fit(cls, rows: DataFrame, categorical: list[str], continuous: list[str]) -> "MatrixSpec":
        vocabulary = scratch_table(encoding.onehot_vocabulary(rows, categorical))
        return cls(categorical, continuous, vocabulary, encoding.scaler_moments(rows, continuous).collect())

    @property
    def size(self) -> int:
        return self.indicators + len(self.continuous)

    def feature_names(self) -> DataFrame:
        """(position, feature): the name of each vector position from 0, indicators first, then the continuous columns."""
        scaled = self.vocabulary.sparkSession.createDataFrame(
            [(self.indicators + i, c) for i, c in enumerate(self.continuous)], "position int, feature string")
        return self.vocabulary.select((F.col("position") - 1).alias("position"), F.col("feature_name").alias("feature")).unionByName(scaled)

    def named(self, values: list[float]) -> DataFrame:
        """(feature, value) for one value per vector position."""
        table = self.vocabulary.sparkSession.createDataFrame([(i, float(v)) for i, v in enumerate(values)], "position int, value double")
        return self.feature_names().join(table, "position").select("feature", "value")

    def transform(self, df: DataFrame, keep: list[str]) -> DataFrame:
        """`keep` columns plus `features`: the indicators of the row's values and its scaled numbers, nulls as 0."""
        absent = [c for c in self.continuous if c not in df.columns]
        if absent:
            raise ValueError(f"continuous features missing from the input: {absent}")
        unfitted = set(self.continuous) - {r["column"] for r in self.moment_rows}
        if unfitted:
            raise ValueError(f"continuous features without fitted moments: {sorted(unfitted)}")
        needed = df.select(*dict.fromkeys([*keep, *self.categorical, *self.continuous]))
        rows = encoding.onehot_positions(needed, self.vocabulary, self.categorical, "_ones")
        ones = F.transform("_ones", lambda p: F.struct((p - 1).alias("index"), F.lit(1.0).alias("value")))
        scaled = [F.struct(F.lit(self.indicators + i).alias("index"), F.coalesce(x, F.lit(0.0)).alias("value"))
                  for i, x in enumerate(encoding.scaled_columns(self.moment_rows, self.continuous))]
        entries = F.filter(F.concat(ones, F.array(*scaled)), lambda e: e["value"] != 0) if scaled else ones
        return rows.select(*keep, sparse_vector(self.size, entries).alias("features"))


def probability_of_return(scored: DataFrame, column: str = "probability") -> DataFrame:
    """Replace a probability vector by the class-1 probability and add `Returned`."""
    vector = isinstance(scored.schema[column].dataType, VectorUDT)
    p = vector_to_array(F.col(column)).getItem(1) if vector else F.col(column)
    return scored.withColumn("probability", p).withColumn("Returned", (F.col("probability") > 0.5).cast("int"))
