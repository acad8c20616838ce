"""Toxicity scores from a sparse linear model over hashed words, word pairs and skip pairs."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from restock.llm.wordhash import U64, mix, word_hashes

FEATURE_BITS = 20
#: At most about this many labelled documents are used for training, drawn by a hash of
#: their id.  More change the weights very little, and one task can learn from them all.
TRAINING_DOCUMENTS = 20_000
#: Texts are hashed in groups of this many.
_GROUP = 200


class Weights(NamedTuple):
    """The non-zero weights, at most 2**FEATURE_BITS of them (12 MB), and the bias."""

    index: np.ndarray
    value: np.ndarray
    bias: float


def text_features(texts: list[str | None], known: np.ndarray | None = None) -> Iterator[np.ndarray]:
    """Distinct feature numbers of each text: words, neighbours, and words two apart.

    With `known`, a flag for each feature number, only features that are set there.

    A-Z are lower-cased and punctuation at a word's end or start belongs to the word.
    """
    for begin in range(0, len(texts), _GROUP):
        group = [(t or "").encode().lower() for t in texts[begin : begin + _GROUP]]
        words, bounds = word_hashes(group)
        for start, end in zip(bounds[:-1], bounds[1:], strict=True):
            w = words[start:end]
            pairs = mix(w[:-1] * U64(3) + w[1:])
            skips = mix(w[:-2] * U64(5) + w[2:])
            features = (np.concatenate([w, pairs, skips]) >> U64(64 - FEATURE_BITS)).astype(np.int64)
            features = np.sort(features if known is None else features[known[features]])
            yield features[np.diff(features, prepend=-1) > 0]


def _sigmoid(x: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(x, -35.0, 35.0))))


def ftrl_proximal(features: list[np.ndarray], labels: np.ndarray, epochs: int = 2, alpha: float = 1.0,
                  beta: float = 1.0, l1: float = 6.0, l2: float = 1.0) -> Weights:
    """Logistic regression by follow-the-regularised-leader with per-coordinate rates.

    A coordinate's weight stays exactly 0 until its summed gradients exceed `l1`, so the
    result is sparse.  The bias is a coordinate without L1 penalty.  Toxic texts are rare,
    so each counts more: by the square root of how much rarer they are.
    """
    positives = max(1.0, float(labels.sum()))
    importance = np.where(labels > 0, np.sqrt(max(1.0, (len(labels) - positives) / positives)), 1.0)
    size = (1 << FEATURE_BITS) + 1
    z, n = np.zeros(size), np.zeros(size)
    penalty = np.full(size, l1)
    penalty[-1] = 0.0

    def weights(at: np.ndarray) -> np.ndarray:
        pull = np.maximum(np.abs(z[at]) - penalty[at], 0.0) * np.sign(z[at])
        return -pull / ((beta + np.sqrt(n[at])) / alpha + l2)

    order = np.random.Generator(np.random.PCG64(11))
    for _ in range(epochs):
        for i in order.permutation(len(features)):
            at = np.append(features[i], size - 1)
            w = weights(at)
            gradient = (_sigmoid(w.sum()) - labels[i]) * importance[i]
            rate = (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / alpha
            z[at] += gradient - rate * w
            n[at] += gradient**2
    final = weights(np.arange(size))
    used = np.flatnonzero(final[:-1])
    return Weights(used, final[used], float(final[-1]))


def train_toxicity(labelled: DataFrame) -> Weights:
    """Learn from `text` and `toxic` (0 or 1) of labelled documents; rows without a label are left out.

    Training is sequential by nature, so it uses a bounded draw of TRAINING_DOCUMENTS rows
    (by a hash of doc_id, the same on every run) in one task, which returns the non-zero
    weights only.  Without any labelled row all weights are 0, and every text scores 0.5.
    """
    rows = labelled.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", "text", "toxic")
    share = min(1.0, TRAINING_DOCUMENTS / max(1, rows.count()))
    drawn = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, features, labels = [], [], []
        for batch in batches:
            ids += batch["doc_id"].to_pylist()
            features += text_features(batch["text"].to_pylist())
            labels += batch["toxic"].to_pylist()
        order = np.argsort(np.array(ids), kind="stable")
        found = ftrl_proximal([features[i] for i in order], np.array(labels, dtype=float)[order])
        index, value = np.append(found.index, -1), np.append(found.value, found.bias)
        yield pa.RecordBatch.from_arrays([pa.array(index), pa.array(value)], ["index", "value"])

    table = drawn.repartition(1).mapInArrow(learn, "index long, value double").toPandas()
    bias = table["index"] == -1
    return Weights(table["index"][~bias].to_numpy(), table["value"][~bias].to_numpy(), float(table["value"][bias].sum()))


def toxicity_score(text: Column, weights: Weights) -> Column:
    """Probability from 0 to 1 that a text is toxic; a null or empty text gets the bias alone."""
    @F.pandas_udf("double")
    def score(texts):
        import pandas as pd

        dense = np.zeros(1 << FEATURE_BITS)
        dense[weights.index] = weights.value
        scores = [_sigmoid(dense[f].sum() + weights.bias) for f in text_features(texts.tolist(), dense != 0)]
        return pd.Series(scores, dtype=float)

    return score(text)
