"""L2-regularised logistic regression solved exactly by distributed Newton steps.

Objective: sum over rows of log(1 + exp(-y (w.x + b))) + |w|^2 / (2C), the intercept
unpenalised, with y in {-1, +1}.  Each Newton step needs the gradient and Hessian,
which are sums over rows: every task adds up its rows with NumPy, and Spark adds the
tasks' sums (`Summarizer.sum`), so only p^2 + p + 1 numbers reach the driver per step,
whatever the row count.  Only the entries of the sparse vectors are visited: a row with
ten of 300 features adds 66 products to the Hessian, not 45,000.  The p x p system is
solved on the driver.  A backtracking line search keeps every step a descent step, and
the sums at its end serve the next step; the objective is strictly convex, so the
minimiser is unique and the iteration converges to machine precision in a few
steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _entries(vectors: pa.StructArray, p: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and values of the rows' entries, a line for each entry of a row and the last one for the intercept.

    Positions ascend from line to line; rows with fewer entries have zeros.
    """
    indices = vectors.field("indices")
    sizes = np.diff(indices.offsets.to_numpy())
    rows = np.repeat(np.arange(len(vectors)), sizes)
    line = np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    at, x = np.zeros((sizes.max(initial=0) + 1, len(vectors)), np.int64), np.zeros((sizes.max(initial=0) + 1, len(vectors)))
    at[line, rows] = indices.flatten().to_numpy()
    x[line, rows] = vectors.field("values").flatten().to_numpy()
    at[-1], x[-1] = p - 1, 1.0
    return at, x


def _sums(matrix: DataFrame, w: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Loss, gradient and Hessian at `w`, without the penalty."""
    p = len(w)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loss, gradient, upper = 0.0, np.zeros(p), np.zeros(p * p)
        for batch in batches:
            at, x = _entries(batch["features"], p)
            y = np.where(batch["label"].to_numpy() > 0.5, 1.0, -1.0)
            z = y * (w[at] * x).sum(axis=0)
            loss += np.logaddexp(0.0, -z).sum()
            s = np.exp(-np.logaddexp(0.0, z))  # sigmoid(-z), stable
            gradient -= np.bincount(at.ravel(), (x * (y * s)).ravel(), p)
            curved = x * (s * (1.0 - s))
            for i in range(len(at)):
                upper += np.bincount((at[i] * p + at[i:]).ravel(), (curved[i] * x[i:]).ravel(), p * p)
        yield pa.RecordBatch.from_pydict({"v": [np.concatenate([[loss], gradient, upper])]})

    rows = matrix.select("features", F.col("label").cast("double").alias("label")).mapInArrow(partial, "v array<double>")
    total = rows.select(array_to_vector("v").alias("v")).agg(Summarizer.sum(F.col("v")).alias("s")).first()["s"]
    total = np.zeros(1 + p + p * p) if total is None else total.toArray()
    upper = total[p + 1:].reshape(p, p)
    return total[0], total[1:p + 1], upper + upper.T - np.diag(np.diag(upper))


class NotConvergedError(RuntimeError):
    """The solver ran out of steps before it met its tolerance."""


def fit_l2_logistic(matrix: DataFrame, n_features: int, c: float = 1.0, max_iter: int = 50,
                    tol: float = 1e-12) -> tuple[np.ndarray, float]:
    """(coefficients, intercept) minimising the objective above on an assembled matrix.

    `matrix` has a column `features` of sparse vectors and a `label` column (1 for a return).
    """
    p = n_features + 1
    penalty = np.full(p, 1.0 / c)
    penalty[-1] = 0.0
    w = np.zeros(p)

    def at(v: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        loss, gradient, hessian = _sums(matrix, v)
        return loss + 0.5 * float(np.sum(penalty * v * v)), gradient + penalty * v, hessian + np.diag(penalty)

    loss, gradient, hessian = at(w)
    for _ in range(max_iter):
        step = np.linalg.solve(hessian, gradient)
        descent = float(gradient @ step)
        t = 1.0
        while True:
            candidate = w - t * step
            found = at(candidate)
            if found[0] <= loss - 1e-4 * t * descent or t < 1e-10:
                break
            t /= 2.0
        w, (loss, gradient, hessian) = candidate, found
        if np.max(np.abs(t * step)) <= tol * (1.0 + np.max(np.abs(w))):
            return w[:-1], float(w[-1])
    raise NotConvergedError(f"no minimum within {max_iter} Newton steps")
