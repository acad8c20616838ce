"""Tail probabilities of the chi-square and Student t distributions.

Spark has no gamma or beta functions, so the p-values of the significance tests are
evaluated here, on the aggregated rows only (one row per tested feature), through
Arrow-batched pandas UDFs.  The statistics themselves are Spark aggregates.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Nodes u and weights of the exp-sinh rule: the integral of f over (0, inf) is the sum of
# weight * f(u).  It is exact to rounding for tails that fall like a power or faster.
_STEP = 1 / 32
_GRID = np.arange(-4.2, 4.2, _STEP)
_NODES = np.exp(np.pi / 2 * np.sinh(_GRID))
_WEIGHTS = _STEP * np.pi / 2 * np.cosh(_GRID) * _NODES


def chi2_sf(statistic: float | None, dof: float | None) -> float | None:
    """P(X >= statistic) for X chi-square with a whole number `dof` of degrees of freedom.

    Two more degrees of freedom add one term to the probability, starting from the
    complementary error function (odd) or from nothing (even).
    """
    if statistic is None or dof is None or math.isnan(statistic) or dof <= 0:
        return None
    if dof != int(dof):
        raise ValueError(f"degrees of freedom must be a whole number, not {dof}")
    if statistic <= 0:
        return 1.0
    half = statistic / 2
    if math.isinf(half):
        return 0.0
    odd = int(dof) % 2
    powers = np.arange(int(dof) // 2) + odd / 2
    terms = [math.exp(k * math.log(half) - half - math.lgamma(k + 1)) for k in powers]
    return min(1.0, math.fsum([math.erfc(math.sqrt(half)) if odd else 0.0, *terms]))


def _log_gamma_step(z: float) -> float:
    """log(Gamma(z + 1/2) / Gamma(z)), by its asymptotic series where the logarithms would cancel."""
    if z < 1000:
        return math.lgamma(z + 0.5) - math.lgamma(z)
    return 0.5 * math.log(z) - 1 / (8 * z) + 1 / (192 * z**3)


def t_two_sided(t: float | None, dof: float | None) -> float | None:
    """P(|T| >= |t|) for T Student t with `dof` degrees of freedom (real dof allowed).

    The density is integrated from |t| on, relative to its value there, so that very small
    probabilities and very large samples keep their precision.
    """
    if t is None or dof is None or math.isnan(t) or math.isnan(dof) or dof <= 0:
        return None
    if math.isinf(t):
        return 0.0
    start = abs(t)
    power = (dof + 1) / 2
    # (dof + u^2) / (dof + start^2) - 1 for u = start + node, without cancellation.
    growth = _NODES * (2 * start + _NODES) / (dof + start * start)
    tail = float(np.sum(_WEIGHTS * np.exp(-power * np.log1p(growth))))
    log_density = _log_gamma_step(dof / 2) - 0.5 * math.log(math.pi * dof) - power * math.log1p(start * start / dof)
    return min(1.0, 2 * tail * math.exp(log_density))


def _apply(fn, a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([fn(None if pd.isna(x) else float(x), None if pd.isna(y) else float(y))
                      for x, y in zip(a, b)], dtype="float64")


@F.pandas_udf(T.DoubleType())
def _chi2_sf_udf(statistic: pd.Series, dof: pd.Series) -> pd.Series:
    return _apply(chi2_sf, statistic, dof)


@F.pandas_udf(T.DoubleType())
def _t_two_sided_udf(t: pd.Series, dof: pd.Series) -> pd.Series:
    return _apply(t_two_sided, t, dof)


def chi2_p_value(statistic: Column, dof: Column) -> Column:
    """Column of upper-tail chi-square probabilities."""
    return _chi2_sf_udf(statistic.cast("double"), dof.cast("double"))


def t_p_value(t: Column, dof: Column) -> Column:
    """Column of two-sided Student t probabilities."""
    return _t_two_sided_udf(t.cast("double"), dof.cast("double"))
