"""Student's t tail probabilities and quantiles for already aggregated rows.

Regression and correlation summaries are reduced to a handful of sums in the
JVM; only the final t-distribution step runs here, on one row per model.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.functions.text import _c


def _betacf(a: float, b: float, x: float) -> float:
    """Continued fraction for the regularised incomplete beta function."""
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 400):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return h


def betainc(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta ``I_x(a, b)``."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    ln_front = (math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                + a * math.log(x) + b * math.log1p(-x))
    front = math.exp(ln_front)
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _betacf(a, b, x) / a
    return 1.0 - front * _betacf(b, a, 1.0 - x) / b


def t_two_sided_p(t: float | None, df: float | None) -> float | None:
    """``P(|T| >= |t|)`` for Student's t with ``df`` degrees of freedom."""
    if t is None or df is None or df <= 0 or math.isnan(t) or math.isnan(df):
        return None
    if math.isinf(t):
        return 0.0
    return betainc(df / 2.0, 0.5, df / (df + t * t))


def t_cdf(t: float, df: float) -> float:
    p = 0.5 * t_two_sided_p(t, df)
    return 1.0 - p if t > 0 else p


def t_quantile(q: float | None, df: float | None) -> float | None:
    """Inverse CDF of Student's t by bisection (monotone, 200 halvings)."""
    if q is None or df is None or df <= 0 or not (0.0 < q < 1.0):
        return None
    lo, hi = -1e3, 1e3
    for _ in range(200):
        mid = 0.5 * (lo + hi)
        if t_cdf(mid, df) < q:
            lo = mid
        else:
            hi = mid
    return 0.5 * (lo + hi)


def _none(x):
    return None if x is None or (isinstance(x, float) and math.isnan(x)) else float(x)


@F.pandas_udf(T.DoubleType())
def _p_udf(t: pd.Series, df: pd.Series) -> pd.Series:
    return pd.Series([t_two_sided_p(_none(a), _none(b)) for a, b in zip(t, df)], dtype="float64")


@F.pandas_udf(T.DoubleType())
def _q_udf(q: pd.Series, df: pd.Series) -> pd.Series:
    return pd.Series([t_quantile(_none(a), _none(b)) for a, b in zip(q, df)], dtype="float64")


def t_p_value(t, df) -> Column:
    """Two-sided p value column for a t statistic."""
    return _p_udf(_c(t).cast("double"), _c(df).cast("double"))


def t_critical(q, df) -> Column:
    """Quantile column of Student's t (for example ``q = 0.975``)."""
    qc = F.lit(float(q)) if isinstance(q, (int, float)) else _c(q)
    return _q_udf(qc.cast("double"), _c(df).cast("double"))


def _ship_by_value() -> None:
    """Pickle this module's UDF code by value, so executors need no install of
    the package to run it (the helpers are small and self-contained)."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
