"""Logistic regression on counted cells.

Rows with equal predictors say the same about the coefficients, so they are
counted where they lie, and only the distinct combinations of predictors reach
the fit. Use it for predictors with few combinations, such as flags and
measures of an area; its task holds one row per combination.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Newton steps after which a fit that still moves is given up. From a start at
#: zero each step gains about one in log odds, so this reaches odds of 1 to 10^12.
MAX_STEPS = 30


def maximum_likelihood(x: np.ndarray, trials: np.ndarray, hits: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Coefficients and standard errors, or None without a unique finite maximum.

    Where some combination of predictors separates hits from misses, every full
    Newton step moves the log odds of a row by one or more. Steps that
    shrink to nothing therefore prove that the maximum exists.
    """
    if np.linalg.matrix_rank(x) < x.shape[1]:
        return None

    def likelihood(at: np.ndarray) -> float:
        odds = x @ at
        return -(hits @ np.logaddexp(0, -odds) + (trials - hits) @ np.logaddexp(0, odds))

    found = np.zeros(x.shape[1])
    for _ in range(MAX_STEPS):
        odds = x @ found
        hit, miss = np.exp(-np.logaddexp(0, -odds)), np.exp(-np.logaddexp(0, odds))
        information = x.T @ (x * (trials * hit * miss)[:, None])
        try:
            step = np.linalg.solve(information, x.T @ (hits * miss - (trials - hits) * hit))
            if np.abs(x @ step).max() < 1e-9:
                return found + step, np.sqrt(np.diag(np.linalg.inv(information)))
        except np.linalg.LinAlgError:
            return None
        before = likelihood(found)
        while likelihood(found + step) < before - 1e-12 * abs(before):
            step = step / 2
        found = found + step
    return None


def _terms(predictors: list[str], batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for row in batch.itertuples(index=False):
            trials, hits = np.asarray(row.trials, dtype=float), np.asarray(row.hits, dtype=float)
            x = np.column_stack([np.ones(len(trials)), *(np.asarray(getattr(row, p), dtype=float) for p in predictors)])
            fit = maximum_likelihood(x, trials, hits) if len(trials) else None
            values, errors = fit or (None, None)
            yield pd.DataFrame({"term": ["intercept", *predictors], "coefficient": values, "std_error": errors,
                                "n": int(trials.sum()), "hits": int(hits.sum())})


def logistic_regression(rows: DataFrame, outcome: str, predictors: list[str], count: str | None = None) -> DataFrame:
    """Unpenalised fit of a 0/1 ``outcome`` with an intercept and no interactions.

    One row per term: ``term``, ``coefficient`` (log odds), ``std_error``, and
    the rows used (``n``) and those with outcome 1 (``hits``). Rows with a null
    are left out. ``count`` names a column that tells how many equal rows a row
    stands for. Coefficients and errors are null if the outcome can be
    separated, the predictors depend on each other, or there are no rows.
    """
    n = F.col(count) if count else F.lit(1)
    cells = (rows.dropna(subset=[outcome, *predictors]).groupBy(*predictors)
             .agg(F.sum(n).alias("trials"), F.sum(F.when(F.col(outcome) == 1, n).otherwise(0)).alias("hits")))
    gathered = cells.agg(F.collect_list(F.struct(*predictors, "trials", "hits")).alias("cells"))
    return gathered.select(*[F.col(f"cells.{c}").alias(c) for c in (*predictors, "trials", "hits")]).mapInPandas(
        partial(_terms, predictors), "term string, coefficient double, std_error double, n long, hits long")


# Executors need no install of the package to run the fit.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
