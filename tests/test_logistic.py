"""Logistic regression on small tables with known answers, and the model of
stops that end in an arrest against a fit on single rows."""

from __future__ import annotations

import math

import numpy as np
import pytest

from blotter.operators.logistic import logistic_regression
from blotter.plans import population, tracts


def fit(spark, rows):
    df = spark.createDataFrame(rows, "y int, a double, b double")
    return {r["term"]: r for r in logistic_regression(df, "y", ["a", "b"]).collect()}


def test_two_groups_give_their_log_odds(spark):
    # 3 of 10 with a = 0 and 8 of 10 with a = 1; b is balanced and has no effect.
    rows = [(int(i < hits), float(a), float(b)) for a, hits in ((0, 3), (1, 8)) for b in (0, 1) for i in range(10)]
    got = fit(spark, rows + [(1, None, 1.0), (None, 1.0, 1.0)])
    odds = math.log(3 / 7), math.log(8 / 2)
    assert got["intercept"]["coefficient"] == pytest.approx(odds[0])
    assert got["a"]["coefficient"] == pytest.approx(odds[1] - odds[0])
    assert got["a"]["std_error"] == pytest.approx(math.sqrt((1 / 3 + 1 / 7 + 1 / 8 + 1 / 2) / 2))
    assert got["b"]["coefficient"] == pytest.approx(0, abs=1e-9)
    assert {(r["n"], r["hits"]) for r in got.values()} == {(40, 22)}


@pytest.mark.parametrize("rows", [
    [],
    [(0, 1.0, 2.0), (1, 1.0, 2.0)],  # constant predictors
    [(0, 1.0, 2.0), (1, 2.0, 4.0), (0, 3.0, 6.0), (1, 0.0, 0.0)],  # b is twice a
    [(0, 0.0, 1.0), (0, 1.0, 0.0), (1, 2.0, 1.0), (1, 3.0, 0.0)],  # a separates the outcomes
    [(0, 0.0, 1.0), (1, 0.0, 1.0), (0, 0.0, 0.0), (1, 0.0, 0.0), (1, 1.0, 0.0)],  # only hits where a = 1
    [(0, 0.0, 1.0), (0, 1.0, 0.0), (0, 2.0, 1.0)],  # no hits
])
def test_without_a_finite_maximum_there_are_no_coefficients(spark, rows):
    got = fit(spark, rows)
    assert list(got) == ["intercept", "a", "b"]
    for row in got.values():
        assert row["coefficient"] is None and row["std_error"] is None
        assert (row["n"], row["hits"]) == (len(rows), sum(y for y, _, _ in rows))


def test_rare_outcomes_are_fitted(spark):
    df = spark.range(1_000_000).selectExpr("int(id < 3 or id >= 999998) y", "double(id % 2) a")
    got = {r["term"]: r["coefficient"] for r in logistic_regression(df, "y", ["a"]).collect()}
    assert got["intercept"] == pytest.approx(math.log(3 / 499_997))
    assert got["a"] == pytest.approx(math.log(2 / 499_998) - math.log(3 / 499_997))


def test_counted_rows_equal_repeated_rows(spark):
    counted = spark.createDataFrame([(0, 0, 3), (0, 1, 2), (1, 0, 1), (1, 1, 4)], "x int, y int, n int")
    repeated = counted.selectExpr("x", "y", "explode(sequence(1, n)) AS i")
    assert logistic_regression(counted, "y", ["x"], "n").collect() == logistic_regression(repeated, "y", ["x"]).collect()
