"""Tract statistics recomputed with numpy from the tract tables, and the
Student-t helpers checked against printed table values."""

from __future__ import annotations

import math

import numpy as np
import pytest

from blotter.functions.tdist import t_quantile, t_two_sided_p
from blotter.plans import arrests, population


@pytest.mark.parametrize("t,df,p", [(2.228, 10, 0.05), (2.086, 20, 0.05), (2.764, 10, 0.02), (1.0, 1, 0.5),
                                    (3.169, 10, 0.01)])
def test_t_p_values_match_tables(t, df, p):
    assert t_two_sided_p(t, df) == pytest.approx(p, abs=2e-4)


@pytest.mark.parametrize("df,q", [(1, 12.706), (5, 2.571), (10, 2.228), (30, 2.042), (120, 1.980)])
def test_t_quantiles_match_tables(df, q):
    assert t_quantile(0.975, df) == pytest.approx(q, abs=1e-3)


@pytest.fixture(scope="module")
def tracts(spark, sf001):
    rates = arrests.tract_arrest_rates(spark, sf001).select("geoid", "total_rate", "black_rate", "white_rate") \
        .toPandas()
    dims = population.tract_dimension(spark, sf001).toPandas()
    df = rates.merge(dims, on="geoid")
    df = df.sort_values(["total_rate", "geoid"], ascending=[False, True], na_position="last")
    return df.iloc[2:].copy()  # the two highest-rate tracts are left out


def _pearson(x, y):
    ok = ~(np.isnan(x) | np.isnan(y))
    x, y = x[ok], y[ok]
    if len(x) < 2 or x.std() == 0 or y.std() == 0:
        return len(x), None
    return len(x), float(np.corrcoef(x, y)[0, 1])


def test_arrest_rate_correlates(spark, sf001, tracts):
    got = {r["y"]: (r["n"], r["r"]) for r in arrests.arrest_rate_correlates(spark, sf001).collect()
           if r["x"] == "total_rate"}
    for m in ("non_white", "poverty", "median_hh_income", "unemployment"):
        n, r = _pearson(tracts["total_rate"].to_numpy(float), tracts[m].to_numpy(float))
        assert got[m][0] == n
        assert got[m][1] == pytest.approx(r, abs=1e-9)


def test_income_models(spark, sf001, tracts):
    got = {r["race"]: r for r in arrests.income_models(spark, sf001).collect()}
    df = tracts[(tracts["pct_black"] > 0.01) & (tracts["pct_white"] > 0.01)]
    for race, y_col, x_col in (("Black", "black_rate", "median_black_income"),
                               ("White", "white_rate", "median_white_income")):
        x = df[x_col].to_numpy(float) / 1000.0
        y = df[y_col].to_numpy(float)
        ok = ~(np.isnan(x) | np.isnan(y))
        x, y = x[ok], y[ok]
        n = len(x)
        slope, intercept = np.polyfit(x, y, 1)
        resid = y - (intercept + slope * x)
        s = math.sqrt((resid ** 2).sum() / (n - 2))
        se = s / math.sqrt(((x - x.mean()) ** 2).sum())
        r = float(np.corrcoef(x, y)[0, 1])
        row = got[race]
        assert row["n"] == n
        assert row["slope_per_1000"] == pytest.approx(slope, rel=1e-7)
        assert row["intercept"] == pytest.approx(intercept, rel=1e-7, abs=1e-9)
        assert row["r"] == pytest.approx(r, abs=1e-9)
        assert row["r2"] == pytest.approx(r * r, abs=1e-9)
        assert row["slope_se"] == pytest.approx(se, rel=1e-7)
        assert row["p_value"] == pytest.approx(t_two_sided_p(slope / se, n - 2), rel=1e-6)


def test_trend_band(spark, sf001, tracts):
    rows = sorted(arrests.trend_band(spark, sf001).collect(), key=lambda r: r["point"])
    x = tracts["non_white"].to_numpy(float)
    y = tracts["total_rate"].to_numpy(float)
    ok = ~(np.isnan(x) | np.isnan(y))
    x, y = x[ok], y[ok]
    n = len(x)
    b, a = np.polyfit(x, y, 1)
    s = math.sqrt(((y - (a + b * x)) ** 2).sum() / (n - 2))
    sxx = ((x - x.mean()) ** 2).sum()
    grid = np.linspace(x.min(), x.max(), 80)
    tq = t_quantile(0.975, n - 2)
    assert [r["point"] for r in rows] == list(range(1, 81))
    for r, gx in zip(rows, grid):
        half = tq * s * math.sqrt(1 / n + (gx - x.mean()) ** 2 / sxx)
        assert r["x"] == pytest.approx(gx, abs=1e-12)
        assert r["fit"] == pytest.approx(a + b * gx, rel=1e-7, abs=1e-9)
        assert r["lower"] == pytest.approx(a + b * gx - half, rel=1e-7, abs=1e-9)
        assert r["upper"] == pytest.approx(a + b * gx + half, rel=1e-7, abs=1e-9)


def test_choropleth_classes(spark, sf001):
    rows = arrests.choropleth_classes(spark, sf001).collect()
    rates = [r["total_rate"] for r in rows if r["total_rate"] is not None]
    lo, hi = min(rates), max(rates)
    breaks = [0, 25, 50, 100, 200, 400, math.inf]
    for r in rows:
        v = r["total_rate"]
        if v is None:
            assert r["class_no"] is None and r["scaled"] is None
            continue
        want = next(i + 1 for i in range(6) if breaks[i] <= v < breaks[i + 1])
        assert r["class_no"] == want
        assert r["scaled"] == pytest.approx((v - lo) / (hi - lo))
