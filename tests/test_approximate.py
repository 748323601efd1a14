"""Approximate queries stay within their stated error of the exact answer."""

from __future__ import annotations

import bisect

from blotter.plans import dispatch, stops

from helpers import duckdb_over


def test_distinct_addresses_within_two_percent(spark, sf001):
    exact = {(d, y): n for d, y, n in duckdb_over(sf001).sql(dispatch.EXACT_DISTINCT_ADDRESSES_SQL).fetchall()}
    got = {(r["dataset"], r["year"]): r["addresses"] for r in dispatch.approx_distinct_addresses(spark, sf001).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.02 * n


def test_duration_quantiles_within_one_percent_of_rank(spark, sf001):
    groups = {}
    for reason, year, m in duckdb_over(sf001).sql(stops.STOP_DURATION_VALUES_SQL).fetchall():
        groups.setdefault((reason, year), []).append(m)
    for v in groups.values():
        v.sort()
    rows = stops.approx_stop_duration_quantiles(spark, sf001).collect()
    assert {(r["reason"], r["year"]) for r in rows} == set(groups)
    for r in rows:
        values = groups[(r["reason"], r["year"])]
        n = len(values)
        assert r["stops"] == n
        lo = bisect.bisect_left(values, r["minutes"])
        hi = bisect.bisect_right(values, r["minutes"])
        target = r["q"] * n
        # Some rank of the returned value lies within 1% of n of q x n.
        assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1
