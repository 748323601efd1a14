"""Correlation tests, outcomes of stops by tract, the monthly panel and address
rewriting, against plain Python on small or full tables."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from blotter.functions.text import rewrite_chain
from blotter.operators.stats import exact_median
from blotter.plans import correlation, prepare, stops, tracts
from blotter.sources.tables import Sources


def test_correlation_tests_agree_with_numpy(spark, sf001):
    rows = {(r["x"], r["y"]): r for r in correlation.correlation_tests(spark, sf001).collect()}
    assert set(rows) == {(x, y) for x, ys in correlation.COMPARED.items() for y in ys}
    s = stops.StopInputs(spark, sf001)
    areas = stops.tract_stop_rates_from(s).select("geoid", "rate").join(s.tracts(), "geoid").select("rate", "poverty")
    pairs = np.array([tuple(r) for r in areas.dropna().collect()], dtype=float)
    got, n = rows["stop_rate", "poverty"], len(pairs)
    r = np.corrcoef(pairs[:, 0], pairs[:, 1])[0, 1]
    t = r * math.sqrt((n - 2) / (1 - r * r))
    # The tail of Student's t by numerical integration.
    x = np.linspace(0, abs(t), 200_001)
    density = np.exp(math.lgamma((n - 1) / 2) - math.lgamma((n - 2) / 2)) / math.sqrt((n - 2) * math.pi) \
        * (1 + x * x / (n - 2)) ** (-(n - 1) / 2)
    half = 1.959964 / math.sqrt(n - 3)
    assert (got["n"], got["df"]) == (n, n - 2)
    assert [got[c] for c in ("r", "t", "p_value", "lower", "upper")] == pytest.approx(
        [r, t, 1 - 2 * np.trapezoid(density, x), math.tanh(math.atanh(r) - half), math.tanh(math.atanh(r) + half)])


def test_correlation_tests_without_enough_areas(spark):
    areas = spark.createDataFrame([(1.0, 2.0, None), (2.0, 1.0, 5.0), (4.0, 3.0, 5.0)],
                                  "rate double, non_white double, poverty double")
    rows = {(r["x"], r["y"]): r for r in correlation.correlation_tests_from(
        {"stop_minutes": (areas, "rate")}, spark).collect()}
    assert len(rows) == 13
    none = rows["force_rate", "non_white"]
    assert none["n"] == 0 and all(none[c] is None for c in ("r", "t", "df", "p_value", "lower", "upper"))
    constant = rows["stop_minutes", "poverty"]
    assert constant["n"] == 2 and constant["r"] is None and constant["df"] is None
    three = rows["stop_minutes", "non_white"]
    assert three["df"] == 1 and three["p_value"] is not None and three["lower"] is None


def test_panel_tells_quiet_months_from_unrecorded_ones(spark):
    def month(m):
        return dt.date(2017, m, 1)

    events = spark.createDataFrame([
        ("stops", "traffic_stops", "a", month(1)), ("stops", "traffic_stops", "a", month(1)),
        ("stops", "pedestrian_checks", None, month(3)), ("arrests", "arrests", "b", month(2)),
        ("arrests", None, "b", month(4))], "source string, column string, geoid string, month date")
    areas = spark.createDataFrame([("a",), ("b",)], "geoid string")
    got = {(r["geoid"], r["month"].month): tuple(r[2:]) for r in tracts.tract_month_panel_from(events, areas).collect()}
    assert got == {
        ("a", 1): (2, 0, None, None), ("a", 2): (0, 0, 0, None), ("a", 3): (0, 0, 0, None), ("a", 4): (None, None, 0, None),
        ("b", 1): (0, 0, None, None), ("b", 2): (0, 0, 1, None), ("b", 3): (0, 0, 0, None), ("b", 4): (None, None, 0, None)}


def test_rewrite_rules_apply_in_order(spark):
    df = spark.createDataFrame([("9 Elm Pl",), ("9 Elm Plaza",), ("1.5 Oak",), (None,)], "text string")

    def rewritten(rules):
        array = F.from_json(F.lit(rules), "array<struct<find:string,replace_with:string>>")
        return [tuple(r[0]) for r in df.select(rewrite_chain("text", array)).collect()]

    first = '{"find": " Pl", "replace_with": " Place"}'
    second = '{"find": "Placeaza", "replace_with": "Plaza"}'
    others = '{"find": ".", "replace_with": null}, {"find": "", "replace_with": "x"}'
    assert rewritten(f"[{first}, {second}, {others}]") == [
        ("9 Elm Place", 1), ("9 Elm Plaza", 2), ("15 Oak", 1), (None, 0)]
    assert rewritten(f"[{second}, {first}]")[1] == ("9 Elm Placeaza", 1)
    assert rewritten("[]")[0] == ("9 Elm Pl", 0)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_rewritten_addresses_match_plain_replacement(spark, request, folder):
    root = request.getfixturevalue(folder)
    rules = sorted(tuple(r) for r in Sources(spark, root).address_rules.collect())
    ids = {}
    for r in prepare.rewrite_addresses(spark, root).collect():
        text, applied = r["address_norm"], 0
        for _, find, new in rules:
            before = text
            text = text.replace(find, new or "") if find else text
            applied += text != before
        assert (r["geocode_text"], r["rules_applied"]) == (" ".join(text.split()), applied)
        assert ids.setdefault(r["geocode_text"], r["geocode_id"]) == r["geocode_id"]
    assert len(set(ids.values())) == len(ids) > 0


def test_median_of_a_group_with_a_null_key(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 4.0), ("a", 7.0), ("a", None)], "k string, v double")
    assert {tuple(r) for r in exact_median(df, ["k"], "v").collect()} == {(None, 2.5), ("a", 7.0)}
