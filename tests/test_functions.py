"""Column functions: string distance, address text, dates and distances."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from blotter.functions.geo import haversine_m
from blotter.functions.similarity import jaro_winkler, jaro_winkler_distance, jaro_winkler_distances
from blotter.functions.temporal import nearest_day, parse_d_mon_yy, parse_mdy
from blotter.functions.text import format_label
from blotter.plans.prepare import clean_reason, normalise_address


@pytest.mark.parametrize("a,b,expected", [
    ("MARTHA", "MARHTA", 0.0389),
    ("abcxyzq", "abcdefg", 0.2667),
    ("", "", 0.0),
    ("", "X", 1.0),
    ("same", "same", 0.0),
    ("abc", "ABC", 1.0),
])
def test_jaro_winkler_examples(a, b, expected):
    assert round(jaro_winkler_distance(a, b), 4) == expected


def test_jaro_winkler_null_is_null():
    assert jaro_winkler_distance(None, "x") is None


TEXTS = st.one_of(st.none(), st.text("ab é🙂", max_size=12), st.text("abc", min_size=60, max_size=70))


@given(st.lists(st.tuples(TEXTS, TEXTS), max_size=30))
def test_jaro_winkler_batches_equal_single_pairs(pairs):
    df = pd.DataFrame(pairs, columns=["a", "b"], dtype=object)
    got = jaro_winkler_distances(df["a"], df["b"])
    assert [None if pd.isna(v) else v for v in got] == [jaro_winkler_distance(a, b) for a, b in pairs]


def test_jaro_winkler_column_matches_helper(spark):
    pairs = [("MARTHA", "MARHTA"), ("E 21ST ST", "E 21 ST"), (None, "A"), ("", ""), ("N LEWIS AVE", "S LEWIS AVE")]
    df = spark.createDataFrame(pairs, "a string, b string")
    got = [r["d"] for r in df.select(jaro_winkler("a", "b").alias("d")).collect()]
    want = [jaro_winkler_distance(a, b) for a, b in pairs]
    assert got == pytest.approx(want, nan_ok=True) or all(
        (g is None and w is None) or g == pytest.approx(w) for g, w in zip(got, want))


def test_normalise_address(spark):
    rows = [("00512 N 009TH ST, RIVERTON",), ("  600  civic center pl ",), ("100 O'NEIL  AVE",), (None,)]
    df = spark.createDataFrame(rows, "a string")
    got = [r["n"] for r in df.select(normalise_address("a").alias("n")).collect()]
    assert got == ["512 N 9Th St", "600 Civic Center Pl", "100 O'Neil Ave", None]


def test_clean_reason_only_touches_starred_types(spark):
    rows = [("*Traffic Stop",), ("*Pedestrian Check",), ("*Out At",), ("*Off Duty Job",), ("*Burglary",),
            ("Traffic Stop",), ("*traffic stop",)]
    df = spark.createDataFrame(rows, "problem string")
    got = [r["r"] for r in df.select(clean_reason().alias("r")).collect()]
    assert got == ["Traffic Stop", "Pedestrian Check", "Out At", "Off Duty Job", "*Burglary", "Traffic Stop",
                   "*traffic stop"]


def test_nearest_day_rounds_noon_up(spark):
    rows = [(dt.datetime(2016, 3, 1, 11, 59, 59),), (dt.datetime(2016, 3, 1, 12, 0, 0),)]
    df = spark.createDataFrame(rows, "t timestamp_ntz")
    got = [r["d"] for r in df.select(nearest_day("t").alias("d")).collect()]
    assert got == [dt.date(2016, 3, 1), dt.date(2016, 3, 2)]


def test_two_digit_years_and_bad_dates(spark):
    rows = [("05-Jan-14",), ("31-dec-69",), ("01-JAN-68",), ("bad",), (None,)]
    df = spark.createDataFrame(rows, "s string")
    got = [r["d"] for r in df.select(parse_d_mon_yy("s").alias("d")).collect()]
    assert got == [dt.date(2014, 1, 5), dt.date(1969, 12, 31), dt.date(2068, 1, 1), None, None]
    rows = [("12/13/14",), ("6/4/13",), ("2/30/15",), (None,)]
    df = spark.createDataFrame(rows, "s string")
    got = [r["d"] for r in df.select(parse_mdy("s").alias("d")).collect()]
    assert got == [dt.date(2014, 12, 13), dt.date(2013, 6, 4), None, None]


def test_haversine_one_degree_of_latitude(spark):
    df = spark.range(1).select(haversine_m(F.lit(0.0), F.lit(36.0), F.lit(0.0), F.lit(37.0)).alias("m"))
    assert df.first()["m"] == pytest.approx(6378137.0 * 3.141592653589793 / 180.0, rel=1e-9)


def test_number_labels(spark):
    df = spark.createDataFrame([(1234.5,), (0.126,), (-1234.0,), (None,)], "x double")
    got = df.select(format_label("x", "comma", 1), format_label("x", "percent"), format_label("x", "dollar")).collect()
    assert [tuple(r) for r in got] == [("1,234.5", "123,450%", "$1,234"), ("0.1", "13%", "$0"),
                                       ("-1,234.0", "-123,400%", "-$1,234"), (None, None, None)]
