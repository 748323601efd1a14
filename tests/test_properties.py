"""Properties: the bucketed space-time join equals a brute-force pair test on
random points and times; shares sum to one; results do not depend on how the
input is partitioned."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from blotter.operators.linkage import space_time_candidates
from blotter.plans import arrests, citations

from helpers import normalised

BASE = dt.datetime(2016, 7, 1, 11, 0)
LAT, LON = 36.15, -95.99
R = 6378137.0


def _haversine(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    dp, dl = p2 - p1, math.radians(lon2 - lon1)
    a = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * R * math.asin(math.sqrt(a))


def _nearest_day(ts):
    return (ts + dt.timedelta(hours=12)).date()


# Points within about 400 m of one corner and times within two days, at whole
# seconds, so that many pairs fall near the window, radius and noon boundaries.
point = st.tuples(st.integers(-3000, 3000), st.integers(-3000, 3000), st.integers(-2 * 86400, 2 * 86400))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(stops=st.lists(point, min_size=1, max_size=25), events=st.lists(point, min_size=1, max_size=25))
def test_bucketed_join_equals_brute_force(spark, stops, events):
    def rows(items, prefix):
        return [(f"{prefix}{i}", BASE + dt.timedelta(seconds=t), LAT + y * 1e-6 * 1.3, LON + x * 1e-6 * 1.6)
                for i, (x, y, t) in enumerate(items)]

    s_rows, e_rows = rows(stops, "s"), rows(events, "e")
    s = spark.createDataFrame(s_rows, "stop_id string, s_ts timestamp_ntz, s_lat double, s_long double")
    e = spark.createDataFrame(e_rows, "event_id string, e_ts timestamp_ntz, e_lat double, e_long double")
    got = {(r["stop_id"], r["event_id"]) for r in space_time_candidates(e, s).collect()}
    want = set()
    for sid, sts, slat, slon in s_rows:
        for eid, ets, elat, elon in e_rows:
            minutes = (ets - sts).total_seconds() / 60
            if (0 < minutes <= 60 and _nearest_day(sts) == _nearest_day(ets)
                    and _haversine(slat, slon, elat, elon) < 152.4):
                want.add((sid, eid))
    assert got == want


def test_shares_sum_to_one(spark, sf001):
    df = arrests.arrest_disparity(spark, sf001)
    # Shares within a scope count arrests with no race code too, so they sum to at most 1.
    for row in df.groupBy("scope").agg(F.sum("share").alias("s")).collect():
        assert row["s"] <= 1 + 1e-9
    types = citations.citation_types(spark, sf001)
    for row in types.groupBy("race").agg(F.sum("share").alias("s")).collect():
        assert abs(row["s"] - 1) < 1e-9


def test_results_do_not_depend_on_partitioning(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = normalised(arrests.arrest_disparity(spark, sf001).collect())
        c = normalised(citations.citation_disparity(spark, sf001).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "23")
        assert normalised(arrests.arrest_disparity(spark, sf001).collect()) == a
        assert normalised(citations.citation_disparity(spark, sf001).collect()) == c
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


# Few places, many records per place, times on a coarse grid so that equal
# times and equal distances are common.
busy_stop = st.tuples(st.integers(0, 3), st.integers(-180, 180), st.integers(0, 3))
busy_event = st.tuples(st.integers(0, 3), st.integers(-120, 240))
PLACES = [(LAT, LON), (LAT + 0.0004, LON), (LAT, LON + 0.0009), (LAT + 0.003, LON)]


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(stops=st.lists(busy_stop, min_size=1, max_size=40), events=st.lists(busy_event, min_size=1, max_size=15))
def test_earliest_stop_per_point_keeps_every_best_match(spark, stops, events):
    from blotter.operators.linkage import best_per_event, earliest_stop_per_point

    s_rows = [(f"s{i}", BASE + dt.timedelta(minutes=m), PLACES[p][0], PLACES[p][1], f"arc {p}", row)
              for i, (p, m, row) in enumerate(stops)]
    e_rows = [(f"e{i}", BASE + dt.timedelta(minutes=m), PLACES[p][0], PLACES[p][1], f"arc {p}")
              for i, (p, m) in enumerate(events)]
    s = spark.createDataFrame(s_rows, "stop_id string, s_ts timestamp_ntz, s_lat double, s_long double, "
                                      "s_arc string, s_row_no long")
    e = spark.createDataFrame(e_rows, "event_id string, e_ts timestamp_ntz, e_lat double, e_long double, e_arc string")
    order = [F.col("dist_m"), -F.col("minutes_before"), F.col("s_row_no"), F.col("stop_id")]
    cols = ["event_id", "stop_id", "dist_m", "minutes_before"]
    every = best_per_event(space_time_candidates(e, s), "event_id", order).select(*cols)
    reduced = best_per_event(earliest_stop_per_point(e, s), "event_id", order).select(*cols)
    assert normalised(reduced.collect()) == normalised(every.collect())
