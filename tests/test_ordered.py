"""Running totals, positions and next rows against plain Python, with one group
that holds far more rows than any other."""

from __future__ import annotations

import datetime as dt
import random
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from blotter.functions.numeric import row_sum
from blotter.operators.ordered import next_value, row_places, running_total
from blotter.plans.dispatch import open_calls_by_hour
from blotter.plans.jail import rebooking_profile_from
from blotter.plans.places import site_activity_from


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    groups = [None, "a", "b", "c"] + ["hot"] * 8
    return list({(rng.choice(groups), rng.randrange(5000)) for _ in range(3000)})


@pytest.fixture(scope="module")
def table(spark, rows):
    return spark.createDataFrame(rows, "g string, at int").repartition(5)


def by_group(rows):
    out = {}
    for g, at in sorted(rows, key=lambda r: (r[0] or "", r[1])):
        out.setdefault(g, []).append(at)
    return out


def test_running_total_and_places(table, rows):
    totals = {(r.g, r["at"]): r.total for r in running_total(table, ["g"], [F.col("at")], "at", "total").collect()}
    places = {(r.g, r["at"]): r.place for r in row_places(table, ["g"], [F.col("at")], "place").collect()}
    for g, values in by_group(rows).items():
        for i, at in enumerate(values):
            assert totals[g, at] == sum(values[:i + 1])
            assert places[g, at] == i


def test_next_value_skips_no_slice(table, rows):
    got = {(r.g, r["at"]): r.after for r in next_value(table, ["g"], [F.col("at")], F.col("at"), "after").collect()}
    want = {(g, a): b for g, values in by_group(rows).items() for a, b in pairwise([*values, None])}
    assert got == want


def test_one_hour_with_a_third_of_all_calls(spark):
    rng, start = random.Random(5), dt.datetime(2016, 3, 13, 1)
    calls = [(start + dt.timedelta(hours=40 if i % 3 == 0 else rng.randrange(90), seconds=rng.randrange(3600)),
              dt.timedelta(seconds=rng.randrange(1, 30_000))) for i in range(600)]
    calls = [(s, s + length) for s, length in calls] + [(start, start + dt.timedelta(hours=1))]
    df = spark.createDataFrame(calls, "start timestamp_ntz, end timestamp_ntz")
    got = open_calls_by_hour(df).orderBy("hour").collect()
    hour = dt.timedelta(hours=1)
    assert [b.hour - a.hour for a, b in pairwise(got)] == [hour] * (len(got) - 1)
    for r in got:
        moments = [r.hour, *(s for s, _ in calls if r.hour <= s < r.hour + hour)]
        assert r.opened == len(moments) - 1
        assert r.peak == max(sum(s <= m < e for s, e in calls) for m in moments)
        minutes = sum(max((min(e, r.hour + hour) - max(s, r.hour)).total_seconds(), 0) for s, e in calls) / 60
        assert r.open_minutes == pytest.approx(minutes)
    assert sum(r.opened for r in got) == len(calls)
    assert open_calls_by_hour(df.limit(0)).count() == 0


def test_one_person_with_a_third_of_all_bookings(spark):
    rng, start = random.Random(6), dt.datetime(2012, 1, 1)
    bookings = [(str(i), "busy" if i % 3 == 0 else f"p{rng.randrange(150)}",
                 start + dt.timedelta(hours=rng.randrange(40_000)), "Hold", 1) for i in range(900)]
    df = spark.createDataFrame(bookings, "booking_id string, inmate_id string, booking_date timestamp_ntz, "
                                         "charge_category string, most_serious int")
    row = rebooking_profile_from(df).where("charge_category = 'All'").first()
    last, year = max(b[2] for b in bookings), dt.timedelta(days=365)
    assessed = [b for b in bookings if b[2] + year <= last]
    rebooked = [b for b in assessed if any(o[1] == b[1] and b[2] < o[2] <= b[2] + year for o in bookings)]
    assert (row.bookings, row.rebooked) == (len(assessed), len(rebooked))


def test_row_sum_skips_nulls(spark):
    df = spark.createDataFrame([(1, 2), (None, 3), (None, None)], "a int, b int")
    assert [r[0] for r in df.select(row_sum("a", "b")).collect()] == [3, 3, 0]


def test_sites_come_from_the_users_table(spark):
    t = dt.datetime(2016, 5, 1)
    events = spark.createDataFrame([("traffic stop", t, "1 A ST"), ("arrest", t, "2 A ST"), ("arrest", t, "9 Z ST"),
                                    ("citation", dt.datetime(2017, 5, 1), None)],
                                   "kind string, ts timestamp_ntz, location string")
    geocodes = spark.createDataFrame([("1 A ST", "1 A St", "t", 36.0, -95.0), ("2 A ST", "2 A St", "t", 36.001, -95.0),
                                      ("9 Z ST", "9 Z St", "t", 36.5, -95.0)],
                                     "address string, arc_address string, geoid string, lat double, long double")
    # A site given twice, one with two addresses, one without a point and one without a name.
    sites = spark.createDataFrame([("a", "1 A ST", 1), ("a", "1 A ST", 2), ("two", "1 A ST", 3), ("two", "9 Z ST", 4),
                                   ("lost", "nowhere", 5), (None, "9 Z ST", 6)], "site string, address string, n int")
    got = {(r.site, r.year): tuple(r)[2:] for r in site_activity_from(events, geocodes, sites).collect()}
    assert got == {("a", 2016): (1, 1, None, 2), ("a", 2017): (None, None, 0, 0), ("two", 2016): (1, 2, None, 3),
                   ("two", 2017): (None, None, 0, 0), ("lost", 2016): (None, None, None, 0),
                   ("lost", 2017): (None, None, None, 0), (None, 2016): (0, 1, None, 1), (None, 2017): (None, None, 0, 0)}
    assert site_activity_from(events, geocodes, sites.limit(0)).count() == 0
