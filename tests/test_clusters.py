"""Density clusters and stop bursts against a search of all pairs."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from blotter.operators import clusters
from blotter.operators.clusters import density_clusters
from blotter.plans.bursts import located_stops, stop_bursts
from blotter.plans.prepared import Prepared


def metres(a, b):
    (y1, x1), (y2, x2) = ([math.radians(v) for v in p] for p in (a, b))
    h = math.sin((y2 - y1) / 2) ** 2 + math.cos(y1) * math.cos(y2) * math.sin((x2 - x1) / 2) ** 2
    return 2 * 6_378_137 * math.asin(math.sqrt(h))


def clusters_of_all_pairs(events, radius, hours, min_others):
    """Cluster by event id; ``events`` maps an id to its time and point."""
    close = {i: [] for i in events}
    order = sorted(events, key=lambda i: events[i][0])
    for n, i in enumerate(order):
        for j in order[n + 1:]:
            if events[j][0] - events[i][0] > dt.timedelta(hours=hours):
                break
            if metres(events[i][1], events[j][1]) < radius:
                close[i].append(j)
                close[j].append(i)
    cores, out = {i for i in events if len(close[i]) >= min_others}, {}
    for i in sorted(cores):
        queue = [] if i in out else [i]
        while queue:
            j = queue.pop()
            if j not in out:
                out[j] = i
                queue += [k for k in close[j] if k in cores]
    for i in events.keys() - cores:
        near = [(metres(events[i][1], events[j][1]), abs(events[i][0] - events[j][0]), j) for j in close[i] if j in cores]
        if near:
            out[i] = out[min(near)[2]]
    return out


@pytest.mark.parametrize("min_others", [1, 2, 4])
def test_clusters_with_one_very_busy_place(spark, min_others):
    rng, start = random.Random(min_others), dt.datetime(2016, 1, 1)
    places = [(36 + rng.random() / 80, -96 + rng.random() / 80) for _ in range(25)]
    events = {i: (start + dt.timedelta(hours=rng.randrange(1500)), places[0] if i % 3 == 0 else rng.choice(places))
              for i in rng.sample(range(10_000), 500)}
    df = spark.createDataFrame([(i, t, *p) for i, (t, p) in events.items()],
                               "id long, ts timestamp_ntz, lat double, long double")
    got = density_clusters(df, radius_m=402.4, span_hours=24, min_others=min_others)
    assert {r.id: r.cluster for r in got.collect()} == clusters_of_all_pairs(events, 402.4, 24, min_others)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_bursts_of_all_stops(spark, folder, request, tmp_path):
    root = request.getfixturevalue(folder)
    bursts = {r.burst_id: r for r in stop_bursts(spark, root, str(tmp_path / "stops")).collect()}
    stops = located_stops(Prepared.of(spark, root)).collect()
    want = clusters_of_all_pairs({r.row_no: (r.response_time, (r.lat, r.long)) for r in stops}, 402.4, 24, 2)
    assert {r.row_no: r.burst_id for r in spark.read.parquet(str(tmp_path / "stops")).collect()} == want
    assert sum(b.stops for b in bursts.values()) == len(want) and set(bursts) == set(want.values())
    for r in stops:
        if r.row_no in want:
            assert bursts[want[r.row_no]].first_stop <= r.response_time <= bursts[want[r.row_no]].last_stop


def test_no_events_give_no_clusters(spark):
    df = spark.range(0).select("id", F.lit(None).cast("timestamp_ntz").alias("ts"), F.lit(1.0).alias("lat"),
                               F.lit(1.0).alias("long"))
    assert density_clusters(df, radius_m=100, span_hours=1, min_others=2).count() == 0


def test_places_nearby_without_events_at_the_time_cost_nothing(spark, monkeypatch):
    """200 places within a few metres, each with three events in days of its own."""
    written, settled = [], clusters.settled

    def counted(df, name):
        out = settled(df, name)
        written.append(out.count())
        return out

    monkeypatch.setattr(clusters, "settled", counted)
    start = dt.datetime(2016, 1, 1)
    rows = [(3 * i + j, start + dt.timedelta(days=4 * i, hours=j), 36 + i * 1e-6, -96.0) for i in range(200) for j in range(3)]
    df = spark.createDataFrame(rows, "id long, ts timestamp_ntz, lat double, long double")
    got = density_clusters(df, radius_m=402.4, span_hours=24, min_others=2)
    assert {r.id: r.cluster for r in got.collect()} == {i: i - i % 3 for i in range(600)}
    assert max(written) <= 600
