"""Record linkage without shared identifiers: space-time candidate joins, a
search for the earliest stop per nearby place, best-match selection and a
street-similarity gate.

A pure range condition on time and distance would plan as a nested-loop
join. Instead both sides get equi-join keys: a time bucket one window wide and
a grid cell at least one radius wide. Each stop keeps its own single key and
each event is exploded to the neighbouring keys (two time buckets, 3 x 3
cells), so every true pair meets exactly once in a hash/sort-merge join and
the exact time, day and distance tests run as residual predicates. When only
the best stop per event is needed, ``earliest_stop_per_point`` avoids the
pair list altogether.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.geo import EARTH_RADIUS_M, haversine_m, metres_to_lat_degrees
from blotter.functions.temporal import epoch_micros, minutes_between, nearest_day


def grid(radius_m: float, max_abs_lat: float) -> tuple[float, float]:
    """Degrees of latitude and of longitude that a radius spans at most."""
    lat_deg = metres_to_lat_degrees(radius_m) * 1.001
    lon_deg = lat_deg / math.cos(math.radians(max_abs_lat))
    return lat_deg, lon_deg


def _cell(col: Column, size: float) -> Column:
    return F.floor(col / F.lit(size)).cast("long")


def block_of(col: str, reach: float, width: int = 4) -> Column:
    """Number of the block, ``width`` times ``reach`` wide, that holds ``col``."""
    return _cell(F.col(col), width * reach)


def blocks_touched(col: str, reach: float, width: int = 4) -> Column:
    """One row for every block that holds a value within ``reach`` of ``col``:
    one or two, fewer on average the wider the blocks are."""
    return F.explode(F.sequence(_cell(F.col(col) - reach, width * reach), _cell(F.col(col) + reach, width * reach)))


def latitude_bound(points: DataFrame, lat: str = "lat", ceiling: float = 89.0) -> float:
    """Largest absolute latitude in ``points`` rounded up to the next whole
    degree plus one (one small aggregate; pass a table of distinct places such
    as geocoder output). Sizing grid cells for the data's own latitudes keeps
    longitude cells close to the radius instead of the polar worst case."""
    value = points.agg(F.max(F.abs(F.col(lat)))).first()[0]
    return min(math.ceil(value or 0.0) + 1.0, ceiling)


def _guard_lat(lat: Column, max_abs_lat: float) -> Column:
    """Fail rather than silently miss pairs beyond the grid's design latitude."""
    return F.when(F.abs(lat) > max_abs_lat, F.raise_error(F.lit(
        f"latitude beyond {max_abs_lat} degrees; raise max_abs_lat")).cast("double")).otherwise(lat)


def space_time_candidates(events: DataFrame, stops: DataFrame, *, window_minutes: float = 60.0,
                          radius_m: float = 152.4, same_rounded_day: bool = True,
                          max_abs_lat: float = 80.0) -> DataFrame:
    """Pairs where the stop is at most ``window_minutes`` before the event
    (inclusive) and strictly before it, strictly closer than ``radius_m``, and
    (optionally) both times round to the same day.

    ``events`` has ``event_id, e_ts, e_lat, e_long`` and ``stops`` has
    ``stop_id, s_ts, s_lat, s_long``; other columns ride along. Rows without a
    point must be removed beforehand. Output adds ``minutes_before`` and
    ``dist_m``.
    """
    width_us = int(window_minutes * 60_000_000)
    lat_deg, lon_deg = grid(radius_m, max_abs_lat)
    s = (stops
         .withColumn("s_lat", _guard_lat(F.col("s_lat"), max_abs_lat))
         .withColumn("_tb", F.floor(epoch_micros("s_ts") / F.lit(width_us)).cast("long"))
         .withColumn("_la", _cell(F.col("s_lat"), lat_deg))
         .withColumn("_lo", _cell(F.col("s_long"), lon_deg)))
    e = (events
         .withColumn("e_lat", _guard_lat(F.col("e_lat"), max_abs_lat))
         .withColumn("_tb0", F.floor(epoch_micros("e_ts") / F.lit(width_us)).cast("long"))
         .withColumn("_la0", _cell(F.col("e_lat"), lat_deg))
         .withColumn("_lo0", _cell(F.col("e_long"), lon_deg))
         .withColumn("_nb", F.explode(F.array(*[
             F.struct(F.lit(dt).alias("dt"), F.lit(dy).alias("dy"), F.lit(dx).alias("dx"))
             for dt in (0, -1) for dy in (-1, 0, 1) for dx in (-1, 0, 1)])))
         .withColumn("_tb", F.col("_tb0") + F.col("_nb.dt"))
         .withColumn("_la", F.col("_la0") + F.col("_nb.dy"))
         .withColumn("_lo", F.col("_lo0") + F.col("_nb.dx"))
         .drop("_tb0", "_la0", "_lo0", "_nb"))
    keys = ["_tb", "_la", "_lo"]
    if same_rounded_day:
        s = s.withColumn("_day", nearest_day("s_ts"))
        e = e.withColumn("_day", nearest_day("e_ts"))
        keys.append("_day")
    pairs = e.join(s, keys, "inner").drop(*keys)
    pairs = pairs.withColumn("minutes_before", minutes_between("s_ts", "e_ts"))
    pairs = pairs.filter((F.col("minutes_before") > 0) & (F.col("minutes_before") <= window_minutes))
    pairs = pairs.withColumn("dist_m", haversine_m("s_long", "s_lat", "e_long", "e_lat", EARTH_RADIUS_M))
    return pairs.filter(F.col("dist_m") < radius_m)


def best_per_event(pairs: DataFrame, event_id: str, order: list[Column]) -> DataFrame:
    """Keep one pair per event: the smallest under ``order``, a list of
    ascending key expressions ending in a unique tie key.

    A ``min`` over a struct of the keys and the other columns is an
    aggregation, so it combines map-side: an event with many candidate pairs
    (a busy place and hour) never gathers its pairs in one task.
    """
    others = [c for c in pairs.columns if c != event_id]
    key = F.struct(*[c.alias(f"_k{i}") for i, c in enumerate(order)],
                   F.struct(*[F.col(c) for c in others]).alias("_row"))
    best = pairs.groupBy(event_id).agg(F.min(key).alias("_best"))
    return best.select(event_id, *[F.col(f"_best._row.{c}").alias(c) for c in others])


def street_gate(dist: Column, street_distance: Column, near_m: float = 100.0,
                max_distance: float = 0.2) -> Column:
    """Accept when closer than ``near_m``, or farther than ``near_m`` with street
    texts within ``max_distance``. Exactly ``near_m`` fails both branches and a
    null street distance rejects a far pair."""
    return F.coalesce((dist < near_m) | ((dist > near_m) & (street_distance <= max_distance)),
                      F.lit(False))


def band_join_after(left: DataFrame, right: DataFrame, left_ts: str, right_ts: str,
                    max_seconds: float) -> DataFrame:
    """Pairs where ``right_ts`` is strictly after ``left_ts`` and at most
    ``max_seconds`` later, with no day blocking: an equi-join on a time bucket
    ``max_seconds`` wide with the right side exploded to its own and the previous
    bucket, then the exact test as a residual predicate."""
    width_us = int(max_seconds * 1_000_000)
    lb = left.withColumn("_tb", F.floor(epoch_micros(left_ts) / F.lit(width_us)).cast("long"))
    rb = (right.withColumn("_tb0", F.floor(epoch_micros(right_ts) / F.lit(width_us)).cast("long"))
               .withColumn("_tb", F.explode(F.array(F.col("_tb0"), F.col("_tb0") - 1)))
               .drop("_tb0"))
    gap_us = F.timestamp_diff("MICROSECOND", F.col(left_ts), F.col(right_ts))
    return (lb.join(rb, "_tb", "inner").drop("_tb")
              .filter((gap_us > 0) & (gap_us <= F.lit(width_us))))


def points_within(a: DataFrame, b: DataFrame, radius_m: float, *, a_cols=("e_lat", "e_long"),
                  b_cols=("s_lat", "s_long"), max_abs_lat: float = 80.0) -> DataFrame:
    """Pairs of distinct points of ``a`` and ``b`` strictly closer than
    ``radius_m``, with ``dist_m``.

    Works on distinct coordinates, not on events: the pair count depends on
    how many distinct places lie near each other, not on how many records sit
    at one place. One equi-join on grid cells (each ``a`` point expanded to
    the 3 x 3 neighbouring cells), then the exact distance test.
    """
    (alat, along), (blat, blong) = a_cols, b_cols
    lat_deg, lon_deg = grid(radius_m, max_abs_lat)
    bb = (b.select(blat, blong).distinct()
           .withColumn(blat, _guard_lat(F.col(blat), max_abs_lat))
           .withColumn("_la", _cell(F.col(blat), lat_deg)).withColumn("_lo", _cell(F.col(blong), lon_deg)))
    aa = (a.select(alat, along).distinct()
           .withColumn(alat, _guard_lat(F.col(alat), max_abs_lat))
           .withColumn("_nb", F.explode(F.array(*[
               F.struct(F.lit(dy).alias("dy"), F.lit(dx).alias("dx")) for dy in (-1, 0, 1) for dx in (-1, 0, 1)])))
           .withColumn("_la", _cell(F.col(alat), lat_deg) + F.col("_nb.dy"))
           .withColumn("_lo", _cell(F.col(along), lon_deg) + F.col("_nb.dx"))
           .drop("_nb"))
    pairs = aa.join(bb, ["_la", "_lo"], "inner").drop("_la", "_lo")
    pairs = pairs.withColumn("dist_m", haversine_m(blong, blat, along, alat, EARTH_RADIUS_M))
    return pairs.filter(F.col("dist_m") < radius_m)


#: Size of the blocks in which stops and events meet, in windows and in radii.
#: In larger blocks fewer stops are copied to a neighbour, but more pairs are tested.
BLOCK_WINDOWS, BLOCK_RADII = 4, 8


def stops_by_place(stops: DataFrame, width_us: int, lat_deg: float, lon_deg: float, tie_cols) -> DataFrame:
    """Every place with the ``_stops`` that events of one block can follow.

    One row per block (``_day, _t, _la, _lo``) and place (``s_lat, s_long``). Of
    stops at one place and time only the one with the smallest ``tie_cols`` is
    kept, so a row holds at most one stop for each time in the block.
    """
    keys = ["_day", "_t", "_la", "_lo"]
    block_us = F.lit(BLOCK_WINDOWS * width_us)
    us = epoch_micros("s_ts")
    place = ["s_lat", "s_long"]
    row = F.struct(*tie_cols, *[c for c in stops.columns if c not in (*place, "s_ts", *tie_cols)])
    copies = (stops.select(*place, "s_ts", row.alias("_row"), nearest_day("s_ts").alias("_day"),
                           F.explode(F.sequence(F.floor(us / block_us), F.floor((us + width_us) / block_us))).alias("_t"))
              .withColumn("_la", blocks_touched("s_lat", lat_deg, BLOCK_RADII))
              .withColumn("_lo", blocks_touched("s_long", lon_deg, BLOCK_RADII)))
    # Both groupings and the join with the events work on this one shuffle.
    copies = copies.repartition(*keys)
    first = copies.groupBy(*keys, *place, "s_ts").agg(F.min("_row").alias("_row"))
    return first.groupBy(*keys, *place).agg(F.collect_list(F.struct("s_ts", "_row")).alias("_stops"))


def earliest_stop_per_point(events: DataFrame, stops: DataFrame, *, window_minutes: float = 60.0,
                            radius_m: float = 152.4, tie_cols=("s_row_no", "stop_id"),
                            max_abs_lat: float = 80.0) -> DataFrame:
    """For each event and each distinct stop point within ``radius_m``, the
    earliest stop at that point that is at most ``window_minutes`` before the
    event (inclusive), strictly before it and on the same rounded day; ties on
    time go to the smallest ``tie_cols``.

    Stops at one point are the same distance from an event, so when the best
    stop per event is wanted (nearest, then earliest), only this stop can win
    at each point: the result of a best-match over these pairs equals the
    best-match over all pairs, without forming all pairs when one place holds
    many stops and many events.

    Stops and events are shuffled once each, to blocks of time and space. A stop
    near the edge of its block is copied to the next one, so an event finds all
    its stops in its own block. It is compared with the places there that have a
    stop at about its time, and only at those within reach with single stops.
    Output columns are those of :func:`space_time_candidates`.
    """
    width_us = int(window_minutes * 60_000_000)
    lat_deg, lon_deg = grid(radius_m, max_abs_lat)
    places = stops_by_place(stops.withColumn("s_lat", _guard_lat(F.col("s_lat"), max_abs_lat)), width_us, lat_deg,
                            lon_deg, tie_cols)
    e = (events
         .withColumn("e_lat", _guard_lat(F.col("e_lat"), max_abs_lat)).withColumn("_day", nearest_day("e_ts"))
         .withColumn("_t", F.floor(epoch_micros("e_ts") / F.lit(BLOCK_WINDOWS * width_us)))
         # Keys that can't be null put no filter of their own on the events' places, so that Spark
         # can shuffle a table of places once for stops and events.
         .withColumn("_la", F.coalesce(block_of("e_lat", lat_deg, BLOCK_RADII), F.lit(0)))
         .withColumn("_lo", F.coalesce(block_of("e_long", lon_deg, BLOCK_RADII), F.lit(0))))
    near = e.join(places, ["_day", "_t", "_la", "_lo"])
    # The two differences are cheap and spare most pairs the exact distance.
    near = near.filter((F.abs(F.col("s_lat") - F.col("e_lat")) <= lat_deg)
                       & (F.abs(F.col("s_long") - F.col("e_long")) <= lon_deg))
    near = near.withColumn("dist_m", haversine_m("s_long", "s_lat", "e_long", "e_lat", EARTH_RADIUS_M))
    opens = F.timestamp_add("MICROSECOND", F.lit(-width_us), F.col("e_ts"))
    in_window = F.filter("_stops", lambda s: (s["s_ts"] >= F.col("_opens")) & (s["s_ts"] < F.col("e_ts")))
    found = (near.filter(F.col("dist_m") < radius_m).withColumn("_opens", opens)
             .withColumn("_first", F.array_min(in_window)).filter(F.col("_first").isNotNull()))
    stop = {c: F.col(c) if c in ("s_lat", "s_long") else F.col("_first.s_ts" if c == "s_ts" else f"_first._row.{c}")
            for c in stops.columns}
    return found.select(*events.columns, "dist_m", *[col.alias(c) for c, col in stop.items()],
                        minutes_between("_first.s_ts", "e_ts").alias("minutes_before"))
