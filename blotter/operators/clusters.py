"""Density clusters of events in space and time.

Two events are close within a radius and a time span. An event with enough
close ones is a core; cores joined by a chain of close cores form a cluster,
and any other event close to a core joins the nearest one.

Space and time are cut into cells so small that all events of a cell are close
to each other. Events of a crowded cell are thus cores without a search, and
the cores of a cell always share a cluster. Chains therefore run between cells,
and of the cores at one place in a cell only the first and the last matter.
Only events at about the same time and place are compared, and no list of the
close pairs is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.geo import EARTH_RADIUS_M, haversine_m, metres_to_lat_degrees
from blotter.functions.temporal import epoch_micros
from blotter.operators.components import connected_components
from blotter.operators.linkage import block_of, blocks_touched, grid, latitude_bound
from blotter.session import settled

_CELL = ["cell_lat", "cell_long", "cell_t"]


def _close(a: DataFrame, b: DataFrame, radius_m: float, span_us: int, max_abs_lat: float) -> DataFrame:
    """Rows of ``a`` with every close row of ``b``, whose columns get the prefix
    ``q_``, the distance ``dist_m`` and the time between them, ``apart``.

    Both have ``lat``, ``long`` and the times ``first`` and ``last`` of their
    events, which lie in one cell."""
    lat_deg, lon_deg = grid(radius_m, max_abs_lat)
    keys = ["_t", "_la", "_lo"]
    a = (a.withColumn("_t", F.explode(F.sequence(F.floor((F.col("first") - span_us) / (2 * span_us)),
                                                 F.floor((F.col("last") + span_us) / (2 * span_us)))))
         .withColumn("_la", blocks_touched("lat", lat_deg)).withColumn("_lo", blocks_touched("long", lon_deg)))
    b = b.select(*[F.col(c).alias(f"q_{c}") for c in b.columns], F.floor(F.col("first") / (2 * span_us)).alias("_t"),
                 block_of("lat", lat_deg).alias("_la"), block_of("long", lon_deg).alias("_lo"))
    pairs = a.join(b, keys).drop(*keys).withColumn("apart", F.greatest(
        F.col("q_first") - F.col("last"), F.col("first") - F.col("q_last"), F.lit(0))).filter(F.col("apart") <= span_us)
    return pairs.withColumn("dist_m", haversine_m("q_long", "q_lat", "long", "lat", EARTH_RADIUS_M)).filter(
        F.col("dist_m") < radius_m)


def density_clusters(events: DataFrame, *, radius_m: float, span_hours: float, min_others: int) -> DataFrame:
    """``id`` and ``cluster`` of the events that belong to a cluster.

    ``events`` has ``id`` (a unique integer), ``ts``, ``lat`` and ``long``, none
    of them null. Events are close when strictly nearer than ``radius_m`` and at
    most ``span_hours`` apart. A core has at least ``min_others`` close events.
    Other events join the nearest close core: by distance, then time, then id.
    A cluster is named after the lowest id of its cores.
    """
    span_us = int(span_hours * 3_600_000_000)
    side = metres_to_lat_degrees(radius_m) * 0.7  # below 1 / sqrt(2), so that the diagonal is shorter than the radius
    keys = ["lat", "long", "first"]
    events = events.select("id", "lat", "long", epoch_micros("ts").alias("first"))
    moments = events.groupBy(*keys).agg(F.min("id").alias("moment"), F.count(F.lit(1)).alias("n")).select(
        "*", F.col("first").alias("last"), F.floor(F.col("lat") / side).alias("cell_lat"),
        F.floor(F.col("long") / side).alias("cell_long"), F.floor(F.col("first") / span_us).alias("cell_t"))
    moments = settled(moments.withColumn("crowd", F.sum("n").over(Window.partitionBy(*_CELL))), "moments")
    reach = (radius_m, span_us, latitude_bound(moments))

    unsure = moments.filter(F.col("crowd") <= min_others).select("moment", *keys, "last")
    counted = _close(unsure, moments.select(*keys, "last", "n"), *reach).groupBy("moment").agg(
        (F.sum("q_n") - 1).alias("others"))
    moments = settled(moments.join(counted, "moment", "left").withColumn(
        "is_core", F.coalesce(F.col("others") >= min_others, F.lit(True))), "counted-moments")
    cores = moments.filter("is_core")

    places = cores.groupBy(*_CELL, "lat", "long").agg(F.min("moment").alias("node"), F.min("first").alias("first"),
                                                      F.max("last").alias("last"))
    places = settled(places.withColumn("node", F.min("node").over(Window.partitionBy(*_CELL))), "core-places")
    ends = places.select("node", *keys, "last")
    chained = connected_components(_close(ends, ends, *reach).filter("node < q_node").select(
        F.col("node").alias("a"), F.col("q_node").alias("b")))
    cells = places.select(*_CELL, "node").distinct().join(chained, "node", "left").select(
        *_CELL, F.coalesce("component", "node").alias("cluster"))

    nearest = _close(moments.filter("not is_core and others > 0").select(*keys, "last"),
                     cores.select(*keys, "last", "moment", *_CELL), *reach).groupBy(*keys).agg(
        F.min(F.struct("dist_m", "apart", "q_moment", *[f"q_{c}" for c in _CELL])).alias("best"))
    joined = nearest.select(*keys, *[F.col(f"best.q_{c}").alias(c) for c in _CELL]).unionByName(cores.select(*keys, *_CELL))
    return events.join(joined.join(cells, _CELL).select(*keys, "cluster"), keys).select("id", "cluster")
