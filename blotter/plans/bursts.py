"""Bursts of stops, close together in place and time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.clusters import density_clusters
from blotter.plans.prepare import SITE_RADIUS_M, attach_points
from blotter.plans.prepared import Prepared
from blotter.session import fresh_subdir

#: Longest time between two close stops, in hours.
BURST_HOURS = 24
#: Close stops that make a stop the core of a burst.
BURST_OTHERS = 2


def located_stops(src: Prepared) -> DataFrame:
    """Stops with a point, one per ``row_no``."""
    stops = attach_points(src.stops, src.address_geocodes, "address").filter("lat is not null and long is not null")
    return stops.select("row_no", "stop_id", "reason", "response_time", "lat", "long")


def burst_stops(stops: DataFrame) -> DataFrame:
    """The stops that belong to a burst, with its ``burst_id``."""
    clusters = density_clusters(stops.select(F.col("row_no").alias("id"), F.col("response_time").alias("ts"), "lat", "long"),
                                radius_m=SITE_RADIUS_M, span_hours=BURST_HOURS, min_others=BURST_OTHERS)
    return stops.join(clusters.select(F.col("id").alias("row_no"), F.col("cluster").alias("burst_id")), "row_no")


def stop_bursts(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Bursts of police stops, such as saturation patrols and checkpoints, with
    their size, time and centre. The stops of each burst are written as Parquet
    to ``out_dir`` (else a new folder in the shared scratch space)."""
    path = out_dir or fresh_subdir(spark, "burst-stops")
    burst_stops(located_stops(Prepared.of(spark, root))).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).groupBy("burst_id").agg(
        F.count(F.lit(1)).alias("stops"), F.count_if(F.col("reason") == "Pedestrian Check").alias("pedestrian_checks"),
        F.min("response_time").alias("first_stop"), F.max("response_time").alias("last_stop"),
        F.avg("lat").alias("lat"), F.avg("long").alias("long"))
