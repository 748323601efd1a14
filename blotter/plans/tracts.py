"""Tables with one row per in-city tract, or per tract and month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.numeric import safe_div
from blotter.functions.temporal import month_start
from blotter.operators.logistic import logistic_regression
from blotter.operators.rates import attach_scalars
from blotter.plans.linkage import LinkInputs, all_links, arrest_links
from blotter.plans.population import tract_dimension
from blotter.plans.prepare import JAIL_ADDRESS, attach_points
from blotter.plans.prepared import Prepared


def city_tracts(src: Prepared) -> DataFrame:
    """Ids of the tracts inside the city."""
    return src.area_labels.filter((F.col("geo_level") == "tract") & (F.col("in_city") == 1)).select("geoid")


def stop_outcomes_by_tract(spark: SparkSession, root: str) -> DataFrame:
    """Share of each in-city tract's traffic stops that led to an arrest or a
    ticket, for comparing what stops lead to across areas."""
    li = LinkInputs(spark, root)
    links = all_links(li).groupBy("stop_id").agg(F.max((F.col("kind") == "arrest").cast("int")).alias("_a"),
                                                 F.max((F.col("kind") == "citation").cast("int")).alias("_c"))
    stops = li.stops.filter(F.col("reason") == "Traffic Stop").select("stop_id", "address").join(links, "stop_id", "left")
    # Counted by address first, so that only counts are looked up and shuffled.
    counts = stops.groupBy("address").agg(
        F.count(F.lit(1)).alias("stops"), F.count_if(F.col("_a") == 1).alias("to_arrest"),
        F.count_if(F.col("_c") == 1).alias("to_citation"), F.count("_a").alias("to_either"))
    per = (attach_points(counts, li.geocodes, "address").filter(F.col("geoid").isNotNull())
           .groupBy("geoid").agg(*[F.sum(c).alias(c) for c in ("stops", "to_arrest", "to_citation", "to_either")]))
    return city_tracts(li.src).join(per, "geoid", "left").select(
        "geoid", "stops", "to_arrest", "to_citation", "to_either", safe_div("to_arrest", "stops").alias("arrest_share"),
        safe_div("to_citation", "stops").alias("citation_share"), safe_div("to_either", "stops").alias("either_share"))


def stop_arrest_model(spark: SparkSession, root: str) -> DataFrame:
    """Which stops end in an arrest: a logistic regression over the stops in
    in-city tracts that tells apart the effects of the tract's non-White share,
    of its poverty and of the kind of stop (pedestrian check or traffic stop)."""
    li = LinkInputs(spark, root)
    arrested = arrest_links(li).select("stop_id", F.lit(1).alias("_arrest")).distinct()
    stops = li.stops.select("stop_id", "address", (F.col("reason") == "Pedestrian Check").cast("int").alias("pedestrian")) \
        .join(arrested, "stop_id", "left").withColumn("arrest", F.coalesce("_arrest", F.lit(0)))
    # Counted by address first, so that only counts are looked up and shuffled.
    counts = stops.groupBy("address", "pedestrian", "arrest").agg(F.count(F.lit(1)).alias("stops"))
    rows = attach_points(counts, li.geocodes, "address").join(
        tract_dimension(spark, li.src).select("geoid", "non_white", "poverty"), "geoid")
    model = logistic_regression(rows, "arrest", ["pedestrian", "non_white", "poverty"], "stops")
    return model.select("term", "coefficient", "std_error", F.exp("coefficient").alias("odds_ratio"),
                        F.col("n").alias("stops"), F.col("hits").alias("with_arrest"))


#: Columns of the monthly panel, by the source that records them.
PANEL = {"stops": ("traffic_stops", "pedestrian_checks"), "arrests": ("arrests",), "encounters": ("encounters",)}


def tract_month_panel_from(events: DataFrame, tracts: DataFrame) -> DataFrame:
    """Monthly counts for every tract from ``events`` (``source, column, geoid, month``).

    A null ``column`` marks an event that only shows that its source was
    recording in that month."""
    counted = [c for columns in PANEL.values() for c in columns]
    cells = events.groupBy("geoid", "month").agg(
        *[F.count_if(F.col("column") == c).alias(f"_{c}") for c in counted],
        *[F.count_if(F.col("source") == s).alias(f"_any_{s}") for s in PANEL])
    ends = []
    for s in PANEL:
        seen = F.when(F.col(f"_any_{s}") > 0, F.col("month"))
        ends += [F.min(seen).alias(f"_from_{s}"), F.max(seen).alias(f"_to_{s}")]
    ranges = cells.agg(*ends, F.min("month").alias("_from"), F.max("month").alias("_to"))
    months = attach_scalars(tracts, ranges).withColumn(
        "month", F.explode(F.sequence("_from", "_to", F.expr("INTERVAL 1 MONTH"))))
    out = months.join(cells, ["geoid", "month"], "left")
    return out.select("geoid", "month", *[
        F.when(F.col("month").between(F.col(f"_from_{s}"), F.col(f"_to_{s}")), F.coalesce(F.col(f"_{c}"), F.lit(0))).alias(c)
        for s, columns in PANEL.items() for c in columns])


def tract_month_panel(spark: SparkSession, root: str) -> DataFrame:
    """Monthly stops, arrests (without those at the jail) and ticket encounters
    of every in-city tract, quiet months included: the base for trends and
    before-and-after studies. A source's columns are null in months before its
    first or after its last event, when nothing was recorded."""
    li = LinkInputs(spark, root)
    src = li.src
    stops = li.stops.select(
        F.lit("stops").alias("source"),
        F.when(F.col("reason") == "Traffic Stop", "traffic_stops").otherwise("pedestrian_checks").alias("column"),
        F.col("response_time").alias("ts"), F.col("address").alias("location"))
    arrests = src.arrests.select(
        "arrest_id", F.col("arrest_date").alias("ts"), F.col("arrest_location").alias("location")).distinct()
    arrests = arrests.select(
        F.lit("arrests").alias("source"),
        F.when(~F.col("location").eqNullSafe(JAIL_ADDRESS), "arrests").alias("column"), "ts", "location")
    encounters = li.encounters(end=None).select(
        F.lit("encounters").alias("source"), F.lit("encounters").alias("column"), "ts", "location")
    events = attach_points(stops.unionByName(arrests).unionByName(encounters), li.geocodes, "location")
    events = events.select("source", "column", "geoid", month_start("ts").alias("month"))
    return tract_month_panel_from(events, city_tracts(src))


#: Reference SQL (DuckDB) for ``tract_month_panel``.
TRACT_MONTH_PANEL_SQL = """
WITH e AS (
  SELECT 'stops' AS source, any_value(problem) LIKE '%Traffic Stop' AS traffic, any_value(response_time) AS ts,
         any_value(address) AS location
  FROM dispatch_calls
  WHERE problem IN ('*Traffic Stop', 'Traffic Stop', '*Pedestrian Check', 'Pedestrian Check') GROUP BY call_no
  UNION ALL
  SELECT 'arrests', NULL, arrest_date, arrest_location FROM arrest_charges WHERE arrest_date < TIMESTAMP '2018-01-01'
  GROUP BY arrest_date, arrest_location, age, race, sex, ethnicity
  UNION ALL
  SELECT 'encounters', NULL, violation_date, violation_location FROM traffic_citations
  GROUP BY violation_date, violation_location, sex, coalesce(race, 'U')
),
m AS (SELECT e.*, geoid, CAST(date_trunc('month', ts) AS DATE) AS month
      FROM e LEFT JOIN address_geocodes g ON g.address = e.location),
r AS (SELECT source, min(month) AS first, max(month) AS last FROM m GROUP BY source),
spine AS (
  SELECT geoid, CAST(unnest(generate_series((SELECT min(first) FROM r), (SELECT max(last) FROM r), INTERVAL 1 MONTH))
                     AS DATE) AS month
  FROM area_labels WHERE geo_level = 'tract' AND in_city = 1
),
n AS (
  SELECT geoid, month, count(*) FILTER (WHERE source = 'stops' AND traffic) AS t,
         count(*) FILTER (WHERE source = 'stops' AND NOT traffic) AS p,
         count(*) FILTER (WHERE source = 'arrests' AND location <> '1100 W COURTHOUSE SQ') AS a,
         count(*) FILTER (WHERE source = 'encounters') AS c
  FROM m GROUP BY ALL
)
SELECT s.geoid, s.month,
       CASE WHEN EXISTS (FROM r WHERE source = 'stops' AND s.month BETWEEN first AND last) THEN coalesce(t, 0) END
         AS traffic_stops,
       CASE WHEN EXISTS (FROM r WHERE source = 'stops' AND s.month BETWEEN first AND last) THEN coalesce(p, 0) END
         AS pedestrian_checks,
       CASE WHEN EXISTS (FROM r WHERE source = 'arrests' AND s.month BETWEEN first AND last) THEN coalesce(a, 0) END
         AS arrests,
       CASE WHEN EXISTS (FROM r WHERE source = 'encounters' AND s.month BETWEEN first AND last) THEN coalesce(c, 0) END
         AS encounters
FROM spine s LEFT JOIN n ON n.geoid = s.geoid AND n.month = s.month
"""
