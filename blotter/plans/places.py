"""What police do at a place over time: return visits and activity near sites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.functions.numeric import row_sum, safe_div
from blotter.functions.temporal import minutes_between
from blotter.operators.linkage import latitude_bound, points_within
from blotter.operators.ordered import next_value
from blotter.operators.rates import attach_scalars
from blotter.operators.stats import exact_median
from blotter.plans.linkage import LinkInputs
from blotter.plans.prepare import JAIL_ADDRESS, SITE_ADDRESS, SITE_RADIUS_M, attach_points
from blotter.plans.prepared import Prepared

#: Years that every source covers.
SHARED_YEARS = (2016, 2017)
#: Sites profiled when the user gives no list: name and raw address.
SITES = (("headquarters", "600 CIVIC CENTER PL"), ("jail", JAIL_ADDRESS), ("mall", SITE_ADDRESS))


def police_events(spark: SparkSession, root: str) -> DataFrame:
    """Distinct stops, arrests and ticket encounters of all years as ``kind, ts, location``."""
    inputs = LinkInputs(spark, root)
    arrests = inputs.src.arrests
    arrests = arrests.select("arrest_id", F.col("arrest_date").alias("ts"), F.col("arrest_location").alias("location"))
    return (inputs.stops.select(F.lower("reason").alias("kind"), F.col("response_time").alias("ts"),
                                F.col("address").alias("location"))
            .unionByName(arrests.distinct().select(F.lit("arrest").alias("kind"), "ts", "location"))
            .unionByName(inputs.encounters(end=None).select(F.lit("citation").alias("kind"), "ts", "location")))


def place_returns_from(events: DataFrame) -> DataFrame:
    """Time to, and kind of, the next event at the same place, from ``kind, ts, place``."""
    # Events of one moment share what comes next, so it is looked up per distinct moment.
    moments = events.groupBy("place", "ts").agg(F.min("kind").alias("first_kind"))
    moments = next_value(moments, ["place"], [F.col("ts")], F.struct("ts", "first_kind"), "next")
    after = events.join(moments, ["place", "ts"]).select(
        "kind", F.col("next.first_kind").alias("next_kind"), (minutes_between("ts", "next.ts") / 60).alias("hours"))
    by = ["kind", "next_kind"]
    counts = after.groupBy(*by).agg(F.count(F.lit(1)).alias("events"))
    both = counts.unionByName(exact_median(after, by, "hours", "median_hours"), allowMissingColumns=True)
    out = both.groupBy(*by).agg(F.max("events").alias("events"), F.max("median_hours").alias("median_hours"))
    totals = counts.groupBy("kind").agg(F.sum("events").alias("_all"))
    return out.join(totals, "kind").select(*by, "events", safe_div("events", "_all").alias("share"), "median_hours")


def place_returns(spark: SparkSession, root: str) -> DataFrame:
    """How soon, and for what, police are next at the same place after a stop, an
    arrest or a ticket, in the years that all sources cover."""
    places = Prepared.of(spark, root).address_geocodes.select(
        F.col("address").alias("location"), F.col("arc_address").alias("place"))
    events = police_events(spark, root).filter(F.year("ts").between(*SHARED_YEARS))
    return place_returns_from(events.join(places, "location").select("kind", "ts", "place"))


def site_activity_from(events: DataFrame, geocodes: DataFrame, sites: DataFrame,
                       radius_m: float = SITE_RADIUS_M) -> DataFrame:
    """Yearly events within ``radius_m`` of each site.

    ``events`` has ``kind, ts, location`` and ``sites`` the user's ``site`` and
    ``address``. Distances are taken between distinct points, however many
    events or sites share one."""
    source = F.when(F.col("kind").isin("arrest", "citation"), F.col("kind")).otherwise("stop")
    events = attach_points(events, geocodes, "location").groupBy(
        source.alias("source"), F.year("ts").cast("int").alias("year"), "lat", "long").agg(F.count(F.lit(1)).alias("n"))
    sites = attach_points(sites.select(F.struct("site").alias("site"), "address"), geocodes, "address").select(
        "site", F.col("lat").alias("s_lat"), F.col("long").alias("s_long")).distinct()
    near = points_within(events.filter("lat is not null and long is not null"),
                         sites.filter("s_lat is not null and s_long is not null"), radius_m,
                         a_cols=("lat", "long"), max_abs_lat=latitude_bound(geocodes))
    near = near.join(sites, ["s_lat", "s_long"]).select("site", "lat", "long").distinct()
    counts = events.join(near, ["lat", "long"]).groupBy("site", "year").pivot(
        "source", ["stop", "arrest", "citation"]).agg(F.sum("n"))
    # One row with a few years, each with the sources that recorded anything.
    recorded = events.groupBy("year").agg(F.collect_set("source").alias("sources")).agg(
        F.collect_list(F.struct("year", "sources")).alias("_years"))
    spine = attach_scalars(sites.groupBy("site").agg(F.count("s_lat").alias("_points")), recorded).select(
        "site", "_points", F.inline("_years"))
    columns = {"stops": "stop", "arrests": "arrest", "encounters": "citation"}
    out = spine.join(counts, ["site", "year"], "left").select("site.site", "year", *[
        F.when((F.col("_points") > 0) & F.array_contains("sources", kind), F.coalesce(kind, F.lit(0))).alias(name)
        for name, kind in columns.items()])
    return out.withColumn("total", row_sum(*columns))


def site_activity(spark: SparkSession, root: str, sites: DataFrame | None = None) -> DataFrame:
    """Yearly stops, arrests and ticket encounters near each site of the user's
    list (``site``, ``address``), such as a jail or a mall. A count is null when
    its source has no event that year or the site has no point."""
    if sites is None:
        schema = T.StructType([T.StructField("site", T.StringType()), T.StructField("address", T.StringType())])
        sites = spark.createDataFrame(list(SITES), schema)
    return site_activity_from(police_events(spark, root), Prepared.of(spark, root).address_geocodes, sites)


#: Reference SQL (DuckDB): events of all years as ``kind, ts, location``, the start of the queries below.
_POLICE_EVENTS_SQL = """
WITH e AS (
  SELECT lower(ltrim(any_value(problem), '*')) AS kind, any_value(response_time) AS ts, any_value(address) AS location
  FROM dispatch_calls
  WHERE problem IN ('*Traffic Stop', 'Traffic Stop', '*Pedestrian Check', 'Pedestrian Check') GROUP BY call_no
  UNION ALL
  SELECT 'arrest', arrest_date, arrest_location FROM arrest_charges WHERE arrest_date < TIMESTAMP '2018-01-01'
  GROUP BY arrest_date, arrest_location, age, race, sex, ethnicity
  UNION ALL
  SELECT 'citation', violation_date, violation_location FROM traffic_citations
  GROUP BY violation_date, violation_location, sex, coalesce(race, 'U')
)
"""

#: Reference SQL (DuckDB) for ``place_returns``.
PLACE_RETURNS_SQL = _POLICE_EVENTS_SQL + """
, p AS (
  SELECT kind, ts, arc_address AS place FROM e JOIN address_geocodes g ON g.address = e.location
  WHERE year(ts) IN (2016, 2017)
),
m AS (SELECT place, ts, min(kind) AS first_kind FROM p GROUP BY ALL),
n AS (SELECT *, lead(ts) OVER w AS next_ts, lead(first_kind) OVER w AS next_kind FROM m
      WINDOW w AS (PARTITION BY place ORDER BY ts))
SELECT kind, next_kind, count(*) AS events, count(*) / sum(count(*)) OVER (PARTITION BY kind) AS share,
       median(date_diff('microsecond', ts, next_ts) / 3600000000.0) AS median_hours
FROM p JOIN n USING (place, ts) GROUP BY kind, next_kind
"""

#: Reference SQL (DuckDB) for ``site_activity`` with the sites of ``SITES``.
SITE_ACTIVITY_SQL = _POLICE_EVENTS_SQL + """
, s AS (
  SELECT site, lat AS s_lat, long AS s_long
  FROM (VALUES ('headquarters', '600 CIVIC CENTER PL'), ('jail', '1100 W COURTHOUSE SQ'),
               ('mall', '2400 E MALL RING RD')) v(site, address) LEFT JOIN address_geocodes USING (address)
),
p AS (
  SELECT CASE WHEN kind IN ('arrest', 'citation') THEN kind ELSE 'stop' END AS source, CAST(year(ts) AS INTEGER) AS year,
         lat, long
  FROM e LEFT JOIN address_geocodes g ON g.address = e.location
),
c AS (
  SELECT site, s.s_lat IS NOT NULL AS located, year, source,
         count(*) FILTER (WHERE 2 * 6378137.0 * asin(sqrt(pow(sin(radians(s_lat - lat) / 2), 2)
           + cos(radians(lat)) * cos(radians(s_lat)) * pow(sin(radians(s_long - long) / 2), 2))) < 402.4) AS n
  FROM s CROSS JOIN p GROUP BY ALL
),
w AS (
  SELECT site, year, max(n) FILTER (WHERE located AND source = 'stop') AS stops,
         max(n) FILTER (WHERE located AND source = 'arrest') AS arrests,
         max(n) FILTER (WHERE located AND source = 'citation') AS encounters
  FROM c GROUP BY site, year
)
SELECT *, coalesce(stops, 0) + coalesce(arrests, 0) + coalesce(encounters, 0) AS total FROM w
"""
