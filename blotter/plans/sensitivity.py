"""How far the published figures depend on choices and on chance."""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.numeric import per_capita, round_half_even, safe_div
from blotter.operators.rates import attach_scalars
from blotter.plans.arrests import ARREST_YEARS, ArrestInputs
from blotter.plans.citations import fold_race
from blotter.plans.linkage import LinkInputs, resolve_links
from blotter.plans.prepared import Prepared

#: Weeks by which events are moved to see how many links are coincidence.
MOVED_WEEKS = 4
#: Latitude of the city, in degrees.
CITY_LATITUDE = 36.14
#: Sun's altitude in degrees at sunset and at the end of civil twilight.
SUNSET, DARK = -0.833, -6.0


def disparity_sensitivity_from(in_city: DataFrame, city_pop: DataFrame) -> DataFrame:
    """The Black-to-White ratio of arrest rates for all combinations of choices."""
    race = F.col("race")
    at_jail, warrant_only = (F.coalesce(F.col(c) == 1, F.lit(False)) for c in ("at_jail", "warrant_only"))
    cells = []
    for latino, jail, warrant in product((0, 1), repeat=3):
        kept = (F.lit(bool(jail)) | ~at_jail) & (F.lit(bool(warrant)) | ~warrant_only)
        white = race.isin("White", "Latino/Hispanic") if latino else race == "White"
        cells.append(F.struct(
            F.lit(latino).alias("latino_as_white"), F.lit(jail).alias("with_jail"), F.lit(warrant).alias("with_warrant_only"),
            F.count_if(kept & (race == "Black")).alias("black_arrests"), F.count_if(kept & white).alias("white_arrests")))
    counts = in_city.agg(F.array(*cells).alias("_cells"))
    pops = city_pop.groupBy("method").agg(*[F.max(F.when(race == r, F.col("population"))).alias(f"_{r}")
                                            for r in ("Black", "White")])
    out = attach_scalars(pops, counts).select("method", "_Black", "_White", F.inline("_cells"))
    rates = [round_half_even(per_capita(f"{r.lower()}_arrests", f"_{r}", ARREST_YEARS), 2).alias(f"{r.lower()}_rate")
             for r in ("Black", "White")]
    return out.select("*", *rates).drop("_Black", "_White").withColumn(
        "ratio", round_half_even(safe_div("black_rate", "white_rate"), 2))


def disparity_sensitivity(spark: SparkSession, root: str) -> DataFrame:
    """How the Black-to-White arrest ratio changes with the choices behind it: the
    population method, and whether arrests of Latinos (as White), at the jail
    and for warrants alone count."""
    a = ArrestInputs(spark, root)
    return disparity_sensitivity_from(a.in_city, a.city_pop)


def chance_links(spark: SparkSession, root: str) -> DataFrame:
    """How many links between stops and arrests or tickets are coincidence.

    Events are linked again with their times moved by whole weeks, which keeps
    the hour and the day of the week. Such links can only be coincidence."""
    li = LinkInputs(spark, root)
    margin = F.make_dt_interval(days=F.lit(7 * MOVED_WEEKS))
    ends = li.stops.agg((F.min("response_time") + margin).alias("_from"), (F.max("response_time") - margin).alias("_to"))
    events = [df.select(F.struct(F.lit(kind).alias("dataset"), F.col(id_col).alias("id")).alias("event"), "ts", "location")
              for kind, id_col, df in (("arrests", "arrest_id", li.arrests()), ("citations", "citation_id", li.encounters()))]
    events = attach_scalars(events[0].unionByName(events[1]), ends).filter(F.col("ts").between(F.col("_from"), F.col("_to")))
    moved = li.event_points(events.drop("_from", "_to"), "event").withColumn(
        "weeks", F.explode(F.sequence(F.lit(-MOVED_WEEKS), F.lit(MOVED_WEEKS))))
    # All cases are searched at once, each moved event as one of its own.
    moved = moved.select(F.struct("event_id.dataset", "event_id.id", "weeks").alias("event_id"),
                         (F.col("e_ts") + F.make_dt_interval(days=F.col("weeks") * 7)).alias("e_ts"), "e_lat", "e_long", "e_arc")
    links = resolve_links(li.best_stop_candidates(moved))
    linked = links.groupBy("event_id.dataset", "event_id.weeks").agg(F.count(F.lit(1)).alias("linked"))
    totals = events.agg(*[F.count_if(F.col("event.dataset") == d).alias(d) for d in ("arrests", "citations")])
    spine = totals.select(F.explode(F.create_map(
        F.lit("arrests"), "arrests", F.lit("citations"), "citations")).alias("dataset", "events")).withColumn(
        "weeks", F.explode(F.sequence(F.lit(-MOVED_WEEKS), F.lit(MOVED_WEEKS))))
    out = spine.join(linked, ["dataset", "weeks"], "left").withColumn("linked", F.coalesce("linked", F.lit(0)))
    cases = Window.partitionBy("dataset")
    return out.select("dataset", "weeks", "events", "linked", safe_div("linked", "events").alias("share"), safe_div(
        F.avg(F.when(F.col("weeks") != 0, F.col("linked"))).over(cases),
        F.max(F.when(F.col("weeks") == 0, F.col("linked"))).over(cases)).alias("chance_share"))


def _sunday(day: Column, month: int, n: int) -> Column:
    """The ``n``-th Sunday of a month in the year of ``day``."""
    first = F.make_date(F.year(day), F.lit(month), F.lit(1))
    return F.next_day(F.date_sub(first, 1), "Sunday") + F.lit(7 * (n - 1))


def sun_sinks_to(day: Column, altitude: float, latitude: float = CITY_LATITUDE) -> Column:
    """Minute of the day, on the wall clock, at which the sun sinks to an altitude in degrees."""
    b = 2 * math.pi * (F.dayofyear(day) - 81) / 365
    equation = 9.87 * F.sin(2 * b) - 7.53 * F.cos(b) - 1.5 * F.sin(b)
    sun, here = F.radians(23.45 * F.sin(b)), math.radians(latitude)
    angle = F.degrees(F.acos((math.sin(math.radians(altitude)) - math.sin(here) * F.sin(sun)) / (math.cos(here) * F.cos(sun))))
    summer = (day >= _sunday(day, 3, 2)) & (day < _sunday(day, 11, 1))
    return 744 - equation + 4 * angle + F.when(summer, 60).otherwise(0)


def daylight_test_from(encounters: DataFrame) -> DataFrame:
    """Encounters by quarter hour, light and race, from ``ts`` and ``race``."""
    day, black = F.to_date("ts"), F.col("race") == "Black"
    second = F.hour("ts") * 3600 + F.minute("ts") * 60 + F.floor(F.second("ts"))
    kept = encounters.filter(F.col("race").isin("Black", "White") & (F.hour("ts") >= 12)).select(
        black.alias("black"), F.floor(second / 900).alias("quarter"), F.when(second / 60 < sun_sinks_to(day, SUNSET), True).when(
            second / 60 > sun_sinks_to(day, DARK), False).alias("light")).filter("light is not null")
    counts = {f"{name}_{race}": F.count_if((F.col("light") == light) & (F.col("black") == (race == "black")))
              for name, light in (("light", True), ("dark", False)) for race in ("black", "white")}
    slots = kept.groupBy("quarter").agg(*[value.alias(name) for name, value in counts.items()])
    slots = slots.withColumns({"_for": F.col("light_black") * F.col("dark_white"), "_against": F.col("light_white") * F.col("dark_black"),
                               "_n": sum((F.col(c) for c in counts), F.lit(0))})
    # Over all slots the ratio compares drivers of the same quarter hour only (Mantel-Haenszel).
    total = slots.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts],
                      F.sum(F.col("_for") / F.col("_n")).alias("_for"), F.sum(F.col("_against") / F.col("_n")).alias("_against"))
    clock = F.format_string("%02d:%02d", F.floor(F.col("quarter") / 4), F.col("quarter") % 4 * 15)
    both = slots.withColumn("slot", clock).drop("quarter", "_n").unionByName(total.withColumn("slot", F.lit("All")))
    return both.select("slot", *counts, safe_div("_for", "_against").alias("odds_ratio"))


def daylight_test(spark: SparkSession, root: str) -> DataFrame:
    """Whether Black drivers make up more of the ticketed in daylight, when they
    can be seen, than after dark at the same time of day."""
    tickets = Prepared.of(spark, root).citations.select("citation_id", "violation_date", "race").distinct()
    return daylight_test_from(tickets.select(F.col("violation_date").alias("ts"), fold_race().alias("race")))


#: Reference SQL (DuckDB) for ``daylight_test``.
DAYLIGHT_TEST_SQL = """
WITH e AS (
  SELECT DISTINCT violation_date AS ts, violation_location, sex, coalesce(race, 'U') AS code,
         CASE WHEN race = 'B' THEN 'b' WHEN race IN ('W', 'H') THEN 'w' END AS race
  FROM traffic_citations
),
d AS (
  SELECT *, hour(ts) * 3600 + minute(ts) * 60 + second(ts) AS s, radians(360.0 * (dayofyear(ts) - 81) / 365) AS b,
         (SELECT max(x) FROM (SELECT unnest(range(make_date(year(ts), 3, 8), make_date(year(ts), 3, 15), INTERVAL 1 DAY)) AS x)
          WHERE dayofweek(x) = 0) AS spring,
         (SELECT max(x) FROM (SELECT unnest(range(make_date(year(ts), 11, 1), make_date(year(ts), 11, 8), INTERVAL 1 DAY)) AS x)
          WHERE dayofweek(x) = 0) AS autumn
  FROM e WHERE race IS NOT NULL AND hour(ts) >= 12
),
q AS (
  SELECT *, 744 - (9.87 * sin(2 * b) - 7.53 * cos(b) - 1.5 * sin(b))
            + CASE WHEN CAST(ts AS DATE) >= spring AND CAST(ts AS DATE) < autumn THEN 60 ELSE 0 END AS noon,
         radians(23.45 * sin(b)) AS dec, radians(36.14) AS lat
  FROM d
),
t AS (
  SELECT s, race, noon + 4 * degrees(acos((sin(radians(-0.833)) - sin(lat) * sin(dec)) / (cos(lat) * cos(dec)))) AS sunset,
         noon + 4 * degrees(acos((sin(radians(-6)) - sin(lat) * sin(dec)) / (cos(lat) * cos(dec)))) AS dark
  FROM q
),
c AS (
  SELECT s // 900 AS k, count(*) FILTER (WHERE race = 'b' AND s / 60.0 < sunset) AS light_black,
         count(*) FILTER (WHERE race = 'w' AND s / 60.0 < sunset) AS light_white,
         count(*) FILTER (WHERE race = 'b' AND s / 60.0 > dark) AS dark_black,
         count(*) FILTER (WHERE race = 'w' AND s / 60.0 > dark) AS dark_white
  FROM t WHERE s / 60.0 < sunset OR s / 60.0 > dark GROUP BY k
)
SELECT printf('%02d:%02d', k // 4, k % 4 * 15) AS slot, light_black, light_white, dark_black, dark_white,
       CASE WHEN light_white * dark_black > 0 THEN light_black * dark_white / (light_white * dark_black) END AS odds_ratio
FROM c
UNION ALL
SELECT 'All', coalesce(sum(light_black), 0), coalesce(sum(light_white), 0), coalesce(sum(dark_black), 0),
       coalesce(sum(dark_white), 0),
       CASE WHEN sum(light_white * dark_black) > 0 THEN
         sum(light_black * dark_white / (light_black + light_white + dark_black + dark_white))
         / sum(light_white * dark_black / (light_black + light_white + dark_black + dark_white)) END
FROM c
"""
