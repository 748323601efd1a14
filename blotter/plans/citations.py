"""Traffic-ticket analyses: disparities by race, category mixes, licence-only
encounters, tract rates and cohort comparisons.

A ticket line belongs to one encounter (``citation_id``). Analyses first
reduce lines to one row per encounter with one aggregation on that id, then
work on encounters; Latino/Hispanic is counted as White, as in the published
figures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.numeric import per_capita, safe_div
from blotter.operators.rates import ratio_to_reference, share_within
from blotter.plans.population import city_population_from, race_denominators, tract_dimension_from
from blotter.plans.prepare import attach_points
from blotter.plans.prepared import Prepared

#: Years covered by the ticket data (2016 and 2017).
CITATION_YEARS = 2
#: Categories whose tickets make a licence-only encounter.
LICENSE_CATEGORIES = ("License", "Insurance")


def fold_race(col="race"):
    """Latino/Hispanic counted as White."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c == "Latino/Hispanic", F.lit("White")).otherwise(c)


class CitationInputs:
    def __init__(self, spark: SparkSession, root: str):
        self.src = Prepared.of(spark, root)
        self.tickets = self.src.citations \
            .withColumn("race", fold_race())
        self.city_pop = city_population_from(self.src.area_estimates)
        self.pops = race_denominators(self.city_pop, 2)

    def encounters(self) -> DataFrame:
        """One row per encounter: race, location, tickets and licence-only flag."""
        lic = F.coalesce(F.col("citation").isin(*LICENSE_CATEGORIES), F.lit(False)).cast("int")
        return self.tickets.groupBy("citation_id").agg(
            F.first("race").alias("race"), F.first("violation_location").alias("violation_location"),
            F.first("violation_date").alias("violation_date"),
            F.count(F.lit(1)).alias("tickets"), F.min(lic).alias("license_only"))


def _with_rates(df: DataFrame, pops: DataFrame, counts: dict[str, str]) -> DataFrame:
    p = pops.select(F.col("race").alias("_pr"), "population")
    df = df.join(F.broadcast(p), F.col("race") == F.col("_pr"), "left").drop("_pr")
    pop = F.when(F.col("race") != "Unknown", F.col("population"))
    for src_col, out in counts.items():
        df = df.withColumn(out, per_capita(src_col, pop, CITATION_YEARS))
    return df.drop("population")


def _with_all(per_race: DataFrame, all_row: DataFrame) -> DataFrame:
    return per_race.unionByName(all_row.withColumn("race", F.lit("All")))


def citation_disparity(spark: SparkSession, root: str) -> DataFrame:
    """Tickets, encounters, encounter share, annual rate per 1,000 residents and
    ratio to White, by race and citywide."""
    c = CitationInputs(spark, root)
    enc = c.encounters()
    per_race = enc.groupBy("race").agg(F.sum("tickets").alias("tickets"), F.count(F.lit(1)).alias("encounters"))
    total = enc.agg(F.sum("tickets").alias("tickets"), F.count(F.lit(1)).alias("encounters"))
    df = _with_all(per_race.withColumn("share", safe_div(F.col("encounters"), F.sum("encounters").over(
        Window.partitionBy()))), total.withColumn("share", F.lit(1.0)))
    df = _with_rates(df, c.pops, {"encounters": "rate"})
    df = df.withColumn("ratio", ratio_to_reference("rate", "race", "White"))
    return df.select("race", F.col("tickets").cast("long").alias("tickets"), "encounters", "share", "rate", "ratio")


def citation_types(spark: SparkSession, root: str) -> DataFrame:
    """Citation category mix by race (and All), with per-ticket and per-encounter
    rates, ratios to White and the race's population share."""
    c = CitationInputs(spark, root)
    per_enc = c.tickets.groupBy("citation_id", "citation").agg(
        F.first("race").alias("race"), F.count(F.lit(1)).alias("tickets"))
    per_race = per_enc.groupBy("citation", "race").agg(
        F.sum("tickets").alias("tickets"), F.count(F.lit(1)).alias("encounters"))
    all_race = per_enc.groupBy("citation").agg(
        F.sum("tickets").alias("tickets"), F.count(F.lit(1)).alias("encounters"))
    df = _with_all(per_race, all_race)
    df = df.withColumn("share", share_within("tickets", ["race"]))
    df = _with_rates(df, c.pops, {"tickets": "ticket_rate", "encounters": "encounter_rate"})
    df = df.withColumn("ratio", ratio_to_reference("encounter_rate", "race", "White", ["citation"]))
    shares = F.broadcast(c.city_pop.filter(F.col("method") == 2)
                         .select(F.col("race").alias("_pr"), F.col("share").alias("pop_share")))
    df = df.join(shares, F.col("race") == F.col("_pr"), "left").drop("_pr")
    return df.select("citation", "race", F.col("tickets").cast("long").alias("tickets"), "encounters", "share",
                     "ticket_rate", "encounter_rate", "ratio", "pop_share")


def license_only_disparity(spark: SparkSession, root: str) -> DataFrame:
    """Encounters whose every ticket is for licence or insurance: count, share,
    annual rate and ratio to White, by race and citywide."""
    c = CitationInputs(spark, root)
    enc = c.encounters()
    aggs = [F.count(F.lit(1)).alias("encounters"), F.sum("license_only").cast("long").alias("license_only")]
    df = _with_all(enc.groupBy("race").agg(*aggs), enc.agg(*aggs))
    df = df.withColumn("share", safe_div("license_only", "encounters"))
    df = _with_rates(df, c.pops, {"license_only": "rate"})
    df = df.withColumn("ratio", ratio_to_reference("rate", "race", "White"))
    return df.select("race", "encounters", "license_only", "share", "rate", "ratio")


def tract_citation_rates(spark: SparkSession, root: str) -> DataFrame:
    """Encounter and licence-only encounter rates per in-city tract, and pooled
    (ratio of sums) rates for the north region and the rest of the city."""
    c = CitationInputs(spark, root)
    enc = attach_points(c.encounters(), c.src.address_geocodes, "violation_location")
    counts = enc.filter(F.col("geoid").isNotNull()).groupBy("geoid").agg(
        F.count(F.lit(1)).alias("encounters"), F.sum("license_only").cast("long").alias("license_only"))
    tracts = tract_dimension_from(c.src.area_estimates, c.src.area_labels).select(
        "geoid", F.col("tot_pop").alias("population"), "north_region")
    t = tracts.join(counts, "geoid", "left")
    tract_rows = t.select(F.lit("tract").alias("level"), F.col("geoid").alias("area"), "encounters",
                          "license_only", "population")
    region = t.groupBy(F.when(F.col("north_region") == 1, "north").otherwise("rest").alias("area")).agg(
        F.sum("encounters").cast("long").alias("encounters"), F.sum("license_only").cast("long").alias("license_only"),
        F.sum("population").alias("population"))
    out = tract_rows.unionByName(region.withColumn("level", F.lit("region")))
    return out.select("level", "area", "encounters", "license_only", "population",
                      per_capita("encounters", "population", CITATION_YEARS).alias("rate"),
                      per_capita("license_only", "population", CITATION_YEARS).alias("license_only_rate"))


def citation_cohorts(spark: SparkSession, root: str, top_locations: int = 3,
                     top_officers: int = 10) -> DataFrame:
    """Citation category mix side by side for the city, the north region, the
    rest of the city, the busiest locations and the busiest officers.

    The busiest locations and officers are top-k lists (bounded by k) and are
    broadcast; the cohorts are then counted in one aggregation pass.
    """
    c = CitationInputs(spark, root)
    t = attach_points(c.tickets, c.src.address_geocodes, "violation_location")
    tracts = (tract_dimension_from(c.src.area_estimates, c.src.area_labels)
                         .select(F.col("geoid").alias("_tg"), F.col("north_region").alias("_north")))
    t = t.join(tracts, F.col("geoid") == F.col("_tg"), "left")
    locs = (c.tickets.filter(F.col("violation_location").isNotNull())
            .groupBy("violation_location").agg(F.count_distinct("citation_id").alias("_n"))
            .orderBy(F.col("_n").desc(), F.col("violation_location").asc()).limit(top_locations)
            .select(F.col("violation_location").alias("_tl")))
    offs = (c.tickets.filter(F.col("officer_no").isNotNull())
            .groupBy("officer_no").agg(F.count(F.lit(1)).alias("_n"))
            .orderBy(F.col("_n").desc(), F.col("officer_no").asc()).limit(top_officers)
            .select(F.col("officer_no").alias("_to")))
    t = (t.join(F.broadcast(locs), F.col("violation_location") == F.col("_tl"), "left")
          .join(F.broadcast(offs), F.col("officer_no") == F.col("_to"), "left"))
    cohorts = {
        "city": F.lit(True),
        "north": F.col("_tg").isNotNull() & (F.col("_north") == 1),
        "rest": F.col("_tg").isNotNull() & (F.col("_north") != 1),
        "top_locations": F.col("_tl").isNotNull(),
        "top_officers": F.col("_to").isNotNull(),
    }
    wide = t.groupBy("citation").agg(*[F.count_if(cond).alias(name) for name, cond in cohorts.items()])
    long = wide.select("citation", F.inline(F.array(*[
        F.struct(F.lit(name).alias("cohort"), F.col(name).alias("n")) for name in cohorts])))
    long = long.withColumn("tickets", F.when(F.col("n") > 0, F.col("n")))
    return long.select("cohort", "citation", "tickets", share_within("tickets", ["cohort"]).alias("share"))


#: Shared part of the reference SQL below: one row per ticket encounter with its
#: folded race, licence-only flag and ticket categories, and the method-2
#: populations (plus All).
_ENCOUNTERS_SQL_BASE = """
WITH full_codes AS (
  SELECT code, code2, any_value(label) AS label FROM recode_lists
  WHERE list_name = 'citation' AND code2 IS NOT NULL GROUP BY code, code2
),
title_codes AS (
  SELECT code, any_value(label) AS label FROM recode_lists
  WHERE list_name = 'citation' AND code2 IS NULL GROUP BY code
),
t AS (
  SELECT x.violation_date, x.violation_location, x.sex, coalesce(x.race, 'U') AS race_code,
         coalesce(f.label, tc.label, 'Other violation') AS citation
  FROM traffic_citations x
  LEFT JOIN full_codes f ON f.code = x.charge_title AND f.code2 = x.charge_section
  LEFT JOIN title_codes tc ON tc.code = x.charge_title
),
enc AS (
  SELECT violation_location,
         CASE race_code WHEN 'A' THEN 'Asian' WHEN 'B' THEN 'Black' WHEN 'I' THEN 'Native American'
                        WHEN 'H' THEN 'White' WHEN 'U' THEN 'Unknown' WHEN 'W' THEN 'White' END AS race,
         count(*) AS tickets, bool_and(citation IN ('License', 'Insurance')) AS license_only,
         list(citation) AS cats
  FROM t GROUP BY violation_date, violation_location, sex, race_code
),
pv AS (
  SELECT variable, any_value(estimate) AS v FROM area_estimates WHERE geo_level = 'place' GROUP BY variable
),
pw AS (
  SELECT
    max(v) FILTER (WHERE variable = 'white_pop') AS white, max(v) FILTER (WHERE variable = 'black_pop') AS black,
    max(v) FILTER (WHERE variable = 'native_am_pop') AS native, max(v) FILTER (WHERE variable = 'asian_pop') AS asian,
    max(v) FILTER (WHERE variable = 'tot_pop') AS total, max(v) FILTER (WHERE variable = 'two_more_total') AS multi,
    max(v) FILTER (WHERE variable = 'two_more_black_white') AS bw,
    max(v) FILTER (WHERE variable = 'two_more_black_native') AS bn,
    max(v) FILTER (WHERE variable = 'two_more_white_native') AS wn,
    max(v) FILTER (WHERE variable = 'two_more_white_asian') AS wa
  FROM pv
),
pop AS (
  SELECT 'White' AS race, white AS population FROM pw
  UNION ALL SELECT 'Black', black + bw + bn FROM pw
  UNION ALL SELECT 'Native American', native + wn FROM pw
  UNION ALL SELECT 'Asian', asian + wa FROM pw
  UNION ALL SELECT 'All', total - (multi - (bw + bn + wn + wa)) FROM pw
)
"""

#: Reference SQL (DuckDB) for ``citation_disparity``.
CITATION_DISPARITY_SQL = _ENCOUNTERS_SQL_BASE + """
, g AS (
  SELECT race, sum(tickets) AS tickets, count(*) AS encounters FROM enc GROUP BY race
  UNION ALL SELECT 'All', sum(tickets), count(*) FROM enc
),
r AS (
  SELECT g.race, CAST(g.tickets AS BIGINT) AS tickets, g.encounters,
         g.encounters / (SELECT count(*) FROM enc) AS share,
         CASE WHEN p.population <> 0 THEN g.encounters / (2 * p.population) * 1000 END AS rate
  FROM g LEFT JOIN pop p ON p.race = g.race
)
SELECT r.*, CASE WHEN w.rate <> 0 THEN r.rate / w.rate END AS ratio
FROM r LEFT JOIN r w ON w.race = 'White'
"""

#: Reference SQL (DuckDB) for ``license_only_disparity``.
LICENSE_ONLY_DISPARITY_SQL = _ENCOUNTERS_SQL_BASE + """
, g AS (
  SELECT race, count(*) AS encounters, count(*) FILTER (WHERE license_only) AS license_only FROM enc GROUP BY race
  UNION ALL SELECT 'All', count(*), count(*) FILTER (WHERE license_only) FROM enc
),
r AS (
  SELECT g.race, g.encounters, g.license_only,
         CASE WHEN g.encounters > 0 THEN g.license_only / g.encounters END AS share,
         CASE WHEN p.population <> 0 THEN g.license_only / (2 * p.population) * 1000 END AS rate
  FROM g LEFT JOIN pop p ON p.race = g.race
)
SELECT r.*, CASE WHEN w.rate <> 0 THEN r.rate / w.rate END AS ratio
FROM r LEFT JOIN r w ON w.race = 'White'
"""

#: Reference SQL (DuckDB) for ``citation_types``.
CITATION_TYPES_SQL = _ENCOUNTERS_SQL_BASE + """
, lines AS (SELECT race, unnest(cats) AS citation FROM enc),
g AS (
  SELECT citation, race, count(*) AS tickets FROM lines GROUP BY ALL
  UNION ALL SELECT citation, 'All', count(*) FROM lines GROUP BY ALL
),
e AS (
  SELECT citation, race, count(*) AS encounters
  FROM (SELECT DISTINCT e, race, citation FROM (SELECT row_number() OVER () AS e, race, cats FROM enc),
        LATERAL (SELECT unnest(cats) AS citation))
  GROUP BY ALL
),
ea AS (SELECT citation, 'All' AS race, sum(encounters) AS encounters FROM e GROUP BY citation),
j AS (
  SELECT g.citation, g.race, g.tickets, coalesce(e.encounters, ea.encounters) AS encounters
  FROM g LEFT JOIN e ON e.citation = g.citation AND e.race = g.race
         LEFT JOIN ea ON ea.citation = g.citation AND g.race = 'All'
),
r AS (
  SELECT j.*, j.tickets / sum(j.tickets) OVER (PARTITION BY j.race) AS share,
         CASE WHEN p.population <> 0 THEN j.tickets / (2 * p.population) * 1000 END AS ticket_rate,
         CASE WHEN p.population <> 0 THEN j.encounters / (2 * p.population) * 1000 END AS encounter_rate
  FROM j LEFT JOIN pop p ON p.race = j.race
),
ps AS (
  SELECT race, round_even(CAST(population / (SELECT population FROM pop WHERE race = 'All') AS DECIMAL(38, 12)), 3)
         AS pop_share
  FROM pop WHERE race <> 'All'
)
SELECT r.citation, r.race, CAST(r.tickets AS BIGINT) AS tickets, CAST(r.encounters AS BIGINT) AS encounters, r.share,
       r.ticket_rate, r.encounter_rate,
       CASE WHEN w.encounter_rate <> 0 THEN r.encounter_rate / w.encounter_rate END AS ratio,
       CAST(ps.pop_share AS DOUBLE) AS pop_share
FROM r LEFT JOIN r w ON w.citation = r.citation AND w.race = 'White'
       LEFT JOIN ps ON ps.race = r.race
"""

#: Reference SQL (DuckDB) for ``tract_citation_rates``.
TRACT_CITATION_RATES_SQL = _ENCOUNTERS_SQL_BASE + """
, cnt AS (
  SELECT a.geoid, count(*) AS encounters, count(*) FILTER (WHERE license_only) AS license_only
  FROM enc JOIN address_geocodes a ON a.address = enc.violation_location
  WHERE a.geoid IS NOT NULL GROUP BY a.geoid
),
tv AS (SELECT geoid, max(estimate) FILTER (WHERE variable = 'tot_pop') AS tot_pop
       FROM area_estimates WHERE geo_level = 'tract' GROUP BY geoid),
tr AS (
  SELECT l.geoid, CASE WHEN l.north_region = 1 THEN 'north' ELSE 'rest' END AS region,
         c.encounters, c.license_only, CAST(tv.tot_pop AS DOUBLE) AS population
  FROM area_labels l LEFT JOIN tv ON tv.geoid = l.geoid LEFT JOIN cnt c ON c.geoid = l.geoid
  WHERE l.geo_level = 'tract' AND l.in_city = 1
),
u AS (
  SELECT 'tract' AS level, geoid AS area, encounters, license_only, population FROM tr
  UNION ALL
  SELECT 'region', region, sum(encounters), sum(license_only), sum(population) FROM tr GROUP BY region
)
SELECT level, area, CAST(encounters AS BIGINT) AS encounters, CAST(license_only AS BIGINT) AS license_only,
       population,
       CASE WHEN population <> 0 THEN encounters / (2 * population) * 1000 END AS rate,
       CASE WHEN population <> 0 THEN license_only / (2 * population) * 1000 END AS license_only_rate
FROM u
"""


def _citation_cohorts_sql() -> str:
    from blotter.plans.prepare import PREPARE_CITATIONS_WITHOUT_ID_SQL

    return f"WITH p AS ({PREPARE_CITATIONS_WITHOUT_ID_SQL})" + """
, g AS (
  SELECT p.*, l.geoid AS tract, coalesce(l.north_region, 0) AS north
  FROM p LEFT JOIN address_geocodes a ON a.address = p.violation_location
         LEFT JOIN area_labels l ON l.geoid = a.geoid AND l.geo_level = 'tract' AND l.in_city = 1
),
tl AS (
  SELECT violation_location FROM p WHERE violation_location IS NOT NULL GROUP BY violation_location
  ORDER BY count(DISTINCT (violation_date, violation_location, sex, race)) DESC, violation_location LIMIT 3
),
tof AS (
  SELECT officer_no FROM p WHERE officer_no IS NOT NULL GROUP BY officer_no
  ORDER BY count(*) DESC, officer_no LIMIT 10
),
c AS (
  SELECT 'city' AS cohort, citation FROM g
  UNION ALL SELECT 'north', citation FROM g WHERE tract IS NOT NULL AND north = 1
  UNION ALL SELECT 'rest', citation FROM g WHERE tract IS NOT NULL AND north <> 1
  UNION ALL SELECT 'top_locations', citation FROM g WHERE violation_location IN (SELECT violation_location FROM tl)
  UNION ALL SELECT 'top_officers', citation FROM g WHERE officer_no IN (SELECT officer_no FROM tof)
),
cnt AS (SELECT cohort, citation, count(*) AS n FROM c GROUP BY ALL),
grid AS (
  SELECT k.cohort, x.citation
  FROM (VALUES ('city'), ('north'), ('rest'), ('top_locations'), ('top_officers')) k(cohort),
       (SELECT DISTINCT citation FROM g) x
)
SELECT grid.cohort, grid.citation, cnt.n AS tickets,
       cnt.n / sum(cnt.n) OVER (PARTITION BY grid.cohort) AS share
FROM grid LEFT JOIN cnt ON cnt.cohort = grid.cohort AND cnt.citation = grid.citation
"""


#: Reference SQL (DuckDB) for ``citation_cohorts``.
CITATION_COHORTS_SQL = _citation_cohorts_sql()
