"""Use-of-force analyses: disparities per capita and per arrest, ZIP rates,
force types, injuries, context, trends, deadly force, and the force-to-arrest
candidate links that a reviewer confirms.

Force tables are one row per civilian report and force type, so incidents are
always counted as distinct ``incident_key``; Latino/Hispanic is counted as
White, as in the published figures.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.numeric import per_capita, round_half_even, safe_div
from blotter.functions.temporal import minutes_between, month_start
from blotter.functions.text import before_first_comma, drop_first_token, squish
from blotter.operators.events import attach_event_aggregates
from blotter.operators.linkage import band_join_after
from blotter.operators.rates import attach_scalars, ratio_to_reference, reference_value, share_within
from blotter.operators.stats import pearson
from blotter.plans.arrests import ARREST_YEARS, arrest_level, located_arrests
from blotter.plans.citations import fold_race
from blotter.plans.linkage import score_text_pairs
from blotter.plans.population import city_population_from, race_denominators
from blotter.plans.prepare import prepare_force_from
from blotter.plans.prepared import Prepared

#: Force types with their own per-capita and per-arrest figures.
FOCUS_TYPES = ("Canine", "Taser", "Pepper spray")
#: Force types tracked year by year.
TREND_TYPES = ("Taser", "Canine")
#: Years covered by ZIP-level force rates (2016 and 2017).
ZIP_YEARS = 2
#: ZIP-level rates use incidents from this day on.
ZIP_START = _dt.datetime(2016, 1, 1)


class ForceInputs:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.src = Prepared.of(spark, root)
        self.force = self.src.force

    def folded(self) -> DataFrame:
        return self.force.withColumn("race", fold_race())

    def pops(self) -> DataFrame:
        return race_denominators(city_population_from(self.src.area_estimates), 2)

    def in_city_arrests_by_race(self) -> DataFrame:
        """Distinct in-city arrests per folded race, plus ``All``."""
        arrests = located_arrests(self.src).filter(F.col("in_city") == 1) \
            .withColumn("race", fold_race())
        per = arrests.groupBy("race").agg(F.count(F.lit(1)).alias("arrests"))
        tot = arrests.agg(F.count(F.lit(1)).alias("arrests")).withColumn("race", F.lit("All"))
        return F.broadcast(per.unionByName(tot))


def _join_race(df: DataFrame, other: DataFrame) -> DataFrame:
    o = other.withColumnRenamed("race", "_r")
    return df.join(o, F.col("race") == F.col("_r"), "left").drop("_r")


def force_disparity(spark: SparkSession, root: str) -> DataFrame:
    """Incidents and actions by race with annual rates per 1,000 residents and per
    1,000 in-city arrests, ratios to White, the Black-White per-arrest gap and
    the monthly median of incidents."""
    f = ForceInputs(spark, root)
    df = f.folded()
    aggs = [F.count_distinct("incident_key").alias("incidents"), F.count(F.lit(1)).alias("actions")]
    out = df.groupBy("race").agg(*aggs).unionByName(df.agg(*aggs).withColumn("race", F.lit("All")))
    out = _join_race(_join_race(out, f.pops()), f.in_city_arrests_by_race())
    pop = F.when(F.col("race") != "Unknown", F.col("population"))
    out = (out.withColumn("per_capita", round_half_even(per_capita("incidents", pop, ARREST_YEARS), 2))
              .withColumn("per_arrest", round_half_even(safe_div("incidents", "arrests") * 1000.0, 2)))
    monthly = (df.filter(F.col("date_time").isNotNull())
                 .groupBy(month_start("date_time").alias("m")).agg(F.count_distinct("incident_key").alias("n"))
                 .agg(F.median("n").alias("monthly_median")))
    out = out.join(monthly.withColumn("race", F.lit("All")), "race", "left")
    gap = reference_value("per_arrest", "race", "Black") - reference_value("per_arrest", "race", "White")
    return out.select("race", "incidents", "actions", "per_capita", "per_arrest",
                      ratio_to_reference("per_capita", "race", "White").alias("ratio_capita"),
                      ratio_to_reference("per_arrest", "race", "White").alias("ratio_arrest"),
                      gap.alias("gap"), F.col("monthly_median").cast("double").alias("monthly_median"))


def force_rate_gap(spark: SparkSession, root: str) -> DataFrame:
    """How much more often force is used per arrest for Black than for White
    residents: both per-arrest rates (per 1,000 arrests, 2 places), their
    difference, the percent difference ((Black - White) / White, rounded to 2
    places, times 100), the number of arrests per additional incident
    (1,000 / difference, whole) and arrests per incident for each race (whole).
    One ``(metric, value)`` row each, for the report."""
    f = ForceInputs(spark, root)
    df = f.folded()
    inc = df.groupBy("race").agg(F.count_distinct("incident_key").alias("incidents"))
    rates = _join_race(inc, f.in_city_arrests_by_race()).filter(F.col("race").isin("Black", "White"))
    rates = rates.withColumn("per_arrest", round_half_even(safe_div("incidents", "arrests") * 1000.0, 2))
    wide = rates.groupBy().agg(
        F.max(F.when(F.col("race") == "Black", F.col("per_arrest"))).alias("b"),
        F.max(F.when(F.col("race") == "White", F.col("per_arrest"))).alias("w"),
        F.max(F.when(F.col("race") == "Black", safe_div("arrests", "incidents"))).alias("ab"),
        F.max(F.when(F.col("race") == "White", safe_div("arrests", "incidents"))).alias("aw"))
    diff = F.col("b") - F.col("w")
    metrics = [("black_per_arrest", F.col("b")), ("white_per_arrest", F.col("w")), ("difference", diff),
               ("percent_difference", round_half_even(safe_div(diff, F.col("w")), 2) * 100.0),
               ("arrests_per_extra_incident", round_half_even(safe_div(F.lit(1000.0), diff), 0)),
               ("arrests_per_incident_black", round_half_even(F.col("ab"), 0)),
               ("arrests_per_incident_white", round_half_even(F.col("aw"), 0))]
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), v.cast("double").alias("value")) for m, v in metrics])))


def zip_force_rates(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Recent incidents per in-city ZIP with rate and non-White share, and the
    one-row totals of all incidents and of those with a ZIP."""
    from blotter.plans.population import zip_dimension

    f = ForceInputs(spark, root)
    recent = f.force.filter(F.col("date_time") >= F.lit(ZIP_START).cast("timestamp_ntz"))
    total = recent.agg(F.count_distinct("incident_key").alias("_all"),
                       F.count_distinct(F.when(F.col("zip").isNotNull(), F.col("incident_key"))).alias("_with_zip"))
    per = recent.filter(F.col("zip").isNotNull()).groupBy("zip").agg(
        F.count_distinct("incident_key").alias("incidents"))
    zips = zip_dimension(spark, root).filter(F.col("method") == 2).select("zip", "denominator", "non_white")
    z = attach_scalars(zips.join(per, "zip", "left"), total)
    z = z.select("zip", "incidents", safe_div("incidents", "_all").alias("share"),
                 safe_div(F.col("denominator"), F.sum("denominator").over(Window.partitionBy())).alias("pop_share"),
                 per_capita("incidents", "denominator", ZIP_YEARS).alias("rate"), "non_white")
    return z, total


def force_by_zip(spark: SparkSession, root: str) -> DataFrame:
    """Incidents after 2015 per in-city ZIP (method-2 populations): coverage,
    shares, two-year rate per 1,000 residents, and across ZIPs the correlation
    of that rate with the non-White share."""
    z, total = zip_force_rates(spark, root)
    summary = attach_scalars(z.agg(pearson("rate", "non_white").alias("r")), total).select(
        F.lit("ALL").alias("zip"), F.col("_with_zip").alias("incidents"),
        safe_div("_with_zip", "_all").alias("share"), F.lit(None).cast("double").alias("pop_share"),
        F.lit(None).cast("double").alias("rate"), "r")
    return z.drop("non_white").withColumn("r", F.lit(None).cast("double")).unionByName(summary)


def force_types(spark: SparkSession, root: str) -> DataFrame:
    """Force-type mix, and for dog, Taser and pepper spray the per-capita and
    per-arrest rates by race with ratios to White."""
    f = ForceInputs(spark, root)
    df = f.folded()
    mix = df.groupBy("force_type").agg(F.count_distinct("incident_key").alias("incidents"))
    mix = mix.select("force_type", F.lit("All").alias("race"), "incidents",
                     share_within("incidents").alias("share"),
                     F.lit(None).cast("double").alias("per_capita"), F.lit(None).cast("double").alias("per_arrest"),
                     F.lit(None).cast("double").alias("ratio"))
    focus = df.filter(F.col("force_type").isin(*FOCUS_TYPES)).groupBy("force_type", "race").agg(
        F.count_distinct("incident_key").alias("incidents"))
    focus = _join_race(_join_race(focus, f.pops()), f.in_city_arrests_by_race())
    pop = F.when(F.col("race") != "Unknown", F.col("population"))
    focus = (focus.withColumn("per_capita", per_capita("incidents", pop, ARREST_YEARS))
                  .withColumn("per_arrest", safe_div("incidents", "arrests") * 1000.0))
    focus = focus.select("force_type", "race", "incidents", F.lit(None).cast("double").alias("share"),
                         "per_capita", "per_arrest",
                         ratio_to_reference("per_capita", "race", "White", ["force_type"]).alias("ratio"))
    return mix.unionByName(focus)


def force_injuries(spark: SparkSession, root: str) -> DataFrame:
    """Civilian and officer injury shares per force type and overall, and the
    force-type mix among injured incidents."""
    f = ForceInputs(spark, root)
    df = f.force
    df = attach_event_aggregates(df, "incident_key", {"_civ": F.max("cit_injured"), "_off": F.max("off_injured")})
    parts = []
    for party, flag in (("civilian", "_civ"), ("officer", "_off")):
        aggs = [F.count_distinct("incident_key").alias("incidents"),
                F.count_distinct(F.when(F.col(flag) == 1, F.col("incident_key"))).alias("injured")]
        per = df.groupBy("force_type").agg(*aggs)
        tot = df.agg(*aggs).withColumn("force_type", F.lit("All"))
        parts.append(per.unionByName(tot).withColumn("party", F.lit(party)))
    out = parts[0].unionByName(parts[1])
    all_injured = F.max(F.when((F.col("force_type") == "All"), F.col("injured"))).over(Window.partitionBy("party"))
    return out.select("party", "force_type", "incidents", "injured",
                      safe_div("injured", "incidents").alias("injury_share"),
                      safe_div(F.col("injured"), all_injured).alias("mix"))


def force_context(spark: SparkSession, root: str) -> DataFrame:
    """Distribution of incidents by service rendered, stated reason, arrest made
    and policy finding (null is a value of its own)."""
    f = ForceInputs(spark, root)
    dims = {"service": F.col("service"), "uof_reason": F.col("uof_reason"),
            "arrested": F.col("arrested").cast("string"), "within_policy": F.col("within_policy")}
    long = f.force.select("incident_key", F.inline(F.array(*[
        F.struct(F.lit(d).alias("dimension"), c.alias("value")) for d, c in dims.items()])))
    g = long.groupBy("dimension", "value").agg(F.count_distinct("incident_key").alias("incidents"))
    return g.select("dimension", "value", "incidents", share_within("incidents", ["dimension"]).alias("share"))


def force_trends(spark: SparkSession, root: str) -> DataFrame:
    """Yearly Taser and canine incidents, as counts and per 1,000 arrests (all
    locations)."""
    f = ForceInputs(spark, root)
    df = f.force.filter(F.col("date_time").isNotNull() & F.col("force_type").isin(*TREND_TYPES))
    wide = df.groupBy(F.year("date_time").cast("int").alias("year")).pivot("force_type", list(TREND_TYPES)) \
             .agg(F.count_distinct("incident_key"))
    long = wide.select("year", F.inline(F.array(*[
        F.struct(F.lit(t).alias("force_type"), F.coalesce(F.col(f"`{t}`"), F.lit(0)).cast("long").alias("incidents"))
        for t in TREND_TYPES])))
    arrests = f.src.arrests \
        .groupBy(F.year("arrest_date").cast("int").alias("year")).agg(F.count_distinct("arrest_id").alias("arrests"))
    out = long.join(arrests, "year", "left").withColumn("arrests", F.coalesce("arrests", F.lit(0)).cast("long"))
    return out.select("year", "force_type", "incidents", "arrests",
                      (safe_div("incidents", "arrests") * 1000.0).alias("per_1000_arrests"))


def deadly_force_profile(spark: SparkSession, root: str) -> DataFrame:
    """Deadly-force incidents over all years: count, arrests made, Black share and
    the mix of services rendered."""
    from blotter.plans.prepare import prepare_deadly_force

    df = prepare_deadly_force(spark, root)
    head = df.agg(
        F.count_distinct("incident_key").cast("double").alias("incidents"),
        F.count_distinct(F.when(F.col("citizen_arrested") == "Yes", F.col("incident_key"))).cast("double")
        .alias("arrested"),
        F.count_distinct(F.when(F.coalesce(F.col("cit_demo").contains("Black"), F.lit(False)),
                                F.col("incident_key"))).cast("double").alias("_black"))
    rows = [("incidents", F.col("incidents")), ("arrested", F.col("arrested")),
            ("black_share", safe_div("_black", "incidents"))]
    metrics = head.select(F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.lit(None).cast("string").alias("category"),
                 v.cast("double").alias("value")) for m, v in rows])))
    svc = attach_scalars(df.groupBy("service_rendered").agg(F.count_distinct("incident_key").alias("n")), head)
    svc = svc.select(F.lit("service").alias("metric"), F.col("service_rendered").alias("category"),
                     safe_div("n", "incidents").alias("value"))
    return metrics.unionByName(svc)


# --------------------------------------------------------------------------- force -> arrest links

def street_key(col) -> F.Column:
    return F.upper(squish(col))


def force_arrest_candidates_from(force: DataFrame, arrests: DataFrame, max_seconds: float = 3600.0) -> DataFrame:
    """Arrests made strictly after, and at most ``max_seconds`` after, a use of force
    that led to arrest, scored on street similarity for human review.

    The time band is a bucketed equi-join (no day blocking, no nested loop);
    the string score runs only on pairs that passed it.
    """
    f = (force.filter((F.col("arrested") == 1) & F.col("date_time").isNotNull())
         .groupBy("incident_key")
         .agg(F.min(F.struct("date_time", "address_no_number")).alias("_f"))
         .select("incident_key", F.col("_f.date_time").alias("f_ts"),
                 F.col("_f.address_no_number").alias("f_addr")))
    a = arrests.groupBy("arrest_id").agg(F.first("arrest_date").alias("a_ts"),
                                         F.first("arrest_location").alias("a_loc"))
    pairs = band_join_after(f, a, "f_ts", "a_ts", max_seconds)
    pairs = pairs.select("incident_key", "arrest_id", minutes_between("f_ts", "a_ts").alias("minutes_after"),
                         street_key(before_first_comma(F.col("f_addr"))).alias("_sa"),
                         street_key(drop_first_token(F.col("a_loc"))).alias("_sb"))
    return score_text_pairs(pairs, "_sa", "_sb", "street_distance").drop("_sa", "_sb")


def force_arrest_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Candidate force-to-arrest pairs within the hour after the force, with the
    Jaro-Winkler distance between their streets."""
    src = Prepared.of(spark, root)
    force = prepare_force_from(src.force_incidents, src.code_list("force_type"), src.code_list("service"),
                               keep_address=True)
    arrests = src.arrests
    return force_arrest_candidates_from(force, arrests)


def apply_review(candidates: DataFrame, labels: DataFrame) -> DataFrame:
    """Candidate pairs a reviewer marked ``match == 1``; ``labels`` holds
    ``incident_key, arrest_id, match``."""
    keep = labels.filter(F.col("match") == 1).select("incident_key", "arrest_id").distinct()
    return candidates.join(keep, ["incident_key", "arrest_id"], "left_semi")


def force_linked_offenses_from(links: DataFrame, force: DataFrame, charges: DataFrame,
                               all_arrests: DataFrame) -> DataFrame:
    """Most serious charges of arrests linked to force, and linked incidents per
    1,000 arrests by offense type and race, with ratios to White."""
    arrests = arrest_level(charges)
    linked = links.select("incident_key", "arrest_id").join(arrests, "arrest_id", "inner") \
        .withColumn("race", fold_race())
    counts = linked.groupBy(F.col("ms_offense_type").alias("offense_type"), "race").agg(
        F.count_distinct("incident_key").alias("incidents"), F.count_distinct("arrest_id").alias("linked_arrests"))
    base = all_arrests.withColumnRenamed("offense_type", "_ot").withColumnRenamed("race", "_r")
    out = counts.join(base, (F.col("offense_type").eqNullSafe(F.col("_ot"))) & (F.col("race") == F.col("_r")),
                      "left").drop("_ot", "_r")
    out = out.withColumn("per_1000_arrests", safe_div("incidents", "arrests") * 1000.0)
    return out.select("offense_type", "race", "incidents", "linked_arrests", "arrests", "per_1000_arrests",
                      ratio_to_reference("per_1000_arrests", "race", "White", ["offense_type"]).alias("ratio"),
                      share_within("linked_arrests", ["race"]).alias("offense_share"))


def arrests_by_type(charges: DataFrame) -> DataFrame:
    """Distinct arrests per most serious offense type and folded race."""
    a = arrest_level(charges).withColumn("race", fold_race())
    return a.groupBy(F.col("ms_offense_type").alias("offense_type"), "race").agg(F.count(F.lit(1)).alias("arrests"))


def review_verdicts(labels: DataFrame, charges: DataFrame) -> DataFrame:
    """``incident_key``, ``arrest_id`` and ``match`` from labels given by charge row.

    Labels of one pair that disagree, perhaps given through different charges of
    the arrest, leave it undecided, as a null label does: such a pair is no match.
    """
    rows = charges.select(F.col("row_no").alias("arrest_row_no"), "arrest_id").distinct()
    return (labels.filter(F.col("match").isNotNull()).join(rows, "arrest_row_no")
            .groupBy("incident_key", "arrest_id").agg(F.min("match").alias("match")))


def apply_force_review(spark: SparkSession, root: str) -> DataFrame:
    """Force-to-arrest candidates that a reviewer marked as the same event."""
    src = Prepared.of(spark, root)
    charges = src.arrests
    return apply_review(force_arrest_candidates(spark, root), review_verdicts(src.force_review_labels, charges))


def force_linked_offenses(spark: SparkSession, root: str) -> DataFrame:
    """Offense mix of the arrests linked to force, and linked incidents per 1,000 arrests."""
    src = Prepared.of(spark, root)
    charges = src.geocoded_arrests
    force = src.force
    return force_linked_offenses_from(apply_force_review(spark, root), force, charges, arrests_by_type(charges))


def _over_prepared_force(body: str) -> str:
    """Reference SQL over the prepared force rows (as view ``pf``)."""
    from blotter.plans.prepare import PREPARE_FORCE_SQL

    return f"WITH pf AS ({PREPARE_FORCE_SQL})\n" + body


#: Reference SQL (DuckDB) for ``force_context``.
FORCE_CONTEXT_SQL = _over_prepared_force("""
, long AS (
  SELECT 'service' AS dimension, service AS value, incident_key FROM pf
  UNION ALL SELECT 'uof_reason', uof_reason, incident_key FROM pf
  UNION ALL SELECT 'arrested', CAST(arrested AS VARCHAR), incident_key FROM pf
  UNION ALL SELECT 'within_policy', within_policy, incident_key FROM pf
),
g AS (SELECT dimension, value, count(DISTINCT incident_key) AS incidents FROM long GROUP BY ALL)
SELECT dimension, value, incidents, incidents / sum(incidents) OVER (PARTITION BY dimension) AS share FROM g
""")

#: Reference SQL (DuckDB) for ``force_injuries``.
FORCE_INJURIES_SQL = _over_prepared_force("""
, inc AS (SELECT incident_key, max(cit_injured) AS civ, max(off_injured) AS off FROM pf GROUP BY incident_key),
j AS (SELECT pf.force_type, pf.incident_key, inc.civ, inc.off FROM pf JOIN inc USING (incident_key)),
per AS (
  SELECT 'civilian' AS party, force_type, count(DISTINCT incident_key) AS incidents,
         count(DISTINCT incident_key) FILTER (WHERE civ = 1) AS injured FROM j GROUP BY force_type
  UNION ALL SELECT 'civilian', 'All', count(DISTINCT incident_key),
         count(DISTINCT incident_key) FILTER (WHERE civ = 1) FROM j
  UNION ALL SELECT 'officer', force_type, count(DISTINCT incident_key),
         count(DISTINCT incident_key) FILTER (WHERE off = 1) FROM j GROUP BY force_type
  UNION ALL SELECT 'officer', 'All', count(DISTINCT incident_key),
         count(DISTINCT incident_key) FILTER (WHERE off = 1) FROM j
)
SELECT p.party, p.force_type, p.incidents, p.injured,
       CASE WHEN p.incidents > 0 THEN p.injured / p.incidents END AS injury_share,
       CASE WHEN a.injured > 0 THEN p.injured / a.injured END AS mix
FROM per p JOIN per a ON a.party = p.party AND a.force_type = 'All'
""")

#: Reference SQL (DuckDB) for ``force_trends``.
FORCE_TRENDS_SQL = _over_prepared_force("""
, t AS (SELECT CAST(year(date_time) AS INTEGER) AS year, force_type, incident_key FROM pf
        WHERE date_time IS NOT NULL AND force_type IN ('Taser', 'Canine')),
grid AS (SELECT y.year, v.ft FROM (SELECT DISTINCT year FROM t) y, (VALUES ('Taser'), ('Canine')) v(ft)),
cnt AS (SELECT year, force_type, count(DISTINCT incident_key) AS n FROM t GROUP BY ALL),
arr AS (
  SELECT CAST(year(arrest_date) AS INTEGER) AS year,
         count(DISTINCT (arrest_date, arrest_location, age, race, sex, ethnicity)) AS arrests
  FROM arrest_charges WHERE arrest_date < TIMESTAMP '2018-01-01' GROUP BY ALL
)
SELECT g.year, g.ft AS force_type, coalesce(c.n, 0) AS incidents, coalesce(a.arrests, 0) AS arrests,
       CASE WHEN a.arrests > 0 THEN coalesce(c.n, 0) / a.arrests * 1000 END AS per_1000_arrests
FROM grid g LEFT JOIN cnt c ON c.year = g.year AND c.force_type = g.ft LEFT JOIN arr a ON a.year = g.year
""")


def _deadly_force_sql() -> str:
    from blotter.plans.prepare import PREPARE_DEADLY_FORCE_SQL

    return f"WITH d AS ({PREPARE_DEADLY_FORCE_SQL})" + """
, h AS (
  SELECT count(DISTINCT incident_key) AS n,
         count(DISTINCT incident_key) FILTER (WHERE citizen_arrested = 'Yes') AS a,
         count(DISTINCT incident_key) FILTER (WHERE contains(cit_demo, 'Black')) AS b
  FROM d
)
SELECT 'incidents' AS metric, CAST(NULL AS VARCHAR) AS category, CAST(n AS DOUBLE) AS value FROM h
UNION ALL SELECT 'arrested', NULL, a FROM h
UNION ALL SELECT 'black_share', NULL, CASE WHEN n > 0 THEN b / n END FROM h
UNION ALL SELECT 'service', service_rendered, count(DISTINCT incident_key) / (SELECT n FROM h) FROM d
          GROUP BY service_rendered
"""


#: Reference SQL (DuckDB) for ``deadly_force_profile``.
DEADLY_FORCE_PROFILE_SQL = _deadly_force_sql()


def _force_and_arrests_sql(body: str) -> str:
    """Reference SQL over prepared force rows with Latino/Hispanic folded into
    White (``ff``), in-city arrests per folded race and in total (``arr_by``),
    and method-2 populations with the citywide denominator as All (``popx``)."""
    from blotter.plans.arrests import _ARRESTS_SQL_BASE
    from blotter.plans.prepare import PREPARE_FORCE_SQL

    return _ARRESTS_SQL_BASE + f"""
, pf AS ({PREPARE_FORCE_SQL}),
ff AS (SELECT pf.*, CASE WHEN race = 'Latino/Hispanic' THEN 'White' ELSE race END AS frace FROM pf),
ac AS (SELECT CASE WHEN race = 'Latino/Hispanic' THEN 'White' ELSE race END AS frace FROM city),
arr_by AS (SELECT frace AS race, count(*) AS arrests FROM ac GROUP BY frace UNION ALL SELECT 'All', count(*) FROM ac),
popx AS (
  SELECT race, population FROM pop
  UNION ALL
  SELECT 'All', (SELECT max(v) FROM pv WHERE variable = 'tot_pop')
                - ((SELECT max(v) FROM pv WHERE variable = 'two_more_total') - (bw + bn + wn + wa)) FROM pw
)
""" + body


#: Reference SQL (DuckDB) for ``force_disparity``.
FORCE_DISPARITY_SQL = _force_and_arrests_sql("""
, g AS (
  SELECT frace AS race, count(DISTINCT incident_key) AS incidents, count(*) AS actions FROM ff GROUP BY frace
  UNION ALL SELECT 'All', count(DISTINCT incident_key), count(*) FROM ff
),
r AS (
  SELECT g.race, g.incidents, g.actions,
    CAST(round_even(CAST(CASE WHEN g.race <> 'Unknown' AND p.population <> 0
                              THEN g.incidents / (6 * p.population) * 1000 END AS DECIMAL(38, 10)), 2) AS DOUBLE)
      AS per_capita,
    CAST(round_even(CAST(CASE WHEN a.arrests <> 0 THEN g.incidents / a.arrests * 1000 END AS DECIMAL(38, 10)), 2)
         AS DOUBLE) AS per_arrest
  FROM g LEFT JOIN popx p ON p.race = g.race LEFT JOIN arr_by a ON a.race = g.race
),
mm AS (
  SELECT median(n) AS m FROM (
    SELECT date_trunc('month', date_time) AS mo, count(DISTINCT incident_key) AS n
    FROM ff WHERE date_time IS NOT NULL GROUP BY mo)
)
SELECT r.race, r.incidents, r.actions, r.per_capita, r.per_arrest,
       CASE WHEN w.per_capita <> 0 THEN r.per_capita / w.per_capita END AS ratio_capita,
       CASE WHEN w.per_arrest <> 0 THEN r.per_arrest / w.per_arrest END AS ratio_arrest,
       (SELECT per_arrest FROM r WHERE race = 'Black') - (SELECT per_arrest FROM r WHERE race = 'White') AS gap,
       CASE WHEN r.race = 'All' THEN (SELECT CAST(m AS DOUBLE) FROM mm) END AS monthly_median
FROM r LEFT JOIN r w ON w.race = 'White'
""")

#: Reference SQL (DuckDB) for ``force_types``.
FORCE_TYPES_SQL = _force_and_arrests_sql("""
, mix AS (SELECT force_type, count(DISTINCT incident_key) AS n FROM ff GROUP BY force_type),
focus AS (
  SELECT force_type, frace AS race, count(DISTINCT incident_key) AS n FROM ff
  WHERE force_type IN ('Canine', 'Taser', 'Pepper spray') GROUP BY ALL
),
fr AS (
  SELECT f.force_type, f.race, f.n,
         CASE WHEN f.race <> 'Unknown' AND p.population <> 0 THEN f.n / (6 * p.population) * 1000 END AS per_capita,
         CASE WHEN a.arrests <> 0 THEN f.n / a.arrests * 1000 END AS per_arrest
  FROM focus f LEFT JOIN popx p ON p.race = f.race LEFT JOIN arr_by a ON a.race = f.race
)
SELECT force_type, 'All' AS race, n AS incidents, n / sum(n) OVER () AS share, CAST(NULL AS DOUBLE) AS per_capita,
       CAST(NULL AS DOUBLE) AS per_arrest, CAST(NULL AS DOUBLE) AS ratio
FROM mix
UNION ALL
SELECT fr.force_type, fr.race, fr.n, NULL, fr.per_capita, fr.per_arrest,
       CASE WHEN w.per_capita <> 0 THEN fr.per_capita / w.per_capita END
FROM fr LEFT JOIN fr w ON w.force_type = fr.force_type AND w.race = 'White'
""")


def _force_by_zip_sql() -> str:
    from blotter.plans.population import ZIP_DIMENSION_SQL

    return _over_prepared_force(f"""
, zd AS (SELECT * FROM ({ZIP_DIMENSION_SQL}) WHERE method = 2),
recent AS (SELECT * FROM pf WHERE date_time >= TIMESTAMP '2016-01-01'),
tot AS (SELECT count(DISTINCT incident_key) AS all_n,
               count(DISTINCT incident_key) FILTER (WHERE zip IS NOT NULL) AS with_zip FROM recent),
per AS (SELECT zip, count(DISTINCT incident_key) AS n FROM recent WHERE zip IS NOT NULL GROUP BY zip),
z AS (
  SELECT zd.zip, per.n AS incidents, CASE WHEN tot.all_n > 0 THEN per.n / tot.all_n END AS share,
         zd.denominator / sum(zd.denominator) OVER () AS pop_share,
         CASE WHEN zd.denominator <> 0 THEN per.n / (2 * zd.denominator) * 1000 END AS rate, zd.non_white
  FROM zd LEFT JOIN per ON per.zip = zd.zip CROSS JOIN tot
)
SELECT zip, incidents, share, pop_share, rate, CAST(NULL AS DOUBLE) AS r FROM z
UNION ALL
SELECT 'ALL', (SELECT with_zip FROM tot),
       (SELECT CASE WHEN all_n > 0 THEN with_zip / all_n END FROM tot), NULL, NULL,
       (SELECT CASE WHEN NOT isnan(corr(rate, non_white)) THEN corr(rate, non_white) END FROM z)
""")


#: Reference SQL (DuckDB) for ``force_by_zip``.
FORCE_BY_ZIP_SQL = _force_by_zip_sql()


#: Reference SQL (DuckDB) for ``force_rate_gap``.
FORCE_RATE_GAP_SQL = _force_and_arrests_sql("""
, g AS (SELECT frace AS race, count(DISTINCT incident_key) AS incidents FROM ff GROUP BY frace),
r AS (
  SELECT g.race, g.incidents, a.arrests,
         CAST(round_even(CAST(CASE WHEN a.arrests <> 0 THEN g.incidents / a.arrests * 1000 END AS DECIMAL(38, 10)), 2)
              AS DOUBLE) AS per_arrest
  FROM g LEFT JOIN arr_by a ON a.race = g.race WHERE g.race IN ('Black', 'White')
),
v AS (
  SELECT max(per_arrest) FILTER (WHERE race = 'Black') AS b, max(per_arrest) FILTER (WHERE race = 'White') AS w,
         max(arrests / incidents) FILTER (WHERE race = 'Black') AS ab,
         max(arrests / incidents) FILTER (WHERE race = 'White') AS aw
  FROM r
)
SELECT 'black_per_arrest' AS metric, b AS value FROM v
UNION ALL SELECT 'white_per_arrest', w FROM v
UNION ALL SELECT 'difference', b - w FROM v
UNION ALL SELECT 'percent_difference',
          CAST(round_even(CAST((b - w) / nullif(w, 0) AS DECIMAL(38, 10)), 2) AS DOUBLE) * 100 FROM v
UNION ALL SELECT 'arrests_per_extra_incident',
          CAST(round_even(CAST(1000 / nullif(b - w, 0) AS DECIMAL(38, 10)), 0) AS DOUBLE) FROM v
UNION ALL SELECT 'arrests_per_incident_black', CAST(round_even(CAST(ab AS DECIMAL(38, 10)), 0) AS DOUBLE) FROM v
UNION ALL SELECT 'arrests_per_incident_white', CAST(round_even(CAST(aw AS DECIMAL(38, 10)), 0) AS DOUBLE) FROM v
""")
