"""Arrest analyses: volumes, disparities by race, offense mixes, warrants and
tract-level rates with their correlates.

All analyses start from one arrest-level table (one row per arrest, with the
attributes of its most serious charge). It is built by one aggregation on the
arrest id, which reuses the hash partitioning of the preparation windows, so
the charge table is shuffled once. Everything after that is aggregated rows
(races, offense types, tracts) joined to small dimensions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.numeric import per_capita, round_half_even, safe_div
from blotter.functions.temporal import epoch_seconds
from blotter.functions.tdist import t_critical, t_p_value
from blotter.operators.rates import attach_scalars, ratio_to_reference, reference_value
from blotter.operators.stats import ols_columns, pearson, pearson_parts
from blotter.plans.population import city_population_from, race_denominators, tract_dimension_from
from blotter.plans.prepare import JAIL_ADDRESS
from blotter.plans.prepared import Prepared

#: Years covered by the arrest data (2012 through 2017).
ARREST_YEARS = 6
#: Races with a population denominator.
POP_RACES = ("White", "Black", "Native American", "Asian")


def arrest_level(charges: DataFrame) -> DataFrame:
    """One row per arrest from prepared (and optionally geocoded) charges."""
    ms = F.col("most_serious") == 1
    cols = set(charges.columns)
    aggs = [F.first("race").alias("race"), F.first("arrest_date").alias("arrest_date"),
            F.first("month").alias("month"), F.first("arrest_location").alias("arrest_location"),
            F.max(F.when(ms, F.col("offense"))).alias("ms_offense"),
            F.max(F.when(ms, F.col("offense_type"))).alias("ms_offense_type"),
            F.max(F.when(ms, F.col("initiation"))).alias("ms_initiation"),
            F.max("any_warrant").alias("any_warrant"), F.max("warrant_only").alias("warrant_only"),
            F.max(F.coalesce(F.col("offense").startswith("COUNTY WARRANT"), F.lit(False)).cast("int"))
            .alias("county_warrant"),
            F.max(F.coalesce(F.col("offense").startswith("CITY WARRANT"), F.lit(False)).cast("int"))
            .alias("city_warrant"),
            F.count(F.lit(1)).alias("charges")]
    for c in ("in_city", "geoid", "at_jail", "near_site", "geocoded", "lat", "long"):
        if c in cols:
            aggs.append(F.first(c).alias(c))
    return charges.groupBy("arrest_id").agg(*aggs)


def located_arrests(src: Prepared) -> DataFrame:
    """One row per arrest of the study period, with its point and tract."""
    return src.once("located-arrests", lambda: arrest_level(src.geocoded_arrests))


class ArrestInputs:
    """The shared inputs of the arrest analyses for one data folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.src = Prepared.of(spark, root)
        self.charges = self.src.geocoded_arrests
        self.arrests = located_arrests(self.src)
        self.city_pop = city_population_from(self.src.area_estimates)
        self.pops = race_denominators(self.city_pop, 2)

    @property
    def in_city(self) -> DataFrame:
        return self.arrests.filter(F.col("in_city") == 1)

    def tracts(self) -> DataFrame:
        return tract_dimension_from(self.src.area_estimates, self.src.area_labels)


def _with_pop(df: DataFrame, pops: DataFrame, race_col: str = "race") -> DataFrame:
    p = pops.select(F.col("race").alias("_pr"), F.col("population"))
    return df.join(F.broadcast(p), F.col(race_col) == F.col("_pr"), "left").drop("_pr")


# --------------------------------------------------------------------------- volume

def arrest_volume(spark: SparkSession, root: str) -> DataFrame:
    """Monthly arrest series plus totals, yearly and monthly means, the monthly
    median and the in-city annual rate per 1,000 residents."""
    a = ArrestInputs(spark, root)
    monthly = (a.arrests.groupBy("month").agg(F.count(F.lit(1)).alias("n")))
    month_rows = monthly.select(F.lit("monthly_arrests").alias("metric"), "month",
                                F.col("n").cast("double").alias("value"))
    stats = monthly.agg(F.avg("n").alias("monthly_mean"), F.median("n").alias("monthly_median"))
    totals = a.arrests.agg(
        F.min("arrest_date").alias("_first"), F.max("arrest_date").alias("_last"),
        F.coalesce(F.sum("charges"), F.lit(0)).cast("double").alias("charges"),
        F.count(F.lit(1)).cast("double").alias("arrests"),
        F.count_if(F.col("in_city") == 1).alias("_in_city"))
    den = a.pops.filter(F.col("race") == "All").select(F.col("population").alias("_den"))
    scal = (attach_scalars(totals, attach_scalars(stats, den))
            .select(epoch_seconds("_first").alias("first_date"), epoch_seconds("_last").alias("last_date"),
                    "charges", "arrests", (F.col("arrests") / ARREST_YEARS).alias("yearly_mean"),
                    F.col("monthly_mean").cast("double").alias("monthly_mean"),
                    F.col("monthly_median").cast("double").alias("monthly_median"),
                    per_capita("_in_city", "_den", ARREST_YEARS).alias("city_rate")))
    names = ["first_date", "last_date", "charges", "arrests", "yearly_mean", "monthly_mean",
             "monthly_median", "city_rate"]
    scal_rows = scal.select(F.inline(F.array(*[
        F.struct(F.lit(n).alias("metric"), F.lit(None).cast("date").alias("month"),
                 F.col(n).cast("double").alias("value")) for n in names])))
    return month_rows.unionByName(scal_rows)


# --------------------------------------------------------------------------- disparity

def arrest_disparity_from(in_city: DataFrame, pops: DataFrame) -> DataFrame:
    scoped = in_city.select(
        "race", F.explode(F.array(F.lit("All"), F.col("ms_offense_type"))).alias("scope")) \
        .filter(F.col("scope").isNotNull())
    counts = scoped.groupBy("scope", "race").agg(F.count(F.lit(1)).alias("arrests"))
    counts = counts.withColumn("share", safe_div(F.col("arrests"), F.sum("arrests").over(
        Window.partitionBy("scope"))))
    counts = _with_pop(counts.filter(F.col("race").isNotNull()), pops)
    counts = counts.withColumn("rate", round_half_even(per_capita("arrests", "population", ARREST_YEARS), 2))
    white = reference_value("rate", "race", "White", ["scope"])
    return counts.select("scope", "race", "arrests", "share", "rate",
                         round_half_even(safe_div(F.col("rate"), white), 2).alias("ratio"))


def arrest_disparity(spark: SparkSession, root: str) -> DataFrame:
    """Distinct in-city arrests, shares, annual rates per 1,000 residents and
    ratios to the White rate, by race, overall and by most serious offense type."""
    a = ArrestInputs(spark, root)
    return arrest_disparity_from(a.in_city, a.pops)


def _race_grid(df: DataFrame, key: str, races=POP_RACES) -> DataFrame:
    """Counts per ``key`` and race for a fixed race list, absent cells as 0
    (a pivot, so no cross join is needed to build the grid)."""
    wide = df.groupBy(key).pivot("race", list(races)).agg(F.count(F.lit(1)))
    return wide.select(key, F.inline(F.array(*[
        F.struct(F.lit(r).alias("race"), F.coalesce(F.col(f"`{r}`"), F.lit(0)).cast("long").alias("arrests"))
        for r in races])))


def drug_disparity(spark: SparkSession, root: str) -> DataFrame:
    """Drug arrests (most serious charge a drug offense): unrounded rates and
    ratios to White, for all drug arrests and for each drug offense."""
    a = ArrestInputs(spark, root)
    drugs = a.in_city.filter(F.col("ms_offense_type") == "Drug")
    scoped = drugs.select("race", F.explode(F.array(F.lit("All drug"), F.col("ms_offense"))).alias("scope"))
    grid = _with_pop(_race_grid(scoped, "scope"), a.pops)
    grid = grid.withColumn("rate", per_capita("arrests", "population", ARREST_YEARS))
    return grid.select("scope", "race", "arrests", "rate",
                       ratio_to_reference("rate", "race", "White", ["scope"]).alias("ratio"))


def _pop_of(pops: DataFrame, race: str):
    return pops.filter(F.col("race") == race).agg(F.max("population").alias(f"_pop_{race[:2]}"))


def _bw_ratio(black: str, white: str) -> F.Column:
    rb = per_capita(black, "_pop_Bl", ARREST_YEARS)
    rw = per_capita(white, "_pop_Wh", ARREST_YEARS)
    return F.when(F.col(white) > 0, safe_div(rb, rw))


def top_offenses(spark: SparkSession, root: str, k: int = 50) -> DataFrame:
    """The ``k`` most frequent most-serious offenses of in-city arrests with share,
    running share, Black-to-White rate ratio and initiation type."""
    a = ArrestInputs(spark, root)
    ms = a.in_city.filter(F.col("ms_offense").isNotNull())
    g = ms.groupBy(F.col("ms_offense").alias("offense")).agg(
        F.count(F.lit(1)).alias("arrests"),
        F.count_if(F.col("race") == "Black").alias("_b"),
        F.count_if(F.col("race") == "White").alias("_w"),
        F.first("ms_initiation").alias("initiation"))
    g = attach_scalars(attach_scalars(g, _pop_of(a.pops, "Black")), _pop_of(a.pops, "White"))
    order = Window.orderBy(F.col("arrests").desc(), F.col("offense").asc())
    g = (g.withColumn("share", safe_div(F.col("arrests"), F.sum("arrests").over(Window.partitionBy())))
          .withColumn("rank_no", F.row_number().over(order))
          .withColumn("cum_share", F.sum("share").over(order.rowsBetween(Window.unboundedPreceding, 0))))
    return (g.filter(F.col("rank_no") <= k)
             .select("rank_no", "offense", "arrests", "share", "cum_share",
                     _bw_ratio("_b", "_w").alias("ratio"), "initiation"))


def warrant_profile(spark: SparkSession, root: str) -> DataFrame:
    """Warrant shares of in-city arrests (any, county, city) and the warrant-only
    share of warrant arrests."""
    a = ArrestInputs(spark, root)
    t = a.in_city.agg(
        F.count(F.lit(1)).cast("double").alias("arrests"),
        F.count_if(F.col("any_warrant") == 1).cast("double").alias("warrant_arrests"),
        F.count_if(F.col("county_warrant") == 1).cast("double").alias("county_warrant_arrests"),
        F.count_if(F.col("city_warrant") == 1).cast("double").alias("city_warrant_arrests"),
        F.count_if(F.col("warrant_only") == 1).cast("double").alias("warrant_only_arrests"))
    t = t.select("*",
                 safe_div("warrant_arrests", "arrests").alias("warrant_share"),
                 safe_div("county_warrant_arrests", "arrests").alias("county_share"),
                 safe_div("city_warrant_arrests", "arrests").alias("city_share"),
                 safe_div("warrant_only_arrests", "warrant_arrests").alias("warrant_only_share"))
    names = ["arrests", "warrant_arrests", "county_warrant_arrests", "city_warrant_arrests",
             "warrant_only_arrests", "warrant_share", "county_share", "city_share", "warrant_only_share"]
    return t.select(F.inline(F.array(*[F.struct(F.lit(n).alias("metric"), F.col(n).alias("value"))
                                       for n in names])))


def initiation_profile(spark: SparkSession, root: str, min_arrests: int = 200) -> DataFrame:
    """Police- versus call-initiated shares of in-city arrests, and Black-to-White
    ratios for call-initiated offenses with more than ``min_arrests`` Black and
    White arrests each."""
    a = ArrestInputs(spark, root)
    classed = a.in_city.filter(F.col("ms_initiation").isNotNull())
    by_init = classed.groupBy(F.col("ms_initiation").alias("initiation")).agg(
        F.count(F.lit(1)).alias("arrests"))
    by_init = by_init.select("initiation", F.lit(None).cast("string").alias("offense"), "arrests",
                             safe_div(F.col("arrests"), F.sum("arrests").over(Window.partitionBy())).alias("share"),
                             F.lit(None).cast("double").alias("ratio"))
    calls = classed.filter(F.col("ms_initiation") == "call").groupBy(F.col("ms_offense").alias("offense")).agg(
        F.count_if(F.col("race") == "Black").alias("_b"), F.count_if(F.col("race") == "White").alias("_w"))
    calls = calls.filter((F.col("_b") > min_arrests) & (F.col("_w") > min_arrests))
    calls = attach_scalars(attach_scalars(calls, _pop_of(a.pops, "Black")), _pop_of(a.pops, "White"))
    calls = calls.select(F.lit("call").alias("initiation"), "offense", (F.col("_b") + F.col("_w")).alias("arrests"),
                         F.lit(None).cast("double").alias("share"), _bw_ratio("_b", "_w").alias("ratio"))
    return by_init.unionByName(calls)


def site_profile(spark: SparkSession, root: str) -> DataFrame:
    """Charge mix of arrests at the jail address, and most-serious offense mix of
    arrests near the mall."""
    a = ArrestInputs(spark, root)
    jail = a.charges.filter(F.col("arrest_location") == JAIL_ADDRESS).groupBy("offense_type").agg(
        F.count(F.lit(1)).alias("charges"), F.count_distinct("arrest_id").alias("arrests"))
    jail = jail.select(F.lit("at_jail").alias("scope"), "offense_type", "charges", "arrests",
                       safe_div(F.col("charges"), F.sum("charges").over(Window.partitionBy())).alias("share"))
    near = a.arrests.filter(F.col("near_site") == 1).groupBy(F.col("ms_offense_type").alias("offense_type")).agg(
        F.count(F.lit(1)).alias("arrests"))
    near = near.select(F.lit("near_site").alias("scope"), "offense_type", F.lit(None).cast("long").alias("charges"),
                       "arrests", safe_div(F.col("arrests"), F.sum("arrests").over(Window.partitionBy())).alias("share"))
    return jail.unionByName(near)


# --------------------------------------------------------------------------- tracts

def tract_arrest_rates_from(arrests: DataFrame, tracts: DataFrame) -> DataFrame:
    """Per-tract arrest counts and annual rates; tracts without arrests keep
    null counts. Aggregates first, then joins the (small) tract table."""
    counts = (arrests.filter((F.col("at_jail") == 0) & F.col("geoid").isNotNull())
              .groupBy("geoid").agg(
                  F.count_if(F.col("race") == "Black").alias("black"),
                  F.count_if(F.col("race") == "White").alias("white"),
                  F.count_if(F.col("race").isNotNull() & (F.col("race") != "White")).alias("non_white"),
                  F.count_if(F.col("race").isNotNull()).alias("total"),
                  F.count(F.lit(1)).alias("_any")))
    t = tracts.select("geoid", "tot_pop", "black_pop", "white_pop")
    df = t.join(counts, "geoid", "left")
    black_den = F.when(F.col("black_pop") == 0, F.lit(1.0)).otherwise(F.col("black_pop"))
    df = df.select(
        "geoid", "total", "black", "white", "non_white",
        per_capita("total", "tot_pop", ARREST_YEARS).alias("total_rate"),
        per_capita("black", black_den, ARREST_YEARS).alias("black_rate"),
        per_capita("white", "white_pop", ARREST_YEARS).alias("white_rate"),
        per_capita("non_white", F.col("tot_pop") - F.col("white_pop"), ARREST_YEARS).alias("non_white_rate"))
    return df.withColumn("ratio", safe_div("black_rate", "white_rate"))


def tract_arrest_rates(spark: SparkSession, root: str) -> DataFrame:
    """Annual arrest rates per 1,000 residents per in-city tract, total and by race,
    with the Black-to-White ratio; arrests at the jail address are left out."""
    a = ArrestInputs(spark, root)
    return tract_arrest_rates_from(a.arrests, a.tracts())


def warrant_only_by_tract_from(arrests: DataFrame, tracts: DataFrame) -> DataFrame:
    counts = (arrests.filter((F.col("warrant_only") == 1) & F.col("geoid").isNotNull())
              .groupBy("geoid").agg(F.count(F.lit(1)).alias("warrant_only_arrests")))
    df = tracts.select("geoid", "tot_pop", "median_hh_income").join(counts, "geoid", "left")
    return df.select("geoid", "warrant_only_arrests",
                     per_capita("warrant_only_arrests", "tot_pop", ARREST_YEARS).alias("rate"),
                     "median_hh_income")


def warrant_only_by_tract(spark: SparkSession, root: str) -> DataFrame:
    """Warrant-only arrests and their annual rate per in-city tract (jail address
    included), beside median household income."""
    a = ArrestInputs(spark, root)
    return warrant_only_by_tract_from(a.arrests, a.tracts())


def correlate_tracts(rates: DataFrame, tracts: DataFrame, leave_out: int = 2) -> DataFrame:
    """Tract rates joined to demographics, without the ``leave_out`` tracts with
    the highest total rate (ties by geoid)."""
    order = Window.orderBy(F.col("total_rate").desc_nulls_last(), F.col("geoid").asc())
    r = rates.select("geoid", "total_rate", "black_rate", "white_rate", "non_white_rate", "ratio")
    df = r.join(tracts, "geoid", "inner")
    return df.withColumn("_rk", F.row_number().over(order)).filter(F.col("_rk") > leave_out).drop("_rk")


def arrest_rate_correlates(spark: SparkSession, root: str) -> DataFrame:
    """Pearson r across tracts between the total arrest rate and non-White share,
    poverty, income and unemployment (two outlier tracts left out), plus the
    warrant-only rate against income over all tracts."""
    a = ArrestInputs(spark, root)
    tracts = a.tracts()
    df = correlate_tracts(tract_arrest_rates_from(a.arrests, tracts), tracts)
    measures = ["non_white", "poverty", "median_hh_income", "unemployment"]
    aggs = []
    for m in measures:
        aggs += [F.count_if(F.col("total_rate").isNotNull() & F.col(m).isNotNull()).alias(f"n_{m}"),
                 pearson("total_rate", m).alias(f"r_{m}")]
    main = df.agg(*aggs).select(F.inline(F.array(*[
        F.struct(F.lit("total_rate").alias("x"), F.lit(m).alias("y"),
                 F.col(f"n_{m}").cast("long").alias("n"), F.col(f"r_{m}").alias("r")) for m in measures])))
    wo = warrant_only_by_tract_from(a.arrests, tracts).agg(
        F.count_if(F.col("rate").isNotNull() & F.col("median_hh_income").isNotNull()).cast("long").alias("n"),
        pearson("rate", "median_hh_income").alias("r"))
    wo = wo.select(F.lit("warrant_only_rate").alias("x"), F.lit("median_hh_income").alias("y"), "n", "r")
    return main.unionByName(wo)


def income_models(spark: SparkSession, root: str) -> DataFrame:
    """Least squares of each race's tract arrest rate on that race's median income
    (per $1,000), with r, the slope's standard error and p value."""
    a = ArrestInputs(spark, root)
    tracts = a.tracts()
    df = correlate_tracts(tract_arrest_rates_from(a.arrests, tracts), tracts)
    df = df.filter((F.col("pct_black") > 0.01) & (F.col("pct_white") > 0.01))
    long = df.select(F.inline(F.array(
        F.struct(F.lit("Black").alias("race"), F.col("black_rate").alias("y"),
                 (F.col("median_black_income") / 1000.0).alias("x")),
        F.struct(F.lit("White").alias("race"), F.col("white_rate").alias("y"),
                 (F.col("median_white_income") / 1000.0).alias("x")))))
    parts = long.groupBy("race").agg(*pearson_parts("y", "x"))
    fit = ols_columns()
    t = safe_div(fit["slope"], fit["slope_se"])
    return parts.select(
        "race", F.col("n").cast("long").alias("n"), fit["intercept"].alias("intercept"),
        fit["slope"].alias("slope_per_1000"), fit["r2"].alias("r2"), fit["r"].alias("r"),
        fit["slope_se"].alias("slope_se"),
        F.when(F.col("n") > 2, t_p_value(t, F.col("n") - 2)).alias("p_value"))


def trend_band(spark: SparkSession, root: str, points: int = 80, level: float = 0.95) -> DataFrame:
    """Fitted line and confidence band of tract arrest rate on non-White share,
    on ``points`` equally spaced x values, as data behind a scatter plot."""
    a = ArrestInputs(spark, root)
    tracts = a.tracts()
    df = correlate_tracts(tract_arrest_rates_from(a.arrests, tracts), tracts)
    parts = df.agg(*pearson_parts("total_rate", "non_white"))
    fit = ols_columns()
    parts = parts.select("*", fit["slope"].alias("b"), fit["intercept"].alias("a"),
                         fit["resid_se"].alias("s"),
                         F.when(F.col("n") >= 3, t_critical(1 - (1 - level) / 2, F.col("n") - 2)).alias("tq"))
    grid = parts.select("*", F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point"))
    step = F.when(F.lit(points) > 1, (F.col("x_max") - F.col("x_min")) / (points - 1)).otherwise(F.lit(0.0))
    grid = grid.withColumn("x", F.col("x_min") + step * (F.col("point") - 1))
    half = F.col("tq") * F.col("s") * F.sqrt(1.0 / F.col("n") + F.pow(F.col("x") - F.col("mx"), 2) / F.col("sxx"))
    half = F.when((F.col("n") >= 3) & (F.col("sxx") > 0), half)
    fitv = F.col("a") + F.col("b") * F.col("x")
    return grid.select(F.col("point").cast("int").alias("point"), "x", fitv.alias("fit"),
                       (fitv - half).alias("lower"), (fitv + half).alias("upper"))


#: Left-closed map classes for tract arrest rates (per 1,000 per year).
CHOROPLETH_BREAKS = (0.0, 25.0, 50.0, 100.0, 200.0, 400.0)


def choropleth_classes(spark: SparkSession, root: str, breaks=CHOROPLETH_BREAKS) -> DataFrame:
    """Each in-city tract's arrest rate in fixed left-closed map classes and on a
    min-max scale."""
    a = ArrestInputs(spark, root)
    rates = tract_arrest_rates_from(a.arrests, a.tracts())
    r = F.col("total_rate")
    cls = F.when(r.isNull() | (r < breaks[0]), F.lit(None).cast("int"))
    for i in range(len(breaks) - 1, 0, -1):
        cls = cls.when(r >= breaks[i], F.lit(i + 1))
    cls = cls.otherwise(F.lit(1))
    w = Window.partitionBy()
    lo, hi = F.min(r).over(w), F.max(r).over(w)
    return rates.select("geoid", "total_rate", cls.alias("class_no"),
                        F.when(hi > lo, (r - lo) / (hi - lo)).alias("scaled"))


#: Reference SQL (DuckDB) for ``arrest_disparity``.
ARREST_DISPARITY_SQL = """
WITH codes AS (
  SELECT code, any_value(category) AS category, any_value(rank) AS rank
  FROM recode_lists WHERE list_name = 'arrest_offense' GROUP BY code
),
ch AS (
  SELECT x.*, c.category, c.rank FROM arrest_charges x LEFT JOIN codes c ON x.ucc_code = c.code
  WHERE x.arrest_date < TIMESTAMP '2018-01-01'
),
arr AS (
  SELECT arrest_date, arrest_location, age, race, sex, ethnicity,
         CASE WHEN count(rank) = count(*) THEN arg_min({'v': category}, (rank, row_no)).v END AS ms_type
  FROM ch GROUP BY arrest_date, arrest_location, age, race, sex, ethnicity
),
city AS (
  SELECT arr.*, l.in_city
  FROM arr LEFT JOIN address_geocodes g ON arr.arrest_location = g.address
           LEFT JOIN area_labels l ON l.geoid = g.geoid AND l.geo_level = 'tract'
),
scoped AS (
  SELECT 'All' AS scope, race FROM city WHERE in_city = 1
  UNION ALL SELECT ms_type, race FROM city WHERE in_city = 1 AND ms_type IS NOT NULL
),
counts AS (
  SELECT scope,
         CASE race WHEN 'A' THEN 'Asian' WHEN 'B' THEN 'Black' WHEN 'I' THEN 'Native American'
                   WHEN 'H' THEN 'Latino/Hispanic' WHEN 'U' THEN 'Unknown' WHEN 'W' THEN 'White' END AS race,
         count(*) AS arrests
  FROM scoped GROUP BY ALL
),
shares AS (SELECT *, arrests / sum(arrests) OVER (PARTITION BY scope) AS share FROM counts),
p AS (
  SELECT variable, any_value(estimate) AS v FROM area_estimates WHERE geo_level = 'place' GROUP BY variable
),
w AS (
  SELECT
    max(v) FILTER (WHERE variable = 'white_pop') AS white, max(v) FILTER (WHERE variable = 'black_pop') AS black,
    max(v) FILTER (WHERE variable = 'native_am_pop') AS native, max(v) FILTER (WHERE variable = 'asian_pop') AS asian,
    max(v) FILTER (WHERE variable = 'two_more_black_white') AS bw,
    max(v) FILTER (WHERE variable = 'two_more_black_native') AS bn,
    max(v) FILTER (WHERE variable = 'two_more_white_native') AS wn,
    max(v) FILTER (WHERE variable = 'two_more_white_asian') AS wa
  FROM p
),
pop AS (
  SELECT 'White' AS race, white AS population FROM w
  UNION ALL SELECT 'Black', black + bw + bn FROM w
  UNION ALL SELECT 'Native American', native + wn FROM w
  UNION ALL SELECT 'Asian', asian + wa FROM w
),
rated AS (
  SELECT s.scope, s.race, s.arrests, s.share,
         CAST(round_even(CAST(s.arrests / (6 * p.population) * 1000 AS DECIMAL(38, 10)), 2) AS DOUBLE) AS rate
  FROM shares s LEFT JOIN pop p ON s.race = p.race
  WHERE s.race IS NOT NULL
)
SELECT r.scope, r.race, r.arrests, r.share, r.rate,
       CASE WHEN wr.rate IS NULL OR wr.rate = 0 THEN NULL
            ELSE CAST(round_even(CAST(r.rate / wr.rate AS DECIMAL(38, 10)), 2) AS DOUBLE) END AS ratio
FROM rated r LEFT JOIN rated wr ON wr.scope = r.scope AND wr.race = 'White'
"""


#: Shared part of the reference SQL below: one row per arrest before 2018 with
#: its most serious charge (label, type, initiation), warrant flags, decoded
#: race, tract, city flag and jail flag; and the method-2 city populations.
_ARRESTS_SQL_BASE = """
WITH codes AS (
  SELECT code, any_value(label) AS label, any_value(category) AS category, any_value(rank) AS rank,
         any_value(initiation) AS initiation
  FROM recode_lists WHERE list_name = 'arrest_offense' GROUP BY code
),
ch AS (
  SELECT x.*, c.label, c.category, c.rank, c.initiation
  FROM arrest_charges x LEFT JOIN codes c ON x.ucc_code = c.code
  WHERE x.arrest_date < TIMESTAMP '2018-01-01'
),
arr AS (
  SELECT arrest_date, arrest_location, age, race AS race_code, sex, ethnicity,
         CASE WHEN count(rank) = count(*)
              THEN arg_min({'c': category, 'l': label, 'i': initiation}, (rank, row_no)) END AS ms,
         max(CASE WHEN category = 'Warrant' THEN 1 ELSE 0 END) AS any_warrant,
         min(CASE WHEN category = 'Warrant' THEN 1 ELSE 0 END) AS warrant_only,
         max(CASE WHEN starts_with(label, 'COUNTY WARRANT') THEN 1 ELSE 0 END) AS county_warrant,
         max(CASE WHEN starts_with(label, 'CITY WARRANT') THEN 1 ELSE 0 END) AS city_warrant
  FROM ch GROUP BY arrest_date, arrest_location, age, race, sex, ethnicity
),
geo AS (
  SELECT arr.*, g.geoid, l.in_city,
         CASE race_code WHEN 'A' THEN 'Asian' WHEN 'B' THEN 'Black' WHEN 'I' THEN 'Native American'
                        WHEN 'H' THEN 'Latino/Hispanic' WHEN 'U' THEN 'Unknown' WHEN 'W' THEN 'White' END AS race,
         CASE WHEN arrest_location IS NULL THEN NULL
              WHEN arrest_location = '1100 W COURTHOUSE SQ' THEN 1 ELSE 0 END AS at_jail
  FROM arr LEFT JOIN address_geocodes g ON arr.arrest_location = g.address
           LEFT JOIN area_labels l ON l.geoid = g.geoid AND l.geo_level = 'tract'
),
city AS (SELECT * FROM geo WHERE in_city = 1),
pv AS (
  SELECT variable, any_value(estimate) AS v FROM area_estimates WHERE geo_level = 'place' GROUP BY variable
),
pw AS (
  SELECT
    max(v) FILTER (WHERE variable = 'white_pop') AS white, max(v) FILTER (WHERE variable = 'black_pop') AS black,
    max(v) FILTER (WHERE variable = 'native_am_pop') AS native, max(v) FILTER (WHERE variable = 'asian_pop') AS asian,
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
)
"""

#: Reference SQL (DuckDB) for ``warrant_profile``.
WARRANT_PROFILE_SQL = _ARRESTS_SQL_BASE + """
, m AS (
  SELECT count(*) AS arrests, sum(any_warrant) AS w, sum(county_warrant) AS cw, sum(city_warrant) AS tw,
         sum(warrant_only) AS wo
  FROM city
)
SELECT 'arrests' AS metric, CAST(arrests AS DOUBLE) AS value FROM m
UNION ALL SELECT 'warrant_arrests', w FROM m
UNION ALL SELECT 'county_warrant_arrests', cw FROM m
UNION ALL SELECT 'city_warrant_arrests', tw FROM m
UNION ALL SELECT 'warrant_only_arrests', wo FROM m
UNION ALL SELECT 'warrant_share', CASE WHEN arrests > 0 THEN w / arrests END FROM m
UNION ALL SELECT 'county_share', CASE WHEN arrests > 0 THEN cw / arrests END FROM m
UNION ALL SELECT 'city_share', CASE WHEN arrests > 0 THEN tw / arrests END FROM m
UNION ALL SELECT 'warrant_only_share', CASE WHEN w > 0 THEN wo / w END FROM m
"""

#: Reference SQL (DuckDB) for ``drug_disparity``.
DRUG_DISPARITY_SQL = _ARRESTS_SQL_BASE + """
, d AS (SELECT ms.l AS offense, race FROM city WHERE ms.c = 'Drug'),
sc AS (SELECT 'All drug' AS scope, race FROM d UNION ALL SELECT offense, race FROM d),
cnt AS (SELECT scope, race, count(*) AS n FROM sc GROUP BY ALL),
grid AS (SELECT s.scope, p.race, p.population FROM (SELECT DISTINCT scope FROM sc) s, pop p),
r AS (
  SELECT g.scope, g.race, coalesce(c.n, 0) AS arrests, coalesce(c.n, 0) / (6 * g.population) * 1000 AS rate
  FROM grid g LEFT JOIN cnt c ON c.scope = g.scope AND c.race = g.race
)
SELECT r.scope, r.race, r.arrests, r.rate,
       CASE WHEN w.rate IS NULL OR w.rate = 0 THEN NULL ELSE r.rate / w.rate END AS ratio
FROM r JOIN r w ON w.scope = r.scope AND w.race = 'White'
"""

#: Reference SQL (DuckDB) for ``top_offenses``.
TOP_OFFENSES_SQL = _ARRESTS_SQL_BASE + """
, t AS (
  SELECT ms.l AS offense, any_value(ms.i) AS initiation, count(*) AS arrests,
         count(*) FILTER (WHERE race = 'Black') AS b, count(*) FILTER (WHERE race = 'White') AS w
  FROM city WHERE ms IS NOT NULL GROUP BY ms.l
),
o AS (
  SELECT *, CAST(row_number() OVER (ORDER BY arrests DESC, offense ASC) AS INTEGER) AS rank_no,
         arrests / sum(arrests) OVER () AS share
  FROM t
),
c AS (SELECT *, sum(share) OVER (ORDER BY rank_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_share
      FROM o)
SELECT rank_no, offense, arrests, share, cum_share,
       CASE WHEN w = 0 THEN NULL
            ELSE (b / (6 * (SELECT population FROM pop WHERE race = 'Black')) * 1000)
                 / (w / (6 * (SELECT population FROM pop WHERE race = 'White')) * 1000) END AS ratio,
       initiation
FROM c WHERE rank_no <= 50
"""

#: Reference SQL (DuckDB) for ``tract_arrest_rates``; total counts every arrest
#: with a known race.
TRACT_ARREST_RATES_SQL = _ARRESTS_SQL_BASE + """
, tv AS (
  SELECT e.geoid, e.variable, any_value(e.estimate) AS v
  FROM area_estimates e JOIN area_labels l ON l.geoid = e.geoid AND l.geo_level = 'tract' AND l.in_city = 1
  WHERE e.geo_level = 'tract' GROUP BY ALL
),
tw AS (
  SELECT geoid,
    max(v) FILTER (WHERE variable = 'tot_pop') AS tot_pop,
    max(v) FILTER (WHERE variable = 'white_pop') AS white_pop,
    max(v) FILTER (WHERE variable = 'black_pop') + max(v) FILTER (WHERE variable = 'two_more_black_white')
      + max(v) FILTER (WHERE variable = 'two_more_black_native') AS black_pop
  FROM tv GROUP BY geoid
),
tracts AS (
  SELECT l.geoid, tw.tot_pop, tw.white_pop, tw.black_pop
  FROM area_labels l LEFT JOIN tw ON tw.geoid = l.geoid WHERE l.geo_level = 'tract' AND l.in_city = 1
),
cnt AS (
  SELECT geoid, count(*) FILTER (WHERE race = 'Black') AS black, count(*) FILTER (WHERE race = 'White') AS white,
         count(*) FILTER (WHERE race IS NOT NULL AND race <> 'White') AS non_white,
         count(*) FILTER (WHERE race IS NOT NULL) AS total
  FROM geo WHERE at_jail = 0 AND geoid IS NOT NULL GROUP BY geoid
),
r AS (
  SELECT t.geoid, c.total, c.black, c.white, c.non_white,
         CASE WHEN t.tot_pop <> 0 THEN c.total / (6 * t.tot_pop) * 1000 END AS total_rate,
         c.black / (6 * CASE WHEN t.black_pop = 0 THEN 1 ELSE t.black_pop END) * 1000 AS black_rate,
         CASE WHEN t.white_pop <> 0 THEN c.white / (6 * t.white_pop) * 1000 END AS white_rate,
         CASE WHEN t.tot_pop - t.white_pop <> 0 THEN c.non_white / (6 * (t.tot_pop - t.white_pop)) * 1000 END
           AS non_white_rate
  FROM tracts t LEFT JOIN cnt c ON c.geoid = t.geoid
)
SELECT geoid, total, black, white, non_white, total_rate, black_rate, white_rate, non_white_rate,
       CASE WHEN white_rate <> 0 THEN black_rate / white_rate END AS ratio
FROM r
"""

#: Reference SQL (DuckDB) for ``arrest_volume``.
ARREST_VOLUME_SQL = _ARRESTS_SQL_BASE + """
, m AS (SELECT CAST(date_trunc('month', arrest_date) AS DATE) AS month, count(*) AS n FROM arr GROUP BY ALL),
den AS (
  SELECT (SELECT max(v) FROM pv WHERE variable = 'tot_pop')
         - ((SELECT max(v) FROM pv WHERE variable = 'two_more_total') - (bw + bn + wn + wa)) AS d
  FROM pw
)
SELECT 'monthly_arrests' AS metric, month, CAST(n AS DOUBLE) AS value FROM m
UNION ALL SELECT 'first_date', NULL, epoch(min(arrest_date)) FROM ch
UNION ALL SELECT 'last_date', NULL, epoch(max(arrest_date)) FROM ch
UNION ALL SELECT 'charges', NULL, count(*) FROM ch
UNION ALL SELECT 'arrests', NULL, count(*) FROM arr
UNION ALL SELECT 'yearly_mean', NULL, count(*) / 6 FROM arr
UNION ALL SELECT 'monthly_mean', NULL, avg(n) FROM m
UNION ALL SELECT 'monthly_median', NULL, median(n) FROM m
UNION ALL SELECT 'city_rate', NULL, (SELECT count(*) FROM city) / (6 * d) * 1000 FROM den
"""

#: Reference SQL (DuckDB) for ``site_profile``.
SITE_PROFILE_SQL = _ARRESTS_SQL_BASE + """
, site AS (SELECT lat, long FROM address_geocodes WHERE address = '2400 E MALL RING RD' LIMIT 1),
jail AS (
  SELECT category AS offense_type, count(*) AS charges,
         count(DISTINCT (arrest_date, arrest_location, age, race, sex, ethnicity)) AS arrests
  FROM ch WHERE arrest_location = '1100 W COURTHOUSE SQ' GROUP BY category
),
near AS (
  SELECT geo.ms.c AS offense_type, count(*) AS arrests
  FROM geo JOIN address_geocodes g ON g.address = geo.arrest_location, site
  WHERE 2 * 6378137.0 * asin(sqrt(pow(sin(radians(site.lat - g.lat) / 2), 2)
        + cos(radians(g.lat)) * cos(radians(site.lat)) * pow(sin(radians(site.long - g.long) / 2), 2))) < 402.4
  GROUP BY ALL
)
SELECT 'at_jail' AS scope, offense_type, charges, arrests, charges / sum(charges) OVER () AS share FROM jail
UNION ALL
SELECT 'near_site', offense_type, NULL, arrests, arrests / sum(arrests) OVER () FROM near
"""

#: Reference SQL (DuckDB) for ``warrant_only_by_tract``.
WARRANT_ONLY_BY_TRACT_SQL = _ARRESTS_SQL_BASE + """
, tv AS (SELECT geoid, max(estimate) FILTER (WHERE variable = 'tot_pop') AS tot_pop,
                max(estimate) FILTER (WHERE variable = 'median_hh_income') AS median_hh_income
         FROM area_estimates WHERE geo_level = 'tract' GROUP BY geoid),
cnt AS (SELECT geoid, count(*) AS n FROM geo WHERE warrant_only = 1 AND geoid IS NOT NULL GROUP BY geoid)
SELECT l.geoid, c.n AS warrant_only_arrests,
       CASE WHEN tv.tot_pop <> 0 THEN c.n / (6 * tv.tot_pop) * 1000 END AS rate, tv.median_hh_income
FROM area_labels l LEFT JOIN tv ON tv.geoid = l.geoid LEFT JOIN cnt c ON c.geoid = l.geoid
WHERE l.geo_level = 'tract' AND l.in_city = 1
"""

#: Reference SQL (DuckDB) for ``initiation_profile``.
INITIATION_PROFILE_SQL = _ARRESTS_SQL_BASE + """
, classed AS (SELECT ms.i AS initiation, ms.l AS offense, race FROM city WHERE ms.i IS NOT NULL),
by_init AS (SELECT initiation, count(*) AS arrests FROM classed GROUP BY initiation),
calls AS (
  SELECT offense, count(*) FILTER (WHERE race = 'Black') AS b, count(*) FILTER (WHERE race = 'White') AS w
  FROM classed WHERE initiation = 'call' GROUP BY offense
)
SELECT initiation, CAST(NULL AS VARCHAR) AS offense, arrests, arrests / sum(arrests) OVER () AS share,
       CAST(NULL AS DOUBLE) AS ratio
FROM by_init
UNION ALL
SELECT 'call', offense, b + w, NULL,
       (b / (6 * (SELECT population FROM pop WHERE race = 'Black')) * 1000)
       / (w / (6 * (SELECT population FROM pop WHERE race = 'White')) * 1000)
FROM calls WHERE b > 200 AND w > 200
"""


def _arrest_rate_correlates_sql() -> str:
    from blotter.plans.population import TRACT_DIMENSION_SQL

    return f"""
WITH r AS ({TRACT_ARREST_RATES_SQL}),
d AS ({TRACT_DIMENSION_SQL}),
wo AS ({WARRANT_ONLY_BY_TRACT_SQL}),
j AS (
  SELECT r.total_rate, d.non_white, d.poverty, d.median_hh_income, d.unemployment,
         row_number() OVER (ORDER BY r.total_rate DESC NULLS LAST, r.geoid) AS rk
  FROM r JOIN d ON d.geoid = r.geoid
),
m AS (
  SELECT 'non_white' AS y, total_rate, non_white AS v FROM j WHERE rk > 2
  UNION ALL SELECT 'poverty', total_rate, poverty FROM j WHERE rk > 2
  UNION ALL SELECT 'median_hh_income', total_rate, median_hh_income FROM j WHERE rk > 2
  UNION ALL SELECT 'unemployment', total_rate, unemployment FROM j WHERE rk > 2
)
SELECT 'total_rate' AS x, y, count(*) FILTER (WHERE total_rate IS NOT NULL AND v IS NOT NULL) AS n,
       CASE WHEN count(*) FILTER (WHERE total_rate IS NOT NULL AND v IS NOT NULL) >= 2 AND NOT isnan(corr(total_rate, v))
         THEN corr(total_rate, v) END AS r
FROM m GROUP BY y
UNION ALL
SELECT 'warrant_only_rate', 'median_hh_income',
       count(*) FILTER (WHERE rate IS NOT NULL AND median_hh_income IS NOT NULL),
       CASE WHEN count(*) FILTER (WHERE rate IS NOT NULL AND median_hh_income IS NOT NULL) >= 2
            AND NOT isnan(corr(rate, median_hh_income)) THEN corr(rate, median_hh_income) END
FROM wo
"""


#: Reference SQL (DuckDB) for ``arrest_rate_correlates``.
ARREST_RATE_CORRELATES_SQL = _arrest_rate_correlates_sql()

#: Reference SQL (DuckDB) for ``choropleth_classes``.
CHOROPLETH_CLASSES_SQL = f"""
WITH r AS ({TRACT_ARREST_RATES_SQL}),
s AS (SELECT min(total_rate) AS lo, max(total_rate) AS hi FROM r)
SELECT geoid, total_rate,
       CAST(CASE WHEN total_rate IS NULL OR total_rate < 0 THEN NULL
                 WHEN total_rate >= 400 THEN 6 WHEN total_rate >= 200 THEN 5 WHEN total_rate >= 100 THEN 4
                 WHEN total_rate >= 50 THEN 3 WHEN total_rate >= 25 THEN 2 ELSE 1 END AS INTEGER) AS class_no,
       CASE WHEN s.hi > s.lo THEN (total_rate - s.lo) / (s.hi - s.lo) END AS scaled
FROM r, s
"""
