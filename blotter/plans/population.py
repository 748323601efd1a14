"""Population denominators from survey estimates.

Method 1 counts single-race residents only. Method 2 (the analysis default)
reallocates the largest multi-race groups: Black-White and Black-Native to
Black, White-Native to Native American, White-Asian to Asian; its denominator
is the total less the multi-race residents left unallocated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.numeric import round_half_even, safe_div
from blotter.plans.prepared import Prepared

#: Population counts carried by every area.
POPULATION_VARS = ("tot_pop", "one_race_pop", "white_pop", "black_pop", "native_am_pop",
                   "asian_pop", "other1", "other2", "two_more_total", "two_more_black_white",
                   "two_more_white_native", "two_more_white_asian", "two_more_black_native")

#: Socio-economic variables carried by tracts.
TRACT_VARS = ("gini", "median_hh_income", "median_black_income", "median_white_income",
              "labor_force", "unemployed_over16", "poverty_status", "poverty_pop",
              "black_poverty_status", "black_poverty_pop", "white_poverty_status",
              "white_poverty_pop", "black_male_labor_force", "black_female_labor_force",
              "black_male_unemployed", "black_female_unemployed", "white_male_labor_force",
              "white_female_labor_force", "white_male_unemployed", "white_female_unemployed")

#: Economic variables carried by ZIP codes.
ZIP_VARS = ("unemployment_rate", "median_hh_income", "poverty_rate")

RACES = ("White", "Black", "Native American", "Asian", "Other")


def wide_estimates(estimates: DataFrame, geo_level: str, variables) -> DataFrame:
    """One row per area of ``geo_level`` with one column per variable.

    The variable list is explicit, so the pivot needs no extra pass to find it.
    """
    vars_ = list(dict.fromkeys(variables))
    return (estimates.filter(F.col("geo_level") == geo_level)
            .groupBy("geoid").pivot("variable", vars_).agg(F.first("estimate")))


def method_populations(method: int) -> dict[str, Column]:
    """Race populations and denominator of a method over wide population columns."""
    c = F.col
    if method == 1:
        return {"White": c("white_pop"), "Black": c("black_pop"),
                "Native American": c("native_am_pop"), "Asian": c("asian_pop"),
                "Other": c("other1") + c("other2"), "denominator": c("one_race_pop")}
    allocated = (c("two_more_black_white") + c("two_more_black_native")
                 + c("two_more_white_native") + c("two_more_white_asian"))
    return {"White": c("white_pop"),
            "Black": c("black_pop") + c("two_more_black_white") + c("two_more_black_native"),
            "Native American": c("native_am_pop") + c("two_more_white_native"),
            "Asian": c("asian_pop") + c("two_more_white_asian"),
            "Other": c("other1") + c("other2"),
            "denominator": c("tot_pop") - (c("two_more_total") - allocated)}


def _long_by_race(wide: DataFrame, method: int, ids: list[str]) -> DataFrame:
    pops = method_populations(method)
    rows = F.array(*[F.struct(F.lit(r).alias("race"), pops[r].cast("double").alias("population"))
                     for r in RACES])
    return wide.select(*ids, F.lit(method).alias("method"),
                       pops["denominator"].cast("double").alias("denominator"),
                       F.inline(rows))


def city_population_from(estimates: DataFrame) -> DataFrame:
    wide = wide_estimates(estimates, "place", POPULATION_VARS)
    out = _long_by_race(wide, 1, []).unionByName(_long_by_race(wide, 2, []))
    return out.select("method", "race", "population", "denominator",
                      round_half_even(safe_div("population", "denominator"), 3).alias("share"))


def city_population(spark: SparkSession, root: str) -> DataFrame:
    """City population by race under both methods, with shares to 3 places."""
    return city_population_from(Prepared.of(spark, root).area_estimates)


def race_denominators(city_pop: DataFrame, method: int = 2) -> DataFrame:
    """``race -> population`` for one method, plus ``All -> denominator``."""
    m = city_pop.filter(F.col("method") == method)
    total = m.groupBy().agg(F.first("denominator").alias("population")) \
             .select(F.lit("All").alias("race"), "population")
    return F.broadcast(m.select("race", "population").unionByName(total))


def tract_dimension_from(estimates: DataFrame, labels: DataFrame) -> DataFrame:
    """In-city tracts with method-2 populations, shares and economics.

    ``labels`` is the area-label table as read by ``Sources`` (its size is
    checked there), so the tract list is broadcast to the estimates.
    """
    wide = wide_estimates(estimates, "tract", POPULATION_VARS + TRACT_VARS)
    names = (estimates.filter(F.col("geo_level") == "tract")
             .groupBy("geoid").agg(F.first("name").alias("name")))
    tracts = (labels.filter((F.col("geo_level") == "tract") & (F.col("in_city") == 1))
              .select("geoid", "north_region", "life_expectancy"))
    pops = method_populations(2)
    c = F.col
    df = tracts.join(wide, "geoid", "left").join(names, "geoid", "left")
    return df.select(
        "geoid",
        F.regexp_extract(c("name"), r"Tract\s+([0-9]+(?:\.[0-9]+)?)", 1).try_cast("double").alias("tract_no"),
        c("tot_pop").cast("double").alias("tot_pop"),
        pops["Black"].cast("double").alias("black_pop"),
        pops["White"].cast("double").alias("white_pop"),
        pops["denominator"].cast("double").alias("denominator"),
        safe_div(pops["Black"], pops["denominator"]).alias("pct_black"),
        safe_div(pops["White"], pops["denominator"]).alias("pct_white"),
        (F.lit(1.0) - safe_div(pops["White"], pops["denominator"])).alias("non_white"),
        c("median_hh_income").alias("median_hh_income"),
        c("median_black_income").alias("median_black_income"),
        c("median_white_income").alias("median_white_income"),
        safe_div("unemployed_over16", "labor_force").alias("unemployment"),
        safe_div("poverty_pop", "poverty_status").alias("poverty"),
        safe_div("black_poverty_pop", "black_poverty_status").alias("black_poverty"),
        safe_div("white_poverty_pop", "white_poverty_status").alias("white_poverty"),
        safe_div(c("black_male_unemployed") + c("black_female_unemployed"),
                 c("black_male_labor_force") + c("black_female_labor_force")).alias("black_unemployment"),
        safe_div(c("white_male_unemployed") + c("white_female_unemployed"),
                 c("white_male_labor_force") + c("white_female_labor_force")).alias("white_unemployment"),
        F.coalesce(c("north_region"), F.lit(0)).cast("int").alias("north_region"),
        c("life_expectancy").alias("life_expectancy"))


def tract_dimension(spark: SparkSession, root: str) -> DataFrame:
    """One row per in-city tract: method-2 populations, shares, economics,
    region flag and life expectancy."""
    src = Prepared.of(spark, root)
    return tract_dimension_from(src.area_estimates, src.area_labels)


def tract_raw_sums(estimates: DataFrame, labels: DataFrame) -> DataFrame:
    """In-city tracts with their raw socio-economic counts and region."""
    wide = wide_estimates(estimates, "tract", TRACT_VARS)
    tracts = (labels.filter((F.col("geo_level") == "tract") & (F.col("in_city") == 1))
              .select("geoid", F.when(F.col("north_region") == 1, "north").otherwise("rest").alias("region")))
    return tracts.join(wide, "geoid", "left")


def region_economics(spark: SparkSession, root: str) -> DataFrame:
    """Pooled unemployment and poverty (ratios of sums) for the north region and
    the rest of the city, overall and for Black and White residents."""
    src = Prepared.of(spark, root)
    t = tract_raw_sums(src.area_estimates, src.area_labels)
    s = F.sum  # sums skip nulls
    measures = [
        ("unemployment", "all", s("unemployed_over16"), s("labor_force")),
        ("unemployment", "Black", s("black_male_unemployed") + s("black_female_unemployed"),
         s("black_male_labor_force") + s("black_female_labor_force")),
        ("unemployment", "White", s("white_male_unemployed") + s("white_female_unemployed"),
         s("white_male_labor_force") + s("white_female_labor_force")),
        ("poverty", "all", s("poverty_pop"), s("poverty_status")),
        ("poverty", "Black", s("black_poverty_pop"), s("black_poverty_status")),
        ("poverty", "White", s("white_poverty_pop"), s("white_poverty_status")),
    ]
    aggs = []
    for i, (_, _, num, den) in enumerate(measures):
        aggs += [num.cast("double").alias(f"n{i}"), den.cast("double").alias(f"d{i}")]
    wide = t.groupBy("region").agg(*aggs)
    rows = F.array(*[F.struct(F.lit(m).alias("measure"), F.lit(g).alias("grp"),
                              F.col(f"n{i}").alias("numerator"), F.col(f"d{i}").alias("denominator"))
                     for i, (m, g, _, _) in enumerate(measures)])
    return (wide.select("region", F.inline(rows))
                .withColumn("rate", safe_div("numerator", "denominator")))


def zip_dimension(spark: SparkSession, root: str) -> DataFrame:
    """In-city ZIP codes under both methods with their economic columns.
    Method 1 leaves out ZIPs with no single-race population."""
    src = Prepared.of(spark, root)
    wide = wide_estimates(src.area_estimates, "zip", POPULATION_VARS + ZIP_VARS)
    zips = src.area_labels.filter((F.col("geo_level") == "zip") & (F.col("in_city") == 1)).select("geoid")
    df = zips.join(wide, "geoid", "left")
    outs = []
    for method in (1, 2):
        p = method_populations(method)
        part = df
        if method == 1:
            part = part.filter(F.coalesce(F.col("one_race_pop"), F.lit(0)) != 0)
        outs.append(part.select(
            F.col("geoid").alias("zip"), F.lit(method).alias("method"),
            p["denominator"].cast("double").alias("denominator"),
            p["Black"].cast("double").alias("black_pop"),
            p["White"].cast("double").alias("white_pop"),
            safe_div(p["Black"], p["denominator"]).alias("pct_black"),
            safe_div(p["White"], p["denominator"]).alias("pct_white"),
            (F.lit(1.0) - safe_div(p["White"], p["denominator"])).alias("non_white"),
            "unemployment_rate", "median_hh_income", "poverty_rate"))
    return outs[0].unionByName(outs[1])


#: Reference SQL (DuckDB) for ``city_population`` over the raw tables, used by
#: the tests as an independent statement of the result.
CITY_POPULATION_SQL = """
WITH p AS (
  SELECT variable, any_value(estimate) AS v FROM area_estimates WHERE geo_level = 'place' GROUP BY variable
), w AS (
  SELECT
    max(v) FILTER (WHERE variable = 'white_pop') AS white,
    max(v) FILTER (WHERE variable = 'black_pop') AS black,
    max(v) FILTER (WHERE variable = 'native_am_pop') AS native,
    max(v) FILTER (WHERE variable = 'asian_pop') AS asian,
    max(v) FILTER (WHERE variable = 'other1') AS o1,
    max(v) FILTER (WHERE variable = 'other2') AS o2,
    max(v) FILTER (WHERE variable = 'one_race_pop') AS one_race,
    max(v) FILTER (WHERE variable = 'tot_pop') AS total,
    max(v) FILTER (WHERE variable = 'two_more_total') AS multi,
    max(v) FILTER (WHERE variable = 'two_more_black_white') AS bw,
    max(v) FILTER (WHERE variable = 'two_more_black_native') AS bn,
    max(v) FILTER (WHERE variable = 'two_more_white_native') AS wn,
    max(v) FILTER (WHERE variable = 'two_more_white_asian') AS wa
  FROM p
), r AS (
  SELECT 1 AS method, 'White' AS race, white AS population, one_race AS denominator FROM w
  UNION ALL SELECT 1, 'Black', black, one_race FROM w
  UNION ALL SELECT 1, 'Native American', native, one_race FROM w
  UNION ALL SELECT 1, 'Asian', asian, one_race FROM w
  UNION ALL SELECT 1, 'Other', o1 + o2, one_race FROM w
  UNION ALL SELECT 2, 'White', white, total - (multi - (bw + bn + wn + wa)) FROM w
  UNION ALL SELECT 2, 'Black', black + bw + bn, total - (multi - (bw + bn + wn + wa)) FROM w
  UNION ALL SELECT 2, 'Native American', native + wn, total - (multi - (bw + bn + wn + wa)) FROM w
  UNION ALL SELECT 2, 'Asian', asian + wa, total - (multi - (bw + bn + wn + wa)) FROM w
  UNION ALL SELECT 2, 'Other', o1 + o2, total - (multi - (bw + bn + wn + wa)) FROM w
)
SELECT CAST(method AS INTEGER) AS method, race, CAST(population AS DOUBLE) AS population,
       CAST(denominator AS DOUBLE) AS denominator,
       CASE WHEN denominator IS NULL OR denominator = 0 THEN NULL
            ELSE CAST(round_even(CAST(population AS DECIMAL(38, 12)) / CAST(denominator AS DECIMAL(38, 12)), 3)
                      AS DOUBLE) END AS share
FROM r
"""

#: Reference SQL (DuckDB) for ``tract_dimension``.
TRACT_DIMENSION_SQL = """
WITH v AS (
  SELECT geoid, variable, any_value(estimate) AS v, any_value(name) AS name
  FROM area_estimates WHERE geo_level = 'tract' GROUP BY geoid, variable
),
w AS (
  SELECT geoid, any_value(name) AS name,
    max(v) FILTER (WHERE variable = 'tot_pop') AS tot_pop, max(v) FILTER (WHERE variable = 'white_pop') AS white,
    max(v) FILTER (WHERE variable = 'black_pop') AS black,
    max(v) FILTER (WHERE variable = 'two_more_total') AS multi,
    max(v) FILTER (WHERE variable = 'two_more_black_white') AS bw,
    max(v) FILTER (WHERE variable = 'two_more_black_native') AS bn,
    max(v) FILTER (WHERE variable = 'two_more_white_native') AS wn,
    max(v) FILTER (WHERE variable = 'two_more_white_asian') AS wa,
    max(v) FILTER (WHERE variable = 'median_hh_income') AS median_hh_income,
    max(v) FILTER (WHERE variable = 'median_black_income') AS median_black_income,
    max(v) FILTER (WHERE variable = 'median_white_income') AS median_white_income,
    max(v) FILTER (WHERE variable = 'labor_force') AS lf, max(v) FILTER (WHERE variable = 'unemployed_over16') AS un,
    max(v) FILTER (WHERE variable = 'poverty_status') AS ps, max(v) FILTER (WHERE variable = 'poverty_pop') AS pp,
    max(v) FILTER (WHERE variable = 'black_poverty_status') AS bps,
    max(v) FILTER (WHERE variable = 'black_poverty_pop') AS bpp,
    max(v) FILTER (WHERE variable = 'white_poverty_status') AS wps,
    max(v) FILTER (WHERE variable = 'white_poverty_pop') AS wpp,
    max(v) FILTER (WHERE variable = 'black_male_labor_force') + max(v) FILTER (WHERE variable = 'black_female_labor_force')
      AS blf,
    max(v) FILTER (WHERE variable = 'black_male_unemployed') + max(v) FILTER (WHERE variable = 'black_female_unemployed')
      AS bun,
    max(v) FILTER (WHERE variable = 'white_male_labor_force') + max(v) FILTER (WHERE variable = 'white_female_labor_force')
      AS wlf,
    max(v) FILTER (WHERE variable = 'white_male_unemployed') + max(v) FILTER (WHERE variable = 'white_female_unemployed')
      AS wun
  FROM v GROUP BY geoid
),
t AS (
  SELECT l.geoid, l.north_region, l.life_expectancy, w.*,
         w.black + w.bw + w.bn AS black_pop, w.white AS white_pop,
         w.tot_pop - (w.multi - (w.bw + w.bn + w.wn + w.wa)) AS den
  FROM area_labels l LEFT JOIN w ON w.geoid = l.geoid
  WHERE l.geo_level = 'tract' AND l.in_city = 1
)
SELECT geoid, TRY_CAST(regexp_extract(name, 'Tract\\s+([0-9]+(\\.[0-9]+)?)', 1) AS DOUBLE) AS tract_no,
       CAST(tot_pop AS DOUBLE) AS tot_pop, CAST(black_pop AS DOUBLE) AS black_pop,
       CAST(white_pop AS DOUBLE) AS white_pop, CAST(den AS DOUBLE) AS denominator,
       CASE WHEN den <> 0 THEN black_pop / den END AS pct_black,
       CASE WHEN den <> 0 THEN white_pop / den END AS pct_white,
       1 - CASE WHEN den <> 0 THEN white_pop / den END AS non_white,
       median_hh_income, median_black_income, median_white_income,
       CASE WHEN lf <> 0 THEN un / lf END AS unemployment,
       CASE WHEN ps <> 0 THEN pp / ps END AS poverty,
       CASE WHEN bps <> 0 THEN bpp / bps END AS black_poverty,
       CASE WHEN wps <> 0 THEN wpp / wps END AS white_poverty,
       CASE WHEN blf <> 0 THEN bun / blf END AS black_unemployment,
       CASE WHEN wlf <> 0 THEN wun / wlf END AS white_unemployment,
       CAST(coalesce(north_region, 0) AS INTEGER) AS north_region, life_expectancy
FROM t
"""

#: Reference SQL (DuckDB) for ``region_economics``.
REGION_ECONOMICS_SQL = """
WITH v AS (
  SELECT geoid, variable, any_value(estimate) AS v FROM area_estimates WHERE geo_level = 'tract' GROUP BY ALL
),
w AS (
  SELECT geoid,
    max(v) FILTER (WHERE variable = 'labor_force') AS lf, max(v) FILTER (WHERE variable = 'unemployed_over16') AS un,
    max(v) FILTER (WHERE variable = 'poverty_status') AS ps, max(v) FILTER (WHERE variable = 'poverty_pop') AS pp,
    max(v) FILTER (WHERE variable = 'black_poverty_status') AS bps,
    max(v) FILTER (WHERE variable = 'black_poverty_pop') AS bpp,
    max(v) FILTER (WHERE variable = 'white_poverty_status') AS wps,
    max(v) FILTER (WHERE variable = 'white_poverty_pop') AS wpp,
    max(v) FILTER (WHERE variable = 'black_male_labor_force') AS bmlf,
    max(v) FILTER (WHERE variable = 'black_female_labor_force') AS bflf,
    max(v) FILTER (WHERE variable = 'black_male_unemployed') AS bmu,
    max(v) FILTER (WHERE variable = 'black_female_unemployed') AS bfu,
    max(v) FILTER (WHERE variable = 'white_male_labor_force') AS wmlf,
    max(v) FILTER (WHERE variable = 'white_female_labor_force') AS wflf,
    max(v) FILTER (WHERE variable = 'white_male_unemployed') AS wmu,
    max(v) FILTER (WHERE variable = 'white_female_unemployed') AS wfu
  FROM v GROUP BY geoid
),
t AS (
  SELECT CASE WHEN l.north_region = 1 THEN 'north' ELSE 'rest' END AS region, w.*
  FROM area_labels l LEFT JOIN w ON w.geoid = l.geoid WHERE l.geo_level = 'tract' AND l.in_city = 1
),
s AS (
  SELECT region, 'unemployment' AS measure, 'all' AS grp, sum(un) AS n, sum(lf) AS d FROM t GROUP BY region
  UNION ALL SELECT region, 'unemployment', 'Black', sum(bmu) + sum(bfu), sum(bmlf) + sum(bflf) FROM t GROUP BY region
  UNION ALL SELECT region, 'unemployment', 'White', sum(wmu) + sum(wfu), sum(wmlf) + sum(wflf) FROM t GROUP BY region
  UNION ALL SELECT region, 'poverty', 'all', sum(pp), sum(ps) FROM t GROUP BY region
  UNION ALL SELECT region, 'poverty', 'Black', sum(bpp), sum(bps) FROM t GROUP BY region
  UNION ALL SELECT region, 'poverty', 'White', sum(wpp), sum(wps) FROM t GROUP BY region
)
SELECT region, measure, grp, CAST(n AS DOUBLE) AS numerator, CAST(d AS DOUBLE) AS denominator,
       CASE WHEN d <> 0 THEN n / d END AS rate
FROM s
"""

#: Reference SQL (DuckDB) for ``zip_dimension``.
ZIP_DIMENSION_SQL = """
WITH v AS (
  SELECT geoid, variable, any_value(estimate) AS v FROM area_estimates WHERE geo_level = 'zip' GROUP BY ALL
),
w AS (
  SELECT geoid,
    max(v) FILTER (WHERE variable = 'tot_pop') AS total, max(v) FILTER (WHERE variable = 'one_race_pop') AS one_race,
    max(v) FILTER (WHERE variable = 'white_pop') AS white, max(v) FILTER (WHERE variable = 'black_pop') AS black,
    max(v) FILTER (WHERE variable = 'two_more_total') AS multi,
    max(v) FILTER (WHERE variable = 'two_more_black_white') AS bw,
    max(v) FILTER (WHERE variable = 'two_more_black_native') AS bn,
    max(v) FILTER (WHERE variable = 'two_more_white_native') AS wn,
    max(v) FILTER (WHERE variable = 'two_more_white_asian') AS wa,
    max(v) FILTER (WHERE variable = 'unemployment_rate') AS unemployment_rate,
    max(v) FILTER (WHERE variable = 'median_hh_income') AS median_hh_income,
    max(v) FILTER (WHERE variable = 'poverty_rate') AS poverty_rate
  FROM v GROUP BY geoid
),
z AS (
  SELECT l.geoid AS zip, w.* FROM area_labels l LEFT JOIN w ON w.geoid = l.geoid
  WHERE l.geo_level = 'zip' AND l.in_city = 1
),
m AS (
  SELECT zip, 1 AS method, one_race AS den, black AS b, white AS wt, unemployment_rate, median_hh_income,
         poverty_rate
  FROM z WHERE coalesce(one_race, 0) <> 0
  UNION ALL
  SELECT zip, 2, total - (multi - (bw + bn + wn + wa)), black + bw + bn, white, unemployment_rate,
         median_hh_income, poverty_rate
  FROM z
)
SELECT zip, CAST(method AS INTEGER) AS method, CAST(den AS DOUBLE) AS denominator, CAST(b AS DOUBLE) AS black_pop,
       CAST(wt AS DOUBLE) AS white_pop, CASE WHEN den <> 0 THEN b / den END AS pct_black,
       CASE WHEN den <> 0 THEN wt / den END AS pct_white, 1 - CASE WHEN den <> 0 THEN wt / den END AS non_white,
       unemployment_rate, median_hh_income, poverty_rate
FROM m
"""
