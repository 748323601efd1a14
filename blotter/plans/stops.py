"""Stop analyses: volumes, tract stop rates and their demographic profile,
correlates and stop durations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.numeric import per_capita, round_half_even, safe_div
from blotter.operators.stats import exact_median, pearson
from blotter.plans.population import tract_dimension_from
from blotter.plans.prepare import MAX_DURATION_MIN, attach_points
from blotter.plans.prepared import Prepared

#: Years covered by the dispatch data (2014 through 2017).
STOP_YEARS = 4


class StopInputs:
    def __init__(self, spark: SparkSession, root: str):
        self.src = Prepared.of(spark, root)
        self.stops = self.src.stops

    def located(self, reason: str | None = None) -> DataFrame:
        df = self.stops if reason is None else self.stops.filter(F.col("reason") == reason)
        return attach_points(df, self.src.address_geocodes, "address")

    def tracts(self) -> DataFrame:
        return tract_dimension_from(self.src.area_estimates, self.src.area_labels)


def stop_volume(spark: SparkSession, root: str) -> DataFrame:
    """Stops per year and reason (and all reasons) and the share whose raw
    address the geocoder resolved."""
    s = StopInputs(spark, root)
    df = s.located().withColumn("year", F.year("response_time"))
    aggs = [F.count(F.lit(1)).alias("stops"), F.count_if(F.col("geocoded") == 1).alias("geocoded")]
    per = df.groupBy("year", "reason").agg(*aggs)
    tot = df.groupBy("year").agg(*aggs).withColumn("reason", F.lit("All"))
    out = per.unionByName(tot)
    return out.select(F.col("year").cast("int").alias("year"), "reason", "stops", "geocoded",
                      safe_div("geocoded", "stops").alias("share"))


def tract_stop_rates_from(s: StopInputs, top: int = 10, bottom: int = 5) -> DataFrame:
    counts = (s.located("Traffic Stop").filter(F.col("geoid").isNotNull())
              .groupBy("geoid").agg(F.count_distinct("stop_id").alias("stops")))
    t = s.tracts().select("geoid", "tract_no", "tot_pop").join(counts, "geoid", "left")
    t = t.withColumn("rate", round_half_even(per_capita("stops", "tot_pop", STOP_YEARS), 0))
    hi = F.row_number().over(Window.orderBy(F.col("rate").desc_nulls_last(), F.col("geoid").asc()))
    lo = F.row_number().over(Window.orderBy(F.col("rate").asc_nulls_last(), F.col("geoid").asc()))
    t = t.withColumn("_hi", hi).withColumn("_lo", lo)
    pos = (F.when(F.col("rate").isNull(), F.lit(None).cast("string"))
            .when(F.col("_hi") <= top, F.lit("top"))
            .when(F.col("_lo") <= bottom, F.lit("bottom")))
    return t.select("geoid", "tract_no", "stops", "rate", pos.alias("position"))


def tract_stop_rates(spark: SparkSession, root: str) -> DataFrame:
    """Annual traffic-stop rate per 1,000 residents per in-city tract, rounded to
    a whole number, with the ten highest and five lowest tracts marked."""
    return tract_stop_rates_from(StopInputs(spark, root))


def stop_rate_demographics(spark: SparkSession, root: str, buckets: int = 4) -> DataFrame:
    """Populations, race shares, mean income and poverty of tract quartiles by
    rounded traffic-stop rate."""
    s = StopInputs(spark, root)
    rates = tract_stop_rates_from(s).filter(F.col("rate").isNotNull()).select("geoid", "rate")
    t = rates.join(s.tracts(), "geoid", "inner")
    t = t.withColumn("quartile", F.ntile(buckets).over(Window.orderBy(F.col("rate").asc(), F.col("geoid").asc())))
    q = t.groupBy("quartile").agg(
        F.count(F.lit(1)).alias("tracts"), F.sum("tot_pop").alias("tot_pop"),
        F.sum("black_pop").alias("black_pop"), F.sum("white_pop").alias("white_pop"),
        F.sum("denominator").alias("_den"), F.avg("median_hh_income").alias("mean_income"),
        F.avg("poverty").alias("mean_poverty"))
    return q.select(F.col("quartile").cast("int").alias("quartile"), "tracts", "tot_pop", "black_pop",
                    "white_pop", safe_div("black_pop", "_den").alias("black_share"),
                    safe_div("white_pop", "_den").alias("white_share"),
                    safe_div(F.col("tot_pop"), F.sum("tot_pop").over(Window.partitionBy())).alias("pop_share"),
                    "mean_income", "mean_poverty")


def stop_rate_correlates(spark: SparkSession, root: str) -> DataFrame:
    """Pearson r across tracts between the rounded traffic-stop rate and race
    shares, income, poverty and unemployment."""
    s = StopInputs(spark, root)
    t = tract_stop_rates_from(s).select("geoid", "rate").join(s.tracts(), "geoid", "inner")
    measures = ["pct_black", "non_white", "median_hh_income", "poverty", "unemployment"]
    aggs = []
    for m in measures:
        aggs += [F.count_if(F.col("rate").isNotNull() & F.col(m).isNotNull()).alias(f"n_{m}"),
                 pearson("rate", m).alias(f"r_{m}")]
    return t.agg(*aggs).select(F.inline(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(f"n_{m}").cast("long").alias("n"), F.col(f"r_{m}").alias("r"))
        for m in measures])))


def _timed_stops(s: StopInputs, reason: str | None) -> DataFrame:
    df = s.located(reason)
    return df.filter((F.col("duration_min") > 0) & (F.col("duration_min") < MAX_DURATION_MIN))


def _city_and_tract_stops(s: StopInputs) -> DataFrame:
    """Timed traffic stops, once for the city and once for their in-city tract."""
    df = _timed_stops(s, "Traffic Stop")
    tracts = (s.src.area_labels.filter((F.col("geo_level") == "tract") & (F.col("in_city") == 1))
                         .select(F.col("geoid").alias("_t")))
    in_tract = df.join(tracts, F.col("geoid") == F.col("_t"), "inner").select(F.col("geoid").alias("area"),
                                                                             "stop_id", "duration_min")
    return df.select(F.lit("city").alias("area"), "stop_id", "duration_min").unionByName(in_tract)


def mean_stop_lengths(timed: DataFrame, min_stops: int = 100) -> DataFrame:
    """Stops and mean length per area, without tracts of ``min_stops`` stops or fewer.
    A stop is one row per area, so a plain count is a count of stops."""
    stats = timed.groupBy("area").agg(F.count(F.lit(1)).alias("stops"), F.avg("duration_min").alias("mean_min"))
    return stats.filter((F.col("area") == "city") | (F.col("stops") > min_stops))


def stop_durations(spark: SparkSession, root: str, min_stops: int = 100) -> DataFrame:
    """Mean and median length of traffic stops lasting more than zero and under 24
    hours, citywide and per in-city tract with more than ``min_stops`` stops."""
    timed = _city_and_tract_stops(StopInputs(spark, root))
    med = exact_median(timed, ["area"], "duration_min", "median_min")
    return mean_stop_lengths(timed, min_stops).join(med, "area", "left").select("area", "stops", "mean_min", "median_min")


def tract_stop_lengths(s: StopInputs) -> DataFrame:
    """Mean stop length of each tract with enough timed stops, beside its
    non-White share and poverty rate."""
    lengths = mean_stop_lengths(_city_and_tract_stops(s)).filter(F.col("area") != "city").select(
        F.col("area").alias("geoid"), "mean_min")
    return lengths.join(s.tracts().select("geoid", "non_white", "poverty"), "geoid", "inner")


def stop_length_correlates(spark: SparkSession, root: str) -> DataFrame:
    """Pearson r across in-city tracts with more than 100 timed traffic stops
    (the tract rows of ``stop_durations``) between the tract's mean stop
    length and its non-White share and poverty rate: whether stops last
    longer where more non-White or poor residents live."""
    t = tract_stop_lengths(StopInputs(spark, root))
    measures = ["non_white", "poverty"]
    aggs = []
    for m in measures:
        aggs += [F.count_if(F.col("mean_min").isNotNull() & F.col(m).isNotNull()).alias(f"n_{m}"),
                 pearson("mean_min", m).alias(f"r_{m}")]
    return t.agg(*aggs).select(F.inline(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(f"n_{m}").cast("long").alias("n"), F.col(f"r_{m}").alias("r"))
        for m in measures])))


#: Quantiles reported for stop lengths.
DURATION_QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9)


def approx_stop_duration_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate stop-length quantiles by reason and year. ``percentile_approx``
    keeps a mergeable sketch per group, with rank error about ``1 / accuracy``
    of the group, so very large histories need one pass and bounded memory."""
    s = StopInputs(spark, root)
    df = s.stops.filter((F.col("duration_min") > 0) & (F.col("duration_min") < MAX_DURATION_MIN))
    qs = list(DURATION_QUANTILES)
    g = df.groupBy("reason", F.year("response_time").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("stops"),
        F.percentile_approx("duration_min", qs, accuracy).alias("_q"))
    return g.select("reason", "year", F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"),
                                                              F.col("_q").alias("minutes"))), "stops") \
            .select("reason", "year", "q", "stops", "minutes")


#: Reference SQL (DuckDB) for ``stop_volume``.
STOP_VOLUME_SQL = """
WITH c AS (SELECT DISTINCT * FROM dispatch_calls),
s AS (
  SELECT call_no, response_time, address,
         CASE WHEN problem IN ('*Traffic Stop', '*Pedestrian Check') THEN substr(problem, 2) ELSE problem END
           AS reason
  FROM c
),
g AS (
  SELECT s.call_no, CAST(year(s.response_time) AS INTEGER) AS year, s.reason,
         EXISTS (SELECT 1 FROM address_geocodes a WHERE a.address = s.address) AS hit
  FROM s WHERE s.reason IN ('Traffic Stop', 'Pedestrian Check')
),
u AS (SELECT call_no, year, reason, hit FROM g UNION ALL SELECT call_no, year, 'All', hit FROM g)
SELECT year, reason, count(DISTINCT call_no) AS stops, count(DISTINCT call_no) FILTER (WHERE hit) AS geocoded,
       count(DISTINCT call_no) FILTER (WHERE hit) / count(DISTINCT call_no) AS share
FROM u GROUP BY ALL
"""


#: Reference SQL (DuckDB) for ``stop_durations``.
STOP_DURATIONS_SQL = """
WITH c AS (SELECT DISTINCT * FROM dispatch_calls),
s AS (
  SELECT call_no, address, date_diff('microsecond', response_time, closed_time) / 60000000.0 AS minutes
  FROM c WHERE problem IN ('*Traffic Stop', 'Traffic Stop')
),
t AS (SELECT * FROM s WHERE minutes > 0 AND minutes < 1440),
g AS (
  SELECT t.*, l.geoid FROM t
  JOIN address_geocodes a ON a.address = t.address
  JOIN area_labels l ON l.geoid = a.geoid AND l.geo_level = 'tract' AND l.in_city = 1
),
u AS (SELECT 'city' AS area, call_no, minutes FROM t UNION ALL SELECT geoid, call_no, minutes FROM g)
SELECT area, count(DISTINCT call_no) AS stops, avg(minutes) AS mean_min, median(minutes) AS median_min
FROM u GROUP BY area HAVING area = 'city' OR count(DISTINCT call_no) > 100
"""

#: Reference SQL (DuckDB) for ``tract_stop_rates``.
TRACT_STOP_RATES_SQL = """
WITH c AS (SELECT DISTINCT * FROM dispatch_calls),
s AS (SELECT call_no, address FROM c WHERE problem IN ('*Traffic Stop', 'Traffic Stop')),
g AS (SELECT a.geoid, count(DISTINCT s.call_no) AS stops
      FROM s JOIN address_geocodes a ON a.address = s.address WHERE a.geoid IS NOT NULL GROUP BY a.geoid),
tv AS (SELECT geoid, any_value(name) AS name, max(estimate) FILTER (WHERE variable = 'tot_pop') AS tot_pop
       FROM area_estimates WHERE geo_level = 'tract' GROUP BY geoid),
t AS (
  SELECT l.geoid, TRY_CAST(regexp_extract(tv.name, 'Tract\\s+([0-9]+(\\.[0-9]+)?)', 1) AS DOUBLE) AS tract_no,
         g.stops,
         CASE WHEN tv.tot_pop <> 0 THEN CAST(round_even(CAST(g.stops / (4 * tv.tot_pop) * 1000 AS DECIMAL(38, 10)), 0)
                                           AS DOUBLE) END AS rate
  FROM area_labels l LEFT JOIN tv ON tv.geoid = l.geoid LEFT JOIN g ON g.geoid = l.geoid
  WHERE l.geo_level = 'tract' AND l.in_city = 1
),
r AS (
  SELECT *, row_number() OVER (ORDER BY rate DESC NULLS LAST, geoid) AS hi,
            row_number() OVER (ORDER BY rate ASC NULLS LAST, geoid) AS lo
  FROM t
)
SELECT geoid, tract_no, stops, rate,
       CASE WHEN rate IS NULL THEN NULL WHEN hi <= 10 THEN 'top' WHEN lo <= 5 THEN 'bottom' END AS position
FROM r
"""


def _tract_stops_sql(body: str) -> str:
    """Reference SQL over tract stop rates joined to the tract dimension (``j``)."""
    from blotter.plans.population import TRACT_DIMENSION_SQL

    return f"""
WITH r AS ({TRACT_STOP_RATES_SQL}),
d AS ({TRACT_DIMENSION_SQL}),
j AS (SELECT r.rate, d.* FROM r JOIN d ON d.geoid = r.geoid)
""" + body


#: Reference SQL (DuckDB) for ``stop_rate_demographics``.
STOP_RATE_DEMOGRAPHICS_SQL = _tract_stops_sql("""
, q AS (SELECT *, ntile(4) OVER (ORDER BY rate, geoid) AS quartile FROM j WHERE rate IS NOT NULL)
SELECT CAST(quartile AS INTEGER) AS quartile, count(*) AS tracts, sum(tot_pop) AS tot_pop, sum(black_pop) AS black_pop,
       sum(white_pop) AS white_pop,
       CASE WHEN sum(denominator) <> 0 THEN sum(black_pop) / sum(denominator) END AS black_share,
       CASE WHEN sum(denominator) <> 0 THEN sum(white_pop) / sum(denominator) END AS white_share,
       sum(tot_pop) / (SELECT sum(tot_pop) FROM q) AS pop_share,
       avg(median_hh_income) AS mean_income, avg(poverty) AS mean_poverty
FROM q GROUP BY quartile
""")

#: Reference SQL (DuckDB) for ``stop_rate_correlates``.
STOP_RATE_CORRELATES_SQL = _tract_stops_sql("""
, m AS (
  SELECT 'pct_black' AS measure, rate, pct_black AS v FROM j
  UNION ALL SELECT 'non_white', rate, non_white FROM j
  UNION ALL SELECT 'median_hh_income', rate, median_hh_income FROM j
  UNION ALL SELECT 'poverty', rate, poverty FROM j
  UNION ALL SELECT 'unemployment', rate, unemployment FROM j
)
SELECT measure, count(*) FILTER (WHERE rate IS NOT NULL AND v IS NOT NULL) AS n,
       CASE WHEN count(*) FILTER (WHERE rate IS NOT NULL AND v IS NOT NULL) >= 2 AND NOT isnan(corr(rate, v)) THEN corr(rate, v) END AS r
FROM m GROUP BY measure
""")

#: Reference SQL (DuckDB): every stop length that
#: ``approx_stop_duration_quantiles`` summarises, by reason and year.
STOP_DURATION_VALUES_SQL = """
WITH c AS (SELECT DISTINCT * FROM dispatch_calls),
s AS (SELECT CASE WHEN problem IN ('*Traffic Stop', '*Pedestrian Check') THEN substr(problem, 2) ELSE problem END
             AS reason, response_time, date_diff('microsecond', response_time, closed_time) / 60000000.0 AS m
      FROM c)
SELECT reason, CAST(year(response_time) AS INTEGER) AS year, m FROM s
WHERE reason IN ('Traffic Stop', 'Pedestrian Check') AND m > 0 AND m < 1440
"""


def _stop_length_correlates_sql() -> str:
    from blotter.plans.population import TRACT_DIMENSION_SQL

    return f"""
WITH l AS ({STOP_DURATIONS_SQL}),
d AS ({TRACT_DIMENSION_SQL}),
j AS (SELECT l.mean_min, d.non_white, d.poverty FROM l JOIN d ON d.geoid = l.area WHERE l.area <> 'city'),
m AS (
  SELECT 'non_white' AS measure, mean_min, non_white AS v FROM j
  UNION ALL SELECT 'poverty', mean_min, poverty FROM j
)
, a AS (
  SELECT measure, count(*) FILTER (WHERE mean_min IS NOT NULL AND v IS NOT NULL) AS n,
         CASE WHEN count(*) FILTER (WHERE mean_min IS NOT NULL AND v IS NOT NULL) >= 2
               AND NOT isnan(corr(mean_min, v)) THEN corr(mean_min, v) END AS r
  FROM m GROUP BY measure
)
SELECT k.measure, coalesce(a.n, 0) AS n, a.r
FROM (VALUES ('non_white'), ('poverty')) k(measure) LEFT JOIN a ON a.measure = k.measure
"""


#: Reference SQL (DuckDB) for ``stop_length_correlates``.
STOP_LENGTH_CORRELATES_SQL = _stop_length_correlates_sql()
