"""Dispatch-record analyses and data-quality audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.numeric import safe_div
from blotter.functions.temporal import hour_start, minutes_between
from blotter.operators.ordered import running_total
from blotter.operators.rates import attach_scalars, share_within
from blotter.operators.stats import exact_median
from blotter.plans.prepare import MAX_DURATION_MIN, clean_reason, distinct_calls
from blotter.plans.prepared import Prepared


def busiest_addresses(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` raw addresses with most distinct dispatch calls and their share of
    all calls. Per-address counts are combined map-side, so a hot address (the
    headquarters holds about a tenth of all calls) costs no more than any other."""
    calls = distinct_calls(Prepared.of(spark, root).dispatch_calls)
    total = calls.agg(F.count(F.lit(1)).alias("_total"))
    per = calls.filter(F.col("address").isNotNull()).groupBy("address").agg(F.count(F.lit(1)).alias("calls"))
    top = per.orderBy(F.col("calls").desc(), F.col("address").asc()).limit(k)
    top = top.withColumn("rank_no", F.row_number().over(Window.orderBy(F.col("calls").desc(), F.col("address").asc())))
    return attach_scalars(top, total).select(F.col("rank_no").cast("int").alias("rank_no"), "address", "calls",
                                               safe_div("calls", "_total").alias("share"))


def call_type_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct dispatch calls per year and cleaned call type, with share of the year."""
    calls = distinct_calls(Prepared.of(spark, root).dispatch_calls)
    g = calls.groupBy(F.year("response_time").cast("int").alias("year"), clean_reason().alias("reason")) \
             .agg(F.count(F.lit(1)).alias("calls"))
    return g.select("year", "reason", "calls", share_within("calls", ["year"]).alias("share"))


def dispatch_response_profile(spark: SparkSession, root: str) -> DataFrame:
    """Minutes from response to close by year, priority and cleaned call type:
    how long each kind of call holds a unit. Calls closed at once, before the
    response or a day later are counted but not timed."""
    calls = distinct_calls(Prepared.of(spark, root).dispatch_calls)
    gap = minutes_between("response_time", "closed_time")
    calls = calls.select(F.year("response_time").cast("int").alias("year"), "priority", clean_reason().alias("reason"),
                         F.when((gap > 0) & (gap < MAX_DURATION_MIN), gap).alias("minutes"))
    by = ["year", "priority", "reason"]
    counts = calls.groupBy(*by).agg(F.count(F.lit(1)).alias("calls"), F.count("minutes").alias("timed"),
                                    F.avg("minutes").alias("mean_min"))
    # Grouping, unlike a join, keeps a null priority as a group of its own.
    both = counts.unionByName(exact_median(calls, by, "minutes", "median_min"), allowMissingColumns=True)
    return both.groupBy(*by).agg(*[F.max(c).alias(c) for c in ("calls", "timed", "mean_min", "median_min")])


def open_calls_by_hour(calls: DataFrame) -> DataFrame:
    """Calls opened, the most open at one moment and the minutes of open calls for
    every hour, from distinct calls with ``start`` and a later ``end``.

    A call counts as open from its start until just before its end. The number
    of open calls is a running total over the distinct moments at which it
    changes, so neither a busy hour nor the whole history sits in one task."""
    step = F.expr("INTERVAL 1 HOUR")
    last_moment = F.col("end") - F.expr("INTERVAL 1 MICROSECOND")
    # One row per call and hour that it is open in; calls are shorter than a day.
    parts = calls.select("start", "end", F.explode(
        F.sequence(hour_start("start"), hour_start(last_moment), step)).alias("hour"))
    open_us = F.timestamp_diff("MICROSECOND", F.greatest("start", "hour"), F.least(F.col("end"), F.col("hour") + step))
    busy = parts.groupBy("hour").agg(F.count_if(F.col("start") >= F.col("hour")).alias("opened"),
                                     F.sum(open_us).alias("_open_us"))
    hours = busy.agg(F.min("hour").alias("_from"), F.max("hour").alias("_to")).where("_from is not null").select(
        F.explode(F.sequence("_from", "_to", step)).alias("hour"))
    # The start of an hour is a moment too: calls opened earlier may be open then.
    moments = (calls.select(F.col("start").alias("at"), F.lit(1).cast("long").alias("change"))
               .unionByName(calls.select(F.col("end").alias("at"), F.lit(-1).cast("long").alias("change")))
               .unionByName(hours.select(F.col("hour").alias("at"), F.lit(0).cast("long").alias("change")))
               .groupBy("at").agg(F.sum("change").alias("change")))
    peaks = running_total(moments, [], [F.col("at")], "change", "open").groupBy(
        hour_start("at").alias("hour")).agg(F.max("open").alias("peak"))
    return hours.join(peaks, "hour").join(busy, "hour", "left").select(
        "hour", F.coalesce("opened", F.lit(0)).alias("opened"), "peak",
        (F.coalesce("_open_us", F.lit(0)) / 60_000_000.0).alias("open_minutes"))


def calls_in_progress(spark: SparkSession, root: str) -> DataFrame:
    """How many dispatch calls are open at once, hour by hour and quiet hours
    included, to judge workload and staffing. Calls that never closed, or not
    within a day, are left out."""
    calls = distinct_calls(Prepared.of(spark, root).dispatch_calls)
    gap = minutes_between("response_time", "closed_time")
    return open_calls_by_hour(calls.filter((gap > 0) & (gap < MAX_DURATION_MIN)).select(
        F.col("response_time").alias("start"), F.col("closed_time").alias("end")))


def quality_flags(calls: DataFrame) -> dict:
    """Row-level failing conditions of the dispatch audit."""
    gap = minutes_between("response_time", "closed_time")
    late = minutes_between("response_time", "entered_at")
    return {
        "null_address": F.col("address").isNull(),
        "null_closed": F.col("closed_time").isNull(),
        "closed_before_response": F.col("closed_time") < F.col("response_time"),
        "over_24h": gap >= 24 * 60,
        "late_entry": late > 24 * 60,
        "bad_postal": F.col("postal_code").isNotNull() & ~F.col("postal_code").rlike(r"^[0-9]{5}$"),
    }


def quarantined_calls(calls: DataFrame) -> DataFrame:
    """Rows unusable downstream: no address, or closed before the response."""
    f = quality_flags(calls)
    return calls.filter(F.coalesce(f["null_address"] | f["closed_before_response"], F.lit(False)))


def dispatch_quality_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows failing each dispatch-record check (repeats included) in one pass."""
    calls = Prepared.of(spark, root).dispatch_calls
    flags = quality_flags(calls)
    aggs = [(F.count(F.lit(1)) - F.count_distinct("row_no")).alias("repeated_rows")]
    aggs += [F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in flags.items()]
    names = ["repeated_rows"] + list(flags)
    return calls.agg(*aggs).select(F.inline(F.array(*[
        F.struct(F.lit(n).alias("check_name"), F.col(n).cast("long").alias("rows")) for n in names])))


def raw_addresses(src: Prepared) -> DataFrame:
    """``(dataset, year, address)`` for every non-null raw address of stops,
    arrests and tickets."""
    stops = src.stops.select(
        F.lit("stops").alias("dataset"), F.year("response_time").alias("year"), "address")
    arrests = src.arrest_charges.select(
        F.lit("arrests").alias("dataset"), F.year("arrest_date").alias("year"), F.col("arrest_location").alias("address"))
    tickets = src.traffic_citations.select(
        F.lit("citations").alias("dataset"), F.year("violation_date").alias("year"),
        F.col("violation_location").alias("address"))
    return stops.unionByName(arrests).unionByName(tickets).filter(F.col("address").isNotNull())


def approx_distinct_addresses(spark: SparkSession, root: str, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of distinct raw addresses per dataset and year.
    Sketches merge across partitions, so memory per group is fixed whatever
    the number of rows; ``rsd`` 0.005 keeps the error well inside 2%."""
    df = raw_addresses(Prepared.of(spark, root))
    return df.groupBy("dataset", F.col("year").cast("int").alias("year")).agg(
        F.approx_count_distinct("address", rsd).cast("long").alias("addresses"))


def geocode_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Share of distinct stops, arrests and ticket encounters whose raw address the
    geocoder resolved, by dataset and year."""
    src = Prepared.of(spark, root)
    geo = src.address_geocodes.select(F.col("address").alias("_g")).distinct()
    stops = src.stops.select(
        F.lit("stops").alias("dataset"), F.col("stop_id").alias("event_id"),
        F.col("response_time").alias("ts"), F.col("address"))
    arrests = src.arrests.select(
        F.lit("arrests").alias("dataset"), F.col("arrest_id").alias("event_id"),
        F.col("arrest_date").alias("ts"), F.col("arrest_location").alias("address"))
    tickets = src.citations.select(
        F.lit("citations").alias("dataset"), F.col("citation_id").alias("event_id"),
        F.col("violation_date").alias("ts"), F.col("violation_location").alias("address"))
    ev = stops.unionByName(arrests).unionByName(tickets)
    ev = ev.join(geo, F.col("address") == F.col("_g"), "left")
    per_event = ev.groupBy("dataset", "event_id").agg(
        F.first("ts").alias("ts"), F.max(F.col("_g").isNotNull().cast("int")).alias("geocoded"))
    g = per_event.groupBy("dataset", F.year("ts").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("events"), F.sum("geocoded").cast("long").alias("geocoded"))
    return g.select("dataset", "year", "events", "geocoded", safe_div("geocoded", "events").alias("share"))


#: Reference SQL (DuckDB) for ``call_type_counts``.
CALL_TYPE_COUNTS_SQL = """
WITH c AS (SELECT DISTINCT * FROM dispatch_calls),
r AS (
  SELECT CAST(year(response_time) AS INTEGER) AS year,
         CASE WHEN problem IN ('*Traffic Stop', '*Pedestrian Check', '*Out At', '*Off Duty Job')
              THEN substr(problem, 2) ELSE problem END AS reason
  FROM c
), g AS (SELECT year, reason, count(*) AS calls FROM r GROUP BY ALL)
SELECT year, reason, calls, calls / sum(calls) OVER (PARTITION BY year) AS share FROM g
"""

#: Reference SQL (DuckDB) for ``dispatch_response_profile``.
DISPATCH_RESPONSE_PROFILE_SQL = """
WITH c AS (SELECT DISTINCT * FROM dispatch_calls),
r AS (
  SELECT CAST(year(response_time) AS INTEGER) AS year, priority,
         CASE WHEN problem IN ('*Traffic Stop', '*Pedestrian Check', '*Out At', '*Off Duty Job')
              THEN substr(problem, 2) ELSE problem END AS reason,
         date_diff('microsecond', response_time, closed_time) / 60000000.0 AS m
  FROM c
)
SELECT year, priority, reason, count(*) AS calls, count(*) FILTER (WHERE m > 0 AND m < 1440) AS timed,
       avg(m) FILTER (WHERE m > 0 AND m < 1440) AS mean_min, median(m) FILTER (WHERE m > 0 AND m < 1440) AS median_min
FROM r GROUP BY ALL
"""

#: Reference SQL (DuckDB) for ``busiest_addresses``.
BUSIEST_ADDRESSES_SQL = """
WITH c AS (SELECT DISTINCT * FROM dispatch_calls),
t AS (SELECT count(*) AS total FROM c),
g AS (SELECT address, count(*) AS calls FROM c WHERE address IS NOT NULL GROUP BY address),
o AS (SELECT CAST(row_number() OVER (ORDER BY calls DESC, address ASC) AS INTEGER) AS rank_no, address, calls FROM g)
SELECT rank_no, address, calls, calls / total AS share FROM o, t WHERE rank_no <= 10
"""

#: Reference SQL (DuckDB) for ``dispatch_quality_audit``.
DISPATCH_QUALITY_AUDIT_SQL = """
WITH d AS (SELECT * FROM dispatch_calls)
SELECT 'repeated_rows' AS check_name, (SELECT count(*) FROM d) - (SELECT count(*) FROM (SELECT DISTINCT * FROM d)) AS rows
UNION ALL SELECT 'null_address', count(*) FILTER (WHERE address IS NULL) FROM d
UNION ALL SELECT 'null_closed', count(*) FILTER (WHERE closed_time IS NULL) FROM d
UNION ALL SELECT 'closed_before_response', count(*) FILTER (WHERE closed_time < response_time) FROM d
UNION ALL SELECT 'over_24h', count(*) FILTER (WHERE closed_time - response_time >= INTERVAL 24 HOURS) FROM d
UNION ALL SELECT 'late_entry', count(*) FILTER (WHERE entered_at - response_time > INTERVAL 24 HOURS) FROM d
UNION ALL SELECT 'bad_postal', count(*) FILTER (WHERE postal_code IS NOT NULL
                                               AND NOT regexp_full_match(postal_code, '[0-9]{5}')) FROM d
"""

#: Reference SQL (DuckDB) for ``geocode_coverage``.
GEOCODE_COVERAGE_SQL = """
WITH g AS (SELECT DISTINCT address FROM address_geocodes),
c AS (SELECT DISTINCT * FROM dispatch_calls),
stops AS (
  SELECT 'stops' AS dataset, CAST(year(any_value(response_time)) AS INTEGER) AS year,
         bool_or(address IN (SELECT address FROM g)) AS hit
  FROM c WHERE problem IN ('*Traffic Stop', 'Traffic Stop', '*Pedestrian Check', 'Pedestrian Check')
  GROUP BY call_no
),
arrests AS (
  SELECT 'arrests' AS dataset, CAST(year(arrest_date) AS INTEGER) AS year,
         bool_or(arrest_location IN (SELECT address FROM g)) AS hit
  FROM arrest_charges WHERE arrest_date < TIMESTAMP '2018-01-01'
  GROUP BY arrest_date, arrest_location, age, race, sex, ethnicity
),
tickets AS (
  SELECT 'citations' AS dataset, CAST(year(violation_date) AS INTEGER) AS year,
         bool_or(violation_location IN (SELECT address FROM g)) AS hit
  FROM traffic_citations
  GROUP BY violation_date, violation_location, sex, coalesce(race, 'U')
),
e AS (SELECT * FROM stops UNION ALL SELECT * FROM arrests UNION ALL SELECT * FROM tickets)
SELECT dataset, year, count(*) AS events, count(*) FILTER (WHERE hit) AS geocoded,
       count(*) FILTER (WHERE hit) / count(*) AS share
FROM e GROUP BY ALL
"""

#: Reference SQL (DuckDB): the exact number of distinct raw addresses per
#: dataset and year, which ``approx_distinct_addresses`` estimates within 2%.
EXACT_DISTINCT_ADDRESSES_SQL = """
WITH c AS (SELECT DISTINCT * FROM dispatch_calls),
s AS (SELECT address, response_time FROM c
      WHERE problem IN ('*Traffic Stop', 'Traffic Stop', '*Pedestrian Check', 'Pedestrian Check'))
SELECT 'stops', CAST(year(response_time) AS INTEGER), count(DISTINCT address) FROM s WHERE address IS NOT NULL
GROUP BY ALL
UNION ALL SELECT 'arrests', CAST(year(arrest_date) AS INTEGER), count(DISTINCT arrest_location) FROM arrest_charges
WHERE arrest_location IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'citations', CAST(year(violation_date) AS INTEGER), count(DISTINCT violation_location)
FROM traffic_citations WHERE violation_location IS NOT NULL GROUP BY ALL
"""

#: Reference SQL (DuckDB) for ``calls_in_progress``: the open calls are counted
#: anew at every moment at which one starts and at the start of every hour.
CALLS_IN_PROGRESS_SQL = """
WITH c AS (
  SELECT response_time AS s, closed_time AS e FROM (SELECT DISTINCT * FROM dispatch_calls)
  WHERE closed_time > response_time AND closed_time < response_time + INTERVAL 1440 MINUTES
),
h AS (
  SELECT unnest(generate_series(date_trunc('hour', min(s)), date_trunc('hour', max(e) - INTERVAL 1 MICROSECOND),
                                INTERVAL 1 HOUR)) AS hour
  FROM c
),
m AS (SELECT hour AS t FROM h UNION SELECT s FROM c),
n AS (SELECT m.t, count(c.s) AS n FROM m LEFT JOIN c ON c.s <= m.t AND m.t < c.e GROUP BY m.t),
p AS (SELECT date_trunc('hour', t) AS hour, max(n) AS peak FROM n GROUP BY ALL),
o AS (
  SELECT h.hour, count(*) FILTER (WHERE c.s >= h.hour) AS opened,
         sum(date_diff('microsecond', greatest(c.s, h.hour), least(c.e, h.hour + INTERVAL 1 HOUR))) / 60000000.0 AS mins
  FROM h JOIN c ON c.s < h.hour + INTERVAL 1 HOUR AND c.e > h.hour GROUP BY ALL
)
SELECT h.hour, coalesce(o.opened, 0) AS opened, p.peak, coalesce(o.mins, 0) AS open_minutes
FROM h JOIN p USING (hour) LEFT JOIN o USING (hour)
"""
