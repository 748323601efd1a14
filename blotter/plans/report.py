"""Report tables: monthly series across datasets and the named scalar figures
of all analyses gathered into one long table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.temporal import month_start
from blotter.plans.prepared import Prepared


def dataset_events(src: Prepared) -> DataFrame:
    """``(dataset, event_id, ts)`` for distinct stops, arrests (before 2018),
    ticket encounters, force incidents with a time, and bookings."""
    stops = src.stops.select(
        F.lit("stops").alias("dataset"), F.col("stop_id").alias("event_id"), F.col("response_time").alias("ts"))
    arrests = src.arrests.select(
        F.lit("arrests").alias("dataset"), F.col("arrest_id").alias("event_id"), F.col("arrest_date").alias("ts"))
    tickets = src.citations.select(
        F.lit("citations").alias("dataset"), F.col("citation_id").alias("event_id"),
        F.col("violation_date").alias("ts"))
    force = src.force \
        .filter(F.col("date_time").isNotNull()).select(
            F.lit("force").alias("dataset"), F.col("incident_key").alias("event_id"), F.col("date_time").alias("ts"))
    bookings = src.bookings.select(
        F.lit("bookings").alias("dataset"), F.col("booking_id").alias("event_id"), F.col("booking_date").alias("ts"))
    return stops.unionByName(arrests).unionByName(tickets).unionByName(force).unionByName(bookings)


def monthly_event_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct events per dataset and month, plus each dataset's mean and
    (interpolated) median over months that have events."""
    ev = dataset_events(Prepared.of(spark, root))
    monthly = ev.groupBy("dataset", month_start("ts").alias("month")).agg(
        F.count_distinct("event_id").alias("events"))
    rows = monthly.select("dataset", "month", "events", F.lit(None).cast("string").alias("events_stat"),
                          F.lit(None).cast("double").alias("value"))
    stats = monthly.groupBy("dataset").agg(F.avg("events").alias("mean"), F.median("events").alias("median"))
    stats = stats.select("dataset", F.inline(F.array(
        F.struct(F.lit("mean").alias("events_stat"), F.col("mean").cast("double").alias("value")),
        F.struct(F.lit("median").alias("events_stat"), F.col("median").cast("double").alias("value")))))
    stats = stats.select("dataset", F.lit(None).cast("date").alias("month"), F.lit(None).cast("long").alias("events"),
                         "events_stat", "value")
    return rows.unionByName(stats)


def _metrics(section: str, df: DataFrame, metric: str, value: str, category: str | None = None) -> DataFrame:
    cat = F.col(category).cast("string") if category else F.lit(None).cast("string")
    return df.select(F.lit(section).alias("section"), F.col(metric).cast("string").alias("metric"),
                     cat.alias("category"), F.col(value).cast("double").alias("value"))


def report_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Named scalar figures of the analyses in one ``(section, metric, category,
    value)`` table, ready to fill a report's sentences."""
    from blotter.plans import arrests, citations, dispatch, force, jail, linkage, stops

    tables = Prepared(spark, root, shared=True)
    parts = [
        _metrics("arrests", arrests.arrest_volume(spark, tables).filter(F.col("month").isNull()), "metric", "value"),
        _metrics("warrants", arrests.warrant_profile(spark, tables), "metric", "value"),
        _metrics("arrest_disparity", arrests.arrest_disparity(spark, tables).filter(F.col("scope") == "All")
                 .select(F.concat(F.lit("ratio_"), F.col("race")).alias("m"), "ratio"), "m", "ratio"),
        _metrics("citations", citations.citation_disparity(spark, tables)
                 .select(F.concat(F.lit("ratio_"), F.col("race")).alias("m"), "ratio"), "m", "ratio"),
        _metrics("stops", stops.stop_volume(spark, tables).filter(F.col("reason") == "All")
                 .select(F.lit("geocoded_share").alias("m"), F.col("year"), "share"), "m", "share", "year"),
        _metrics("linkage", linkage.linkage_summary(spark, tables), "metric", "value"),
        _metrics("force", force.force_disparity(spark, tables)
                 .select(F.concat(F.lit("ratio_arrest_"), F.col("race")).alias("m"), "ratio_arrest"),
                 "m", "ratio_arrest"),
        _metrics("force", force.force_rate_gap(spark, tables), "metric", "value"),
        _metrics("jail", jail.jail_transfer_profile(spark, tables)
                 .filter(~F.col("metric").isin("charge_mix", "category_mix")), "metric", "value"),
        _metrics("dispatch", dispatch.dispatch_quality_audit(spark, tables), "check_name", "rows"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _monthly_event_counts_sql() -> str:
    from blotter.plans.prepare import PREPARE_FORCE_SQL, PREPARE_STOPS_SQL

    return f"WITH s AS ({PREPARE_STOPS_SQL}), f AS ({PREPARE_FORCE_SQL})" + """
, m AS (
  SELECT 'stops' AS dataset, CAST(date_trunc('month', response_time) AS DATE) AS month,
         count(DISTINCT stop_id) AS events
  FROM s GROUP BY ALL
  UNION ALL
  SELECT 'arrests', CAST(date_trunc('month', arrest_date) AS DATE),
         count(DISTINCT (arrest_date, arrest_location, age, race, sex, ethnicity))
  FROM arrest_charges WHERE arrest_date < TIMESTAMP '2018-01-01' GROUP BY ALL
  UNION ALL
  SELECT 'citations', CAST(date_trunc('month', violation_date) AS DATE),
         count(DISTINCT (violation_date, violation_location, sex, coalesce(race, 'U')))
  FROM traffic_citations GROUP BY ALL
  UNION ALL
  SELECT 'force', CAST(date_trunc('month', date_time) AS DATE), count(DISTINCT incident_key)
  FROM f WHERE date_time IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'bookings', CAST(date_trunc('month', booking_date) AS DATE), count(DISTINCT booking_id)
  FROM jail_bookings GROUP BY ALL
)
SELECT dataset, month, events, CAST(NULL AS VARCHAR) AS events_stat, CAST(NULL AS DOUBLE) AS value FROM m
UNION ALL SELECT dataset, NULL, NULL, 'mean', avg(events) FROM m GROUP BY dataset
UNION ALL SELECT dataset, NULL, NULL, 'median', median(events) FROM m GROUP BY dataset
"""


#: Reference SQL (DuckDB) for ``monthly_event_counts``.
MONTHLY_EVENT_COUNTS_SQL = _monthly_event_counts_sql()
