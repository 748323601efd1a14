"""Checks of what the released tables would give away about people."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.numeric import safe_div
from blotter.plans.prepare import attach_points
from blotter.plans.prepared import Prepared

#: What someone may know of an event and the person, by dataset.
KNOWN = {"arrests": ("day", "geoid", "age", "race", "sex"), "citations": ("day", "geoid", "race", "sex")}


def singled_out(events: DataFrame, known: tuple[str, ...]) -> DataFrame:
    """For every set of ``known`` columns the ``groups`` of events that agree on
    them and the events that are ``alone`` in theirs.

    Equal events are counted first, so what is expanded to all sets are
    distinct combinations, and a very common one is a single row."""
    sets = [columns for size in range(1, len(known) + 1) for columns in combinations(known, size)]
    full = events.groupBy(*known).agg(F.count(F.lit(1)).alias("n"))
    masked = F.array(*[F.struct(F.lit("+".join(columns)).alias("known"), *[
        (F.col(c) if c in columns else F.lit(None).cast(events.schema[c].dataType)).alias(c) for c in known])
        for columns in sets])
    groups = full.select("n", F.inline(masked)).groupBy("known", *known).agg(F.sum("n").alias("n"))
    found = groups.groupBy("known").agg(F.count(F.lit(1)).alias("groups"), F.count_if(F.col("n") == 1).alias("alone"),
                                        F.sum("n").alias("events"))
    every = events.sparkSession.createDataFrame([("+".join(columns),) for columns in sets], "known string")
    return every.join(found, "known", "left").fillna(0, ["groups", "alone", "events"])


def reidentification_risk(spark: SparkSession, root: str) -> DataFrame:
    """Arrests and ticket encounters that someone could single out from what they
    know of a person and an event, to be read before a release."""
    src = Prepared.of(spark, root)
    arrests = src.arrests.select("arrest_id", F.col("arrest_date").alias("ts"), F.col("arrest_location").alias("location"),
                                 "age", "race", "sex").distinct()
    tickets = src.citations.select("citation_id", F.col("violation_date").alias("ts"),
                                   F.col("violation_location").alias("location"), "race", "sex").distinct()
    parts = []
    for dataset, events in (("arrests", arrests), ("citations", tickets)):
        events = attach_points(events, src.address_geocodes, "location").withColumn("day", F.to_date("ts"))
        parts.append(singled_out(events, KNOWN[dataset]).select(
            F.lit(dataset).alias("dataset"), "known", "events", "groups", "alone", safe_div("alone", "events").alias("alone_share")))
    return parts[0].unionByName(parts[1])


def _reidentification_risk_sql() -> str:
    parts = []
    for dataset, known in KNOWN.items():
        for size in range(1, len(known) + 1):
            for columns in combinations(known, size):
                parts.append(f"""
SELECT '{dataset}' AS dataset, '{"+".join(columns)}' AS known, coalesce(sum(n), 0) AS events, count(*) AS groups,
       count(*) FILTER (WHERE n = 1) AS alone,
       CASE WHEN sum(n) > 0 THEN count(*) FILTER (WHERE n = 1) / sum(n) END AS alone_share
FROM (SELECT count(*) AS n FROM {dataset}_known GROUP BY {", ".join(columns)})""")
    return """
WITH arrests_known AS (
  SELECT CAST(arrest_date AS DATE) AS day, geoid, age, race, sex
  FROM (SELECT DISTINCT arrest_date, arrest_location, age, race, sex, ethnicity FROM arrest_charges
        WHERE arrest_date < TIMESTAMP '2018-01-01')
  LEFT JOIN address_geocodes ON address = arrest_location
),
citations_known AS (
  SELECT CAST(violation_date AS DATE) AS day, geoid, race, sex
  FROM (SELECT DISTINCT violation_date, violation_location, sex, coalesce(race, 'U') AS race FROM traffic_citations)
  LEFT JOIN address_geocodes ON address = violation_location
)""" + "\nUNION ALL".join(parts)


#: Reference SQL (DuckDB) for ``reidentification_risk``: one count per set of columns.
REIDENTIFICATION_RISK_SQL = _reidentification_risk_sql()
