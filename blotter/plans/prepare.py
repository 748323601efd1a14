"""Preparation jobs: raw extracts to decoded, identified event tables.

Each ``prepare_*_from`` function takes DataFrames and returns a DataFrame; the
``(spark, root)`` wrappers read the named folder. Line-item tables get all
their event flags from one aggregate per event id, joined back to the lines.
Spark picks the joins of code lists by their size.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.geo import haversine_m
from blotter.functions.temporal import (combine_date_time, minutes_between, month_start,
                                        parse_d_mon_yy, parse_mdy)
from blotter.functions.text import (before_first_comma, extract_zip, rewrite_chain, squish,
                                    strip_leading_zeros, title_case)
from blotter.operators.events import (LINE_ID, any_line, count_bucket, distinct_values, every_line, first_line,
                                      flag_lines, nulls_last, with_line_id)
from blotter.operators.ids import stable_id, with_dense_id
from blotter.operators.rates import attach_scalars
from blotter.operators.recode import (ETHNICITY_CODES, FORCE_RACE_WORDS, RACE_CODES, SEX_CODES, classify_by_pattern,
                                      decode_strict, lookup_required)
from blotter.sources.tables import Sources

#: Call types whose leading asterisk is removed when cleaning dispatch records.
STARRED_PROBLEMS = ("*Traffic Stop", "*Pedestrian Check", "*Out At", "*Off Duty Job")
#: Cleaned call types that are stops.
STOP_REASONS = ("Traffic Stop", "Pedestrian Check")
#: Longest call or stop kept in duration figures, in minutes (exclusive).
MAX_DURATION_MIN = 1440.0
#: Address of the county jail, where many warrant arrests are booked.
JAIL_ADDRESS = "1100 W COURTHOUSE SQ"
#: Address of the shopping mall whose vicinity is profiled.
SITE_ADDRESS = "2400 E MALL RING RD"
#: Radius of the vicinity around the site, in metres (a quarter mile).
SITE_RADIUS_M = 402.4
#: Study periods end before this day.
STUDY_END = _dt.datetime(2018, 1, 1)


# --------------------------------------------------------------------------- stops

def clean_reason(col="problem"):
    """Call type with the asterisk removed from the four starred types."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isin(*STARRED_PROBLEMS), F.substring(c, 2, 1 << 20)).otherwise(c)


def distinct_calls(calls: DataFrame) -> DataFrame:
    """Dispatch records with exact repeats counted once (copies share row_no)."""
    return calls.dropDuplicates(["row_no"])


def stop_records(calls: DataFrame) -> DataFrame:
    """Stops as recorded, exact repeats included: the columns of ``prepare_stops``."""
    stops = (calls.withColumn("reason", clean_reason())
             .filter(F.col("reason").isin(*STOP_REASONS)))
    return stops.select(
        F.col("call_no").alias("stop_id"), "response_time", "closed_time", "reason", "address",
        "postal_code", minutes_between("response_time", "closed_time").alias("duration_min"), "row_no")


def prepare_stops_from(calls: DataFrame) -> DataFrame:
    return stop_records(calls).dropDuplicates(["stop_id"])


def prepare_stops(spark: SparkSession, root: str) -> DataFrame:
    """Distinct traffic stops and pedestrian checks with a cleaned reason and
    duration in minutes."""
    return prepare_stops_from(Sources(spark, root).dispatch_calls)


# --------------------------------------------------------------------------- arrests

def prepare_arrests_from(charges: DataFrame, offense_codes: DataFrame,
                         end: _dt.datetime | None = STUDY_END) -> DataFrame:
    """Decoded charges with arrest ids, offense attributes and event flags.

    An arrest is the set of charges sharing time, place, age, race, sex and
    ethnicity (there is no arrest number); null equals null.
    """
    df = charges
    if end is not None:
        df = df.filter(F.col("arrest_date") < F.lit(end).cast("timestamp_ntz"))
    df = with_line_id(df).withColumn("arrest_id", stable_id("arrest_date", "arrest_location", "age",
                                              "race", "sex", "ethnicity"))
    codes = offense_codes.select(
        F.col("code").alias("_code"), F.col("label").alias("offense"),
        F.col("category").alias("offense_type"), F.col("rank"), F.col("drug").alias("_drug"),
        F.col("initiation"))
    df = lookup_required(df, codes, "ucc_code", "_code", "offense", "offense code")
    df = (df.withColumn("race", decode_strict("race", RACE_CODES, "race"))
            .withColumn("sex", decode_strict("sex", SEX_CODES, "sex"))
            .withColumn("ethnicity", decode_strict("ethnicity", {c: c for c in ETHNICITY_CODES}, "ethnicity"))
            .withColumn("drug_type", F.when(
                F.col("offense_type") == "Drug",
                F.when(F.col("_drug") == "sale", F.lit("Drug sale"))
                 .when(F.col("_drug") == "possession", F.lit("Drug possession")))
                .otherwise(F.col("offense_type")))
            .withColumn("month", month_start("arrest_date")))
    warrant = F.col("offense_type") == "Warrant"
    df = flag_lines(df, "arrest_id", any_line(warrant, "any_warrant"), every_line(warrant, "warrant_only"),
                    first_line([F.col("rank"), F.col("row_no")], "most_serious", skip_event_if_null="rank"))
    return df.select("row_no", "arrest_id", "arrest_date", "month", "arrest_location", "age",
                     "race", "sex", "ethnicity", "ucc_code", "offense", "offense_type", "rank",
                     "drug_type", "initiation", "any_warrant", "warrant_only", "most_serious")


def prepare_arrests(spark: SparkSession, root: str) -> DataFrame:
    """Arrest charges before 2018 with arrest ids, decoded codes, warrant flags and
    one most serious charge per arrest."""
    src = Sources(spark, root)
    return prepare_arrests_from(src.arrest_charges, src.code_list("arrest_offense"))


def arrest_events(charges: DataFrame, offense_codes: DataFrame) -> DataFrame:
    """Distinct arrests of all years (no study-period cut): ``arrest_id, ts, location``."""
    # Time and place are part of the arrest's identity, so a distinct over
    # (id, time, place) is one row per arrest, and it hash-aggregates map-side.
    prepared = prepare_arrests_from(charges, offense_codes, end=None)
    return prepared.select("arrest_id", F.col("arrest_date").alias("ts"),
                           F.col("arrest_location").alias("location")).distinct()


def geocode_points(geocodes: DataFrame) -> DataFrame:
    """Geocoder output keyed by the raw address text (unique)."""
    return geocodes.select("address", "arc_address", "geoid", "lat", "long")


def attach_points(df: DataFrame, geocodes: DataFrame, address_col: str, labels: DataFrame | None = None,
                  keep_arc: bool = False) -> DataFrame:
    """Left join coordinates, tract and (optionally) the city flag on the exact
    raw address. The geocode table grows with the data, so the join strategy
    is left to AQE, which broadcasts it only while it is small. ``labels``
    (area labels as read by ``Sources``, size-checked there) is broadcast."""
    pts = geocode_points(geocodes).withColumnRenamed("address", "_addr")
    if not keep_arc:
        pts = pts.drop("arc_address")
    out = (df.join(pts, F.col(address_col) == F.col("_addr"), "left")
             .withColumn("geocoded", F.col("_addr").isNotNull().cast("int")).drop("_addr"))
    if labels is not None:
        lab = (labels.filter(F.col("geo_level") == "tract")
                          .select(F.col("geoid").alias("_g"), F.col("in_city")))
        out = out.join(lab, F.col("geoid") == F.col("_g"), "left").drop("_g")
    return out


def site_point(geocodes: DataFrame, address: str = SITE_ADDRESS) -> tuple[float, float] | None:
    """Coordinates of one landmark address (a single-row lookup)."""
    row = geocodes.filter(F.col("address") == address).select("lat", "long").limit(1).collect()
    return (row[0]["lat"], row[0]["long"]) if row else None


def geocoded_arrests_from(arrests: DataFrame, geocodes: DataFrame, labels: DataFrame,
                          site: tuple[float, float] | None, radius_m: float = SITE_RADIUS_M,
                          top_k: int = 3) -> DataFrame:
    df = attach_points(arrests, geocodes, "arrest_location", labels)
    df = df.withColumn("at_jail", (F.col("arrest_location") == JAIL_ADDRESS).cast("int"))
    if site is None:
        near = F.lit(0)
    else:
        near = F.coalesce((haversine_m("long", "lat", F.lit(site[1]), F.lit(site[0])) < radius_m)
                          .cast("int"), F.lit(0))
    # The point comes from the arrest location, which is part of the arrest's
    # identity, so every charge of an arrest has the same point and flag.
    df = df.withColumn("near_site", near.cast("int"))
    top = (df.filter(F.col("arrest_location").isNotNull())
             .groupBy("arrest_location").agg(F.count_distinct("arrest_id").alias("_n"))
             .orderBy(F.col("_n").desc(), F.col("arrest_location").asc()).limit(top_k)
             .select(F.col("arrest_location").alias("_top")))
    df = (df.join(F.broadcast(top), F.col("arrest_location") == F.col("_top"), "left")
            .withColumn("top_location", F.col("_top").isNotNull().cast("int")).drop("_top"))
    return df


def geocoded_arrests(src: Sources) -> DataFrame:
    """Prepared arrest charges with point, tract, city flag and site flags."""
    arrests = prepare_arrests_from(src.arrest_charges, src.code_list("arrest_offense"))
    return geocoded_arrests_from(arrests, src.address_geocodes, src.area_labels,
                                 site_point(src.address_geocodes))


def attach_geocodes(spark: SparkSession, root: str) -> DataFrame:
    """Each prepared arrest charge with its point, tract, city flag and the jail,
    near-site and busiest-location flags."""
    df = geocoded_arrests(Sources(spark, root))
    return df.select("row_no", "arrest_id", "lat", "long", "geoid", "in_city", "geocoded",
                     "at_jail", "near_site", "top_location")


# --------------------------------------------------------------------------- citations

def prepare_citations_from(tickets: DataFrame, citation_codes: DataFrame) -> DataFrame:
    """Ticket lines with category, decoded race and sex, and an encounter id.

    The category is looked up by (title, section), then by title alone, then
    falls back to ``Other violation``; both lookups are broadcast joins.
    """
    full = citation_codes.filter(F.col("code2").isNotNull()).select(
        F.col("code").alias("_t1"), F.col("code2").alias("_s1"), F.col("label").alias("_l1"))
    title = citation_codes.filter(F.col("code2").isNull()).select(
        F.col("code").alias("_t2"), F.col("label").alias("_l2"))
    df = (tickets
          .join(full, (F.col("charge_title") == F.col("_t1"))
                & (F.col("charge_section") == F.col("_s1")), "left")
          .join(title, F.col("charge_title") == F.col("_t2"), "left")
          .withColumn("citation", F.coalesce("_l1", "_l2", F.lit("Other violation")))
          .withColumn("race", F.coalesce(decode_strict("race", RACE_CODES, "race"), F.lit("Unknown")))
          .withColumn("sex", decode_strict("sex", SEX_CODES, "sex")))
    df = df.withColumn("citation_id", stable_id("violation_date", "violation_location", "sex", "race"))
    return df.select("row_no", "case_no", "citation_id", "violation_date", "violation_location",
                     "charge_title", "charge_section", "citation", "race", "sex", "officer_no")


def prepare_citations(spark: SparkSession, root: str) -> DataFrame:
    """Ticket lines with citation category, decoded race and sex and encounter id."""
    src = Sources(spark, root)
    return prepare_citations_from(src.traffic_citations, src.code_list("citation"))


# --------------------------------------------------------------------------- use of force

def repaired_force_date(col="report_date"):
    """Report dates: each comma becomes ``/01`` and each year 2012..2017 its last
    two digits, then ``m/d/yy`` is read strictly."""
    c = F.col(col) if isinstance(col, str) else col
    fixed = F.regexp_replace(F.regexp_replace(c, ",", "/01"), "20(1[2-7])", "$1")
    return parse_mdy(fixed)


def prepare_force_from(force: DataFrame, type_codes: DataFrame, service_codes: DataFrame,
                       keep_address: bool = False) -> DataFrame:
    """One row per civilian report and distinct cleaned force type.

    The force-type list is split and trimmed, and its pieces are looked up in
    the code list; a piece missing from it fails the job.
    """
    missing = F.raise_error(F.concat(F.lit("force type missing from code list: "), F.col("_piece"))).cast("string")
    types = type_codes.select(F.col("code").alias("_type"), F.col("label").alias("_label"))
    pieces = F.array_distinct(F.transform(F.split("force_types", ","), lambda piece: F.trim(piece)))
    force = (with_line_id(force).withColumn("_piece", F.explode_outer(pieces))
             .join(types, F.col("_piece") == F.col("_type"), "left")
             .withColumn("force_type", F.when(F.col("_piece").isNotNull(), F.coalesce("_label", missing)))
             .dropDuplicates([LINE_ID, "force_type"]))
    services = service_codes.select(F.col("code").alias("_svc"), F.col("label").alias("service"))
    out = (force
           .withColumn("_day", repaired_force_date("report_date"))
           .withColumn("date_time", combine_date_time("_day", "report_time"))
           .withColumn("zip", extract_zip("address_no_number"))
           .join(services, F.col("service_rendered") == F.col("_svc"), "left")
           .withColumn("cit_injured", F.coalesce((F.col("cit_injury") == "Yes").cast("int"), F.lit(0)))
           .withColumn("off_injured", F.coalesce((F.col("off_injury") == "Yes").cast("int"), F.lit(0)))
           .withColumn("arrested", F.coalesce((F.col("cit_arrest") == "Yes").cast("int"), F.lit(0)))
           .withColumn("race", classify_by_pattern("cit_demo", FORCE_RACE_WORDS, "Unknown")))
    cols = ["incident_key", "date_time", "zip", "force_type", "cit_injured", "off_injured",
            "arrested", "race", "uof_reason", "within_policy", "service"]
    return out.select(*cols, *(["address_no_number"] if keep_address else []))


def prepare_force(spark: SparkSession, root: str) -> DataFrame:
    """Force reports as one row per civilian report and cleaned force type, with
    parsed time, ZIP, injury and arrest flags, race and service; no names."""
    src = Sources(spark, root)
    return prepare_force_from(src.force_incidents, src.code_list("force_type"), src.code_list("service"))


def prepare_deadly_force(spark: SparkSession, root: str) -> DataFrame:
    """Keyed deadly-force rows with a parsed day and wall-clock time."""
    df = Sources(spark, root).deadly_force_log.filter(F.col("incident_key").isNotNull())
    df = df.withColumn("incident_day", parse_mdy(F.trim("incident_date")))
    return df.select("incident_key", "incident_day",
                     combine_date_time("incident_day", "incident_time").alias("date_time"),
                     "citizen_arrested", "service_rendered", "cit_demo")


def prepare_complaints(spark: SparkSession, root: str) -> DataFrame:
    """Complaints with the receipt date parsed from ``dd-Mon-yy``."""
    df = Sources(spark, root).complaint_log
    return df.select("complaint_no", parse_d_mon_yy("received").alias("received_date"),
                     "allegation", "finding", "officer_no")


# --------------------------------------------------------------------------- jail

def prepare_bookings_from(bookings: DataFrame, charge_codes: DataFrame) -> DataFrame:
    codes = (charge_codes.select(
        F.col("code").alias("_code"), F.col("label").alias("charge_label"),
        F.col("category").alias("charge_category"), F.col("rank")))
    df = with_line_id(bookings).join(codes, F.col("charge_description") == F.col("_code"), "left").drop("_code")
    df = flag_lines(df, "booking_id", distinct_values("charge_description", "charge_count"), first_line(
        [nulls_last("rank"), F.col("rank"), F.col("charge_sequence")], "most_serious"))
    df = df.withColumn("count_bucket", count_bucket("charge_count"))
    return df.select("booking_id", "inmate_id", "booking_date", "charge_sequence", "charge_description",
                     "charge_label", "charge_category", "rank", "release_reason", "most_serious",
                     "charge_count", "count_bucket")


def prepare_bookings(spark: SparkSession, root: str) -> DataFrame:
    """Booking charges with recodes, rank, one most serious charge per booking and
    the booking's distinct charge count and bucket."""
    src = Sources(spark, root)
    return prepare_bookings_from(src.jail_bookings, src.code_list("jail_charge"))


# --------------------------------------------------------------------------- addresses

def normalise_address(col):
    """Geocoder key: text before the first comma, zeros stripped, spaces
    squished, letters title-cased."""
    return title_case(squish(strip_leading_zeros(before_first_comma(col))))


def address_worklist_from(arrests: DataFrame, tickets: DataFrame, stops: DataFrame) -> DataFrame:
    pooled = (arrests.select(F.col("arrest_location").alias("address"), F.lit(1).alias("_src"))
              .unionByName(tickets.select(F.col("violation_location").alias("address"), F.lit(2).alias("_src")))
              .unionByName(stops.select("address", F.lit(3).alias("_src")))
              .filter(F.col("address").isNotNull())
              .distinct())
    out = (pooled.groupBy("address").agg(F.count_distinct("_src").cast("int").alias("n_sources"))
                 .withColumn("address_norm", normalise_address("address")))
    return out.select("address", "address_norm", "n_sources")


def address_worklist(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct raw address of arrests, tickets and stops with its
    normalised text and a dense id shared by equal normalised texts."""
    src = Sources(spark, root)
    out = address_worklist_from(src.arrest_charges, src.traffic_citations,
                                prepare_stops_from(src.dispatch_calls))
    return with_dense_id(spark, out, "address_norm", "address_id").select(
        "address", "address_norm", "n_sources", "address_id")


def rewrite_addresses_from(worklist: DataFrame, rules: DataFrame) -> DataFrame:
    """Normalised addresses after the ordered replacement ``rules``.

    The hand-made rules become one array in order of ``rule_no`` on a single
    row, so the rewriting is one map-side expression per distinct address."""
    ordered = rules.agg(F.array_sort(F.collect_list(F.struct("rule_no", "find", "replace_with"))).alias("_rules"))
    out = attach_scalars(worklist.select("address", "address_norm"), ordered)
    out = out.withColumn("_done", rewrite_chain("address_norm", "_rules"))
    return out.select("address", "address_norm", squish("_done.text").alias("geocode_text"),
                      F.col("_done.applied").alias("rules_applied"))


def rewrite_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct raw address in the form the geocoder reads best: its
    normalised text after the user's own ordered replacements, the number of
    rules that changed it, and a dense id shared by equal results."""
    src = Sources(spark, root)
    worklist = address_worklist_from(src.arrest_charges, src.traffic_citations, prepare_stops_from(src.dispatch_calls))
    out = rewrite_addresses_from(worklist, src.address_rules)
    return with_dense_id(spark, out, "geocode_text", "geocode_id").select(
        "address", "address_norm", "geocode_text", "rules_applied", "geocode_id")


#: Reference SQL (DuckDB) for ``prepare_stops``.
PREPARE_STOPS_SQL = """
WITH c AS (SELECT DISTINCT * FROM dispatch_calls),
r AS (
  SELECT *, CASE WHEN problem IN ('*Traffic Stop', '*Pedestrian Check', '*Out At', '*Off Duty Job')
                 THEN substr(problem, 2) ELSE problem END AS reason
  FROM c
)
SELECT call_no AS stop_id, response_time, closed_time, reason, address, postal_code,
       date_diff('microsecond', response_time, closed_time) / 60000000.0 AS duration_min, row_no
FROM r WHERE reason IN ('Traffic Stop', 'Pedestrian Check')
"""

#: Reference SQL (DuckDB) for ``prepare_complaints``.
PREPARE_COMPLAINTS_SQL = """
SELECT complaint_no, CAST(try_strptime(received, '%d-%b-%y') AS DATE) AS received_date, allegation, finding,
       officer_no
FROM complaint_log
"""

#: Reference SQL (DuckDB) for ``prepare_deadly_force``.
PREPARE_DEADLY_FORCE_SQL = """
WITH d AS (SELECT *, CAST(try_strptime(incident_date, '%m/%d/%y') AS DATE) AS incident_day
           FROM deadly_force_log WHERE incident_key IS NOT NULL)
SELECT incident_key, incident_day,
       CAST(incident_day + try_cast(incident_time AS TIME) AS TIMESTAMP) AS date_time,
       citizen_arrested, service_rendered, cit_demo
FROM d
"""

#: Reference SQL (DuckDB) for ``prepare_bookings``.
PREPARE_BOOKINGS_SQL = """
WITH codes AS (
  SELECT code, any_value(label) AS label, any_value(category) AS category, any_value(rank) AS rank
  FROM recode_lists WHERE list_name = 'jail_charge' GROUP BY code
),
b AS (
  SELECT j.*, c.label AS charge_label, c.category AS charge_category, c.rank
  FROM jail_bookings j LEFT JOIN codes c ON j.charge_description = c.code
),
m AS (
  SELECT *,
         CASE WHEN row_number() OVER (PARTITION BY booking_id ORDER BY rank NULLS LAST, charge_sequence) = 1
              THEN 1 ELSE 0 END AS most_serious,
         CAST(count(DISTINCT coalesce(charge_description, chr(0))) OVER (PARTITION BY booking_id) AS INTEGER)
           AS charge_count
  FROM b
)
SELECT booking_id, inmate_id, booking_date, charge_sequence, charge_description, charge_label, charge_category,
       rank, release_reason, most_serious, charge_count,
       CASE WHEN charge_count <= 4 THEN CAST(charge_count AS VARCHAR) WHEN charge_count <= 10 THEN '5-10'
            ELSE '>10' END AS count_bucket
FROM m
"""

#: Reference SQL (DuckDB) for ``prepare_force``.
PREPARE_FORCE_SQL = """
WITH types AS (SELECT code, any_value(label) AS label FROM recode_lists WHERE list_name = 'force_type' GROUP BY code),
services AS (SELECT code, any_value(label) AS label FROM recode_lists WHERE list_name = 'service' GROUP BY code),
f AS (
  SELECT row_number() OVER () AS rid, *,
         CAST(try_strptime(regexp_replace(replace(report_date, ',', '/01'), '20(1[2-7])', '\\1', 'g'), '%m/%d/%y')
              AS DATE) AS day
  FROM force_incidents
),
pieces AS (
  SELECT DISTINCT f.rid, t.label AS force_type
  FROM (SELECT rid, trim(unnest(string_split(force_types, ','))) AS piece FROM f WHERE force_types IS NOT NULL) p
  JOIN f USING (rid) LEFT JOIN types t ON t.code = p.piece
),
labelled AS (
  SELECT f.*, p.force_type FROM f LEFT JOIN pieces p ON p.rid = f.rid
)
SELECT incident_key,
       CAST(day + try_cast(report_time AS TIME) AS TIMESTAMP) AS date_time,
       nullif(regexp_extract(address_no_number, '([0-9]{5})', 1), '') AS zip,
       force_type,
       CASE WHEN cit_injury = 'Yes' THEN 1 ELSE 0 END AS cit_injured,
       CASE WHEN off_injury = 'Yes' THEN 1 ELSE 0 END AS off_injured,
       CASE WHEN cit_arrest = 'Yes' THEN 1 ELSE 0 END AS arrested,
       CASE WHEN contains(cit_demo, 'Native') THEN 'Native American'
            WHEN contains(cit_demo, 'Hispanic') THEN 'Latino/Hispanic'
            WHEN contains(cit_demo, 'White') THEN 'White'
            WHEN contains(cit_demo, 'Black') THEN 'Black' ELSE 'Unknown' END AS race,
       uof_reason, within_policy, s.label AS service
FROM labelled LEFT JOIN services s ON s.code = labelled.service_rendered
"""

#: Reference SQL (DuckDB) for ``prepare_arrests`` without its ``arrest_id``
#: column (the id is a hash; tests check it separately against the arrest's
#: defining columns).
PREPARE_ARRESTS_WITHOUT_ID_SQL = """
WITH codes AS (
  SELECT code, any_value(label) AS label, any_value(category) AS category, any_value(rank) AS rank,
         any_value(drug) AS drug, any_value(initiation) AS initiation
  FROM recode_lists WHERE list_name = 'arrest_offense' GROUP BY code
),
ch AS (
  SELECT row_number() OVER () AS rid, x.*, c.label AS offense, c.category AS offense_type, c.rank, c.drug,
         c.initiation
  FROM arrest_charges x LEFT JOIN codes c ON x.ucc_code = c.code
  WHERE x.arrest_date < TIMESTAMP '2018-01-01'
),
ev AS (
  SELECT *,
    max(CASE WHEN offense_type = 'Warrant' THEN 1 ELSE 0 END)
      OVER (PARTITION BY arrest_date, arrest_location, age, race, sex, ethnicity) AS any_warrant,
    min(CASE WHEN offense_type = 'Warrant' THEN 1 ELSE 0 END)
      OVER (PARTITION BY arrest_date, arrest_location, age, race, sex, ethnicity) AS warrant_only,
    count(*) FILTER (WHERE rank IS NULL)
      OVER (PARTITION BY arrest_date, arrest_location, age, race, sex, ethnicity) AS null_ranks,
    row_number() OVER (PARTITION BY arrest_date, arrest_location, age, race, sex, ethnicity
                       ORDER BY rank, row_no, rid) AS pos
  FROM ch
)
SELECT row_no, arrest_date, CAST(date_trunc('month', arrest_date) AS DATE) AS month, arrest_location, age,
       CASE race WHEN 'A' THEN 'Asian' WHEN 'B' THEN 'Black' WHEN 'I' THEN 'Native American'
                 WHEN 'H' THEN 'Latino/Hispanic' WHEN 'U' THEN 'Unknown' WHEN 'W' THEN 'White' END AS race,
       CASE sex WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' WHEN 'U' THEN 'Unknown' END AS sex,
       ethnicity, ucc_code, offense, offense_type, rank,
       CASE WHEN offense_type = 'Drug' THEN CASE drug WHEN 'sale' THEN 'Drug sale'
                                                      WHEN 'possession' THEN 'Drug possession' END
            ELSE offense_type END AS drug_type,
       initiation, any_warrant, warrant_only,
       CASE WHEN null_ranks = 0 AND pos = 1 THEN 1 ELSE 0 END AS most_serious
FROM ev
"""

#: Reference SQL (DuckDB) for ``prepare_citations`` without ``citation_id``.
PREPARE_CITATIONS_WITHOUT_ID_SQL = """
WITH full_codes AS (
  SELECT code, code2, any_value(label) AS label FROM recode_lists
  WHERE list_name = 'citation' AND code2 IS NOT NULL GROUP BY code, code2
),
title_codes AS (
  SELECT code, any_value(label) AS label FROM recode_lists
  WHERE list_name = 'citation' AND code2 IS NULL GROUP BY code
)
SELECT x.row_no, x.case_no, x.violation_date, x.violation_location, x.charge_title, x.charge_section,
       coalesce(f.label, t.label, 'Other violation') AS citation,
       CASE coalesce(x.race, 'U') WHEN 'A' THEN 'Asian' WHEN 'B' THEN 'Black' WHEN 'I' THEN 'Native American'
            WHEN 'H' THEN 'Latino/Hispanic' WHEN 'U' THEN 'Unknown' WHEN 'W' THEN 'White' END AS race,
       CASE x.sex WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' WHEN 'U' THEN 'Unknown' END AS sex,
       x.officer_no
FROM traffic_citations x
LEFT JOIN full_codes f ON f.code = x.charge_title AND f.code2 = x.charge_section
LEFT JOIN title_codes t ON t.code = x.charge_title
"""

#: Reference SQL (DuckDB) for ``attach_geocodes`` without ``arrest_id``.
ATTACH_GEOCODES_WITHOUT_ID_SQL = """
WITH ch AS (SELECT * FROM arrest_charges WHERE arrest_date < TIMESTAMP '2018-01-01'),
site AS (SELECT lat, long FROM address_geocodes WHERE address = '2400 E MALL RING RD' LIMIT 1),
g AS (
  SELECT ch.*, a.lat, a.long, a.geoid, l.in_city, CASE WHEN a.address IS NULL THEN 0 ELSE 1 END AS geocoded,
         CASE WHEN ch.arrest_location IS NULL THEN NULL
              WHEN ch.arrest_location = '1100 W COURTHOUSE SQ' THEN 1 ELSE 0 END AS at_jail,
         CASE WHEN 2 * 6378137.0 * asin(sqrt(pow(sin(radians(site.lat - a.lat) / 2), 2)
              + cos(radians(a.lat)) * cos(radians(site.lat)) * pow(sin(radians(site.long - a.long) / 2), 2)))
              < 402.4 THEN 1 ELSE 0 END AS near
  FROM ch LEFT JOIN address_geocodes a ON a.address = ch.arrest_location
          LEFT JOIN area_labels l ON l.geoid = a.geoid AND l.geo_level = 'tract'
          LEFT JOIN site ON TRUE
),
top AS (
  SELECT arrest_location FROM (
    SELECT arrest_location, count(DISTINCT (arrest_date, arrest_location, age, race, sex, ethnicity)) AS n
    FROM ch WHERE arrest_location IS NOT NULL GROUP BY arrest_location
  ) ORDER BY n DESC, arrest_location LIMIT 3
)
SELECT row_no, lat, long, geoid, in_city, geocoded, at_jail,
       max(near) OVER (PARTITION BY arrest_date, arrest_location, age, race, sex, ethnicity) AS near_site,
       CASE WHEN arrest_location IN (SELECT arrest_location FROM top) THEN 1 ELSE 0 END AS top_location
FROM g
"""

#: Reference SQL (DuckDB) for ``address_worklist``. Ids number the distinct
#: normalised texts in sorted order, as the job does.
ADDRESS_WORKLIST_SQL = r"""
WITH c AS (SELECT DISTINCT * FROM dispatch_calls),
stops AS (
  SELECT address FROM c
  WHERE (CASE WHEN problem IN ('*Traffic Stop', '*Pedestrian Check') THEN substr(problem, 2) ELSE problem END)
        IN ('Traffic Stop', 'Pedestrian Check')
),
pooled AS (
  SELECT arrest_location AS address, 1 AS src FROM arrest_charges
  UNION SELECT violation_location, 2 FROM traffic_citations
  UNION SELECT address, 3 FROM stops
),
a AS (SELECT address, CAST(count(DISTINCT src) AS INTEGER) AS n_sources FROM pooled
      WHERE address IS NOT NULL GROUP BY address),
z AS (
  SELECT address, n_sources,
         trim(regexp_replace(regexp_replace(split_part(address, ',', 1), '(^|[^0-9])0+', '\1', 'g'), '\s+', ' ', 'g'))
           AS s
  FROM a
),
n AS (
  SELECT address, n_sources,
         list_aggregate(list_transform(string_split(s, ''), lambda ch, i:
             CASE WHEN i = 1 OR NOT regexp_matches(string_split(s, '')[i - 1], '^\p{L}$') THEN upper(ch)
                  ELSE lower(ch) END), 'string_agg', '') AS address_norm
  FROM z
)
SELECT address, address_norm, n_sources, CAST(dense_rank() OVER (ORDER BY address_norm) AS BIGINT) AS address_id
FROM n
"""
