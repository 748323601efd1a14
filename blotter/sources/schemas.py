"""Declared schemas of the raw extracts and dimension tables.

Every job reads its inputs through these schemas so that a missing or retyped
column fails at plan time instead of silently becoming null.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D, TS = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


DISPATCH_CALLS = _schema(
    ("call_no", S), ("response_time", TS), ("closed_time", TS), ("problem", S),
    ("address", S), ("postal_code", S), ("priority", I), ("disposition", S),
    ("entered_at", TS), ("row_no", L))

ARREST_CHARGES = _schema(
    ("row_no", L), ("arrest_date", TS), ("arrest_location", S), ("age", I),
    ("race", S), ("sex", S), ("ethnicity", S), ("ucc_code", S))

TRAFFIC_CITATIONS = _schema(
    ("case_no", S), ("violation_date", TS), ("violation_location", S),
    ("charge_title", S), ("charge_section", S), ("race", S), ("sex", S),
    ("officer_no", S), ("court", S), ("plate_state", S), ("row_no", L))

FORCE_INCIDENTS = _schema(
    ("incident_key", S), ("report_date", S), ("report_time", S),
    ("address_no_number", S), ("force_types", S), ("cit_injury", S),
    ("off_injury", S), ("cit_demo", S), ("cit_name", S), ("cit_arrest", S),
    ("uof_reason", S), ("within_policy", S), ("service_rendered", S))

DEADLY_FORCE_LOG = _schema(
    ("incident_key", S), ("incident_date", S), ("incident_time", S),
    ("citizen_arrested", S), ("service_rendered", S), ("cit_demo", S))

JAIL_BOOKINGS = _schema(
    ("booking_id", S), ("inmate_id", S), ("booking_date", TS),
    ("charge_sequence", I), ("charge_description", S), ("release_reason", S))

COMPLAINT_LOG = _schema(
    ("complaint_no", S), ("received", S), ("allegation", S), ("finding", S),
    ("officer_no", S))

ADDRESS_GEOCODES = _schema(
    ("address", S), ("address_clean", S), ("arc_address", S), ("geoid", S),
    ("lat", D), ("long", D), ("score", D))

RECODE_LISTS = _schema(
    ("list_name", S), ("code", S), ("code2", S), ("label", S), ("category", S),
    ("rank", I), ("drug", S), ("initiation", S))

AREA_ESTIMATES = _schema(
    ("geo_level", S), ("geoid", S), ("name", S), ("variable", S),
    ("estimate", D), ("moe", D))

AREA_LABELS = _schema(
    ("geoid", S), ("geo_level", S), ("in_city", I), ("north_region", I),
    ("life_expectancy", D))

FORCE_REVIEW_LABELS = _schema(("incident_key", S), ("arrest_row_no", L), ("match", I))

ADDRESS_RULES = _schema(("rule_no", L), ("find", S), ("replace_with", S))

#: Every table the jobs read, by name.
TABLES: dict[str, T.StructType] = {
    "dispatch_calls": DISPATCH_CALLS,
    "arrest_charges": ARREST_CHARGES,
    "traffic_citations": TRAFFIC_CITATIONS,
    "force_incidents": FORCE_INCIDENTS,
    "deadly_force_log": DEADLY_FORCE_LOG,
    "jail_bookings": JAIL_BOOKINGS,
    "complaint_log": COMPLAINT_LOG,
    "address_geocodes": ADDRESS_GEOCODES,
    "recode_lists": RECODE_LISTS,
    "address_rules": ADDRESS_RULES,
    "area_estimates": AREA_ESTIMATES,
    "area_labels": AREA_LABELS,
    "force_review_labels": FORCE_REVIEW_LABELS,
}

#: The seven raw extracts written as stage tables by the ingest job.
RAW_EXTRACTS = ("dispatch_calls", "arrest_charges", "traffic_citations",
                "force_incidents", "deadly_force_log", "jail_bookings", "complaint_log")
