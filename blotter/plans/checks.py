"""Pre-processing checks: allowed code domains and codes missing from the
hand-made code lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.checks import domain_violations, fail_if_any
from blotter.operators.recode import ETHNICITY_CODES, RACE_CODES, SEX_CODES
from blotter.plans.prepared import Prepared


def code_domain_check(spark: SparkSession, root: str) -> DataFrame:
    """Race, sex and ethnicity values of arrests and tickets outside their allowed
    lists, with row counts. No row means the check passed."""
    src = Prepared.of(spark, root)
    arrests = domain_violations(src.arrest_charges, "arrest_charges",
                                {"race": list(RACE_CODES), "sex": list(SEX_CODES),
                                 "ethnicity": list(ETHNICITY_CODES)})
    tickets = domain_violations(src.traffic_citations, "traffic_citations",
                                {"race": list(RACE_CODES), "sex": list(SEX_CODES)})
    return arrests.unionByName(tickets)


def enforce_code_domains(spark: SparkSession, root: str) -> None:
    """Fail the run when any code is outside its allowed list."""
    fail_if_any(code_domain_check(spark, root), "codes outside their allowed lists")


def missing_code_report(spark: SparkSession, root: str) -> DataFrame:
    """Raw codes without an entry in their code list, with the number of source
    rows holding each."""
    src = Prepared.of(spark, root)

    def missing(values: DataFrame, list_name: str) -> DataFrame:
        codes = (src.recode_lists.filter(F.col("list_name") == list_name)
                            .select(F.col("code").alias("value")).distinct())
        return (values.filter(F.col("value").isNotNull()).join(codes, "value", "left_anti")
                .groupBy("value").agg(F.count(F.lit(1)).alias("rows"))
                .select(F.lit(list_name).alias("list_name"), "value", "rows"))

    pieces = src.force_incidents.select(F.explode(F.array_distinct(F.transform(
        F.split("force_types", ","), lambda p: F.trim(p)))).alias("value"))
    parts = [
        missing(src.arrest_charges.select(F.col("ucc_code").alias("value")), "arrest_offense"),
        missing(src.traffic_citations.select(F.col("charge_title").alias("value")), "citation"),
        missing(src.jail_bookings.select(F.col("charge_description").alias("value")), "jail_charge"),
        missing(pieces, "force_type"),
        missing(src.force_incidents.select(F.col("service_rendered").alias("value")), "service"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


#: Reference SQL (DuckDB) for ``code_domain_check``.
CODE_DOMAIN_CHECK_SQL = """
WITH v AS (
  SELECT 'arrest_charges' AS table_name, 'race' AS column_name, race AS value
  FROM arrest_charges WHERE race NOT IN ('A', 'B', 'I', 'H', 'U', 'W')
  UNION ALL SELECT 'arrest_charges', 'sex', sex FROM arrest_charges WHERE sex NOT IN ('F', 'M', 'U')
  UNION ALL SELECT 'arrest_charges', 'ethnicity', ethnicity FROM arrest_charges WHERE ethnicity NOT IN ('H', 'N', 'U')
  UNION ALL SELECT 'traffic_citations', 'race', race FROM traffic_citations
            WHERE race NOT IN ('A', 'B', 'I', 'H', 'U', 'W')
  UNION ALL SELECT 'traffic_citations', 'sex', sex FROM traffic_citations WHERE sex NOT IN ('F', 'M', 'U')
)
SELECT table_name, column_name, value, count(*) AS rows FROM v GROUP BY ALL
"""

#: Reference SQL (DuckDB) for ``missing_code_report``.
MISSING_CODE_REPORT_SQL = """
WITH codes AS (SELECT DISTINCT list_name, code FROM recode_lists),
pieces AS (
  SELECT DISTINCT row_id, trim(piece) AS value
  FROM (SELECT row_number() OVER () AS row_id, unnest(string_split(force_types, ',')) AS piece
        FROM force_incidents WHERE force_types IS NOT NULL)
),
v AS (
  SELECT 'arrest_offense' AS list_name, ucc_code AS value FROM arrest_charges
  UNION ALL SELECT 'citation', charge_title FROM traffic_citations
  UNION ALL SELECT 'jail_charge', charge_description FROM jail_bookings
  UNION ALL SELECT 'force_type', value FROM pieces
  UNION ALL SELECT 'service', service_rendered FROM force_incidents
)
SELECT v.list_name, v.value, count(*) AS rows
FROM v
WHERE v.value IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM codes c WHERE c.list_name = v.list_name AND c.code = v.value)
GROUP BY ALL
"""
