"""Complaints against officers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.numeric import safe_div
from blotter.plans.prepare import prepare_complaints


def complaint_trend(spark: SparkSession, root: str) -> DataFrame:
    """Complaints per receipt year and allegation with the sustained share."""
    df = prepare_complaints(spark, root)
    g = df.groupBy(F.year("received_date").cast("int").alias("year"), "allegation").agg(
        F.count(F.lit(1)).alias("complaints"),
        F.count_if(F.col("finding") == "Sustained").alias("sustained"))
    return g.select("year", "allegation", "complaints", "sustained",
                    safe_div("sustained", "complaints").alias("sustained_share"))


#: Reference SQL (DuckDB) for ``complaint_trend``.
COMPLAINT_TREND_SQL = """
WITH c AS (SELECT CAST(year(CAST(try_strptime(received, '%d-%b-%y') AS DATE)) AS INTEGER) AS year, allegation,
                  finding FROM complaint_log)
SELECT year, allegation, count(*) AS complaints, count(*) FILTER (WHERE finding = 'Sustained') AS sustained,
       count(*) FILTER (WHERE finding = 'Sustained') / count(*) AS sustained_share
FROM c GROUP BY ALL
"""
