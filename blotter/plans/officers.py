"""Activity per officer number."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.numeric import safe_div
from blotter.operators.ids import dense_ids
from blotter.plans.citations import fold_race
from blotter.plans.prepare import attach_points
from blotter.plans.prepared import Prepared


def officer_activity_profile(spark: SparkSession, root: str) -> DataFrame:
    """Tickets written and complaints received per officer, with the sustained
    share, ranked by tickets: whether complaints follow activity.

    Ranks come from a distributed sort of the officers' totals, so no task
    holds them all."""
    src = Prepared.of(spark, root)
    tickets = src.traffic_citations.select("officer_no", F.lit(1).alias("_t"), F.lit(0).alias("_c"), F.lit(0).alias("_s"))
    complaints = src.complaint_log.select(
        "officer_no", F.lit(0).alias("_t"), F.lit(1).alias("_c"),
        F.coalesce((F.col("finding") == "Sustained").cast("int"), F.lit(0)).alias("_s"))
    per = (tickets.unionByName(complaints).filter(F.col("officer_no").isNotNull())
           .groupBy("officer_no").agg(F.sum("_t").alias("tickets"), F.sum("_c").alias("complaints"),
                                      F.sum("_s").alias("sustained")))
    order = F.struct((-F.col("tickets")).alias("_order"), "officer_no", "tickets", "complaints", "sustained")
    ranked = dense_ids(spark, per.select(order.alias("officer")), "officer", "rank_no").select("officer.*", "rank_no")
    return ranked.select("officer_no", "tickets", "complaints", "sustained",
                         safe_div("sustained", "complaints").alias("sustained_share"), "rank_no")


#: Reference SQL (DuckDB) for ``officer_activity_profile``.
OFFICER_ACTIVITY_PROFILE_SQL = """
WITH t AS (SELECT officer_no, count(*) AS tickets FROM traffic_citations GROUP BY ALL),
c AS (SELECT officer_no, count(*) AS complaints, count(*) FILTER (WHERE finding = 'Sustained') AS sustained
      FROM complaint_log GROUP BY ALL),
o AS (SELECT officer_no, coalesce(tickets, 0) AS tickets, coalesce(complaints, 0) AS complaints,
             coalesce(sustained, 0) AS sustained
      FROM t FULL JOIN c USING (officer_no) WHERE officer_no IS NOT NULL)
SELECT *, sustained / nullif(complaints, 0) AS sustained_share,
       row_number() OVER (ORDER BY tickets DESC, officer_no) AS rank_no
FROM o
"""


def officer_peer_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """Whether an officer tickets more Black drivers than other officers do at
    the same places and times: an early-warning measure that doesn't blame an
    officer for the area or the shift.

    Ticket encounters of Black and White drivers (Latinos count as White) are
    compared within a tract, a quarter of the day, and weekdays or weekends.
    ``encounters`` counts all that have a tract, ``compared`` those where other
    officers wrote tickets as well. Of these, ``black`` were of Black drivers and
    ``expected`` would have been if every officer there met the same mix.
    ``odds_ratio`` pools the comparisons (Mantel-Haenszel), and ``z`` is the
    excess in standard errors; both are null where nothing can be compared.
    """
    src = Prepared.of(spark, root)
    tickets = src.citations.filter(F.col("officer_no").isNotNull() & fold_race().isin("Black", "White")).select(
        "citation_id", "officer_no", "violation_location", F.col("violation_date").alias("ts"),
        (F.col("race") == "Black").cast("int").alias("black")).distinct()
    cell = ["geoid", "weekend", "quarter"]
    placed = attach_points(tickets, src.address_geocodes, "violation_location").filter("geoid is not null").withColumns(
        {"weekend": F.weekday("ts") >= 5, "quarter": F.floor(F.hour("ts") / 6)})
    # Counted per officer first, so a busy cell is as many rows as it has officers.
    own = placed.groupBy("officer_no", *cell).agg(F.count(F.lit(1)).alias("n"), F.sum("black").alias("b"))
    everyone = own.groupBy(*cell).agg(F.sum("n").alias("all_n"), F.sum("b").alias("all_b"))
    n, b, all_n, all_b = (F.col(c).cast("double") for c in ("n", "b", "all_n", "all_b"))
    compared = F.col("all_n") > F.col("n")

    def total(value: Column) -> Column:
        return F.sum(F.when(compared, value).otherwise(0))

    per = own.join(everyone, cell).groupBy("officer_no").agg(
        F.sum("n").alias("encounters"), total(F.col("n")).alias("compared"), total(F.col("b")).alias("black"),
        total(n * all_b / all_n).alias("expected"),
        total(b * (all_n - n - all_b + b) / all_n).alias("_for"), total((n - b) * (all_b - b) / all_n).alias("_against"),
        total(n * (all_n - n) * all_b * (all_n - all_b) / (all_n * all_n * F.greatest(all_n - 1, F.lit(1.0)))).alias("_var"))
    return per.select("officer_no", "encounters", "compared", "black", "expected",
                      safe_div("_for", "_against").alias("odds_ratio"),
                      safe_div(F.col("black") - F.col("expected"), F.sqrt("_var")).alias("z"))


#: Reference SQL (DuckDB) for ``officer_peer_benchmark``.
OFFICER_PEER_BENCHMARK_SQL = """
WITH e AS (
  SELECT DISTINCT violation_date AS ts, violation_location AS place, sex, race AS code, officer_no FROM traffic_citations
  WHERE officer_no IS NOT NULL AND race IN ('B', 'W', 'H')
),
c AS (
  SELECT officer_no, code = 'B' AS black, concat_ws('/', geoid, isodow(ts) > 5, hour(ts) // 6) AS cell
  FROM e JOIN address_geocodes g ON g.address = e.place WHERE geoid IS NOT NULL
),
-- Every officer against the others, cell by cell.
t AS (
  SELECT o.officer_no, o.cell, o.b, o.w, count(*) FILTER (WHERE c.black) AS pb, count(*) FILTER (WHERE NOT c.black) AS pw
  FROM (SELECT officer_no, cell, count(*) FILTER (WHERE black) AS b, count(*) FILTER (WHERE NOT black) AS w
        FROM c GROUP BY ALL) o
  JOIN c ON c.cell = o.cell AND c.officer_no <> o.officer_no GROUP BY ALL
),
s AS (
  SELECT officer_no, sum(b + w) AS compared, sum(b) AS black, sum((b + w) * (b + pb) / (b + w + pb + pw)) AS expected,
         sum(b * pw / (b + w + pb + pw)) AS f, sum(w * pb / (b + w + pb + pw)) AS a,
         sum((b + w) * (pb + pw) * (b + pb) * (w + pw) / ((b + w + pb + pw) ** 2 * (b + w + pb + pw - 1))) AS v
  FROM t GROUP BY officer_no
)
SELECT officer_no, n AS encounters, coalesce(compared, 0) AS compared, coalesce(black, 0) AS black,
       coalesce(expected, 0) AS expected, f / nullif(a, 0) AS odds_ratio, (black - expected) / sqrt(nullif(v, 0)) AS z
FROM (SELECT officer_no, count(*) AS n FROM c GROUP BY ALL) LEFT JOIN s USING (officer_no)
"""
