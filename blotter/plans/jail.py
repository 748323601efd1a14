"""Jail booking analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.numeric import safe_div
from blotter.functions.temporal import epoch_seconds, minutes_between
from blotter.operators.ordered import next_value
from blotter.operators.rates import attach_scalars, share_within
from blotter.operators.stats import exact_median
from blotter.plans.prepared import Prepared

#: Release reason of bookings handed to immigration custody.
IMMIGRATION_RELEASE = "Released to Immigration Custody"
#: Charge category of holds for other agencies.
HOLD_CATEGORY = "Hold"


def _bookings(spark: SparkSession, root: str) -> DataFrame:
    src = Prepared.of(spark, root)
    return src.bookings


def jail_transfer_profile(spark: SparkSession, root: str) -> DataFrame:
    """Bookings and people, and for releases to immigration custody the share of
    bookings with a hold and the mix of their other charges."""
    df = _bookings(spark, root)
    is_transfer = F.col("release_reason") == IMMIGRATION_RELEASE
    per_booking = df.groupBy("booking_id").agg(
        F.max(is_transfer.cast("int")).alias("_t"),
        F.max((F.col("charge_category") == HOLD_CATEGORY).cast("int")).alias("_h"))
    b = per_booking.agg(F.count_if(F.col("_t") == 1).alias("transfer_bookings"),
                        F.count_if((F.col("_t") == 1) & (F.col("_h") == 1)).alias("_hold"))
    head = df.agg(F.count_distinct("booking_id").alias("bookings"), F.count_distinct("inmate_id").alias("people"),
                  epoch_seconds(F.min("booking_date")).alias("first_date"),
                  epoch_seconds(F.max("booking_date")).alias("last_date"))
    head = attach_scalars(head, b)
    names = [("bookings", F.col("bookings")), ("people", F.col("people")), ("first_date", F.col("first_date")),
             ("last_date", F.col("last_date")), ("transfer_bookings", F.col("transfer_bookings")),
             ("hold_share", safe_div("_hold", "transfer_bookings"))]
    metrics = head.select(F.inline(F.array(*[
        F.struct(F.lit(n).alias("metric"), F.lit(None).cast("string").alias("category"),
                 v.cast("double").alias("value")) for n, v in names])))
    transfers = per_booking.filter(F.col("_t") == 1).select("booking_id")
    other = df.filter(~F.col("charge_category").eqNullSafe(HOLD_CATEGORY)).join(transfers, "booking_id", "left_semi")
    mixes = []
    for metric, col in (("charge_mix", "charge_label"), ("category_mix", "charge_category")):
        g = other.groupBy(F.col(col).alias("category")).agg(F.count(F.lit(1)).alias("n"))
        mixes.append(g.select(F.lit(metric).alias("metric"), "category", share_within("n").alias("value")))
    return metrics.unionByName(mixes[0]).unionByName(mixes[1])


def rebooking_profile_from(charges: DataFrame, days: int = 365) -> DataFrame:
    """Returns to jail within ``days`` days, from prepared booking charges."""
    b = charges.filter(F.col("most_serious") == 1).select("booking_id", "inmate_id", "booking_date", "charge_category")
    # Bookings of one moment share their next date, so it is looked up per distinct date.
    dates = b.select("inmate_id", "booking_date").distinct()
    dates = next_value(dates, ["inmate_id"], [F.col("booking_date")], F.col("booking_date"), "_next")
    last = b.agg(F.max("booking_date").alias("_last"))
    span = F.make_dt_interval(days=F.lit(days))
    b = attach_scalars(b.join(dates, ["inmate_id", "booking_date"], "left"), last)
    b = b.filter(F.col("booking_date") + span <= F.col("_last"))
    gap = minutes_between("booking_date", "_next") / (24 * 60)
    b = b.select("inmate_id", F.when(gap <= days, gap).alias("days"),
                 F.explode(F.array(F.lit("All"), F.col("charge_category"))).alias("charge_category"))
    counts = b.groupBy("charge_category").agg(
        F.count(F.lit(1)).alias("bookings"), F.count_distinct("inmate_id").alias("people"),
        F.count("days").alias("rebooked"))
    both = counts.unionByName(exact_median(b, ["charge_category"], "days", "median_days"), allowMissingColumns=True)
    out = both.groupBy("charge_category").agg(
        *[F.max(c).alias(c) for c in ("bookings", "people", "rebooked", "median_days")])
    return out.select("charge_category", "bookings", "people", "rebooked",
                      safe_div("rebooked", "bookings").alias("share"), "median_days")


def rebooking_profile(spark: SparkSession, root: str) -> DataFrame:
    """How many bookings are followed by another of the same person within a
    year and after how many days, by most serious charge and overall. Bookings
    of the last year of data are left out: their year isn't over."""
    return rebooking_profile_from(_bookings(spark, root))


def booking_charge_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Bookings by distinct-charge bucket and category of the most serious charge."""
    df = _bookings(spark, root).filter(F.col("most_serious") == 1)
    g = df.groupBy("count_bucket", "charge_category").agg(F.count(F.lit(1)).alias("bookings"))
    return g.select("count_bucket", "charge_category", "bookings", share_within("bookings").alias("share"))


#: Reference SQL (DuckDB) for ``booking_charge_buckets``.
BOOKING_CHARGE_BUCKETS_SQL = """
WITH codes AS (SELECT code, any_value(category) AS category, any_value(rank) AS rank
               FROM recode_lists WHERE list_name = 'jail_charge' GROUP BY code),
b AS (
  SELECT j.booking_id, j.charge_sequence, j.charge_description, c.category, c.rank
  FROM jail_bookings j LEFT JOIN codes c ON j.charge_description = c.code
),
per AS (
  SELECT booking_id,
         count(DISTINCT coalesce(charge_description, chr(0))) AS n,
         arg_min({'v': category}, (CASE WHEN rank IS NULL THEN 1 ELSE 0 END, rank, charge_sequence)).v AS category
  FROM b GROUP BY booking_id
),
k AS (
  SELECT CASE WHEN n <= 4 THEN CAST(n AS VARCHAR) WHEN n <= 10 THEN '5-10' ELSE '>10' END AS count_bucket,
         category AS charge_category
  FROM per
)
SELECT count_bucket, charge_category, count(*) AS bookings, count(*) / sum(count(*)) OVER () AS share
FROM k GROUP BY ALL
"""

#: Reference SQL (DuckDB) for ``jail_transfer_profile``.
JAIL_TRANSFER_PROFILE_SQL = """
WITH codes AS (SELECT code, any_value(label) AS label, any_value(category) AS category
               FROM recode_lists WHERE list_name = 'jail_charge' GROUP BY code),
b AS (SELECT j.*, c.label, c.category FROM jail_bookings j LEFT JOIN codes c ON j.charge_description = c.code),
t AS (SELECT booking_id, bool_or(release_reason = 'Released to Immigration Custody') AS transfer,
             bool_or(category = 'Hold') AS hold FROM b GROUP BY booking_id),
h AS (
  SELECT (SELECT count(DISTINCT booking_id) FROM b) AS bookings, (SELECT count(DISTINCT inmate_id) FROM b) AS people,
         (SELECT epoch(min(booking_date)) FROM b) AS first_date, (SELECT epoch(max(booking_date)) FROM b) AS last_date,
         (SELECT count(*) FROM t WHERE transfer) AS transfers,
         (SELECT count(*) FROM t WHERE transfer AND hold) AS holds
),
o AS (SELECT * FROM b WHERE booking_id IN (SELECT booking_id FROM t WHERE transfer) AND category IS DISTINCT FROM 'Hold')
SELECT 'bookings' AS metric, CAST(NULL AS VARCHAR) AS category, CAST(bookings AS DOUBLE) AS value FROM h
UNION ALL SELECT 'people', NULL, people FROM h
UNION ALL SELECT 'first_date', NULL, first_date FROM h
UNION ALL SELECT 'last_date', NULL, last_date FROM h
UNION ALL SELECT 'transfer_bookings', NULL, transfers FROM h
UNION ALL SELECT 'hold_share', NULL, CASE WHEN transfers > 0 THEN holds / transfers END FROM h
UNION ALL SELECT 'charge_mix', label, count(*) / sum(count(*)) OVER () FROM o GROUP BY label
UNION ALL SELECT 'category_mix', category, count(*) / sum(count(*)) OVER () FROM o GROUP BY category
"""

#: Reference SQL (DuckDB) for ``rebooking_profile``.
REBOOKING_PROFILE_SQL = """
WITH codes AS (
  SELECT code, any_value(category) AS category, any_value(rank) AS rank
  FROM recode_lists WHERE list_name = 'jail_charge' GROUP BY code
),
b AS (
  SELECT booking_id, inmate_id, booking_date, category FROM jail_bookings LEFT JOIN codes ON charge_description = code
  QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY rank NULLS LAST, charge_sequence) = 1
),
r AS (
  SELECT b.*, date_diff('microsecond', b.booking_date,
                        (SELECT min(o.booking_date) FROM b o
                         WHERE o.inmate_id = b.inmate_id AND o.booking_date > b.booking_date)) / 86400000000.0 AS d
  FROM b WHERE b.booking_date <= (SELECT max(booking_date) FROM b) - INTERVAL 365 DAYS
),
e AS (SELECT category, inmate_id, d FROM r UNION ALL SELECT 'All', inmate_id, d FROM r)
SELECT category AS charge_category, count(*) AS bookings, count(DISTINCT inmate_id) AS people,
       count(*) FILTER (WHERE d <= 365) AS rebooked, count(*) FILTER (WHERE d <= 365) / count(*) AS share,
       median(d) FILTER (WHERE d <= 365) AS median_days
FROM e GROUP BY ALL
"""
