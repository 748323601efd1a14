"""Correlation tests between police activity and the people of an area."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.tdist import t_p_value
from blotter.operators.stats import correlation_test, pearson_parts
from blotter.plans.arrests import ArrestInputs, correlate_tracts, tract_arrest_rates_from, warrant_only_by_tract_from
from blotter.plans.force import zip_force_rates
from blotter.plans.stops import StopInputs, tract_stop_lengths, tract_stop_rates_from

#: Area measures compared with each activity measure.
COMPARED = {
    "total_rate": ("non_white", "poverty", "median_hh_income", "unemployment"),
    "warrant_only_rate": ("median_hh_income",),
    "stop_rate": ("pct_black", "non_white", "median_hh_income", "poverty", "unemployment"),
    "stop_minutes": ("non_white", "poverty"),
    "force_rate": ("non_white",),
}


def _pairs(areas: DataFrame, x: str, value: str) -> DataFrame:
    """One row per area and compared measure: ``x, y`` (names) and ``xv, yv`` (values)."""
    return areas.select(F.inline(F.array(*[
        F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"), F.col(value).cast("double").alias("xv"),
                 F.col(y).cast("double").alias("yv")) for y in COMPARED[x]])))


def correlation_tests_from(measured: dict[str, tuple[DataFrame, str]], spark: SparkSession) -> DataFrame:
    """Pearson tests of every pair in ``COMPARED``; ``measured`` gives, per
    activity measure, its areas and the column that holds it."""
    # One row without values per pair lists the pair even where no area has data.
    rows = spark.createDataFrame([(x, y, None, None) for x, ys in COMPARED.items() for y in ys],
                                 "x string, y string, xv double, yv double")
    for x, (areas, value) in measured.items():
        rows = rows.unionByName(_pairs(areas, x, value))
    test = correlation_test()
    out = rows.groupBy("x", "y").agg(*pearson_parts("yv", "xv")).select(
        "x", "y", *[c.alias(name) for name, c in test.items()])
    return out.select("x", "y", "n", "r", "t", "df", t_p_value("t", "df").alias("p_value"), "lower", "upper")


def correlation_tests(spark: SparkSession, root: str) -> DataFrame:
    """Full Pearson tests (r, t, degrees of freedom, p value, 95% interval)
    behind the report's statements on arrests, stops, stop length and force
    against race, income, poverty and unemployment of an area."""
    a, s = ArrestInputs(spark, root), StopInputs(spark, root)
    tracts = a.tracts()
    stop_rates = tract_stop_rates_from(s).select("geoid", "rate").join(tracts, "geoid", "inner")
    return correlation_tests_from({
        "total_rate": (correlate_tracts(tract_arrest_rates_from(a.arrests, tracts), tracts), "total_rate"),
        "warrant_only_rate": (warrant_only_by_tract_from(a.arrests, tracts), "rate"),
        "stop_rate": (stop_rates, "rate"),
        "stop_minutes": (tract_stop_lengths(s), "mean_min"),
        "force_rate": (zip_force_rates(spark, root)[0], "rate"),
    }, spark)
