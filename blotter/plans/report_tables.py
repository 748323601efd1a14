"""The result tables of the report, labelled and ready to print."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.text import format_label
from blotter.plans.arrests import arrest_disparity
from blotter.plans.citations import citation_cohorts, citation_disparity
from blotter.plans.force import force_disparity
from blotter.plans.population import city_population
from blotter.plans.prepared import Prepared
from blotter.plans.stops import stop_rate_demographics, tract_stop_rates

#: Ticket categories that the table of categories shows.
SHOWN_CATEGORIES = 7


def printed_cells(table: str, df: DataFrame, order: Column, row: str,
                  columns: list[tuple[str, str, str, int]]) -> DataFrame:
    """One row per cell of a printed table.

    ``columns`` lists heading, source column, label style and digits. ``df`` has
    one row per line of the table, a handful.
    """
    cells = F.array(*[
        F.struct(F.lit(n).alias("column_no"), F.lit(heading).alias("heading"),
                 format_label(F.col(value), style, digits).alias("label"))
        for n, (heading, value, style, digits) in enumerate(columns, 1)])
    numbered = df.withColumn("_row_no", F.row_number().over(Window.orderBy(order, F.col(row))))
    return numbered.select(F.lit(table).alias("table_name"), F.col("_row_no").alias("row_no"),
                           F.col(row).cast("string").alias("row_label"), F.inline(cells))


def report_tables(spark: SparkSession, root: str) -> DataFrame:
    """Six printed tables, cell by cell: arrests by race, tracts with the highest
    and lowest stop rates, areas by stop rate, ticket encounters by race, ticket
    categories by place and officer, and use of force by race.

    Returns ``table_name``, ``row_no``, ``row_label``, ``column_no``, ``heading``
    and ``label``; a figure that can't be given has a null label.
    """
    source = Prepared(spark, root, shared=True)
    arrests = arrest_disparity(spark, source).where("scope = 'All'")
    tracts = tract_stop_rates(spark, source).where("position is not null")
    population = city_population(spark, source).where("method = 2").select("race", F.col("share").alias("pop_share"))
    tickets = citation_disparity(spark, source).join(population, "race", "left")
    cohorts = ["city", "north", "rest", "top_locations", "top_officers"]
    categories = (citation_cohorts(spark, source).where("citation is not null").groupBy("citation")
                  .pivot("cohort", cohorts).agg(F.first("share"))
                  .orderBy(F.desc_nulls_last("top_locations"), "citation").limit(SHOWN_CATEGORIES))
    headings = ["City", "North region", "Rest of the city", "Busiest locations", "Busiest officers"]
    tables = [
        printed_cells("arrests_by_race", arrests, F.desc("arrests"), "race", [
            ("Arrests", "arrests", "comma", 0), ("Share of arrests", "share", "percent", 1),
            ("Annual arrests per 1,000 residents", "rate", "comma", 1), ("Ratio to White", "ratio", "comma", 2)]),
        printed_cells("stop_rates_by_tract", tracts, F.desc("rate"), "geoid", [
            ("Annual stops per 1,000 residents", "rate", "comma", 0)]),
        printed_cells("areas_by_stop_rate", stop_rate_demographics(spark, source), F.asc("quartile"), "quartile", [
            ("Share of residents", "pop_share", "percent", 0), ("Black", "black_share", "percent", 0),
            ("White", "white_share", "percent", 0), ("Mean household income", "mean_income", "dollar", 0),
            ("Residents", "tot_pop", "comma", 0)]),
        printed_cells("tickets_by_race", tickets, F.desc("encounters"), "race", [
            ("Share of residents", "pop_share", "percent", 0), ("Share of ticket encounters", "share", "percent", 0),
            ("Annual encounters per 1,000 residents", "rate", "comma", 1), ("Ratio to White", "ratio", "comma", 2)]),
        printed_cells("ticket_categories", categories, F.desc_nulls_last("top_locations"), "citation", [
            (heading, cohort, "percent", 0) for heading, cohort in zip(headings, cohorts)]),
        printed_cells("force_by_race", force_disparity(spark, source), F.desc("incidents"), "race", [
            ("Incidents", "incidents", "comma", 0), ("Annual incidents per 1,000 residents", "per_capita", "comma", 2),
            ("Incidents per 1,000 arrests", "per_arrest", "comma", 2), ("Ratio to White", "ratio_capita", "comma", 2)]),
    ]
    return reduce(DataFrame.unionByName, tables)
