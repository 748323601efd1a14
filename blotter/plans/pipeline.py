"""The end-to-end batch run: stage the raw extracts, check them, write the
prepared event tables, the record links and the released tables, and export
the work lists and tract tables that people read.

Every later step reads the stage tables written by the first one, so one run
reads each raw extract exactly once. Each output is written with overwrite
semantics: rerunning after a failure replaces partial output instead of
appending to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.plans import arrests, checks, dispatch, force, linkage, population, prepare, stops, tracts
from blotter.sources.ingest import ingest_raw_extracts, sink_csv, write_stage
from blotter.sources.schemas import RAW_EXTRACTS, TABLES
from blotter.plans.prepared import Prepared
from blotter.sources.tables import read_declared

#: Reference tables staged next to the raw extracts.
REFERENCE_TABLES = tuple(name for name in TABLES if name not in RAW_EXTRACTS)


def _write(df: DataFrame, out_dir: str, name: str) -> str:
    path = f"{out_dir}/{name}"
    df.write.mode("overwrite").parquet(path)
    return path


def stage_all(spark: SparkSession, root: str, stage_dir: str) -> DataFrame:
    """Stage every extract and reference table under ``stage_dir`` as
    ``<name>.parquet``; return the shape listing of the raw extracts."""
    shapes = ingest_raw_extracts(spark, root, stage_dir)
    for name in REFERENCE_TABLES:
        write_stage(read_declared(spark, f"{root}/{name}.parquet", TABLES[name]), stage_dir, name)
    return shapes


def write_prepared(spark: SparkSession, stage_dir: str, out_dir: str) -> dict[str, str]:
    """Write the prepared event tables, denominators and enriched arrests."""
    src = Prepared(spark, stage_dir)
    checks.enforce_code_domains(spark, stage_dir)
    outputs = {
        "stops": prepare.prepare_stops(spark, stage_dir),
        "arrests": prepare.prepare_arrests(spark, stage_dir),
        "citations": prepare.prepare_citations(spark, stage_dir),
        "force": prepare.prepare_force(spark, stage_dir),
        "bookings": prepare.prepare_bookings(spark, stage_dir),
        "deadly_force": prepare.prepare_deadly_force(spark, stage_dir),
        "complaints": prepare.prepare_complaints(spark, stage_dir),
        "arrests_geocoded": prepare.attach_geocodes(spark, stage_dir),
        "city_population": population.city_population(spark, stage_dir),
        "tracts": population.tract_dimension(spark, stage_dir),
        "tract_months": tracts.tract_month_panel(spark, stage_dir),
        "zips": population.zip_dimension(spark, stage_dir),
        "dispatch_quarantine": dispatch.quarantined_calls(src.dispatch_calls),
    }
    return {name: _write(df, out_dir, name) for name, df in outputs.items()}


def write_links(spark: SparkSession, stage_dir: str, out_dir: str) -> dict[str, str]:
    """Write both link tables, the stops with match counts and flags, and the
    arrests and ticket lines with their linked stop id and flag."""
    li = linkage.LinkInputs(spark, stage_dir)
    paths = {"arrest_links": _write(linkage.arrest_links(li), out_dir, "arrest_links"),
             "citation_links": _write(linkage.citation_links(li), out_dir, "citation_links")}
    # Flags are joined from the written link tables, not recomputed.
    a_links = spark.read.parquet(paths["arrest_links"])
    c_links = spark.read.parquet(paths["citation_links"])
    paths["stops_flagged"] = _write(linkage.flag_stops(li.stops, a_links, c_links), out_dir, "stops_flagged")
    charges = li.src.arrests
    paths["arrests_flagged"] = _write(linkage.flag_events(charges, a_links, "arrest_id"), out_dir,
                                      "arrests_flagged")
    tickets = li.src.citations
    paths["citations_flagged"] = _write(linkage.flag_events(tickets, c_links, "citation_id"), out_dir,
                                        "citations_flagged")
    return paths


def export_work_lists(spark: SparkSession, stage_dir: str, out_dir: str) -> dict[str, str]:
    """Headered CSV folders for people: the geocoding work list, the force
    candidates for review, the citywide arrest rates and two tract tables."""
    exports = {
        "address_worklist": prepare.address_worklist(spark, stage_dir),
        "geocoder_addresses": prepare.rewrite_addresses(spark, stage_dir),
        "force_review_candidates": force.force_arrest_candidates(spark, stage_dir),
        "city_arrest_rates": arrests.arrest_disparity(spark, stage_dir).filter(F.col("scope") == "All"),
        "tract_stop_durations": stops.stop_durations(spark, stage_dir),
        "tract_warrant_only": arrests.warrant_only_by_tract(spark, stage_dir),
    }
    return {name: sink_csv(df, f"{out_dir}/{name}") for name, df in exports.items()}


def run_pipeline(spark: SparkSession, root: str, out_dir: str) -> dict[str, str]:
    """Run every batch step from the raw tables in ``root`` into ``out_dir``."""
    out_dir = out_dir.rstrip("/")
    stage_dir = f"{out_dir}/stage"
    stage_all(spark, root, stage_dir)
    paths = {}
    paths.update(write_prepared(spark, stage_dir, f"{out_dir}/tables"))
    paths.update(write_links(spark, stage_dir, f"{out_dir}/tables"))
    links = tuple(spark.read.parquet(paths[name]) for name in ("arrest_links", "citation_links"))
    released = linkage.write_released_tables(spark, stage_dir, f"{out_dir}/released", links)
    paths.update({f"released_{name}": path for name, path in released.items()})
    paths.update(export_work_lists(spark, stage_dir, f"{out_dir}/exports"))
    return paths
