"""Ingest, checks and the end-to-end pipeline on small folders built here."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from blotter.operators.checks import CheckFailed, check_columns
from blotter.plans.pipeline import run_pipeline
from blotter.plans.prepare import prepare_arrests_from
from blotter.plans.report import report_metrics
from blotter.sources.ingest import ingest_raw_extracts
from blotter.sources.schemas import RAW_EXTRACTS, TABLES
from blotter.sources.tables import SchemaMismatch, Sources


def _copy_folder(src: str, dst, drop_column: tuple[str, str] | None = None) -> str:
    dst.mkdir()
    for name in TABLES:
        table = pq.read_table(f"{src}/{name}.parquet")
        if drop_column and drop_column[0] == name:
            table = table.drop([drop_column[1]])
        pq.write_table(table, dst / f"{name}.parquet")
    return str(dst)


def test_ingest_reruns_overwrite(spark, odd, tmp_path):
    stage = str(tmp_path / "stage")
    first = {r["table_name"]: r["row_count"] for r in ingest_raw_extracts(spark, odd, stage).collect()}
    second = {r["table_name"]: r["row_count"] for r in ingest_raw_extracts(spark, odd, stage).collect()}
    assert first == second and set(first) == set(RAW_EXTRACTS)
    for name, rows in first.items():
        assert spark.read.parquet(f"{stage}/{name}.parquet").count() == rows == pq.read_metadata(
            f"{odd}/{name}.parquet").num_rows


def test_ingest_fails_on_missing_column_and_writes_nothing(spark, odd, tmp_path):
    folder = _copy_folder(odd, tmp_path / "raw", ("jail_bookings", "release_reason"))
    stage = tmp_path / "stage"
    with pytest.raises(SchemaMismatch):
        ingest_raw_extracts(spark, folder, str(stage))
    assert not stage.exists()


def test_truncated_extract_fails_and_writes_nothing(spark, odd, tmp_path):
    shapes = {r["table_name"]: (r["row_count"], r["column_count"]) for r in ingest_raw_extracts(spark, odd).collect()}
    folder = _copy_folder(odd, tmp_path / "raw")
    path, stage = f"{folder}/jail_bookings.parquet", tmp_path / "stage"
    assert ingest_raw_extracts(spark, folder, str(tmp_path / "whole"), expected=shapes).count() == len(RAW_EXTRACTS)
    whole = pq.read_table(path)
    pq.write_table(whole.slice(0, len(whole) - 1), path)
    with pytest.raises(ValueError, match="jail_bookings"):
        ingest_raw_extracts(spark, folder, str(stage), expected=shapes)
    assert not stage.exists()


def test_unknown_race_code_fails_preparation(spark, odd):
    src = Sources(spark, odd)
    # A made-up race code that no list holds.
    bad = src.arrest_charges.limit(3).withColumn("race", F.lit("Z"))
    with pytest.raises(Exception, match="unknown race code"):
        prepare_arrests_from(bad, src.code_list("arrest_offense")).collect()


def test_pipeline_writes_every_output(spark, odd, tmp_path):
    paths = run_pipeline(spark, odd, str(tmp_path / "out"))
    for name in ("stops", "arrests", "citations", "force", "bookings", "arrest_links", "citation_links",
                 "stops_flagged", "released_stops", "released_arrests", "released_citations", "address_worklist",
                 "force_review_candidates", "dispatch_quarantine", "tracts", "city_population"):
        assert name in paths
    released = spark.read.parquet(paths["released_arrests"])
    assert not {"arrest_location", "lat", "long", "address"} & set(released.columns)
    ids = [r[0] for r in released.select("arrest_id").distinct().collect()]
    assert sorted(ids) == list(range(1, len(ids) + 1))
    force = spark.read.parquet(paths["force"])
    assert "cit_name" not in force.columns
    csv = spark.read.option("header", True).csv(paths["address_worklist"])
    assert {"address", "address_norm", "n_sources", "address_id"} == set(csv.columns)
    with pytest.raises(CheckFailed):
        check_columns(spark.read.parquet(paths["stops"]), [], ("address",))


def test_report_metrics_names_each_figure_once(spark, sf001):
    from blotter.plans.report import report_metrics

    rows = report_metrics(spark, sf001).collect()
    keys = [(r["section"], r["metric"], r["category"]) for r in rows]
    assert len(keys) == len(set(keys)) > 40
    assert {"arrests", "warrants", "linkage", "force", "jail", "dispatch"} <= {k[0] for k in keys}


def test_extract_of_the_wrong_shape_stops_the_ingest(spark, sf001, tmp_path):
    names = ["complaint_log", "deadly_force_log"]
    shapes = {r.table_name: (r.row_count, r.column_count) for r in ingest_raw_extracts(
        spark, sf001, str(tmp_path / "first"), names).collect()}
    assert ingest_raw_extracts(spark, sf001, str(tmp_path / "same"), names, shapes).count() == 2
    rows, columns = shapes["complaint_log"]
    for n, wrong in enumerate([(rows + 1, columns), (rows, columns + 1)]):
        stage = tmp_path / f"wrong{n}"
        with pytest.raises(ValueError, match="complaint_log"):
            ingest_raw_extracts(spark, sf001, str(stage), names, {"complaint_log": wrong})
        assert not stage.exists()
