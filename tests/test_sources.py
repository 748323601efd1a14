"""Sources and sinks: CSV extracts read with the declared schema, and the CSV
sink read back unchanged."""

from __future__ import annotations

import datetime as dt

import pytest

from blotter.sources.ingest import read_extract, sink_csv
from blotter.sources.schemas import COMPLAINT_LOG, JAIL_BOOKINGS

from helpers import normalised


def test_csv_extract_with_declared_schema(spark, tmp_path):
    path = tmp_path / "complaints.csv"
    # Made-up complaint rows; NA and empty cells are null, spaces are kept.
    path.write_text(
        "complaint_no,received,allegation,finding,officer_no\n"
        'C1,05-Jan-14,"Force, excessive",Sustained,101\n'
        "C2,NA, Courtesy ,NA,\n")
    df = read_extract(spark, str(path), COMPLAINT_LOG, fmt="csv")
    assert df.collect() == [("C1", "05-Jan-14", "Force, excessive", "Sustained", "101"),
                            ("C2", None, " Courtesy ", None, None)]


def test_csv_extract_missing_column_fails(spark, tmp_path):
    path = tmp_path / "complaints.csv"
    path.write_text("complaint_no,received,allegation,finding\nC1,05-Jan-14,Force,Sustained\n")
    with pytest.raises(ValueError, match="officer_no"):
        read_extract(spark, str(path), COMPLAINT_LOG, fmt="csv")


def test_csv_sink_round_trip(spark, tmp_path):
    rows = [("B1", "P1", dt.datetime(2016, 1, 2, 3, 4, 5), 1, "THEFT, PETTY", None),
            ("B1", "P1", dt.datetime(2016, 1, 2, 3, 4, 5), 2, None, "Bond"),
            ("B2", "P2", dt.datetime(2017, 12, 31, 23, 59, 59), 1, 'QUOTE "X"', "Time served")]
    df = spark.createDataFrame(rows, JAIL_BOOKINGS)
    out = sink_csv(df, str(tmp_path / "bookings"))
    back = (spark.read.schema(JAIL_BOOKINGS).option("header", True).option("escape", '"')
            .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSS").csv(out))
    assert normalised(back.collect()) == normalised(df.collect())
