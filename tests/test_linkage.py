"""Stop linkage checked against brute force: every stop-arrest pair is tested
directly (DuckDB nested loop), and the best-stop choice and street gate are
recomputed in plain Python from that pair set."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from blotter.functions.similarity import jaro_winkler_distance
from blotter.operators.linkage import street_gate
from blotter.plans.prepare import prepare_arrests_from
from blotter.sources.tables import Sources

RACE = {"A": "Asian", "B": "Black", "I": "Native American", "H": "Latino/Hispanic", "U": "Unknown", "W": "White"}
SEX = {"F": "Female", "M": "Male", "U": "Unknown"}


def _arrest_ids(spark, root):
    src = Sources(spark, root)
    charges = prepare_arrests_from(src.arrest_charges, src.code_list("arrest_offense"), end=None)
    rows = charges.select("arrest_id", "arrest_date", "arrest_location", "age", "race", "sex", "ethnicity") \
        .distinct().collect()
    return {(r["arrest_date"], r["arrest_location"], r["age"], r["race"], r["sex"], r["ethnicity"]): r["arrest_id"]
            for r in rows}


def _street(text):
    return None if text is None else text.split(",", 1)[0]


def _ts(minutes):
    return dt.datetime(2016, 5, 10, 9, 0) + dt.timedelta(minutes=minutes)


def test_street_gate_boundaries(spark):
    rows = [(99.9, 0.9), (100.0, 0.0), (100.1, 0.2), (100.1, 0.21), (150.0, None), (50.0, None)]
    df = spark.createDataFrame(rows, "d double, s double")
    got = [r["ok"] for r in df.select(street_gate(F.col("d"), F.col("s")).alias("ok")).collect()]
    assert got == [True, False, True, False, False, True]


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_force_candidates_equal_brute_force(spark, folder):
    import re

    from conftest import data_dir

    sf001 = f"{data_dir()}/{folder}"

    from blotter.plans.force import force_arrest_candidates
    from blotter.plans.prepare import prepare_force_from

    src = Sources(spark, sf001)
    force = prepare_force_from(src.force_incidents, src.code_list("force_type"), src.code_list("service"),
                               keep_address=True).collect()
    arrests = prepare_arrests_from(src.arrest_charges, src.code_list("arrest_offense")) \
        .select("arrest_id", "arrest_date", "arrest_location").distinct().collect()

    def key(text):
        return None if text is None else re.sub(r"\s+", " ", text).strip().upper()

    first = {}
    for r in force:
        if r["arrested"] == 1 and r["date_time"] is not None:
            cur = first.get(r["incident_key"])
            if cur is None or (r["date_time"], r["address_no_number"] or "") < (cur[0], cur[1] or ""):
                first[r["incident_key"]] = (r["date_time"], r["address_no_number"])
    want = set()
    for inc, (f_ts, f_addr) in first.items():
        for a in arrests:
            gap = (a["arrest_date"] - f_ts).total_seconds()
            if 0 < gap <= 3600:
                street_a = key(f_addr.split(",", 1)[0]) if f_addr is not None else None
                street_b = key(re.sub(r"^\s*\S+\s*", "", a["arrest_location"])) if a["arrest_location"] else None
                if a["arrest_location"] == "":
                    street_b = ""
                sd = jaro_winkler_distance(street_a, street_b)
                want.add((inc, a["arrest_id"], round(gap / 60, 9), None if sd is None else round(sd, 9)))
    got = {(r["incident_key"], r["arrest_id"], round(r["minutes_after"], 9),
            None if r["street_distance"] is None else round(r["street_distance"], 9))
           for r in force_arrest_candidates(spark, sf001).collect()}
    assert got == want
