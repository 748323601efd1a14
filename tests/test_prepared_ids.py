"""Prepared tables whose event ids are hashes: every other column is checked
against reference SQL, and the ids are checked to be equal exactly for equal
events."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from blotter.plans import prepare

from helpers import duckdb_over, normalised

CASES = {
    "prepare_arrests": (prepare.prepare_arrests, prepare.PREPARE_ARRESTS_WITHOUT_ID_SQL, "arrest_id",
                        ["arrest_date", "arrest_location", "age", "race", "sex", "ethnicity"]),
    "prepare_citations": (prepare.prepare_citations, prepare.PREPARE_CITATIONS_WITHOUT_ID_SQL, "citation_id",
                          ["violation_date", "violation_location", "sex", "race"]),
    "attach_geocodes": (prepare.attach_geocodes, prepare.ATTACH_GEOCODES_WITHOUT_ID_SQL, "arrest_id", None),
}


def _check(spark, folder, name):
    query, sql, id_col, key = CASES[name]
    df = query(spark, folder)
    rel = duckdb_over(folder).sql(sql)
    rest = df.drop(id_col)
    assert rel.columns == rest.columns
    assert normalised(rest.collect()) == normalised(rel.fetchall())
    if key:
        # One id per distinct defining tuple, and one tuple per id.
        pairs = df.select(id_col, *[F.col(c).cast("string") for c in key]).distinct()
        assert pairs.count() == pairs.select(id_col).distinct().count() == df.select(*key).distinct().count()


@pytest.mark.parametrize("name", sorted(CASES))
def test_full_tables(spark, sf001, name):
    _check(spark, sf001, name)


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_rows(spark, odd, name):
    _check(spark, odd, name)
