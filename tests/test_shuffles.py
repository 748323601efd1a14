"""What the jobs over the event tables shuffle and write, read from their plans."""

from __future__ import annotations

import re
from contextlib import contextmanager

import pytest

from blotter.plans import arrests, tracts
from blotter.plans.prepared import Prepared


@contextmanager
def large_tables(spark):
    """Plan as for tables too large to broadcast."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def shuffled_by(spark, job, folder) -> list[str]:
    """Partitioning keys of every shuffle that ``job`` makes, without reused ones."""
    with large_tables(spark):
        plan = job(spark, folder)._jdf.queryExecution().executedPlan().toString()
    made = "\n".join(line for line in plan.splitlines() if "ReusedExchange" not in line)
    return re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", re.sub(r"#\d+L?", "", made))


@pytest.mark.parametrize("job", [tracts.stop_outcomes_by_tract, tracts.stop_arrest_model])
def test_stops_are_counted_by_address_before_their_places_are_looked_up(spark, sf001, job):
    keys = shuffled_by(spark, job, sf001)
    assert any(k.startswith("address") for k in keys)
    # The removal of repeats already leaves the stops where their links are joined.
    assert len([k for k in keys if k in ("call_no", "stop_id")]) <= 2


def test_shared_tables_write_one_row_per_arrest_once(spark, sf001):
    src = Prepared(spark, sf001, shared=True)
    first, second = arrests.located_arrests(src), arrests.located_arrests(src)
    assert first is second and sorted(src._tables) == ["located-arrests"]
    assert first.count() == first.select("arrest_id").distinct().count() == src.arrests.select("arrest_id").distinct().count()
