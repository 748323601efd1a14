"""The printed report tables against the figures they show."""

from __future__ import annotations

from blotter.plans.arrests import arrest_disparity
from blotter.plans.report_tables import report_tables


def test_tables_are_complete_and_show_the_figures(spark, sf001):
    cells = report_tables(spark, sf001).collect()
    shape = {}
    for c in cells:
        rows, columns = shape.setdefault(c.table_name, (set(), set()))
        rows.add(c.row_no)
        columns.add(c.column_no)
    assert len(shape) == 6
    assert len(cells) == sum(len(rows) * len(columns) for rows, columns in shape.values())
    assert all(rows == set(range(1, len(rows) + 1)) for rows, _ in shape.values())
    assert len(shape["stop_rates_by_tract"][0]) == 15 and len(shape["ticket_categories"][0]) == 7
    labels = {(c.row_label, c.heading): c.label for c in cells if c.table_name == "arrests_by_race"}
    for r in arrest_disparity(spark, sf001).where("scope = 'All'").collect():
        assert labels[r.race, "Arrests"] == f"{r.arrests:,}"
        assert abs(float(labels[r.race, "Share of arrests"].rstrip("%")) - 100 * r.share) <= 0.0501
