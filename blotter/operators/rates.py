"""Shares, per-capita rates and ratios to a reference group.

Windows here are only ever applied after aggregation, where rows are
categories or areas, so an unpartitioned window is a tiny single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.numeric import safe_div


def share_within(value: str, by: Sequence[str] = ()) -> Column:
    """``value`` over its total within ``by`` (the grand total when empty)."""
    w = Window.partitionBy(*by) if by else Window.partitionBy()
    return safe_div(F.col(value), F.sum(F.col(value)).over(w))


def reference_value(value: str, group: str, reference: str, by: Sequence[str] = ()) -> Column:
    """The ``value`` of the reference group within each stratum (null if absent)."""
    w = Window.partitionBy(*by) if by else Window.partitionBy()
    return F.max(F.when(F.col(group) == reference, F.col(value))).over(w)


def ratio_to_reference(value: str, group: str, reference: str, by: Sequence[str] = ()) -> Column:
    """``value`` divided by the reference group's value in the same stratum."""
    return safe_div(F.col(value), reference_value(value, group, reference, by))


def attach_scalars(df: DataFrame, scalars: DataFrame) -> DataFrame:
    """Add the columns of ``scalars`` to every row of ``df``.

    ``scalars`` must be one row, such as a global aggregate (an ``agg`` with no
    grouping always yields exactly one row). It is broadcast, so attaching it
    is a map-side projection of ``df``, never a join of two large sides.
    """
    return df.crossJoin(F.broadcast(scalars))


