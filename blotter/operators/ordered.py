"""Running totals, positions and next rows in groups too large for one task.

A window over a group puts all its rows in one task. Here the rows are sorted
across range partitions, so a large group spans many of them. Each partition
works on its own slice of a group, and one small row per slice carries the
result over to the slices after it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from blotter.session import scratch_dir


def _sorted_slices(df: DataFrame, by: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """``df`` sorted by group and ``order``, with ``_group``, ``_slice`` (range
    partition) and ``_row`` (ascending in that order). Written once, so that
    every later use sees the same slices."""
    scratch_dir(df.sparkSession)
    group = F.struct(*by) if by else F.lit(0)  # a struct is never null, so null keys match each other
    keys = [*map(F.col, by), *order]
    rows = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    rows = rows.withColumn("_row", F.monotonically_increasing_id()).checkpoint(eager=True)
    return rows.withColumn("_slice", F.shiftright("_row", 33)).withColumn("_group", group)


def _carried(rows: DataFrame, part: Column, over_slices: Callable[[str], Column]) -> DataFrame:
    """Aggregate every slice of a group to ``part``, let ``over_slices`` combine
    the parts of the group's other slices, and add that to the rows as ``_carried``."""
    slices = rows.groupBy("_slice", "_group").agg(part.alias("_part"))
    slices = slices.withColumn("_carried", over_slices("_part")).drop("_part")
    return rows.join(slices, ["_slice", "_group"])


def _in_slice() -> WindowSpec:
    return Window.partitionBy("_slice", "_group").orderBy("_row")


def _of_group() -> WindowSpec:
    return Window.partitionBy("_group").orderBy("_slice")


_HELPERS = ("_row", "_slice", "_group", "_carried")


def running_total(df: DataFrame, by: Sequence[str], order: Sequence[Column], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the group up to this one.

    Rows that are equal in ``order`` are summed one after another in any order.
    A null in ``by`` is a group of its own; ``by`` may be empty. Many rows that
    are equal in group and ``order`` share a task, so add them up beforehand.
    """
    rows = _sorted_slices(df, by, order).withColumn(name, F.sum(value).over(_in_slice()))
    earlier = _of_group().rowsBetween(Window.unboundedPreceding, -1)
    rows = _carried(rows, F.sum(value), lambda part: F.coalesce(F.sum(part).over(earlier), F.lit(0)))
    return rows.withColumn(name, F.coalesce(name, F.lit(0)) + F.col("_carried")).drop(*_HELPERS)


def row_places(df: DataFrame, by: Sequence[str], order: Sequence[Column], name: str) -> DataFrame:
    """Add ``name``: the row's position in its group under ``order``, from 0."""
    placed = running_total(df.withColumn("_one", F.lit(1).cast("long")), by, order, "_one", name)
    return placed.withColumn(name, F.col(name) - 1).drop("_one")


def next_value(df: DataFrame, by: Sequence[str], order: Sequence[Column], value: Column, name: str) -> DataFrame:
    """Add ``name``: ``value`` of the row that follows in the group, or null after the last one."""
    rows = _sorted_slices(df, by, order).withColumn("_value", F.struct(value.alias("v")))
    rows = rows.withColumn("_found", F.lead("_value").over(_in_slice()))
    rows = _carried(rows, F.min_by("_value", "_row"), lambda part: F.lead(part).over(_of_group()))
    return rows.withColumn(name, F.coalesce("_found", "_carried")["v"]).drop("_value", "_found", *_HELPERS)
