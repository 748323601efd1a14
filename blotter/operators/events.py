"""Event-level flags over line-item tables (charges of an arrest, lines of a
ticket, charges of a booking).

Every flag is an aggregate per event id joined back to the lines, never a
window over the event. The aggregation combines map-side, so a hot event (one
key, or one row copied many times) reaches the shuffle as one partial row per
task; the join back is a plain equi-join that AQE's skew handling splits
across tasks. A window would put all of a hot event's lines in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Name of the per-line identity added by :func:`with_line_id`.
LINE_ID = "_line"


def with_line_id(df: DataFrame, name: str = LINE_ID) -> DataFrame:
    """Give every line an id unique within ``df``.

    Apply it to a scan (or a filter of one): the id is the input split and
    the position in it, so every branch of a plan and every retried task
    computes the same id for the same line. Exact copies of a line get
    different ids, which lets one copy be told apart from the others.
    """
    return df.withColumn(name, F.monotonically_increasing_id())


def attach_event_aggregates(df: DataFrame, event_id: str, aggs: Mapping[str, Column]) -> DataFrame:
    """Add per-event aggregates to every line of the event (see module doc)."""
    per_event = df.groupBy(event_id).agg(*[col.alias(name) for name, col in aggs.items()])
    return df.join(per_event, event_id, "left")


@dataclass(frozen=True)
class EventFlag:
    """A column of the lines that follows from aggregates over their event."""

    name: str
    aggregates: dict[str, Column]
    value: Column


def flag_lines(df: DataFrame, event_id: str, *flags: EventFlag) -> DataFrame:
    """Add all ``flags`` with one aggregation of the lines and one join back."""
    aggs = {name: agg for flag in flags for name, agg in flag.aggregates.items()}
    out = attach_event_aggregates(df, event_id, aggs)
    return out.withColumns({flag.name: flag.value for flag in flags}).drop(*aggs)


def first_line(order: Sequence[Column], name: str, skip_event_if_null: str | None = None,
               line_id: str = LINE_ID) -> EventFlag:
    """1 on the first line of each event under ``order``, else 0.

    ``order`` holds ascending sort expressions (write ``nulls last`` as an
    explicit flag column in the order); the line id breaks the remaining ties,
    so exactly one line per event is marked, even among exact copies. With
    ``skip_event_if_null`` an event having any null in that column gets no
    marked line at all. The lines must carry ``line_id`` (:func:`with_line_id`).
    """
    key = F.struct(*[c.alias(f"_k{i}") for i, c in enumerate(order)], F.col(line_id).alias("_line"))
    aggs = {f"_first_{name}": F.min(key)}
    mark = F.col(line_id) == F.col(f"_first_{name}._line")
    if skip_event_if_null:
        aggs[f"_skip_{name}"] = F.max(F.col(skip_event_if_null).isNull().cast("int"))
        mark = mark & (F.col(f"_skip_{name}") == 0)
    return EventFlag(name, aggs, F.coalesce(mark, F.lit(False)).cast("int"))


def any_line(predicate: Column, name: str) -> EventFlag:
    """1 where any line of the event satisfies ``predicate`` (a null test counts as false)."""
    return EventFlag(name, {f"_any_{name}": F.max(F.coalesce(predicate, F.lit(False)).cast("int"))}, F.col(f"_any_{name}"))


def every_line(predicate: Column, name: str) -> EventFlag:
    """1 where every line of the event satisfies ``predicate`` (a null test counts as false)."""
    return EventFlag(name, {f"_all_{name}": F.min(F.coalesce(predicate, F.lit(False)).cast("int"))}, F.col(f"_all_{name}"))


def distinct_values(col: str, name: str) -> EventFlag:
    """Number of distinct ``col`` values in the event, null counted as a value.

    Wrapping the value in a struct makes a null value a distinct, countable
    element; Spark plans the distinct count as a map-side dedup of (event,
    value) pairs followed by a partial count.
    """
    return EventFlag(name, {f"_n_{name}": F.count_distinct(F.struct(F.col(col))).cast("int")}, F.col(f"_n_{name}"))


def nulls_last(col) -> Column:
    """Sort key that puts nulls after every value (0 for values, 1 for null)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull().cast("int")


def count_bucket(col) -> Column:
    """``1``..``4`` as themselves, ``5-10``, and ``>10``."""
    c = F.col(col) if isinstance(col, str) else col
    return (F.when(c.isNull(), F.lit(None).cast("string"))
             .when(c <= 4, c.cast("string"))
             .when(c <= 10, F.lit("5-10"))
             .otherwise(F.lit(">10")))
