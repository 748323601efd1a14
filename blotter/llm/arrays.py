"""Running values over array columns.

Spark evaluates an expression anew wherever a lambda mentions it, and an array
that grows by one element is copied each time. Both make a long array cost the
square of its length; these helpers avoid it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` mentions it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def in_blocks(values: Column) -> Column:
    """A nonempty array cut into about as many arrays as each has elements."""
    width = F.ceil(F.sqrt(F.size(values))).cast("int")
    last = F.floor((F.size(values) - 1) / width).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda b: F.slice(values, b * width + 1, width))


def running(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """The array whose every element merges all elements of ``values`` up to there.

    ``merge`` is associative, such as a sum or a maximum. Blocks are merged one
    by one and then brought together, so no long array grows step by step.
    """
    def scan(block: Column) -> Column:
        return F.aggregate(F.slice(block, 2, F.size(block)), F.slice(block, 1, 1), lambda done, value: F.concat(
            done, F.array(merge(F.element_at(done, -1), value))))

    def joined(blocks: Column) -> Column:
        def after(ends: Column) -> Column:
            return F.flatten(F.transform(blocks, lambda block, b: F.when(b == 0, block).otherwise(
                once(F.get(ends, b - 1), lambda end: F.transform(block, lambda value: merge(end, value))))))

        return once(scan(F.transform(blocks, lambda block: F.element_at(block, -1))), after)

    return once(values, lambda v: F.when(F.size(v) == 0, v).otherwise(
        once(F.transform(in_blocks(v), scan), joined)))
