"""Null-safe arithmetic: zero denominators give null, never an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.functions.text import _c


def safe_div(num, den) -> Column:
    """``num / den`` as double; null when ``den`` is 0 or null."""
    n, d = _c(num), _c(den)
    return F.when(d != 0, F.try_divide(n.cast("double"), d.cast("double")))


def round_half_even(col, digits: int = 0) -> Column:
    """Round half to even, as statistical packages report figures."""
    return F.bround(_c(col), digits)


def per_capita(count, population, years: float, per: float = 1000.0) -> Column:
    """Annual rate per ``per`` residents: ``count / (years * population) * per``."""
    return safe_div(_c(count), _c(population) * F.lit(float(years))) * F.lit(float(per))


def clamp(col, lo: float, hi: float) -> Column:
    """Limit to ``[lo, hi]``; null stays null (unlike ``least``/``greatest``)."""
    c = _c(col)
    return F.when(c < lo, F.lit(lo)).when(c > hi, F.lit(hi)).otherwise(c)


def row_sum(*cols) -> Column:
    """Sum of the columns that aren't null in a row; 0 when all are."""
    total = F.lit(0)
    for col in cols:
        total = total + F.coalesce(_c(col), F.lit(0))
    return total
