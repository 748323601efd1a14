"""Wall-clock time expressions over ``timestamp_ntz`` columns.

Nothing here depends on the session zone: differences are taken with
``timestamp_diff`` against a wall-clock epoch.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.functions.text import _c

EPOCH = _dt.datetime(1970, 1, 1)


def epoch_ntz() -> Column:
    return F.lit(EPOCH).cast("timestamp_ntz")


def epoch_micros(col) -> Column:
    """Microseconds since 1970-01-01 00:00 on the wall clock."""
    return F.timestamp_diff("MICROSECOND", epoch_ntz(), _c(col))


def epoch_seconds(col) -> Column:
    """Seconds since 1970-01-01 00:00 on the wall clock, as a double."""
    return epoch_micros(col) / F.lit(1_000_000.0)


def minutes_between(start, end) -> Column:
    """Signed fractional minutes from ``start`` to ``end``."""
    return F.timestamp_diff("MICROSECOND", _c(start), _c(end)) / F.lit(60_000_000.0)


def nearest_day(col) -> Column:
    """The day a timestamp rounds to: noon and later round up to the next day."""
    return F.to_date(_c(col) + F.expr("INTERVAL 12 HOURS"))


def month_start(col) -> Column:
    """First day of the month of a timestamp or date."""
    return F.trunc(F.to_date(_c(col)), "month")


def hour_start(col) -> Column:
    """Start of the clock hour of a wall-clock time."""
    return F.to_date(_c(col)).cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour(_c(col)))


def two_digit_year(yy: Column, pivot: int = 69) -> Column:
    """Century for a two-digit year: ``pivot``..99 are 19xx, the rest 20xx."""
    return F.when(yy >= pivot, yy + 1900).otherwise(yy + 2000)


def parse_mdy(col) -> Column:
    """Read ``m/d/yy`` strictly (the whole text must match); else null."""
    pattern = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})$"
    text = _c(col)
    ok = text.rlike(pattern)
    month = F.regexp_extract(text, pattern, 1).try_cast("int")
    day = F.regexp_extract(text, pattern, 2).try_cast("int")
    year = two_digit_year(F.regexp_extract(text, pattern, 3).try_cast("int"))
    return F.when(ok, _safe_date(year, month, day))


_MONTHS = {  # English month abbreviations, in calendar order
    "jan": 1, "feb": 2, "mar": 3, "apr": 4, "may": 5, "jun": 6,
    "jul": 7, "aug": 8, "sep": 9, "oct": 10, "nov": 11, "dec": 12,
}


def parse_d_mon_yy(col) -> Column:
    """Read ``05-Jan-14`` (month name case-insensitive); else null."""
    pattern = r"^([0-9]{1,2})-([A-Za-z]{3})-([0-9]{2})$"
    text = F.trim(_c(col))
    ok = text.rlike(pattern)
    months = F.create_map(*[x for k, v in _MONTHS.items() for x in (F.lit(k), F.lit(v))])
    month = F.try_element_at(months, F.lower(F.regexp_extract(text, pattern, 2)))
    day = F.regexp_extract(text, pattern, 1).try_cast("int")
    year = two_digit_year(F.regexp_extract(text, pattern, 3).try_cast("int"))
    return F.when(ok, _safe_date(year, month, day))


def _safe_date(year: Column, month: Column, day: Column) -> Column:
    """A date from parts, null for impossible dates such as 2/30."""
    text = F.format_string("%04d-%02d-%02d", year, month, day)
    return F.when(year.isNotNull() & month.isNotNull() & day.isNotNull(),
                  text.try_cast("date"))


def combine_date_time(date_col, time_col) -> Column:
    """Wall-clock timestamp from a date and an ``HH:MM:SS`` text; null if
    either part is missing or unreadable."""
    pattern = r"^([0-9]{1,2}):([0-9]{2}):([0-9]{2})$"
    t = F.trim(_c(time_col))
    ok = t.rlike(pattern)
    h = F.regexp_extract(t, pattern, 1).try_cast("int")
    m = F.regexp_extract(t, pattern, 2).try_cast("int")
    s = F.regexp_extract(t, pattern, 3).try_cast("int")
    valid = ok & (h < 24) & (m < 60) & (s < 60) & _c(date_col).isNotNull()
    text = F.concat(F.date_format(_c(date_col), "yyyy-MM-dd"), F.lit(" "),
                    F.format_string("%02d:%02d:%02d", h, m, s))
    return F.when(valid, text.try_cast("timestamp_ntz"))
