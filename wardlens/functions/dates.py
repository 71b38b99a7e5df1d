"""Date arithmetic on ``timestamp_ntz`` columns.

Differences count calendar boundaries crossed, not complete units: from
23:59 on 31 December to 00:01 on 1 January is one day, one hour and one year.
Spark's own ``timestampdiff`` counts complete units, so these helpers build the
boundary count from calendar dates and hour fields. All results are ``bigint``
and NULL when either input is NULL; they are negative when ``end`` is earlier.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean length of a calendar year in days, and of a year in hours (365.25 * 24);
# the two age divisors of the patient-age report.
DAYS_PER_YEAR = 365.242199
HOURS_PER_YEAR = 8766

# Accepted text forms of a day literal: ISO and month-first.
_DAY_FORMATS = ("%Y-%m-%d", "%m/%d/%Y", "%Y-%m-%d %H:%M:%S")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def days_crossed(start, end) -> Column:
    """Midnights crossed from ``start`` to ``end``."""
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start))).cast("long")


def hours_crossed(start, end) -> Column:
    """Hour boundaries crossed: days crossed times 24 plus the change of the hour field."""
    s, e = _col(start), _col(end)
    return days_crossed(s, e) * F.lit(24) + (F.hour(e) - F.hour(s)).cast("long")


def years_crossed(start, end) -> Column:
    """Year boundaries crossed: the difference of the calendar years."""
    return (F.year(_col(end)) - F.year(_col(start))).cast("long")


def parse_day(text) -> _dt.datetime:
    """Read a day (``2011-12-31`` or ``12/31/2011``) as its midnight, or a timestamp such as ``2011-12-31T08:30:00``."""
    if isinstance(text, _dt.datetime):
        return text
    if isinstance(text, _dt.date):
        return _dt.datetime(text.year, text.month, text.day)
    try:
        return _dt.datetime.fromisoformat(str(text).strip())
    except ValueError:
        pass
    for fmt in _DAY_FORMATS:
        try:
            return _dt.datetime.strptime(str(text).strip(), fmt)
        except ValueError:
            continue
    raise ValueError(f"not a day literal: {text!r}")


def ts_literal(value) -> Column:
    """A ``timestamp_ntz`` literal from a datetime or day text, folded at planning time."""
    return F.lit(parse_day(value).isoformat(sep=" ")).cast("timestamp_ntz")


def day_range(day) -> tuple[Column, Column]:
    """Half-open bounds ``[midnight, next midnight)`` of one calendar day."""
    lo = parse_day(day).replace(hour=0, minute=0, second=0, microsecond=0)
    return ts_literal(lo), ts_literal(lo + _dt.timedelta(days=1))


def year_range(year: int) -> tuple[Column, Column]:
    """Half-open bounds of a calendar year, so a filter on it reaches the Parquet scan."""
    return ts_literal(_dt.datetime(year, 1, 1)), ts_literal(_dt.datetime(year + 1, 1, 1))
