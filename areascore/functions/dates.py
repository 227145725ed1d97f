"""Lookback windows relative to an as-of date."""

import calendar
from datetime import date
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class Period(NamedTuple):
    """An inclusive date range, with no upper bound if ``end`` is None."""

    start: date
    end: date | None = None


def years_before(day: date, years: int) -> date:
    """Subtract ``years`` from a date; 29 February becomes 28 February in non-leap years."""
    year = day.year - years
    return date(year, day.month, min(day.day, calendar.monthrange(year, day.month)[1]))


def midnight(day: date) -> Column:
    """Return the start of ``day`` as a timestamp without a time zone."""
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def in_periods(day: Column, *periods: Period) -> Column:
    """Check whether ``day`` (a date, midnight timestamp or ISO string) falls in any period."""
    conditions = (
        (
            day >= start.isoformat()
            if end is None
            else day.between(start.isoformat(), end.isoformat())
        )
        for start, end in periods
    )
    return reduce(or_, conditions)


def year_overlaps_periods(year: Column, *periods: Period) -> Column:
    """Check whether the calendar ``year`` overlaps any of the periods."""
    return reduce(
        or_,
        (year.between(start.year, (end or date.max).year) for start, end in periods),
    )


def month_start(timestamp: Column) -> Column:
    """Return the first day of the month as a date."""
    return F.trunc(timestamp.cast("date"), "month")
