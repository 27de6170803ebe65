"""Calendar arithmetic. A month is always represented by its first day."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class Period(NamedTuple):
    """A date range, inclusive of both ends."""

    start: date
    end: date

    def holds(self, timestamp: Column) -> Column:
        """Test whether a date or timestamp is in the period. Supports predicate pushdown."""
        return (timestamp >= F.lit(self.start)) & (
            timestamp < F.lit(self.end + timedelta(days=1))
        )

    def month_starts(self) -> Column:
        return month_starts(F.lit(self.start), F.lit(self.end))


DEFAULT_PERIOD = Period(date(2021, 1, 1), date(2024, 12, 31))
"""Default study period for jobs that do not read one from a study area."""


def month_start(timestamp: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(timestamp, "month")


def month_number(day: Column | str) -> Column:
    """Return the months since year 0, so that subtraction gives a difference in calendar months."""
    return F.year(day) * 12 + F.month(day) - 1


def season(day: Column | str) -> Column:
    """Return the season index: 0 for Dec-Feb, 1 for Mar-May, 2 for Jun-Aug and 3 for Sep-Nov."""
    return (F.month(day) % 12 / 3).cast("int")


def map_date(day: Column | str) -> Column:
    """Format a date as ``yyyy_MM_dd`` for use in map names."""
    return F.date_format(day, "yyyy_MM_dd")


def month_starts(start: Column, end: Column) -> Column:
    """Return an array of the month start dates in ``start..end``, or null if there are none."""
    first_month = F.add_months(month_start(F.date_sub(start, 1)), 1)
    return F.when(
        first_month <= end, F.sequence(first_month, end, F.expr("INTERVAL 1 MONTH"))
    )


def in_months(timestamp: Column, months: Collection[date]) -> Column:
    """Test whether ``timestamp`` is in ``months``, with a range filter for predicate pushdown."""
    if not months:
        return F.lit(False)
    date_range = Period(min(months), max(months) + timedelta(days=30))
    return date_range.holds(timestamp) & month_start(timestamp).isin(list(months))
