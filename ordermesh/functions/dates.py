"""Helpers for periods, calendar months and date ranges, independent of the session time zone."""

import datetime as dt
from bisect import bisect_left, bisect_right
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = dt.date(1970, 1, 1)
_SECONDS_PER_DAY = 86_400


@dataclass(frozen=True)
class Period:
    """A date interval from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: dt.date
    end: dt.date

    @classmethod
    def month_of(cls, day: dt.date) -> "Period":
        """Return the calendar month that contains ``day``."""
        month_start = day.replace(day=1)
        return cls(month_start, (month_start + dt.timedelta(days=31)).replace(day=1))

    def contains(self, column: str) -> Column:
        """Build a date filter on the raw column, so Spark can push it down to a Parquet scan."""
        return (F.col(column) >= self.start) & (F.col(column) < self.end)

    def contains_instant(self, column: str) -> Column:
        """Build the ``contains`` filter for a timestamp column, using UTC day boundaries."""
        start = utc_midnight(self.start)
        end = utc_midnight(self.end)
        return (F.col(column) >= start) & (F.col(column) < end)


def utc_midnight(day: dt.date) -> Column:
    """Return the timestamp at the start of ``day`` in UTC."""
    return F.timestamp_seconds(F.lit((day - _EPOCH).days * _SECONDS_PER_DAY))


def utc_month(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the first day of its UTC calendar month."""
    epoch_day = F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    return F.trunc(F.date_from_unix_date(epoch_day), "month")


@dataclass(frozen=True)
class DateRanges:
    """Ascending boundaries that partition dates into ranges numbered from 1.

    Each boundary is the inclusive lower bound of a range. The first and last ranges are open-ended,
    so even a mistyped date maps to a range.
    """

    boundaries: tuple[dt.date, ...]

    def __post_init__(self) -> None:
        if any(left >= right for left, right in pairwise(self.boundaries)):
            raise ValueError("boundaries must be strictly ascending")

    def range_id(self, column: str) -> Column:
        """Compute the range id: 1 plus the number of boundaries on or before the column's date."""
        boundary_flags = (
            (F.col(column) >= boundary).cast("int") for boundary in self.boundaries
        )
        return sum(boundary_flags, F.lit(1))

    def bounds(self) -> list[tuple[int, dt.date | None, dt.date | None]]:
        """Return each range's id, inclusive lower bound and exclusive upper bound."""
        intervals = pairwise((None, *self.boundaries, None))
        return [
            (range_id, lower, upper)
            for range_id, (lower, upper) in enumerate(intervals, start=1)
        ]

    def range_of(self, day: dt.date) -> int:
        """Return the id of the range that contains ``day``."""
        return bisect_right(self.boundaries, day) + 1

    def touched_by(self, period: Period) -> range:
        """Return the ids of the ranges that overlap ``period``."""
        first_id = self.range_of(period.start)
        last_id = bisect_left(self.boundaries, period.end) + 1
        return range(first_id, last_id + 1)

    def ending_by(self, cutoff: dt.date) -> range:
        """Return the ids of the ranges that fall entirely before ``cutoff``."""
        return range(1, bisect_right(self.boundaries, cutoff) + 1)


# Default order date ranges: boundaries on January 1 of 2020 through 2031, giving 13 ranges.
YEARLY_RANGES = DateRanges(tuple(dt.date(year, 1, 1) for year in range(2020, 2032)))
