"""Calendar months and run windows."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column

from tripyard.functions.columns import ColumnOrName, as_column
from tripyard.functions.times import timestamp_literal

_TICK = timedelta(microseconds=1)


@dataclass(frozen=True, order=True)
class Month:
    """A calendar month, formatted as yyyy-MM."""

    year: int
    month: int

    def __post_init__(self) -> None:
        if not 1 <= self.month <= 12:
            raise ValueError(f"there is no month {self.month}")

    def __str__(self) -> str:
        return f"{self.year:04d}-{self.month:02d}"

    @classmethod
    def parse(cls, text: str) -> Month:
        year, month = text.split("-")
        return cls(int(year), int(month))

    def through(self, last: Month) -> list[Month]:
        """Return the months from this one through `last`, inclusive."""
        ordinals = range(self.year * 12 + self.month - 1, last.year * 12 + last.month)
        return [Month(ordinal // 12, ordinal % 12 + 1) for ordinal in ordinals]


def months_of(year: int) -> list[Month]:
    """Return all twelve months of `year`."""
    return Month(year, 1).through(Month(year, 12))


@dataclass(frozen=True)
class Interval:
    """A time interval `[start, end)`, half-open so that adjacent runs never overlap."""

    start: datetime
    end: datetime

    def __post_init__(self) -> None:
        if self.end <= self.start:
            raise ValueError(f"the window from {self.start} to {self.end} is empty")

    @classmethod
    def of(cls, start: str | date, end: str | date) -> Interval:
        """Create an interval from two dates, datetimes or ISO 8601 strings."""
        return cls(datetime.fromisoformat(str(start)), datetime.fromisoformat(str(end)))

    @classmethod
    def of_days(cls, first: date, last: date) -> Interval:
        """Create an interval of whole days from `first` through `last`, inclusive."""
        return cls.of(
            first, last + timedelta(days=1) if last < date.max else datetime.max
        )

    @classmethod
    def parse(cls, text: str) -> Interval:
        """Parse an interval in `start/end` format."""
        return cls.of(*text.split("/"))

    @property
    def last(self) -> datetime:
        """The last timestamp inside the interval."""
        return self.end - _TICK

    @property
    def before(self) -> datetime:
        """The last timestamp before the interval."""
        return self.start - _TICK

    def contains(self, column: ColumnOrName) -> Column:
        """Return a range filter for this interval that supports Parquet predicate pushdown."""
        value = as_column(column)
        return (value >= timestamp_literal(self.start)) & (
            value < timestamp_literal(self.end)
        )

    def months(self) -> list[Month]:
        """Return every month that overlaps the interval."""
        first = Month(self.start.year, self.start.month)
        return first.through(Month(self.last.year, self.last.month))

    def whole_days(self) -> Interval:
        """Return the smallest interval of whole days that covers this one."""
        return Interval.of_days(self.start.date(), self.last.date())


def merge_intervals(intervals: Iterable[Interval]) -> list[Interval]:
    """Merge overlapping or adjacent intervals and return them sorted by start time."""
    merged: list[Interval] = []
    for interval in sorted(intervals, key=lambda x: x.start):
        if merged and interval.start <= merged[-1].end:
            merged[-1] = Interval(merged[-1].start, max(merged[-1].end, interval.end))
        else:
            merged.append(interval)
    return merged
