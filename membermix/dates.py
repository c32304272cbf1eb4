"""Date parsing and business-day ranges."""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, timedelta
from typing import Self

# Hyphen-separated year, month and day; zero-padding the month and day is optional.
DAY_PATTERN = "([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})"

# The dashboard's default range covers today and this many preceding days.
DEFAULT_LOOKBACK_DAYS = 7

ONE_DAY = timedelta(days=1)


def parse_day(value: date | str | None, name: str = "date") -> date:
    """Return `value` as a date, raising ValueError if it is missing or malformed."""
    if isinstance(value, date):
        return date(value.year, value.month, value.day)
    if value is None or value == "":
        raise ValueError(f"{name} is required")
    error_message = f"{name} must be a real date written YYYY-MM-DD, not {value!r}"
    date_match = re.fullmatch(DAY_PATTERN, value)
    if not date_match:
        raise ValueError(error_message)
    try:
        return date(*map(int, date_match.groups()))
    except ValueError:
        raise ValueError(error_message) from None


@dataclass(frozen=True)
class DayRange:
    """An inclusive range of business days from `first` to `last`. A reversed range is empty.

    ``date.min`` and ``date.max`` represent an unbounded start and end.
    """

    first: date
    last: date

    @classmethod
    def through(cls, first: date | str | None, last: date | str | None) -> Self:
        """Create a range that includes both endpoints."""
        return cls(parse_day(first, "date_from"), parse_day(last, "date_to"))

    @classmethod
    def until(cls, first: date | str, end: date | str) -> Self:
        """Create a range from `first` (inclusive) to `end` (exclusive)."""
        return cls(parse_day(first, "date_from"), parse_day(end, "date_to") - ONE_DAY)

    @classmethod
    def before(cls, end: date) -> Self:
        """Create a range of all days before `end`."""
        return cls(date.min, end - ONE_DAY)

    @classmethod
    def since(cls, first: date) -> Self:
        """Create a range of all days on or after `first`."""
        return cls(first, date.max)

    @classmethod
    def recent(
        cls,
        today: date | str,
        first: date | str | None = None,
        last: date | str | None = None,
    ) -> Self:
        """Create the dashboard's range. `first` defaults to a week ago and `last` to today."""
        today = parse_day(today, "today")
        return cls.through(
            first or today - timedelta(days=DEFAULT_LOOKBACK_DAYS), last or today
        )

    @classmethod
    def runs(cls, days: Iterable[date]) -> list[Self]:
        """Merge `days` into the fewest contiguous ranges, sorted by date."""
        days_by_ordinal = {day.toordinal(): day for day in days}
        start_days = sorted(
            day
            for ordinal, day in days_by_ordinal.items()
            if ordinal - 1 not in days_by_ordinal
        )
        end_days = sorted(
            day
            for ordinal, day in days_by_ordinal.items()
            if ordinal + 1 not in days_by_ordinal
        )
        return list(map(cls, start_days, end_days))

    def with_day_before(self) -> Self:
        """Return the range extended to start one day earlier, unless its start is unbounded."""
        return (
            self
            if self.first == date.min
            else type(self)(self.first - ONE_DAY, self.last)
        )

    @property
    def end(self) -> date:
        """The exclusive end date: the first day after the range."""
        return self.last + ONE_DAY

    @property
    def day_count(self) -> int:
        """The number of calendar days in the range, at least 1 to avoid division by zero."""
        return max(1, (self.last - self.first).days + 1)


# A single range or a list of non-overlapping ranges.
DayRanges = DayRange | list[DayRange]


def to_day_ranges(days: DayRanges) -> list[DayRange]:
    return [days] if isinstance(days, DayRange) else days
