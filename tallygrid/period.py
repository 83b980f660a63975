"""Reporting periods."""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import array, col, sequence

from tallygrid.functions.clock import date_literal
from tallygrid.functions.parsing import DAY_PATTERN


@dataclass(frozen=True)
class Period:
    """The days from ``start`` to ``end``, both included. A reversed period has no days."""

    start: date
    end: date

    def __post_init__(self) -> None:
        for bound in (self.start, self.end):
            if type(bound) is not date:
                raise ValueError(
                    f"Period bound {bound!r} is not a date; use Period.parse for text"
                )

    @classmethod
    def parse(cls, start: str, end: str) -> Period:
        """Read both bounds from text; anything but a real ``YYYY-MM-DD`` day is a ``ValueError``."""
        return cls(_parse_bound(start), _parse_bound(end))

    @property
    def day_count(self) -> int:
        return max((self.end - self.start).days + 1, 0)

    @property
    def first_day(self) -> Column:
        return date_literal(self.start)

    @property
    def last_day(self) -> Column:
        return date_literal(self.end)

    def dates(self) -> list[date]:
        return [self.start + timedelta(days=offset) for offset in range(self.day_count)]

    def days(self) -> Column:
        """The period's days as an array column."""
        if not self.day_count:
            # sequence() would count backwards.
            return array().cast("array<date>")
        return sequence(self.first_day, self.last_day)

    def contains(self, column: str) -> Column:
        """Whether the date column lies in the period; the test reaches the file scan."""
        return col(column).between(self.first_day, self.last_day)

    def with_lead_in(self, days: int) -> Period:
        """The same period starting ``days`` earlier, for measures that look back."""
        return Period(self.start - timedelta(days=days), self.end)


def merge_periods(periods: Iterable[Period]) -> list[Period]:
    """The fewest periods, in order, that hold exactly the days of the given ones."""
    spans: list[Period] = []
    for period in sorted(
        (period for period in periods if period.day_count),
        key=lambda period: period.start,
    ):
        if spans and (period.start - spans[-1].end).days <= 1:
            spans[-1] = Period(spans[-1].start, max(spans[-1].end, period.end))
        else:
            spans.append(period)
    return spans


def _parse_bound(text: str) -> date:
    if not isinstance(text, str) or not re.fullmatch(DAY_PATTERN, text):
        raise ValueError(f"Period bound {text!r} is not written as YYYY-MM-DD")
    try:
        return date.fromisoformat(text)
    except ValueError as error:
        raise ValueError(f"Period bound {text!r} is not a real date") from error


# The period that reports cover unless the caller names another.
JANUARY_2025 = Period(date(2025, 1, 1), date(2025, 1, 31))
