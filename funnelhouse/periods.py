"""Date range utilities."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default as-of date for the predefined queries. Jobs never read the system clock.
DEFAULT_RUN_DATE = date(2025, 3, 31)

# Reports exclude dates before this one.
REPORTING_START = date(2025, 1, 1)


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``first`` to ``last``."""

    first: date
    last: date

    @classmethod
    def ending(cls, last: date, days: int) -> Period:
        """Return the period of ``days`` days ending on ``last``."""
        return cls(last - timedelta(days=days - 1), last)

    @classmethod
    def month_before(cls, day: date) -> Period:
        """Return the calendar month before the one containing ``day``."""
        last = day.replace(day=1) - timedelta(days=1)
        return cls(last.replace(day=1), last)

    def extended_back(self, days: int) -> Period:
        return Period(self.first - timedelta(days=days), self.last)

    def split(self, days: int) -> list[Period]:
        """Split into consecutive periods of ``days`` days each; the last may be shorter."""
        return [
            Period(first, min(first + timedelta(days=days - 1), self.last))
            for first in list(self)[::days]
        ]

    def contains(self, column: str) -> Column:
        return F.col(column).between(self.first, self.last)

    def contains_instant(self, column: str) -> Column:
        """Test whether a timestamp's UTC date is in the period, as a range filter that can be pushed down to Parquet."""
        start = datetime.combine(self.first, time.min, UTC)
        return (F.col(column) >= start) & (
            F.col(column) < start + timedelta(days=len(self))
        )

    def __len__(self) -> int:
        return max((self.last - self.first).days + 1, 0)

    def __iter__(self) -> Iterator[date]:
        return (self.first + timedelta(days=offset) for offset in range(len(self)))
