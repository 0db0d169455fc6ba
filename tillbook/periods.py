"""Business date ranges and the rules that resolve a job's date arguments."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_CHUNK_DAYS = 7
DEFAULT_LOOKBACK_DAYS = 7
ONE_DAY = timedelta(days=1)


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``first`` to ``last``; empty if ``first`` is after ``last``."""

    first: date
    last: date

    @classmethod
    def up_to(cls, start: date, end: date) -> Period:
        """Return the period from ``start`` (inclusive) to ``end`` (exclusive)."""
        return cls(start, end - ONE_DAY)

    @classmethod
    def before(cls, end: date, lookback_days: int) -> Period:
        """Return the period covering the ``lookback_days`` days before ``end``."""
        return cls.up_to(end - timedelta(days=lookback_days), end)

    @property
    def days(self) -> int:
        return max((self.last - self.first).days + 1, 0)

    def days_per_weekday(self) -> list[int]:
        """Count the occurrences of each weekday in the period, starting with Monday."""
        offsets = ((weekday - self.first.weekday()) % 7 for weekday in range(7))
        return [len(range(offset, self.days, 7)) for offset in offsets]

    def holds(self, date_col: Column | str) -> Column:
        """Return a predicate that ``date_col`` is in the period, suitable for pushdown."""
        return (F.col(date_col) if isinstance(date_col, str) else date_col).between(
            self.first, self.last
        )

    def each_day(self) -> Column:
        """Return an expression that explodes each row into one row per day of the period."""
        dates = F.sequence(F.lit(self.first), F.lit(self.last))
        return F.explode(F.slice(dates, 1, self.days))

    def chunks(self, days: int = DEFAULT_CHUNK_DAYS) -> list[Period]:
        """Split into chunks of ``days`` days (a week if 0 or less); the last may be shorter."""
        chunk_days = days if days > 0 else DEFAULT_CHUNK_DAYS
        starts = (
            self.first + timedelta(days=offset)
            for offset in range(0, self.days, chunk_days)
        )
        return [
            Period(start, min(start + timedelta(days=chunk_days - 1), self.last))
            for start in starts
        ]

    def __str__(self) -> str:
        return f"{self.first}..{self.last}"


@dataclass(frozen=True)
class PeriodRule:
    """A job's default date range, and whether its ``date_to`` argument is inclusive."""

    days_back: int = 1
    loads_today: bool = False
    includes_date_to: bool = False

    def default(self, today: date) -> Period:
        lookback = Period.before(today, self.days_back)
        return Period(lookback.first, today) if self.loads_today else lookback

    def resolve(
        self, today: date, date_from: str | None, date_to: str | None
    ) -> Period:
        """Parse two ISO dates into a period, or return the default if either is missing."""
        if not (date_from and date_to):
            return self.default(today)
        bounds = date.fromisoformat(date_from), date.fromisoformat(date_to)
        return Period(*bounds) if self.includes_date_to else Period.up_to(*bounds)
