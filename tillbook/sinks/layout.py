"""Key and partitioning specifications for target tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.periods import Period


@dataclass(frozen=True)
class CalendarPartitioning:
    """One partition per day, week, month or year of a date or timestamp column."""

    column: str
    unit: Literal["day", "week", "month", "year"]

    def __post_init__(self) -> None:
        if self.unit not in ("day", "week", "month", "year"):
            raise ValueError(f"a table can't be cut by {self.unit!r}")

    def __str__(self) -> str:
        return f"{self.unit} of {self.column}"

    def day(self) -> Column:
        return F.col(self.column).cast("date")

    def partition(self) -> Column:
        return self.day() if self.unit == "day" else F.trunc(self.day(), self.unit)

    def overlaps(self, partition: str, period: Period) -> bool:
        """Return whether the partition, identified by its start date, overlaps ``period``."""
        return (
            self._first_day(period.first).isoformat()
            <= partition
            <= period.last.isoformat()
        )

    def _first_day(self, day: date) -> date:
        return {
            "day": day,
            "week": day - timedelta(days=day.weekday()),
            "month": day.replace(day=1),
            "year": day.replace(month=1, day=1),
        }[self.unit]


@dataclass(frozen=True)
class IdRangePartitioning:
    """Range partitioning on an increasing ID, which keeps recent rows in few partitions.

    Range numbers are taken modulo ``count``, which bounds the number of partitions for any IDs.
    """

    column: str
    width: int = 10_000_000
    count: int = 1024

    def __str__(self) -> str:
        return f"{self.count} ranges of {self.width} in {self.column}"

    def partition(self) -> Column:
        return F.expr(f"pmod({self.column} DIV {self.width}, {self.count})")


@dataclass(frozen=True)
class TableSpec:
    """Specification of a target table. Key parts are column names or SQL expressions.

    ``rebalance`` shuffles rows into evenly sized files. It can be disabled for bulk loads where
    each task already writes to few partitions.

    When keys can move between partitions, ``locator`` is a SQL expression over the key that is used
    to index their partitions. The more keys share a value, the smaller the index; null marks a key
    that never moves.
    """

    name: str
    key: Sequence[str] = ()
    partitioning: CalendarPartitioning | IdRangePartitioning | None = None
    rebalance: bool = True
    locator: str | None = None

    @property
    def keys_can_move(self) -> bool:
        """Whether an update can move a key's row to another partition."""
        return (
            bool(self.key and self.partitioning)
            and self.partitioning.column not in self.key
        )

    def arrange(self, df: DataFrame) -> DataFrame:
        """Range-partition ``df`` by the key, with the table's partition column first.

        Grouping by the key or a superset of it then needs no further shuffle. Neither does writing,
        since each task holds an even share of the rows and spans few table partitions.
        """
        if self.partitioning is None or self.partitioning.column not in self.key:
            raise ValueError(f"{self.name} is not cut by a part of its key")
        partition_column = self.partitioning.column
        other_keys = (F.expr(part) for part in self.key if part != partition_column)
        return df.repartitionByRange(partition_column, *other_keys)

    def located(self) -> Column:
        return F.expr(self.locator or f"xxhash64({', '.join(self.key)})").alias(
            "locator"
        )

    def partition(self) -> Column:
        """Return an expression for each row's partition name."""
        if self.partitioning is None:
            return F.lit("all")
        return F.coalesce(
            self.partitioning.partition().cast("string"), F.lit("unknown")
        )
