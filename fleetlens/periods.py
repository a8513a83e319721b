"""Date ranges and timestamp helpers for job parameters and results."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

ONE_DAY = timedelta(days=1)
_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


@dataclass(frozen=True)
class DayRange:
    """An inclusive date range from ``first`` to ``last``."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(f"The period from {self.first} to {self.last} is reversed")

    @classmethod
    def before(cls, run_date: date, days: int) -> DayRange:
        """Return the ``days`` days before ``run_date``, a lookback window reprocessed for late-arriving data."""
        return cls(run_date - days * ONE_DAY, run_date - ONE_DAY)

    @classmethod
    def month_of(cls, day: date) -> DayRange:
        first = day.replace(day=1)
        return cls(first, (first + 31 * ONE_DAY).replace(day=1) - ONE_DAY)

    @classmethod
    def last_week(cls, run_date: date) -> DayRange:
        """Return the last complete week, Monday to Sunday."""
        return cls.before(run_date - run_date.weekday() * ONE_DAY, 7)

    @classmethod
    def last_half_month(cls, run_date: date) -> DayRange:
        """Return the last complete half-month: the 1st to the 15th, or the 16th to month end."""
        last = run_date.replace(day=16 if run_date.day > 15 else 1) - ONE_DAY
        return cls(last.replace(day=16 if last.day > 15 else 1), last)

    def __iter__(self) -> Iterator[date]:
        return (
            self.first + offset * ONE_DAY
            for offset in range((self.last - self.first).days + 1)
        )

    def holds(self, day: Column) -> Column:
        """Build a range predicate for a date column. ``ALL_DAYS`` also matches null dates."""
        return F.lit(True) if self == ALL_DAYS else day.between(*self._bounds())

    def holds_local(
        self,
        local_time: Column,
        day_start_hour: int = 0,
        lookback: timedelta = timedelta(0),
    ) -> Column:
        """Build a range predicate for a local timestamp, with days starting at ``day_start_hour``.

        ``lookback`` moves the start earlier. The column is compared directly so that Spark can skip files.
        """
        if self == ALL_DAYS:
            return F.lit(True)
        start, stop = (
            datetime.combine(day, time(day_start_hour))
            for day in (self.first, self.last + ONE_DAY)
        )
        lower, upper = (
            F.lit(bound.isoformat()).cast("timestamp_ntz")
            for bound in (start - lookback, stop)
        )
        return (local_time >= lower) & (local_time < upper)

    def clip(self, first: Column, last: Column) -> tuple[Column, Column]:
        """Clip a date interval to this range. If they do not overlap, the returned start is after the end."""
        lower, upper = self._bounds()
        return F.greatest(first, lower), F.least(last, upper)

    def _bounds(self) -> list[Column]:
        # PySpark cannot create a literal from a date as early as ``date.min``.
        return [F.lit(day.isoformat()).cast("date") for day in (self.first, self.last)]


ALL_DAYS = DayRange(date.min, date.max)


def any_utc_date_range(
    days: Iterable[date], condition: Callable[[datetime, datetime], Column]
) -> Column:
    """Return whether ``condition(start, stop)`` is true for any run of consecutive UTC dates in ``days``."""

    def any_of(conditions: list[Column]) -> Column:
        # Split in half to keep the expression tree shallow.
        mid = len(conditions) // 2
        return (
            any_of(conditions[:mid]) | any_of(conditions[mid:])
            if mid
            else conditions[0]
        )

    day_starts = sorted({datetime.combine(day, time(), UTC) for day in days})
    runs = (
        list(run)
        for _, run in groupby(
            enumerate(day_starts), lambda item: item[1].toordinal() - item[0]
        )
    )
    return any_of(
        [condition(run[0][1], run[-1][1] + ONE_DAY) for run in runs] or [F.lit(False)]
    )


def within_utc_dates(timestamp: Column, days: Iterable[date]) -> Column:
    """Build a predicate for timestamps on the given UTC dates that lets Spark skip files for other dates."""
    return any_utc_date_range(
        days, lambda start, stop: (timestamp >= start) & (timestamp < stop)
    )


def from_epoch_micros(micros: int | None) -> datetime | None:
    """Convert epoch microseconds to a UTC datetime. Collecting a timestamp directly gives naive system-local time."""
    return None if micros is None else _EPOCH + timedelta(microseconds=micros)


def to_epoch_micros(timestamp: datetime) -> int:
    return (timestamp - _EPOCH) // timedelta(microseconds=1)
