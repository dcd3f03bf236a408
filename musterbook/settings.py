"""Parameters shared by all jobs: the reporting period and the as-of time for the source data."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date, datetime, timedelta

# Request detail statuses that count as approved. An exact match is required.
APPROVED_STATUSES = ("FINALIZED", "APPROVED", "CONFIRMED")

# The earliest reporting date.
REPORTING_START = date(2026, 1, 1)

PLANNING_DAYS = 28


@dataclass(frozen=True)
class Period:
    """An inclusive date range from `start` to `end`. Empty if `start` is after `end`."""

    start: date
    end: date

    @property
    def days(self) -> int:
        return max((self.end - self.start).days + 1, 0)


@dataclass(frozen=True)
class Run:
    """The reporting period and the wall-clock `time` as of which soft deletes are evaluated.

    Jobs never read the system clock, so runs are reproducible.
    """

    period: Period
    time: datetime
    approved_statuses: tuple[str, ...] = APPROVED_STATUSES

    def __post_init__(self) -> None:
        if self.time.tzinfo is not None:
            raise ValueError(
                "the run time must have no zone, like the timestamps it is compared with"
            )

    @classmethod
    def at(cls, time: datetime, start: date = REPORTING_START) -> Run:
        """Create a daily run covering every complete day, from `start` through the day before `time`."""
        return cls(Period(start, time.date() - timedelta(days=1)), time)

    @property
    def day(self) -> date:
        return self.time.date()

    def over(self, start: date, end: date) -> Run:
        """Return a copy of this run covering `start` through `end`."""
        return replace(self, period=Period(start, end))

    def since(self, start: date) -> Run:
        """Return a copy of this run that excludes dates before `start`."""
        return self.over(max(start, self.period.start), self.period.end)

    def earlier(self, days: int) -> Run:
        """Return a copy of this run with the run time and period end moved back by `days` days."""
        offset = timedelta(days=days)
        return replace(
            self,
            period=Period(self.period.start, self.period.end - offset),
            time=self.time - offset,
        )

    def ahead(self, days: int = PLANNING_DAYS) -> Run:
        """Return a copy of this run covering `days` days, starting on the run day."""
        return self.over(self.day, self.day + timedelta(days=days - 1))


# The default run for all jobs: the Q1 2026 close.
DEFAULT_RUN = Run.at(datetime(2026, 4, 1, 12))
