"""Run dates and reporting periods. No job reads the system clock, so runs are reproducible."""

from dataclasses import dataclass
from datetime import date, timedelta


@dataclass(frozen=True)
class Period:
    """A date range from ``first`` to ``last``, inclusive."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"The period ends on {self.last}, before it starts on {self.first}"
            )

    @property
    def days(self) -> int:
        return (self.last - self.first).days + 1


# Defaults for interactive use. Scheduled runs pass their own dates.
RUN_DATE = date(2025, 7, 1)
REPORTING_START = date(2023, 1, 1)


def completed_days(run_date: date, start_date: date = REPORTING_START) -> Period:
    """Return the period from ``start_date`` through the day before ``run_date``."""
    return Period(start_date, run_date - timedelta(days=1))
