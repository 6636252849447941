"""Run parameters shared by every report."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from playpulse.functions.dates import today_utc

# First day of the reporting range by default.
DEFAULT_START = dt.date(2023, 8, 10)

# Cohort horizons in days; D1 is the first-play day itself.
COHORT_HORIZONS = (1, 7, 30, 60, 90)


@dataclass(frozen=True)
class ReportRange:
    """Inclusive UTC date range of a run. The end defaults to the run date."""

    start: dt.date = DEFAULT_START
    end: dt.date = field(default_factory=today_utc)

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(f"range ends ({self.end}) before it starts ({self.start})")

    @classmethod
    def of(cls, start: dt.date | str | None = None, end: dt.date | str | None = None) -> "ReportRange":
        def as_date(v):
            return dt.date.fromisoformat(v) if isinstance(v, str) else v

        return cls(as_date(start) or DEFAULT_START, as_date(end) or today_utc())
