"""UTC date and date range helpers, independent of the session time zone."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

WINDOW_DAYS = 7


def parse_date(day: str | date) -> date:
    """Parse a date in strict yyyy-MM-dd format. Any other string raises ValueError."""
    if isinstance(day, date):
        return day
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2}", day):
        raise ValueError(f"{day!r} is not a date of the form yyyy-MM-dd")
    return date.fromisoformat(day)


def to_dt(day: str | date) -> str:
    """Format a date as yyyyMMdd, the `dt` format of the daily tables."""
    return parse_date(day).isoformat().replace("-", "")


def utc_midnight(day: str | date) -> Column:
    """Return a timestamp literal for the start of the UTC day."""
    return F.lit(datetime.combine(parse_date(day), time.min, timezone.utc))


def to_utc_date(ts_col: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return F.expr(
        f"date_from_unix_date(CAST(floor(unix_seconds({ts_col}) / 86400) AS INT))"
    )


def format_dt(day: str | Column) -> Column:
    """Format a date column as yyyyMMdd."""
    return F.date_format(day, "yyyyMMdd")


@dataclass(frozen=True)
class Days:
    """An inclusive range of UTC dates from `first` to `last`."""

    first: date
    last: date

    def __post_init__(self):
        if self.first > self.last:
            raise ValueError(
                f"the start date {self.first} is after the target date {self.last}"
            )

    @classmethod
    def between(cls, first: str | date, last: str | date) -> Days:
        return cls(parse_date(first), parse_date(last))

    @classmethod
    def only(cls, day: str | date) -> Days:
        return cls.between(day, day)

    @classmethod
    def ending(cls, target_date: str | date, num_days: int = WINDOW_DAYS) -> Days:
        """Return the lookback window of `num_days` days up to and including the target date."""
        last = parse_date(target_date)
        return cls(last - timedelta(days=num_days - 1), last)

    @property
    def end(self) -> date:
        """The exclusive end date, one day after `last`."""
        return self.last + timedelta(days=1)

    def dates(self) -> list[date]:
        return [
            self.first + timedelta(days=n) for n in range((self.end - self.first).days)
        ]

    def holds_instant(self, ts_col: str) -> Column:
        """Check whether a timestamp is in range. Plain comparisons allow predicate pushdown."""
        return (F.col(ts_col) >= utc_midnight(self.first)) & (
            F.col(ts_col) < utc_midnight(self.end)
        )

    def holds_dt(self) -> Column:
        """Check whether the string column `dt` is in range."""
        return F.col("dt").between(to_dt(self.first), to_dt(self.last))
