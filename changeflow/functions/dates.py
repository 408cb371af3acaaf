"""Date bounds for trailing-window reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def today_utc() -> dt.date:
    """Today's date in UTC, whatever the session time zone is."""
    return dt.datetime.now(dt.timezone.utc).date()


def as_of_column(as_of: dt.date | str | None) -> Column:
    """The report date as a date column; ``None`` means today's date in UTC,
    taken when the plan is built (the start of the run)."""
    if as_of is None:
        as_of = today_utc()
    return F.to_date(F.lit(str(as_of)))


def trailing_days_cutoff(as_of: dt.date | str | None, days: int) -> Column:
    """Inclusive lower bound of a window of ``days`` days before ``as_of``.

    The window has no upper bound, so it also keeps dates after ``as_of``; it
    spans ``days + 1`` calendar days up to and including ``as_of``.
    """
    return F.date_sub(as_of_column(as_of), days)
