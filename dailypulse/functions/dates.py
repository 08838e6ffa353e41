"""Calendar helpers.

Every event table carries ``time`` as ``timestamp_ntz``: a wall-clock value with no zone. A row's
day is the calendar date of that value as stored, so nothing here depends on the session time
zone. A run date ``as_of`` is the day a report runs; it reports on ``as_of - 1``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Hour of the scheduled daily run, on the same clock as ``time`` and ``ingested_at``.
RUN_HOUR = 11


def to_day(col: str | Column = "time") -> Column:
    """Calendar date of a wall-clock timestamp."""
    return F.to_date(col)


def as_date(value: dt.date | str) -> dt.date:
    """Accept a ``date`` or an ISO ``yyyy-MM-dd`` string."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def days_before(as_of: dt.date, n: int) -> dt.date:
    """The run date minus ``n`` days."""
    return as_date(as_of) - dt.timedelta(days=n)


def midnight(day: dt.date | Column) -> Column:
    """Start of a calendar day as ``timestamp_ntz``; folds to a literal for a Python date."""
    value = F.lit(day) if isinstance(day, dt.date) else day
    return value.cast("timestamp_ntz")


def run_time(day: dt.date | Column) -> Column:
    """The scheduled run time on a given date: that day at 11:00 on the events' clock."""
    return midnight(day) + F.make_dt_interval(hours=F.lit(RUN_HOUR))


def time_between(start: dt.date, end_exclusive: dt.date, col: str = "time") -> Column:
    """``start <= time < end_exclusive`` on the raw timestamp.

    Written on the stored column, not on ``to_date(time)``, so the bounds reach the Parquet
    scan as pushed filters and row groups outside the range can be skipped.
    """
    return (F.col(col) >= midnight(start)) & (F.col(col) < midnight(end_exclusive))


def in_stretches(
    df: DataFrame, stretches: list[tuple[dt.date, dt.date]], col: str = "time"
) -> DataFrame:
    """Rows whose day lies in any of the stretches ``[start, end_exclusive)``.

    When the input is laid out by an ``event_date`` partition column, the same bounds are put on
    it as well, so whole partitions outside the range are never listed or opened.
    """
    wanted = F.lit(False)
    for start, end_exclusive in stretches:
        inside = time_between(start, end_exclusive, col)
        if "event_date" in df.columns:
            day = F.col("event_date")
            inside = inside & (day >= F.lit(start)) & (day < F.lit(end_exclusive))
        wanted = inside if len(stretches) == 1 else wanted | inside
    return df.where(wanted)


def trailing_window(df: DataFrame, as_of: dt.date, days: int, col: str = "time") -> DataFrame:
    """Rows whose day lies in ``[as_of - days, as_of - 1]``: the last ``days`` complete days."""
    return in_stretches(df, [(days_before(as_of, days), as_date(as_of))], col)
