"""Arithmetic on daily metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """``numerator / denominator`` as a double, NULL when the denominator is 0 or NULL.

    ``try_divide`` keeps the result independent of ANSI mode: plain ``/`` raises on a zero
    divisor when ANSI is on.
    """
    return F.try_divide(_col(numerator).cast("double"), _col(denominator))


def relative_change(current: str | Column, previous: str | Column) -> Column:
    """Signed fractional change ``(current - previous) / previous``; 0.5 means +50%.

    NULL when either side is NULL or ``previous`` is 0.
    """
    cur, prev = _col(current), _col(previous)
    return F.try_divide((cur - prev).cast("double"), prev)


def equals(col: str | Column, value: str) -> Column:
    """Exact, case- and space-sensitive match on a category column. NULL never matches."""
    return _col(col) == F.lit(value)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c
