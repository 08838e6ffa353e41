"""Text formatting of report values, done in the JVM.

Percentages follow the rule of Python's ``{:.2%}``: the double ``100 * x`` is printed with two
decimals, correctly rounded from its exact binary value with exact ties to even (1/32 prints
``3.12%``). Spark's ``format_string('%.2f')`` rounds half-up from a shortest decimal string and
prints ``3.13%``; ``format_number`` with an explicit pattern uses ``java.text.DecimalFormat``,
which rounds half-even on the exact binary value, so it is used here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Printed in place of a value that is NULL (a missing comparison day or a zero base).
MISSING = "n/a"


def format_percent(x: str | Column) -> Column:
    """Fraction as a two-decimal percentage: 0.4701 -> ``47.01%``; NULL -> ``n/a``."""
    return _percent(x, "0.00")


def format_signed_percent(x: str | Column) -> Column:
    """As ``format_percent`` with the sign always shown: ``+2.31%``, ``-0.88%``."""
    return _percent(x, "+0.00;-0.00")


def format_count(x: str | Column) -> Column:
    """Plain base-10 integer with no separators; NULL -> ``n/a``."""
    return F.coalesce(_col(x).cast("long").cast("string"), F.lit(MISSING))


def format_day(d: str | Column) -> Column:
    """ISO ``yyyy-MM-dd``. ``format_string`` alone would print a date as its day number."""
    return F.date_format(_col(d), "yyyy-MM-dd")


def _percent(x: str | Column, pattern: str) -> Column:
    scaled = _col(x).cast("double") * F.lit(100.0)
    text = F.call_function("format_number", scaled, F.lit(pattern))
    return F.coalesce(F.concat(text, F.lit("%")), F.lit(MISSING))


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c
