"""Report number formats agree with Python's percent formatting on the exact binary value."""

from __future__ import annotations

import datetime as dt

import numpy as np

from dailypulse.functions.formatting import (
    format_count,
    format_day,
    format_percent,
    format_signed_percent,
)


def test_percentages_match_python_on_many_ratios(spark):
    rng = np.random.default_rng(7)
    likes = rng.integers(0, 5000, 4000)
    views = rng.integers(1, 5000, 4000)
    ratios = [float(a) / float(b) for a, b in zip(likes, views)]
    # Exact ties, values above 100%, tiny and negative changes, and a zero.
    ratios += [1 / 32, 3 / 32, 0.03125, 0.125 / 100, 12.5, 10.0, -0.5, -1 / 3, 1e-7, -1e-7, 0.0]
    df = spark.createDataFrame([(r,) for r in ratios], "x double")
    rows = df.select(
        "x", format_percent("x").alias("p"), format_signed_percent("x").alias("s")
    ).collect()
    for r in rows:
        assert r.p == f"{r.x:.2%}", r.x
        expected = f"{r.x:+.2%}"
        # A value that rounds to zero may carry either sign.
        if expected in ("-0.00%", "+0.00%"):
            assert r.s in ("-0.00%", "+0.00%"), r.x
        else:
            assert r.s == expected, r.x


def test_nulls_counts_and_dates(spark):
    df = spark.createDataFrame(
        [(None, None, dt.date(2026, 5, 31)), (0.5, 1234567, dt.date(2026, 1, 2))],
        "x double, n long, d date",
    )
    rows = df.select(
        format_percent("x").alias("p"),
        format_signed_percent("x").alias("s"),
        format_count("n").alias("c"),
        format_day("d").alias("d"),
    ).collect()
    assert tuple(rows[0]) == ("n/a", "n/a", "n/a", "2026-05-31")
    assert tuple(rows[1]) == ("50.00%", "+50.00%", "1234567", "2026-01-02")
