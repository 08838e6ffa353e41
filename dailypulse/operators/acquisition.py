"""New users by acquisition source.

"New" is relative to a lookback: a ``(user_id, source)`` pair is new on the first day it is seen
within the ``lookback`` days before the run date, so a user quiet for longer is new again. The
minimum is taken per pair, never per user, so a user with two sources can be new twice. The
report window limits the first-seen dates, never the rows searched for the minimum.

For many run dates at once (history, backfills) the lookback minimum is rewritten as a gap
rule on the distinct days of each pair: a pair active on day ``c`` whose previous active day is
``gap`` days earlier is first seen at ``c`` by every run whose lookback starts after that
previous day. That turns "one lookback per run" into one pass over the pair-days and a bounded
expansion, with no loop over run dates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dailypulse.functions.dates import days_before, to_day, trailing_window
from dailypulse.functions.metrics import equals

FIRST_SEEN_COLUMNS = ["user_id", "source", "event_date"]
NEW_USER_COLUMNS = ["event_date", "new_users", "org_users", "ads_users"]


def _pairs(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """``(user_id, source, time)`` of both tables, rows without a user dropped."""
    cols = ["user_id", "source", "time"]
    return (
        feed.select(*cols)
        .unionByName(messages.select(*cols))
        .where(F.col("user_id").isNotNull())
    )


def first_seen_ever(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Earliest day of each ``(user_id, source)`` over the whole history of both tables.

    ``source`` is taken as stored; NULL is its own value. Partial aggregation of ``min`` runs
    before the shuffle, so a heavy account sends one row per map task.
    """
    return (
        _pairs(feed, messages)
        .groupBy("user_id", "source")
        .agg(F.min("time").alias("first_time"))
        .select("user_id", "source", to_day("first_time").alias("event_date"))
    )


def first_seen(
    feed: DataFrame, messages: DataFrame, as_of: dt.date, lookback: int = 30
) -> DataFrame:
    """Earliest day of each ``(user_id, source)`` within ``[as_of - lookback, as_of - 1]``."""
    return first_seen_ever(
        trailing_window(feed, as_of, lookback), trailing_window(messages, as_of, lookback)
    )


def count_new_users(first_days: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct new users per ``keys`` (which include ``event_date``), total and by source.

    ``first_days`` holds one row per new pair: ``keys``, ``user_id`` and ``source``. Sources
    other than exactly ``'organic'`` or ``'ads'`` count only in ``new_users``.
    """
    per_user = first_days.groupBy(*keys, "user_id").agg(
        F.bool_or(equals("source", "organic")).alias("organic"),
        F.bool_or(equals("source", "ads")).alias("ads"),
    )
    return per_user.groupBy(*keys).agg(
        F.count("*").alias("new_users"),
        F.count_if("organic").alias("org_users"),
        F.count_if("ads").alias("ads_users"),
    )


def new_users(
    feed: DataFrame,
    messages: DataFrame,
    as_of: dt.date,
    days: int = 8,
    lookback: int = 30,
) -> DataFrame:
    """New users per day of the last ``days`` days, judged within ``lookback``; by date.

    Days without new pairs are absent.
    """
    seen = first_seen(feed, messages, as_of, lookback).where(
        F.col("event_date").between(F.lit(days_before(as_of, days)), F.lit(days_before(as_of, 1)))
    )
    return count_new_users(seen, ["event_date"]).select(*NEW_USER_COLUMNS).orderBy("event_date")


def pair_days(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Distinct active days of each ``(user_id, source)`` with the gap to the previous one."""
    rows = _pairs(feed, messages).select("user_id", "source", to_day("time").alias("event_date"))
    return pair_days_from(rows)


def pair_days_from(rows: DataFrame) -> DataFrame:
    """``rows`` of ``(user_id, source, event_date)`` to distinct pair-days with their ``gap``.

    ``gap`` is the number of days since the pair's previous active day, NULL on its first day in
    the data. The window is partitioned by the pair and holds at most one row per calendar day, so
    a heavy account is no larger than any other pair after the distinct.
    """
    days = rows.select("user_id", "source", "event_date").distinct()
    w = Window.partitionBy("user_id", "source").orderBy("event_date")
    prev = F.lag("event_date").over(w)
    return days.withColumn("gap", F.datediff("event_date", prev))


def first_seen_from(rows: DataFrame) -> DataFrame:
    """Earliest day per ``(user_id, source)`` of ``(user_id, source, event_date)`` rows."""
    return rows.groupBy("user_id", "source").agg(F.min("event_date").alias("event_date"))


def is_new(lookback: int) -> Column:
    """A pair-day is new when the pair was not active in the ``lookback - 1`` days before."""
    return F.col("gap").isNull() | (F.col("gap") >= F.lit(lookback))


def new_users_rolling(feed: DataFrame, messages: DataFrame, lookback: int = 30) -> DataFrame:
    """For every day ``d``, the new users the run on ``d + 1`` reports for ``d``.

    A pair is new on ``d`` when it is active on ``d`` and on none of ``d - lookback + 1`` to
    ``d - 1``. Days before the data's first day count as empty.
    """
    new = pair_days(feed, messages).where(is_new(lookback))
    return count_new_users(new, ["event_date"]).select(*NEW_USER_COLUMNS)


def new_users_by_run(
    feed: DataFrame,
    messages: DataFrame,
    days: int = 8,
    lookback: int = 30,
    run_dates: DataFrame | None = None,
) -> DataFrame:
    """``new_users`` of many runs at once; see ``new_users_by_run_from``."""
    return new_users_by_run_from(pair_days(feed, messages), days, lookback, run_dates)


def new_users_by_run_from(
    pair_day_rows: DataFrame,
    days: int = 8,
    lookback: int = 30,
    run_dates: DataFrame | None = None,
) -> DataFrame:
    """``new_users`` of many runs at once: one row per ``(as_of, event_date)`` with new pairs.

    For the run on ``as_of`` the report days are ``as_of - days`` to ``as_of - 1`` and the
    lookback starts at ``as_of - lookback``. A pair-day ``c`` that is ``k`` days before the
    report date (``as_of = c + k + 1``) is first seen there when its previous active day falls
    before the lookback, that is when ``gap >= lookback - k``, and ``c`` lies inside the
    lookback (``k < lookback``). Each pair-day therefore expands to at most ``days`` runs.

    ``run_dates`` (one column ``as_of``) keeps only those runs; it is matched with a semi join.
    """
    k_max = min(days, lookback) - 1
    k_min = F.greatest(F.lit(0), F.lit(lookback) - F.coalesce(F.col("gap"), F.lit(lookback)))
    expanded = (
        pair_day_rows.where(k_min <= F.lit(k_max))
        .withColumn("k", F.explode(F.sequence(k_min, F.lit(k_max))))
        .withColumn("as_of", F.date_add("event_date", F.col("k") + 1))
    )
    if run_dates is not None:
        # Distinct run dates: at most one row per calendar day.
        runs = F.broadcast(run_dates.select("as_of").distinct())
        expanded = expanded.join(runs, "as_of", "left_semi")
    counts = count_new_users(expanded, ["as_of", "event_date"])
    return counts.select("as_of", *NEW_USER_COLUMNS)
