"""Late arrivals: what the scheduled morning run saw, and how later rows restated it.

A row of day ``d`` is on time when its ``ingested_at`` is before ``d + 1`` at 11:00, the daily
run time, on the same clock as ``time``. Everything here is one scan and one aggregation keyed by
day, with the on-time test folded into the aggregates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dailypulse.functions.dates import as_date, run_time, to_day
from dailypulse.functions.metrics import equals
from dailypulse.operators import activity, compare


def on_time() -> Column:
    """The row reached the table before the run that reports its day."""
    return F.col("ingested_at") < run_time(F.date_add(to_day("time"), 1))


def arrived_by(as_of: dt.date) -> Column:
    """The row reached the table before the run on ``as_of`` (11:00 that day)."""
    return F.col("ingested_at") < run_time(as_date(as_of))


def feed_daily_as_reported(feed: DataFrame) -> DataFrame:
    """Feed daily metrics over the rows each day's morning run had, one row per such day."""
    return activity.feed_daily_history(feed.where(on_time()))


def _per_user_day(df: DataFrame, counts: dict[str, Column]) -> DataFrame:
    """First step of a restatement: per ``(day, user)`` the row counts and an on-time flag.

    Grouping by user here turns the two distinct counts (on-time and final) into plain counts
    in the second step; the NULL user group carries the rows without a user.
    """
    aggs = [F.count_if(c).alias(n) for n, c in counts.items()]
    return df.groupBy(to_day("time").alias("event_date"), "user_id").agg(
        *aggs, F.bool_or(on_time()).alias("seen_on_time"), F.count_if(~on_time()).alias("late")
    )


def feed_restatement(feed: DataFrame) -> DataFrame:
    """Per day: views, likes and DAU as reported by the morning run and as final, late rows."""
    on = on_time()
    per_user = _per_user_day(
        feed,
        {
            "v_rep": equals("action", "view") & on,
            "v_all": equals("action", "view"),
            "l_rep": equals("action", "like") & on,
            "l_all": equals("action", "like"),
        },
    )
    known = F.col("user_id").isNotNull()
    return per_user.groupBy("event_date").agg(
        F.sum("v_rep").alias("views_reported"),
        F.sum("v_all").alias("views_final"),
        F.sum("l_rep").alias("likes_reported"),
        F.sum("l_all").alias("likes_final"),
        F.count_if(known & F.col("seen_on_time")).alias("dau_reported"),
        F.count("user_id").alias("dau_final"),
        F.sum("late").alias("late_rows"),
    )


def messenger_restatement(messages: DataFrame) -> DataFrame:
    """Per day: senders and messages as reported by the morning run and as final, late rows."""
    known_row = F.col("user_id").isNotNull()
    per_user = _per_user_day(
        messages, {"c_rep": known_row & on_time(), "c_all": known_row}
    )
    known = F.col("user_id").isNotNull()
    return per_user.groupBy("event_date").agg(
        F.count_if(known & F.col("seen_on_time")).alias("dau_reported"),
        F.count("user_id").alias("dau_final"),
        F.sum("c_rep").alias("count_reported"),
        F.sum("c_all").alias("count_final"),
        F.sum("late").alias("late_rows"),
    )


def app_snapshot_as_reported(
    feed: DataFrame,
    messages: DataFrame,
    as_of: dt.date,
    days: int = 8,
    lookback: int = 30,
) -> DataFrame:
    """The app snapshot for ``as_of`` over only the rows that had arrived by its run time."""
    cutoff = arrived_by(as_of)
    daily = compare.app_daily(
        feed.where(cutoff), messages.where(cutoff), as_of, days, lookback
    )
    return compare.app_snapshot(daily, as_of)
