"""The whole-app daily series, snapshots of the report date and their changes.

The daily frames joined here hold one row per calendar day (or per run and day), so each side
of a join is bounded by the number of days in the data, not by the number of events. They are
broadcast explicitly; the event scans and shuffles all happen before these joins.

Comparisons look up calendar dates, never positions: a range frame of exactly one day (or seven)
returns the value on that date or NULL, so a gap in the series yields NULL instead of the
nearest present day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dailypulse.functions.dates import as_date, days_before, trailing_window
from dailypulse.functions.metrics import equals, relative_change
from dailypulse.operators import acquisition, activity

APP_METRICS = [
    "likes",
    "views",
    "ctr",
    "dau_feed",
    "posts",
    "dau_mess",
    "count_mess",
    "users",
    "u_android",
    "u_ios",
    "new_users",
    "org_users",
    "ads_users",
]
APP_DAILY_COLUMNS = ["event_date", *APP_METRICS]
CHANGED_METRICS = ["users", "dau_feed", "dau_mess"]
CHANGE_COLUMNS = [f"{x}_{s}" for x in CHANGED_METRICS for s in ("dod", "wow")]
APP_SNAPSHOT_COLUMNS = ["report_date", *APP_METRICS, *CHANGE_COLUMNS]
FEED_SNAPSHOT_COLUMNS = ["report_date", "views", "likes", "dau", "ctr"]


def join_daily(frames: list[DataFrame], keys: list[str] | None = None) -> DataFrame:
    """Inner join of daily frames on their date key; a day missing from any frame is absent.

    Every frame after the first is broadcast: each holds one row per day (or per run and day).
    """
    keys = keys or ["event_date"]
    out = frames[0]
    for other in frames[1:]:
        out = out.join(F.broadcast(other), keys, "inner")
    return out


def app_daily(
    feed: DataFrame,
    messages: DataFrame,
    as_of: dt.date,
    days: int = 8,
    lookback: int = 30,
    ordered: bool = True,
) -> DataFrame:
    """Whole-app series of the last ``days`` days: one row per day present in all its parts.

    A day with no feed rows, no messages or no new users disappears from the whole series,
    with no zero-filling. The window is aggregated once for all users' figures and once for posts;
    only the search for first days reads the whole lookback, and three columns of it.
    """
    window = trailing_window(feed, as_of, days), trailing_window(messages, as_of, days)
    new = acquisition.new_users(feed, messages, as_of, days, lookback)
    out = join_daily([complete_days(*window), new]).select(*APP_DAILY_COLUMNS)
    return out.orderBy("event_date") if ordered else out


def complete_days(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """All figures but new users, of every day with rows of both products."""
    both = activity.daily_activity(feed, messages).where("feed_rows > 0 AND message_rows > 0")
    return join_daily([both, activity.posts_daily(feed)])


def all_days(feed: DataFrame, messages: DataFrame, lookback: int = 30) -> DataFrame:
    """All figures of every day with any row, new users as the next day's run counts them.

    ``complete`` days have rows of both products and a known user; only these can be reported.
    ``max_gap`` answers, for every run at once, whether the day shows new users there: the run
    whose report date is ``k`` days later shows it when ``max_gap >= lookback - k``.
    """
    new = acquisition.is_new(lookback)
    per_user = (
        acquisition.pair_days(feed, messages)
        .groupBy("event_date", "user_id")
        .agg(
            F.bool_or(new).alias("new"),
            F.bool_or(new & equals("source", "organic")).alias("organic"),
            F.bool_or(new & equals("source", "ads")).alias("ads"),
            F.max(F.coalesce("gap", F.lit(lookback))).alias("max_gap"),
        )
    )
    newness = per_user.groupBy("event_date").agg(
        F.count_if("new").alias("new_users"),
        F.count_if("organic").alias("org_users"),
        F.count_if("ads").alias("ads_users"),
        F.max("max_gap").alias("max_gap"),
    )
    complete = (F.col("feed_rows") > 0) & (F.col("message_rows") > 0) & (F.col("new_users") > 0)
    out = activity.daily_activity(feed, messages)
    for part in (activity.posts_daily(feed), newness):
        out = out.join(F.broadcast(part), "event_date", "left")
    return out.withColumn("complete", F.coalesce(complete, F.lit(False)))


def app_daily_history(feed: DataFrame, messages: DataFrame, lookback: int = 30) -> DataFrame:
    """For every day ``d``, the ``d`` row of ``app_daily`` under ``as_of = d + 1``."""
    full = all_days(feed, messages, lookback).where("complete")
    return full.select(*APP_DAILY_COLUMNS).orderBy("event_date")


def app_daily_runs(
    feed: DataFrame,
    messages: DataFrame,
    days: int = 8,
    lookback: int = 30,
    run_dates: DataFrame | None = None,
) -> DataFrame:
    """``app_daily`` of many runs at once: ``as_of`` plus the app-daily columns.

    New-user counts depend on the run (each has its own lookback); the other metrics of a day do
    not, so they are computed once and joined to every run that shows the day.
    """
    new = acquisition.new_users_by_run(feed, messages, days, lookback, run_dates)
    daily = complete_days(feed, messages)
    return new.join(F.broadcast(daily), "event_date", "inner").select("as_of", *APP_DAILY_COLUMNS)


def _at_offset(x: str, offset: int, parts: list[str]) -> Column:
    """``x`` on the calendar date ``offset`` days earlier in the same partition, else NULL."""
    w = Window.partitionBy(*parts).orderBy(F.unix_date("event_date"))
    return F.max(x).over(w.rangeBetween(-offset, -offset))


def with_changes(daily: DataFrame, metrics: list[str], parts: list[str] | None = None) -> DataFrame:
    """Add ``x_dod`` and ``x_wow`` for each metric: change against 1 and 7 calendar days before.

    ``parts`` separates independent series (one per run date); without it the frame is one
    series of at most one row per day.
    """
    parts = parts or []
    out = daily
    for x in metrics:
        out = out.withColumn(f"{x}_dod", relative_change(x, _at_offset(x, 1, parts)))
        out = out.withColumn(f"{x}_wow", relative_change(x, _at_offset(x, 7, parts)))
    return out


def snapshots_from_runs(daily_runs: DataFrame) -> DataFrame:
    """One snapshot per run: its report date's row with changes looked up in the same run."""
    changed = with_changes(daily_runs, CHANGED_METRICS, ["as_of"])
    return changed.where(F.col("event_date") == F.date_sub("as_of", 1)).select(
        "as_of", F.col("event_date").alias("report_date"), *APP_METRICS, *CHANGE_COLUMNS
    )


def app_snapshot(daily: DataFrame, as_of: dt.date) -> DataFrame:
    """The report date's row of one run's ``app_daily`` with its changes; empty if absent."""
    runs = daily.withColumn("as_of", F.lit(as_date(as_of)))
    return snapshots_from_runs(runs).select(*APP_SNAPSHOT_COLUMNS)


def app_snapshot_history(
    feed: DataFrame, messages: DataFrame, days: int = 8, lookback: int = 30
) -> DataFrame:
    """``app_snapshot`` for every report date of the data, each under its own run's rules.

    Whether comparison day ``c = d - k`` is in the run on ``d + 1`` depends on that run's
    lookback: ``c`` needs a pair first seen there, i.e. a pair-day at ``c`` whose gap to its
    previous day is at least ``lookback - k``. Each day's largest gap answers that for every run
    in one pass, and the comparisons are range-window lookups over the one-row-per-day series.
    """
    full = all_days(feed, messages, lookback).where("feed_rows > 0 AND message_rows > 0")
    w = Window.orderBy(F.unix_date("event_date"))
    out = full
    for k, suffix in ((1, "dod"), (7, "wow")):
        shown = (k <= days - 1) and (k < lookback)
        in_run = F.col("max_gap") >= F.lit(lookback - k)
        for x in CHANGED_METRICS:
            prev = F.max(F.when(in_run, F.col(x))).over(w.rangeBetween(-k, -k))
            change = relative_change(x, prev) if shown else F.lit(None).cast("double")
            out = out.withColumn(f"{x}_{suffix}", change)
    return out.where("complete").select(
        F.col("event_date").alias("report_date"), *APP_METRICS, *CHANGE_COLUMNS
    )


def feed_snapshot(kpis: DataFrame, as_of: dt.date) -> DataFrame:
    """The report date's feed values from one run's ``feed_kpis``; empty if the day is absent."""
    d = days_before(as_of, 1)
    return kpis.where(F.col("event_date") == F.lit(d)).select(
        F.col("event_date").alias("report_date"), "views", "likes", "dau", "ctr"
    )


def active_users_changes(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Changes of total, feed and messenger active users for every day with any row.

    Unlike the app snapshot, a day lacking new users keeps its comparisons: each metric comes
    from its own daily series and is NULL only where that series has no row.
    """
    daily = activity.daily_activity(feed, messages).select(
        "event_date",
        "users",
        F.when(F.col("feed_rows") > 0, F.col("dau_feed")).alias("dau_feed"),
        F.when(F.col("message_rows") > 0, F.col("dau_mess")).alias("dau_mess"),
    )
    return with_changes(daily, CHANGED_METRICS).select(
        "event_date", *CHANGED_METRICS, *CHANGE_COLUMNS
    )
