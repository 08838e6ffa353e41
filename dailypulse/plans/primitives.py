"""Runnable building blocks: each step the reports are made of, as a query over the tables.

Each function takes ``(spark, data_dir)`` and applies one step (a window filter, a conditional
count, a day-over-day lookup, a text format) to the whole event tables, so the steps can be
checked and timed one by one. The run date is ``catalog.run_date``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailypulse.functions.dates import days_before, to_day, trailing_window
from dailypulse.functions.formatting import format_percent, format_signed_percent
from dailypulse.functions.metrics import equals, ratio, relative_change
from dailypulse.operators import acquisition, activity, arrivals, compare, reports
from dailypulse.plans.catalog import APP_DAYS, FEED_DAYS, LOOKBACK, run_date
from dailypulse.sources import sql as sql_source
from dailypulse.sources.tables import EventTables


def _ev(spark: SparkSession, data_dir: str) -> EventTables:
    return EventTables.load(spark, data_dir)


def project_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows projected to ``(event_date, user_id, os)``, repeats kept."""
    feed = _ev(spark, data_dir).feed
    return feed.select(to_day("time").alias("event_date"), "user_id", "os")


def trailing_window_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows of the last seven complete days before the run date."""
    feed = _ev(spark, data_dir).feed
    return trailing_window(feed, run_date(spark), FEED_DAYS).select(*feed.columns)


def category_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows whose action is exactly ``'like'``."""
    feed = _ev(spark, data_dir).feed
    return feed.where(equals("action", "like"))


# Feed KPIs written with aggregate aliases reused in the same select list.
ALIAS_REUSE_SPARK_SQL = """
SELECT to_date(time) AS event_date,
       count_if(action = 'like') AS likes,
       count_if(action = 'view') AS views,
       try_divide(CAST(likes AS DOUBLE), views) AS ctr
FROM feed_actions
GROUP BY to_date(time)
"""

# Active users by platform: a subquery marks each user's platforms of a day, then users are counted.
DERIVED_TABLE_SPARK_SQL = """
SELECT event_date,
       count(user_id) AS users,
       count_if(on_android AND user_id IS NOT NULL) AS u_android,
       count_if(on_ios AND user_id IS NOT NULL) AS u_ios
FROM (
  SELECT to_date(time) AS event_date,
         user_id,
         bool_or(os = 'Android') AS on_android,
         bool_or(os = 'iOS') AS on_ios
  FROM (TABLE activity)
  WHERE time >= CAST(date_sub(:as_of, 8) AS TIMESTAMP_NTZ) AND time < CAST(:as_of AS TIMESTAMP_NTZ)
  GROUP BY ALL
) AS user_days
GROUP BY event_date
"""


def alias_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = _ev(spark, data_dir).feed
    return sql_source.run_sql(spark, ALIAS_REUSE_SPARK_SQL, {"feed_actions": feed})


def derived_table(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = _ev(spark, data_dir)
    columns = ["time", "user_id", "os"]
    both = ev.feed.select(*columns).union(ev.messages.select(*columns))
    return sql_source.run_sql(spark, DERIVED_TABLE_SPARK_SQL, {"activity": both}, run_date(spark))


def having_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-seen pairs per day, the day range applied after grouping, never before."""
    ev = _ev(spark, data_dir)
    as_of = run_date(spark)
    seen = acquisition.first_seen(ev.feed, ev.messages, as_of, LOOKBACK)
    per_day = seen.groupBy("event_date").agg(F.count("*").alias("pairs"))
    lo, hi = days_before(as_of, APP_DAYS), days_before(as_of, 1)
    return per_day.where(F.col("event_date").between(F.lit(lo), F.lit(hi)))


def metric_at_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active users on the report date, looked up by calendar date."""
    ev = _ev(spark, data_dir)
    d = days_before(run_date(spark), 1)
    history = activity.app_active_users_history(ev.feed, ev.messages)
    return history.where(F.col("event_date") == F.lit(d)).select("event_date", "users")


def join_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed and messenger daily rows of the run joined on the day; inner, so gaps drop out."""
    ev = _ev(spark, data_dir)
    as_of = run_date(spark)
    return compare.join_daily(
        [
            activity.feed_daily(ev.feed, as_of, APP_DAYS),
            activity.messenger_daily(ev.messages, as_of, APP_DAYS),
        ]
    )


def group_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows per day."""
    feed = _ev(spark, data_dir).feed
    return feed.groupBy(to_day("time").alias("event_date")).agg(F.count("*").alias("rows"))


def conditional_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likes and views per day: rows with action exactly ``'like'`` or ``'view'``."""
    feed = _ev(spark, data_dir).feed
    return feed.groupBy(to_day("time").alias("event_date")).agg(
        F.count_if(equals("action", "like")).alias("likes"),
        F.count_if(equals("action", "view")).alias("views"),
    )


def exact_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct users and posts of the feed per day."""
    feed = _ev(spark, data_dir).feed
    return feed.groupBy(to_day("time").alias("event_date")).agg(
        F.count_distinct("user_id").alias("users"), F.count_distinct("post_id").alias("posts")
    )


def conditional_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct users per day on Android and on iOS, over both tables."""
    ev = _ev(spark, data_dir)
    return activity.app_active_users_history(ev.feed, ev.messages).select(
        "event_date", "u_android", "u_ios"
    )


def count_non_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per day with a known sender, repeats included."""
    messages = _ev(spark, data_dir).messages
    return messages.groupBy(to_day("time").alias("event_date")).agg(
        F.count("user_id").alias("messages")
    )


def min_date_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest feed day per ``(user_id, source)`` within the lookback, the feed alone."""
    feed = _ev(spark, data_dir).feed
    window = trailing_window(feed, run_date(spark), LOOKBACK).where(F.col("user_id").isNotNull())
    return acquisition.first_seen_from(
        window.select("user_id", "source", to_day("time").alias("event_date"))
    )


def merge_min_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-table minima merged by taking their minimum: first seen across both products."""
    ev = _ev(spark, data_dir)
    as_of = run_date(spark)

    def minima(df: DataFrame) -> DataFrame:
        rows = trailing_window(df, as_of, LOOKBACK).where(F.col("user_id").isNotNull())
        return acquisition.first_seen_from(
            rows.select("user_id", "source", to_day("time").alias("event_date"))
        )

    return acquisition.first_seen_from(minima(ev.feed).unionByName(minima(ev.messages)))


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ``(event_date, user_id, os)`` of both tables in the run's eight days."""
    ev = _ev(spark, data_dir)
    as_of = run_date(spark)
    rows = activity.activity_rows(
        trailing_window(ev.feed, as_of, APP_DAYS), trailing_window(ev.messages, as_of, APP_DAYS)
    )
    return rows.distinct()


def _users_series(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = _ev(spark, data_dir)
    return activity.app_active_users_history(ev.feed, ev.messages).select("event_date", "users")


def day_over_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active users and their change against the previous calendar day, for every day."""
    out = compare.with_changes(_users_series(spark, data_dir), ["users"])
    return out.select("event_date", "users", "users_dod")


def week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active users and their change against the same weekday a week before, for every day."""
    out = compare.with_changes(_users_series(spark, data_dir), ["users"])
    return out.select("event_date", "users", "users_wow")


def order_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows per day, sorted by date as the last step."""
    return group_by_day(spark, data_dir).orderBy("event_date")


def first_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first (and only) row of the report date's feed values."""
    ev = _ev(spark, data_dir)
    as_of = run_date(spark)
    return compare.feed_snapshot(activity.feed_kpis(ev.feed, as_of), as_of).limit(1)


def union_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows followed by messenger rows as ``(event_date, user_id, os)``, repeats kept."""
    ev = _ev(spark, data_dir)
    return activity.activity_rows(ev.feed, ev.messages)


def to_day_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed timestamp with its calendar day."""
    feed = _ev(spark, data_dir).feed
    return feed.select("time", to_day("time").alias("event_date"))


def _data_days(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = _ev(spark, data_dir)
    day = to_day("time").alias("d")
    days = ev.feed.select(day).unionByName(ev.messages.select(day))
    return days.distinct()


def days_before_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every day of the data, the run date that reports it and where its windows start."""
    days = _data_days(spark, data_dir)
    as_of = F.date_add("d", 1)
    return days.select(
        as_of.alias("as_of"),
        F.date_sub(as_of, FEED_DAYS).alias("feed_window_start"),
        F.date_sub(as_of, APP_DAYS).alias("app_window_start"),
        F.date_sub(as_of, LOOKBACK).alias("lookback_start"),
    )


def report_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every run date of the data: the report date, the day before and a week before."""
    days = _data_days(spark, data_dir)
    return days.select(
        F.date_add("d", 1).alias("as_of"),
        F.col("d").alias("report_date"),
        F.date_sub("d", 1).alias("previous_day"),
        F.date_sub("d", 7).alias("week_before"),
    )


def ratio_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click-through rate per day; NULL on days without views."""
    counts = conditional_count(spark, data_dir)
    return counts.select("event_date", ratio("likes", "views").alias("ctr"))


def relative_change_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much later rows moved each day's views: (final - as reported) / as reported."""
    rest = arrivals.feed_restatement(_ev(spark, data_dir).feed)
    return rest.select(
        "event_date", relative_change("views_final", "views_reported").alias("views_restated")
    )


def cast_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messenger counts per day as signed 64-bit integers."""
    daily = activity.messenger_daily_history(_ev(spark, data_dir).messages)
    counts = [F.col(c).cast("long").alias(c) for c in ("dau_mess", "count_mess")]
    return daily.select("event_date", *counts)


def format_percent_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's click-through rate as report text."""
    return ratio_rows(spark, data_dir).select("event_date", format_percent("ctr").alias("ctr_text"))


def format_signed_percent_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's day-over-day change of active users as signed report text."""
    return day_over_day(spark, data_dir).select(
        "event_date", format_signed_percent("users_dod").alias("users_dod_text")
    )


def format_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed report text of every day of the data."""
    history = activity.feed_daily_history(_ev(spark, data_dir).feed)
    snap = history.select(
        F.col("event_date").alias("report_date"),
        "views",
        "likes",
        F.col("dau_feed").alias("dau"),
        "ctr",
    )
    return reports.feed_report_text(snap)


def unpivot_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every day's feed metrics as long ``(event_date, metric, value)`` rows."""
    history = activity.feed_daily_history(_ev(spark, data_dir).feed)
    return reports.unpivot_metrics(history, ["likes", "views", "ctr", "dau_feed", "posts"])
