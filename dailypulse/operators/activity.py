"""Daily activity: feed KPIs, messenger volume and users active in either product.

Scale notes. Every aggregate is keyed by day, so the final groups are few; the heavy work is the
exact distinct counts. Spark plans those as a first aggregation keyed by ``(day, user_id)`` (or
``(day, post_id)``) with map-side partial aggregation, so a viral post or a heavy account is
collapsed inside each map task before the shuffle, and the shuffle is spread by user, not by the
handful of days. Active users by platform are computed the same way explicitly: one row per
``(day, user)`` with a flag per platform, then counts per day, instead of three distinct
aggregates that would triple every input row through an ``Expand``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailypulse.functions.dates import to_day, trailing_window
from dailypulse.functions.metrics import equals, ratio

FEED_DAILY_COLUMNS = ["event_date", "likes", "views", "ctr", "dau_feed", "posts"]
FEED_KPI_COLUMNS = ["event_date", "likes", "views", "ctr", "dau"]
MESSENGER_COLUMNS = ["event_date", "dau_mess", "count_mess"]
ACTIVE_USER_COLUMNS = ["event_date", "users", "u_android", "u_ios"]


def _feed_metrics(feed: DataFrame, dau_name: str, with_posts: bool) -> DataFrame:
    aggs = [
        F.count_if(equals("action", "like")).alias("likes"),
        F.count_if(equals("action", "view")).alias("views"),
        F.count_distinct("user_id").alias(dau_name),
    ]
    if with_posts:
        aggs.append(F.count_distinct("post_id").alias("posts"))
    out = feed.groupBy(to_day("time").alias("event_date")).agg(*aggs)
    out = out.withColumn("ctr", ratio("likes", "views"))
    cols = ["event_date", "likes", "views", "ctr", dau_name] + (["posts"] if with_posts else [])
    return out.select(*cols)


def feed_daily_history(feed: DataFrame) -> DataFrame:
    """Feed metrics for every day with a feed row.

    ``likes``/``views``: rows with action exactly ``'like'``/``'view'``, repeats and NULL users
    included. ``ctr = likes / views`` (NULL when no views; may exceed 1). ``dau_feed``: distinct
    non-null users. ``posts``: distinct non-null posts that received any action that day.
    """
    return _feed_metrics(feed, "dau_feed", with_posts=True)


def feed_daily(feed: DataFrame, as_of: dt.date, days: int = 8) -> DataFrame:
    """``feed_daily_history`` over the last ``days`` complete days before ``as_of``, by date."""
    return feed_daily_history(trailing_window(feed, as_of, days)).orderBy("event_date")


def feed_kpis(feed: DataFrame, as_of: dt.date, days: int = 7) -> DataFrame:
    """The feed report's KPIs: likes, views, ctr and dau for the last ``days`` complete days."""
    return _feed_metrics(trailing_window(feed, as_of, days), "dau", with_posts=False).orderBy(
        "event_date"
    )


def messenger_daily_history(messages: DataFrame) -> DataFrame:
    """Messenger senders and volume for every day with a message row.

    ``dau_mess``: distinct non-null senders. ``count_mess``: rows with a non-null sender,
    repeats included. A day whose rows all lack a sender appears with 0 and 0.
    """
    return messages.groupBy(to_day("time").alias("event_date")).agg(
        F.count_distinct("user_id").alias("dau_mess"),
        F.count("user_id").alias("count_mess"),
    )


def messenger_daily(messages: DataFrame, as_of: dt.date, days: int = 8) -> DataFrame:
    """``messenger_daily_history`` over the last ``days`` complete days, by date."""
    return messenger_daily_history(trailing_window(messages, as_of, days)).orderBy("event_date")


def activity_rows(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """``(event_date, user_id, os)`` of every row of both tables, repeats and NULLs kept."""
    cols = [to_day("time").alias("event_date"), "user_id", "os"]
    return feed.select(*cols).unionByName(messages.select(*cols))


def user_day_activity(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """One row per distinct ``(event_date, user_id, os)`` with a non-null user, over both tables.

    ``os`` is kept as stored: NULL is its own value and raw client strings stay as they are.
    """
    return activity_rows(feed, messages).where(F.col("user_id").isNotNull()).distinct()


def active_users_from_rows(rows: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Daily ``users``, ``u_android`` and ``u_ios`` from ``(event_date, user_id, os)`` rows.

    Two aggregations: per ``(day, user)`` a flag for each platform, then counts per day (or per
    ``keys``, which include ``event_date``). The NULL user group is kept in the first step so that
    a day whose rows all lack a user still appears, with zeros.
    """
    keys = keys or ["event_date"]
    per_user = rows.groupBy(*keys, "user_id").agg(
        F.bool_or(equals("os", "Android")).alias("android"),
        F.bool_or(equals("os", "iOS")).alias("ios"),
    )
    known = F.col("user_id").isNotNull()
    return per_user.groupBy(*keys).agg(
        F.count("user_id").alias("users"),
        F.count_if(known & F.col("android")).alias("u_android"),
        F.count_if(known & F.col("ios")).alias("u_ios"),
    )


def app_active_users_history(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Users active in either product on every day with a row in either table.

    A user active in both products counts once; a user seen on both platforms counts in both
    splits; users seen only with another or NULL platform count only in ``users``.
    """
    return active_users_from_rows(activity_rows(feed, messages))


def app_active_users(
    feed: DataFrame, messages: DataFrame, as_of: dt.date, days: int = 8
) -> DataFrame:
    """``app_active_users_history`` over the last ``days`` complete days, by date."""
    return app_active_users_history(
        trailing_window(feed, as_of, days), trailing_window(messages, as_of, days)
    ).orderBy("event_date")


def daily_activity(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Feed, messenger and active-user figures of every day with a row in either table.

    They all come from one aggregation per user and day over both tables; only posts need one of
    their own (``posts_daily``). ``feed_rows`` and ``message_rows`` tell which products the day has
    rows of.
    """
    cols = [to_day("time").alias("event_date"), "user_id", "os"]
    rows = feed.select(*cols, "action", F.lit(True).alias("in_feed")).unionByName(
        messages.select(
            *cols, F.lit(None).cast("string").alias("action"), F.lit(False).alias("in_feed")
        )
    )
    per_user = rows.groupBy("event_date", "user_id").agg(
        F.count_if(equals("action", "like")).alias("likes"),
        F.count_if(equals("action", "view")).alias("views"),
        F.count_if("in_feed").alias("feed_rows"),
        F.count_if(~F.col("in_feed")).alias("message_rows"),
        F.bool_or(equals("os", "Android")).alias("android"),
        F.bool_or(equals("os", "iOS")).alias("ios"),
    )
    known = F.col("user_id").isNotNull()
    return (
        per_user.groupBy("event_date")
        .agg(
            F.sum("likes").alias("likes"),
            F.sum("views").alias("views"),
            F.count_if(known & (F.col("feed_rows") > 0)).alias("dau_feed"),
            F.count_if(known & (F.col("message_rows") > 0)).alias("dau_mess"),
            F.sum(F.when(known, F.col("message_rows")).otherwise(0)).alias("count_mess"),
            F.count("user_id").alias("users"),
            F.count_if(known & F.col("android")).alias("u_android"),
            F.count_if(known & F.col("ios")).alias("u_ios"),
            F.sum("feed_rows").alias("feed_rows"),
            F.sum("message_rows").alias("message_rows"),
        )
        .withColumn("ctr", ratio("likes", "views"))
    )


def posts_daily(feed: DataFrame) -> DataFrame:
    """Distinct non-null posts that received any action, for every day with a feed row."""
    return feed.groupBy(to_day("time").alias("event_date")).agg(
        F.count_distinct("post_id").alias("posts")
    )
