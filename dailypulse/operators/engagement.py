"""How people use the app: visits, posts that draw attention, and messages that get replies.

Each metric first collapses the raw events by keys that spread evenly, so that neither the viral
post nor a heavy account stays in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from dailypulse.functions.dates import to_day
from dailypulse.functions.metrics import equals, ratio


def _back_in_time() -> WindowSpec:
    """A user's rows from the latest to the earliest."""
    return Window.partitionBy("user_id").orderBy(F.desc("first_time"))


def app_sessions(feed: DataFrame, messages: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Visits over both products: ``user_id, first_time, last_time, in_feed, in_messages``.

    A row more than ``gap_minutes`` after the user's row before opens a new visit. Rows in one
    stretch of the clock as long as the gap always belong together, so they are merged before the
    shuffle; what is left of a user, however busy, is at most one row per stretch.

    These are read back in time: the row that opens a visit comes last and knows all of it. So one
    sort is enough, and no task keeps a table of its visits in memory.
    """
    cols = ["user_id", "time"]
    rows = (
        feed.select(*cols, F.lit(True).alias("in_feed"))
        .unionByName(messages.select(*cols, F.lit(False).alias("in_feed")))
        .where(F.col("user_id").isNotNull())
    )
    stretches = (
        rows.withColumn("stretch", F.window("time", f"{gap_minutes} minutes"))
        .groupBy("user_id", F.col("stretch.start").alias("stretch"))
        .agg(
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
            F.bool_or("in_feed").alias("in_feed"),
            F.bool_or(~F.col("in_feed")).alias("in_messages"),
        )
    )
    gap = F.make_dt_interval(mins=F.lit(gap_minutes))
    by_user = _back_in_time()
    so_far = by_user.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier, later = F.lead("last_time").over(by_user), F.lag("first_time").over(by_user)

    def nearest(condition: str, time: str) -> Column:
        """The time of this row or the next later one for which the condition holds."""
        return F.last(F.when(F.col(condition), F.col(time)), ignorenulls=True).over(so_far)

    def within_visit(time: str) -> Column:
        return F.coalesce(F.col(time) <= F.col("end"), F.lit(False))

    return (
        stretches.withColumns(
            {
                "opens": F.coalesce(F.col("first_time") > earlier + gap, F.lit(True)),
                "closes": F.coalesce(later > F.col("last_time") + gap, F.lit(True)),
            }
        )
        .select(
            "user_id",
            "first_time",
            "opens",
            nearest("closes", "last_time").alias("end"),
            nearest("in_feed", "first_time").alias("feed_time"),
            nearest("in_messages", "first_time").alias("message_time"),
        )
        .where("opens")
        .select(
            "user_id",
            "first_time",
            F.col("end").alias("last_time"),
            within_visit("feed_time").alias("in_feed"),
            within_visit("message_time").alias("in_messages"),
        )
    )


def app_sessions_daily(feed: DataFrame, messages: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Visits that start on each day: how many, by how many users, how long, how many mixed.

    ``avg_seconds`` is the mean time from a visit's first row to its last. ``mixed_sessions`` hold
    rows of both products. A visit past midnight counts whole, on the day it starts. A user counts
    with the first visit of the day, which the visit before tells in the order that visits have.
    """
    length = (F.col("last_time") - F.col("first_time")).cast("interval second")
    day_before = to_day(F.lead("first_time").over(_back_in_time()))
    return (
        app_sessions(feed, messages, gap_minutes)
        .withColumn("event_date", to_day("first_time"))
        .withColumn("new_user", ~F.col("event_date").eqNullSafe(day_before))
        .groupBy("event_date")
        .agg(
            F.count("*").alias("sessions"),
            F.count_if("new_user").alias("users"),
            F.count_if(F.col("in_feed") & F.col("in_messages")).alias("mixed_sessions"),
            (F.sum(length.cast("decimal(18,6)")).cast("double") / F.count("*")).alias(
                "avg_seconds"
            ),
        )
    )


def messenger_pairs_daily(messages: DataFrame) -> DataFrame:
    """Sender-receiver pairs of each day, and how many of them got a reply that day.

    Both directions of a pair meet in one group, which keeps the first and last time of each: one
    was replied to if the other's last message comes after its own first. Messages to oneself, or
    without sender or receiver, make no pair, but their day stays.
    """
    sender, receiver = F.col("user_id"), F.col("receiver_id")
    pair = F.when(sender != receiver, F.struct(F.least(sender, receiver), F.greatest(sender, receiver)))
    up, down = F.when(sender < receiver, F.col("time")), F.when(sender > receiver, F.col("time"))
    both = messages.groupBy(to_day("time").alias("event_date"), pair.alias("pair")).agg(
        F.min(up).alias("first_up"),
        F.max(up).alias("last_up"),
        F.min(down).alias("first_down"),
        F.max(down).alias("last_down"),
    )
    return (
        both.groupBy("event_date")
        .agg(
            (F.count("first_up") + F.count("first_down")).alias("pairs"),
            (
                F.count_if(F.col("last_down") > F.col("first_up"))
                + F.count_if(F.col("last_up") > F.col("first_down"))
            ).alias("replied_pairs"),
        )
        .withColumn("reply_rate", ratio("replied_pairs", "pairs"))
    )


def post_engagement_daily(feed: DataFrame) -> DataFrame:
    """Views, likes and distinct users of every post on every day, and its share of all views.

    Users count whatever their action. Rows are first grouped by post and user, which splits a
    viral post; the day's views come from a sum per day, so that no task holds a day's posts.
    """
    day = to_day("time").alias("event_date")
    per_user = (
        feed.where(F.col("post_id").isNotNull())
        .groupBy(day, "post_id", "user_id")
        .agg(
            F.count_if(equals("action", "view")).alias("views"),
            F.count_if(equals("action", "like")).alias("likes"),
        )
    )
    posts = per_user.groupBy("event_date", "post_id").agg(
        F.sum("views").alias("views"),
        F.sum("likes").alias("likes"),
        F.count("user_id").alias("engaged_users"),
    )
    all_views = feed.groupBy(day).agg(F.count_if(equals("action", "view")).alias("all_views"))
    return (
        posts.join(F.broadcast(all_views), "event_date")  # one row for each day
        .withColumn("view_share", ratio("views", "all_views"))
        .drop("all_views")
    )
