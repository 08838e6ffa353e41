"""Where newcomers stop in their first days: viewing, liking, writing a message, getting an answer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dailypulse.functions.dates import to_day
from dailypulse.functions.metrics import equals

STAGES = ["viewed", "liked", "wrote", "answered"]
SEGMENTS = ["all", "organic", "ads"]


def newcomers(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """First day ever of each known user: ``user_id, first_date, organic, ads``.

    The flags tell whether a row of that day, in either table, has exactly this source.
    """
    cols = ["user_id", to_day("time").alias("event_date"), "source"]
    by_day = (
        feed.select(*cols)
        .unionByName(messages.select(*cols))
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id", "event_date")
        .agg(*[F.max(F.coalesce(equals("source", s), F.lit(False))).alias(s) for s in SEGMENTS[1:]])
    )
    return by_day.groupBy("user_id").agg(
        F.min("event_date").alias("first_date"),
        *[F.min_by(s, "event_date").alias(s) for s in SEGMENTS[1:]],
    )


def _on_days(users: DataFrame, start: Column, end: Column, events: DataFrame) -> DataFrame:
    """Users with their ``events`` of the days from ``start`` to ``end``, or with none.

    The days are part of the join key, so a heavy account's rows are spread by day.
    """
    days = users.withColumn("event_date", F.explode_outer(F.sequence(start, end)))
    dated = events.withColumn("event_date", to_day("time"))
    return days.join(dated, ["user_id", "event_date"], "left").drop("event_date")


def newcomer_stages(feed: DataFrame, messages: DataFrame, days: int = 7) -> DataFrame:
    """The newcomers, and which stages each reached within ``days`` days, one after the other.

    ``viewed``: a view. ``liked``: a like at or after the first view. ``wrote``: a message to
    another user at or after the first such like. ``answered``: someone so written to wrote back
    later.
    """
    user = ["user_id", "first_date", *SEGMENTS[1:]]
    last_date = F.date_add("first_date", days - 1)

    actions = feed.where(F.col("action").isin("view", "like")).select("user_id", "time", "action")
    # One row a moment, so that no user's window holds more rows than their first days have seconds.
    moments = (
        _on_days(newcomers(feed, messages), F.col("first_date"), last_date, actions)
        .groupBy(*user, "time")
        .agg(
            F.max(equals("action", "view")).alias("view"),
            F.max(equals("action", "like")).alias("like"),
        )
    )
    first_view = F.min(F.when(F.col("view"), F.col("time"))).over(Window.partitionBy("user_id"))
    readers = (
        moments.withColumn("first_view", first_view)
        .groupBy(*user)
        .agg(
            F.max("first_view").isNotNull().alias("viewed"),
            F.min(F.when(F.col("like") & (F.col("time") >= F.col("first_view")), F.col("time"))).alias(
                "first_like"
            ),
        )
    )

    # Each message is one sent by its sender and one received by its receiver.
    sender, receiver = F.col("user_id"), F.col("receiver_id")
    sides = [
        F.struct(me.alias("user_id"), other.alias("other_id"), "time", F.lit(sent).alias("sent"))
        for me, other, sent in ((sender, receiver, True), (receiver, sender, False))
    ]
    letters = messages.where(sender != receiver).select(F.inline(F.array(*sides)))
    after_like = F.col("time") >= F.col("first_like")
    pairs = (
        _on_days(readers, to_day("first_like"), last_date, letters)
        .groupBy(*user, "viewed", "first_like", "other_id")
        .agg(
            F.min(F.when(after_like & F.col("sent"), F.col("time"))).alias("first_sent"),
            F.max(F.when(after_like & ~F.col("sent"), F.col("time"))).alias("last_received"),
        )
    )
    return pairs.groupBy(*user, "viewed", F.col("first_like").isNotNull().alias("liked")).agg(
        (F.count("first_sent") > 0).alias("wrote"),
        (F.count_if(F.col("last_received") > F.col("first_sent")) > 0).alias("answered"),
    )


def newcomer_funnel_weekly(feed: DataFrame, messages: DataFrame, days: int = 7) -> DataFrame:
    """Newcomers of each week (from Monday) and segment, and how many reached each stage.

    Segments are ``all``, ``organic`` and ``ads``, the last two by the sources of the first day.
    The stages are null for weeks whose newcomers may still have days to come: those are known
    once the data reach the last of the Sunday newcomers' days.
    """
    week = F.trunc("first_date", "week").alias("week_start")
    users = newcomer_stages(feed, messages, days).withColumn("all", F.lit(True))
    weekly = users.groupBy(week).agg(
        *[F.count_if(s).alias(s) for s in SEGMENTS],
        *[F.count_if(F.col(s) & F.col(stage)).alias(f"{s}_{stage}") for s in SEGMENTS for stage in STAGES],
    )
    last = (
        feed.select("time")
        .unionByName(messages.select("time"))
        .agg(to_day(F.max("time")).alias("last_date"))
    )
    over = F.date_add("week_start", 6 + days - 1) <= F.col("last_date")
    segments = [
        F.struct(
            F.lit(s).alias("segment"),
            F.col(s).alias("new_users"),
            *[F.when(over, F.col(f"{s}_{stage}")).alias(stage) for stage in STAGES],
        )
        for s in SEGMENTS
    ]
    return (
        weekly.crossJoin(F.broadcast(last))  # one row
        .select("week_start", F.inline(F.array(*segments)))
        .where("new_users > 0")
    )
