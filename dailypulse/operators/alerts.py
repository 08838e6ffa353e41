"""Hourly key figures of the app, each compared with the same hour of the week before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dailypulse.functions.dates import midnight, to_day
from dailypulse.functions.metrics import equals

METRICS = ["views", "likes", "messages", "users", "u_android", "u_ios"]


def _to_hour(col: str) -> Column:
    """The wall-clock timestamp cut to the hour, whatever the session's time zone."""
    return midnight(to_day(col)) + F.make_dt_interval(hours=F.hour(col))


def hourly_metrics(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """``METRICS`` of every hour from the first with a row in either table to the last.

    Hours without rows count as 0. Views, likes and messages count rows, the others distinct known
    users of both products, found by grouping each hour by user first.
    """
    sent = F.col("user_id").isNotNull().alias("message")
    no = F.lit(False)
    rows = feed.select(
        "user_id", "time", "os", equals("action", "view").alias("view"),
        equals("action", "like").alias("like"), no.alias("message"),
    ).unionByName(
        messages.select("user_id", "time", "os", no.alias("view"), no.alias("like"), sent)
    )
    per_user = rows.groupBy(_to_hour("time").alias("hour"), "user_id").agg(
        F.count_if("view").alias("views"),
        F.count_if("like").alias("likes"),
        F.count_if("message").alias("messages"),
        F.max(equals("os", "Android")).alias("android"),
        F.max(equals("os", "iOS")).alias("ios"),
    )
    known = F.col("user_id").isNotNull()
    hourly = per_user.groupBy("hour").agg(
        *[F.sum(name).alias(name) for name in METRICS[:3]],
        F.count("user_id").alias("users"),
        F.count_if(known & F.col("android")).alias("u_android"),
        F.count_if(known & F.col("ios")).alias("u_ios"),
    )
    # Each hour also stands for the empty ones up to the next, so the clock needs no second scan.
    following = F.lead("hour").over(Window.orderBy("hour"))
    an_hour = F.make_dt_interval(hours=F.lit(1))
    hours = F.sequence("hour", F.coalesce(following - an_hour, "hour"), an_hour)
    spans = hourly.select(hours.alias("hours"), *METRICS)
    return spans.select(F.posexplode("hours").alias("empty", "hour"), *METRICS).select(
        "hour", *[F.when(F.col("empty") == 0, F.col(m)).otherwise(0).alias(m) for m in METRICS]
    )


def hourly_alerts(feed: DataFrame, messages: DataFrame, days: int = 7) -> DataFrame:
    """Each metric and hour against its range at this hour on the ``days`` days before.

    ``alert`` marks values below half of ``usual_low`` or above twice ``usual_high``. The first
    ``days`` days have nothing to compare with and no rows; neither have hours in which a metric
    is 0 as on all days before.
    """
    values = [F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in METRICS]
    series = hourly_metrics(feed, messages).select("hour", F.inline(F.array(*values)))
    # The hours have no gaps, so one clock hour has one row for each day.
    same_hour = Window.partitionBy("metric", F.hour("hour")).orderBy("hour")
    before = same_hour.rowsBetween(-days, -1)
    value, low, high = F.col("value"), F.col("usual_low"), F.col("usual_high")
    return (
        series.withColumns(
            {
                "usual_low": F.min("value").over(before),
                "usual_high": F.max("value").over(before),
                "earlier": F.count("*").over(before),
            }
        )
        .where((F.col("earlier") == days) & ((value > 0) | (high > 0)))
        .withColumn("alert", (value * 2 < low) | (value > high * 2))
        .drop("earlier")
    )
