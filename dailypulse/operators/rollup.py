"""The user-day rollup: a compact daily table to keep beside the raw events.

One row per ``(event_date, user_id, os, source)`` and product, with the feed's like, view and row
counts and the messenger's row count. NULL users, platforms and sources are kept as their own
groups, so days whose rows all lack a user still appear and counts over rows stay exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailypulse.functions.dates import to_day
from dailypulse.functions.metrics import equals

ROLLUP_COLUMNS = [
    "event_date", "user_id", "os", "source", "likes", "views", "feed_rows", "message_rows",
]


def user_day_rollup(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Rows of both tables aggregated to ``(event_date, user_id, os, source)`` per product."""
    keys = [to_day("time").alias("event_date"), "user_id", "os", "source"]
    zero = F.lit(0).cast("long")
    feed_side = feed.groupBy(*keys).agg(
        F.count_if(equals("action", "like")).alias("likes"),
        F.count_if(equals("action", "view")).alias("views"),
        F.count("*").alias("feed_rows"),
    ).withColumn("message_rows", zero)
    message_side = messages.groupBy(*keys).agg(F.count("*").alias("message_rows")).select(
        "event_date",
        "user_id",
        "os",
        "source",
        zero.alias("likes"),
        zero.alias("views"),
        zero.alias("feed_rows"),
        "message_rows",
    )
    return feed_side.select(*ROLLUP_COLUMNS).unionByName(message_side.select(*ROLLUP_COLUMNS))
