"""Approximate daily distinct counts with a bounded error.

Each day's users (or posts) go into an Apache DataSketches HLL sketch (``hll_sketch_agg``):
each task builds a sketch of bounded size per day and the shuffle carries sketches, not users, so
the cost no longer grows with the number of distinct users per day. Copies and hot keys cannot
inflate it (a value sets the same register however often it occurs). With ``lg_k = 15`` a dense
sketch holds 2^15 four-bit registers (16 KB) and the relative standard error is about 0.6%, so
the 3% allowance is about five standard errors; below a few thousand distinct values the sketch
is still in its exact list or set mode. Sketches are mergeable (``hll_union_agg``), so daily
sketches can be rolled up into longer periods without rereading events. The set of days is
exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dailypulse.functions.dates import to_day
from dailypulse.functions.metrics import equals
from dailypulse.operators.activity import activity_rows

# Log2 of the number of HLL registers per sketch.
LG_K = 15


def _estimate(col: Column | str, lg_k: int) -> Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))


def feed_distinct_approx(feed: DataFrame, lg_k: int = LG_K) -> DataFrame:
    """Estimated distinct feed users and engaged posts per day."""
    return feed.groupBy(to_day("time").alias("event_date")).agg(
        _estimate("user_id", lg_k).alias("dau_feed"),
        _estimate("post_id", lg_k).alias("posts"),
    )


def app_users_approx(feed: DataFrame, messages: DataFrame, lg_k: int = LG_K) -> DataFrame:
    """Estimated users active in either product per day, in total and on Android and iOS.

    Both tables feed one sketch per day, so a user in both is one value, not two.
    """
    rows = activity_rows(feed, messages)
    user = F.col("user_id")
    return rows.groupBy("event_date").agg(
        _estimate(user, lg_k).alias("users"),
        _estimate(F.when(equals("os", "Android"), user), lg_k).alias("u_android"),
        _estimate(F.when(equals("os", "iOS"), user), lg_k).alias("u_ios"),
    )
