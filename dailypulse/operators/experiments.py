"""Checks of random user splits before an experiment relies on them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dailypulse.functions.metrics import equals, ratio

# Two-sided 5% limit of the standard normal distribution.
Z_LIMIT = 1.96


def _in_group_b(split: str, user: str) -> Column:
    """Half of the users, drawn anew for each split by a hash of both numbers."""
    return F.substring(F.md5(F.concat_ws(":", F.col(split), F.col(user))), 1, 1) >= "8"


def _group(side: str, member: Column) -> list[Column]:
    """Sums over one group's users, enough for its click-through rate and variance."""
    views, likes = F.col("views").cast("double"), F.col("likes").cast("double")
    rate = F.col("likes") / F.col("views")
    sums = {"l": likes, "v": views, "ll": likes * likes, "lv": likes * views, "vv": views * views}
    return [
        F.count_if(member).alias(f"users_{side}"),
        *[F.sum(F.when(member, value)).alias(f"{name}_{side}") for name, value in sums.items()],
        (F.min(F.when(member, rate)) == F.max(F.when(member, rate))).alias(f"equal_{side}"),
    ]


def _variance(side: str) -> Column:
    """Variance of a group's rate as a ratio of sums, since a user's views are not independent.

    The squared deviations ``(likes - ctr * views)^2`` are summed term by term, in one pass. Users
    who all have the same rate have none, whatever the rounding.
    """
    n, ctr = F.col(f"users_{side}"), F.col(f"ctr_{side}")
    ll, lv, vv, v = (F.col(f"{name}_{side}") for name in ("ll", "lv", "vv", "v"))
    squares = F.greatest(ll - 2 * ctr * lv + ctr * ctr * vv, F.lit(0.0))
    spread = F.when(F.col(f"equal_{side}"), 0.0).otherwise(squares)
    return F.when(n >= 2, n / (n - 1) * spread / (v * v))


def ctr_split_check(feed: DataFrame, splits: int = 100) -> DataFrame:
    """Click-through rates of the two halves of the viewers in ``splits`` random splits (A/A test).

    One row per split, with the difference in standard errors (``z``) and whether it passes 1.96.
    With sound splits about 5 in 100 do. ``z`` is null if a group has fewer than two users or no
    rate differs from another in either group.
    """
    users = (
        feed.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count_if(equals("action", "view")).alias("views"),
            F.count_if(equals("action", "like")).alias("likes"),
        )
        .where("views > 0")
    )
    numbers = F.sequence(F.lit(0), F.lit(splits - 1))
    drawn = users.withColumn("split", F.explode(numbers)).select(
        "split", "views", "likes", _in_group_b("split", "user_id").alias("in_b")
    )
    sums = drawn.groupBy("split").agg(*_group("a", ~F.col("in_b")), *_group("b", F.col("in_b")))
    every = feed.sparkSession.range(splits).select(F.col("id").cast("int").alias("split"))
    error = F.sqrt(_variance("a") + _variance("b"))
    return (
        every.join(F.broadcast(sums), "split", "left")  # one row for each split
        .withColumns({f"ctr_{side}": ratio(f"l_{side}", f"v_{side}") for side in "ab"})
        .withColumn("z", F.try_divide(F.col("ctr_b") - F.col("ctr_a"), error))
        .select(
            "split",
            *[F.coalesce(f"users_{side}", F.lit(0)).alias(f"users_{side}") for side in "ab"],
            "ctr_a",
            "ctr_b",
            "z",
            (F.abs("z") > Z_LIMIT).alias("differs"),
        )
    )
