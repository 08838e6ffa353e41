"""How the app's audience grows, stays and leaves, across both products.

Everything here follows from each user's active days in order: the distance to the day before and
to the day after says when a user joins a count and when they drop out of it. So no user-day is
copied into the days it counts for, and no table is joined with itself. The windows by user hold at
most one row per day (and source), whatever the number of events, and the windows over the whole
series run on one row per day or week.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dailypulse.functions.dates import to_day
from dailypulse.functions.metrics import equals, ratio
from dailypulse.operators.acquisition import is_new

ROLLING_COLUMNS = ["event_date", "dau", "wau", "mau", "stickiness"]
FLOW_COLUMNS = [
    "week_start",
    "active_users",
    "first_time_users",
    "retained_users",
    "returned_users",
    "lost_users",
]
SEGMENTS = ["all", "organic", "ads"]


def _distinct(feed: DataFrame, messages: DataFrame, *columns: Column | str) -> DataFrame:
    """Distinct ``columns`` of both tables. Rows without a user stay, as their days count."""
    return feed.select(*columns).unionByName(messages.select(*columns)).distinct()


def _with_distances(rows: DataFrame, day: str) -> DataFrame:
    """Days since the user's row before (``since``) and until the one after (``until``)."""
    by_user = Window.partitionBy("user_id").orderBy(day)
    return rows.withColumns(
        {
            "since": F.datediff(day, F.lag(day).over(by_user)),
            "until": F.datediff(F.lead(day).over(by_user), day),
        }
    )


def _count_users(condition: Column) -> Column:
    return F.count_if(F.col("user_id").isNotNull() & condition)


def active_users_rolling(
    feed: DataFrame, messages: DataFrame, week: int = 7, month: int = 30
) -> DataFrame:
    """Distinct users of each day, and of the ``week`` and ``month`` days up to it.

    One row per day with a row in either table; days without one count as empty. ``stickiness`` is
    the share of the monthly users that came that day. A user joins the count for ``n`` days when
    they were away for as long, and leaves it ``n`` days after their last day before such a break.
    """
    rows = _distinct(feed, messages, to_day("time").alias("event_date"), "user_id")
    spans = (week, month)
    daily = (
        _with_distances(rows, "event_date")
        .groupBy("event_date")
        .agg(
            F.count("user_id").alias("dau"),
            *[
                _count_users(F.coalesce(distance, F.lit(n)) >= n).alias(f"{name}_{n}")
                for n in spans
                for name, distance in (("join", F.col("since")), ("leave", F.col("until")))
            ],
        )
    )
    by_day = Window.orderBy(F.unix_date("event_date"))

    def active(n: int) -> Column:
        joined = F.sum(f"join_{n}").over(by_day.rangeBetween(Window.unboundedPreceding, 0))
        left = F.sum(f"leave_{n}").over(by_day.rangeBetween(Window.unboundedPreceding, -n))
        return joined - F.coalesce(left, F.lit(0))

    return daily.select(
        "event_date", "dau", active(week).alias("wau"), active(month).alias("mau")
    ).withColumn("stickiness", ratio("dau", "mau"))


def audience_flow_weekly(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Active users of each week (from Monday), by where they come from, and those lost since.

    ``first_time_users`` have no earlier week in the whole history, ``retained_users`` were active
    in the week before, ``returned_users`` only earlier. ``lost_users`` were active in the week
    before and not in this one: they have no row in this week, so they are counted in the week
    they leave from. One row per week with a row in either table.
    """
    week = F.trunc(to_day("time"), "week").alias("week_start")
    rows = _with_distances(_distinct(feed, messages, week, "user_id"), "week_start")
    weekly = rows.groupBy("week_start").agg(
        F.count("user_id").alias("active_users"),
        _count_users(F.col("since").isNull()).alias("first_time_users"),
        _count_users(F.col("since") == 7).alias("retained_users"),
        _count_users(F.col("since") > 7).alias("returned_users"),
        _count_users(F.coalesce("until", F.lit(8)) > 7).alias("leaving"),
    )
    week_before = Window.orderBy(F.unix_date("week_start")).rangeBetween(-7, -7)
    lost = F.coalesce(F.sum("leaving").over(week_before), F.lit(0))
    return weekly.withColumn("lost_users", lost).select(*FLOW_COLUMNS)


def new_user_retention(
    feed: DataFrame,
    messages: DataFrame,
    after: tuple[int, ...] = (1, 7, 28),
    lookback: int = 30,
) -> DataFrame:
    """Share of each day's new users who are active again exactly ``after`` so many days.

    One row per day and segment with a new user: ``all``, and those new by way of ``organic`` or
    ``ads``. New users are those of ``new_users_rolling``; being active again counts under any
    source. A share is null while its day lies after the last day of the data.
    """
    rows = _distinct(feed, messages, to_day("time").alias("event_date"), "user_id", "source")
    by_user = Window.partitionBy("user_id").orderBy(F.unix_date("event_date"))
    by_pair = Window.partitionBy("user_id", "source").orderBy("event_date")
    again = {f"again_{n}": F.count("*").over(by_user.rangeBetween(n, n)) > 0 for n in after}
    pairs = rows.withColumns(again).withColumn(
        "gap", F.datediff("event_date", F.lag("event_date").over(by_pair))
    )
    new = F.col("user_id").isNotNull() & is_new(lookback)
    per_user = pairs.groupBy("event_date", "user_id").agg(
        F.bool_or(new).alias("all"),
        F.bool_or(new & equals("source", "organic")).alias("organic"),
        F.bool_or(new & equals("source", "ads")).alias("ads"),
        *[F.bool_or(name).alias(name) for name in again],
    )
    daily = per_user.groupBy("event_date").agg(
        *[F.count_if(segment).alias(segment) for segment in SEGMENTS],
        *[
            F.count_if(F.col(segment) & F.col(name)).alias(f"{segment}_{name}")
            for segment in SEGMENTS
            for name in again
        ],
    )

    def retained(segment: str, n: int) -> Column:
        seen = F.date_add("event_date", n) <= F.col("last_date")
        share = ratio(F.col(f"{segment}_again_{n}"), F.col(segment))
        return F.when(seen, share).alias(f"retained_{n}d")

    segments = [
        F.struct(
            F.lit(segment).alias("segment"),
            F.col(segment).alias("new_users"),
            *[retained(segment, n) for n in after],
        )
        for segment in SEGMENTS
    ]
    return (
        daily.withColumn("last_date", F.max("event_date").over(Window.partitionBy(F.lit(0))))
        .select("event_date", F.inline(F.array(*segments)))
        .where("new_users > 0")
    )
