"""Small hand-built event tables, made up for the tests, covering window edges, gaps, overlapping
splits, zero views, repeats and NULLs. Run date 2024-03-10: the 8-day window starts on March 2, the lookback on
February 9."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from dailypulse.sources.tables import FEED_SCHEMA, MESSAGE_SCHEMA

AS_OF = dt.date(2024, 3, 10)


def _ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


# user_id, post_id, action, time, os, source
FEED_ROWS = [
    (1, 13, "view", "2024-02-08 23:59:59", "iOS", "organic"),  # just outside the lookback
    (2, 13, "view", "2024-02-09 00:00:00", "Android", "ads"),  # just inside it
    (4, 10, "view", "2024-03-02 00:00:00", "Android", "organic"),  # 8-day window only
    (4, 14, "view", "2024-03-05 09:00:00", "Android", "organic"),  # a day with no new users
    (3, 12, "like", "2024-03-08 10:00:00", "iOS", "ads"),  # a like with no views
    (1, 10, "view", "2024-03-09 00:00:00", "iOS", "organic"),  # start of the report date
    (2, 11, "view", "2024-03-09 12:00:00", "Android", "ads"),
    (2, 11, "view", "2024-03-09 12:00:00", "Android", "ads"),  # a repeat still counts
    (1, 10, "like", "2024-03-09 23:59:59", "Android", "organic"),  # end of day, second OS
    (5, 10, "view", "2024-03-10 00:00:00", "iOS", "organic"),  # the run date is excluded
]

# user_id, time, os, source
MESSAGE_ROWS = [
    (4, "2024-03-02 11:00:00", "Android", "organic"),  # active in both, counted once
    (4, "2024-03-05 12:00:00", "Android", "organic"),
    (3, "2024-03-08 11:00:00", "iOS", "ads"),
    (4, "2024-03-08 12:00:00", "Android", "ads"),  # new again under another source
    (7, "2024-03-08 13:00:00", "Web", "referral"),  # in the totals, in no split
    (1, "2024-03-09 08:00:00", "iOS", "ads"),  # in both source splits on one day
    (6, "2024-03-09 09:00:00", "Android", "organic"),  # messenger-only user
    (6, "2024-03-09 09:05:00", "Android", "organic"),
    (None, "2024-03-09 10:00:00", "iOS", "ads"),  # skipped by every count
]


def feed(spark: SparkSession) -> DataFrame:
    rows = [(u, p, a, _ts(t), o, s, _ts(t)) for u, p, a, t, o, s in FEED_ROWS]
    return spark.createDataFrame(rows, FEED_SCHEMA)


def messages(spark: SparkSession) -> DataFrame:
    rows = [(u, 100 + i, _ts(t), o, s, _ts(t)) for i, (u, t, o, s) in enumerate(MESSAGE_ROWS)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


# Expected whole-app series: event_date, likes, views, dau_feed, posts, dau_mess, count_mess,
# users, u_android, u_ios, new_users, org_users, ads_users
EXPECTED_APP_DAILY = [
    (dt.date(2024, 3, 2), 0, 1, 1, 1, 1, 1, 1, 1, 0, 1, 1, 0),
    (dt.date(2024, 3, 8), 1, 0, 1, 1, 3, 3, 3, 1, 1, 3, 0, 2),
    (dt.date(2024, 3, 9), 1, 3, 2, 2, 2, 3, 3, 3, 1, 2, 2, 1),
]
