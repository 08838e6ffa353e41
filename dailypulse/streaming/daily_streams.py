"""Streaming forms of the daily tables: feed, messenger, active users, first seen, new users.

Each job reads the event tables as Parquet file streams with their declared schemas. Once every
row has arrived, each output equals its batch counterpart over the whole table:
``feed_daily_history``, ``messenger_daily_history``, ``app_active_users_history``,
``first_seen_ever`` and ``new_users_rolling``.

Distinct users and posts are streaming deduplications followed by a count per day, so Spark's keyed
state holds each key of a day once, and a batch's work grows with its own rows. Row counts need no
keys and are a query of their own. A row may be weeks late, so state is kept for all days; on large
streams let it live on disk (see the README).

Two event streams feeding one table are unioned into one query, so the streams may run ahead of
each other freely.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from dailypulse.functions.dates import to_day
from dailypulse.functions.metrics import equals, ratio
from dailypulse.operators.acquisition import count_new_users, is_new, pair_days_from
from dailypulse.sinks.report_store import shared_dir
from dailypulse.sources.tables import FEED_SCHEMA, MESSAGE_SCHEMA, table_path
from dailypulse.streaming.incremental import (
    DailyTable,
    KeyedMinTable,
    read_or_empty,
    read_stream,
)

LOOKBACK = 30


def distinct_per_day(stream: DataFrame, keys: dict[str, Column]) -> DataFrame:
    """Exact distinct counts per day, one column for each of ``keys``; null keys don't count."""
    named = [F.struct(F.lit(name).alias("name"), key.alias("key")) for name, key in keys.items()]
    return (
        stream.select(to_day("time").alias("event_date"), F.inline(F.array(*named)))
        .dropDuplicates(["event_date", "name", "key"])
        .groupBy("event_date")
        .agg(*[F.count(F.when(F.col("name") == name, F.col("key"))).alias(name) for name in keys])
    )


def counts_per_day(stream: DataFrame, counts: dict[str, Column]) -> DataFrame:
    """Row counts per day, one column for each aggregate of ``counts``."""
    day = to_day("time").alias("event_date")
    return stream.groupBy(day).agg(*[count.alias(name) for name, count in counts.items()])


class DailyJob:
    """One or two streaming aggregations over the same rows, read as one table by day."""

    def __init__(self, root: str, distinct: dict[str, Column], counts: dict[str, Column]):
        self.root, self.distinct, self.counts = root, distinct, counts

    def _tables(self) -> list[tuple[DailyTable, dict[str, Column]]]:
        named = [("distinct", self.distinct), ("counts", self.counts)]
        return [(DailyTable(os.path.join(self.root, name)), cols) for name, cols in named if cols]

    def start(
        self, stream: DataFrame, available_now: bool = True, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start the queries; see ``DailyTable.start``. A later start goes on where they stopped."""
        return [
            table.start(
                distinct_per_day(stream, cols)
                if cols is self.distinct
                else counts_per_day(stream, cols),
                available_now,
                interval,
            )
            for table, cols in self._tables()
        ]

    def read(self, spark: SparkSession) -> DataFrame:
        """``event_date`` and all counts, for the days that every query has reached."""
        out = None
        for table, cols in self._tables():
            fields = [T.StructField("event_date", T.DateType())]
            fields += [T.StructField(name, T.LongType()) for name in cols]
            part = table.read(spark, T.StructType(fields))
            out = part if out is None else out.join(F.broadcast(part), "event_date")
        return out


def feed_daily_job(root: str) -> DailyJob:
    return DailyJob(
        root,
        distinct={"dau_feed": F.col("user_id"), "posts": F.col("post_id")},
        counts={
            "likes": F.count_if(equals("action", "like")),
            "views": F.count_if(equals("action", "view")),
        },
    )


def read_feed_daily(spark: SparkSession, job: DailyJob) -> DataFrame:
    return job.read(spark).select(
        "event_date", "likes", "views", ratio("likes", "views").alias("ctr"), "dau_feed", "posts"
    )


def messenger_daily_job(root: str) -> DailyJob:
    return DailyJob(
        root, distinct={"dau_mess": F.col("user_id")}, counts={"count_mess": F.count("user_id")}
    )


def active_users_job(root: str) -> DailyJob:
    """Over the rows of both tables; see ``activity_stream``."""
    user = F.col("user_id")
    return DailyJob(
        root,
        distinct={
            "users": user,
            "u_android": F.when(equals("os", "Android"), user),
            "u_ios": F.when(equals("os", "iOS"), user),
        },
        counts={},
    )


def activity_stream(feed: DataFrame, messages: DataFrame) -> DataFrame:
    cols = ["time", "user_id", "os"]
    return feed.select(*cols).unionByName(messages.select(*cols))


# First seen per user and source, and new users ---------------------------------------------

PAIR_DAY_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("event_date", T.DateType()),
    ]
)


def pairs_stream(feed: DataFrame, messages: DataFrame) -> DataFrame:
    cols = ["time", "user_id", "source"]
    return feed.select(*cols).unionByName(messages.select(*cols))


def _pair_days(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("user_id").isNotNull()).select(
        "user_id", "source", to_day("time").alias("event_date")
    )


def first_seen_table(root: str) -> KeyedMinTable:
    return KeyedMinTable(
        root,
        PAIR_DAY_SCHEMA,
        keys=["user_id", "source"],
        value="event_date",
        contribute=_pair_days,
    )


class NewUsersJob:
    """New users per day from a stream of both tables' rows.

    A late row can make its own day new and end the newness of a day up to ``lookback - 1`` later.
    So the stream keeps what that depends on, each user's active days by source, each once; the
    counts are taken from this compact table when it is read.
    """

    def __init__(self, root: str, lookback: int = LOOKBACK):
        self.root, self.lookback = root, lookback

    def start(
        self, stream: DataFrame, available_now: bool = True, interval: str | None = None
    ) -> list[StreamingQuery]:
        writer = (
            _pair_days(stream)
            .dropDuplicates(PAIR_DAY_SCHEMA.names)
            .writeStream.format("parquet")
            .option("checkpointLocation", os.path.join(self.root, "_checkpoint"))
        )
        if available_now:
            writer = writer.trigger(availableNow=True)
        elif interval:
            writer = writer.trigger(processingTime=interval)
        return [writer.start(os.path.join(self.root, "pair-days"))]

    def read(self, spark: SparkSession) -> DataFrame:
        """``event_date, new_users, org_users, ads_users`` of every day with a new user."""
        kept = read_or_empty(spark, os.path.join(self.root, "pair-days"), PAIR_DAY_SCHEMA)
        return count_new_users(pair_days_from(kept).where(is_new(self.lookback)), ["event_date"])


# Runnable forms over a data folder ---------------------------------------------------------


# Spark conf key naming a shared folder for progress and state. With it, a job called again goes on
# where it stopped; without it, each call starts anew. Use one folder for one set of tables.
STATE_KEY = "dailypulse.stream.state"


def _run_root(spark: SparkSession, name: str) -> str:
    configured = spark.conf.get(STATE_KEY, None)
    if configured:
        return os.path.join(configured, name)
    return os.path.join(shared_dir(spark), f"dailypulse-stream-{uuid.uuid4().hex}", name)


def _feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_stream(spark, table_path(data_dir, "feed_actions"), FEED_SCHEMA, "feed_actions")


def _message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_stream(
        spark, table_path(data_dir, "message_actions"), MESSAGE_SCHEMA, "message_actions"
    )


def run_to_end(queries: list[StreamingQuery]) -> None:
    """Wait for queries that stop by themselves; raises what stopped one before its end."""
    for query in queries:
        query.awaitTermination()


def feed_daily_stream_query(spark: SparkSession, data_dir: str) -> DataFrame:
    job = feed_daily_job(_run_root(spark, "feed_daily"))
    run_to_end(job.start(_feed_stream(spark, data_dir)))
    return read_feed_daily(spark, job)


def messenger_daily_stream_query(spark: SparkSession, data_dir: str) -> DataFrame:
    job = messenger_daily_job(_run_root(spark, "messenger_daily"))
    run_to_end(job.start(_message_stream(spark, data_dir)))
    return job.read(spark)


def app_active_users_stream_query(spark: SparkSession, data_dir: str) -> DataFrame:
    job = active_users_job(_run_root(spark, "app_active_users"))
    stream = activity_stream(_feed_stream(spark, data_dir), _message_stream(spark, data_dir))
    run_to_end(job.start(stream))
    return job.read(spark)


def first_seen_stream_query(spark: SparkSession, data_dir: str) -> DataFrame:
    root = _run_root(spark, "first_seen")
    table = first_seen_table(root)
    stream = pairs_stream(_feed_stream(spark, data_dir), _message_stream(spark, data_dir))
    run_to_end([table.start(stream, os.path.join(root, "_checkpoint"))])
    return table.read(spark)


def new_users_rolling_stream_query(spark: SparkSession, data_dir: str) -> DataFrame:
    job = NewUsersJob(_run_root(spark, "new_users_rolling"))
    stream = pairs_stream(_feed_stream(spark, data_dir), _message_stream(spark, data_dir))
    run_to_end(job.start(stream))
    return job.read(spark)
