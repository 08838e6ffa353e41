"""Schema-checked readers.

The event tables have no DDL of their own, so each read checks that the required columns exist
with the declared types and fails before any job runs otherwise. Values are never changed on
read: no trimming, case folding, null filling, deduplication or time-zone shift.

A table path may be a single Parquet file or a dataset directory. A directory laid out by an
``event_date`` partition column (see ``sinks.layout.write_by_day``) keeps that column, so window
filters prune whole partitions.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FEED_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("post_id", T.LongType()),
        T.StructField("action", T.StringType()),
        T.StructField("time", T.TimestampNTZType()),
        T.StructField("os", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("receiver_id", T.LongType()),
        T.StructField("time", T.TimestampNTZType()),
        T.StructField("os", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("report", T.StringType()),
        T.StructField("as_of", T.DateType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("attempt", T.IntegerType()),
    ]
)

ARCHIVE_SCHEMA = T.StructType(
    [
        T.StructField("report", T.StringType()),
        T.StructField("report_date", T.DateType()),
        T.StructField("body", T.StringType()),
        T.StructField("published_at", T.TimestampNTZType()),
    ]
)

# Table names as registered for SQL, and their declared schemas.
SCHEMAS = {
    "feed_actions": FEED_SCHEMA,
    "message_actions": MESSAGE_SCHEMA,
    "report_requests": REQUEST_SCHEMA,
    "report_archive": ARCHIVE_SCHEMA,
}

# Optional layout column kept when present; it is derived from ``time`` and used for pruning.
PARTITION_COLUMN = "event_date"


class SchemaMismatch(ValueError):
    """A table lacks a required column or stores it with another type."""


def check_schema(df: DataFrame, expected: T.StructType, name: str) -> None:
    """Raise ``SchemaMismatch`` naming every missing or mistyped column."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in expected.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name} ({field.dataType.simpleString()})")
        elif actual[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {actual[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def conform(df: DataFrame, expected: T.StructType, name: str) -> DataFrame:
    """Check ``df`` against ``expected`` and keep the declared columns in declared order.

    Works for batch and streaming frames alike; the check runs on the driver before any data is
    read.
    """
    check_schema(df, expected, name)
    cols = [f.name for f in expected.fields]
    if PARTITION_COLUMN in df.columns and PARTITION_COLUMN not in cols:
        cols.append(PARTITION_COLUMN)
    return df.select(*cols)


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one of the known tables from Parquet and check its schema."""
    return conform(spark.read.parquet(path), SCHEMAS[name], name)


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, "feed_actions")


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, "message_actions")


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, "report_requests")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, "report_archive")


def table_path(data_dir: str, name: str) -> str:
    """``<data_dir>/<name>.parquet``: the layout of a folder holding the four tables."""
    return os.path.join(data_dir, f"{name}.parquet")


@dataclass(frozen=True)
class EventTables:
    """The two event tables of one data folder, read and checked."""

    feed: DataFrame
    messages: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "EventTables":
        return cls(
            feed=read_feed(spark, table_path(data_dir, "feed_actions")),
            messages=read_messages(spark, table_path(data_dir, "message_actions")),
        )
