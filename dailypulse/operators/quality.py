"""Daily data-quality profiles of the raw event tables. No row is removed or changed.

Repeated rows are counted as rows minus distinct rows, two rows being equal when every column
(``ingested_at`` included) is equal and NULLs match NULLs. That needs one aggregation keyed by the
whole row; its output (one row per distinct row, with a multiplicity) then feeds every other count
of the profile, so the table is scanned once and shuffled once. Identical copies of a hot row are
collapsed by map-side partial aggregation before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dailypulse.functions.dates import run_time, to_day
from dailypulse.sources.tables import FEED_SCHEMA, MESSAGE_SCHEMA, check_schema

CANONICAL_ACTIONS = ["view", "like"]
CANONICAL_OS = ["Android", "iOS"]
CANONICAL_SOURCES = ["organic", "ads"]


def _other(col: str, allowed: list[str]) -> Column:
    """NULL or not exactly one of ``allowed``."""
    return F.col(col).isNull() | ~F.col(col).isin(allowed)


def _profile(df: DataFrame, counters: dict[str, Column]) -> DataFrame:
    distinct_rows = df.groupBy(*df.columns).agg(F.count("*").alias("n"))
    late = F.col("ingested_at") >= run_time(F.date_add(to_day("time"), 1))
    n = F.col("n")
    aggs = [F.sum(n).alias("total_rows")]
    aggs += [F.sum(F.when(c, n).otherwise(0)).alias(name) for name, c in counters.items()]
    aggs += [
        F.sum(n - 1).alias("repeat_rows"),
        F.sum(F.when(late, n).otherwise(0)).alias("late_rows"),
    ]
    return distinct_rows.groupBy(to_day("time").alias("event_date")).agg(*aggs)


def feed_quality_report(feed: DataFrame) -> DataFrame:
    """Per day: rows, NULL users and posts, non-canonical values, repeats and late rows."""
    check_schema(feed, FEED_SCHEMA, "feed_actions")
    cols = FEED_SCHEMA.fieldNames()
    return _profile(
        feed.select(*cols),
        {
            "null_user_rows": F.col("user_id").isNull(),
            "null_post_rows": F.col("post_id").isNull(),
            "other_action_rows": _other("action", CANONICAL_ACTIONS),
            "other_os_rows": _other("os", CANONICAL_OS),
            "other_source_rows": _other("source", CANONICAL_SOURCES),
        },
    )


def message_quality_report(messages: DataFrame) -> DataFrame:
    """Per day: rows, NULL senders and receivers, self-messages, non-canonical values, repeats
    and late rows."""
    check_schema(messages, MESSAGE_SCHEMA, "message_actions")
    cols = MESSAGE_SCHEMA.fieldNames()
    return _profile(
        messages.select(*cols),
        {
            "null_user_rows": F.col("user_id").isNull(),
            "null_receiver_rows": F.col("receiver_id").isNull(),
            "self_rows": F.coalesce(F.col("user_id") == F.col("receiver_id"), F.lit(False)),
            "other_os_rows": _other("os", CANONICAL_OS),
            "other_source_rows": _other("source", CANONICAL_SOURCES),
        },
    )
