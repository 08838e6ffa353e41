"""The clean activity of the whole app: one spelling, one row for each action, nothing unusable.

Clients resend actions that they think were lost, and write platforms and sources in several ways.
The clean rows keep how often each action was sent, so that nothing is lost from the counts.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dailypulse.functions.dates import to_day

SPELLINGS = {
    "action": ["view", "like"],
    "os": ["Android", "iOS", "Web"],
    "source": ["organic", "ads", "referral"],
}
ACTION_COLUMNS = ["product", "user_id", "target_id", "action", "time", "os", "source"]
CLEAN_COLUMNS = ["event_date", *ACTION_COLUMNS, "ingested_at", "copies"]
REQUIRED = ["user_id", "target_id", "action"]


def _folded(col: str) -> Column:
    """Without spaces at the ends and with A-Z in lower case; other letters stay as they are."""
    return F.translate(F.trim(F.col(col)), string.ascii_uppercase, string.ascii_lowercase)


def unified(col: str) -> Column:
    """The known spelling of a value that differs from it only in case and outer spaces."""
    spelled = F.col(col)
    for value in SPELLINGS[col]:
        spelled = F.when(_folded(col) == value.lower(), value).otherwise(spelled)
    return spelled


def unusable_because(**required: Column) -> Column:
    """Names of the ``required`` values that a row lacks; empty for usable rows."""
    return F.filter(
        F.array(*[F.when(value.isNull(), F.lit(name)) for name, value in required.items()]),
        lambda name: name.isNotNull(),
    )


def _reasons(product: str) -> Column:
    if product == "feed":
        return unusable_because(
            user_id=F.col("user_id"), post_id=F.col("post_id"), action=F.col("action")
        )
    return unusable_because(user_id=F.col("user_id"), receiver_id=F.col("receiver_id"))


def clean_activity(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Every usable action of both products once, as ``CLEAN_COLUMNS``.

    Rows that agree in everything but their arrival are one action: it keeps the earliest arrival
    and ``copies``, the number of rows. Values without a known spelling stay as stored.
    """
    sent = [unified("os").alias("os"), unified("source").alias("source"), "ingested_at"]
    actions = feed.select(
        F.lit("feed").alias("product"), "user_id", F.col("post_id").alias("target_id"),
        unified("action").alias("action"), "time", *sent,
    ).unionByName(
        messages.select(
            F.lit("messenger").alias("product"), "user_id", F.col("receiver_id").alias("target_id"),
            F.lit("message").alias("action"), "time", *sent,
        )
    )
    return (
        actions.dropna(subset=REQUIRED)
        .groupBy(*ACTION_COLUMNS)
        .agg(F.min("ingested_at").alias("ingested_at"), F.count("*").alias("copies"))
        .withColumn("event_date", to_day("time"))
        .select(*CLEAN_COLUMNS)
    )


def quarantined(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Rows that lack a user, target or action, as stored, with their ``product`` and ``reasons``.

    A column that only the other table has is null.
    """
    sides = [
        rows.select(F.lit(product).alias("product"), _reasons(product).alias("reasons"), "*").where(
            F.size("reasons") > 0
        )
        for product, rows in (("feed", feed), ("messenger", messages))
    ]
    return sides[0].unionByName(sides[1], allowMissingColumns=True)
