"""Compare the figures of published reports with what the data say now."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dailypulse.operators.compare import all_days
from dailypulse.operators.requests import REPORTS, published_reports_latest

# The counts that a report's text prints, in order.
PRINTED = {
    "feed": ["views", "likes", "dau"],
    "app": [
        "users",
        "u_android",
        "u_ios",
        "new_users",
        "ads_users",
        "org_users",
        "views",
        "likes",
        "dau_feed",
        "posts",
        "dau_mess",
        "count_mess",
    ],
}

# A whole number that is part of neither a date nor a percentage.
_COUNT = r"(?<![0-9.-])[0-9]+(?![0-9.-])"


def published_reports_audit(
    archive: DataFrame, feed: DataFrame, messages: DataFrame, lookback: int = 30
) -> DataFrame:
    """One row per count of every published report: as printed, as it is now, the difference.

    Of several texts for one report and date the latest counts. A text with more or fewer counts
    than its report has, gives nulls. So do current figures of a day that has no report any more.
    All reports' current figures come from one pass over the data, one row per day.
    """
    latest = published_reports_latest(archive).where(F.col("report").isin(REPORTS))
    counts = F.regexp_extract_all("body", F.lit(_COUNT), F.lit(0))

    def printed(report: str) -> Column:
        names = PRINTED[report]
        whole = F.size("counts") == len(names)
        return F.array(
            *[
                F.struct(
                    F.lit(name).alias("metric"),
                    F.when(whole, F.get("counts", F.lit(i)).try_cast("long")).alias("published"),
                )
                for i, name in enumerate(names)
            ]
        )

    texts = latest.withColumn("counts", counts).select(
        "report", "report_date", F.inline(
            F.when(F.col("report") == "feed", printed("feed")).otherwise(printed("app"))
        )
    )
    days = all_days(feed, messages, lookback).withColumn("dau", F.col("dau_feed"))

    def current(report: str, present: Column) -> Column:
        return F.array(
            *[
                F.struct(
                    F.lit(report).alias("report"),
                    F.lit(name).alias("metric"),
                    F.when(present, F.col(name)).alias("current"),
                )
                for name in PRINTED[report]
            ]
        )

    now = days.select(
        F.col("event_date").alias("report_date"),
        F.inline(
            F.concat(current("feed", F.col("feed_rows") > 0), current("app", F.col("complete")))
        ),
    )
    return texts.join(F.broadcast(now), ["report", "report_date", "metric"], "left").select(
        "report",
        "report_date",
        "metric",
        "published",
        "current",
        (F.col("current") - F.col("published")).alias("difference"),
    )
