"""Report requests and the published-report archive.

Both tables are small and do not grow with the events: one row per requested run or published
report. Joins against them are still written as ordinary joins, and only the bounded sets
(distinct run dates, distinct report keys) are broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dailypulse.functions.dates import to_day

REPORTS = ["feed", "app"]


def _rejection_reason() -> Column:
    report_ok = F.col("report").isin(REPORTS)
    return (
        F.when(F.col("report").isNull(), F.lit("missing report name"))
        .when(~report_ok, F.lit("unknown report name"))
        .when(F.col("as_of").isNull(), F.lit("missing run date"))
    )


def valid_requests(requests: DataFrame) -> DataFrame:
    """Request rows naming exactly ``'feed'`` or ``'app'`` with a run date."""
    return requests.where(F.col("report").isin(REPORTS) & F.col("as_of").isNotNull())


def rejected_report_requests(requests: DataFrame) -> DataFrame:
    """Request rows that are not run, each with the reason."""
    return requests.withColumn("reason", _rejection_reason()).where(F.col("reason").isNotNull())


def resolve_report_requests(requests: DataFrame) -> DataFrame:
    """Distinct ``(report, as_of)`` runs to execute, collapsing retries and repeats."""
    return (
        valid_requests(requests)
        .groupBy("report", "as_of")
        .agg(
            F.count("*").alias("requests"),
            F.min("requested_at").alias("first_requested_at"),
            F.max("attempt").alias("last_attempt"),
        )
        .select(
            "report",
            "as_of",
            F.date_sub("as_of", 1).alias("report_date"),
            "requests",
            "first_requested_at",
            "last_attempt",
        )
    )


def requested_run_dates(requests: DataFrame, report: str) -> DataFrame:
    """Distinct valid run dates requested for one report."""
    return valid_requests(requests).where(F.col("report") == report).select("as_of").distinct()


def unpublished_requests(requests: DataFrame, archive: DataFrame) -> DataFrame:
    """Resolved requests whose report and date have no row in the archive."""
    published = archive.select("report", "report_date").distinct()
    return (
        resolve_report_requests(requests)
        .join(published, ["report", "report_date"], "left_anti")
        .select("report", "as_of", "report_date", "first_requested_at")
    )


def published_reports_latest(archive: DataFrame) -> DataFrame:
    """The latest text per ``(report, report_date)``, with the number of copies.

    Latest means the greatest ``published_at``, ties broken by the greatest body in code-point
    order (binary string order, which for UTF-8 is code-point order). Bodies are returned byte
    for byte.
    """
    latest = F.max(F.struct("published_at", "body"))
    return (
        archive.groupBy("report", "report_date")
        .agg(latest.alias("latest"), F.count("*").alias("copies"))
        .select(
            "report",
            "report_date",
            F.col("latest.body").alias("body"),
            F.col("latest.published_at").alias("published_at"),
            "copies",
        )
    )


def missing_report_dates(feed: DataFrame, messages: DataFrame, archive: DataFrame) -> DataFrame:
    """Report dates inside the data's range with no published report.

    The range of ``'feed'`` spans the feed's first to last day; that of ``'app'`` spans either
    table. Days inside a range without events are candidates too.
    """

    def span(events: DataFrame, reports: list[str]) -> DataFrame:
        bounds = events.agg(F.min("time").alias("first"), F.max("time").alias("last"))
        return bounds.select(F.explode(F.array(*map(F.lit, reports))).alias("report"), "*")

    spans = span(feed, ["feed", "app"]).unionByName(span(messages, ["app"]))
    days = F.sequence(to_day(F.min("first")), to_day(F.max("last")))
    candidates = (
        spans.where(F.col("first").isNotNull())
        .groupBy("report")
        .agg(days.alias("days"))
        .select("report", F.explode("days").alias("report_date"))
    )
    published = archive.select("report", "report_date").distinct()
    return candidates.join(published, ["report", "report_date"], "left_anti").select(
        "report", "report_date", F.date_add("report_date", 1).alias("as_of")
    )
