"""Report text and chart series as rows.

A report is one row ``(report, report_date, body)``; its chart is a long table
``(event_date, panel, metric, value)`` that any plotting tool can draw. Both are built from
snapshot and daily frames with JVM expressions only.

Bodies print counts as plain integers, the click-through rate as a two-decimal percentage and
changes as signed two-decimal percentages; a NULL prints ``n/a``. Labels contain no digits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dailypulse.functions.formatting import (
    format_count,
    format_day,
    format_percent,
    format_signed_percent,
)

REPORT_COLUMNS = ["report", "report_date", "body"]
CHART_COLUMNS = ["event_date", "panel", "metric", "value"]

FEED_CHART_METRICS = ["views", "likes", "dau", "ctr"]
APP_CHART_PANELS = {
    "dau": ["users", "u_android", "u_ios"],
    "new_users": ["new_users", "org_users", "ads_users"],
}


def _lines(*parts: Column | str) -> Column:
    return F.concat(*[F.lit(p) if isinstance(p, str) else p for p in parts])


def _with_changes(x: str) -> Column:
    return _lines(
        format_count(x),
        ", ",
        format_signed_percent(f"{x}_dod"),
        " vs previous day, ",
        format_signed_percent(f"{x}_wow"),
        " vs a week before",
    )


def feed_body() -> Column:
    """Feed summary: date, views, likes, DAU and CTR, one per line."""
    return _lines(
        "Feed report for ", format_day("report_date"),
        "\nViews: ", format_count("views"),
        "\nLikes: ", format_count("likes"),
        "\nDAU: ", format_count("dau"),
        "\nCTR: ", format_percent("ctr"),
    )


def app_body() -> Column:
    """Whole-app summary: overall users, then the feed section, then the messenger section."""
    return _lines(
        "App report for ", format_day("report_date"),
        "\nActive users: ", _with_changes("users"),
        "\nAndroid users: ", format_count("u_android"),
        "\niOS users: ", format_count("u_ios"),
        "\nNew users: ", format_count("new_users"),
        "\n  from ads: ", format_count("ads_users"),
        "\n  organic: ", format_count("org_users"),
        "\n\nFeed",
        "\nViews: ", format_count("views"),
        "\nLikes: ", format_count("likes"),
        "\nDAU: ", _with_changes("dau_feed"),
        "\nCTR: ", format_percent("ctr"),
        "\nPosts: ", format_count("posts"),
        "\n\nMessenger",
        "\nDAU: ", _with_changes("dau_mess"),
        "\nMessages: ", format_count("count_mess"),
    )


def feed_report_text(snapshot: DataFrame) -> DataFrame:
    """One ``('feed', report_date, body)`` row per feed snapshot row."""
    return snapshot.select(F.lit("feed").alias("report"), "report_date", feed_body().alias("body"))


def app_report_text(snapshot: DataFrame) -> DataFrame:
    """One ``('app', report_date, body)`` row per app snapshot row."""
    return snapshot.select(F.lit("app").alias("report"), "report_date", app_body().alias("body"))


def unpivot_metrics(
    daily: DataFrame, metrics: list[str], keys: list[str] | None = None
) -> DataFrame:
    """Metric columns to ``(metric, value)`` rows, values as doubles; NULL values are kept."""
    keys = keys or ["event_date"]
    wide = daily.select(*keys, *[F.col(m).cast("double").alias(m) for m in metrics])
    return wide.unpivot(keys, metrics, "metric", "value")


def feed_chart_series(kpis: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Four rows per feed KPI day, one panel per metric."""
    keys = keys or ["event_date"]
    long = unpivot_metrics(kpis, FEED_CHART_METRICS, keys)
    return long.select(*keys, F.col("metric").alias("panel"), "metric", "value")


def app_chart_series(daily: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Six rows per app-daily day: active users in panel ``dau``, new users in ``new_users``."""
    keys = keys or ["event_date"]
    metrics = [m for ms in APP_CHART_PANELS.values() for m in ms]
    long = unpivot_metrics(daily, metrics, keys)
    panel = F.when(F.col("metric").isin(APP_CHART_PANELS["dau"]), F.lit("dau")).otherwise(
        F.lit("new_users")
    )
    return long.select(*keys, panel.alias("panel"), "metric", "value")
