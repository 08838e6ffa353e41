"""Runnable queries: each takes ``(spark, data_dir)`` and returns a lazy DataFrame.

``data_dir`` holds the tables as ``<name>.parquet``. The run date comes from the Spark conf key
``dailypulse.as_of`` (``yyyy-MM-dd``) and defaults to ``DEFAULT_AS_OF``, the run after the last
complete day of the bundled sample tables. Window lengths are the reports' own: seven days for
the feed report, eight days and a thirty-day lookback for the app report.

Jobs that publish write into a report store under ``dailypulse.store`` (a shared folder) or,
when that is unset, a fresh folder under the session's checkpoint directory.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from dailypulse.functions.dates import as_date
from dailypulse.operators import (
    acquisition,
    activity,
    alerts,
    approx,
    arrivals,
    audience,
    audit,
    churn,
    compare,
    engagement,
    experiments,
    funnel,
    quality,
    reports,
    requests,
    rollup,
)
from dailypulse.sources import sql as sql_source
from dailypulse.sources.tables import (
    FEED_SCHEMA,
    MESSAGE_SCHEMA,
    EventTables,
    read_archive,
    read_requests,
    table_path,
)

DEFAULT_AS_OF = dt.date(2026, 6, 1)
# A week earlier, so that the sample tables also tell who stayed away.
CHURN_AS_OF = DEFAULT_AS_OF - dt.timedelta(days=7)
AS_OF_KEY = "dailypulse.as_of"
SQL_KEY = "dailypulse.sql"
FEED_DAYS = 7
APP_DAYS = 8
LOOKBACK = 30


def run_date(spark: SparkSession, default: dt.date = DEFAULT_AS_OF) -> dt.date:
    """The configured run date, or ``default``."""
    value = spark.conf.get(AS_OF_KEY, None)
    return as_date(value) if value else default


def _events(spark: SparkSession, data_dir: str) -> EventTables:
    return EventTables.load(spark, data_dir)


# Scans and SQL ---------------------------------------------------------------------------


def scan_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return _events(spark, data_dir).feed.select(*FEED_SCHEMA.fieldNames())


def scan_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return _events(spark, data_dir).messages.select(*MESSAGE_SCHEMA.fieldNames())


def sql_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SQL text in ``dailypulse.sql`` (default: daily users) over both event tables."""
    ev = _events(spark, data_dir)
    tables = {"feed_actions": ev.feed, "message_actions": ev.messages}
    text = spark.conf.get(SQL_KEY, None) or sql_source.DAILY_USERS_SPARK_SQL
    return sql_source.run_sql(spark, text, tables, run_date(spark))


# Windowed report parts -------------------------------------------------------------------


def feed_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.feed_kpis(_events(spark, data_dir).feed, run_date(spark), FEED_DAYS)


def feed_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.feed_daily(_events(spark, data_dir).feed, run_date(spark), APP_DAYS)


def messenger_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.messenger_daily(_events(spark, data_dir).messages, run_date(spark), APP_DAYS)


def app_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = _events(spark, data_dir)
    return activity.app_active_users(ev.feed, ev.messages, run_date(spark), APP_DAYS)


def first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = _events(spark, data_dir)
    return acquisition.first_seen(ev.feed, ev.messages, run_date(spark), LOOKBACK)


def new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = _events(spark, data_dir)
    return acquisition.new_users(ev.feed, ev.messages, run_date(spark), APP_DAYS, LOOKBACK)


def app_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = _events(spark, data_dir)
    return compare.app_daily(ev.feed, ev.messages, run_date(spark), APP_DAYS, LOOKBACK)


def feed_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report date's feed values; only that day is read (the KPIs of a one-day window)."""
    as_of = run_date(spark)
    kpis = activity.feed_kpis(_events(spark, data_dir).feed, as_of, days=1)
    return compare.feed_snapshot(kpis, as_of)


def _app_daily_unordered(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = _events(spark, data_dir)
    return compare.app_daily(
        ev.feed, ev.messages, run_date(spark), APP_DAYS, LOOKBACK, ordered=False
    )


def app_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return compare.app_snapshot(_app_daily_unordered(spark, data_dir), run_date(spark))


def feed_report_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.feed_report_text(feed_snapshot(spark, data_dir))


def app_report_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.app_report_text(app_snapshot(spark, data_dir))


def feed_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.feed_chart_series(feed_kpis(spark, data_dir))


def app_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.app_chart_series(_app_daily_unordered(spark, data_dir))


# Whole-history series --------------------------------------------------------------------


def user_day_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = _events(spark, data_dir)
    return activity.user_day_activity(ev.feed, ev.messages)


def feed_daily_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.feed_daily_history(_events(spark, data_dir).feed)


def messenger_daily_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.messenger_daily_history(_events(spark, data_dir).messages)


def app_active_users_history(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = _events(spark, data_dir)
    return activity.app_active_users_history(ev.feed, ev.messages)


def first_seen_ever(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = _events(spark, data_dir)
    return acquisition.first_seen_ever(ev.feed, ev.messages)


def new_users_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = _events(spark, data_dir)
    return acquisition.new_users_rolling(ev.feed, ev.messages, LOOKBACK)


def app_daily_history(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = _events(spark, data_dir)
    return compare.app_daily_history(ev.feed, ev.messages, LOOKBACK)


def app_snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = _events(spark, data_dir)
    return compare.app_snapshot_history(ev.feed, ev.messages, APP_DAYS, LOOKBACK)


def user_day_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = _events(spark, data_dir)
    return rollup.user_day_rollup(ev.feed, ev.messages)


def active_users_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = _events(spark, data_dir)
    return compare.active_users_changes(ev.feed, ev.messages)


# Audience and engagement -----------------------------------------------------------------


def active_users_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = _events(spark, data_dir)
    return audience.active_users_rolling(ev.feed, ev.messages)


def audience_flow_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = _events(spark, data_dir)
    return audience.audience_flow_weekly(ev.feed, ev.messages)


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """New users who are active again 1, 7 and 28 days later."""
    ev = _events(spark, data_dir)
    return audience.new_user_retention(ev.feed, ev.messages, (1, 7, 28), LOOKBACK)


def app_sessions_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = _events(spark, data_dir)
    return engagement.app_sessions_daily(ev.feed, ev.messages)


def messenger_pairs_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.messenger_pairs_daily(_events(spark, data_dir).messages)


def post_engagement_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.post_engagement_daily(_events(spark, data_dir).feed)


def newcomer_funnel_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = _events(spark, data_dir)
    return funnel.newcomer_funnel_weekly(ev.feed, ev.messages)


def churn_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = _events(spark, data_dir)
    return churn.churn_risk(ev.feed, ev.messages, run_date(spark, CHURN_AS_OF))


def hourly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = _events(spark, data_dir)
    return alerts.hourly_alerts(ev.feed, ev.messages)


def ctr_split_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiments.ctr_split_check(_events(spark, data_dir).feed)


# Late arrivals and data quality ----------------------------------------------------------


def feed_daily_as_reported(spark: SparkSession, data_dir: str) -> DataFrame:
    return arrivals.feed_daily_as_reported(_events(spark, data_dir).feed)


def feed_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    return arrivals.feed_restatement(_events(spark, data_dir).feed)


def messenger_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    return arrivals.messenger_restatement(_events(spark, data_dir).messages)


def app_snapshot_as_reported(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = _events(spark, data_dir)
    return arrivals.app_snapshot_as_reported(
        ev.feed, ev.messages, run_date(spark), APP_DAYS, LOOKBACK
    )


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.feed_quality_report(_events(spark, data_dir).feed)


def message_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.message_quality_report(_events(spark, data_dir).messages)


def feed_distinct_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.feed_distinct_approx(_events(spark, data_dir).feed)


def app_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = _events(spark, data_dir)
    return approx.app_users_approx(ev.feed, ev.messages)


# Requests and published reports ----------------------------------------------------------


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_requests(spark, table_path(data_dir, "report_requests"))


def _archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_archive(spark, table_path(data_dir, "report_archive"))


def resolve_report_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.resolve_report_requests(_requests(spark, data_dir))


def rejected_report_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.rejected_report_requests(_requests(spark, data_dir))


def unpublished_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.unpublished_requests(_requests(spark, data_dir), _archive(spark, data_dir))


def published_reports_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.published_reports_latest(_archive(spark, data_dir))


def missing_report_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = _events(spark, data_dir)
    return requests.missing_report_dates(ev.feed, ev.messages, _archive(spark, data_dir))


def published_reports_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = _events(spark, data_dir)
    return audit.published_reports_audit(_archive(spark, data_dir), ev.feed, ev.messages, LOOKBACK)
