"""Report jobs: compute one run's report, publish its text and chart, return the text.

Each job plans its whole computation lazily, materializes the small daily frame it needs once
(``checkpoint`` into the session's shared checkpoint folder, so the text, the chart and the
presence check reuse it instead of rescanning the events), fails before writing anything when the
report date is missing, and then publishes through the report store, replacing only its own
``(report, report_date)``.

Backfills run many run dates in one job: the run-independent daily metrics are computed once and
the run-dependent new-user counts for all requested runs in one pass (see
``operators.acquisition.new_users_by_run``), so the cost does not grow with a loop over dates.
"""

from __future__ import annotations

import datetime as dt
import logging
import os
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailypulse.functions.dates import as_date, days_before, in_stretches, to_day
from dailypulse.operators import activity, cleaning, compare, reports
from dailypulse.operators import requests as req
from dailypulse.plans import catalog
from dailypulse.plans.reuse import checkpointed
from dailypulse.sinks.day_store import DayStore
from dailypulse.sinks.report_store import ReportStore
from dailypulse.sources.tables import EventTables, read_archive, read_requests, table_path

log = logging.getLogger(__name__)

# Schedule of the daily entry point: 11:00 every day, two retries five minutes apart.
SCHEDULE_CRON = "0 11 * * *"
RETRIES = 2
RETRY_DELAY_SECONDS = 300


class ReportDateMissing(RuntimeError):
    """The run's report date has no row to report; nothing was written."""


def _text_rows(store: ReportStore, report: str, report_date: dt.date) -> DataFrame:
    return (
        store.read_text()
        .where((F.col("report") == report) & (F.col("report_date") == F.lit(report_date)))
        .select(*reports.REPORT_COLUMNS)
    )


def feed_report_job(
    feed: DataFrame, as_of: dt.date, store: ReportStore, days: int = 7
) -> DataFrame:
    """Publish the feed report for ``as_of`` and return its text row as written."""
    as_of = as_date(as_of)
    d = days_before(as_of, 1)
    kpis = checkpointed(activity.feed_kpis(feed, as_of, days))
    text = reports.feed_report_text(compare.feed_snapshot(kpis, as_of))
    if text.isEmpty():
        raise ReportDateMissing(f"feed report: no feed rows on {d}")
    chart = reports.feed_chart_series(kpis).select(
        F.lit("feed").alias("report"), F.lit(d).alias("report_date"), *reports.CHART_COLUMNS
    )
    store.publish(text, chart)
    return _text_rows(store, "feed", d)


def app_report_job(
    feed: DataFrame,
    messages: DataFrame,
    as_of: dt.date,
    store: ReportStore,
    days: int = 8,
    lookback: int = 30,
) -> DataFrame:
    """Publish the whole-app report for ``as_of`` and return its text row as written."""
    as_of = as_date(as_of)
    d = days_before(as_of, 1)
    daily = checkpointed(
        compare.app_daily(feed, messages, as_of, days, lookback)
    )
    text = reports.app_report_text(compare.app_snapshot(daily, as_of))
    if text.isEmpty():
        raise ReportDateMissing(f"app report: {d} is missing from the app daily series")
    chart = reports.app_chart_series(daily).select(
        F.lit("app").alias("report"), F.lit(d).alias("report_date"), *reports.CHART_COLUMNS
    )
    store.publish(text, chart)
    return _text_rows(store, "app", d)


def with_retries(
    run: Callable[[], DataFrame],
    retries: int = RETRIES,
    delay_seconds: float = RETRY_DELAY_SECONDS,
    sleep: Callable[[float], None] = time.sleep,
) -> DataFrame | None:
    """Run ``run`` up to ``1 + retries`` times, ``delay_seconds`` apart; None if all fail."""
    for attempt in range(retries + 1):
        try:
            return run()
        except Exception:
            log.exception("attempt %d of %d failed", attempt + 1, retries + 1)
            if attempt < retries:
                sleep(delay_seconds)
    return None


def daily_reports_entry(
    spark: SparkSession,
    events: EventTables,
    as_of: dt.date,
    store: ReportStore,
    retries: int = RETRIES,
    delay_seconds: float = RETRY_DELAY_SECONDS,
    sleep: Callable[[float], None] = time.sleep,
) -> DataFrame:
    """The scheduled daily run: both reports for one explicit run date, each on its own.

    A report that still fails after its retries returns no row and does not stop the other. Only
    ``as_of`` is run: missed run dates are not caught up (use the backfills for that).
    """
    jobs = [
        lambda: feed_report_job(events.feed, as_of, store),
        lambda: app_report_job(events.feed, events.messages, as_of, store),
    ]
    # Both reports are submitted at once from two driver threads; Spark schedules their stages
    # side by side, and each thread retries its own report.
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        results = list(pool.map(lambda job: with_retries(job, retries, delay_seconds, sleep), jobs))
    out = spark.createDataFrame([], "report string, report_date date, body string")
    for rows in results:
        if rows is not None:
            out = out.unionByName(rows)
    return out


def _requested_days(runs: DataFrame, before: int) -> list[tuple[dt.date, dt.date]]:
    """The stretches of event days that any requested run reads, each ``[start, end)``.

    A run reads the ``before`` days up to its date. Run dates are few (requests don't grow with the
    events), so they are collected, and runs whose days touch share a stretch. A backfill of last
    week opens only these days, even if a stray request names a date years ago.
    """
    stretches: list[tuple[dt.date, dt.date]] = []
    for (as_of,) in runs.orderBy("as_of").collect():
        start = days_before(as_of, before)
        if stretches and start <= stretches[-1][1]:
            start = stretches.pop()[0]
        stretches.append((start, as_of))
    return stretches


def feed_report_backfill(
    feed: DataFrame, requests: DataFrame, store: ReportStore, days: int = 7
) -> DataFrame:
    """Publish the feed report of every distinct requested run date in one job.

    Returns one row per run whose report date has feed rows: ``as_of`` and the feed snapshot.
    Runs without data write nothing and do not stop the others.
    """
    runs = checkpointed(req.requested_run_dates(requests, "feed"))
    feed = in_stretches(feed, _requested_days(runs, days))
    history = checkpointed(
        activity.feed_daily_history(feed).drop("posts").withColumnRenamed("dau_feed", "dau")
    )
    snaps = runs.join(
        history.withColumnRenamed("event_date", "report_date"),
        F.col("report_date") == F.date_sub("as_of", 1),
    ).select("as_of", "report_date", "views", "likes", "dau", "ctr")
    snaps = checkpointed(snaps)
    back = F.explode(F.sequence(F.lit(1), F.lit(days))).alias("k")
    offsets = snaps.select("as_of", "report_date", back)
    window_days = offsets.withColumn("event_date", F.date_sub("as_of", F.col("k")))
    kpis = window_days.join(F.broadcast(history), "event_date").drop("k")
    chart = reports.feed_chart_series(kpis, ["report_date", "event_date"]).withColumn(
        "report", F.lit("feed")
    )
    store.publish(reports.feed_report_text(snaps), chart)
    return snaps


def app_report_backfill(
    feed: DataFrame,
    messages: DataFrame,
    requests: DataFrame,
    store: ReportStore,
    days: int = 8,
    lookback: int = 30,
) -> DataFrame:
    """Publish the app report of every distinct requested run date in one job, each run with
    its own window and lookback.

    Returns one row per run whose snapshot exists: ``as_of`` and every snapshot column.
    """
    runs = checkpointed(req.requested_run_dates(requests, "app"))
    needed = _requested_days(runs, max(days, lookback))
    feed, messages = in_stretches(feed, needed), in_stretches(messages, needed)
    daily_runs = checkpointed(
        compare.app_daily_runs(feed, messages, days, lookback, runs)
    )
    snaps = compare.snapshots_from_runs(daily_runs)
    published = snaps.select("as_of", "report_date")
    chart = (
        reports.app_chart_series(daily_runs, ["as_of", "event_date"])
        .join(published, "as_of", "left_semi")
        .select(
            F.lit("app").alias("report"),
            F.date_sub("as_of", 1).alias("report_date"),
            *reports.CHART_COLUMNS,
        )
    )
    store.publish(reports.app_report_text(snaps), chart)
    return snaps.select("as_of", *compare.APP_SNAPSHOT_COLUMNS)


def publish_report(events: EventTables, as_of: dt.date, store: ReportStore) -> DataFrame:
    """Publish both reports of one run into the store and return the whole text table.

    A report whose date has no data leaves its earlier rows in place. Any other error is raised.
    """
    as_of = as_date(as_of)
    for job in (
        lambda: feed_report_job(events.feed, as_of, store),
        lambda: app_report_job(events.feed, events.messages, as_of, store),
    ):
        try:
            job()
        except ReportDateMissing as missing:
            log.warning("%s", missing)
    return store.read_text()


def clean_activity_job(
    events: EventTables, store: DayStore, days: tuple[dt.date, dt.date] | None = None
) -> DataFrame:
    """Write the clean activity of both tables and what was unusable; return the clean table.

    ``days`` names the first and last day to write anew, by default all that the tables hold. The
    store's ``clean`` table has every usable action once, ``quarantine`` the other rows as stored,
    each with its reasons. Days outside stay as they were.
    """
    if days is None:
        times = events.feed.select("time").unionByName(events.messages.select("time"))
        span = times.agg(*[to_day(f("time")).alias(f.__name__) for f in (F.min, F.max)]).first()
        days = (span["min"], span["max"]) if span["min"] else None
    stretch = [(days[0], days[1] + dt.timedelta(days=1))] if days else []
    feed, messages = (in_stretches(table, stretch) for table in (events.feed, events.messages))
    clean = cleaning.clean_activity(feed, messages)
    if days is None:  # nothing to write
        return clean
    store.write({"clean": clean, "quarantine": cleaning.quarantined(feed, messages)}, *days)
    return store.read("clean", clean.schema)


# Runnable forms over a data folder ---------------------------------------------------------


def feed_report_job_query(spark: SparkSession, data_dir: str) -> DataFrame:
    store = ReportStore.configured(spark)
    return feed_report_job(EventTables.load(spark, data_dir).feed, catalog.run_date(spark), store)


def app_report_job_query(spark: SparkSession, data_dir: str) -> DataFrame:
    store = ReportStore.configured(spark)
    ev = EventTables.load(spark, data_dir)
    return app_report_job(ev.feed, ev.messages, catalog.run_date(spark), store)


def daily_reports_entry_query(spark: SparkSession, data_dir: str) -> DataFrame:
    store = ReportStore.configured(spark)
    ev = EventTables.load(spark, data_dir)
    return daily_reports_entry(spark, ev, catalog.run_date(spark), store)


def feed_report_backfill_query(spark: SparkSession, data_dir: str) -> DataFrame:
    store = ReportStore.configured(spark)
    feed = EventTables.load(spark, data_dir).feed
    requests = read_requests(spark, table_path(data_dir, "report_requests"))
    return feed_report_backfill(feed, requests, store)


def app_report_backfill_query(spark: SparkSession, data_dir: str) -> DataFrame:
    store = ReportStore.configured(spark)
    ev = EventTables.load(spark, data_dir)
    requests = read_requests(spark, table_path(data_dir, "report_requests"))
    return app_report_backfill(ev.feed, ev.messages, requests, store)


def clean_activity_job_query(spark: SparkSession, data_dir: str) -> DataFrame:
    store = DayStore(spark, os.path.join(ReportStore.configured(spark).root, "activity"))
    return clean_activity_job(EventTables.load(spark, data_dir), store)


def publish_report_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the run's reports into a store that also holds the archive of earlier ones."""
    store = ReportStore.configured(spark)
    store.import_archive(read_archive(spark, table_path(data_dir, "report_archive")))
    ev = EventTables.load(spark, data_dir)
    return publish_report(ev, catalog.run_date(spark), store)
