"""Report jobs: what they publish, idempotent reruns, failures before writing, retries."""

from __future__ import annotations

import datetime as dt
import os
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from dailypulse.functions.dates import in_stretches
from dailypulse.operators import activity, compare, reports
from dailypulse.plans import jobs
from dailypulse.sinks.layout import write_by_day
from dailypulse.sinks.report_store import ReportStore, shared_dir
from dailypulse.sources.tables import EventTables, read_archive, read_requests, table_path
from tests import fixtures


@pytest.fixture(scope="module")
def events(spark, sf001):
    return EventTables.load(spark, sf001)


AS_OF = dt.date(2026, 6, 1)
D = dt.date(2026, 5, 31)


def test_feed_job_publishes_text_and_chart_once(spark, events, scratch_dir):
    store = ReportStore(spark, scratch_dir)
    first = jobs.feed_report_job(events.feed, AS_OF, store).collect()
    again = jobs.feed_report_job(events.feed, AS_OF, store).collect()
    assert [(r.report, r.report_date) for r in again] == [("feed", D)]
    assert first[0].body == again[0].body
    text = store.read_text().collect()
    assert [(r.report, r.report_date) for r in text] == [("feed", D)]
    chart = store.read_chart()
    expected = reports.feed_chart_series(activity.feed_kpis(events.feed, AS_OF)).count()
    assert chart.count() == expected == 28


def test_rerun_keeps_other_reports_and_dates(spark, events, scratch_dir):
    store = ReportStore(spark, scratch_dir)
    jobs.feed_report_job(events.feed, dt.date(2026, 5, 20), store)
    jobs.app_report_job(events.feed, events.messages, AS_OF, store)
    jobs.feed_report_job(events.feed, AS_OF, store)
    jobs.feed_report_job(events.feed, AS_OF, store)
    keys = sorted((r.report, r.report_date) for r in store.read_text().collect())
    assert keys == [("app", D), ("feed", dt.date(2026, 5, 19)), ("feed", D)]
    per_key = store.read_chart().groupBy("report", "report_date").count().collect()
    assert {(r.report, r.report_date): r["count"] for r in per_key} == {
        ("app", D): 48, ("feed", dt.date(2026, 5, 19)): 28, ("feed", D): 28,
    }


@pytest.mark.parametrize("stopped_at", ["chart", "text", "complete"])
def test_stopped_publication_leaves_the_earlier_one(spark, scratch_dir, monkeypatch, stopped_at):
    store = ReportStore(spark, scratch_dir)
    text = "SELECT 'feed' report, DATE'2026-05-31' report_date, '{0}' body"
    chart = (
        "SELECT 'feed' report, DATE'2026-05-31' report_date, DATE'2026-05-30' event_date, "
        "'views' panel, 'views' metric, {0}D value"
    )
    store.publish(spark.sql(text.format("1")), spark.sql(chart.format("1")))
    folder = ReportStore._folder

    def stop(self, table, publication=""):
        if publication and table == stopped_at:
            raise KeyboardInterrupt
        return folder(self, table, publication)

    with monkeypatch.context() as patched:
        patched.setattr(ReportStore, "_folder", stop)
        with pytest.raises(KeyboardInterrupt):
            store.publish(spark.sql(text.format("2")), spark.sql(chart.format("2")))
    assert [r.body for r in store.read_text().collect()] == ["1"]
    assert [r.value for r in store.read_chart().collect()] == [1.0]
    store.publish(spark.sql(text.format("3")), spark.sql(chart.format("3")))
    assert [r.body for r in store.read_text().collect()] == ["3"]
    assert [r.value for r in store.read_chart().collect()] == [3.0]


def test_daily_runs_into_one_store_keep_each_others_reports(spark, sf001, scratch_dir):
    archived = read_archive(spark, table_path(sf001, "report_archive"))
    old = {r.body for r in archived.where(F.col("report_date") == F.lit(D)).collect()}
    spark.conf.set("dailypulse.store", scratch_dir)
    try:
        jobs.publish_report_query(spark, sf001)
        spark.conf.set("dailypulse.as_of", "2026-05-31")
        rows = jobs.publish_report_query(spark, sf001).collect()
    finally:
        spark.conf.unset("dailypulse.store")
        spark.conf.unset("dailypulse.as_of")
    for day in (D, dt.date(2026, 5, 30)):
        found = [r for r in rows if r.report_date == day]
        assert sorted(r.report for r in found) == ["app", "feed"]
        assert not old & {r.body for r in found}


def test_archive_joins_a_store_that_reports_came_to_first(spark, sf001, scratch_dir):
    spark.conf.set("dailypulse.store", scratch_dir)
    try:
        jobs.feed_report_job_query(spark, sf001)
        rows = jobs.publish_report_query(spark, sf001)
    finally:
        spark.conf.unset("dailypulse.store")
    archive = read_archive(spark, table_path(sf001, "report_archive")).select(*rows.columns)
    kept = archive.where(F.col("report_date") != F.lit(D))  # the run replaces both of that day
    assert kept.exceptAll(rows).isEmpty()
    assert rows.count() == kept.count() + 2


def test_cluster_needs_a_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    conf = SimpleNamespace(get=lambda key, default=None: default)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_dir(SimpleNamespace(conf=conf, sparkContext=context))


def test_backfill_opens_only_the_days_it_needs(spark, sf001, scratch_dir):
    path = os.path.join(scratch_dir, "feed_by_day")
    write_by_day(EventTables.load(spark, sf001).feed, path)
    feed = spark.read.parquet(path)
    rows = in_stretches(feed, [(dt.date(2026, 5, 1), dt.date(2026, 5, 4))])
    assert rows.select("event_date").distinct().count() == 3
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan


def test_job_fails_before_writing_when_the_day_is_missing(spark, events, scratch_dir):
    store = ReportStore(spark, scratch_dir)
    with pytest.raises(jobs.ReportDateMissing):
        jobs.feed_report_job(events.feed, dt.date(2027, 1, 1), store)
    with pytest.raises(jobs.ReportDateMissing):
        jobs.app_report_job(events.feed, events.messages, dt.date(2027, 1, 1), store)
    assert store.read_text().count() == 0 and store.read_chart().count() == 0


def test_entry_retries_and_isolates_failures(spark, scratch_dir):
    # On 2024-03-06 the feed report has a report date (March 5) but the app report does not.
    ev = EventTables(fixtures.feed(spark), fixtures.messages(spark))
    store = ReportStore(spark, scratch_dir)
    sleeps = []
    rows = jobs.daily_reports_entry(
        spark, ev, dt.date(2024, 3, 6), store, retries=2, delay_seconds=300, sleep=sleeps.append
    ).collect()
    assert [(r.report, r.report_date) for r in rows] == [("feed", dt.date(2024, 3, 5))]
    assert sleeps == [300, 300]
    assert [r.report for r in store.read_text().collect()] == ["feed"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_publish_keeps_the_archive_apart_from_replaced_keys(spark, data_root, folder, scratch_dir):
    import os

    data_dir = os.path.join(data_root, folder)
    events = EventTables.load(spark, data_dir)
    store = ReportStore(spark, scratch_dir)
    archive = read_archive(spark, table_path(data_dir, "report_archive"))
    store.import_archive(archive)
    out = jobs.publish_report(events, AS_OF, store)
    replaced = F.col("report_date") == F.lit(D)
    kept = archive.where(~replaced)
    assert sorted(map(tuple, out.where(~replaced).collect())) == sorted(
        map(tuple, kept.select(*out.columns).collect())
    )
    new = out.where(replaced).collect()
    assert sorted(r.report for r in new) == ["app", "feed"]
    first_count = out.count()
    again = jobs.publish_report(events, AS_OF, store)
    assert again.count() == first_count


def test_app_backfill_matches_each_run(spark, sf001, events, scratch_dir):
    store = ReportStore(spark, scratch_dir)
    requests = read_requests(spark, table_path(sf001, "report_requests"))
    got = jobs.app_report_backfill(events.feed, events.messages, requests, store).collect()
    assert got
    for row in got[:4]:
        daily = compare.app_daily(events.feed, events.messages, row.as_of)
        snap = compare.app_snapshot(daily, row.as_of).collect()
        assert len(snap) == 1
        assert tuple(snap[0]) == pytest.approx(tuple(row)[1:], nan_ok=True)
    text_keys = {(r.report, r.report_date) for r in store.read_text().collect()}
    assert text_keys == {("app", r.report_date) for r in got}
    charts = store.read_chart().groupBy("report_date").count().collect()
    assert {r.report_date for r in charts} == {r.report_date for r in got}


def test_feed_backfill_writes_one_copy_per_key(spark, sf001, events, scratch_dir):
    store = ReportStore(spark, scratch_dir)
    requests = read_requests(spark, table_path(sf001, "report_requests"))
    first = jobs.feed_report_backfill(events.feed, requests, store).count()
    jobs.feed_report_backfill(events.feed, requests, store)
    text = store.read_text()
    assert text.count() == first
    assert text.groupBy("report", "report_date").count().where("count > 1").count() == 0
    assert store.read_chart().groupBy("report_date").count().where("count > 28").count() == 0
