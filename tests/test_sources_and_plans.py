"""Readers, plan shapes and laws of the daily series."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from dailypulse.operators import acquisition, activity, approx, compare
from dailypulse.sinks.layout import write_by_day
from dailypulse.sources.sql import run_sql
from dailypulse.sources.tables import EventTables, SchemaMismatch, read_feed, table_path

AS_OF = dt.date(2026, 6, 1)


@pytest.fixture(scope="module")
def events(spark, sf001):
    return EventTables.load(spark, sf001)

# The same numbers as the feed KPI query, as text.
FEED_KPIS_SPARK_SQL = """
SELECT to_date(time) AS event_date,
       count_if(action = 'like') AS likes,
       count_if(action = 'view') AS views,
       try_divide(CAST(likes AS DOUBLE), views) AS ctr,
       count(DISTINCT user_id) AS dau
FROM feed_actions
WHERE time >= CAST(date_sub(:as_of, 7) AS TIMESTAMP_NTZ)
  AND time < CAST(:as_of AS TIMESTAMP_NTZ)
GROUP BY to_date(time)
ORDER BY event_date
"""


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_missing_or_mistyped_columns_fail_on_read(spark, sf001, scratch_dir):
    feed = spark.read.parquet(table_path(sf001, "feed_actions"))
    feed.drop("action").write.parquet(os.path.join(scratch_dir, "a"))
    feed.withColumn("user_id", F.col("user_id").cast("string")).write.parquet(os.path.join(scratch_dir, "b"))
    with pytest.raises(SchemaMismatch, match="missing column action"):
        read_feed(spark, os.path.join(scratch_dir, "a"))
    with pytest.raises(SchemaMismatch, match="user_id is string"):
        read_feed(spark, os.path.join(scratch_dir, "b"))


def test_scan_changes_no_value(spark, odd):
    raw = spark.read.parquet(table_path(odd, "feed_actions"))
    scanned = read_feed(spark, table_path(odd, "feed_actions"))
    assert scanned.exceptAll(raw).count() == 0 and raw.exceptAll(scanned).count() == 0


def test_window_filter_reaches_the_scan(events):
    plan = _plan(activity.feed_kpis(events.feed, AS_OF))
    assert "PushedFilters: [IsNotNull(time), GreaterThanOrEqual(time,2026-05-25T00:00)" in plan
    assert "ReadSchema: struct<user_id:bigint,action:string,time:timestamp_ntz>" in plan


def test_no_python_in_any_plan(events):
    frames = [
        compare.app_daily(events.feed, events.messages, AS_OF),
        compare.app_snapshot_history(events.feed, events.messages),
        compare.active_users_changes(events.feed, events.messages),
        approx.app_users_approx(events.feed, events.messages),
    ]
    for df in frames:
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan


def test_day_partitioned_layout_prunes_partitions(spark, events, scratch_dir):
    path = os.path.join(scratch_dir, "feed_by_day")
    write_by_day(events.feed, path, files_per_day=2)
    laid_out = read_feed(spark, path)
    assert "event_date" in laid_out.columns
    kpis = activity.feed_kpis(laid_out, AS_OF)
    assert "PartitionFilters: [isnotnull(event_date" in _plan(kpis)
    assert sorted(map(tuple, kpis.collect())) == sorted(
        map(tuple, activity.feed_kpis(events.feed, AS_OF).collect())
    )


def test_sql_text_with_bound_run_date(spark, events):
    tables = {"feed_actions": events.feed}
    got = run_sql(spark, FEED_KPIS_SPARK_SQL, tables, "2026-05-20").collect()
    expected = activity.feed_kpis(events.feed, dt.date(2026, 5, 20)).collect()
    assert got == expected


def test_laws_of_the_app_series(events):
    rows = compare.app_daily_history(events.feed, events.messages).collect()
    assert rows
    for r in rows:
        assert max(r.dau_feed, r.dau_mess) <= r.users <= r.dau_feed + r.dau_mess
        assert r.u_android <= r.users and r.u_ios <= r.users
        assert r.org_users <= r.new_users and r.ads_users <= r.new_users
        assert r.new_users <= r.users


def test_input_order_and_outside_rows_do_not_matter(spark, events):
    base = activity.feed_kpis(events.feed, AS_OF).collect()
    shuffled = events.feed.repartition(7, F.rand(seed=3))
    assert activity.feed_kpis(shuffled, AS_OF).collect() == base
    outside = events.feed.where(F.col("time") < F.lit(dt.datetime(2026, 5, 1)))
    moved = outside.withColumn("time", F.col("time") - F.make_dt_interval(days=F.lit(3)))
    assert activity.feed_kpis(events.feed.unionByName(moved), AS_OF).collect() == base


def test_history_rows_equal_their_runs(events):
    history = {r.event_date: r for r in compare.app_daily_history(events.feed, events.messages).collect()}
    snaps = {r.report_date: r for r in compare.app_snapshot_history(events.feed, events.messages).collect()}
    for as_of in (dt.date(2026, 3, 12), dt.date(2026, 4, 2), dt.date(2026, 5, 9), AS_OF):
        d = as_of - dt.timedelta(days=1)
        daily = compare.app_daily(events.feed, events.messages, as_of)
        row = [r for r in daily.collect() if r.event_date == d]
        snap = compare.app_snapshot(daily, as_of).collect()
        assert (d in history) == bool(row)
        if row:
            assert tuple(history[d]) == pytest.approx(tuple(row[0]))
            assert tuple(snaps[d]) == pytest.approx(tuple(snap[0]), nan_ok=True)


def test_new_users_for_many_runs_equal_each_run(events):
    runs = acquisition.new_users_by_run(events.feed, events.messages).collect()
    for as_of in (dt.date(2026, 3, 5), dt.date(2026, 4, 17), AS_OF):
        direct = sorted(tuple(r) for r in acquisition.new_users(events.feed, events.messages, as_of).collect())
        batch = sorted(tuple(r)[1:] for r in runs if r.as_of == as_of)
        assert batch == direct


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_approximate_counts_within_bounds(spark, data_root, folder):
    events = EventTables.load(spark, os.path.join(data_root, folder))
    exact = {r.event_date: r for r in activity.app_active_users_history(events.feed, events.messages).collect()}
    est = approx.app_users_approx(events.feed, events.messages).collect()
    assert {r.event_date for r in est} == set(exact)
    for r in est:
        for c in ("users", "u_android", "u_ios"):
            truth = exact[r.event_date][c]
            allowed = 3 if truth < 100 else 0.03 * truth
            assert abs(r[c] - truth) <= allowed
    exact_feed = {r.event_date: r for r in activity.feed_daily_history(events.feed).collect()}
    for r in approx.feed_distinct_approx(events.feed).collect():
        for c in ("dau_feed", "posts"):
            truth = exact_feed[r.event_date][c]
            assert abs(r[c] - truth) <= (3 if truth < 100 else 0.03 * truth)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("as_of, days, lookback", [(AS_OF, 8, 30), (dt.date(2026, 4, 9), 8, 9)])
def test_app_series_equals_its_parts(spark, data_root, folder, as_of, days, lookback):
    ev = EventTables.load(spark, os.path.join(data_root, folder))
    parts = [
        activity.feed_daily(ev.feed, as_of, days),
        activity.messenger_daily(ev.messages, as_of, days),
        activity.app_active_users(ev.feed, ev.messages, as_of, days),
        acquisition.new_users(ev.feed, ev.messages, as_of, days, lookback),
    ]
    expected = compare.join_daily(parts).select(*compare.APP_DAILY_COLUMNS)
    series = compare.app_daily(ev.feed, ev.messages, as_of, days, lookback)
    assert series.collect() == expected.orderBy("event_date").collect()
    runs = compare.app_daily_runs(ev.feed, ev.messages, days, lookback)
    of_run = runs.where(F.col("as_of") == F.lit(as_of)).drop("as_of").orderBy("event_date")
    assert of_run.collect() == expected.orderBy("event_date").collect()


def test_app_series_shuffles_each_event_once_per_key(events):
    """One aggregation by user for all users' figures, one by post, one by user and source."""
    plan = _plan(compare.app_daily(events.feed, events.messages, AS_OF))
    assert plan.count("feed_actions.parquet") == 3
    assert plan.count("message_actions.parquet") == 2
    assert plan.count("Exchange hashpartitioning") == 7  # four of events, the rest by day
    changes = _plan(compare.active_users_changes(events.feed, events.messages))
    assert changes.count("feed_actions.parquet") == changes.count("message_actions.parquet") == 1


def test_a_stray_run_date_opens_only_its_own_days(spark, events):
    from dailypulse.functions.dates import in_stretches
    from dailypulse.plans.jobs import _requested_days

    dates = [dt.date(2001, 1, 31), dt.date(2026, 5, 3), dt.date(2026, 5, 9), dt.date(2026, 5, 17)]
    needed = _requested_days(spark.createDataFrame([(d,) for d in dates], "as_of date"), 7)
    assert needed == [
        (dt.date(2001, 1, 24), dt.date(2001, 1, 31)),
        (dt.date(2026, 4, 26), dt.date(2026, 5, 9)),
        (dt.date(2026, 5, 10), dt.date(2026, 5, 17)),
    ]
    read = in_stretches(events.feed, needed)
    days = {row[0] for row in read.select(F.to_date("time")).distinct().collect()}
    assert days == {dt.date(2026, 4, 26) + dt.timedelta(n) for n in range(21)} - {dates[2]}
    assert "Or(" in _plan(read).split("PushedFilters")[1]
    assert in_stretches(events.feed, []).isEmpty()
