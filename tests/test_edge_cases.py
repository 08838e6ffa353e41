"""The hand-built fixture: window edges, gaps, overlapping splits, zero views, repeats, NULLs."""

from __future__ import annotations

import datetime as dt

import pytest

from dailypulse.operators import acquisition, activity, compare, reports
from tests import fixtures

METRICS = [
    "event_date", "likes", "views", "dau_feed", "posts", "dau_mess", "count_mess",
    "users", "u_android", "u_ios", "new_users", "org_users", "ads_users",
]


@pytest.fixture(scope="module")
def tables(spark):
    return fixtures.feed(spark), fixtures.messages(spark)


def test_app_daily_rows(tables):
    feed, messages = tables
    rows = compare.app_daily(feed, messages, fixtures.AS_OF).collect()
    got = [tuple(r[c] for c in METRICS) for r in rows]
    assert got == fixtures.EXPECTED_APP_DAILY
    assert [r.ctr for r in rows] == [0.0, None, pytest.approx(1 / 3)]


def test_day_without_new_users_leaves_the_app_series_only(tables):
    feed, messages = tables
    march5 = dt.date(2024, 3, 5)
    for part in (
        activity.feed_daily(feed, fixtures.AS_OF),
        activity.messenger_daily(messages, fixtures.AS_OF),
        activity.app_active_users(feed, messages, fixtures.AS_OF),
    ):
        assert march5 in [r.event_date for r in part.collect()]
    assert march5 not in [r.event_date for r in compare.app_daily(feed, messages, fixtures.AS_OF).collect()]


def test_changes_look_up_calendar_dates(tables):
    feed, messages = tables
    daily = compare.app_daily(feed, messages, fixtures.AS_OF)
    snap = compare.app_snapshot(daily, fixtures.AS_OF).collect()
    assert len(snap) == 1
    s = snap[0]
    assert (s.users_dod, s.users_wow) == (0.0, 2.0)
    assert (s.dau_feed_dod, s.dau_feed_wow) == (1.0, 1.0)
    assert s.dau_mess_dod == pytest.approx(-1 / 3) and s.dau_mess_wow == 1.0
    # March 8: its previous calendar day is absent, and so is a week before.
    march9 = compare.app_snapshot(daily, dt.date(2024, 3, 9)).collect()[0]
    assert all(march9[c] is None for c in compare.CHANGE_COLUMNS)


def test_missing_report_date_gives_empty_snapshot(tables):
    feed, messages = tables
    daily = compare.app_daily(feed, messages, dt.date(2024, 3, 6))
    assert compare.app_snapshot(daily, dt.date(2024, 3, 6)).count() == 0


def test_first_seen_is_per_user_and_source(tables):
    feed, messages = tables
    seen = {(r.user_id, r.source): r.event_date for r in acquisition.first_seen(feed, messages, fixtures.AS_OF).collect()}
    assert seen[(2, "ads")] == dt.date(2024, 2, 9)
    assert seen[(1, "organic")] == dt.date(2024, 3, 9)
    assert seen[(4, "ads")] == dt.date(2024, 3, 8)
    assert seen[(4, "organic")] == dt.date(2024, 3, 2)
    assert all(u is not None for u, _ in seen)


def test_lookback_boundaries_in_the_run_form(tables):
    feed, messages = tables
    by_run = acquisition.new_users_by_run(feed, messages)
    direct = acquisition.new_users(feed, messages, fixtures.AS_OF)
    got = sorted(tuple(r) for r in by_run.where(by_run.as_of == fixtures.AS_OF).drop("as_of").collect())
    assert got == sorted(tuple(r) for r in direct.collect())


def test_feed_report_formats(spark):
    # 1/32 rounds to even; a NULL rate prints n/a.
    snap = spark.createDataFrame(
        [(dt.date(2024, 3, 9), 32, 1, 5, 1 / 32), (dt.date(2024, 3, 8), 0, 1, 1, None)],
        "report_date date, views long, likes long, dau long, ctr double",
    )
    bodies = {r.report_date: r.body for r in reports.feed_report_text(snap).collect()}
    assert bodies[dt.date(2024, 3, 9)].endswith("CTR: 3.12%")
    assert "2024-03-09" in bodies[dt.date(2024, 3, 9)]
    assert bodies[dt.date(2024, 3, 8)].endswith("CTR: n/a")


def test_app_report_values_in_order(tables):
    import re

    feed, messages = tables
    daily = compare.app_daily(feed, messages, fixtures.AS_OF)
    snap = compare.app_snapshot(daily, fixtures.AS_OF)
    body = reports.app_report_text(snap).collect()[0].body
    values = re.findall(r"[+-]?\d[\d.\-]*%?", body)
    assert values == [
        "2024-03-09", "3", "+0.00%", "+200.00%", "3", "1", "2", "1", "2",
        "3", "1", "2", "+100.00%", "+100.00%", "33.33%", "2",
        "2", "-33.33%", "+100.00%", "3",
    ]


def test_chart_series_keep_null_ctr(tables):
    feed, _ = tables
    kpis = activity.feed_kpis(feed, fixtures.AS_OF)
    rows = reports.feed_chart_series(kpis).collect()
    assert len(rows) == 4 * kpis.count()
    ctr = {r.event_date: r.value for r in rows if r.metric == "ctr"}
    assert ctr[dt.date(2024, 3, 8)] is None
    assert all(r.panel == r.metric for r in rows)
