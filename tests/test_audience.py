"""Audience and engagement queries on small tables made up for the tests, worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from dailypulse.operators import alerts, audience, audit, churn, engagement, experiments, funnel
from dailypulse.sources.tables import ARCHIVE_SCHEMA, FEED_SCHEMA, MESSAGE_SCHEMA


def _time(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def _feed(spark, rows):
    """Rows of user, post, action, time and source."""
    full = [(u, p, a, _time(t), "iOS", s, _time(t)) for u, p, a, t, s in rows]
    return spark.createDataFrame(full, FEED_SCHEMA)


def _messages(spark, rows):
    """Rows of sender, receiver and time."""
    full = [(u, r, _time(t), "iOS", "ads", _time(t)) for u, r, t in rows]
    return spark.createDataFrame(full, MESSAGE_SCHEMA)


def _views(spark, days):
    """One view for each user and day."""
    return _feed(spark, [(u, 1, "view", f"{day} 12:00:00", "organic") for u, day in days])


def _rows(df):
    return sorted(map(tuple, df.collect()), key=lambda row: [*map(str, row)])


def _day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def test_rolling_users_leave_after_the_window(spark):
    feed = _views(
        spark,
        [
            (1, "2024-01-01"),
            (1, "2024-01-01"),  # a repeat
            (2, "2024-01-01"),
            (1, "2024-01-07"),  # day 7 of user 2's week
            (None, "2024-01-08"),  # a day without a known user
            (2, "2024-01-30"),  # day 30 after the first
            (3, "2024-02-05"),  # user 1's last day is the first of this month's 30
            (None, "2024-06-01"),  # nobody in the month
        ],
    )
    messages = _messages(spark, [(1, 9, "2024-01-01 13:00:00")])  # both products count once
    assert _rows(audience.active_users_rolling(feed, messages)) == [
        (_day("2024-01-01"), 2, 2, 2, 1.0),
        (_day("2024-01-07"), 1, 2, 2, 0.5),
        (_day("2024-01-08"), 0, 1, 2, 0.0),
        (_day("2024-01-30"), 1, 1, 2, 0.5),
        (_day("2024-02-05"), 1, 2, 3, pytest.approx(1 / 3)),
        (_day("2024-06-01"), 0, 0, 0, None),
    ]


def test_rolling_month_counts_exactly_thirty_days(spark):
    days = [(1, "2024-01-01"), (None, "2024-01-30"), (None, "2024-01-31")]
    rows = _rows(audience.active_users_rolling(_views(spark, days), _messages(spark, [])))
    assert [row[3] for row in rows] == [1, 1, 0]


def test_weekly_flow_counts_the_lost(spark):
    feed = _views(
        spark,
        [
            (1, "2024-01-01"),  # a Monday
            (1, "2024-01-07"),  # the Sunday of that week
            (2, "2024-01-03"),
            (1, "2024-01-08"),
            (3, "2024-01-09"),
            (2, "2024-01-16"),  # back after a week away
            (None, "2024-02-01"),  # two weeks are absent before this one
        ],
    )
    flow = audience.audience_flow_weekly(feed, _messages(spark, [(4, 1, "2024-01-17 10:00:00")]))
    assert _rows(flow) == [
        (_day("2024-01-01"), 2, 2, 0, 0, 0),
        (_day("2024-01-08"), 2, 1, 1, 0, 1),
        (_day("2024-01-15"), 2, 1, 0, 1, 2),
        (_day("2024-01-29"), 0, 0, 0, 0, 0),
    ]


def test_retention_looks_at_exact_days_under_any_source(spark):
    feed = _feed(
        spark,
        [
            (1, 1, "view", "2024-01-01 09:00:00", "organic"),
            (1, 1, "view", "2024-01-02 09:00:00", "organic"),  # back after a day, not new
            (2, 1, "view", "2024-01-01 09:00:00", "Ads"),  # in no source's segment
            (2, 1, "view", "2024-01-08 09:00:00", "organic"),  # back after 7 days, new there
            (1, 1, "view", "2024-02-01 09:00:00", "organic"),  # new again after 30 days
        ],
    )
    messages = _messages(spark, [(1, 2, "2024-01-29 10:00:00")])  # back after 28, new by ads
    rows = {row[:2]: row[2:] for row in _rows(audience.new_user_retention(feed, messages))}
    assert rows == {
        (_day("2024-01-01"), "all"): (2, 0.5, 0.5, 0.5),
        (_day("2024-01-01"), "organic"): (1, 1.0, 0.0, 1.0),
        (_day("2024-01-08"), "all"): (1, 0.0, 0.0, None),
        (_day("2024-01-08"), "organic"): (1, 0.0, 0.0, None),
        (_day("2024-01-29"), "all"): (1, 0.0, None, None),
        (_day("2024-01-29"), "ads"): (1, 0.0, None, None),
        (_day("2024-02-01"), "all"): (1, None, None, None),
        (_day("2024-02-01"), "organic"): (1, None, None, None),
    }


def test_visits_end_after_more_than_the_gap(spark):
    feed = _feed(
        spark,
        [
            (1, 1, "view", "2024-01-01 10:00:00", None),
            (1, 1, "view", "2024-01-01 10:30:00", None),  # exactly the gap: the same visit
            (1, 1, "view", "2024-01-01 11:20:01", None),
            (2, 1, "view", "2024-01-01 23:50:00", None),
            (2, 1, "like", "2024-01-02 00:10:00", None),  # past midnight: still the first day
            (None, 1, "view", "2024-01-03 10:00:00", None),
        ],
    )
    messages = _messages(spark, [(1, 2, "2024-01-01 10:50:00"), (1, 2, "2024-01-02 10:00:00")])
    assert _rows(engagement.app_sessions_daily(feed, messages)) == [
        # 1: 10:00 to 10:50 with a message, then a pause of 30 minutes and a second; 2: 20 minutes
        (_day("2024-01-01"), 3, 2, 1, pytest.approx((3000 + 0 + 1200) / 3)),
        (_day("2024-01-02"), 1, 1, 0, 0.0),
    ]


def test_busy_users_keep_their_visits_whole(spark):
    start = _time("2024-01-01 00:00:00")
    times = [start + dt.timedelta(minutes=29 * i) for i in range(200)]
    feed = _feed(spark, [(1, 1, "view", str(t), None) for t in times for _ in range(3)])
    assert _rows(engagement.app_sessions_daily(feed, _messages(spark, []))) == [
        (_day("2024-01-01"), 1, 1, 0, 199 * 29 * 60.0)
    ]


def test_visits_know_their_products_and_first_users(spark):
    feed = _feed(
        spark,
        [
            (1, 1, "view", "2024-01-01 08:00:00", None),
            (1, 1, "view", "2024-01-01 12:00:00", None),
            (1, 1, "view", "2024-01-01 23:59:00", None),
            (1, 1, "view", "2024-01-02 09:00:00", None),
        ],
    )
    messages = _messages(
        spark,
        [
            (1, 2, "2024-01-01 10:00:00"),  # a visit between two of the feed
            (1, 2, "2024-01-01 12:25:00"),
            (1, 2, "2024-01-02 00:20:00"),
        ],
    )
    visits = engagement.app_sessions(feed, messages).drop("user_id")
    assert _rows(visits) == [
        (_time("2024-01-01 08:00:00"), _time("2024-01-01 08:00:00"), True, False),
        (_time("2024-01-01 10:00:00"), _time("2024-01-01 10:00:00"), False, True),
        (_time("2024-01-01 12:00:00"), _time("2024-01-01 12:25:00"), True, True),
        (_time("2024-01-01 23:59:00"), _time("2024-01-02 00:20:00"), True, True),
        (_time("2024-01-02 09:00:00"), _time("2024-01-02 09:00:00"), True, False),
    ]
    daily = [row[:4] for row in _rows(engagement.app_sessions_daily(feed, messages))]
    assert daily == [(_day("2024-01-01"), 4, 1, 2), (_day("2024-01-02"), 1, 1, 0)]


def test_visits_are_counted_without_a_table_of_them_in_memory(spark, capsys):
    """After the merge of each stretch of time, rows pass through one sort and are summed by day."""
    feed, messages = _views(spark, [(1, "2024-01-01")]), _messages(spark, [])
    engagement.app_sessions_daily(feed, messages).explain()
    steps = [line.strip(" :+-") for line in capsys.readouterr().out.splitlines()]
    assert len([s for s in steps if "Aggregate(" in s and "user_id" in s.split("]")[0]]) == 2
    assert len([s for s in steps if s.startswith("Sort ")]) == 1


def test_replies_come_later_the_same_day(spark):
    messages = _messages(
        spark,
        [
            (1, 2, "2024-01-01 10:00:00"),
            (2, 1, "2024-01-01 10:05:00"),  # a reply; this pair gets none itself
            (3, 4, "2024-01-01 11:00:00"),
            (4, 3, "2024-01-01 11:00:00"),  # at the same moment: no reply to either
            (5, 6, "2024-01-01 23:00:00"),
            (6, 5, "2024-01-02 01:00:00"),  # too late
            (7, 7, "2024-01-03 10:00:00"),  # to oneself
            (None, 7, "2024-01-03 10:00:00"),
        ],
    )
    assert _rows(engagement.messenger_pairs_daily(messages)) == [
        (_day("2024-01-01"), 5, 1, 0.2),
        (_day("2024-01-02"), 1, 0, 0.0),
        (_day("2024-01-03"), 0, 0, None),
    ]


def test_posts_share_the_views_of_their_day(spark):
    feed = _feed(
        spark,
        [
            (1, 10, "view", "2024-01-01 10:00:00", None),
            (1, 10, "view", "2024-01-01 10:00:00", None),  # repeats count
            (2, 10, "Like", "2024-01-01 10:00:00", None),  # neither view nor like, but engaged
            (None, 10, "like", "2024-01-01 10:00:00", None),
            (3, None, "view", "2024-01-01 10:00:00", None),  # counts for the day alone
            (3, 11, "like", "2024-01-01 10:00:00", None),
            (3, 11, "like", "2024-01-02 10:00:00", None),
        ],
    )
    assert _rows(engagement.post_engagement_daily(feed)) == [
        (_day("2024-01-01"), 10, 2, 1, 2, pytest.approx(2 / 3)),
        (_day("2024-01-01"), 11, 0, 1, 1, 0.0),
        (_day("2024-01-02"), 11, 0, 1, 1, None),
    ]


def test_audit_compares_the_latest_text(spark):
    feed = _views(spark, [(1, "2024-01-01"), (2, "2024-01-01"), (1, "2024-01-02")])
    messages = _messages(spark, [(3, 1, "2024-01-01 10:00:00")])
    app = "2024-01-01: 3, +0.50%, 0, 3, 3, 1, 2 | 5, 0, 2, -12.00%, 33.33%, 1 | 1, 1"
    texts = [
        ("feed", "2024-01-01", "2024-01-01 views 9 likes 9 users 9", 1),
        ("feed", "2024-01-01", "2024-01-01 views 2 likes 1 users 2 rate 50.00%", 2),
        ("feed", "2024-01-02", "views 1", 1),  # too few counts
        ("feed", "2024-01-03", "1 99999999999999999999 3", 1),  # no data; one count is too large
        ("app", "2024-01-01", app, 1),
        ("app", "2024-01-02", app, 1),  # no messages on that day: no report
        ("Feed", "2024-01-01", "1 2 3", 1),
    ]
    archive = spark.createDataFrame(
        [(r, _day(d), b, dt.datetime(2024, 1, 9, 11, n)) for r, d, b, n in texts], ARCHIVE_SCHEMA
    )
    rows = _rows(audit.published_reports_audit(archive, feed, messages))
    found = {(r, d.day, metric): rest for r, d, metric, *rest in rows}
    assert len(found) == len(rows) == 3 * 3 + 2 * 12
    assert found["feed", 1, "views"] == [2, 2, 0]
    assert found["feed", 1, "likes"] == [1, 0, -1]
    assert found["feed", 2, "views"] == [None, 1, None]
    assert found["feed", 3, "likes"] == [None, None, None]
    assert found["feed", 3, "dau"] == [3, None, None]
    assert found["app", 1, "views"] == [5, 2, -3]
    assert found["app", 1, "users"] == [3, 3, 0]
    assert found["app", 1, "count_mess"] == [1, 1, 0]
    assert found["app", 2, "users"] == [3, None, None]


def test_newcomers_pass_each_stage_after_the_one_before(spark):
    feed = _feed(
        spark,
        [
            (1, 1, "like", "2024-01-01 09:00:00", "organic"),  # before the first view
            (1, 1, "view", "2024-01-01 10:00:00", "ads"),
            (1, 1, "like", "2024-01-02 10:00:00", "ads"),
            (2, 1, "view", "2024-01-07 10:00:00", "referral"),  # a Sunday
            (2, 1, "like", "2024-01-14 10:00:00", "organic"),  # the eighth day
            (3, 1, "view", "2024-01-01 10:00:00", "organic"),
            (3, 1, "like", "2024-01-01 10:00:00", "organic"),  # at the same moment
            (None, 1, "view", "2023-12-01 10:00:00", "organic"),
            (9, 1, "like", "2024-01-08 10:00:00", "Ads"),  # stages not known yet
        ],
    )
    messages = _messages(
        spark,
        [
            (1, 8, "2024-01-01 12:00:00"),  # before the like that counts
            (8, 1, "2024-01-02 12:00:00"),  # answers only that
            (1, 1, "2024-01-03 12:00:00"),  # to oneself
            (3, 8, "2024-01-03 12:00:00"),
            (8, 3, "2024-01-03 12:00:00"),  # at the same moment: no answer
            (3, 7, "2024-01-04 12:00:00"),
            (7, 3, "2024-01-07 23:59:59"),  # on the seventh day
        ],
    )
    rows = {row[:2]: row[2:] for row in _rows(funnel.newcomer_funnel_weekly(feed, messages))}
    first, second = _day("2024-01-01"), _day("2024-01-08")
    assert rows == {
        (first, "all"): (5, 3, 2, 1, 1),  # 1, 2, 3, and 7 and 8 by messages alone
        (first, "organic"): (2, 2, 2, 1, 1),  # 1 has both sources on the first day
        (first, "ads"): (3, 1, 1, 0, 0),
        (second, "all"): (1, None, None, None, None),
    }


def test_alerts_compare_with_the_same_hour_of_the_week_before(spark):
    def views(day, hour, n):
        return [(u, 1, "view", f"2024-01-{day:02d} {hour:02d}:30:00", None) for u in range(n)]

    rows = [row for day in range(1, 8) for row in views(day, 10, 4 if day < 7 else 6)]
    feed = _feed(spark, rows + views(8, 10, 1) + views(9, 10, 12) + views(10, 11, 1))
    found = {
        (row.hour.day, row.hour.hour): (row.value, row.usual_low, row.usual_high, row.alert)
        for row in alerts.hourly_alerts(feed, _messages(spark, [])).where("metric = 'users'").collect()
    }
    assert found == {
        (8, 10): (1, 4, 6, True),
        (9, 10): (12, 1, 6, False),  # exactly twice the highest
        (10, 10): (0, 1, 12, True),  # an hour without rows
        (10, 11): (1, 0, 0, True),
    }


def test_splits_share_out_all_viewers(spark):
    rows = [(u, 1, a, "2024-01-01 10:00:00", None) for u in range(40) for a in ("view", "like")]
    rows += [(50, 1, "like", "2024-01-01 10:00:00", None), (None, 1, "view", "2024-01-01 10:00:00", None)]
    same = experiments.ctr_split_check(_feed(spark, rows)).collect()
    assert [row.split for row in same] == list(range(100))
    assert {row.users_a + row.users_b for row in same} == {40}
    assert {(row.ctr_a, row.z, row.differs) for row in same} == {(1.0, None, None)}
    none = experiments.ctr_split_check(_feed(spark, [])).collect()
    assert {tuple(row)[1:] for row in none} == {(0, 0, None, None, None, None)} and len(none) == 100


def test_sound_splits_rarely_differ(spark):
    rows = [
        (u, 1, "like" if i % (2 + u % 5) == 0 else "view", "2024-01-01 10:00:00", None)
        for u in range(300)
        for i in range(4 + u % 9)
    ]
    assert sum(row.differs for row in experiments.ctr_split_check(_feed(spark, rows)).collect()) <= 15


def test_churn_tells_the_regular_from_the_rare(spark):
    start = dt.date(2024, 1, 1)
    visits = [(u, start + dt.timedelta(days=d)) for u in range(30) for d in range(35)]  # daily users
    visits += [(u, start + dt.timedelta(days=u % 28)) for u in range(100, 160)]  # came once
    later = [(999, start + dt.timedelta(days=d)) for d in (35, 40)]
    as_of = start + dt.timedelta(days=35)

    def scores(days):
        scored = churn.churn_risk(_views(spark, days), _messages(spark, []), as_of)
        return {row.user_id: (row.last_active, row.churn_risk) for row in scored.collect()}

    risks = scores(visits)
    assert risks[0][0] == as_of - dt.timedelta(days=1)
    assert risks[119][0] == start + dt.timedelta(days=7)
    assert 118 not in risks  # came 29 days before the run; 119 a day later
    assert max(risks[u][1] for u in range(30)) < 0.1 < 0.8 < min(risks[u][1] for u in risks if u >= 100)
    with_later = scores(visits + later)
    assert with_later.keys() == risks.keys()
    assert all(with_later[u][1] == pytest.approx(risks[u][1]) for u in risks)
    assert scores([]) == {}
    assert 0 <= scores([(1, as_of - dt.timedelta(days=1))])[1][1] <= 1  # nothing to learn from
