"""Daily series that promise date order return their rows sorted by day."""

from __future__ import annotations

import pytest

from dailypulse.plans import catalog, primitives

SORTED = [
    catalog.feed_kpis,
    catalog.feed_daily,
    catalog.messenger_daily,
    catalog.app_active_users,
    catalog.new_users,
    catalog.app_daily,
    catalog.app_daily_history,
    primitives.order_by_day,
]


@pytest.mark.parametrize("query", SORTED, ids=lambda q: q.__name__)
def test_rows_come_sorted_by_day(spark, sf001, query):
    days = [r.event_date for r in query(spark, sf001).collect()]
    assert days and days == sorted(days)
