"""Run requests and the published-report archive."""

from __future__ import annotations

import datetime as dt

from dailypulse.operators import requests as req
from dailypulse.sources.tables import ARCHIVE_SCHEMA, REQUEST_SCHEMA

T0 = dt.datetime(2026, 3, 4, 11, 0, 0)


def test_resolve_and_reject(spark):
    rows = [
        (1, "feed", dt.date(2026, 3, 4), T0, 1),
        (2, "feed", dt.date(2026, 3, 4), T0 + dt.timedelta(minutes=5), 2),
        (3, "App", dt.date(2026, 3, 4), T0, 1),
        (4, "feed ", dt.date(2026, 3, 5), T0, 1),
        (5, None, dt.date(2026, 3, 5), T0, 1),
        (6, "app", None, T0, 1),
        (7, "weekly", dt.date(2026, 3, 5), T0, 1),
        (8, "app", dt.date(2030, 1, 1), T0, 3),
    ]
    df = spark.createDataFrame(rows, REQUEST_SCHEMA)
    resolved = sorted(map(tuple, req.resolve_report_requests(df).collect()))
    assert resolved == [
        ("app", dt.date(2030, 1, 1), dt.date(2029, 12, 31), 1, T0, 3),
        ("feed", dt.date(2026, 3, 4), dt.date(2026, 3, 3), 2, T0, 2),
    ]
    reasons = {r.request_id: r.reason for r in req.rejected_report_requests(df).collect()}
    assert reasons == {
        3: "unknown report name",
        4: "unknown report name",
        5: "missing report name",
        6: "missing run date",
        7: "unknown report name",
    }


def test_latest_published_text_keeps_bytes(spark):
    # Made-up report bodies for the test.
    d = dt.date(2026, 3, 3)
    rows = [
        ("feed", d, "Feed report\r\nViews: 1 ", T0),
        ("feed", d, "Feed report — é\r\nViews: 2", T0 + dt.timedelta(minutes=5)),
        ("app", d, "b", T0),
        ("app", d, "a", T0),
    ]
    out = {(r.report, r.copies): r.body for r in req.published_reports_latest(spark.createDataFrame(rows, ARCHIVE_SCHEMA)).collect()}
    assert out == {("feed", 2): "Feed report — é\r\nViews: 2", ("app", 2): "b"}
