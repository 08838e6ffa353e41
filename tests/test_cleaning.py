"""Clean activity on small tables made up for the tests: spellings, resent rows, quarantine, reruns."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from dailypulse.functions.dates import to_day
from dailypulse.operators import cleaning
from dailypulse.operators import sql as reference
from dailypulse.plans import jobs
from dailypulse.sinks.day_store import DayStore
from dailypulse.sources.tables import FEED_SCHEMA, MESSAGE_SCHEMA, EventTables
from tests.helpers import assert_same_rows

NOON = dt.datetime(2024, 1, 1, 12)
LATER = dt.datetime(2024, 1, 3, 12)
FEED = [
    (1, 10, "view", NOON, "iOS", "ads", LATER),
    (1, 10, " VIEW ", NOON, "ios ", "Ads", NOON),  # the same action, resent in another spelling
    (1, 10, "view", NOON, None, "ads", NOON),  # without a platform: another action
    (1, 10, "view", NOON, None, "ads", NOON),
    (1, 10, "liKe", NOON, "\tiOS", "partner ", NOON),  # a Kelvin sign and a tab: no known value
    (None, 10, "view", NOON, "iOS", "ads", NOON),
    (None, None, None, LATER, "iOS ", "ads", NOON),
]
MESSAGES = [(1, 2, NOON, "Web", "organic", NOON), (1, None, NOON, "WEB", "organic", NOON)]


@pytest.fixture()
def events(spark):
    return EventTables(
        spark.createDataFrame(FEED, FEED_SCHEMA), spark.createDataFrame(MESSAGES, MESSAGE_SCHEMA)
    )


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_resent_actions_are_one(events):
    day = NOON.date()
    assert _rows(cleaning.clean_activity(events.feed, events.messages)) == sorted(
        [
            (day, "feed", 1, 10, "view", NOON, "iOS", "ads", NOON, 2),
            (day, "feed", 1, 10, "view", NOON, None, "ads", NOON, 2),
            (day, "feed", 1, 10, "liKe", NOON, "\tiOS", "partner ", NOON, 1),
            (day, "messenger", 1, 2, "message", NOON, "Web", "organic", NOON, 1),
        ],
        key=str,
    )


def test_unusable_rows_keep_their_values_and_reasons(events):
    rows = cleaning.quarantined(events.feed, events.messages)
    assert _rows(rows.select("product", "reasons", "os")) == [
        ("feed", ["user_id", "post_id", "action"], "iOS "),
        ("feed", ["user_id"], "iOS"),
        ("messenger", ["receiver_id"], "WEB"),
    ]


def test_days_are_replaced_and_reruns_leave_one_copy(spark, events, scratch_dir):
    store = DayStore(spark, scratch_dir)
    first = _rows(jobs.clean_activity_job(events, store))
    assert _rows(jobs.clean_activity_job(events, store)) == first
    schema = cleaning.quarantined(events.feed, events.messages).schema
    assert store.read("quarantine", schema).count() == 3

    # One day anew, now without feed rows: its old ones are gone, other days stay.
    moved = events.feed.where(to_day("time") > NOON.date())
    day = (NOON.date(), NOON.date())
    rows = _rows(jobs.clean_activity_job(EventTables(moved, events.messages), store, day))
    assert [row[1] for row in rows] == ["messenger"]
    assert _rows(store.read("quarantine", schema).select("product")) == [("feed",), ("messenger",)]


def test_a_stopped_run_changes_nothing(spark, events, scratch_dir, monkeypatch):
    store = DayStore(spark, scratch_dir)
    first = _rows(jobs.clean_activity_job(events, store))
    failing = events.feed.withColumn("os", F.raise_error(F.lit("stopped here")))
    monkeypatch.setattr(cleaning, "quarantined", lambda *_: failing)
    with pytest.raises(Exception, match="stopped here"):  # the clean table is written by then
        jobs.clean_activity_job(events, store)
    schema = cleaning.clean_activity(events.feed, events.messages).schema
    assert _rows(store.read("clean", schema)) == first


def test_no_rows_at_all(events, spark, scratch_dir):
    none = EventTables(events.feed.limit(0), events.messages.limit(0))
    assert jobs.clean_activity_job(none, DayStore(spark, scratch_dir)).collect() == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sample_tables_match_the_reference_sql(spark, data_root, folder, scratch_dir):
    data_dir = os.path.join(data_root, folder)
    events = EventTables.load(spark, data_dir)
    clean = jobs.clean_activity_job(events, DayStore(spark, scratch_dir))
    assert_same_rows(clean, data_dir, reference.load("clean_activity_job"))
    copies = clean.groupBy().sum("copies").first()[0]
    unusable = cleaning.quarantined(events.feed, events.messages).count()
    assert copies + unusable == events.feed.count() + events.messages.count()
