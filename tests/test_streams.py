"""Streaming rollups: batches in arrival order, a restart in the middle, a replayed batch.

The event files are cut by ``ingested_at`` into chunks, so rows for old days keep arriving in
later chunks. Once every chunk is processed, each streamed table must equal its batch form over
the whole table.
"""

from __future__ import annotations

import glob
import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from dailypulse.operators import acquisition, activity
from dailypulse.sources.tables import FEED_SCHEMA, MESSAGE_SCHEMA, SchemaMismatch, table_path
from dailypulse.streaming import daily_streams as ds
from dailypulse.streaming.incremental import read_stream
from tests.helpers import normalise

CHUNKS = 4


def _write_chunks(src: str, folder: str, chunks: range) -> None:
    table = pq.read_table(src)
    table = table.take(pc.sort_indices(table, sort_keys=[("ingested_at", "ascending")]))
    size = -(-table.num_rows // CHUNKS)
    os.makedirs(folder, exist_ok=True)
    for i in chunks:
        pq.write_table(table.slice(i * size, size), os.path.join(folder, f"chunk-{i}.parquet"))


def _same(a, b):
    assert a.columns == b.columns
    assert normalise(map(tuple, a.collect())) == normalise(map(tuple, b.collect()))


@pytest.fixture()
def folders(sf001, scratch_dir):
    feed_dir = os.path.join(scratch_dir, "feed")
    mess_dir = os.path.join(scratch_dir, "messages")
    return {
        "feed_src": table_path(sf001, "feed_actions"),
        "mess_src": table_path(sf001, "message_actions"),
        "feed": feed_dir,
        "messages": mess_dir,
        "root": os.path.join(scratch_dir, "out"),
    }


def _two_phases(spark, f, start):
    """``start`` begins the job's queries; the second time they see only the later files."""
    _write_chunks(f["feed_src"], f["feed"], range(0, 2))
    _write_chunks(f["mess_src"], f["messages"], range(0, 1))
    ds.run_to_end(start())
    _write_chunks(f["feed_src"], f["feed"], range(2, CHUNKS))
    _write_chunks(f["mess_src"], f["messages"], range(1, CHUNKS))
    ds.run_to_end(start())


def _feed(spark, f):
    return read_stream(spark, f["feed"], FEED_SCHEMA, "feed_actions", max_files_per_trigger=1)


def _messages(spark, f):
    return read_stream(spark, f["messages"], MESSAGE_SCHEMA, "message_actions", max_files_per_trigger=1)


def test_feed_daily_stream(spark, folders, sf001):
    f = folders
    job = ds.feed_daily_job(f["root"])
    _two_phases(spark, f, lambda: job.start(_feed(spark, f)))
    expected = activity.feed_daily_history(spark.read.parquet(f["feed_src"]))
    _same(ds.read_feed_daily(spark, job), expected)


def test_messenger_and_active_users_streams(spark, folders):
    f = folders
    job = ds.active_users_job(f["root"])
    _two_phases(
        spark, f, lambda: job.start(ds.activity_stream(_feed(spark, f), _messages(spark, f)))
    )
    feed, messages = spark.read.parquet(f["feed_src"]), spark.read.parquet(f["mess_src"])
    _same(job.read(spark), activity.app_active_users_history(feed, messages))


def test_a_batch_stopped_before_its_end_is_counted_once(spark, folders):
    f = folders
    job = ds.messenger_daily_job(f["root"])
    _two_phases(spark, f, lambda: job.start(_messages(spark, f)))
    # As a stop leaves it: the last batch isn't recorded as done, and its table is half written.
    for part in ("distinct", "counts"):
        commits = glob.glob(os.path.join(f["root"], part, "_checkpoint", "commits", "[0-9]*"))
        last = max(int(os.path.basename(path)) for path in commits)
        for name in (str(last), f".{last}.crc"):
            os.remove(os.path.join(f["root"], part, "_checkpoint", "commits", name))
        newest = max(glob.glob(os.path.join(f["root"], part, "table", "written=*")))
        for path in glob.glob(os.path.join(newest, "*.parquet")):
            os.remove(path)
    expected = activity.messenger_daily_history(spark.read.parquet(f["mess_src"]))
    before = {r.event_date: r.count_mess for r in job.read(spark).collect()}
    assert 0 < sum(before.values()) < expected.agg(F.sum("count_mess")).first()[0]
    ds.run_to_end(job.start(_messages(spark, f)))
    _same(job.read(spark), expected)


def test_first_seen_and_new_users_streams(spark, folders):
    f = folders
    feed, messages = spark.read.parquet(f["feed_src"]), spark.read.parquet(f["mess_src"])
    job = ds.NewUsersJob(os.path.join(f["root"], "new"))
    _two_phases(spark, f, lambda: job.start(ds.pairs_stream(_feed(spark, f), _messages(spark, f))))
    _same(job.read(spark), acquisition.new_users_rolling(feed, messages))
    # The second job reads the files already in place.
    table = ds.first_seen_table(os.path.join(f["root"], "first"))
    checkpoint = os.path.join(f["root"], "first", "_checkpoint")
    ds.run_to_end([table.start(ds.pairs_stream(_feed(spark, f), _messages(spark, f)), checkpoint)])
    _same(table.read(spark), acquisition.first_seen_ever(feed, messages))


def test_schema_is_checked_before_the_first_batch(spark, folders):
    f = folders
    _write_chunks(f["mess_src"], f["feed"], range(0, 1))
    with pytest.raises(SchemaMismatch):
        read_stream(spark, f["feed"], FEED_SCHEMA, "feed_actions")


def test_continuous_query_picks_up_new_files(spark, folders):
    f = folders
    _write_chunks(f["mess_src"], f["messages"], range(0, 2))
    job = ds.messenger_daily_job(f["root"])
    queries = job.start(_messages(spark, f), available_now=False, interval="1 second")
    try:
        for query in queries:
            query.processAllAvailable()
        _write_chunks(f["mess_src"], f["messages"], range(2, CHUNKS))
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    expected = activity.messenger_daily_history(spark.read.parquet(f["mess_src"]))
    _same(job.read(spark), expected)


def test_first_seen_leaves_earlier_files(spark, folders):
    f = folders
    _write_chunks(f["feed_src"], f["feed"], range(CHUNKS))
    table = ds.first_seen_table(os.path.join(f["root"], "fs"))
    batches = [spark.read.parquet(os.path.join(f["feed"], f"chunk-{i}.parquet")) for i in range(CHUNKS)]
    for i, b in enumerate(batches):
        table.process_batch(b, i)
    files = set(glob.glob(os.path.join(table.table_path, "batch=*", "*.parquet")))
    table.process_batch(batches[0], CHUNKS)  # old rows again: nothing is lower, nothing is new
    assert files and files < set(glob.glob(os.path.join(table.table_path, "batch=*", "*.parquet")))
    expected = acquisition.first_seen_ever(
        spark.read.parquet(f["feed_src"]), spark.read.parquet(f["mess_src"]).limit(0)
    )
    _same(table.read(spark), expected)


def test_a_job_called_again_goes_on_in_its_folder(spark, folders, sf001):
    spark.conf.set(ds.STATE_KEY, folders["root"])
    try:
        first = ds.messenger_daily_stream_query(spark, sf001).collect()
        again = ds.messenger_daily_stream_query(spark, sf001).collect()
    finally:
        spark.conf.unset(ds.STATE_KEY)
    assert first and sorted(first) == sorted(again)
    assert os.listdir(os.path.join(folders["root"], "messenger_daily", "counts", "_checkpoint", "commits"))
