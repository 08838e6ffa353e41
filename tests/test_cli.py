"""The command line runs a query and the scheduled entry over a data folder."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from dailypulse import cli
from dailypulse.sinks.report_store import STORE_KEY


def test_query_and_daily(spark, sf001, scratch_dir, capsys):
    cli.main(["query", "feed_kpis", "--data", sf001, "--as-of", "2026-06-01"])
    out = capsys.readouterr().out
    assert "2026-05-25" in out and "2026-05-31" in out
    cli.main(["daily", "--data", sf001, "--as-of", "2026-06-01", "--store", scratch_dir])
    out = capsys.readouterr().out
    assert "Feed report for 2026-05-31" in out and "App report for 2026-05-31" in out
    spark.conf.unset(STORE_KEY)
    spark.conf.unset("dailypulse.as_of")


def test_sql_text_supplied_at_run_time(spark, sf001, capsys):
    text = (
        "SELECT count(*) AS messages FROM message_actions "
        "WHERE time < CAST(:as_of AS TIMESTAMP_NTZ)"
    )
    cli.main(["sql", "--data", sf001, "--as-of", "2026-03-03", "--text", text])
    out = capsys.readouterr().out
    assert "messages" in out
    spark.conf.unset("dailypulse.sql")
    spark.conf.unset("dailypulse.as_of")


def test_layout_by_day_reads_back_the_same_reports(spark, sf001, scratch_dir):
    import os

    from dailypulse.plans import catalog

    out = os.path.join(scratch_dir, "by_day")
    cli.main(["layout", "--data", sf001, "--out", out])
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):  # never over older files
        cli.main(["layout", "--data", sf001, "--out", out])
    assert os.path.isdir(os.path.join(out, "feed_actions.parquet", "event_date=2026-05-31"))
    for name in ("app_daily", "feed_quality_report", "scan_feed"):
        a = sorted(map(tuple, getattr(catalog, name)(spark, out).collect()), key=str)
        b = sorted(map(tuple, getattr(catalog, name)(spark, sf001).collect()), key=str)
        assert a == b


def test_backfill_publishes_requested_runs(spark, sf001, scratch_dir, capsys):
    from dailypulse.sinks.report_store import ReportStore

    cli.main(["backfill", "--data", sf001, "--store", scratch_dir])
    spark.conf.unset(STORE_KEY)
    capsys.readouterr()
    text = ReportStore(spark, scratch_dir).read_text()
    reports = {r.report for r in text.select("report").distinct().collect()}
    assert reports == {"feed", "app"}
    assert text.groupBy("report", "report_date").count().where("count > 1").count() == 0
