"""Command line: run a report job or a query over a data folder.

    python -m dailypulse.cli daily --data DIR --as-of 2026-06-01 --store PATH
    python -m dailypulse.cli backfill --data DIR --store PATH
    python -m dailypulse.cli query app_daily --data DIR --as-of 2026-06-01
    python -m dailypulse.cli sql --data DIR --as-of 2026-06-01 --text "SELECT ... :as_of ..."
    python -m dailypulse.cli layout --data DIR --out OUT

``daily`` is the scheduled entry (both reports, retried independently); ``backfill`` runs every
requested run date of ``report_requests``; ``query`` prints any query, whether report, job, step or
stream; ``sql`` runs SQL text over ``feed_actions`` and ``message_actions`` with the run date bound as ``:as_of``;
``layout`` rewrites both event tables into ``OUT`` partitioned by day
(``OUT/<table>.parquet/event_date=...``), which the readers then prune, and copies the two small
tables as they are; ``OUT`` must not hold them yet. On a cluster, pass the master and resources through ``spark-submit`` as usual; ``--store`` should be a shared folder.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from dailypulse.plans import catalog, jobs, primitives
from dailypulse.sinks.layout import write_by_day
from dailypulse.sinks.report_store import STORE_KEY, ReportStore
from dailypulse.sources.tables import EventTables, read_requests, table_path
from dailypulse.streaming import daily_streams


def _query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    """The query of this name among reports, jobs, building steps and streams."""
    for module in (catalog, jobs, primitives, daily_streams):
        # Where a job and its runnable form share a name, the latter ends in ``_query``.
        for found in (f"{name}_query", f"{name}_rows", name):
            function = getattr(module, found, None)
            if getattr(function, "__module__", None) == module.__name__:  # not a helper's import
                return function
    raise SystemExit(f"no query is called {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="dailypulse")
    parser.add_argument("command", choices=["daily", "backfill", "query", "sql", "layout"])
    parser.add_argument("name", nargs="?", help="catalog query name for 'query'")
    parser.add_argument("--data", required=True, help="folder holding <table>.parquet")
    parser.add_argument("--as-of", help="run date, yyyy-MM-dd")
    parser.add_argument("--store", help="shared folder of the published-report tables")
    parser.add_argument("--text", help="SQL text for 'sql'")
    parser.add_argument("--out", help="output folder for 'layout'")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"dailypulse-{args.command}").getOrCreate()
    if args.as_of:
        spark.conf.set(catalog.AS_OF_KEY, args.as_of)
    if args.store:
        spark.conf.set(STORE_KEY, args.store)
    store = ReportStore.configured(spark)
    as_of = catalog.run_date(spark)

    if args.command == "daily":
        ev = EventTables.load(spark, args.data)
        published = jobs.daily_reports_entry(spark, ev, as_of, store)
        published.show(truncate=False)
        if published.count() < 2:
            raise SystemExit("not every report was published")
    elif args.command == "backfill":
        ev = EventTables.load(spark, args.data)
        requests = read_requests(spark, table_path(args.data, "report_requests"))
        jobs.feed_report_backfill(ev.feed, requests, store).show()
        jobs.app_report_backfill(ev.feed, ev.messages, requests, store).show()
    elif args.command == "layout":
        ev = EventTables.load(spark, args.data)
        write_by_day(ev.feed, table_path(args.out, "feed_actions"))
        write_by_day(ev.messages, table_path(args.out, "message_actions"))
        for name in ("report_requests", "report_archive"):
            spark.read.parquet(table_path(args.data, name)).write.parquet(table_path(args.out, name))
    elif args.command == "sql":
        if args.text:
            spark.conf.set(catalog.SQL_KEY, args.text)
        catalog.sql_query(spark, args.data).show(100, truncate=False)
    else:
        _query(args.name)(spark, args.data).show(100, truncate=False)


if __name__ == "__main__":
    main()
