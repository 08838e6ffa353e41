"""dailypulse: daily product metrics for a news feed and a messenger, built on Spark DataFrames.

The package turns two raw event tables (feed actions and sent messages) into daily activity
metrics, active users across both products, new users by acquisition source, day-over-day and
week-over-week changes, and publishes report text and chart series as partitioned tables.

Layout:

- ``sources``: schema-checked readers for the event and report tables, and run-time SQL.
- ``functions``: column expressions shared by the operators (dates, ratios, text formatting).
- ``operators``: pure ``DataFrame -> DataFrame`` metric pipelines.
- ``sinks``: the published-report store (text and chart tables, replaced per report and date).
- ``plans``: report jobs, backfills and the scheduled entry point, plus runnable queries
  that take ``(spark, data_dir)``.
- ``streaming``: Structured Streaming jobs that keep the daily tables current as rows arrive.
- ``cli``: the command line (``python -m dailypulse.cli``).
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]
