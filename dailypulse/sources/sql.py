"""Run SQL text supplied at run time over the event tables.

The tables are registered as temporary views under their own names and the run date is bound as
the named parameter ``:as_of`` (a ``DATE``), so one text serves any run date and is parsed,
optimized and planned by Catalyst like any DataFrame query.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from dailypulse.functions.dates import as_date

# Users of either product on each of the last seven complete days, with a bound run date.
DAILY_USERS_SPARK_SQL = """
SELECT event_date, dau_feed, dau_mess, messages
FROM (
  SELECT to_date(time) AS event_date, count(DISTINCT user_id) AS dau_feed
  FROM feed_actions
  WHERE time >= CAST(date_sub(:as_of, 7) AS TIMESTAMP_NTZ) AND time < CAST(:as_of AS TIMESTAMP_NTZ)
  GROUP BY ALL
) FULL JOIN (
  SELECT to_date(time) AS event_date, count(DISTINCT user_id) AS dau_mess, count(*) AS messages
  FROM message_actions
  WHERE time >= CAST(date_sub(:as_of, 7) AS TIMESTAMP_NTZ) AND time < CAST(:as_of AS TIMESTAMP_NTZ)
  GROUP BY ALL
) USING (event_date)
ORDER BY event_date
"""


def run_sql(
    spark: SparkSession,
    text: str,
    tables: Mapping[str, DataFrame],
    as_of: dt.date | str | None = None,
    **params: object,
) -> DataFrame:
    """Register ``tables`` as temp views and run ``text`` with ``:as_of`` and ``params`` bound."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    args: dict[str, object] = dict(params)
    if as_of is not None:
        args["as_of"] = as_date(as_of)
    return spark.sql(text, args=args or None)
