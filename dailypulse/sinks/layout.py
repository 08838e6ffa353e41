"""Event-table layout for large data: one partition folder per event day.

Window filters name ``time``; when the table also carries the derived ``event_date`` partition
column, the readers keep it and the window puts the same bounds on it, so a seven-day report over
years of data lists and opens only seven folders. Rows are sorted by user within each day so
that Parquet min/max statistics on ``user_id`` are tight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailypulse.functions.dates import to_day


def write_by_day(events: DataFrame, path: str, files_per_day: int = 32) -> None:
    """Write an event table partitioned by ``event_date`` into a new folder.

    Each day is spread over ``files_per_day`` tasks by a hash of the row, so one busy day (or a
    viral post inside it) never lands in a single task.
    """
    out = events.withColumn("event_date", to_day("time"))
    salt = F.pmod(F.xxhash64(*events.columns), F.lit(files_per_day))
    out = out.repartition("event_date", salt)
    (
        out.sortWithinPartitions("event_date", "user_id")
        .write.partitionBy("event_date")
        .parquet(path)
    )
