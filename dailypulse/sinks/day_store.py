"""Tables rewritten by day: each run adds its days beside the earlier ones, and the newest count.

A run writes its tables into folders of its own, one for each day inside, and records its days when
all of them are complete. Readers take each day from the newest run that recorded it. So a stopped
run changes nothing, a rerun leaves one copy of every row, and no file is ever replaced under a
reader. Folders of runs that no day needs any more can be deleted by whoever keeps the store.
"""

from __future__ import annotations

import datetime as dt
import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dailypulse.sinks.layout import write_by_day

RECORD_SCHEMA = "event_date date, run string"


class DayStore:
    """Tables by day under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def write(self, tables: dict[str, DataFrame], first: dt.date, last: dt.date) -> None:
        """Replace the days from ``first`` to ``last`` of all ``tables``, also those left empty.

        The tables hold ``time`` and ``user_id`` and no rows of other days.
        """
        run = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"  # sorts by time
        for name, rows in tables.items():
            write_by_day(rows, os.path.join(self.root, name, f"run={run}"))
        days = F.sequence(F.lit(first), F.lit(last))
        record = self.spark.range(1, numPartitions=1).select(F.explode(days).alias("event_date"))
        record.write.parquet(os.path.join(self.root, "complete", f"run={run}"))

    def read(self, name: str, schema: T.StructType) -> DataFrame:
        """The newest rows of every day. ``run`` and ``event_date`` are folders, so others are skipped."""
        complete = self.spark.read.schema(RECORD_SCHEMA).parquet(os.path.join(self.root, "complete"))
        newest = complete.groupBy("event_date").agg(F.max("run").alias("run"))
        stored = T.StructType([*schema.fields, T.StructField("run", T.StringType())])
        rows = self.spark.read.schema(stored).parquet(os.path.join(self.root, name))
        current = F.broadcast(newest)  # one row for each day
        return rows.join(current, ["event_date", "run"], "left_semi").select(*schema.fieldNames())
