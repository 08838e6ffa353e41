"""The published-report store: a text table and a chart table, both keyed by report and date.

Each publication is written into a folder of its own, beside the earlier ones, and a one-row
record of it comes last. Readers see recorded publications only, and of each report and date the
newest. So a stopped write changes nothing, and a rerun leaves one copy while all other reports
and dates stay as they were.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

TEXT_SCHEMA = "report string, report_date date, body string, published_at timestamp_ntz"
CHART_SCHEMA = (
    "report string, report_date date, event_date date, panel string, metric string, value double"
)

KEYS = ["report", "report_date"]
TEXT_COLUMNS = ["report", "report_date", "body", "published_at"]
CHART_COLUMNS = ["report", "report_date", "event_date", "panel", "metric", "value"]

# Spark conf key naming a shared folder for the store.
STORE_KEY = "dailypulse.store"


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint directory, the cluster's shared scratch folder.

    Read from the running context, else from ``spark.checkpoint.dir``. When the session has
    neither, a local run gets one under the warehouse directory; on a cluster that folder may lie
    on one machine only, so the run fails.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None
    if sc is None:
        if not configured:
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        return configured
    current = sc.getCheckpointDir()
    if current is None:
        if not configured and not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all machines share")
        default = os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "dailypulse-checkpoints")
        sc.setCheckpointDir(configured or default)
        current = sc.getCheckpointDir()
    return current


class ReportStore:
    """Text and chart tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @classmethod
    def configured(cls, spark: SparkSession) -> "ReportStore":
        """The store named by ``dailypulse.store``, else a new one in the shared folder."""
        root = spark.conf.get(STORE_KEY, None)
        if not root:
            root = os.path.join(shared_dir(spark), f"dailypulse-store-{uuid.uuid4().hex}")
        return cls(spark, root)

    def _folder(self, table: str, publication: str = "") -> str:
        return os.path.join(self.root, table, publication and f"publication={publication}")

    def _recorded(self, table: str, schema: str) -> DataFrame:
        """Rows of ``table`` from complete publications, with the column ``publication``.

        The names of these, a few a day, are looked up at once and pick the folders to read.
        """

        def read(name: str, columns: str) -> DataFrame:
            columns = f"{columns}, publication string"
            try:
                return self.spark.read.schema(columns).parquet(self._folder(name))
            except AnalysisException as missing:
                if missing.getCondition() != "PATH_NOT_FOUND":
                    raise
                return self.spark.createDataFrame([], columns)

        complete = read("complete", "completed_at timestamp_ntz").select("publication").collect()
        names = [row.publication for row in complete]
        return read(table, schema).where(F.col("publication").isin(names))

    def _newest_text(self) -> DataFrame:
        newest = F.max("publication").over(Window.partitionBy(*KEYS))
        text = self._recorded("text", TEXT_SCHEMA).withColumn("newest", newest)
        return text.where(F.col("publication") == F.col("newest"))

    def read_text(self) -> DataFrame:
        """Every published text row: ``report, report_date, body, published_at``."""
        return self._newest_text().select(*TEXT_COLUMNS)

    def read_chart(self) -> DataFrame:
        """The chart rows published with the texts: ``report, report_date, event_date, panel,
        metric, value``."""
        chart = self._recorded("chart", CHART_SCHEMA)
        return chart.join(self._newest_text(), [*KEYS, "publication"], "left_semi").select(
            *CHART_COLUMNS
        )

    def publish(
        self, text: DataFrame, chart: DataFrame | None = None, time_ns: int | None = None
    ) -> None:
        """Replace the text and chart of every ``(report, report_date)`` in ``text``.

        ``published_at`` is set if absent. Publications made later, by ``time_ns``, win.
        """
        made = time.time_ns() if time_ns is None else time_ns
        publication = f"{made:020d}-{uuid.uuid4().hex[:8]}"  # sorts by time
        if "published_at" not in text.columns:
            text = text.withColumn("published_at", F.localtimestamp())
        if chart is not None:
            chart.select(*CHART_COLUMNS).write.parquet(self._folder("chart", publication))
        text.select(*TEXT_COLUMNS).write.parquet(self._folder("text", publication))
        record = self.spark.range(1, numPartitions=1).select(
            F.localtimestamp().alias("completed_at")
        )
        record.write.parquet(self._folder("complete", publication))

    def import_archive(self, archive: DataFrame) -> None:
        """Load rows published elsewhere as they are, repeats and bodies byte for byte.

        They count as the oldest publication, whatever the store holds already. Once they are
        loaded, further calls change nothing.
        """
        imported = F.col("publication").startswith(f"{0:020d}-")
        if self._recorded("text", TEXT_SCHEMA).where(imported).isEmpty():
            self.publish(archive, time_ns=0)
