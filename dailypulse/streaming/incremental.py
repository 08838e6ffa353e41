"""Tables kept current from event streams, late rows of any age included.

Structured Streaming records each batch's input files in the checkpoint before running it, and
replays the same files under the same ``batch_id`` after a stop. Every try of a batch writes to a
new place, and readers are indifferent to what an earlier try left. So no row is lost or counted
twice, and the result does not depend on how the rows were cut into batches. A checkpoint and its tables belong
together: start both anew, or neither.
"""

from __future__ import annotations

import os
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from dailypulse.sources.tables import check_schema


def read_stream(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A Parquet file stream with the declared schema, checked against the files already there."""
    try:
        existing = spark.read.parquet(path).schema
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "UNABLE_TO_INFER_SCHEMA" not in str(exc):
            raise
        existing = None
    if existing is not None:
        check_schema(spark.createDataFrame([], existing), schema, name)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    local = path[len("file:"):] if path.startswith("file:") else path
    if os.path.isfile(local):
        # A file stream watches a folder; a single local file is watched through its folder.
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def start_batches(
    stream: DataFrame,
    process: Callable[[DataFrame, int], None],
    checkpoint: str,
    available_now: bool,
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run ``process`` on every micro-batch of ``stream`` with progress kept in ``checkpoint``."""
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.outputMode(output_mode)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif interval:
        writer = writer.trigger(processingTime=interval)
    return writer.start()


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        return spark.createDataFrame([], schema)


def _new_folder(path: str, kind: str) -> str:
    """A folder of its own for one write; names sort by time."""
    return os.path.join(path, f"{kind}={time.time_ns():020d}-{uuid.uuid4().hex[:8]}")


def _remove(spark: SparkSession, folder: str) -> None:
    context = spark.sparkContext
    path = context._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)


@dataclass(frozen=True)
class DailyTable:
    """A table with one row per day, kept by a streaming aggregation.

    Spark's own state holds the counts. Each batch writes the whole table, a few rows in one file,
    and readers take the last. A running query removes the tables that it wrote itself, but for the
    newest two, so that the last one stays readable while the next is written.
    """

    root: str

    @property
    def table_path(self) -> str:
        return os.path.join(self.root, "table")

    def _batch_writer(self) -> Callable[[DataFrame, int], None]:
        own: list[str] = []

        def write(daily: DataFrame, batch_id: int) -> None:
            folder = _new_folder(self.table_path, "written")
            one_file = daily.withColumn("batch", F.lit(batch_id).cast("long")).coalesce(1)
            one_file.write.parquet(folder)
            own.append(folder)
            if len(own) > 2:
                _remove(daily.sparkSession, own.pop(0))

        return write

    def start(
        self, daily: DataFrame, available_now: bool = True, interval: str | None = None
    ) -> StreamingQuery:
        """Keep the table of the aggregated stream ``daily``; progress lies beside it.

        ``available_now`` stops after the rows that are there; otherwise the query goes on, every
        ``interval`` if given.
        """
        checkpoint = os.path.join(self.root, "_checkpoint")
        return start_batches(
            daily, self._batch_writer(), checkpoint, available_now, interval, "complete"
        )

    def read(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        """The table as of the last complete batch."""
        order = [T.StructField("batch", T.LongType()), T.StructField("written", T.StringType())]
        rows = read_or_empty(spark, self.table_path, T.StructType([*schema.fields, *order]))
        try_of_batch = F.struct("batch", "written")
        last = F.max(try_of_batch).over(Window.partitionBy(F.lit(0)))  # a few rows per day
        return rows.withColumn("last", last).where(try_of_batch == F.col("last")).select(*schema.names)


@dataclass
class KeyedMinTable:
    """A table of the least ``value`` per key.

    Each batch writes its own minima to a folder of its own, so its work grows with its own keys
    and not with the table; reading takes the least value over all batches, so it does not matter
    if a batch was written twice.
    """

    root: str
    schema: T.StructType
    keys: list[str]
    value: str
    contribute: Callable[[DataFrame], DataFrame]

    @property
    def table_path(self) -> str:
        return os.path.join(self.root, "table")

    def _least(self, rows: DataFrame) -> DataFrame:
        least = rows.groupBy(*self.keys).agg(F.min(self.value).alias(self.value))
        return least.select(*self.schema.names)

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        least = self._least(self.contribute(batch))
        least.write.parquet(_new_folder(self.table_path, "batch"))

    def start(
        self,
        stream: DataFrame,
        checkpoint: str,
        available_now: bool = True,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start the query, with its progress in ``checkpoint``; see ``DailyTable.start``."""
        return start_batches(stream, self.process_batch, checkpoint, available_now, interval)

    def read(self, spark: SparkSession) -> DataFrame:
        return self._least(read_or_empty(spark, self.table_path, self.schema))
