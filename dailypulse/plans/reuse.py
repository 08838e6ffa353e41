"""Materializing an intermediate result that several parts of one job read.

Catalyst plans each consumer of a shared intermediate on its own (column pruning rewrites each
branch differently, so exchange reuse does not apply), and every consumer would rescan the raw
tables. A reliable checkpoint writes the intermediate once into the session's shared checkpoint
folder and cuts its lineage; a lost executor then costs a re-read of those files, not a rescan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from dailypulse.sinks.report_store import shared_dir


def checkpointed(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and read it from there."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
