"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailypulse.llm.intermediate import written


def components(links: DataFrame) -> DataFrame:
    """``id, component`` for every id in ``links`` (columns ``a`` and ``b``).

    ``component`` is the smallest id that can be reached. In each turn, ids take the smallest
    component next to them, then that component's own, so paths shorten by half or more.
    """
    sides = links.select(F.col("a").alias("id"), F.col("b").alias("next"))
    edges = written(sides.union(sides.select("next", "id")).distinct(), "edges")
    labels = written(
        edges.groupBy("id").agg(F.least("id", F.min("next")).alias("component")), "components"
    )
    total = None
    while total != (now := labels.agg(F.sum(F.col("component").cast("decimal(38,0)"))).first()[0]):
        total = now
        near = edges.join(labels.withColumnsRenamed({"id": "next"}), "next")
        least = near.select("id", "component").union(labels).groupBy("id").agg(F.min("component"))
        least = least.toDF("id", "above")
        above = labels.select(F.col("id").alias("above"), "component")
        labels = written(
            least.join(above, "above").select("id", F.least("above", "component").alias("component")),
            "components",
        )
    return labels
