"""Connected components of a link table, as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorlake.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest reachable id, ``component``, of every id in the links (a, b).

    Each round takes the smallest label among an id's neighbours, then the label of that
    label, so paths shorten by more than half. Labels and links are written between
    rounds; only the number of changes reaches the driver. The tables grow with the links, so
    they are merged and never broadcast, which would pass them through the driver.
    """
    both = stored(links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).where("a <> b").distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("component")), "labels")
    while True:
        near = both.join(labels.withColumnRenamed("id", "b").hint("merge"), "b").groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near"))
        lower = labels.join(near.hint("merge"), "id").select("id", F.col("component").alias("old"), F.least("component", "near").alias("component"))
        jump = labels.select(F.col("id").alias("component"), F.col("component").alias("further"))
        moved = lower.join(jump.hint("merge"), "component", "left").select("id", "old", F.least("component", "further").alias("component"))
        moved = stored(moved, "labels")
        labels = moved.select("id", "component")
        if not moved.where("component <> old").take(1):
            return labels
