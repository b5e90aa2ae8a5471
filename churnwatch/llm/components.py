"""Connected components of links between integers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwatch.llm.tables import Rounds, written


def components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in the links (a, b): the smallest node that it reaches.

    Each round a node takes the smallest component among its own and its neighbours', and then that component's own.
    """
    rounds = Rounds()
    both = rounds.written(links.select("a", "b").union(links.select("b", "a")).distinct(), "component-links")
    labels = rounds.written(both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("node"), F.min("b")).alias("component")), "components")
    while True:
        offered = both.join(labels, both.b == labels.node).groupBy(F.col("a").alias("node")).agg(F.min("component").alias("offer"))
        near = labels.join(offered, "node").select("node", "component", F.least("component", "offer").alias("next"))
        parent = labels.select(F.col("node").alias("next"), F.col("component").alias("above"))
        moved = rounds.written(near.join(parent, "next").select("node", F.least("next", "above").alias("component"),
                                                                (F.least("next", "above") < F.col("component")).alias("moved")), "components")
        labels = moved.select("node", "component")
        if moved.where("moved").isEmpty():
            rounds.drop(links.sparkSession, "component-links")
            return labels


def joined_components(labels: DataFrame | None, links: DataFrame) -> DataFrame:
    """Components known so far, (node, component), with further links: only components are looked at, not their nodes."""
    if labels is None:
        return components(links)
    for side in "ab":
        own = labels.select(F.col("node").alias(side), F.col("component").alias("own"))
        links = links.join(own, side, "left").withColumn(side, F.coalesce("own", side)).drop("own")
    merged = components(links.where("a != b")).select(F.col("node").alias("component"), F.col("component").alias("now"))
    known = labels.join(merged, "component", "left").select("node", F.coalesce("now", "component").alias("component"))
    new = merged.select(F.col("component").alias("node"), F.col("now").alias("component")).join(labels, "node", "left_anti")
    return written(known.union(new), "components")
