"""Connected groups of a table of links, without gathering a node's links or a group's nodes in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected(links: DataFrame) -> DataFrame:
    """(node, component) for the nodes of ``links`` (a, b): the smallest node reachable.

    In each round every component looks for the smallest label next to it and takes it, then the label's own new one. The
    least labels come from partial aggregates and return by joins, which Spark can split where one node or component has a
    large part of the rows. Each round is checkpointed.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).where("a != b").distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("a"), F.min("b")).alias("label")).checkpoint()
    while True:
        beside = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("label").alias("low"))
        seen = labels.join(beside, F.col("node") == F.col("a")).select("node", "label", F.least("label", "low").alias("low"))
        taken = seen.groupBy("label").agg(F.min("low").alias("to")).checkpoint()
        if taken.where("to < label").isEmpty():
            return labels.withColumnRenamed("label", "component")
        onward = taken.select(F.col("label").alias("to"), F.col("to").alias("last"))
        ends = taken.join(onward, "to", "left").select("label", F.coalesce("last", "to").alias("to"))
        labels = labels.join(ends, "label").select("node", F.col("to").alias("label")).checkpoint()
