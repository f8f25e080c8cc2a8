"""Totals over a tree that is given only as nodes and their parents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheaf.sources.files import stored


def tree_totals(nodes: DataFrame, node: str = "node", parent: str = "parent", value: str = "value") -> DataFrame:
    """``node``, ``parent``, ``depth`` and ``total`` (the values at or below it) of every node.

    Each round doubles how far a node looks up: after ``k`` rounds it has the total of all
    nodes less than ``2**k`` steps below it and knows its ancestor ``2**k`` steps above.  A tree of any
    depth takes as many rounds as the logarithm of its depth, each one join with one row per node.

    A node without a parent, or whose parent is not among the nodes, is a top of depth 0.  Nodes
    that a loop cuts off from every top are returned with a null depth and total.  Rows that
    repeat a node add up, under the smallest of their parents.
    """
    held = nodes.groupBy(F.col(node).alias("node")).agg(
        F.min(parent).alias("parent"), F.coalesce(F.sum(value), F.lit(0)).alias("total"))
    tops = held.select(F.col("node").alias("parent"), F.lit(True).alias("known"))
    held = held.join(tops, "parent", "left").select(
        "node", "parent", "total", F.when(F.col("known"), F.col("parent")).alias("above"),
        F.when(F.col("known"), 1).otherwise(0).alias("depth"))
    open_nodes = -1
    while True:
        held = stored(held, "tree")
        waiting = held.where("above is not null").count()
        # As long as a node is on its way to a top, the next nearer ones arrive in every round.
        if waiting in (0, open_nodes):
            break
        open_nodes = waiting
        below = held.where("above is not null").groupBy(F.col("above").alias("node")).agg(F.sum("total").alias("below"))
        further = held.select(F.col("node").alias("above"), F.col("above").alias("next"), F.col("depth").alias("more"))
        held = held.join(further, "above", "left").join(below, "node", "left").select(
            "node", "parent", (F.col("total") + F.coalesce("below", F.lit(0))).alias("total"), F.col("next").alias("above"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"))
    reached = F.col("above").isNull()
    return held.select("node", "parent", F.when(reached, F.col("depth")).alias("depth"), F.when(reached, F.col("total")).alias("total"))
