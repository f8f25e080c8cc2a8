"""Connected components of a large set of links, by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheaf.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every id in ``links`` (``a``, ``b``).

    Each round hangs the neighbours of every id on the smallest among them,
    first those above the id, then those below, until nothing changes; the
    number of rounds grows with the logarithm of the longest chain.  Minima are
    pre-aggregated, and a hot id's links are only ever joined to one row.
    """
    links = _distinct(links)
    links = stored(links, "links")
    state = _state(links)
    while True:
        links = stored(_star(_star(links, above=True), above=False), "stars")
        new = _state(links)
        if new == state:
            break
        state = new
    ids = links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    roots = links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return ids.unionByName(roots)


def _distinct(links: DataFrame) -> DataFrame:
    """Links as (larger, smaller), once each."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _star(links: DataFrame, above: bool) -> DataFrame:
    """Link the neighbours above (or below) each id to the smallest neighbour or the id itself."""
    if above:
        both = links.select(F.col("b").alias("u"), F.col("a").alias("v")).unionByName(
            links.select(F.col("a").alias("u"), F.col("b").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        moved = links.select(F.col("b").alias("u"), F.col("a").alias("v")).join(least, "u").select(
            F.col("v").alias("a"), F.col("m").alias("b"))
        return moved.where("a <> b").distinct()
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").select(F.col("b").alias("v"), "m")
    own = least.select(F.col("a").alias("v"), "m")
    return moved.unionByName(own).where("v <> m").select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()
