"""Consecutive pairs within ordered groups.

Each row is paired with the row before it in its group's order.  Groups of
checked bounded size use one window per group.  Above the bound, rows are
range-partitioned by (group, order) so a very large group spans many tasks;
pairs inside a partition come from a window per (partition, group), and the
pair across each partition boundary comes from a small table holding the
first and last value of every (partition, group).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sheaf.sources.files import stored

# Groups up to this many rows are ordered in one task.
GROUP_WINDOW_LIMIT = 1_000_000


def largest_group(df: DataFrame, key: str) -> int:
    """Row count of the largest ``key`` group (one aggregate, combined map-side)."""
    return df.groupBy(key).count().agg(F.max("count")).first()[0] or 0


def consecutive_pairs(df: DataFrame, key: str, order: list[str], value: str,
                      group_limit: int = GROUP_WINDOW_LIMIT,
                      partitions: int | None = None, largest: int | None = None) -> DataFrame:
    """(previous, current) values of ``value`` for consecutive rows of each ``key`` group.

    ``largest`` may give the largest group's size (or an upper bound) when it
    is cheaper to get from elsewhere; both strategies return the same pairs,
    so it only chooses how the work is spread.
    """
    if largest is None:
        largest = largest_group(df, key)
    if largest <= group_limit:
        w = Window.partitionBy(key).orderBy(*order)
        return (df.select(F.lag(value).over(w).alias("previous"), F.col(value).alias("current"))
                .where(F.col("previous").isNotNull()))
    return _stitched_pairs(df, key, order, value, partitions)


def _stitched_pairs(df: DataFrame, key: str, order: list[str], value: str,
                    partitions: int | None) -> DataFrame:
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    sort = [F.col(key), *[F.col(c) for c in order]]
    # Stored, since another pass could draw other partition bounds.
    ranged = stored(df.repartitionByRange(n, *sort).withColumn("__part", F.spark_partition_id()),
                    "ordered-rows")
    inside = Window.partitionBy("__part", key).orderBy(*order)
    local = (ranged.select(F.lag(value).over(inside).alias("previous"),
                           F.col(value).alias("current"))
             .where(F.col("previous").isNotNull()))
    ordered = F.struct(*[F.col(c) for c in order], F.col(value).alias("__v"))
    ends = ranged.groupBy("__part", key).agg(F.min(ordered)["__v"].alias("first"),
                                             F.max(ordered)["__v"].alias("last"))
    across = Window.partitionBy(key).orderBy("__part")
    boundary = (ends.select(F.lag("last").over(across).alias("previous"),
                            F.col("first").alias("current"))
                .where(F.col("previous").isNotNull()))
    return local.unionByName(boundary)
