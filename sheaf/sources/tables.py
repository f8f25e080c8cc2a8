"""Reading the stored tables.

Every table is Parquet; reading with a declared schema binds columns by name
and lets Catalyst push filters and column pruning into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheaf import schemas
from sheaf.session import table_path

# Up to this many lookup values become a filter in the scan; more are joined, since
# planning slows down with every value in a list.  The check costs one bounded scan.
PUSHED_VALUES = 1_000


def read_table(spark: SparkSession, tables_dir: str, name: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def read_collection(spark: SparkSession, fmt: str, schema, options: dict | None = None,
                    path: str | None = None) -> DataFrame:
    """Scan any source (Parquet, JSON, a document-store connector) under a declared schema.

    Connection settings come from the caller's ``options``; fields are bound
    by name and absent fields are null.
    """
    reader = spark.read.format(fmt).schema(schema).options(**(options or {}))
    return reader.load(path) if path is not None else reader.load()


def read_raw_complaints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw complaints under the declared 19-field text schema, bound by name."""
    return read_table(spark, tables_dir, "complaints_raw", schemas.RAW_COMPLAINT)


def has_at_most(df: DataFrame, rows: int) -> bool:
    """True when ``df`` has no more than ``rows`` rows; reads at most rows+1."""
    return df.limit(rows + 1).count() <= rows


def bounded_values(df: DataFrame, column: str, limit: int = PUSHED_VALUES) -> list | None:
    """Distinct values of a lookup column when there are at most ``limit`` of them.

    Returns None when the lookup is larger; callers then fall back to a join.
    A small value list becomes an ``IN`` filter that reaches the Parquet scan.
    """
    rows = df.select(column).distinct().limit(limit + 1).collect()
    if len(rows) > limit:
        return None
    return [row[0] for row in rows]


def semi_join_on_lookup(df: DataFrame, column: str, lookup: DataFrame, lookup_column: str,
                        limit: int = PUSHED_VALUES) -> DataFrame:
    """Rows of ``df`` whose ``column`` exactly equals a value of the lookup column.

    Null never matches.  A lookup of checked small size is pushed down as an
    ``IN`` list; a larger one is joined with ``left_semi`` and left to the
    planner (shuffle or adaptive broadcast).
    """
    values = bounded_values(lookup.where(F.col(lookup_column).isNotNull()), lookup_column, limit)
    if values is not None:
        return df.where(F.col(column).isin(values))
    keys = lookup.select(F.col(lookup_column).alias("__lookup_key")).distinct()
    return df.join(keys, F.col(column) == F.col("__lookup_key"), "left_semi")


def spread(df: DataFrame, parallelism: int | None = None) -> DataFrame:
    """Spread a batch input over the cluster's cores before CPU-heavy row work.

    A small file arrives as one split; when a batch frame has fewer
    partitions than the default parallelism it is redistributed round-robin
    (deterministically, so retried tasks see the same rows).  Larger inputs
    and streams are returned unchanged, so no shuffle is added at scale.
    """
    if df.isStreaming:
        return df
    target = parallelism or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
