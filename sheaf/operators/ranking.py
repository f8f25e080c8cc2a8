"""Ordering, top-k and remainder operators.

Top-k uses ``orderBy(...).limit(k)``, which Spark plans as a per-partition
top-k followed by one merge of at most k rows per partition
(``TakeOrderedAndProject``), never a global sort.  Positions are numbered only
after the limit, on at most k rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_rows(df: DataFrame, order: list[Column], columns: list[str],
                name: str = "position") -> DataFrame:
    """Add a 1-based position in ``order`` to an already small frame."""
    w = Window.orderBy(*order)
    numbered = df.withColumn(name, F.row_number().over(w).cast("int"))
    return numbered.select(*columns)


def top_k(df: DataFrame, order: list[Column], k: int, columns: list[str],
          name: str = "position") -> DataFrame:
    """The first ``k`` rows in ``order`` with their position."""
    return number_rows(df.orderBy(*order).limit(k), order, [name, *columns], name)


def ordered_groups(groups: DataFrame, order: list[Column], columns: list[str],
                   name: str = "position") -> DataFrame:
    """Every group with its position in ``order``; ``groups`` has one row per key."""
    return number_rows(groups, order, [name, *columns], name)


def top_n_others(groups: DataFrame, key: str, value: str, n: int,
                 others_label: str = "Others") -> DataFrame:
    """Top ``n`` groups by ``value`` (ties by key ascending, null last) plus one
    remainder row labelled ``others_label`` when the rest adds up to more than 0."""
    order = [F.col(value).desc(), F.col(key).asc_nulls_last()]
    top = groups.orderBy(*order).limit(n)
    rest = others(groups, top, key)
    remainder = (rest.agg(F.sum(value).alias(value))
                 .where(F.col(value) > 0)
                 .select(F.lit(others_label).alias(key), F.col(value)))
    return top.select(key, value).unionByName(remainder)


def others(rows: DataFrame, top: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` is not among the keys of ``top`` (null compared as a value).

    ``top`` is the result of a limit, so its size is bounded and it is
    broadcast.
    """
    keys = top.select(F.col(key).alias("__top_key"))
    return rows.join(F.broadcast(keys), F.col(key).eqNullSafe(F.col("__top_key")), "left_anti")
