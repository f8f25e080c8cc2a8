"""Nested groups with ordered leaves."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _ordered_list(fields: list[str], order: list[str]) -> Column:
    """The structs of ``fields`` in ascending order, nulls last."""
    places = [part for f in order for part in (F.col(f).isNull(), F.col(f))]
    keyed = F.struct(*[p.alias(f"k{i}") for i, p in enumerate(places)], F.struct(*fields).alias("held"))
    return F.transform(F.sort_array(F.collect_list(keyed)), lambda entry: entry["held"])


def nest(rows: DataFrame, group: list[str], levels: list[tuple[str, str]], leaf: list[str], order: list[str],
         leaves: str = "entries") -> DataFrame:
    """One row per ``group`` with its rows nested by ``levels``, each (column, name of the list of its values).

    A value stands once in its list, with the lists below it; the innermost list, ``leaves``, has a struct of
    ``leaf`` per row, sorted by ``order``.  Null is a value that comes last.  Each level is grouped by
    itself, so only finished lists move on.
    """
    columns = [column for column, _ in levels]
    below, out = leaves, rows.groupBy(*group, *columns).agg(_ordered_list(leaf, order).alias(leaves))
    for depth in reversed(range(len(levels))):
        column, name = levels[depth]
        out = out.groupBy(*group, *columns[:depth]).agg(_ordered_list([column, below], [column]).alias(name))
        below = name
    return out
