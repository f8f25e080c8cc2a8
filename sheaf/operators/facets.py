"""Linked cross-filter aggregates over a base table.

Rules the aggregates follow:

* keys come from the unselected base rows, so a key whose rows are all
  filtered out keeps a row with value 0;
* a group ignores the filter of its own dimension and obeys all others;
* row queries and the overall total obey every filter;
* size and cardinality obey none.

Filters are therefore evaluated inside the aggregates (``count_if``) rather
than as a ``WHERE``; only the base filter that defines which rows exist is
pushed into the scan.  All facets of a refresh come from one scan and one
shuffle: each row emits one (dimension, key, passes) entry per dimension and a
partial hash aggregate combines them before the exchange.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sheaf.operators.selection import Selection


# Keys whose states a task holds before it hands them on.
PENDING_STATES = 10_000


@dataclass(frozen=True)
class Reducer:
    """An aggregate with a state of the caller's own.

    ``update(state, *values)`` takes in one row and ``merge(state, other)`` a state
    from elsewhere; both return the new state.  Rows come in no order.
    ``finish(state)`` gives the values of the result's columns, declared in ``columns``.
    """

    start: Callable[[], object]
    update: Callable[..., object]
    merge: Callable[[object, object], object]
    finish: Callable[[object], tuple]
    columns: str


def entries_per_dimension(rows: DataFrame, dims: Mapping[str, Column], selection: Selection, key_text: Mapping[str, Callable],
                          keep: list[str], keys: Mapping[str, Column] | None = None) -> DataFrame:
    """For each row one (``dimension``, ``key``, ``passes``) entry per dimension, with the columns ``keep``.

    ``passes`` tells whether the row passes every filter but the dimension's own.  ``key_text`` may write
    a dimension's keys in its own way; ``keys`` are all dimensions that ``selection`` may filter.
    """
    entries = F.array(*[F.struct(
        F.lit(name).alias("dimension"), key_text.get(name, lambda c: c.cast("string"))(key).alias("key"),
        selection.predicate(keys or dims, exclude=name).alias("passes")) for name, key in dims.items()])
    return rows.select(*keep, F.inline(entries))


class CrossFilter:
    """A base table with named dimensions.

    ``dimensions`` maps a dimension name to a column expression over the base
    table (or a tuple of expressions for a two-part key).  The expressions are
    materialised once as internal columns.  ``weight`` names a count column
    when the base is a pre-aggregate (one row per key combination): counts
    then sum the weights, so facets come from the small pre-aggregate
    instead of the raw rows.
    """

    def __init__(self, base: DataFrame, dimensions: Mapping[str, Column | tuple],
                 weight: str | None = None):
        self.names = list(dimensions)
        self.weight = weight
        cols = []
        self._keys: dict[str, Column | tuple] = {}
        for name, expr in dimensions.items():
            if isinstance(expr, tuple):
                parts = []
                for i, e in enumerate(expr):
                    alias = f"__dim_{name}_{i}"
                    cols.append(e.alias(alias))
                    parts.append(F.col(alias))
                self._keys[name] = tuple(parts)
            else:
                alias = f"__dim_{name}"
                cols.append(expr.alias(alias))
                self._keys[name] = F.col(alias)
        self.base = base.select("*", *cols)

    # -- predicates -------------------------------------------------------
    def key(self, dim: str):
        return self._keys[dim]

    def selected(self, selection: Selection) -> Column:
        return selection.predicate(self._keys)

    def selected_except(self, selection: Selection, dim: str) -> Column:
        return selection.predicate(self._keys, exclude=dim)

    # -- rows -------------------------------------------------------------
    def rows(self, selection: Selection) -> DataFrame:
        """Base rows passing every filter."""
        return self.base.where(self.selected(selection))

    def remove(self, selection: Selection) -> DataFrame:
        """Base rows that do not pass every filter: the new base after removing the selection."""
        return self.base.where(~self.selected(selection))

    # -- groups -----------------------------------------------------------
    def group(self, dim: str, selection: Selection, key: Callable[[Column], Column] | None = None,
              value: Column | None = None, name: str = "count",
              key_name: str | None = None) -> DataFrame:
        """One row per distinct key among base rows; count (or sum of ``value``) of
        rows passing every filter but the dimension's own.  ``key`` may coarsen
        the dimension (for example month to quarter)."""
        k = self._keys[dim]
        k = key(k) if key is not None else k
        passes = self.selected_except(selection, dim)
        agg = self._measure(passes, value)
        return self.base.groupBy(k.alias(key_name or dim)).agg(agg.alias(name))

    def group_reduce(self, dim: str, selection: Selection,
                     reducer: Callable[[Column], Mapping[str, Column]],
                     key_name: str | None = None) -> DataFrame:
        """Group with caller-supplied aggregates.

        ``reducer(passes)`` returns named aggregate columns; ``passes`` is the
        boolean column telling whether a row passes every filter but the
        dimension's own, so aggregates see every base key.
        """
        passes = self.selected_except(selection, dim)
        aggs = [c.alias(n) for n, c in reducer(passes).items()]
        return self.base.groupBy(self._keys[dim].alias(key_name or dim)).agg(*aggs)

    def group_fold(self, dim: str, selection: Selection, values: list[str], reducer: Reducer) -> DataFrame:
        """Group with a ``Reducer`` over the rows passing every filter but the dimension's own.

        Every task folds its rows first, so only states are shuffled: a key's
        rows never meet in one task, only its one state per input task.  Every
        base key has a row; where no row passes, it holds the start state.
        """
        key_type = self.base.select(self._keys[dim].alias(dim)).schema[dim].dataType.simpleString()

        def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            states, kind = {}, None

            def held() -> pa.RecordBatch:
                return pa.RecordBatch.from_arrays(
                    [pa.array(list(states), kind), pa.array(map(pickle.dumps, states.values()), pa.binary())], [dim, "state"])

            for batch in batches:
                kind = batch.column(0).type
                for key, passes, *row in zip(*(column.to_pylist() for column in batch.columns)):
                    if key not in states:
                        states[key] = reducer.start()
                    if passes:
                        states[key] = reducer.update(states[key], *row)
                if len(states) > PENDING_STATES:
                    yield held()
                    states = {}
            if states:
                yield held()

        def whole(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
            state = reducer.start()
            for part in parts["state"]:
                state = reducer.merge(state, pickle.loads(part))
            return pd.DataFrame([(parts[dim].iloc[0], *reducer.finish(state))])

        passes = F.coalesce(self.selected_except(selection, dim), F.lit(False))
        rows = self.base.select(self._keys[dim].alias(dim), passes.alias("__passes"), *values)
        return (rows.mapInArrow(partial, f"`{dim}` {key_type}, state binary")
                .groupBy(dim).applyInPandas(whole, f"`{dim}` {key_type}, {reducer.columns}"))

    def facets(self, selection: Selection, dims: list[str] | None = None,
               value: Column | None = None, key_text: Mapping[str, Callable] | None = None
               ) -> DataFrame:
        """Every facet in one pass: ``(dimension, key, count[, total])``.

        Keys are rendered as text (``key_text`` may give a per-dimension
        formatter; default cast to string) so that facets share one column.
        """
        keep = ([] if value is None else ["__value"]) + ([] if self.weight is None else [self.weight])
        base = self.base if value is None else self.base.withColumn("__value", value)
        projected = entries_per_dimension(base, {d: self._keys[d] for d in dims or self.names}, selection, key_text or {}, keep,
                                          self._keys)
        aggs = [self._count(F.col("passes")).alias("count")]
        if value is not None:
            aggs.append(F.coalesce(F.sum(F.when(F.col("passes"), F.col("__value"))),
                                   F.lit(0).cast(T.DoubleType())).alias("total"))
        return projected.groupBy("dimension", "key").agg(*aggs)

    # -- totals -----------------------------------------------------------
    def total(self, selection: Selection, value: Column | None = None) -> DataFrame:
        """Count (or sum) of base rows under every filter; one row."""
        passes = self.selected(selection)
        return self.base.agg(self._measure(passes, value))

    def total_excluding(self, selection: Selection, dims: list[str],
                        value: Column | None = None) -> DataFrame:
        """Per dimension, the total under every filter but that dimension's own.

        One scan computes them all.
        """
        aggs = [self._measure(self.selected_except(selection, d), value).alias(f"__t{i}")
                for i, d in enumerate(dims)]
        wide = self.base.agg(*aggs)
        stacked = F.inline(F.array(*[
            F.struct(F.lit(d).alias("dimension"), F.col(f"__t{i}").alias("total"))
            for i, d in enumerate(dims)]))
        return wide.select(stacked)

    def selected_of_total(self, selection: Selection) -> DataFrame:
        return self.base.agg(self._count(self.selected(selection)).alias("selected"),
                             self._size().alias("total"))

    def size(self) -> DataFrame:
        return self.base.agg(self._size().alias("size"))

    def cardinality(self, dims: list[str] | None = None) -> DataFrame:
        """Exact number of distinct keys per dimension, null counted as a key; no filter.

        One shuffle: (dimension, key) pairs are deduplicated, then counted.
        """
        dims = dims or self.names
        entries = []
        for d in dims:
            k = self._keys[d]
            k = F.struct(*k) if isinstance(k, tuple) else k
            # the key as text plus a null flag keeps null apart from the text "null"
            entries.append(F.struct(F.lit(d).alias("dimension"), k.cast("string").alias("key"),
                                    k.isNull().alias("is_null")))
        pairs = self.base.select(F.inline(F.array(*entries))).distinct()
        return pairs.groupBy("dimension").agg(F.count(F.lit(1)).alias("keys"))

    def _count(self, passes: Column) -> Column:
        """Rows passing (or the sum of their weights on a pre-aggregate)."""
        if self.weight is None:
            return F.count_if(passes)
        return F.coalesce(F.sum(F.when(passes, F.col(self.weight))), F.lit(0)).cast("long")

    def _size(self) -> Column:
        if self.weight is None:
            return F.count(F.lit(1))
        return F.coalesce(F.sum(self.weight), F.lit(0)).cast("long")

    def _measure(self, passes: Column, value: Column | None) -> Column:
        if value is None:
            return self._count(passes)
        return F.coalesce(F.sum(F.when(passes, value)), F.lit(0).cast(T.DoubleType()))
