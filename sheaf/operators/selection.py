"""Immutable cross-filter selections.

A selection holds, per named dimension, a list of filter terms.  Terms of one
dimension are OR-ed, dimensions are AND-ed.  An empty list means the
dimension filters nothing.  Every predicate is wrapped so that a null key
never passes and ``~predicate`` is the exact complement.

A selection is a value: every change returns a new one, so a sequence of
dashboard clicks folds into a selection with ``functools.reduce`` or a loop.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Any, Union

from pyspark.sql import Column
from pyspark.sql import functions as F

ANY = object()
"""Wildcard for one axis of a grid cell: an axis click selects a whole row or column."""

Key = Union[Column, tuple]


def _lit(value):
    return value if isinstance(value, Column) else F.lit(value)


class Term:
    def predicate(self, key: Key) -> Column:
        raise NotImplementedError


@dataclass(frozen=True)
class Value(Term):
    """Key equals the value."""
    value: Any

    def predicate(self, key: Key) -> Column:
        if self.value is None:
            return key.isNull()
        return key == _lit(self.value)


@dataclass(frozen=True)
class Range(Term):
    """Half-open range ``lo <= key < hi``."""
    lo: Any
    hi: Any

    def predicate(self, key: Key) -> Column:
        return (key >= _lit(self.lo)) & (key < _lit(self.hi))


@dataclass(frozen=True, eq=False)
class Predicate(Term):
    """Any caller predicate on the key."""
    fn: Callable[[Column], Column]

    def predicate(self, key: Key) -> Column:
        return self.fn(key)


@dataclass(frozen=True)
class Cell(Term):
    """Pair equality on a two-part key; ``ANY`` on one side selects a whole row or column."""
    x: Any
    y: Any

    def predicate(self, key: Key) -> Column:
        kx, ky = key
        parts = []
        if self.x is not ANY:
            parts.append(Value(self.x).predicate(kx))
        if self.y is not ANY:
            parts.append(Value(self.y).predicate(ky))
        if not parts:
            return kx.isNotNull() & ky.isNotNull()
        out = parts[0]
        for p in parts[1:]:
            out = out & p
        return out


@dataclass(frozen=True)
class Rectangle(Term):
    """Two-dimensional half-open rectangle; corners may come in any order.

    Corner values are plain Python values, ordered on the driver; ``cast``
    optionally names the Spark type of each axis.  A corner value of None
    leaves that axis unbounded.
    """
    corner1: tuple
    corner2: tuple
    cast: tuple | None = None

    def predicate(self, key: Key) -> Column:
        kx, ky = key
        parts = []
        for axis, k in enumerate((kx, ky)):
            a, b = self.corner1[axis], self.corner2[axis]
            if a is None or b is None:
                parts.append(k.isNotNull())
                continue
            lo, hi = (a, b) if a <= b else (b, a)
            lo_c, hi_c = F.lit(lo), F.lit(hi)
            if self.cast:
                lo_c, hi_c = lo_c.cast(self.cast[axis]), hi_c.cast(self.cast[axis])
            parts.append((k >= lo_c) & (k < hi_c))
        return parts[0] & parts[1]


def _or(terms: tuple[Term, ...], key: Key) -> Column:
    out = None
    for term in terms:
        p = F.coalesce(term.predicate(key), F.lit(False))
        out = p if out is None else (out | p)
    return out


class Selection:
    """Filters per dimension; immutable."""

    def __init__(self, filters: Mapping[str, tuple] | None = None):
        self._filters = {k: tuple(v) for k, v in (filters or {}).items() if v}

    # -- inspection -------------------------------------------------------
    @property
    def filters(self) -> dict[str, tuple]:
        return dict(self._filters)

    def dimensions(self) -> list[str]:
        return list(self._filters)

    def terms(self, dim: str) -> tuple:
        return self._filters.get(dim, ())

    def __eq__(self, other):
        return isinstance(other, Selection) and self._filters == other._filters

    def __hash__(self):
        return hash(tuple(sorted((k, v) for k, v in self._filters.items())))

    def __repr__(self):
        return f"Selection({self._filters!r})"

    # -- changes ----------------------------------------------------------
    def _with(self, dim: str, terms: tuple) -> "Selection":
        new = dict(self._filters)
        new[dim] = tuple(terms)
        return Selection(new)

    def filter_exact(self, dim: str, value) -> "Selection":
        """Replace the dimension's filter with one value."""
        return self._with(dim, (Value(value),))

    def filter_range(self, dim: str, lo, hi) -> "Selection":
        """Replace the dimension's filter with a half-open range; an empty brush clears it."""
        if lo is None and hi is None:
            return self.clear(dim)
        return self._with(dim, (Range(lo, hi),))

    def filter_function(self, dim: str, fn: Callable[[Column], Column]) -> "Selection":
        return self._with(dim, (Predicate(fn),))

    def filter_any(self, dim: str, *terms) -> "Selection":
        """Replace the dimension's filter with an OR of values and terms; none clears it."""
        built = tuple(t if isinstance(t, Term) else Value(t) for t in terms)
        return self._with(dim, built)

    def toggle(self, dim: str, value) -> "Selection":
        """Add the value to the dimension's choices, or remove it when already chosen."""
        term = value if isinstance(value, Term) else Value(value)
        current = self.terms(dim)
        if term in current:
            return self._with(dim, tuple(t for t in current if t != term))
        return self._with(dim, current + (term,))

    def replace(self, dim: str, value) -> "Selection":
        return self.filter_any(dim, value)

    def clear(self, dim: str | None = None) -> "Selection":
        """Clear one dimension's filter, or all of them."""
        if dim is None:
            return Selection()
        new = dict(self._filters)
        new.pop(dim, None)
        return Selection(new)

    # -- predicates -------------------------------------------------------
    def dimension_predicate(self, dim: str, key: Key) -> Column | None:
        terms = self.terms(dim)
        return _or(terms, key) if terms else None

    def predicate(self, keys: Mapping[str, Key], exclude: str | None = None) -> Column:
        """AND of every filtered dimension's predicate, leaving out ``exclude``.

        True when nothing is filtered.  Never null.
        """
        out = F.lit(True)
        for dim in self._filters:
            if dim == exclude:
                continue
            if dim not in keys:
                raise KeyError(f"selection filters unknown dimension {dim!r}")
            out = out & self.dimension_predicate(dim, keys[dim])
        return out


def fold_clicks(clicks, start: Selection | None = None) -> Selection:
    """Fold dashboard clicks into a selection.

    Each click is ``(action, dim, value)`` with action ``toggle``, ``replace``
    or ``clear`` (value ignored), applied in order.
    """
    sel = start or Selection()
    for action, dim, value in clicks:
        if action == "toggle":
            sel = sel.toggle(dim, value)
        elif action == "replace":
            sel = sel.replace(dim, value)
        elif action == "clear":
            sel = sel.clear(dim)
        else:
            raise ValueError(f"unknown click action {action!r}")
    return sel
