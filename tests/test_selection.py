"""Properties of selections and linked facets."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from conftest import tables_dir
from sheaf.operators.facets import CrossFilter
from sheaf.operators.ranking import top_n_others
from sheaf.operators.selection import Range, Selection
from sheaf.plans import dashboard as D
from sheaf.plans.etl import complaint_rows

VALUES = st.sampled_from(["Mortgage", "Credit card", "Debt collection", None, 2015, 2013])


@given(st.lists(st.tuples(st.sampled_from(["product", "year", "company"]), VALUES), max_size=8),
       st.sampled_from(["product", "year", "company"]), VALUES)
@settings(max_examples=200, deadline=None)
def test_toggling_twice_changes_nothing(clicks, dim, value):
    sel = Selection()
    for d, v in clicks:
        sel = sel.toggle(d, v)
    twice = sel.toggle(dim, value).toggle(dim, value)
    assert set(twice.terms(dim)) == set(sel.terms(dim))
    assert {k: set(v) for k, v in twice.filters.items()} == {k: set(v) for k, v in sel.filters.items()}


SELECTIONS = [
    Selection(),
    D.DASHBOARD_SELECTION,
    Selection().filter_exact("company", "Falpra Financial").filter_any("year", 2014, 2015),
    Selection().filter_range("month", "2013-01-01", "2014-01-01").filter_exact("issue", "Late fee"),
    Selection().filter_any("product", Range("C", "E")).filter_function("year", lambda k: k % 2 == 0),
]


def _base(spark):
    cf = D.dashboard(spark, tables_dir("sf0.01"))
    month = cf.key("month")
    return CrossFilter(cf.base.select(*D.ROW_COLUMNS, month.alias("m")), {
        "month": F.col("m"), "company": F.col("company"), "product": F.col("product"),
        "issue": F.col("issue"), "year": F.col("year")})


def test_facet_laws(spark):
    cf = _base(spark)
    total = cf.base.count()
    for sel in SELECTIONS:
        facets = {}
        for r in cf.facets(sel).collect():
            facets.setdefault(r["dimension"], {})[r["key"]] = r["count"]
        excluding = {r["dimension"]: r["total"] for r in
                     cf.total_excluding(sel, list(D.DIMENSIONS)).collect()}
        for dim in D.DIMENSIONS:
            # a facet's counts add up to the total under the other dimensions' filters
            assert sum(facets[dim].values()) == excluding[dim]
            # a facet does not change when its own filter changes
            own_cleared = {r["key"]: r["count"] for r in cf.facets(sel.clear(dim), [dim]).collect()}
            assert own_cleared == facets[dim]
        selected = cf.rows(sel).count()
        removed = cf.remove(sel).count()
        assert selected + removed == total


def test_others_row_preserves_total(spark):
    rows = complaint_rows(spark, tables_dir("odd"))
    groups = rows.groupBy("company").agg(F.count(F.lit(1)).alias("complaints"))
    for n in (1, 3, 10, 10_000):
        out = top_n_others(groups, "company", "complaints", n).collect()
        assert sum(r["complaints"] for r in out) == rows.count()
        assert len([r for r in out if r["company"] == "Others"]) <= 1
