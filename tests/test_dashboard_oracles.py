"""Dashboard and ETL queries against independent DuckDB statements of their results.

Runs on the sf0.01 tables and on the small tables with nulls, repeated rows
and repeated keys.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sheaf.plans import dashboard as D
from sheaf.plans import etl as E

from conftest import assert_same_rows, duck, tables_dir

CASES = [
    ("complaint_etl", E.complaint_etl, E.COMPLAINT_ETL_SQL),
    ("dashboard_load", E.dashboard_load, E.DASHBOARD_LOAD_SQL),
    ("delimited_export", E.delimited_export, E.DELIMITED_EXPORT_SQL),
    ("raw_sample", E.raw_sample, E.RAW_SAMPLE_SQL),
    ("record_key", E.record_keys, E.RECORD_KEY_SQL),
    ("complaint_struct", E.complaint_struct, E.COMPLAINT_STRUCT_SQL),
    ("facet_counts", D.facet_counts, D.FACET_COUNTS_SQL),
    ("count_by_month", D.count_by_month, D.COUNT_BY_MONTH_SQL),
    ("count_by_company", D.count_by_company, D.COUNT_BY_COMPANY_SQL),
    ("count_by_product", D.count_by_product, D.COUNT_BY_PRODUCT_SQL),
    ("count_by_issue", D.count_by_issue, D.COUNT_BY_ISSUE_SQL),
    ("year_options", D.year_options, D.YEAR_OPTIONS_SQL),
    ("selected_of_total", D.selected_of_total, D.SELECTED_OF_TOTAL_SQL),
    ("date_extent", D.date_extent, D.DATE_EXTENT_SQL),
    ("count_by_quarter", D.count_by_quarter, D.COUNT_BY_QUARTER_SQL),
    ("total_excluding_own", D.total_excluding_own, D.TOTAL_EXCLUDING_OWN_SQL),
    ("group_cardinality", D.group_cardinality, D.GROUP_CARDINALITY_SQL),
    ("selected_rows", D.selected_rows, D.SELECTED_ROWS_SQL),
    ("remove_selected", D.remove_selected, D.REMOVE_SELECTED_SQL),
    ("month_brush_rows", D.month_brush_rows, D.MONTH_BRUSH_ROWS_SQL),
    ("multi_select_rows", D.multi_select_rows, D.MULTI_SELECT_ROWS_SQL),
    ("toggle_filter_rows", D.toggle_filter_rows, D.TOGGLE_FILTER_ROWS_SQL),
    ("cell_filter_rows", D.cell_filter_rows, D.CELL_FILTER_ROWS_SQL),
    ("rectangle_filter_rows", D.rectangle_filter_rows, D.RECTANGLE_FILTER_ROWS_SQL),
    ("top_rows", D.top_rows, D.TOP_ROWS_SQL),
    ("bottom_rows", D.bottom_rows, D.BOTTOM_ROWS_SQL),
    ("ordered_groups", D.ordered_groups, D.ORDERED_GROUPS_SQL),
    ("top_groups", D.top_groups, D.TOP_GROUPS_SQL),
    ("grouped_table", D.grouped_table, D.GROUPED_TABLE_SQL),
    ("share_of_total", D.share_of_total, D.SHARE_OF_TOTAL_SQL),
    ("multi_series", D.multi_series, D.MULTI_SERIES_SQL),
    ("adjacent_pairs", D.adjacent_pairs, D.ADJACENT_PAIRS_SQL),
    ("calendar_spine", D.calendar_spine, D.CALENDAR_SPINE_SQL),
    ("stacked_series", D.stacked_series, D.STACKED_SERIES_SQL),
    ("stacked_shares", D.stacked_shares, D.STACKED_SHARES_SQL),
    ("response_shares", D.response_shares, D.RESPONSE_SHARES_SQL),
    ("filter_exact", D.filter_exact, D.FILTER_EXACT_SQL),
    ("filter_predicate", D.filter_predicate, D.FILTER_PREDICATE_SQL),
    ("top_n_others", D.top_n_others, D.TOP_N_OTHERS_SQL),
    ("others_drilldown", D.others_drilldown, D.OTHERS_DRILLDOWN_SQL),
    ("nest_rollup", D.nest_rollup, D.NEST_ROLLUP_SQL),
    ("state_region_counts", D.state_region_counts, D.STATE_REGION_COUNTS_SQL),
    ("hierarchy_totals", D.hierarchy_totals, D.HIERARCHY_TOTALS_SQL),
    ("crosstab", D.crosstab, D.CROSSTAB_SQL),
    ("distinct_values", D.distinct_values, D.DISTINCT_VALUES_SQL),
    ("dashboard_cube", D.dashboard_cube, D.DASHBOARD_CUBE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_statement(spark, folder, name, job, sql):
    path = tables_dir(folder)
    assert_same_rows(job(spark, path), duck(path), sql)


def test_remainder_of_numbers_of_any_length(spark):
    from pyspark.sql import functions as F
    numbers = ["0", "7", "13", "9" * 42, "1" + "0" * 60]
    rows = spark.createDataFrame([(n,) for n in numbers], "n string")
    got = {r["n"]: r["rest"] for r in rows.select("n", D.remainder(F.col("n"), 7).alias("rest")).collect()}
    assert got == {n: int(n) % 7 for n in numbers}


def test_no_matching_rows_still_give_every_dimension_and_the_root(spark, tmp_path):
    source = tables_dir("sf0.001")
    for name in ("complaints_raw", "watchlist", "map_regions"):
        table = spark.read.parquet(f"{source}/{name}.parquet")
        (table.limit(0) if name == "complaints_raw" else table).write.parquet(f"{tmp_path}/{name}.parquet")
    found = {r["dimension"]: r["keys"] for r in D.group_cardinality(spark, str(tmp_path)).collect()}
    assert found == {d: 0 for d in D.DIMENSIONS}
    assert [tuple(r) for r in D.hierarchy_totals(spark, str(tmp_path)).collect()] == [(0, None, None, 0)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cube_gives_the_same_facets(spark, folder):
    """Facets, groups and totals from the stored cube equal those from the raw rows."""
    from conftest import sorted_rows
    path = tables_dir(folder)
    raw = D.dashboard(spark, path)
    cube = D.dashboard_from_cube(D.dashboard_cube(spark, path))
    sel = D.DASHBOARD_SELECTION
    assert sorted_rows(cube.facets(sel, list(D.DIMENSIONS), key_text=D.key_text()).collect()) == \
        sorted_rows(raw.facets(sel, list(D.DIMENSIONS), key_text=D.key_text()).collect())
    assert sorted_rows(cube.group("month", sel).collect()) == sorted_rows(raw.group("month", sel).collect())
    assert cube.selected_of_total(sel).collect() == raw.selected_of_total(sel).collect()
    assert sorted_rows(cube.total_excluding(sel, sel.dimensions()).collect()) == \
        sorted_rows(raw.total_excluding(sel, sel.dimensions()).collect())
    assert sorted_rows(cube.cardinality().collect()) == sorted_rows(raw.cardinality().collect())


def test_series_and_table_options(spark):
    path = tables_dir("sf0.01")
    monthly, quarterly = D.calendar_spine(spark, path), D.calendar_spine(spark, path, step=3)
    assert {r["m"] for r in quarterly.select(F.month("month").alias("m")).distinct().collect()} <= {1, 4, 7, 10}
    in_quarters = monthly.groupBy("company", F.trunc("month", "quarter").alias("month")).agg(F.sum("complaints").alias("n"))
    assert sorted(map(tuple, quarterly.collect())) == sorted(map(tuple, in_quarters.collect()))
    layers = {(r["month"], r["product"]): (r["y"], r["y0"]) for r in D.stacked_series(spark, path).collect()}
    heights = {}
    for (month, _), (y, _) in layers.items():
        heights[month] = heights.get(month, 0) + y
    for r in D.stacked_series(spark, path, reverse=True).collect():
        y, y0 = layers[r["month"], r["product"]]
        assert r["y0"] == heights[r["month"]] - y - y0
    last = D.grouped_table(spark, path, size=3, descending=True).orderBy("position").collect()
    everything = [r["section"] for r in D.grouped_table(spark, path, size=1_000_000).collect()]
    assert [r["section"] for r in last] == sorted(everything, reverse=True)[:3]
    latest = {r["company"]: r for r in D.custom_reduce(spark, path).collect()}
    assert all((r["latest_complaint_ids"] or [None])[0] == r["latest_complaint_id"] for r in latest.values())
