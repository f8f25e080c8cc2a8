"""Project document queries against independent DuckDB statements of their results."""

from __future__ import annotations

import pytest

from sheaf.plans import projects as P

from conftest import assert_same_rows, duck, tables_dir

CASES = [
    ("schemaless_scan", P.schemaless_scan, P.SCHEMALESS_SCAN_SQL),
    ("project_facet_counts", P.project_facet_counts, P.PROJECT_FACET_COUNTS_SQL),
    ("donations_by_state", P.donations_by_state, P.DONATIONS_BY_STATE_SQL),
    ("summary_stats", P.summary_stats, P.SUMMARY_STATS_SQL),
    ("quantiles", P.quantiles, P.QUANTILES_SQL),
    ("box_summary", P.box_summary, P.BOX_SUMMARY_SQL),
    ("histogram", P.histogram, P.HISTOGRAM_SQL),
    ("quantile_buckets", P.quantile_buckets, P.QUANTILE_BUCKETS_SQL),
    ("value_buckets", P.value_buckets, P.VALUE_BUCKETS_SQL),
    ("rescale_column", P.rescale_column, P.RESCALE_COLUMN_SQL),
    ("group_sum", P.group_sum, P.GROUP_SUM_SQL),
    ("total_selected", P.total_selected, P.TOTAL_SELECTED_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_statement(spark, folder, name, job, sql):
    path = tables_dir(folder)
    assert_same_rows(job(spark, path), duck(path), sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_quantiles_within_rank_tolerance(spark, folder):
    """Each approximate quantile is an observed value whose rank is close to p*n."""
    path = tables_dir(folder)
    got = {r["poverty_level"]: r for r in P.approx_quantiles(spark, path).collect()}
    values = {}
    for r in P.schemaless_scan(spark, path).where("total_donations is not null").collect():
        values.setdefault(r["poverty_level"], []).append(r["total_donations"])
    assert set(got) == set(values)
    for level, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[level]["n"] == n
        for p, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
            q = got[level][name]
            ranks = [i + 1 for i, v in enumerate(vs) if v == q]
            assert ranks, f"{name} is not an observed value"
            assert min(abs(r - p * n) for r in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ranked_quantiles_equal_in_memory_quantiles(spark, folder):
    """The range-partitioned rank method (used above the in-memory bound) agrees exactly."""
    from conftest import sorted_rows
    from sheaf.operators import stats
    values = P._values(spark, tables_dir(folder))
    small = stats.exact_quantiles(values, ["resource_type"], "total_donations")
    ranked = stats.exact_quantiles(values, ["resource_type"], "total_donations", in_memory_limit=0)
    assert sorted_rows(small.collect()) == sorted_rows(ranked.collect())
    box_a = stats.box_summary(values, ["poverty_level"], "total_donations")
    box_b = stats.box_summary(values, ["poverty_level"], "total_donations", in_memory_limit=0)
    assert sorted_rows(box_a.collect()) == sorted_rows(box_b.collect())
