"""Physical plan checks: pushdown, single scans, and where Python runs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import tables_dir
from sheaf.plans import dashboard as D
from sheaf.plans import projects as P
from sheaf.plans import text as TX
from sheaf.sources.tables import semi_join_on_lookup

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "AggregateInPandas", "PythonMapInArrow")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_watchlist_filter_reaches_the_scan_and_facets_scan_once(spark):
    plan = _plan(D.facet_counts(spark, tables_dir("sf0.01")))
    assert plan.count("FileScan parquet") == 1
    assert "PushedFilters: [In(company," in plan
    assert plan.count("Exchange hashpartitioning") == 1
    assert "ReadSchema: struct<company:string,date_received:string,issue:string,product:string>" in plan


def test_annotation_does_not_shuffle(spark):
    path = tables_dir("sf0.01")
    lines = TX.text_lines(spark, path)
    plan = _plan(TX.annotate_lines(lines, TX.load_lexicon(spark, path)))
    assert "Exchange" not in plan


def test_sentences_without_entities_are_not_shuffled(spark):
    plan = _plan(TX.narrative_top_entities(spark, tables_dir("sf0.01")))
    sent = plan.index("sentence", plan.index("Exchange hashpartitioning(complaint_id"))
    assert plan.find("size(array_remove(", sent) > sent


def test_sentences_are_found_by_three_searches(spark):
    """Markup, sentence ends and what lies between them; no further pass trims or splits."""
    plan = _plan(TX.split_sentences(spark, tables_dir("sf0.01")))
    assert plan.count("regexp_") == 3 and "split(" not in plan


def test_histogram_parses_each_document_once(spark):
    assert _plan(P.histogram(spark, tables_dir("sf0.01"))).count("parseJson(") == 1


def test_a_long_watchlist_is_joined(spark):
    rows = D.complaint_rows(spark, tables_dir("sf0.01"))
    names = spark.range(50_000).select(F.concat(F.lit("Company "), F.col("id").cast("string")).alias("company"))
    listed = semi_join_on_lookup(rows, "company", names.unionByName(rows.select("company").limit(1)), "company")
    assert "LeftSemi" in _plan(listed) and " IN (" not in _plan(listed)
    assert listed.count() > 0
