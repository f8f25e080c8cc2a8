"""Figures kept current by streams, estimates from stored sketches, and totals over trees."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, duck, norm, sorted_rows, tables_dir
from sheaf import schemas
from sheaf.operators.selection import Selection
from sheaf.operators.trees import tree_totals
from sheaf.plans import dashboard, live, text
from sheaf.sources.tables import read_table
from sheaf.streaming.totals import EARLIER_VERSIONS, RunningTotals
from test_streaming import _stream_dir, _write_parts


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sentiment_trend_and_cube_equal_sql(spark, folder):
    path = tables_dir(folder)
    assert_same_rows(live.stream_sentiment_trend(spark, path), duck(path), live.STREAM_SENTIMENT_TREND_SQL)
    assert_same_rows(live.live_dashboard_cube(spark, path), duck(path), dashboard.DASHBOARD_CUBE_SQL)


def test_trend_does_not_depend_on_batches_or_a_restart(spark, tmp_path):
    path, arriving = tables_dir("odd"), str(tmp_path / "in")
    lexicon = text.load_lexicon(spark, path)
    for parts in ({3, 1}, {0, 2}):  # earlier lines arrive last
        _write_parts(path, "complaint_text", 4, arriving, only=parts)
        totals = live.follow_sentiment(_stream_dir(spark, arriving, "complaint_text", schemas.TEXT_LINE, None), lexicon,
                                       f"{tmp_path}/totals", f"{tmp_path}/checkpoint")
    whole = live.daily_sentiment(read_table(spark, path, "complaint_text"), lexicon)
    assert sorted_rows(totals.read(spark).collect()) == sorted_rows(whole.collect())
    assert sum(r["sentences"] for r in totals.read(spark).collect()) == text.annotate_sentences(spark, path).count()


def test_cube_of_appended_rows_equals_a_recount(spark, tmp_path):
    path, arriving = tables_dir("odd"), str(tmp_path / "in")
    for part in range(5):
        _write_parts(path, "complaints_raw", 5, arriving, only={part})
        stream = _stream_dir(spark, arriving, "complaints_raw", schemas.RAW_COMPLAINT, None)
        totals = live.follow_cube(stream, read_table(spark, path, "watchlist"), f"{tmp_path}/totals", f"{tmp_path}/checkpoint")
    assert sorted_rows(totals.read(spark).collect()) == sorted_rows(dashboard.cube_rows(spark, path).collect())
    cube = dashboard.dashboard_from_cube(totals.read(spark))
    facets = cube.facets(dashboard.DASHBOARD_SELECTION, list(dashboard.DIMENSIONS), key_text=dashboard.key_text())
    assert sorted_rows(facets.collect()) == sorted_rows(dashboard.facet_counts(spark, path).collect())


def test_replayed_and_unfinished_batches_change_nothing(spark, tmp_path):
    def batch(*rows):
        return spark.createDataFrame(rows, "k string, n long")

    def totals():
        out = RunningTotals(f"{tmp_path}/totals", ["k"], lambda b: b.groupBy("k").agg({"n": "sum"}).withColumnRenamed("sum(n)", "n"))
        out.schema = batch(("a", 1)).schema
        return out

    first = totals()
    assert first.read(spark).count() == 0
    first(batch(("a", 1), (None, 2)), 0)
    # A job that stopped while it wrote the next version.
    batch(("a", 100)).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{tmp_path}/totals/batch-000000000001-x")
    second = totals()
    for number in (0, 1, 1, 2, 3, 4, 5):
        second(batch(("a", 10), (None, 1)) if number != 2 else batch(("a", 1)).limit(0), number)
    assert sorted(map(norm, second.read(spark).collect()), key=repr) == [("a", 41), (None, 6)]
    assert len(list((tmp_path / "totals").glob("batch-*/_SUCCESS"))) == 1 + EARLIER_VERSIONS + 1


@pytest.mark.parametrize("selection", [dashboard.DASHBOARD_SELECTION, Selection(), Selection().filter_exact("year", 1900)])
def test_estimates_stay_within_their_error(spark, selection):
    path = tables_dir("sf0.1")
    raw = live.semi_join_on_lookup(read_table(spark, path, "complaints_raw"), "company", read_table(spark, path, "watchlist"), "company")
    got = {(r["dimension"], r["key"]): r for r in live.estimates(live.summary_cube(raw), selection).collect()}
    rows = raw.select("complaint_id", "company", "product", "issue", live.parse_us_date(raw.date_received).alias("received"),
                      live.parse_us_date(raw.date_sent_to_company).alias("sent")).collect()
    held = {}
    for r in rows:
        received = r["received"]
        keys = {"month": received and received.replace(day=1).isoformat(), "company": r["company"], "product": r["product"],
                "issue": r["issue"], "year": received and str(received.year)}
        chosen = {d: {str(t.value) for t in terms} for d, terms in selection.filters.items()}
        for d in dashboard.DIMENSIONS:
            ids, delays = held.setdefault((d, keys[d]), (set(), []))
            if all(keys[other] in values for other, values in chosen.items() if other != d):
                ids.add(r["complaint_id"])
                if received and r["sent"]:
                    delays.append((r["sent"] - received).days)
    assert got.keys() == held.keys()
    for key, (ids, delays) in held.items():
        assert abs(got[key]["complaints"] - len(ids)) <= 1 + 0.05 * len(ids)
        for p, name in ((0.5, "median_days"), (0.9, "p90_days")):
            if not delays:
                assert got[key][name] is None
                continue
            delays.sort()
            places = [k + 1 for k, d in enumerate(delays) if d == got[key][name]]
            assert min(abs(k - p * len(delays)) for k in places) <= 0.02 * len(delays) + 1


def totals_of(spark, rows):
    found = tree_totals(spark.createDataFrame(rows, "node string, parent string, value long"))
    return {r["node"]: (r["parent"], r["depth"], r["total"]) for r in found.collect()}


def test_tree_of_any_depth_with_loops_and_strays(spark):
    chain = [(f"n{k}", f"n{k - 1}" if k else None, 1) for k in range(23)]
    rows = [*chain, ("leaf", "n3", 10), ("leaf", "n3", 5), ("stray", "unknown", 7), ("below", "stray", None),
            ("a", "b", 1), ("b", "c", 1), ("c", "a", 1), ("hung", "a", 4), ("self", "self", 2)]
    got = totals_of(spark, rows)
    assert {k: got[f"n{k}"] for k in range(23)} == {
        k: (f"n{k - 1}" if k else None, k, 23 - k + (15 if k <= 3 else 0)) for k in range(23)}
    assert got["leaf"] == ("n3", 4, 15) and got["stray"] == ("unknown", 0, 7) and got["below"] == ("stray", 1, 0)
    assert all(got[k][1:] == (None, None) for k in ("a", "b", "c", "hung", "self"))
    assert totals_of(spark, []) == {}
