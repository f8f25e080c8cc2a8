"""Import conflicts and the company scorecard: hand-worked rows and independent SQL."""

from __future__ import annotations

from itertools import combinations

import pytest

from conftest import assert_same_rows, duck, sorted_rows, tables_dir
from sheaf import schemas
from sheaf.plans import companies, etl


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [(companies.import_conflicts, companies.IMPORT_CONFLICTS_SQL),
                                     (companies.complaint_surges, companies.COMPLAINT_SURGES_SQL),
                                     (companies.company_scorecard, companies.COMPANY_SCORECARD_SQL)])
def test_results_equal_sql(spark, job, sql, folder):
    path = tables_dir(folder)
    assert_same_rows(job(spark, path), duck(path), sql)


def complaints(spark, tmp_path, rows: list[dict]) -> str:
    """A folder with a raw complaints table of the given rows; all other fields are null."""
    data = [tuple(r.get(f) for f in schemas.RAW_COMPLAINT_FIELDS) for r in rows]
    spark.createDataFrame(data, schemas.RAW_COMPLAINT).write.parquet(f"{tmp_path}/complaints_raw.parquet")
    return str(tmp_path)


def test_null_empty_and_spelling_conflict_but_copies_do_not(spark, tmp_path):
    folder = complaints(spark, tmp_path, [
        {"complaint_id": "1", "tags": None, "state": "CA", "issue": "é"}, {"complaint_id": "1", "tags": "", "state": "CA", "issue": "é"},
        {"complaint_id": "1", "tags": "", "state": "CA", "issue": "é"},
        {"complaint_id": "2", "tags": "x"}, {"complaint_id": "2", "tags": "x"},
        {"complaint_id": "3", "day": "2"}, {"complaint_id": "3", "day": "2 "}, {"complaint_id": "4", "day": "9"}])
    got = {(r["complaint_id"], r["field"]): (r["values"], r["has_null"]) for r in companies.import_conflicts(spark, folder).collect()}
    assert got == {("1", "tags"): ([""], True), ("1", "issue"): (["é", "é"], False), ("3", "day"): (["2", "2 "], False)}


def test_scorecard_brings_spellings_together(spark, tmp_path):
    one = {"complaint_id": "1", "company": "Acme ", "timely_response": "No", "date_received": "01/01/14", "date_sent_to_company": "01/09/14"}
    rows = [one, one, one | {"date_sent_to_company": "1/3/2014", "timely_response": "Yes"},
            {"complaint_id": "2", "company": "ACME", "consumer_disputed": "Yes", "date_received": "01/05/14", "date_sent_to_company": "01/02/14"},
            {"complaint_id": "3", "company": "\tacme\n", "date_received": "02/30/14", "date_sent_to_company": "03/01/14"},
            {"complaint_id": "4", "company": "ACME", "consumer_disputed": "yes"}, {"complaint_id": "5", "timely_response": "No"}]
    folder = complaints(spark, tmp_path, rows)
    got = sorted(map(tuple, companies.company_scorecard(spark, folder).collect()), key=repr)
    assert got == [("ACME", 4, 0.25, 0.25, -0.5), (None, 1, 1.0, 0.0, None)]


def test_case_files_are_ordered_and_hold_every_row(spark):
    path = tables_dir("odd")
    found, rows = companies.company_case_files(spark, path).collect(), []
    last = lambda value: (value is None, value)
    for file in found:
        names = [p["product"] for p in file["products"]]
        assert names == sorted(set(names), key=last) and file["complaints"] == sum(
            len(i["entries"]) for p in file["products"] for i in p["issues"])
        for product in file["products"]:
            assert [i["issue"] for i in product["issues"]] == sorted({i["issue"] for i in product["issues"]}, key=last)
            for issue in product["issues"]:
                order = [(last(e["received_date"]), last(e["complaint_id"]), last(e["state"])) for e in issue["entries"]]
                assert order == sorted(order)
                rows += [(e["complaint_id"], e["received_date"], product["product"], issue["issue"], file["company"], e["state"])
                         for e in issue["entries"]]
    want = etl.complaint_rows(spark, path).select("complaint_id", "received_date", "product", "issue", "company", "state")
    assert sorted_rows(rows) == sorted_rows(want.collect())
    assert len({(f["company"], f["month"]) for f in found}) == len(found)


@pytest.mark.parametrize("percent", [1, 8])
def test_dispute_drivers_equal_a_plain_search(spark, percent):
    path, fields = tables_dir("sf0.01"), companies.CIRCUMSTANCES
    rows = etl.read_raw_complaints(spark, path).select("complaint_id", "consumer_disputed", *fields).distinct().collect()
    counts = {(): [0, 0]}
    for _, disputed, *values in rows:
        given = [(f, v) for f, v in zip(fields, values) if v is not None]
        for size in range(len(given) + 1):
            for pattern in combinations(given, size):
                held = counts.setdefault(pattern, [0, 0])
                held[0] += 1
                held[1] += disputed == "Yes"
    want = {}
    for pattern, (n, d) in counts.items():
        parts = [counts[p] for size in range(len(pattern)) for p in combinations(pattern, size)]
        if pattern and n * 100 >= len(rows) * percent and all(d * m > e * n for m, e in parts):
            want[pattern] = n, d
    got = companies.dispute_drivers(spark, path, percent).collect()
    assert {tuple(map(tuple, r["conditions"])): (r["cases"], r["disputed"]) for r in got} == want and len(got) == len(want)
    usual = counts[()][1] / counts[()][0]
    assert all(abs(r["lift"] - r["share"] / usual) < 1e-9 and abs(r["share"] - r["disputed"] / r["cases"]) < 1e-12 for r in got)
