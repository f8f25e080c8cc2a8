"""Sources and sinks: exact round trips, write-once and append semantics."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import norm, tables_dir
from sheaf import schemas
from sheaf.plans import etl as E
from sheaf.plans import projects as P
from sheaf.sources import files


def _fresh(name: str) -> str:
    return f"{tempfile.mkdtemp(prefix='sheaf-io-')}/{name}"


def test_delimited_round_trip_keeps_every_field(spark):
    # made-up rows for the test, with the characters a CSV writer must quote
    rows = [
        ("1", "A, Inc.", 'He said "no"', "line one\nline two", "02134", "  padded  ", "", None),
        ("2", None, "", "x", "123XX", "Ünïcödé ✓", "tab\there", "last"),
    ]
    cols = ["complaint_id", "company", "issue", "consumer_complaint_narrative", "zip_code",
            "state", "product", "tags"]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))
    path = _fresh("csv")
    files.write_delimited(df.select(*reversed(cols)), path)
    back = E.load_complaints_csv(spark, path)
    assert back.columns == schemas.RAW_COMPLAINT_FIELDS
    got = {r["complaint_id"]: r for r in back.collect()}
    for row in rows:
        for c, v in zip(cols, row):
            assert got[row[0]][c] == v, c
    assert got["1"]["day"] is None and got["1"]["date_received"] is None


def test_write_once_refuses_source_and_keeps_target(spark):
    src = f"{tables_dir('sf0.001')}/complaints_raw.parquet"
    target = _fresh("monthly")
    first = E.run_complaint_etl(spark, src, target)
    assert first == spark.read.parquet(src).count()
    before = E.read_monthly(spark, target).count()
    assert E.run_complaint_etl(spark, src, target) is None
    assert E.read_monthly(spark, target).count() == before
    with pytest.raises(ValueError):
        files.write_once(spark.read.parquet(src), src, source=src)
    # a folder without a committed write (as a failed run leaves it) is reported, not replaced
    import os
    leftover = _fresh("leftover")
    os.makedirs(leftover)
    with pytest.raises(RuntimeError):
        E.run_complaint_etl(spark, src, leftover)


def test_append_keeps_two_copies(spark):
    df = spark.createDataFrame([(1, "a"), (2, None)], "k int, v string")
    store = _fresh("store")
    files.append(df, store)
    files.append(df, store)
    assert sorted(map(norm, spark.read.parquet(store).collect())) == sorted(map(norm, df.collect() * 2))


def test_json_lines_round_trip(spark):
    rows = E.watchlist_rows(spark, tables_dir("odd"))
    path = _fresh("json")
    files.write_json_lines(rows, path)
    text = spark.read.text(path).first()["value"]
    assert '"received_date":' in text and ("T00:00:00.000Z" in text or '"received_date":null' in text)
    back = files.read_json_lines(spark, path, schemas.MONTHLY_COMPLAINT)
    assert back.exceptAll(rows).count() == 0 and rows.exceptAll(back).count() == 0


def test_schemaless_fields_by_type(spark):
    # made-up documents for the test
    docs = spark.createDataFrame([
        ("a", '{"school_state": "ny", "total_donations": "12.50", "grade_level": 3}'),
        ("b", '{"total_donations": -4, "poverty_level": null, "School_State": "X"}'),
        ("c", '{"total_donations": "1e3", "resource_type": "Books"}'),
    ], "project_id string, doc string")
    from sheaf.sources.documents import scan_documents
    got = {r["project_id"]: r for r in scan_documents(
        docs, "project_id", "doc", schemas.PROJECT_TEXT_FIELDS, ["total_donations"],
        order=P.PROJECT_FIELDS).collect()}
    assert got["a"]["school_state"] == "ny" and got["a"]["total_donations"] == 12.5
    assert got["a"]["grade_level"] is None
    assert got["b"]["total_donations"] == -4.0 and got["b"]["school_state"] is None
    assert got["c"]["total_donations"] is None and got["c"]["resource_type"] == "Books"


def test_us_dates(spark):
    from sheaf.functions.dates import parse_us_date
    cases = {"07/29/13": "2013-07-29", "7/4/13": "2013-07-04", "08/01/2013": "2013-08-01",
             "02/29/16": "2016-02-29", "10/03/98": "1998-10-03", "02/30/13": None, "13/01/13": None,
             "02/29/15": None, "2013-07-29": None, "": None, "   ": None, "12/31/68": "2068-12-31",
             "01/01/69": "1969-01-01"}
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "s string")
    got = {r["s"]: r["d"] for r in df.select("s", parse_us_date(F.col("s")).cast("string").alias("d")).collect()}
    for k, v in cases.items():
        assert got[k] == v, k
    assert got[None] is None


def test_time_intervals(spark):
    import datetime
    from sheaf.functions.dates import time_ceil, time_floor, time_offset, time_round
    df = spark.createDataFrame([(datetime.datetime(2016, 3, 2, 13, 30, 0),),
                                (datetime.datetime(2016, 3, 6, 0, 0, 0),)], "ts timestamp")
    row = df.select(
        time_floor(F.col("ts"), "week").alias("w"), time_ceil(F.col("ts"), "day").alias("c"),
        time_round(F.col("ts"), "hour").alias("r"), time_offset(F.col("ts"), "month", 2).alias("o"),
        time_floor(F.col("ts"), "year").alias("y")).collect()
    assert row[0]["w"] == datetime.datetime(2016, 2, 28)  # the Sunday before
    assert row[1]["w"] == datetime.datetime(2016, 3, 6)   # a Sunday is its own week start
    assert row[0]["c"] == datetime.datetime(2016, 3, 3) and row[1]["c"] == datetime.datetime(2016, 3, 6)
    assert row[0]["r"] == datetime.datetime(2016, 3, 2, 14)  # halfway rounds up
    assert row[0]["o"] == datetime.datetime(2016, 5, 2, 13, 30)
    assert row[0]["y"] == datetime.datetime(2016, 1, 1)


def test_threshold_buckets(spark):
    from sheaf.operators.stats import threshold_buckets
    df = spark.createDataFrame([(0.5,), (1.0,), (2.5,), (10.0,), (None,)], "v double")
    got = [r[0] for r in df.select(threshold_buckets(F.col("v"), [1.0, 5.0, 2.0])).collect()]
    assert got == [0, 1, 2, 3, None]


def test_read_collection_binds_by_name(spark):
    path = _fresh("json")
    spark.createDataFrame([("7", "A")], "complaint_id string, company string").write.json(path)
    from sheaf.sources.tables import read_collection
    df = read_collection(spark, "json", schemas.RAW_COMPLAINT, path=path)
    row = df.first()
    assert row["complaint_id"] == "7" and row["company"] == "A" and row["issue"] is None


def test_dates_do_not_depend_on_the_session_zone(spark):
    """Monthly rows and record keys are the same whatever the session time zone."""
    path = tables_dir("sf0.001")
    utc = sorted(map(norm, E.record_keys(spark, path).collect()))
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        shifted = E.record_keys(spark, path).collect()
        keys = sorted(r["record_key"] for r in shifted if r["record_key"] is not None)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert keys == sorted(r[2] for r in utc if r[2] is not None)


def test_command_line_runs_a_job(spark):
    from sheaf.__main__ import main, resolve
    from sheaf.plans import dashboard
    assert resolve("dashboard.facet_counts") is dashboard.facet_counts
    out = _fresh("cli")
    main(["dashboard.count_by_company", tables_dir("sf0.001"), "--out", out])
    written = spark.read.parquet(out)
    assert written.columns == ["company", "complaints"] and written.count() > 0
    with pytest.raises(SystemExit):
        resolve("nowhere.job")


def test_delimited_files_stay_small_however_many_rows(spark, tmp_path):
    rows = spark.range(0, 120_000, 1, 1).select(F.col("id").cast("string").alias("a"), F.lit("x\ny").alias("b"))
    path = str(tmp_path / "rows")
    files.write_delimited(rows, path)
    assert len(list((tmp_path / "rows").glob("*.csv"))) == 3
    assert files.read_delimited_by_name(spark, path, rows.schema).distinct().count() == 120_000
