"""Broker message queries against a plain-Python reading of the same rows."""

from __future__ import annotations

import datetime
import json

import pytest

from conftest import tables_dir
from sheaf.plans import messages as M

FIELDS = ("complaint_id", "status", "changed_at", "note")


def _doc(value):
    if value is None:
        return None
    try:
        obj = json.loads(bytes(value).decode("utf-8"))
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    return tuple(obj.get(f) if isinstance(obj.get(f), str) else None for f in FIELDS)


def _instant(text):
    if text is None or len(text) != 20 or text[10] != "T" or not text.endswith("Z"):
        return None
    try:
        return datetime.datetime.strptime(text, "%Y-%m-%dT%H:%M:%SZ")
    except ValueError:
        return None


def _rows(spark, folder):
    path = tables_dir(folder)
    return path, spark.read.parquet(f"{path}/broker_messages.parquet").collect()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_documents_and_times(spark, folder):
    path, rows = _rows(spark, folder)
    want_docs = sorted(((r["topic"], r["partition"], r["offset"], _doc(r["value"])) for r in rows),
                       key=repr)
    got_docs = sorted(((r["topic"], r["partition"], r["offset"],
                        tuple(r["doc"]) if r["doc"] is not None else None)
                       for r in M.json_to_document(spark, path).collect()), key=repr)
    assert got_docs == want_docs
    want_times = []
    for r in rows:
        d = _doc(r["value"])
        text = d[2] if d else None
        want_times.append((r["topic"], r["partition"], r["offset"], text, _instant(text)))
    got_times = [tuple(r) for r in M.parse_iso_timestamp(spark, path).collect()]
    assert sorted(got_times, key=repr) == sorted(want_times, key=repr)


def _usable(rows):
    seen = {}
    for r in rows:
        d = _doc(r["value"])
        if r["key"] is None or d is None or d[0] is None or d[1] is None:
            continue
        t = _instant(d[2])
        if t is None:
            continue
        seen[(r["topic"], r["partition"], r["offset"])] = (d[0], d[1], t)
    by = {}
    for (topic, part, off), (cid, status, t) in seen.items():
        by.setdefault(cid, []).append((t, part, off, topic, status))
    for v in by.values():
        v.sort()
    return by


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_latest_status_and_flows(spark, folder):
    path, rows = _rows(spark, folder)
    by = _usable(rows)
    raw = spark.read.parquet(f"{path}/complaints_raw.parquet").select(
        "complaint_id", "product", "company").collect()
    attrs = {}
    for cid, product, company in raw:
        attrs.setdefault(cid, []).append((product is None, product or "", company is None,
                                          company or "", product, company))
    want = set()
    for cid, msgs in by.items():
        best = min(attrs[cid])[4:] if cid in attrs else (None, None)
        want.add((cid, msgs[-1][4], msgs[-1][0], len(msgs), *best))
    got = {tuple(r) for r in M.latest_status(spark, path).collect()}
    assert got == want

    trans = {}
    for msgs in by.values():
        for x, y in zip(msgs, msgs[1:]):
            trans[(x[4], y[4])] = trans.get((x[4], y[4]), 0) + 1
    out = {}
    for (a, _), n in trans.items():
        out[a] = out.get(a, 0) + n
    want_flow = set()
    for (x, y) in trans:
        a, b = min(x, y), max(x, y)
        want_flow.add((a, b, trans.get((a, b), 0), trans.get((b, a), 0), out.get(a, 0), out.get(b, 0)))
    got_flow = {tuple(r) for r in M.flow_matrix(spark, path).collect()}
    assert got_flow == want_flow


def test_stitched_pairs_equal_window_pairs(spark):
    """Above the group bound, pairs across range-partition boundaries are stitched."""
    from pyspark.sql import functions as F
    from sheaf.operators.sequences import consecutive_pairs
    from sheaf.sources.messages import usable_status_messages
    msgs = usable_status_messages(spark.read.parquet(f"{tables_dir('odd')}/broker_messages.parquet"))
    order = ["changed_at", "partition", "offset", "topic"]
    plain = consecutive_pairs(msgs, "complaint_id", order, "status")
    stitched = consecutive_pairs(msgs, "complaint_id", order, "status", group_limit=0, partitions=7)
    assert sorted(map(tuple, plain.collect())) == sorted(map(tuple, stitched.collect()))
    # one made-up hot group spread over many partitions
    hot = spark.range(0, 3000).select(F.lit("k").alias("g"), F.col("id").alias("t"),
                                      (F.col("id") % 5).cast("string").alias("v"))
    got = consecutive_pairs(hot, "g", ["t"], "v", group_limit=0, partitions=9).collect()
    assert len(got) == 2999
    assert sorted(map(tuple, got)) == sorted((str(i % 5), str((i + 1) % 5)) for i in range(2999))


def _message(key, status, at, partition=0, offset=0, topic="t"):
    value = json.dumps({"complaint_id": key, "status": status, "changed_at": at}).encode()
    return (key.encode(), value, topic, partition, offset, None, 0)


def _broker_table(spark, tmp_path, rows):
    from sheaf import schemas
    spark.createDataFrame(rows, schemas.BROKER_MESSAGE).write.parquet(f"{tmp_path}/broker_messages.parquet")
    return str(tmp_path)


def test_unreadable_bytes_and_repeated_keys(spark, tmp_path):
    at = "2014-01-01T00:00:00Z"
    bad = b'{"complaint_id":"1","status":"Open","changed_at":"2014-01-01T00:00:00Z","note":"\xff"}'
    twice = b'{"complaint_id":"2","status":"Open","changed_at":"2014-01-01T00:00:00Z","note":"a","note":"b"}'
    path = _broker_table(spark, tmp_path, [(b"1", bad, "t", 0, 0, None, 0), (b"2", twice, "t", 0, 1, None, 0)])
    docs = {r["offset"]: r["doc"] for r in M.json_to_document(spark, path).collect()}
    assert docs[0] is None and tuple(docs[1]) == ("2", "Open", at, "b")
    times = {r["offset"]: r["changed_at_text"] for r in M.parse_iso_timestamp(spark, path).collect()}
    assert times == {0: None, 1: at}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_durations_and_backlog_equal_a_plain_reading(spark, folder):
    path, rows = _rows(spark, folder)
    by = _usable(rows)
    stays, moves = {}, {}
    for cid, msgs in by.items():
        for x, y in zip(msgs, msgs[1:]):
            n, seconds = stays.get((cid, x[4]), (0, 0))
            stays[cid, x[4]] = n + 1, seconds + int((y[0] - x[0]).total_seconds())
        before = None
        for day, status in {m[0].date(): m[4] for m in msgs}.items():
            if status != before:
                moves.setdefault((status, day), [0, 0])[0] += 1
                if before is not None:
                    moves.setdefault((before, day), [0, 0])[1] += 1
            before = status
    got = {(r["complaint_id"], r["status"]): (r["stays"], r["seconds"]) for r in M.status_durations(spark, path).collect()}
    assert got == stays
    waiting, want = {}, set()
    for (status, day), (entered, departed) in sorted(moves.items()):
        waiting[status] = waiting.get(status, 0) + entered - departed
        want.add((day, status, entered, departed, waiting[status]))
    got = M.status_backlog(spark, path).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want
    assert sum(r["entered"] - r["departed"] for r in got) == len(by)


def test_a_status_given_up_within_the_day_does_not_show(spark, tmp_path):
    rows = [_message("1", "Open", "2014-01-01T08:00:00Z", offset=3), _message("1", "Brief", "2014-01-02T01:00:00Z", offset=2),
            _message("1", "Open", "2014-01-02T02:00:00Z", offset=1), _message("1", "Closed", "2014-01-05T00:00:00Z", offset=0),
            _message("2", "Open", "2014-01-05T23:59:59Z", offset=4)]
    path = _broker_table(spark, tmp_path, rows + rows[:2])
    day = datetime.date
    assert sorted(map(tuple, M.status_backlog(spark, path).collect())) == [
        (day(2014, 1, 1), "Open", 1, 0, 1), (day(2014, 1, 5), "Closed", 1, 0, 1), (day(2014, 1, 5), "Open", 1, 1, 1)]
