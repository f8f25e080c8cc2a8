"""Stream jobs: the stream result equals the batch result, across restarts."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq

from conftest import norm, tables_dir
from sheaf.plans import text as TX
from sheaf.streaming import jobs as J
from sheaf.streaming.sinks import BatchFolderSink


def _write_parts(src_dir: str, table: str, parts: int, folder: str, only=None) -> str:
    """Write one table into ``folder`` as several files (and one empty file)."""
    data = pq.read_table(os.path.join(src_dir, f"{table}.parquet"))
    step = (data.num_rows + parts - 1) // parts
    for i in range(parts):
        if only is not None and i not in only:
            continue
        os.makedirs(os.path.join(folder, f"part{i}"), exist_ok=True)
        pq.write_table(data.slice(i * step, step), os.path.join(folder, f"part{i}", f"{table}.parquet"))
    os.makedirs(os.path.join(folder, "empty"), exist_ok=True)
    pq.write_table(data.slice(0, 0), os.path.join(folder, "empty", f"{table}.parquet"))
    return folder


def _stream_dir(spark, folder, table, schema, subdirs):
    stream = (spark.readStream.schema(schema).option("pathGlobFilter", f"{table}.parquet")
              .option("recursiveFileLookup", "true").option("maxFilesPerTrigger", 1))
    return stream.parquet(folder)


def test_annotation_stream_equals_batch_across_restart(spark):
    from sheaf import schemas
    src = tables_dir("sf0.01")
    folder = tempfile.mkdtemp(prefix="sheaf-stream-")
    _write_parts(src, "complaint_text", 3, folder, only={0, 1})
    lexicon = TX.load_lexicon(spark, src)
    work = tempfile.mkdtemp(prefix="sheaf-stream-out-")
    out, ck = f"{work}/out", f"{work}/ck"
    J.annotate_stream(_stream_dir(spark, folder, "complaint_text", schemas.TEXT_LINE, None),
                      lexicon, out, ck)
    # a file that arrives while the job is stopped is picked up after the restart
    _write_parts(src, "complaint_text", 3, folder, only={2})
    sink = J.annotate_stream(_stream_dir(spark, folder, "complaint_text", schemas.TEXT_LINE, None),
                             lexicon, out, ck)
    got = sink.read(spark).drop("batch_id").collect()
    want = TX.annotate_sentences(spark, src).collect()
    assert len(got) == len(want)
    assert sorted(map(norm, got), key=repr) == sorted(map(norm, want), key=repr)


def test_message_landing_keeps_copies_and_survives_restart(spark):
    from sheaf import schemas
    src = tables_dir("odd")
    folder = _write_parts(src, "broker_messages", 2, tempfile.mkdtemp(prefix="sheaf-stream-"))
    work = tempfile.mkdtemp(prefix="sheaf-stream-out-")
    out, ck = f"{work}/out", f"{work}/ck"
    J.land_messages(_stream_dir(spark, folder, "broker_messages", schemas.BROKER_MESSAGE, None), out, ck)
    sink = J.land_messages(_stream_dir(spark, folder, "broker_messages", schemas.BROKER_MESSAGE, None),
                           out, ck)
    got = sink.read(spark).drop("batch_id").collect()
    want = spark.read.parquet(f"{src}/broker_messages.parquet").collect()
    assert sorted(map(norm, got), key=repr) == sorted(map(norm, want), key=repr)


def test_text_source_lands_every_line_once(spark):
    src = tables_dir("odd")
    got = J.stream_text_source(spark, src).collect()
    want = spark.read.parquet(f"{src}/complaint_text.parquet").select("line_id", "value").collect()
    assert sorted(map(norm, got), key=repr) == sorted(map(norm, want), key=repr)


def test_replayed_batch_replaces_what_a_stopped_attempt_left(spark, tmp_path):
    sink = BatchFolderSink(f"{tmp_path}/out")
    batch = spark.range(5)
    sink.schema = batch.schema
    assert sink.read(spark).count() == 0
    # A job that stopped after its rows were written, but before they were committed.
    batch.write.parquet(f"{tmp_path}/out/rows/batch_id=0/attempt=attempt-stopped")
    assert sink.read(spark).count() == 0
    for batch_id in (0, 0, 1):
        sink(batch, batch_id)
    assert sorted((r["batch_id"], r["id"]) for r in sink.read(spark).collect()) == [(b, i) for b in (0, 1) for i in range(5)]


def test_tail_and_preview_hold_decoded_messages(spark):
    src = tables_dir("odd")
    messages = J.decoded_messages(spark.read.parquet(f"{src}/broker_messages.parquet"))
    want = sorted((norm(r) for r in messages.collect()), key=repr)
    assert sorted((norm(r) for r in J.keyed_stream_tail(spark, src).collect()), key=repr) == want
    # The table is one file, so it is one batch.
    places = ["topic", "partition", "offset"]
    first = [norm(r) for r in messages.select(*places).orderBy(*places).limit(10).collect()]
    assert sorted((norm(r) for r in J.stream_preview(spark, src).select(*places).collect()), key=repr) == sorted(first, key=repr)
