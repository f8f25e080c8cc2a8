"""Stream jobs over complaint text lines and broker messages.

Sources are file streams reading one table's files under its declared
schema; on a cluster the same jobs take any streaming DataFrame with those
columns (for example a Kafka or socket source).  Text lines are annotated
with the batch annotation code, row by row, so the stream keeps no state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheaf import schemas
from sheaf.operators.annotate import Lexicon
from sheaf.plans.text import ANNOTATION_FIELDS, annotate_lines, load_lexicon
from sheaf.session import fresh_path
from sheaf.sources.messages import decode_utf8
from sheaf.sources.tables import spread
from sheaf.streaming.sinks import BatchFolderSink, print_preview, run_available

TEXT_TRIGGER_SECONDS = 1.0
BROKER_TRIGGER_SECONDS = 2.0
# Upper bound on new files per micro-batch, so a backlog is worked off in
# bounded batches instead of one huge one.
FILES_PER_TRIGGER = 1000


def table_stream(spark: SparkSession, tables_dir: str, table: str, schema,
                 files_per_trigger: int | None = FILES_PER_TRIGGER) -> DataFrame:
    """A stream over one table's Parquet file, or folder of part files, in a tables folder."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    # A pattern that only the table matches reads one file as well as a folder of part files.
    return reader.parquet(f"{tables_dir}/{table}.parque[t]")


def open_stream(spark: SparkSession, fmt: str, options: dict | None = None,
                schema=None, path: str | None = None) -> DataFrame:
    """Any streaming source by format and options: ``kafka`` (key and value bytes),
    ``socket`` (a ``value`` line per record), or files under a declared schema."""
    reader = spark.readStream.format(fmt).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path) if path is not None else reader.load()


def line_stream(stream: DataFrame) -> DataFrame:
    """Text lines from a source with a ``value`` column (a line is one document).

    A source without line ids (a socket) labels each line with a 64-bit hash of
    its text; records are never merged across lines, so the label only tells
    which line a record came from.
    """
    if "line_id" in stream.columns:
        return stream.select("line_id", "value")
    return stream.select(F.xxhash64("value").alias("line_id"), "value")


def text_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complaint text lines as a file stream."""
    return table_stream(spark, tables_dir, "complaint_text", schemas.TEXT_LINE)


def broker_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Broker messages as a file stream of keyed records."""
    return table_stream(spark, tables_dir, "broker_messages", schemas.BROKER_MESSAGE)


def decoded_messages(messages: DataFrame) -> DataFrame:
    """Keyed messages with key and value as text (invalid UTF-8 replaced)."""
    return messages.select(decode_utf8(F.col("key")).alias("key"),
                           decode_utf8(F.col("value")).alias("value"),
                           "topic", "partition", "offset", "timestamp")


# -- jobs that run a stream into a sink -------------------------------------------------

def receive_lines(lines: DataFrame, sink_path: str, checkpoint: str) -> BatchFolderSink:
    """Land text lines (line_id, value) unchanged, one-second batches."""
    sink = BatchFolderSink(sink_path, transform=lambda b: b.select("line_id", "value"))
    run_available(lines, sink, checkpoint, TEXT_TRIGGER_SECONDS)
    return sink


def annotate_stream(lines: DataFrame, lexicon: Lexicon, sink_path: str,
                    checkpoint: str) -> BatchFolderSink:
    """Annotate each arriving line and append one record per distinct sentence."""
    sink = BatchFolderSink(sink_path, transform=lambda b: annotate_lines(spread(b), lexicon))
    run_available(lines, sink, checkpoint, TEXT_TRIGGER_SECONDS)
    return sink


def land_messages(messages: DataFrame, sink_path: str, checkpoint: str) -> BatchFolderSink:
    """Land broker messages append-only, columns unchanged."""
    sink = BatchFolderSink(sink_path)
    run_available(messages, sink, checkpoint, BROKER_TRIGGER_SECONDS)
    return sink


def tail_messages(messages: DataFrame, sink_path: str, checkpoint: str,
                  preview_rows: int = 10) -> BatchFolderSink:
    """Decode keyed messages, print the first rows of each batch and keep all rows."""
    sink = BatchFolderSink(sink_path, transform=decoded_messages,
                           on_batch=print_preview(preview_rows, ["topic", "partition", "offset"]))
    run_available(messages, sink, checkpoint, BROKER_TRIGGER_SECONDS)
    return sink


def preview_stream(stream: DataFrame, sink_path: str, checkpoint: str, order: list[str],
                   rows: int = 10, trigger_seconds: float = 1.0) -> BatchFolderSink:
    """Print and keep the first ``rows`` records (in ``order``) of each micro-batch."""
    def head(batch: DataFrame) -> DataFrame:
        return batch.orderBy(*order).limit(rows)

    sink = BatchFolderSink(sink_path, transform=head, on_batch=print_preview(rows, order))
    run_available(stream, sink, checkpoint, trigger_seconds)
    return sink


# -- named queries: run once into fresh folders and return what the sink holds ------------

def _folders(spark: SparkSession, name: str) -> tuple[str, str]:
    base = fresh_path(spark, name)
    return f"{base}/out", f"{base}/checkpoint"


def stream_text_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every text line once through one-second micro-batches; return what landed."""
    out, ck = _folders(spark, "stream_text_source")
    sink = receive_lines(text_stream(spark, tables_dir), out, ck)
    return sink.read(spark).select("line_id", "value")


def stream_annotate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annotate text lines as they stream in and append the records; return what landed."""
    out, ck = _folders(spark, "stream_annotate")
    sink = annotate_stream(text_stream(spark, tables_dir), load_lexicon(spark, tables_dir), out, ck)
    return sink.read(spark).select("line_id", "sentence", *ANNOTATION_FIELDS)


def stream_append_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land broker messages append-only, copies kept; return what landed."""
    out, ck = _folders(spark, "stream_append_sink")
    sink = land_messages(broker_stream(spark, tables_dir), out, ck)
    return sink.read(spark).select(*[f.name for f in schemas.BROKER_MESSAGE.fields])


def keyed_stream_tail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode keyed messages, print ten per batch, keep all; return what landed."""
    out, ck = _folders(spark, "keyed_stream_tail")
    sink = tail_messages(broker_stream(spark, tables_dir), out, ck)
    return sink.read(spark).select("key", "value", "topic", "partition", "offset", "timestamp")


def stream_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first ten decoded messages (by topic, partition, offset) of each micro-batch."""
    out, ck = _folders(spark, "stream_preview")
    stream = decoded_messages(broker_stream(spark, tables_dir))
    sink = preview_stream(stream, out, ck, ["topic", "partition", "offset"], rows=10,
                          trigger_seconds=BROKER_TRIGGER_SECONDS)
    return sink.read(spark).select("batch_id", "key", "value", "topic", "partition", "offset",
                                   "timestamp")


# -- SQL statements of the results (DuckDB) ---------------------------------------
# However the stream is cut into batches and restarted, the landed rows equal
# these statements over the same tables.

STREAM_TEXT_SOURCE_SQL = "SELECT line_id, value FROM complaint_text"
STREAM_APPEND_SINK_SQL = "SELECT * FROM broker_messages"
