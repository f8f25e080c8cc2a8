"""Durable, restartable stream sinks.

``BatchFolderSink`` is a ``foreachBatch`` writer that makes each micro-batch
idempotent.  Every attempt at a batch writes a folder of its own under ``rows``;
once it is complete, one small file under ``commits`` names it.  A batch with such
a file is skipped when the engine replays it after a restart, and readers
see only attempts that are named there, so what a stopped attempt left
behind is never read.  With the query's checkpoint recording progress, a stop
and restart neither loses nor repeats rows.  Empty batches write nothing.
The sink never deletes anything.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheaf.sources.files import any_path


class BatchFolderSink:
    def __init__(self, path: str, fmt: str = "parquet",
                 transform: Callable[[DataFrame], DataFrame] | None = None,
                 on_batch: Callable[[DataFrame, int], None] | None = None):
        self.path = path.rstrip("/")
        self.fmt = fmt
        self.transform = transform
        self.on_batch = on_batch
        self.schema = None

    def _commit_path(self, batch_id: int) -> str:
        return f"{self.path}/commits/batch_id={batch_id}"

    def _write(self, rows: DataFrame, batch_id: int) -> None:
        attempt = f"attempt-{uuid.uuid4().hex}"
        rows.write.format(self.fmt).save(f"{self.path}/rows/batch_id={batch_id}/attempt={attempt}")
        # One row in one file: the rename that publishes it is the commit.
        name = rows.sparkSession.range(0, 1, 1, 1).select(F.lit(attempt).alias("attempt"))
        name.write.mode("append").parquet(self._commit_path(batch_id))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if any_path(batch.sparkSession, f"{self._commit_path(batch_id)}/part-*"):
            return
        if batch.isEmpty():
            return
        out = self.transform(batch) if self.transform else batch
        if self.on_batch is None:
            self._write(out, batch_id)
            return
        # The rows are used twice, by the hook and by the write.
        out = out.persist()
        try:
            self.on_batch(out, batch_id)
            self._write(out, batch_id)
        finally:
            out.unpersist()

    def read(self, spark: SparkSession, schema=None) -> DataFrame:
        """Everything committed so far (with the ``batch_id`` column); no rows before the first write."""
        committed = any_path(spark, f"{self.path}/commits/*/part-*")
        if not committed and (schema or self.schema) is not None:
            empty = spark.createDataFrame([], schema or self.schema)
            return empty.withColumn("batch_id", F.lit(0))
        reader = spark.read.format(self.fmt)
        if schema is not None:
            reader = reader.schema(schema)
        commits = (spark.read.schema("attempt string, batch_id int").parquet(f"{self.path}/commits")
                   .groupBy("batch_id").agg(F.min("attempt").alias("attempt")))
        return reader.load(f"{self.path}/rows").join(commits, ["batch_id", "attempt"], "left_semi").drop("attempt")


def run_available(stream: DataFrame, sink: BatchFolderSink, checkpoint: str,
                  trigger_seconds: float = 1.0, name: str | None = None) -> None:
    """Run a stream with a processing-time trigger until everything available is
    processed, then stop.  Progress lives in ``checkpoint``; calling again with
    the same checkpoint resumes after the last committed batch."""
    sink.schema = (sink.transform(stream) if sink.transform else stream).schema
    writer = (stream.writeStream.foreachBatch(sink)
              .option("checkpointLocation", checkpoint)
              .trigger(processingTime=f"{trigger_seconds} seconds"))
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    if query.exception() is not None:
        raise query.exception()


def print_preview(rows: int = 10, order: list[str] | None = None) -> Callable[[DataFrame, int], None]:
    """A per-batch hook printing the first ``rows`` records of the batch."""
    def show(batch: DataFrame, batch_id: int) -> None:
        head = batch.orderBy(*order) if order else batch
        print(f"-- batch {batch_id} --")
        head.show(rows, truncate=False)
    return show
