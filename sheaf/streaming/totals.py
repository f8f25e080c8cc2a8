"""Totals that a stream keeps current.

``RunningTotals`` is a ``foreachBatch`` writer for sums and counts per key.  It
aggregates each micro-batch by itself, adds the result to the stored totals and
writes them as a new version, so earlier rows are never read again and the cost of a
batch depends on its own rows and on the number of keys.  A version carries the number
of its batch and counts once Spark has marked it complete: a batch that is replayed
after a restart finds its own number and changes nothing.  Rows of any age are added
to the key they belong to.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheaf.sources.files import matching_paths, remove_tree

# Versions that stay readable behind the newest one.
EARLIER_VERSIONS = 2


class RunningTotals:
    """Sums per key in a folder; the folder belongs to one stream and its checkpoint.

    ``partial`` turns a batch into one row per key with the columns ``keys`` and any number of
    columns to add up; null keys are keys like others.
    """

    def __init__(self, path: str, keys: list[str], partial: Callable[[DataFrame], DataFrame]):
        self.path, self.keys, self.transform = path.rstrip("/"), keys, partial
        self.schema = None
        self._written: list[str] = []

    def _newest(self, spark: SparkSession) -> tuple[int, str | None]:
        """Number and folder of the newest complete version."""
        found = [p.rsplit("/", 1)[0] for p in matching_paths(spark, f"{self.path}/batch-*/_SUCCESS")]
        newest = max(found, default=None, key=lambda p: p.rsplit("/", 1)[1])
        return (int(newest.rsplit("/", 1)[1].split("-")[1]), newest) if newest else (-1, None)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        number, stored = self._newest(spark)
        if batch_id <= number or batch.isEmpty():
            return
        totals = self.transform(batch)
        if stored:
            sums = [F.sum(c).cast(totals.schema[c].dataType).alias(c) for c in totals.columns if c not in self.keys]
            totals = spark.read.schema(totals.schema).parquet(stored).unionByName(totals).groupBy(*self.keys).agg(*sums)
        target = f"{self.path}/batch-{batch_id:012d}-{uuid.uuid4().hex}"
        totals.write.parquet(target)
        self._written.append(target)
        while len(self._written) > EARLIER_VERSIONS + 1:
            remove_tree(spark, self._written.pop(0))

    def read(self, spark: SparkSession) -> DataFrame:
        """The totals after the last complete batch; no rows before the first."""
        _, stored = self._newest(spark)
        return spark.read.schema(self.schema).parquet(stored) if stored else spark.createDataFrame([], self.schema)
