"""Written tables and binary files in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from sheaf.session import fresh_path
from sheaf.sources.files import qualified


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder in the shared store and read it back.

    This cuts the lineage: lost executors cost no more than their own tasks,
    and what follows knows the table's true size.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def binary_folder(spark: SparkSession, name: str) -> str:
    """A new folder, as a full URI, for files that tasks write themselves."""
    return qualified(spark, fresh_path(spark, name))


def opened(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri)


def new_file(folder: str, ending: str) -> tuple[str, object]:
    """URI and output stream of a new file.

    Names are never used twice, so a repeated task leaves its first attempt's
    file alone; only files listed in the writer's committed table count.
    """
    store, path = opened(folder)
    store.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}.{ending}"
    return f"{folder}/{name}", store.open_output_stream(f"{path}/{name}", compression=None)


def file_reader(uri: str):
    """Random-access reader of a file."""
    store, path = opened(uri)
    return store.open_input_file(path)


def text_batches(spark: SparkSession, rows: int = 500) -> None:
    """Hand texts to Python workers ``rows`` at a time, unless the session chose its own batch size.

    The default of 10,000 suits short rows; of long texts it would fill the
    memory of executors and workers.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if spark.conf.get(setting) == "10000":
        spark.conf.set(setting, str(rows))
