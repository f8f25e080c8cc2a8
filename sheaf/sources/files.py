"""File sinks and readers: write-once targets, JSON lines and delimited text.

Writes go through Spark's commit protocol, so a lost executor re-runs its task
and the target only ever holds committed output.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sheaf.session import fresh_path

# ISO-8601 instant with milliseconds, as the dashboard reads it.
ISO_MILLIS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"
DELIMITED_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
# A file with quoted line breaks is read whole by one task, so files stay small however large the table.
DELIMITED_FILE_ROWS = 50_000


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(conf)


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def any_path(spark: SparkSession, pattern: str) -> bool:
    """Whether any file or folder matches ``pattern``."""
    p, fs = _hadoop_path(spark, pattern)
    return bool(fs.globStatus(p))


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """All files and folders that match ``pattern``."""
    p, fs = _hadoop_path(spark, pattern)
    return [str(found.getPath().toString()) for found in fs.globStatus(p) or []]


def remove_tree(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller itself made in this run."""
    p, fs = _hadoop_path(spark, path)
    fs.delete(p, True)


def qualified(spark: SparkSession, path: str) -> str:
    p, fs = _hadoop_path(spark, path)
    return str(fs.makeQualified(p).toString()).rstrip("/")


def write_once(df: DataFrame, target: str, fmt: str = "parquet", options: dict | None = None,
               partition_by: list[str] | None = None, source: str | None = None) -> int | None:
    """Write ``df`` to ``target`` only when the target does not exist yet.

    Refuses a target equal to ``source``.  Returns the number of rows written
    (counted while writing, without a second scan), or None when the target
    already holds a committed write and was left unchanged.  A target left
    behind by a failed run (no commit marker) is reported, not overwritten.
    """
    spark = df.sparkSession
    if source is not None and qualified(spark, source) == qualified(spark, target):
        raise ValueError("the write target must differ from the source")
    if path_exists(spark, target):
        if path_exists(spark, f"{target.rstrip('/')}/_SUCCESS"):
            return None
        # An earlier run failed before committing; nothing here is deleted.
        raise RuntimeError(f"{target} exists but holds no committed write; "
                           "remove it or choose another target")
    observation = Observation("written")
    observed = df.observe(observation, F.count(F.lit(1)).alias("rows"))
    writer = observed.write.format(fmt).mode("ignore").options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(target)
    return int(observation.get["rows"])


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder in the shared store and read it back.

    Rows keep the partition numbers and positions they were written with, however
    often and with whichever columns the result is read.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append(df: DataFrame, target: str, fmt: str = "parquet", options: dict | None = None) -> None:
    """Append rows to a store without deduplication."""
    df.write.format(fmt).mode("append").options(**(options or {})).save(target)


def write_json_lines(df: DataFrame, target: str) -> None:
    """One JSON object per row, every column a key, nulls written as null,
    timestamps as ISO-8601 instants in UTC with milliseconds."""
    (df.write.mode("errorifexists")
       .option("ignoreNullFields", "false")
       .option("timestampFormat", ISO_MILLIS_FORMAT)
       .option("timeZone", "UTC")
       .json(target))


def read_json_lines(spark: SparkSession, path: str, schema) -> DataFrame:
    return (spark.read.schema(schema)
            .option("timestampFormat", ISO_MILLIS_FORMAT)
            .option("timeZone", "UTC")
            .option("mode", "FAILFAST")
            .json(path))


def delimited_options(sep: str) -> dict:
    """Options for delimited text that round-trips exactly.

    Fields holding the separator, a quote or a line break are quoted with
    inner quotes doubled; nothing is trimmed; an empty string stays distinct
    from null (empty is written as ``""``, null as nothing).
    """
    return {
        "sep": sep,
        "header": "true",
        "quote": '"',
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "nullValue": "",
        "emptyValue": '""',
        "timestampFormat": DELIMITED_TIMESTAMP_FORMAT,
        "timeZone": "UTC",
        "encoding": "UTF-8",
    }


def write_delimited(df: DataFrame, target: str, sep: str = ",", file_rows: int = DELIMITED_FILE_ROWS) -> None:
    """Write delimited text with a header, at most ``file_rows`` rows a file."""
    df.write.mode("errorifexists").options(**delimited_options(sep)).option("maxRecordsPerFile", file_rows).csv(target)


def read_delimited_by_name(spark: SparkSession, path: str, schema, sep: str = ",",
                           multiline: bool = True) -> DataFrame:
    """Read delimited text with a header, binding columns by header name.

    Every field is read as text first (a CSV read with an explicit schema
    binds by position); columns are then selected by name and cast to the
    declared types, and declared fields missing from the header are null.
    ``multiline`` allows quoted line breaks but makes each file one split.
    """
    opts = delimited_options(sep)
    # A quoted empty field reads as a sentinel, so that it stays distinct from
    # an unquoted empty field (null); the sentinel is turned back into "".
    # It is new for each read, so no field can hold it.
    empty = uuid.uuid4().hex
    opts["emptyValue"] = empty
    raw = (spark.read.options(**opts)
           .option("multiLine", "true" if multiline else "false")
           .option("inferSchema", "false")
           .option("enforceSchema", "false")
           .csv(path))
    present = set(raw.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            c = F.col(f"`{field.name}`")
            c = F.when(c == F.lit(empty), F.lit("")).otherwise(c)
            if field.dataType.typeName() == "timestamp":
                # Written in UTC, so read in UTC, whatever the session's time zone.
                c = F.try_to_timestamp(F.concat(c, F.lit(" +00:00")),
                                       F.lit(f"{DELIMITED_TIMESTAMP_FORMAT} XXX"))
            elif field.dataType.typeName() != "string":
                c = c.try_cast(field.dataType)
            cols.append(c.alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return raw.select(*cols)
