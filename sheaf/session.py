"""Session construction and the shared work folder.

Jobs that write (exports, ETL targets, stream sinks and their checkpoints) put
their output under the cluster's shared checkpoint folder, read from the
session (``spark.checkpoint.dir`` or the SparkContext checkpoint directory).
Only a local-mode session without that setting gets a folder of its own, so a
cluster run never lands on a machine-local temporary path.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "sheaf",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    The jobs assume a UTC session time zone: dates become midnight-UTC
    timestamps and ISO instants are read as UTC.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for job outputs and stream checkpoints.

    Taken from the session.  A local-mode session without a checkpoint folder
    gets a fresh one, which is then registered as its checkpoint folder; any
    other master must name one.
    """
    value = _configured_checkpoint_dir(spark)
    if value:
        return value.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors; "
            "sheaf writes job outputs and stream checkpoints there")
    local = tempfile.mkdtemp(prefix="sheaf-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, not yet existing path under the shared folder for one run."""
    return f"{shared_dir(spark)}/sheaf-runs/{name}-{uuid.uuid4().hex}"


def table_path(tables_dir: str, name: str) -> str:
    """Path of one Parquet table inside a tables folder."""
    return os.path.join(tables_dir, f"{name}.parquet")
