"""Helpers to run Structured Streaming jobs to completion and to place their
output and checkpoints.

Output tables and checkpoints go under the shared folder named by the
session's ``spark.checkpoint.dir``; a machine-local temporary folder is used
only when that setting is missing and Spark runs in local mode.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from functools import wraps

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

import eddy
from eddy.sources.tables import SCHEMAS

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        return tempfile.mkdtemp(prefix="eddy-")
    raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` under the shared folder."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def table_stream(spark: SparkSession, base: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read an event table as a file stream with its fixed schema.

    The path is a glob, so a table stored as one file and a table stored as
    a folder of files both stream.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{base.rstrip('/')}/{name}.parque[t]")


def run_until_drained(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish and surface its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether a folder is there, on any file system that Spark reads."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)


def stateful(start: Callable[..., StreamingQuery]) -> Callable[..., StreamingQuery]:
    """For functions that start a query with keyed Python state.

    Such queries need the RocksDB state store, which the session keeps only
    while the query starts, and the classes of this package are sent along,
    as the workers that run them may not have it on their path.
    """

    @wraps(start)
    def started(stream: DataFrame, *args, **options) -> StreamingQuery:
        conf = stream.sparkSession.conf
        before = conf.get(STATE_STORE, None)
        conf.set(STATE_STORE, ROCKS_DB)
        cloudpickle.register_pickle_by_value(eddy)
        try:
            return start(stream, *args, **options)
        finally:
            cloudpickle.unregister_pickle_by_value(eddy)
            if before is None:
                conf.unset(STATE_STORE)
            else:
                conf.set(STATE_STORE, before)

    return started
