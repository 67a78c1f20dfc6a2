"""Scratch space under ``spark.checkpoint.dir``, where data survives the loss of an executor.

Every folder handed out here is new and has a random name. Only such folders are ever removed.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

SHARED_DIR_SETTING = "spark.checkpoint.dir"

_application_roots: dict[str, str] = {}
_scoped_root: ContextVar[str | None] = ContextVar("scoped_root", default=None)


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path on any storage Spark supports."""
    jvm_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def list_paths(spark: SparkSession, pattern: str) -> str:
    """Return the paths matching a glob as a single string, avoiding a JVM call per path."""
    fs, jvm_path = hadoop_path(spark, pattern)
    statuses = fs.globStatus(jvm_path)
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    return getattr(spark._jvm, "org.apache.commons.lang3.ArrayUtils").toString(paths)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    fs, jvm_path = hadoop_path(spark, path)
    with closing(fs.create(jvm_path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    fs, jvm_path = hadoop_path(spark, path)
    with closing(fs.open(jvm_path)) as stream:
        return stream.readAllBytes().decode()


def shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    configured = (
        spark.conf.get(SHARED_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured:
        return configured.rstrip("/")
    if spark.sparkContext.master.split("[")[0] != "local":
        raise ValueError(
            f"Set {SHARED_DIR_SETTING} to a folder that all executors can reach."
        )
    return tempfile.gettempdir()


def scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that is deleted when the application or enclosing scope exits."""
    return (
        f"{_scoped_root.get() or _get_application_root(spark)}/{prefix}-{uuid4().hex}"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete this scope's scratch data on exit, so long-running streams do not leak storage."""
    root = scratch_dir(spark, "scope")
    token = _scoped_root.set(root)
    try:
        yield
    finally:
        _scoped_root.reset(token)
        fs, jvm_path = hadoop_path(spark, root)
        fs.delete(jvm_path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to Parquet and truncate its lineage.

    Unlike an RDD checkpoint, Parquet allows column pruning and accurate sizes for join planning.
    """
    path = scratch_dir(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _get_application_root(spark: SparkSession) -> str:
    prefix = f"{shared_dir(spark)}/fieldlake-{spark.sparkContext.applicationId}"
    if prefix not in _application_roots:
        root = f"{prefix}-{uuid4().hex}"
        fs, jvm_path = hadoop_path(spark, root)
        fs.mkdirs(jvm_path)
        fs.deleteOnExit(jvm_path)
        _application_roots[prefix] = root
    return _application_roots[prefix]
