"""Configure a session's Python workers for the corpus operators."""

from __future__ import annotations

import io
from contextlib import closing
from pathlib import Path
from zipfile import ZipFile

from pyspark.sql import SparkSession

from fieldlake.sources.scratch import hadoop_path, scratch_dir

_PACKAGE = Path(__file__).parents[1]
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20

_shipped_app_ids: set[str] = set()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to the workers and cap the Arrow batch size, unless already configured.

    Spark's default limit suits small rows. With whole documents it produces 64 MB batches, and
    each task holds several off-heap copies.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(_BATCH_BYTES))
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Zip the package sources and add them to the executors' import path, once per application.

    Skipped if the package was itself imported from an archive, as the executors already have it.
    """
    sc = spark.sparkContext
    if sc.applicationId in _shipped_app_ids or not _PACKAGE.is_dir():
        return
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        for source in sorted(_PACKAGE.rglob("*.py")):
            archive.writestr(
                source.relative_to(_PACKAGE.parent).as_posix(), source.read_bytes()
            )
    file_system, path = hadoop_path(spark, f"{scratch_dir(spark, _PACKAGE.name)}.zip")
    with closing(file_system.create(path)) as stream:
        stream.write(buffer.getvalue())
    sc.addPyFile(file_system.makeQualified(path).toString())
    _shipped_app_ids.add(sc.applicationId)
