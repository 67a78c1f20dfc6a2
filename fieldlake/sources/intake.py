"""Incremental ingestion that reads only the input files a job has not yet processed."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from fieldlake.concurrency import meanwhile, run_concurrently
from fieldlake.sources.readers import read_table, table_path
from fieldlake.sources.schemas import SCHEMAS
from fieldlake.sources.tables import Store, Table

FILE_KEY = ["file_path", "file_size", "file_modification_time"]


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List the data files currently under ``path`` without reading their contents."""
    return (
        spark.read.format("binaryFile")
        .load(path)
        .select(*(f"_metadata.{c}" for c in FILE_KEY))
    )


def get_processed_files_table(store: Store, job: str) -> Table:
    """Return the table that tracks the files ``job`` has processed."""
    return store.table(f"{job}_files", FILE_KEY)


@contextmanager
def new_rows(
    store: Store, job: str, input_dir: str, table: str, rescan: bool = False
) -> Iterator[DataFrame]:
    """Yield rows from files that are new or modified for ``job``, or from all files if ``rescan``.

    Files are marked as processed when the block exits without an error. After an interrupted run
    they are read again (at-least-once processing), so the job must be idempotent.
    """
    spark = store.spark
    processed_files = get_processed_files_table(store, job)
    files = list_files(spark, table_path(input_dir, table))
    if rescan or not processed_files.exists():
        yield read_table(spark, input_dir, table)
        processed_files.replace(files)
        return
    files = files.join(processed_files.read(), FILE_KEY, "left_anti")
    yield _read_files(spark, input_dir, table, files.select("file_path").collect())
    processed_files.append(files)


class ClusteredLookupTable:
    """A narrow, clustered copy of an input table for key lookups without a full scan.

    The source files are unordered, so a key filter on them would skip little data.
    """

    def __init__(
        self,
        copy: Table,
        input_dir: str,
        table: str,
        projection: Callable[[DataFrame], DataFrame],
    ):
        self.spark = copy.spark
        self._copy = copy
        self._input_dir = input_dir
        self._table = table
        self._select = projection
        self._copied_files = Table(copy.spark, f"{copy.path}_files", FILE_KEY)
        self._is_current = False

    def around(self, keys: DataFrame) -> DataFrame:
        """Return a superset of the rows for ``keys``. An interrupted run may leave duplicates."""
        if self._is_current:
            return self._copy.read(*self._copy.nearby(keys))
        return self._select(read_table(self.spark, self._input_dir, self._table))

    def catch_up(self) -> bool:
        """Append rows from new files and return whether the copy is now up to date.

        Return False if the copy does not exist yet, or if a copied file was modified or deleted.
        """
        self._is_current = False
        if self._copied_files.exists():
            files = self._list_files()
            changed_files = _diff_file_listings(files, self._copied_files.read())
            self._is_current = all(file.listed for file in changed_files)
            if changed_files and self._is_current:
                new_df = _read_files(
                    self.spark, self._input_dir, self._table, changed_files
                )
                self._copy.append(self._select(new_df))
                self._copied_files.insert_new(files)
        return self._is_current

    def rebuild(self) -> None:
        """Rebuild the copy from the full input. Lookups read the input until the next ``catch_up``."""
        files = self._list_files()
        self._copy.replace(
            self._select(read_table(self.spark, self._input_dir, self._table))
        )
        self._copied_files.replace(files)

    def refresh(self) -> None:
        """Update the copy synchronously, rebuilding it if necessary."""
        if not self.catch_up():
            self.rebuild()
            self._is_current = True

    def _list_files(self) -> DataFrame:
        return list_files(self.spark, table_path(self._input_dir, self._table))


@contextmanager
def up_to_date(*copies: ClusteredLookupTable) -> Iterator[None]:
    """Ensure lookups in the block see current data, rebuilding stale copies in the background."""
    spark = SparkSession.active()
    catch_up_results = run_concurrently(spark, *(copy.catch_up for copy in copies))
    with meanwhile(
        spark,
        *(
            copy.rebuild
            for copy, is_current in zip(copies, catch_up_results)
            if not is_current
        ),
    ):
        yield


def _diff_file_listings(current_files: DataFrame, known_files: DataFrame) -> list[Row]:
    """Return the files in only one listing, with ``listed`` true for those in ``current_files``."""
    all_files = current_files.withColumn("listed", F.lit(True)).union(
        known_files.withColumn("listed", F.lit(False))
    )
    return (
        all_files.groupBy(*FILE_KEY)
        .agg(F.expr("every(listed) AS listed"), F.expr("every(NOT listed) AS gone"))
        .filter("listed OR gone")
        .collect()
    )


def _read_files(
    spark: SparkSession, input_dir: str, table: str, files: Iterable[Row]
) -> DataFrame:
    # basePath preserves the partition columns of a directory-partitioned input.
    reader = spark.read.schema(SCHEMAS[table]).option("basePath", str(input_dir))
    return reader.parquet(*(unquote(file.file_path) for file in files))
