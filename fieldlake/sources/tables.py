"""Crash-safe, versioned Parquet tables.

Each write creates a new numbered directory, a *load*, which is committed once Spark writes its
``_SUCCESS`` marker. Nothing is overwritten, so readers always see a consistent snapshot, a job can
read the table it is writing, and the cost of a merge is proportional to its changes. A table
supports one writer at a time, but compaction may run concurrently with it.

Loads are partitioned by date if ``dated_by`` is set. Otherwise, those of a clustered table are
partitioned by key range or hash. Lookups therefore scan only the partitions relevant to the batch,
and compaction and expiration rewrite only the affected partitions.
"""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from itertools import groupby
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fieldlake.functions.columns import order_string_keys_last
from fieldlake.functions.times import timestamp_literal, utc_date
from fieldlake.sources.clustering import (
    LOCATOR_COLUMN,
    Clustering,
    KeyFilter,
    ScanBounds,
    Partition,
    build_key_filter,
)
from fieldlake.sources.scratch import (
    hadoop_path,
    list_paths,
    materialize,
    read_text,
    scratch_dir,
    write_text,
)

# A partition is due for compaction once it is fragmented across this many loads.
CROWDED_LOADS = 200

_WRITE_SUCCESS_MARKER = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
# Committer algorithm version 2 makes files visible on task commit rather than on job commit.
_COMMIT_VERSION = "mapreduce.fileoutputcommitter.algorithm.version"
_LOAD_ENTRY = re.compile(r"/(load-[\w.-]+)/(_SUCCESS|_undated|_dated|_from=[\d-]+)")
_METADATA_COLUMNS = ("_load", "_deleted", LOCATOR_COLUMN)
_LAYOUT_FIELDS = ("key", "order_by", "dated_by", "days", "clustering")
_SLICE_BITS = 3

# Date partitions are identified by their start date. This sentinel is used for rows with a null
# date and for unpartitioned tables.
UNDATED = date.max


class _Load(NamedTuple):
    number: int
    kind: str
    path: str
    partitions: dict[Partition, str]
    span: tuple[Partition, ...]

    @property
    def layout_file(self) -> str:
        """Path of the metadata file with the load's schema, key, sort order and partitioning."""
        is_unpartitioned = self.path in self.partitions.values()
        return f"{self.path}/{'_undated' if is_unpartitioned else '_dated'}.json"

    def supersedes(self, partition: Partition) -> bool:
        """Return whether this load replaces earlier loads in the given partition."""
        in_span = not self.span or self.span[0] <= partition <= self.span[1]
        return self.kind in ("full", "squash") and in_span


class Table:
    """A versioned Parquet table. Writers specify its layout; readers may omit it.

    Files are sorted by ``order_by`` to enable data skipping for filters on those columns.
    ``dated_by`` is a date or timestamp column, immutable per key, that partitions the table into
    periods of ``days`` UTC days. ``clustering`` supports key lookups by sorting the files and,
    unless ``dated_by`` is set, partitioning the table. Only ``replace`` can change the layout of an
    existing table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        order_by: Sequence[str] = (),
        dated_by: str | None = None,
        days: int = 7,
        clustering: Clustering | None = None,
    ):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.order_by = list(order_by)
        self.dated_by = dated_by
        self.days = days
        self.clustering = clustering and clustering.sized_for(spark)
        self._schema: StructType | None = None

    def exists(self) -> bool:
        """Return whether the table has any committed loads."""
        return bool(self._loads())

    def version(self) -> int:
        """Return the latest load number, or 0 if there are no loads."""
        return max((load.number for load in self._loads()), default=0)

    def read(
        self,
        key_filter: KeyFilter | None = None,
        within: set[Partition] | None = None,
        since: int = 0,
    ) -> DataFrame:
        """Return the current snapshot, optionally limited to the partitions in ``within``.

        ``key_filter`` is applied before row versions are resolved, which keeps lookups cheap. It
        must only reference columns that are immutable per key. ``since`` limits the result to rows
        written after that table version.
        """
        base_paths = []
        delta_paths = []
        merged_partitions = set()
        for load, partition, path in self._live_folders():
            if load.number > since and (within is None or partition in within):
                merged_partitions |= {partition} if load.kind == "merge" else set()
                (delta_paths if partition in merged_partitions else base_paths).append(
                    path
                )
        df = self._scan(base_paths, key_filter)
        if delta_paths:
            df = self._overlay(df, self._scan(delta_paths, key_filter))
        return df.drop(*_METADATA_COLUMNS)

    def lookup(self, df: DataFrame, key: Sequence[str] = ()) -> DataFrame:
        """Return the stored rows that match ``df`` on ``key``, which defaults to the table's key.

        ``df`` must contain the table's date and clustering columns. It is evaluated more than
        once, so pass a scan or a materialized result.
        """
        key_filter, partitions = self.nearby(df)
        return self.read(build_key_filter(df, key or self.key, key_filter), partitions)

    def nearby(self, df: DataFrame) -> ScanBounds:
        """Return the scan filter and candidate partitions for the keys in ``df``."""
        self._read_layout()
        if not self.clustering:
            return ScanBounds(None, self.partitions_of(df))
        return self.clustering.nearby(df, self._partition_of_row(df))

    def last_written(self) -> DataFrame:
        """Return only the rows from the latest write, ignoring compactions."""
        load = [load for load in self._loads() if load.kind != "squash"][-1]
        return self._scan(list(load.partitions.values())).drop(*_METADATA_COLUMNS)

    def partitions_of(
        self,
        df: DataFrame,
        before: timedelta = timedelta(),
        after: timedelta = timedelta(),
    ) -> set[date] | None:
        """Return the partitions for the dates in ``df``, padded by ``before`` and ``after``."""
        if not self.dated_by:
            return None
        dates = df.select(self._day(df).alias("day")).distinct()
        offsets = F.explode(F.sequence(F.lit((-before).days), F.lit(-(-after).days)))
        partition_col = self._partition(F.date_add("day", "shift"))
        return {
            row[0]
            for row in dates.withColumn("shift", offsets)
            .select(partition_col)
            .collect()
        }

    def partitions(self) -> set[Partition]:
        """Return the partitions that contain data."""
        return {partition for _, partition, _ in self._live_folders()}

    def replace(self, df: DataFrame) -> Table:
        """Replace the table's contents with ``df``."""
        return self._write(df, "full")

    def insert_new(self, df: DataFrame) -> Table:
        """Insert the rows whose key is not already in the table."""
        return self.append(self.unseen(df))

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not already in the table. Keys must be non-null."""
        if not self.exists():
            return df
        existing = self.lookup(df).select(*self.key)
        if self.clustering:
            # Accurate size statistics let Spark avoid shuffling the input when few keys match.
            existing = materialize(existing)
        return df.join(
            existing, order_string_keys_last(df, self.key), "left_anti"
        ).select(*df.columns)

    def append(self, df: DataFrame) -> Table:
        """Append rows whose keys are known to be new."""
        return self._write(df, "append")

    def log(self, df: DataFrame) -> Table:
        """Like ``append``, but commit each task's rows as it finishes, even if the job fails."""
        return self._write(df, "log")

    def merge(self, df: DataFrame, delete_flag: str | None = None) -> Table:
        """Upsert rows by key, deleting those where the ``delete_flag`` column is true."""
        if self.exists():
            return self._write(df, "merge", delete_flag)
        if delete_flag:
            df = df.filter(~F.col(delete_flag)).drop(delete_flag)
        return self.replace(df)

    def expire(self, before: datetime) -> Table:
        """Delete rows older than the cutoff, rewriting only the partition that contains it."""
        (boundary,) = self.partitions_of(
            self.spark.range(1).withColumn(self.dated_by, timestamp_literal(before))
        )
        retained = self.read(within={boundary}).filter(
            F.col(self.dated_by) >= timestamp_literal(before)
        )
        return self._write(retained, "full", span=(date.min, boundary))

    def compact(self, min_loads: int = 2) -> Table:
        """Compact each partition that spans at least ``min_loads`` loads into a single load."""
        # The latest load may still be receiving rows if it was written by ``log``.
        version = max(
            (load.number - (load.kind == "log") for load in self._loads()), default=0
        )
        load_counts = Counter(partition for _, partition, _ in self._live_folders())
        for fragmented, (*group,) in groupby(
            sorted(load_counts), lambda p: load_counts[p] >= min_loads
        ):
            if fragmented:
                # Reuse the last compacted load's number so that concurrent writes take precedence.
                df = self.read(
                    lambda stored: stored.filter(f"_load <= {version}"), set(group)
                )
                self._write(df, "squash", number=version, span=(group[0], group[-1]))
        return self

    def folders(self) -> list[str]:
        """List the table's active data directories, oldest first."""
        return [path for _, _, path in self._live_folders()]

    def superseded(self) -> list[str]:
        """List the directories that new readers no longer use, for the storage owner to delete."""
        loads = self._loads()
        active_paths = set(self.folders())
        obsolete = []
        for load in loads:
            unused = sorted(set(load.partitions.values()) - active_paths)
            prior_partitions = (
                p for prior in loads if prior[:3] < load[:3] for p in prior.partitions
            )
            is_required = load is loads[-1] or any(
                map(load.supersedes, prior_partitions)
            )
            obsolete += (
                unused
                if is_required or len(unused) < len(load.partitions)
                else [load.path]
            )
        return obsolete

    def _scan(self, paths: list[str], key_filter: KeyFilter | None = None) -> DataFrame:
        self._read_layout()
        df = self.spark.read.schema(self._schema).parquet(*paths)
        return key_filter(df) if key_filter else df

    def _read_layout(self) -> None:
        if self._schema is None:
            if not (loads := self._loads()):
                raise FileNotFoundError(f"No finished table at {self.path}")
            layout = json.loads(read_text(self.spark, loads[-1].layout_file))
            schema = layout.pop("schema")
            clustering = layout.pop("clustering", None)
            vars(self).update(layout, clustering=clustering and Clustering(*clustering))
            self._schema = StructType.fromJson(schema)

    def _overlay(self, base: DataFrame, changes: DataFrame) -> DataFrame:
        key = order_string_keys_last(changes, self.key)
        newest_first = Window.partitionBy(*key).orderBy(F.desc("_load"))
        upserts = (
            changes.withColumn("_age", F.row_number().over(newest_first))
            .filter("_age = 1 AND NOT _deleted")
            .drop("_age")
        )
        join_condition = F.expr(
            " AND ".join(f"base.`{name}` <=> changes.`{name}`" for name in key)
        )
        unchanged = base.alias("base").join(
            changes.alias("changes"), join_condition, "left_anti"
        )
        return unchanged.unionByName(upserts)

    def _day(self, df: DataFrame) -> Column:
        is_date = dict(df.dtypes)[self.dated_by] == "date"
        return F.col(self.dated_by) if is_date else utc_date(self.dated_by)

    def _partition_of_row(self, df: DataFrame) -> Column:
        if self.dated_by:
            return self._partition(self._day(df))
        return F.expr(self.clustering.partition)

    def _partition(self, day: Column) -> Column:
        """Return the partition start date, with periods aligned to 0001-01-01 (a Monday).

        Out-of-range dates are clamped to the first or last partition.
        """
        start_date = F.date_sub(
            day, F.date_diff(day, F.expr("DATE '0001-01-01'")) % self.days
        )
        start_date = F.greatest(start_date, F.expr("DATE '1900-01-01'"))
        return F.when(F.year(day) < 3000, start_date).otherwise(F.lit(UNDATED))

    def _write(
        self,
        df: DataFrame,
        kind: str,
        delete_flag: str | None = None,
        number: int | None = None,
        span: tuple[Partition, ...] = (),
    ) -> Table:
        version = self.version()
        if version and (span or kind != "full"):
            self._read_layout()
        number = number or version + 1
        output = df.withColumn("_load", F.lit(number))
        if delete_flag:
            output = output.withColumnRenamed(delete_flag, "_deleted")
        else:
            output = output.withColumn("_deleted", F.lit(False))
        if self.clustering:
            output = output.withColumn(LOCATOR_COLUMN, F.expr(self.clustering.locator))

        schema = output.schema
        partitioned = bool(self.dated_by or self.clustering)
        name = ".".join(
            [f"load-{number:08d}-{kind}-{uuid4().hex[:8]}", *map(str, span)]
        )
        load_dir, layout = f"{self.path}/{name}", {
            field: vars(self)[field] for field in _LAYOUT_FIELDS
        }
        layout_file = f"{load_dir}/{'_dated' if partitioned else '_undated'}.json"
        write_text(
            self.spark, layout_file, json.dumps(layout | {"schema": schema.jsonValue()})
        )

        if partitioned:
            output = output.withColumn("_from", self._partition_of_row(df))
        writer = self._writer(
            output, ["_from"] if partitioned else [], may_shuffle=kind != "log"
        )
        if kind == "log":
            write_text(self.spark, f"{load_dir}/_SUCCESS", "")
            writer = writer.option(_COMMIT_VERSION, 2)
        writer.option(_WRITE_SUCCESS_MARKER, True).mode("append").parquet(load_dir)
        self._schema = schema
        return self

    def _writer(
        self, df: DataFrame, partition_by: list[str], may_shuffle: bool
    ) -> DataFrameWriter:
        sort_columns, options = self.order_by, {}
        if self.clustering:
            sort_columns = [LOCATOR_COLUMN]
            options = self.clustering.file_options()
            if may_shuffle:
                # A lookup reads a page from every file whose locator range covers its key, so
                # rebalance by locator range. Spark splits only the ranges too large for one file.
                sliced = df.withColumn(
                    "_slice", F.shiftright(LOCATOR_COLUMN, 64 - _SLICE_BITS)
                )
                df = sliced.hint("rebalance", *partition_by, "_slice").drop("_slice")
        if sort_columns:
            df = df.sortWithinPartitions(*partition_by, *sort_columns)
        return df.write.partitionBy(partition_by).options(**options)

    def _loads(self) -> list[_Load]:
        """Return the committed loads, oldest first, using a single file listing."""
        entries_by_load = defaultdict(list)
        pattern = f"{self.path}/load-*/_*"
        for name, entry in _LOAD_ENTRY.findall(list_paths(self.spark, pattern)):
            entries_by_load[name].append(entry)
        loads = []
        for name, entries in entries_by_load.items():
            if "_SUCCESS" in entries:
                prefix, *span = name.split(".")
                _, number, kind, _ = prefix.split("-")
                path, subdirs = f"{self.path}/{name}", (
                    e for e in entries if e.startswith("_from=")
                )
                partitions = {_parse_partition(e[6:]): f"{path}/{e}" for e in subdirs}
                if "_undated" in entries:
                    partitions = {UNDATED: path}
                span = tuple(map(_parse_partition, span))
                loads.append(_Load(int(number), kind, path, partitions, span))
        return sorted(loads, key=lambda load: load[:3])

    def _live_folders(self) -> list[tuple[_Load, Partition, str]]:
        active = []
        for load in self._loads():
            active = [entry for entry in active if not load.supersedes(entry[1])]
            active += [(load, *item) for item in sorted(load.partitions.items())]
        return active


class Store:
    """A directory of tables. Defaults to a new scratch directory if no path is given."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = str(path) if path else scratch_dir(spark, "store")

    def table(self, name: str, key: Sequence[str] = (), **layout) -> Table:
        """Return a handle to the named table, which may not exist yet."""
        return Table(self.spark, f"{self.path}/{name}", key, **layout)

    def compact_crowded(self) -> None:
        """Compact partitions that span at least ``CROWDED_LOADS`` loads, in every table."""
        fs, pattern = hadoop_path(self.spark, f"{self.path}/*")
        for status in fs.globStatus(pattern) or []:
            self.table(status.getPath().getName()).compact(CROWDED_LOADS)


def _parse_partition(text: str) -> Partition:
    return int(text) if text.isdigit() else date.fromisoformat(text)
