"""Schema-enforced readers for an input directory.

The directory contains one ``<table>.parquet`` file or subdirectory per table.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from fieldlake.sources.schemas import SCHEMAS
from fieldlake.sources.scratch import hadoop_path

# These tables grow with the number of tenants, not with their activity.
SETTINGS_TABLES = ("tenants", "stock_locations")
MAX_BROADCAST_FILE_BYTES = 8 * 1024 * 1024


class InputError(ValueError):
    """An input table is missing or does not match its declared schema."""


def table_path(input_dir: str, table_name: str) -> str:
    """Return the path of a table in the input directory."""
    return f"{input_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, input_dir: str, table_name: str) -> DataFrame:
    """Read a table using its declared schema.

    Settings tables get a broadcast hint if their total file size is within the threshold.
    """
    path = table_path(input_dir, table_name)
    df = spark.read.schema(SCHEMAS[table_name]).parquet(path)
    if table_name in SETTINGS_TABLES:
        fs, jvm_path = hadoop_path(spark, path)
        if fs.getContentSummary(jvm_path).getLength() <= MAX_BROADCAST_FILE_BYTES:
            return df.hint("broadcast")
    return df


def read_tables(
    spark: SparkSession, input_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read multiple tables and return them in the given order."""
    return [read_table(spark, input_dir, table_name) for table_name in table_names]


def read_stream(
    spark: SparkSession,
    source_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory using the table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def read_changes(
    spark: SparkSession, input_dir: str, streaming: bool = False
) -> DataFrame:
    """Read the change feed, excluding rolled-back transactions."""
    if streaming:
        changes = read_stream(
            spark, table_path(input_dir, "record_changes"), "record_changes"
        )
    else:
        changes = read_table(spark, input_dir, "record_changes")
    return changes.filter("committed")


def check_inputs(
    spark: SparkSession, input_dir: str, table_names: Iterable[str]
) -> None:
    """Raise a single ``InputError`` listing any missing tables, missing columns or type mismatches.

    Without this check, Spark would read a missing column as nulls. Extra columns are allowed.
    """
    errors = []
    for table_name in table_names:
        try:
            actual_types = dict(
                spark.read.parquet(table_path(input_dir, table_name)).dtypes
            )
        except AnalysisException as error:
            errors.append(f"{table_name} cannot be read ({error.getCondition()})")
            continue
        errors += [
            f"{table_name}.{column} is {actual_types.get(column, 'missing')}, expected {expected}"
            for column, expected in read_table(spark, input_dir, table_name).dtypes
            if actual_types.get(column) != expected
        ]
    if errors:
        raise InputError("; ".join(errors))
