"""Hot key detection and salted joins for skewed data.

Spark splits skewed partitions by compressed size, so it can miss a key whose rows compress well,
and it cannot split a join whose partitioning is shared with an aggregate before or after it.
``salted_join`` uses row counts instead. ``lookup_join`` skips the count for broadcast joins.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlake.functions.columns import order_string_keys_last
from fieldlake.sources.scratch import hadoop_path

HOT_KEY_ROWS_SETTING = "spark.fieldlake.hotKeyRows"
MAX_HOT_KEYS = 10_000
MAX_SALTS = 4_096

_TYPICAL_ROW_BYTES = 256


def get_hot_key_threshold(df: DataFrame) -> int:
    """Return the hot key row threshold, derived by default from the advisory partition size."""
    spark = df.sparkSession
    if configured := spark.conf.get(HOT_KEY_ROWS_SETTING, None):
        return int(configured)
    partition_bytes = _get_bytes_setting(
        spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    )
    return partition_bytes // _TYPICAL_ROW_BYTES + 1


def find_hot_keys(df: DataFrame, keys: Sequence[str], weight: str = "1") -> DataFrame:
    """Return each hot key's hash (``_hot_key``) and row count (``_rows``), weighted by ``weight``.

    The result has two numeric columns and at most ``MAX_HOT_KEYS`` rows, so it is safe to broadcast
    or collect. A key excluded by this limit has under 1/10,000 of all rows and is not split.
    Flagging a key as hot, even through a hash collision, affects only partitioning, never results.
    """
    return (
        df.groupBy(F.xxhash64(*keys).alias("_hot_key"))
        .agg(F.expr(f"sum({weight}) AS _rows"))
        .filter(f"_rows > {get_hot_key_threshold(df)}")
        .orderBy(F.desc("_rows"), "_hot_key")
        .limit(MAX_HOT_KEYS)
    )


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[str],
    how: str = "inner",
    strategy: str | None = None,
    weight: str = "1",
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting the hot keys of ``facts`` to avoid skew.

    Fact rows with a hot key are salted by the hash of ``salt_columns``, and only the lookup rows of
    hot keys are replicated for each salt. ``strategy`` is a join hint, such as ``merge``. If rows
    fan out after the join, ``weight`` is a SQL expression for the maximum output rows per fact.
    """
    salt_count_sql = f"int(least(ceil(_rows / {get_hot_key_threshold(facts)}), {MAX_SALTS})) AS _salts"
    hot_keys = find_hot_keys(facts, keys, weight).selectExpr("_hot_key", salt_count_sql)
    salt_count = F.expr("coalesce(_salts, 1)")
    salted_facts = _mark_hot_keys(facts, keys, hot_keys).withColumn(
        "_salt", F.pmod(F.hash(*salt_columns), salt_count)
    )
    salted_lookup = _mark_hot_keys(lookup, keys, hot_keys).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    salted_lookup = salted_lookup.hint(strategy) if strategy else salted_lookup
    return (
        salted_facts.drop("_salts")
        .join(salted_lookup.drop("_salts"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[str],
    how: str = "inner",
    weight: str = "1",
) -> DataFrame:
    """Join with ``salted_join``, or with a regular join if ``lookup`` is small enough to broadcast.

    Streaming facts also use a regular join because their keys cannot be counted in advance.
    """
    if facts.isStreaming or is_broadcastable(lookup):
        return facts.join(lookup, list(keys), how)
    joined = salted_join(
        facts,
        lookup,
        order_string_keys_last(facts, keys),
        salt_columns,
        how,
        weight=weight,
    )
    return joined.selectExpr(*keys, f"* EXCEPT ({', '.join(keys)})")


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether ``df`` reads files whose total size is within Spark's broadcast threshold."""
    spark, files = df.sparkSession, df.inputFiles()
    limit = _get_bytes_setting(spark, "spark.sql.autoBroadcastJoinThreshold")
    paths = (hadoop_path(spark, unquote(name)) for name in files)
    sizes = (file_system.getFileStatus(path).getLen() for file_system, path in paths)
    return bool(files) and all(total <= limit for total in accumulate(sizes))


def _get_bytes_setting(spark: SparkSession, name: str) -> int:
    """Parse a size setting such as ``64m`` into bytes. Negative (disabled) values return 0."""
    size = spark.conf.get(name)
    java_utils = getattr(spark._jvm, "org.apache.spark.network.util.JavaUtils")
    return 0 if size.startswith("-") else java_utils.byteStringAsBytes(size)


def _mark_hot_keys(
    df: DataFrame, keys: Sequence[str], hot_keys: DataFrame
) -> DataFrame:
    """Add the columns of a ``find_hot_keys`` result, which are null for non-hot keys."""
    join_condition = F.xxhash64(*keys) == F.col("_hot_key")
    return df.join(F.broadcast(hot_keys), join_condition, "left").drop("_hot_key")
