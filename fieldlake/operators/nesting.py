"""Nest child records as an array column on their parent, the format that apps consume."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def nest_related(
    parents: DataFrame,
    children: DataFrame,
    join_key: Sequence[str],
    output_column: str,
    fields: Sequence[str],
) -> DataFrame:
    """Add ``output_column`` to each parent: an array of child ``fields``, sorted by those fields.

    Parents without children get an empty array. Each array must fit in one row, so use this for
    small relations such as sites per employee or visits per attendance, not for entire logs.
    """
    child_arrays = children.groupBy(*join_key).agg(
        F.sort_array(F.collect_list(F.struct(*fields))).alias(output_column)
    )
    empty_array = F.array().cast(child_arrays.schema[output_column].dataType)
    return parents.join(child_arrays, list(join_key), "left").withColumn(
        output_column, F.coalesce(output_column, empty_array)
    )
