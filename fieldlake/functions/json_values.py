"""Strict parsing of untrusted JSON, using variants to distinguish ``5``, ``5.0`` and ``"5"``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldlake.functions.columns import ColumnOrName


def json_object(text: ColumnOrName) -> Column:
    """Parse exactly one UTF-8 JSON object with unique keys as a variant, else return null."""
    # Spark ignores anything after the first value, so parse the text wrapped in both an array and
    # an object. Trailing content can be valid in one wrapper, but never in both.
    array_wrapper = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    object_wrapper = F.try_parse_json(F.concat(F.lit('{"value":'), text, F.lit("}")))
    starts_with_brace = F.ltrim(text, F.lit(" \t\r\n")).startswith("{")
    return F.when(
        starts_with_brace & F.is_valid_utf8(text) & array_wrapper.isNotNull(),
        F.try_variant_get(object_wrapper, "$.value", "variant"),
    )


def json_string(document: ColumnOrName, field: str) -> Column:
    """Extract a top-level field if it is a JSON string, else return null."""
    value = F.try_variant_get(document, f"$.{field}", "variant")
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def json_non_empty_string(document: ColumnOrName, field: str) -> Column:
    """Extract a top-level field if it is a non-empty JSON string, else return null."""
    return F.nullif(json_string(document, field), F.lit(""))


def json_integer(document: ColumnOrName, field: str) -> Column:
    """Extract a top-level 64-bit integer, casting true to 1 and false to 0, else return null."""
    value = F.try_variant_get(document, f"$.{field}", "variant")
    return F.when(
        F.schema_of_variant(value).isin("BIGINT", "BOOLEAN"), value.try_cast("bigint")
    )


def json_id_list(value: ColumnOrName) -> Column:
    """Return the distinct 64-bit integers in a JSON array, or null if the value is not an array."""
    items = F.try_variant_get(value, "$", "array<variant>")
    integers = F.filter(items, lambda item: F.schema_of_variant(item) == "BIGINT")
    return F.array_distinct(integers.cast("array<bigint>"))
