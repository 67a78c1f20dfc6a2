"""Entity exports in CSV, JSON Lines or Parquet that round-trip losslessly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructField, StructType

from fieldlake.sources.schemas import SCHEMAS

FILE_FORMATS = ("csv", "json", "parquet")
RAW_TEXT_COLUMN = "raw_text"

_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX"
# A fixed line separator stops the parser from rewriting line breaks inside quoted values.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_OPTIONS = {
    "csv": {**_CSV_DIALECT, "timestampFormat": _TIMESTAMP_FORMAT},
    "json": {"timestampFormat": _TIMESTAMP_FORMAT},
    "parquet": {},
}
# In CSV, an unquoted empty field is null and a quoted one is an empty string. Spark distinguishes
# them only if nullValue is non-empty, so it is set to a Unicode noncharacter.
_READ_OPTIONS = {
    "csv": {
        **_CSV_DIALECT,
        "multiLine": True,
        "enforceSchema": False,
        "nullValue": "\ufdd0",
    },
    "json": {"lineSep": "\n"},
}


def write_export(df: DataFrame, path: str, file_format: str) -> None:
    """Write a new export directory. Text formats encode binary as base64; CSV arrays become JSON."""
    encoded_columns = {
        field.name: _encode(field)
        for field in _get_text_encoded_fields(df.schema, file_format)
    }
    writer = df.withColumns(encoded_columns).write.format(file_format)
    writer.options(**_WRITE_OPTIONS[file_format]).save(path)


def read_entities(
    spark: SparkSession, path: str, entity: str, file_format: str
) -> DataFrame:
    """Read an export using the entity's declared schema.

    The extra ``raw_text`` column holds the text of corrupt records and is null otherwise.
    Multiline CSV files are not splittable, so large exports need many files.
    """
    entity_schema = StructType.fromDDL(SCHEMAS[entity])
    if file_format == "parquet":
        df = spark.read.schema(entity_schema).parquet(path)
        return df.withColumn(RAW_TEXT_COLUMN, F.lit(None).cast("string"))

    decoded_columns = {
        field.name: _decode(field)
        for field in _get_text_encoded_fields(entity_schema, file_format)
    }
    file_schema = StructType()
    for field in entity_schema:
        file_schema.add(
            field.name,
            StringType() if field.name in decoded_columns else field.dataType,
        )
    df = (
        spark.read.schema(file_schema.add(RAW_TEXT_COLUMN, StringType()))
        .format(file_format)
        .options(
            columnNameOfCorruptRecord=RAW_TEXT_COLUMN, **_READ_OPTIONS[file_format]
        )
        .load(path)
    )

    serialize = F.to_json if file_format == "json" else F.to_csv
    record_text = serialize(F.struct(*entity_schema.names), _WRITE_OPTIONS[file_format])
    corrupt_record_exprs = [
        F.when(F.col(name).isNotNull() & decoded_value.isNull(), record_text)
        for name, decoded_value in decoded_columns.items()
    ]
    return df.withColumns(
        {
            **decoded_columns,
            RAW_TEXT_COLUMN: F.coalesce(RAW_TEXT_COLUMN, *corrupt_record_exprs),
        }
    )


def _get_text_encoded_fields(schema: StructType, file_format: str) -> list[StructField]:
    unsupported_types = {
        "csv": (BinaryType, ArrayType),
        "json": (BinaryType,),
        "parquet": (),
    }[file_format]
    return [field for field in schema if isinstance(field.dataType, unsupported_types)]


def _encode(field: StructField) -> Column:
    if isinstance(field.dataType, ArrayType):
        return F.to_json(field.name)
    return F.replace(F.base64(field.name), F.lit("\r\n"))


def _decode(field: StructField) -> Column:
    if isinstance(field.dataType, ArrayType):
        return F.from_json(field.name, field.dataType)
    return F.try_to_binary(field.name, F.lit("base64"))
