"""Lossless CSV encoding for layers.

Nested values are serialised as JSON. In strings, line breaks and a few other characters that CSV
readers alter are percent-encoded, so each record is one line and large files can be split
across tasks. Null is written as ``\\N`` to distinguish it from the empty string.
"""

from urllib.parse import quote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Characters that are percent-encoded in strings. "%" must come first to avoid double encoding.
_ESCAPED_CHARS = ("%", "\\", "\r", "\n", "\0", "\ufeff")


def encode_fields(df: DataFrame) -> DataFrame:
    """Encode all columns for writing to CSV."""
    return df.select([_encode_field(field).alias(field.name) for field in df.schema])


def encoded_schema(schema: StructType, header: list[str]) -> StructType:
    """Build the read schema for a CSV header, treating nested and undeclared columns as strings."""
    flat_types = {
        field.name.lower(): field.dataType
        for field in schema
        if not _is_nested_type(field)
    }
    return StructType(
        [
            StructField(name, flat_types.get(name.lower(), StringType()))
            for name in header
        ]
    )


def decode_fields(encoded_df: DataFrame, schema: StructType) -> DataFrame:
    """Decode the columns of ``schema`` from a DataFrame read with ``encoded_schema``."""
    return encoded_df.select(
        [_decode_field(field).alias(field.name) for field in schema]
    )


def _is_nested_type(field: StructField) -> bool:
    return isinstance(field.dataType, (ArrayType, MapType, StructType))


def _encode_field(field: StructField) -> Column:
    value = F.col(field.name)
    if _is_nested_type(field):
        return F.to_json(value)
    if isinstance(field.dataType, StringType):
        for character in _ESCAPED_CHARS:
            value = F.replace(value, F.lit(character), F.lit(quote(character)))
    return value


def _decode_field(field: StructField) -> Column:
    value = F.col(field.name)
    if _is_nested_type(field):
        return F.from_json(value, field.dataType, {"mode": "FAILFAST"})
    if isinstance(field.dataType, StringType):
        for character in reversed(_ESCAPED_CHARS):
            value = F.replace(value, F.lit(quote(character)), F.lit(character))
    return value
