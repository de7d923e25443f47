"""Readers and writers for named layers in open file formats.

The layer ``pings`` in a folder resolves to the file or subfolder ``pings.parquet``, ``pings.orc``,
``pings.json`` or ``pings.csv``, unless it has an explicit address.
"""

from collections.abc import Iterable, Mapping
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructField, StructType

from dwellgrid.sources.addresses import (
    CATALOG_TABLE,
    SAVED_RESULT,
    Address,
    Inputs,
    resolve_address,
)
from dwellgrid.sources.csv_fields import (
    CSV_OPTIONS,
    decode_fields,
    encode_fields,
    encoded_schema,
)
from dwellgrid.sources.files import HadoopFolder
from dwellgrid.sources.schemas import LAYER_SCHEMAS
from dwellgrid.sources.store import Table, TableStore

_TEXT_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "mode": "FAILFAST",
}

# Supported formats and their read/write options.
FORMATS = {
    "parquet": {},
    "orc": {},
    "json": {**_TEXT_OPTIONS, "ignoreNullFields": False},
    "csv": {**_TEXT_OPTIONS, **CSV_OPTIONS, "enforceSchema": False},
}


class MissingColumnsError(ValueError):
    """Raised when a layer is missing columns declared in its schema."""


def read_layer(
    spark: SparkSession, inputs: Inputs, name: str, schema: str | None = None
) -> DataFrame:
    """Read a layer with its declared schema, or with ``schema`` if given.

    Spark would fill a missing column with nulls, producing a plausible but empty result.
    This raises ``MissingColumnsError`` instead. Column names may differ in case and order, and
    extra columns are ignored.
    """
    return _load_layer(
        spark, spark.read, resolve_address(spark, inputs, name), name, schema
    )


def stream_layer(
    spark: SparkSession, inputs: Inputs, name: str, **options: object
) -> DataFrame:
    """Read a layer's existing and future rows as a stream, passing ``options`` to the source."""
    address = resolve_address(spark, inputs, name)
    if address.kind == SAVED_RESULT:
        raise ValueError(
            f"layer {name} is a saved result, which cannot be read as a stream"
        )
    return _load_layer(spark, spark.readStream.options(**options), address, name)


def write_layer(
    df: DataFrame,
    folder: str,
    name: str,
    file_format: str = "parquet",
    append: bool = False,
) -> str:
    """Write a layer that round-trips losslessly through ``read_layer`` and return its path.

    An existing layer is never overwritten: the call fails unless ``append`` is set.
    """
    path = f"{folder}/{name}.{file_format}"
    output_df = encode_fields(df) if file_format == "csv" else df
    writer = output_df.write.format(file_format).options(**FORMATS[file_format])
    writer.mode("append" if append else "errorifexists").save(path)
    return path


def publish_layers(
    layers: Mapping[str, DataFrame], folder: str, file_format: str = "parquet"
) -> dict[str, str]:
    """Publish named layers as plain folders that any tool can read, replacing previous versions.

    All layers are staged first and then renamed into place, so a layer's folder never contains
    partial or stale files. Previous versions are archived under ``_superseded``. Returns the
    path of each layer.
    """
    run_id = uuid4().hex
    for name, df in layers.items():
        write_layer(df, f"{folder}/_drafts/{run_id}", name, file_format)
    for name, df in layers.items():
        output_folder = HadoopFolder(df.sparkSession, folder)
        entry = f"{name}.{file_format}"
        if output_folder.has(entry):
            output_folder.rename(entry, f"_superseded/{run_id}/{entry}")
        output_folder.rename(f"_drafts/{run_id}/{entry}", entry)
    return {name: f"{folder}/{name}.{file_format}" for name in layers}


def _load_layer(
    spark: SparkSession,
    reader: DataFrameReader | DataStreamReader,
    address: Address,
    name: str,
    schema: str | None = None,
) -> DataFrame:
    kind, path = address
    schema = schema or LAYER_SCHEMAS[name]
    declared_schema = StructType.fromDDL(schema)
    if kind == SAVED_RESULT:
        snapshot = TableStore(spark, path).current()
        table = Table(name, schema)
        if not snapshot.has(table):
            raise FileNotFoundError(f"no saved table {name} in {path}")
        return snapshot.read(table)

    if kind == CATALOG_TABLE:
        source_columns = spark.table(path).columns
    elif kind == "json":
        source_columns = _find_json_keys(spark, path, declared_schema)
    else:
        source_columns = spark.read.load(path, kind, **FORMATS[kind]).columns
    if missing := _find_missing_columns(declared_schema, source_columns):
        raise MissingColumnsError(f"layer {name} at {path} lacks {', '.join(missing)}")
    if kind == CATALOG_TABLE:
        return reader.table(path).to(declared_schema)

    reader = reader.format(kind).options(**FORMATS[kind])
    if isinstance(reader, DataStreamReader) and HadoopFolder(spark, path).file_stamp():
        # Streaming file sources accept only folders and globs, so match the one file with a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    if kind == "csv":
        return decode_fields(
            reader.schema(encoded_schema(declared_schema, source_columns)).load(path),
            declared_schema,
        )
    if kind == "json":
        return (
            reader.schema(_match_column_case(declared_schema, source_columns))
            .load(path)
            .toDF(*declared_schema.names)
        )
    return reader.schema(declared_schema).load(path)


def _find_missing_columns(
    schema: StructType, source_columns: Iterable[str]
) -> list[str]:
    lowercase_names = {name.lower() for name in source_columns}
    return [name for name in schema.names if name.lower() not in lowercase_names]


def _match_column_case(schema: StructType, source_columns: Iterable[str]) -> StructType:
    """Return the schema with the file's casing, since Spark matches JSON keys case-sensitively."""
    source_names = {name.lower(): name for name in source_columns}
    return StructType(
        [StructField(source_names[f.name.lower()], f.dataType) for f in schema]
    )


def _find_json_keys(spark: SparkSession, path: str, schema: StructType) -> list[str]:
    """Find which schema fields occur as JSON keys.

    Writers may omit nulls, so all records are scanned if the first one is missing a field.
    """
    keys_df = (
        spark.read.text(path).select(F.json_object_keys("value").alias("keys")).dropna()
    )
    first_row = keys_df.first()
    if first_row is None:
        return schema.names
    if not _find_missing_columns(schema, first_row["keys"]):
        return first_row["keys"]
    is_declared = F.lower("name").isin([name.lower() for name in schema.names])
    declared_keys_df = keys_df.select(F.explode("keys").alias("name")).filter(
        is_declared
    )
    return [row["name"] for row in declared_keys_df.distinct().collect()]
