"""Builders for small test inputs. All subscribers, locations and measurements are synthetic."""

import math
import random
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dwellgrid.sources.schemas import LAYER_SCHEMAS

MONDAY = datetime(2024, 3, 4)

Ring = list[tuple[float, float]]


def table(schema: str, rows: Iterable[tuple | dict]) -> pa.Table:
    """Build an Arrow table from rows and a DDL schema or layer name. Omitted columns are null."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(LAYER_SCHEMAS.get(schema, schema))
    )
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple | dict]
) -> DataFrame:
    """Build a DataFrame from rows and a DDL schema or layer name."""
    return spark.createDataFrame(table(schema, rows), LAYER_SCHEMAS.get(schema, schema))


def save_layers(folder: Path, **layers: Iterable[tuple | dict]) -> str:
    """Write every input layer to a folder as Parquet. Unspecified layers are written empty."""
    for name in LAYER_SCHEMAS:
        pq.write_table(table(name, layers.get(name, [])), folder / f"{name}.parquet")
    return str(folder)


def make_ping(
    imsi: str, time: datetime, x: float, y: float, received: datetime | None = None
) -> tuple:
    """Build a well-formed ping row. The arrival time defaults to the ping time."""
    return imsi, f"{time:%Y-%m-%d %H:%M:%S}", x, y, received or time


def make_rectangle(
    x: float, y: float, width: float, height: float | None = None
) -> Ring:
    """Build a closed, axis-aligned ring from its lower left corner. Height defaults to width."""
    top = y + (width if height is None else height)
    return [(x, y), (x + width, y), (x + width, top), (x, top), (x, y)]


def make_concave_ring(
    rng: random.Random, x: float, y: float, radius: float, n_vertices: int
) -> Ring:
    """Build a random unclosed, concave ring around a point, with integer coordinates."""
    ring = []
    for i in range(n_vertices):
        angle = math.tau * i / n_vertices
        distance = radius * rng.uniform(0.4, 1)
        ring.append(
            (
                round(x + distance * math.cos(angle)),
                round(y + distance * math.sin(angle)),
            )
        )
    return ring
