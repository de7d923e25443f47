"""Square tiles for turning spatial joins into equi-joins.

A tile is keyed by ``level``, ``tile_x`` and ``tile_y``. Level 0 uses the caller's tile size, and
each subsequent level is 16 times coarser. A shape uses the finest level at which it is at most
128 tiles wide, which bounds the number of exploded rows even if it has a distant outlier vertex.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellgrid.functions.columns import ColumnOrName, as_column
from dwellgrid.functions.geometry import Box
from dwellgrid.functions.numbers import clamp
from dwellgrid.operators.totals import with_global_aggregates

TILE_KEY = ["tile_x", "tile_y"]
LEVEL_PAIR = ["left_level", "right_level"]

_LEVEL_FACTOR = 16.0
_MAX_TILES_WIDE = 128
_MAX_TILE_INDEX = 2.0**60


def tile_of(coordinate: ColumnOrName, size: Column | float) -> Column:
    """Return a coordinate's tile index, clamped so that adding small offsets cannot overflow."""
    return F.floor(
        clamp(as_column(coordinate) / size, -_MAX_TILE_INDEX, _MAX_TILE_INDEX)
    )


def tile_range(low: ColumnOrName, high: ColumnOrName, size: Column | float) -> Column:
    """Return the tile indices that cover the coordinates from ``low`` to ``high``, inclusive."""
    return F.sequence(tile_of(low, size), tile_of(high, size))


def level_of(box: Box, tile_size: float) -> Column:
    """Return the tiling level for a bounding box."""
    max_extent = tile_size * _MAX_TILES_WIDE
    width = box.max_x / max_extent - box.min_x / max_extent
    height = box.max_y / max_extent - box.min_y / max_extent
    return F.ceil(F.log(_LEVEL_FACTOR, F.greatest(width, height, F.lit(1.0)))).cast(
        "int"
    )


def tile_size_at(level: ColumnOrName, tile_size: float) -> Column:
    """Return the tile width at the given level."""
    return F.pow(F.lit(_LEVEL_FACTOR), level) * tile_size


def with_tile(points: DataFrame, x: str, y: str, size: float) -> DataFrame:
    """Add the ``tile_x`` and ``tile_y`` of the tile that contains each point."""
    return points.withColumns({"tile_x": tile_of(x, size), "tile_y": tile_of(y, size)})


def explode_box(shapes: DataFrame, box: Box, size: Column | float) -> DataFrame:
    """Explode each shape into one row per ``tile_x``, ``tile_y`` that its box intersects."""
    with_tile_x = shapes.withColumn(
        "tile_x", F.explode(tile_range(box.min_x, box.max_x, size))
    )
    return with_tile_x.withColumn(
        "tile_y", F.explode(tile_range(box.min_y, box.max_y, size))
    )


def pair_levels(left: DataFrame, right: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Prepare two DataFrames with a ``level`` column for a join on ``LEVEL_PAIR``.

    Each row is replicated for every level on the other side, usually just one. Any two rows then
    match on exactly one level pair, and ``level`` is set to the coarser of the two.
    """

    def explode_levels(
        df: DataFrame, other_df: DataFrame, level_col: str, other_level_col: str
    ) -> DataFrame:
        return (
            with_global_aggregates(df, other_df, F.collect_set("level").alias("levels"))
            .withColumnRenamed("level", level_col)
            .withColumn(other_level_col, F.explode("levels"))
            .withColumn("level", F.greatest(level_col, other_level_col))
            .drop("levels")
        )

    return explode_levels(left, right, *LEVEL_PAIR), explode_levels(
        right, left, *reversed(LEVEL_PAIR)
    )
