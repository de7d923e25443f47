"""Deduplicated grid cell directory and cell adjacency."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellgrid.functions.columns import ColumnOrName
from dwellgrid.functions.geometry import Box
from dwellgrid.functions.polygons import bounding_box, is_usable
from dwellgrid.operators.proximity import join_intersecting_boxes
from dwellgrid.sources.addresses import Inputs
from dwellgrid.sources.layers import read_layer
from dwellgrid.sources.schemas import ADMIN_AREA_COLUMNS
from dwellgrid.sources.scratch import materialise

MIDPOINT = ("mid_x", "mid_y")
BOX_COLUMNS = ("min_x", "min_y", "max_x", "max_y")

# A few cells wide, so most cells fall into one tile and have only a few dozen join candidates.
CELL_TILE_SIZE = 4000.0


def get_latest_cell_rows(demand: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Per ``grid_id``, select ``columns`` from the highest-objectid row with a valid polygon."""
    valid_rows = demand.filter(F.isnotnull("grid_id") & is_usable("rings"))
    latest = F.max_by(F.struct(*columns), "objectid").alias("latest")
    return valid_rows.groupBy("grid_id").agg(latest).select("grid_id", "latest.*")


def build_cell_directory(demand: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each cell's admin area names, ``extra_columns``, bounding box and midpoint."""
    attributes = ["objectid", *ADMIN_AREA_COLUMNS, *extra_columns]
    cells = get_latest_cell_rows(
        demand, *attributes, bounding_box("rings").alias("box")
    )
    mid = Box.of("box").midpoint()
    return cells.select(
        "grid_id", *attributes, "box.*", mid.x.alias("mid_x"), mid.y.alias("mid_y")
    )


def with_box(cells: DataFrame) -> DataFrame:
    """Replace the directory's four bounding box columns with a single ``box`` struct."""
    return cells.withColumn("box", F.struct(*BOX_COLUMNS)).drop(*BOX_COLUMNS)


def join_touching_boxes(df: DataFrame) -> DataFrame:
    """Self-join on touching or overlapping ``box`` values, adding the matched row as ``other``.

    Each row also matches itself. Scans ``df`` multiple times.
    """
    others = df.select(F.struct("*").alias("other"))
    return join_intersecting_boxes(
        df, others, Box.of("box"), Box.of("other.box"), CELL_TILE_SIZE
    )


def pair_neighbours(cells: DataFrame) -> DataFrame:
    """Return each pair of distinct cells whose bounding boxes touch, in both directions."""
    pairs = join_touching_boxes(materialise(with_box(cells).select("grid_id", "box")))
    left, right = Box.of("box"), Box.of("other.box")
    is_zero_width = F.greatest(left.min_x, right.min_x) == F.least(
        left.max_x, right.max_x
    )
    is_zero_height = F.greatest(left.min_y, right.min_y) == F.least(
        left.max_y, right.max_y
    )
    return pairs.filter("grid_id != other.grid_id").select(
        "grid_id",
        F.col("other.grid_id").alias("neighbour_id"),
        left.midpoint().distance(right.midpoint()).alias("distance_m"),
        (is_zero_width & is_zero_height).alias("corner_only"),
    )


def cell_directory(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return one row per grid cell with its admin area names, bounding box and midpoint.

    The demand layer has duplicate cells, so reports join this instead to avoid double counting.
    """
    return build_cell_directory(read_layer(spark, inputs, "demand_grid"))


def cell_neighbours(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """List each cell's neighbours by bounding box, including those that touch only at a corner."""
    return pair_neighbours(cell_directory(spark, inputs))
