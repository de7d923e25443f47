"""Nearest-cell lookup for locations left unmatched by the spatial join."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellgrid.operators.nearest import find_nearest_outlines
from dwellgrid.operators.point_in_polygon import PolygonIndex
from dwellgrid.plans.mobility.locations import load_hourly_locations
from dwellgrid.sources.addresses import Inputs
from dwellgrid.sources.layers import read_layer
from dwellgrid.sources.scratch import materialise

MAX_DISTANCE_M = 2000.0

# Polygons whose distances differ by no more than this are treated as equidistant.
TIE_TOLERANCE_M = 1e-6


def find_nearest_cells(
    locations: DataFrame, cells: DataFrame, max_distance: float
) -> DataFrame:
    """Return each unmatched location's nearest cell within ``max_distance``, or nulls if none."""
    points = locations.select(
        "imsi", "hour_ts", F.col("cx").alias("x"), F.col("cy").alias("y")
    )
    unmatched = materialise(PolygonIndex(cells).join(points, how="left_anti"))
    cell = F.struct("objectid", "grid_id", F.col("distance").alias("distance_m"))
    nearest = (
        find_nearest_outlines(
            unmatched.select("x", "y").distinct(), cells, max_distance, TIE_TOLERANCE_M
        )
        .groupBy("x", "y")
        .agg(F.min(cell).alias("cell"))
    )
    return unmatched.join(nearest, ["x", "y"], "left").select(
        "imsi", "hour_ts", "cell.*"
    )


def unmatched_location_nearest_cell(
    spark: SparkSession, inputs: Inputs, max_distance: float = MAX_DISTANCE_M
) -> DataFrame:
    """List the hourly locations outside all polygons, with the nearest cell by boundary distance.

    These locations are excluded from all counts. Many short distances indicate sliver gaps
    between cells.
    """
    cells = read_layer(spark, inputs, "aoi_cells")
    return find_nearest_cells(load_hourly_locations(spark, inputs), cells, max_distance)
