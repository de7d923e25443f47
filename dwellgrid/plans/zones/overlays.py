"""Spatial overlays of study zones and grid cells."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellgrid.functions.polygons import is_usable
from dwellgrid.functions.signal import HOME_OPERATOR
from dwellgrid.operators.overlay import covered_area, find_intersecting_pairs
from dwellgrid.plans.coverage.holes import load_blank_cell_ids
from dwellgrid.plans.layers.directory import get_latest_cell_rows
from dwellgrid.sources.addresses import Inputs
from dwellgrid.sources.layers import read_layer
from dwellgrid.sources.scratch import materialise


def compute_blank_area_share(zones: DataFrame, blank_cells: DataFrame) -> DataFrame:
    """Compute the share of each valid zone's area in blank cells, or null for zero-area zones."""
    polygons = materialise(
        blank_cells.groupBy("rings").agg(F.min("grid_id").alias("cover"))
    )
    areas = covered_area(
        zones.select(F.col("zone_id").alias("subject"), "rings"), polygons
    )
    share = F.least(F.try_divide("covered_area", "area"), F.lit(1.0))
    shares = (
        areas.filter("area > 0").select("subject", share).toDF("zone_id", "blank_share")
    )
    valid_zones = zones.filter(is_usable("rings")).select("zone_id", "zone_kind")
    return valid_zones.join(shares, "zone_id", "left")


def zone_cell_intersections(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the grid polygons that intersect each study zone, including boundary-only contact."""
    zones = read_layer(spark, inputs, "study_zones").select("zone_id", "rings")
    return find_intersecting_pairs(zones, read_layer(spark, inputs, "aoi_cells"))


def zone_blank_area(
    spark: SparkSession, inputs: Inputs, home_operator: str = HOME_OPERATOR
) -> DataFrame:
    """Return the share of each zone's area in blank cells, counting overlapping areas once."""
    zones = read_layer(spark, inputs, "study_zones")
    blank_cell_ids = load_blank_cell_ids(spark, inputs, home_operator)
    demand = read_layer(spark, inputs, "demand_grid").join(
        blank_cell_ids, "grid_id", "left_semi"
    )
    return compute_blank_area_share(zones, get_latest_cell_rows(demand, "rings"))
