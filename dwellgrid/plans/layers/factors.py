"""Demand model factors derived from a base map."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellgrid.functions.geometry import Box
from dwellgrid.functions.numbers import is_finite, zero_below
from dwellgrid.functions.polygons import bounding_box, is_usable
from dwellgrid.operators.nearest import distance_to_edge_chunks
from dwellgrid.operators.point_in_polygon import PolygonIndex
from dwellgrid.operators.proximity import split_into_edge_chunks, chunk_polygon_outlines
from dwellgrid.operators.totals import min_max_normalise
from dwellgrid.plans.layers.directory import get_latest_cell_rows
from dwellgrid.plans.roads.network import is_valid_road, road_outlines
from dwellgrid.sources.addresses import Inputs
from dwellgrid.sources.layers import read_layer
from dwellgrid.sources.schemas import DEMAND_FIELDS
from dwellgrid.sources.scratch import materialise
from dwellgrid.sources.store import Table, TableStore

log = logging.getLogger(__name__)

DERIVED_DEMAND = Table("demand_grid", DEMAND_FIELDS)

# Map each raw metric column to its normalised factor column.
POI_FACTOR = {"n_poi": "norm_poi_minmaxdefault"}
PROXIMITY_FACTORS = {
    "dist_road_m": "norm_distroad_invminmax",
    "dist_builtup_m": "norm_distbuiltup_invminmax",
}
MIN_DISTANCE_M = 0.001
# Most cells have a road and built-up land within this distance. It only affects performance.
TYPICAL_DISTANCE_M = 2500.0


def count_places(cells: DataFrame, places: DataFrame) -> DataFrame:
    """Return ``n_poi`` and the most frequent category for each cell with points of interest."""
    valid_pois = places.filter(_has_position()).select("category", "x", "y")
    matches = PolygonIndex(cells.select("grid_id", "rings")).join(valid_pois)
    category = F.col("category")
    sort_key = F.when(category.isNotNull(), F.struct(F.negative("count"), category))
    by_cell = matches.groupBy("grid_id", "category").count().groupBy("grid_id")
    return by_cell.agg(
        F.sum("count").alias("n_poi"),
        F.min(sort_key)["category"].alias("poi_domcategory"),
    )


def derive_factors(
    cells: DataFrame, places: DataFrame, roads: DataFrame, built_up: DataFrame
) -> DataFrame:
    """Compute the raw metrics and normalised demand factors for each cell.

    ``cells`` must have ``grid_id`` and ``rings`` columns and is scanned multiple times.
    """
    mid = Box.of(bounding_box("rings")).midpoint()
    midpoints = materialise(cells.select("grid_id", mid.x.alias("x"), mid.y.alias("y")))
    distinct_points = midpoints.select("x", "y").distinct()
    outside = PolygonIndex(built_up).join(distinct_points, how="left_anti")
    road_chunks = split_into_edge_chunks(road_outlines(roads))
    to_road = distance_to_edge_chunks(distinct_points, road_chunks, TYPICAL_DISTANCE_M)
    to_area = distance_to_edge_chunks(
        outside, chunk_polygon_outlines(built_up), TYPICAL_DISTANCE_M
    )
    to_area = to_area.toDF("x", "y", "to_area").withColumn("is_outside", F.lit(True))
    area_distance = F.when(F.col("is_outside"), F.col("to_area")).otherwise(0.0)
    metrics = materialise(
        midpoints.join(to_road.toDF("x", "y", "to_road"), ["x", "y"])
        .join(to_area, ["x", "y"], "left")
        .join(count_places(cells, places), "grid_id", "left")
        .select(
            "grid_id",
            F.zeroifnull("n_poi").alias("n_poi"),
            "poi_domcategory",
            zero_below("to_road", MIN_DISTANCE_M).alias("dist_road_m"),
            zero_below(area_distance, MIN_DISTANCE_M).alias("dist_builtup_m"),
        )
    )
    scaled = min_max_normalise(metrics, POI_FACTOR | PROXIMITY_FACTORS)
    return scaled.withColumns(
        {name: 1 - F.col(name) for name in PROXIMITY_FACTORS.values()}
    )


def demand_factors(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Compute each cell's demand factors from points of interest, roads and built-up land.

    The factors are the cell's POI count and its midpoint's proximity to a road and to built-up
    land, min-max normalised to [0, 1] across all cells. The saved table is a demand layer with
    these factors, which other jobs read at the address ``saved:<output_dir>``. A rerun replaces it.
    """
    validity_checks = {
        "points_of_interest": _has_position(),
        "roads": is_valid_road(),
        "built_up_areas": is_usable("rings"),
    }
    base_map = {name: read_layer(spark, inputs, name) for name in validity_checks}
    demand = read_layer(spark, inputs, "demand_grid")
    cells = materialise(get_latest_cell_rows(demand, *demand.drop("grid_id").columns))
    factors = derive_factors(cells, *base_map.values())
    with TableStore(spark, output_dir).update() as txn:
        txn.replace(
            DERIVED_DEMAND, cells.drop(*factors.columns[1:]).join(factors, "grid_id")
        )
        invalid_counts = {
            name: base_map[name].filter(~check).count()
            for name, check in validity_checks.items()
        }
        txn.facts["unusable_rows"] = invalid_counts
    log.info("left out as unusable: %s", invalid_counts)
    return factors


def _has_position() -> Column:
    return is_finite("x") & is_finite("y")
