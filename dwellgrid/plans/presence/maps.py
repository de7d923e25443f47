"""Presence map layers that are independent of the grid."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellgrid.functions.dayparts import hour_class
from dwellgrid.functions.geometry import Box, Point
from dwellgrid.operators.tiles import explode_box
from dwellgrid.plans.mobility.locations import load_hourly_locations
from dwellgrid.sources.addresses import Inputs

SQUARE_SIZES_M = (250, 1000, 4000, 16000)
MIN_SUBSCRIBERS = 3
NODE_SPACING_M = 250.0
KERNEL_RADIUS_M = 750.0


def bin_locations(
    locations: DataFrame, sizes: Sequence[int], min_subscribers: int
) -> DataFrame:
    """Count locations per day part in square bins of each size.

    Bins with fewer than ``min_subscribers`` are suppressed to prevent re-identification.
    """
    size = F.col("size_m")
    return (
        locations.withColumn("hour_class", hour_class("hour_ts"))
        .withColumn("size_m", F.explode(F.lit(list(sizes))))
        .withColumns(
            {"bin_x": F.floor(F.col("cx") / size), "bin_y": F.floor(F.col("cy") / size)}
        )
        .groupBy("size_m", "bin_x", "bin_y", "hour_class")
        .agg(
            F.count("*").alias("device_hours"),
            F.count_distinct("imsi").alias("n_subscribers"),
        )
        .filter(F.col("n_subscribers") >= min_subscribers)
    )


def smooth_locations(locations: DataFrame, spacing: float, radius: float) -> DataFrame:
    """Estimate quartic kernel density on a lattice, in subscriber-hours per square kilometre.

    Each location contributes to nearby nodes, with partial aggregation before the shuffle.
    """
    centre = Point.at("cx", "cy")
    node = Point(F.col("node_x") * spacing, F.col("node_y") * spacing)
    squared_distance = centre.squared_distance(node)
    kernel_term = 1 - squared_distance / radius**2
    density = 3 / (math.pi * (radius / 1000) ** 2) * F.sum(kernel_term * kernel_term)
    return (
        explode_box(locations, Box.around(centre, radius), spacing)
        .withColumnsRenamed({"tile_x": "node_x", "tile_y": "node_y"})
        .filter(squared_distance < radius**2)
        .groupBy("node_x", "node_y")
        .agg(F.count("*").alias("n_locations"), density.alias("density"))
    )


def location_heat_pyramid(
    spark: SparkSession, inputs: Inputs, min_subscribers: int = MIN_SUBSCRIBERS
) -> DataFrame:
    """Build a multi-resolution presence heat map, with square bins from 250 m to 16 km wide.

    Bins with fewer than ``min_subscribers`` are suppressed, but still count towards larger bins.
    """
    return bin_locations(
        load_hourly_locations(spark, inputs), SQUARE_SIZES_M, min_subscribers
    )


def location_kernel_density(
    spark: SparkSession,
    inputs: Inputs,
    spacing: float = NODE_SPACING_M,
    radius: float = KERNEL_RADIUS_M,
) -> DataFrame:
    """Estimate presence kernel density on a lattice with a node every ``spacing`` metres."""
    return smooth_locations(load_hourly_locations(spark, inputs), spacing, radius)
