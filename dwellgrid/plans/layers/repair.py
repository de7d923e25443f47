"""Key repair for signal rows with a missing or invalid ``grid_id``."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellgrid.functions.geometry import Box, Point
from dwellgrid.functions.polygons import bounding_box, from_wkt, is_usable
from dwellgrid.functions.text import normalise_key
from dwellgrid.operators.proximity import join_intersecting_boxes
from dwellgrid.plans.layers.directory import (
    CELL_TILE_SIZE,
    build_cell_directory,
    with_box,
)
from dwellgrid.sources.addresses import Inputs
from dwellgrid.sources.layers import read_layer
from dwellgrid.sources.scratch import materialise

SIGNAL_LAYERS = ("signal_own", "signal_crowd")


def repair_keys(signal: DataFrame, demand: DataFrame) -> DataFrame:
    """Return signal rows whose ``grid_id`` is not in ``demand``, each with its most likely cell."""
    mid = Box.of(F.when(is_usable("rings"), bounding_box("rings"))).midpoint()
    unmatched = materialise(
        signal.join(demand.select("grid_id").distinct(), "grid_id", "left_anti")
        .withColumn("rings", from_wkt("shape"))
        .withColumns({"spelling": normalise_key("grid_id"), "x": mid.x, "y": mid.y})
        .drop("shape", "rings")
    )
    cells = materialise(with_box(build_cell_directory(demand)).select("grid_id", "box"))
    unique_match = F.when(F.count("*") == 1, F.min("grid_id"))
    key_matches = cells.groupBy(normalise_key("grid_id").alias("spelling")).agg(
        unique_match.alias("by_spelling")
    )
    points = unmatched.select("x", "y").dropna().distinct()
    spatial_matches = (
        join_intersecting_boxes(
            points,
            cells,
            Box.around(Point.at("x", "y"), 0),
            Box.of("box"),
            CELL_TILE_SIZE,
        )
        .groupBy("x", "y")
        .agg(unique_match.alias("by_shape"))
    )
    basis = F.when(F.isnotnull("by_spelling"), "spelling").when(
        F.isnotnull("by_shape"), "shape"
    )
    return (
        unmatched.join(key_matches, "spelling", "left")
        .join(spatial_matches, ["x", "y"], "left")
        .select(
            *signal.drop("shape").columns,
            F.coalesce("by_spelling", "by_shape").alias("repaired_grid_id"),
            basis.alias("basis"),
        )
    )


def signal_key_repair(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Propose a grid key for each signal row that the blank-spot job would drop.

    Matches on the key first, ignoring case and padding, then falls back to the cell whose bounding
    box contains the midpoint of the row's ``shape``. The proposed key is null if neither method
    gives exactly one match.
    """
    signal_dfs = [
        read_layer(spark, inputs, layer).select(
            F.lit(layer).alias("layer"), "objectid", "grid_id", "shape"
        )
        for layer in SIGNAL_LAYERS
    ]
    return repair_keys(
        reduce(DataFrame.union, signal_dfs), read_layer(spark, inputs, "demand_grid")
    )
