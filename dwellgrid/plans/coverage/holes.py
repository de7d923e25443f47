"""Spatial analysis of blank cells, where any source rates the home network in the weakest class."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellgrid.functions.signal import (
    HOME_OPERATOR,
    STRONG_CLASSES,
    has_signal_class,
    is_weakest_class,
)
from dwellgrid.operators.components import connected_components, add_group_stats
from dwellgrid.operators.nearest import find_nearest_target
from dwellgrid.plans.coverage.job import load_unified_signal
from dwellgrid.plans.layers.directory import (
    MIDPOINT,
    cell_directory,
    join_touching_boxes,
    with_box,
)
from dwellgrid.sources.addresses import Inputs
from dwellgrid.sources.scratch import materialise

# Most blank cells have good coverage within this distance. Affects performance only.
TYPICAL_GAP_M = 5000.0


def classify_cell_coverage(coverage: DataFrame, home_operator: str) -> DataFrame:
    """Compute ``is_blank`` and ``is_well_covered`` for each cell with home network data."""
    is_blank = F.count_if(is_weakest_class()) > 0
    is_strong = F.count_if(has_signal_class(STRONG_CLASSES)) > 0
    home_coverage = coverage.filter(
        F.isnotnull("grid_id") & (F.col("operator") == home_operator)
    )
    return home_coverage.groupBy("grid_id").agg(
        is_blank.alias("is_blank"), (is_strong & ~is_blank).alias("is_well_covered")
    )


def load_classified_cells(
    spark: SparkSession, inputs: Inputs, home_operator: str
) -> DataFrame:
    """Load both signal layers and apply ``classify_cell_coverage``."""
    return classify_cell_coverage(
        load_unified_signal(spark, inputs, home_operator), home_operator
    )


def load_blank_cell_ids(
    spark: SparkSession, inputs: Inputs, home_operator: str
) -> DataFrame:
    """Return the ``grid_id`` of each blank cell."""
    return (
        load_classified_cells(spark, inputs, home_operator)
        .filter("is_blank")
        .select("grid_id")
    )


def label_contiguous_regions(cells: DataFrame) -> DataFrame:
    """Label directory cells with the ID and size of their contiguous region.

    The graph is built on distinct bounding boxes to avoid pairing cells that share a box.
    """
    cells = materialise(with_box(cells).select("grid_id", "box"))
    edges = join_touching_boxes(cells.select("box").distinct()).select(
        "box", "other.box"
    )
    components = connected_components(edges.toDF("src", "dst").filter("src <= dst"))
    members = cells.toDF("node", "box").join(components.toDF("box", "component"), "box")
    regions = add_group_stats(members, "component").select(
        "node", "least_node", "n_nodes"
    )
    return regions.toDF("grid_id", "region_id", "region_cells")


def find_nearest_coverage(cells: DataFrame, coverage_flags: DataFrame) -> DataFrame:
    """Find the nearest well-covered cell for each blank directory cell, by midpoint distance."""
    columns = ["grid_id", *MIDPOINT]
    classified_cells = materialise(
        cells.select(columns).join(coverage_flags, "grid_id")
    )
    nearest = find_nearest_target(
        classified_cells.filter("is_blank").select(columns).toDF("origin", "x", "y"),
        classified_cells.filter("is_well_covered")
        .select(columns)
        .toDF("target", "x", "y"),
        TYPICAL_GAP_M,
    )
    return nearest.toDF("grid_id", "covered_grid_id", "distance_m")


def blank_spot_regions(
    spark: SparkSession, inputs: Inputs, home_operator: str = HOME_OPERATOR
) -> DataFrame:
    """Group blank cells into regions to distinguish large coverage holes from isolated cells.

    Each region is a connected component of adjacent blank cells, identified by its smallest
    ``grid_id``.
    """
    blank_cells = load_blank_cell_ids(spark, inputs, home_operator)
    return label_contiguous_regions(
        cell_directory(spark, inputs).join(blank_cells, "grid_id")
    )


def nearest_covered_cell(
    spark: SparkSession, inputs: Inputs, home_operator: str = HOME_OPERATOR
) -> DataFrame:
    """Compute the midpoint distance from each blank cell to the nearest well-covered cell.

    A short distance suggests adjusting an existing site; a long one suggests building a new site.
    """
    coverage_flags = load_classified_cells(spark, inputs, home_operator)
    return find_nearest_coverage(cell_directory(spark, inputs), coverage_flags)
