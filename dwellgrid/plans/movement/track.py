"""The hourly cell track, the base dataset for all movement reports.

It has at most 24 rows per subscriber per day, regardless of ping volume, so windows partitioned by
subscriber are safe from skew.
"""

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from dwellgrid.functions.clock import hour_index, hours_interval
from dwellgrid.functions.dayparts import hour_class
from dwellgrid.operators.point_in_polygon import PolygonIndex
from dwellgrid.plans.mobility.counts import cell_index
from dwellgrid.plans.mobility.locations import load_hourly_locations
from dwellgrid.sources.addresses import Inputs


def track_order_window(*partition_cols: str) -> WindowSpec:
    """Return a window partitioned by subscriber and ``partition_cols``, ordered by hour."""
    return Window.partitionBy("imsi", *partition_cols).orderBy("hour_ts")


def deduplicate_cell_matches(matches: DataFrame) -> DataFrame:
    """Keep one row per subscriber-hour with the smallest matched ``grid_id``, null if unmatched.

    The result is partitioned by ``imsi``, so per-subscriber operations need no further shuffle.
    """
    return (
        matches.repartition("imsi")
        .groupBy("imsi", "hour_ts")
        .agg(
            F.array_min(F.collect_set("grid_id")).alias("grid_id"),
            F.size(F.collect_set("grid_id")).alias("n_cells"),
            F.min("cx").alias("cx"),
            F.min("cy").alias("cy"),
        )
        .withColumn("hour_class", hour_class("hour_ts"))
    )


def build_cell_track(locations: DataFrame, cells: PolygonIndex) -> DataFrame:
    """Build the track from the hourly locations that fall in a cell with a non-null ``grid_id``."""
    return deduplicate_cell_matches(
        cells.join(locations, "cx", "cy").filter(F.isnotnull("grid_id"))
    )


def with_next_cell(track: DataFrame) -> DataFrame:
    """Add ``next_grid_id``, the cell exactly one hour later; null if that hour is missing."""
    window = track_order_window()
    is_consecutive = F.lead("hour_ts").over(window) == F.col(
        "hour_ts"
    ) + hours_interval(1)
    return track.withColumn(
        "next_grid_id", F.when(is_consecutive, F.lead("grid_id").over(window))
    )


def with_run_id(track: DataFrame, column: str) -> DataFrame:
    """Add ``run``, a gaps-and-islands ID for a subscriber's consecutive hours of equal ``column``."""
    row_number = F.row_number().over(track_order_window(column))
    return track.withColumn("run", hour_index("hour_ts") - row_number)


def hourly_cell_track(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Assign each subscriber to exactly one cell for each hour in which they were located.

    ``n_cells`` is greater than 1 when the location is on a cell border or in overlapping cells.
    """
    cells = cell_index(spark, inputs)
    return build_cell_track(load_hourly_locations(spark, inputs), cells)
