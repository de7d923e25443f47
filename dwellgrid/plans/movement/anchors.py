"""Home and work cell detection, and the commuter origin-destination matrix."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dwellgrid.functions.clock import is_weekend
from dwellgrid.functions.columns import ColumnOrName
from dwellgrid.functions.geometry import Point
from dwellgrid.operators.places import DISTRICT_NAMES
from dwellgrid.plans.layers.directory import MIDPOINT, cell_directory
from dwellgrid.plans.movement.track import hourly_cell_track
from dwellgrid.sources.addresses import Inputs


def is_home_hour() -> Column:
    """Return whether a track row falls in the night or late evening of any day."""
    return F.col("hour_class").isin("Home_1", "Home_2")


def is_work_hour() -> Column:
    """Return whether a track row falls in the working hours of a weekday."""
    return (F.col("hour_class") == "Working") & ~is_weekend("hour_ts")


def value_at_top_cell(value: ColumnOrName, hours_col: str) -> Column:
    """Aggregate to the ``value`` of the cell with the highest ``hours_col``.

    Ties are broken by the smallest ``grid_id``. Returns null if no cell has any hours.
    """
    return F.min_by(
        value, F.when(F.col(hours_col) > 0, F.struct(F.negative(hours_col), "grid_id"))
    )


def count_hours_per_cell(track: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate home, work and total hours, plus ``extra_aggs``, per subscriber and cell."""
    return track.groupBy("imsi", "grid_id").agg(
        F.count_if(is_home_hour()).alias("home_hours"),
        F.count_if(is_work_hour()).alias("work_hours"),
        F.count("*").alias("total_hours"),
        *extra_aggs,
    )


def find_anchors(track: DataFrame) -> DataFrame:
    """Find each subscriber's most frequent cell in home hours and in weekday working hours."""
    cell_hours = count_hours_per_cell(track)
    return cell_hours.groupBy("imsi").agg(
        value_at_top_cell("grid_id", "home_hours").alias("home_grid_id"),
        F.max("home_hours").alias("home_hours"),
        value_at_top_cell("grid_id", "work_hours").alias("work_grid_id"),
        F.max("work_hours").alias("work_hours"),
        F.sum("total_hours").alias("total_hours"),
    )


def count_commuters(anchors: DataFrame, cells: DataFrame) -> DataFrame:
    """Compute the commuter count, mean distance and share per home and work district."""
    endpoints = ("home", "work")
    cell_lookup = cells.select("grid_id", F.struct(*DISTRICT_NAMES), *MIDPOINT)
    commuters = anchors.filter("home_grid_id != work_grid_id")
    commutes = commuters.groupBy("home_grid_id", "work_grid_id").count()
    for end in endpoints:
        join_key = f"{end}_grid_id"
        commutes = commutes.join(
            cell_lookup.toDF(join_key, end, f"{end}_x", f"{end}_y"), join_key
        )
    distance = Point.at("home_x", "home_y").distance(Point.at("work_x", "work_y"))
    od_matrix = commutes.groupBy(*endpoints).agg(
        F.sum("count").alias("n_commuters"),
        (F.sum(F.col("count") * distance) / F.sum("count")).alias("mean_distance_m"),
    )
    home_total = F.sum("n_commuters").over(Window.partitionBy("home"))
    return od_matrix.select(
        *(
            F.col(f"{end}.{name}").alias(f"{end}_{name}")
            for end in endpoints
            for name in DISTRICT_NAMES
        ),
        "n_commuters",
        "mean_distance_m",
        (F.col("n_commuters") / home_total).alias("share_of_home"),
    )


def home_work_cells(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Infer each subscriber's most likely home and work cells.

    Home is where they spend most nights, work where they spend most working hours from Monday to
    Friday. The hour counts show how many observations support each result.
    """
    return find_anchors(hourly_cell_track(spark, inputs))


def commuter_matrix(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Build the district-level origin-destination matrix of commuter counts and distances.

    A commuter is a subscriber whose home and work cells differ, even within the same district.
    """
    cells = cell_directory(spark, inputs)
    return count_commuters(home_work_cells(spark, inputs), cells)
