"""Subscriber-hours per grid cell, date and day part."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dwellgrid.functions.dayparts import (
    UTC_OFFSET_HOURS,
    day_part_end_utc,
    day_part_label,
    day_part_start_utc,
    hour_class,
)
from dwellgrid.operators.point_in_polygon import PolygonIndex
from dwellgrid.plans.mobility.locations import load_hourly_locations
from dwellgrid.sources.addresses import Inputs
from dwellgrid.sources.layers import read_layer

COUNT_KEY = ["grid_id", "date", "hour_class"]


def cell_index(spark: SparkSession, inputs: Inputs) -> PolygonIndex:
    """Index the area-of-interest polygons to look up a point's ``objectid`` and ``grid_id``."""
    return PolygonIndex(read_layer(spark, inputs, "aoi_cells"))


def count_presence(matches: DataFrame, weight: str | None = None) -> DataFrame:
    """Count the location-cell matches, or sum their ``weight`` column, as ``sum_device``.

    This counts subscriber-hours, not subscribers: three hours in a cell count three times.
    """
    period_columns = {"date": F.to_date("hour_ts"), "hour_class": hour_class("hour_ts")}
    total = F.count("*") if weight is None else F.sum(weight)
    return (
        matches.withColumns(period_columns)
        .groupBy(*COUNT_KEY)
        .agg(total.alias("sum_device"))
    )


def enrich_counts(
    counts: DataFrame, utc_offset_hours: float = UTC_OFFSET_HOURS
) -> DataFrame:
    """Drop null grid keys and add the day part label, UTC window and rank per cell and date."""
    rank_window = Window.partitionBy("grid_id", "date").orderBy("sum_device")
    return counts.filter(F.isnotnull("grid_id")).select(
        *COUNT_KEY,
        day_part_label("hour_class").alias("datetime_class"),
        day_part_start_utc("date", "hour_class", utc_offset_hours).alias(
            "start_date_time_utc"
        ),
        day_part_end_utc("date", "hour_class", utc_offset_hours).alias(
            "end_date_time_utc"
        ),
        "sum_device",
        F.rank().over(rank_window).alias("relative_value"),
    )


def location_cell_matches(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Spatially join each hourly location to every area-of-interest polygon that covers it.

    A location on a shared edge or in overlapping polygons matches each of them, and one in a gap
    matches none.
    """
    matches = cell_index(spark, inputs).join(
        load_hourly_locations(spark, inputs), "cx", "cy"
    )
    return matches.select(
        "imsi_date", "imsi", "hour_ts", "cx", "cy", "objectid", "grid_id"
    )


def load_presence_counts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return only the key columns and ``sum_device`` of ``subscriber_mobility``."""
    return count_presence(
        location_cell_matches(spark, inputs).filter(F.isnotnull("grid_id"))
    )


def load_cell_device_hours(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return ``device_hours`` per cell: its total ``sum_device`` over all dates and day parts."""
    matches = location_cell_matches(spark, inputs).filter(F.isnotnull("grid_id"))
    return matches.groupBy("grid_id").agg(F.count("*").alias("device_hours"))


def subscriber_mobility(
    spark: SparkSession, inputs: Inputs, utc_offset_hours: float = UTC_OFFSET_HOURS
) -> DataFrame:
    """Report subscriber presence per cell, date and day part.

    ``sum_device`` counts the hourly locations in the cell. ``relative_value`` ranks the day parts
    of each cell and date by ascending count, so the busiest has the highest value.
    """
    return enrich_counts(load_presence_counts(spark, inputs), utc_offset_hours)
