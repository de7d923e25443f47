"""Visits to points of interest (POIs)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellgrid.functions.numbers import is_finite
from dwellgrid.operators.snapping import snap_to_places
from dwellgrid.plans.movement.anchors import find_anchors
from dwellgrid.plans.movement.stays import find_stays
from dwellgrid.plans.movement.track import hourly_cell_track
from dwellgrid.sources.addresses import Inputs
from dwellgrid.sources.layers import read_layer
from dwellgrid.sources.scratch import materialise

MAX_POI_DISTANCE_M = 200.0


def count_visits(stays: DataFrame, pois: DataFrame, max_distance: float) -> DataFrame:
    """Snap each stay to its nearest POI and count visits, visitors and repeat visitors per POI."""
    stays = materialise(stays.select("imsi", "first_hour", "n_hours", "x", "y"))
    valid_pois = pois.filter(is_finite("x") & is_finite("y")).withColumnRenamed(
        "poi_id", "id"
    )
    date = F.to_date("first_hour")
    visitors = (
        stays.join(snap_to_places(stays, valid_pois, max_distance), ["x", "y"])
        .groupBy(F.col("id").alias("poi_id"), "imsi")
        .agg(F.count("*"), F.sum("n_hours"), F.min(date) < F.max(date))
        .toDF("poi_id", "imsi", "n_visits", "n_hours", "came_back")
    )
    totals = visitors.groupBy("poi_id").agg(
        F.sum("n_visits").alias("n_visits"),
        F.sum("n_hours").alias("visit_hours"),
        F.count("*").alias("n_visitors"),
        F.count_if("came_back").alias("n_repeat_visitors"),
    )
    return pois.select("poi_id", "category").join(totals, "poi_id")


def poi_visits(
    spark: SparkSession, inputs: Inputs, max_distance: float = MAX_POI_DISTANCE_M
) -> DataFrame:
    """Count visits to shops, offices and other POIs, and the visitors seen on multiple days.

    A stay outside the subscriber's home cell is a visit to the nearest POI within ``max_distance``.
    """
    pois = read_layer(spark, inputs, "points_of_interest")
    track = materialise(hourly_cell_track(spark, inputs).drop("n_cells"))
    stays = find_stays(track).join(find_anchors(track), "imsi")
    return count_visits(
        stays.filter(~F.equal_null("grid_id", "home_grid_id")), pois, max_distance
    )
