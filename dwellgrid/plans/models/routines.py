"""Subscriber segmentation by mobility routine over a week or more.

The segments are rule-based, so their meaning is stable across runs. Locations are medians of hourly
centroids rather than cells: a home on a cell border is still one location, and the estimate is
robust to outliers.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dwellgrid.functions.geometry import Point
from dwellgrid.plans.movement.anchors import is_home_hour, is_work_hour
from dwellgrid.plans.movement.track import hourly_cell_track
from dwellgrid.sources.addresses import Inputs
from dwellgrid.sources.scratch import materialise

# Centroids within SAME_PLACE_M are one location. A handset's position jitter exceeds STATIONARY_M.
SAME_PLACE_M = 500
STATIONARY_M = 10

# A fixed device is stationary for at least FIXED_SHARE of its hours. A driver spends less than
# DRIVER_SHARE of their working hours at their median work location.
FIXED_SHARE = 0.8
DRIVER_SHARE = 0.4

# Maximum span of a visitor's observations, in days.
VISIT_DAYS = 4

# Minimum observed hours needed to detect a fixed device, a home and a workplace.
MIN_HOURS = 6
MIN_HOME_HOURS = 2
MIN_WORK_HOURS = 3


def compute_routine_features(track: DataFrame) -> DataFrame:
    """Compute the segmentation features for each subscriber."""
    centroid = Point.at("cx", "cy")
    in_home_hours = is_home_hour()
    in_work_hours = is_work_hour()

    def median_location(condition: Column) -> Column:
        x, y = (
            F.median(F.when(condition, c)).over(Window.partitionBy("imsi"))
            for c in centroid
        )
        return F.struct(x.alias("x"), y.alias("y"))

    with_medians = track.withColumns(
        {
            "usual": median_location(F.lit(True)),
            "home": median_location(in_home_hours),
            "work": median_location(in_work_hours),
        }
    )
    overall_median, home, work = map(Point.of, ("usual", "home", "work"))
    is_stationary = centroid.distance(overall_median) <= STATIONARY_M
    is_at_work = centroid.distance(work) <= SAME_PLACE_M
    first_date = F.to_date(F.min("hour_ts"))
    last_date = F.to_date(F.max("hour_ts"))
    return with_medians.groupBy("imsi").agg(
        F.count("*").alias("n_hours"),
        (F.datediff(last_date, first_date) + 1).alias("span_days"),
        F.count_if(in_home_hours).alias("home_hours"),
        F.count_if(in_work_hours).alias("work_hours"),
        F.avg(is_stationary.cast("int")).alias("motionless_share"),
        F.avg(F.when(in_work_hours, is_at_work.cast("int"))).alias("at_work_share"),
        F.max(home.distance(work)).alias("commute_m"),
    )


def segment_subscribers(track: DataFrame) -> DataFrame:
    """Return each subscriber's ``segment`` and the features used to assign it."""
    is_fixed_device = (F.col("n_hours") >= MIN_HOURS) & (
        F.col("motionless_share") >= FIXED_SHARE
    )
    is_sparse = (F.col("home_hours") < MIN_HOME_HOURS) | (
        F.col("work_hours") < MIN_WORK_HOURS
    )
    segment = (
        F.when(is_fixed_device, "fixed_device")
        .when(F.col("span_days") <= VISIT_DAYS, "visitor")
        .when(is_sparse, "rarely_seen")
        .when(F.col("at_work_share") < DRIVER_SHARE, "driver")
        .when(F.col("commute_m") > SAME_PLACE_M, "commuter")
        .otherwise("stay_at_home")
    )
    features = compute_routine_features(track)
    return features.select(
        "imsi", segment.alias("segment"), *features.drop("imsi").columns
    )


def count_presence_by_segment(track: DataFrame, segments: DataFrame) -> DataFrame:
    """Count subscriber-hours and subscribers per cell, day part and segment."""
    total_hours = F.sum("device_hours").over(
        Window.partitionBy("grid_id", "hour_class")
    )
    return (
        track.groupBy("imsi", "grid_id", "hour_class")
        .count()
        .join(segments.select("imsi", "segment"), "imsi")
        .groupBy("grid_id", "hour_class", "segment")
        .agg(F.sum("count").alias("device_hours"), F.count("*").alias("n_subscribers"))
        .withColumn("share", F.col("device_hours") / total_hours)
    )


def subscriber_routine_segments(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Classify subscribers as commuters, stay-at-homes, drivers, visitors or fixed devices.

    Returns one row per subscriber observed in the grid. Those with too few hours to classify are
    labelled 'rarely_seen'.
    """
    return segment_subscribers(hourly_cell_track(spark, inputs))


def presence_by_segment(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Break down each cell's presence by segment, to show how much comes from fixed devices."""
    track = materialise(hourly_cell_track(spark, inputs).drop("n_cells"))
    return count_presence_by_segment(track, segment_subscribers(track))
