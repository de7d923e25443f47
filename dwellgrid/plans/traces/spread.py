"""Hourly, daily and overall centres and spatial dispersion of subscriber positions."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dwellgrid.functions.clock import from_seconds
from dwellgrid.functions.geometry import Point
from dwellgrid.functions.numbers import zero_below
from dwellgrid.operators.centres import weighted_mean
from dwellgrid.operators.dwell import compute_dwell_fixes, with_dwell
from dwellgrid.operators.median import compute_geometric_medians
from dwellgrid.operators.pings import last_fix_per_second, split_skewed_fixes
from dwellgrid.operators.traces import LONG_TRACE_PINGS
from dwellgrid.plans.mobility.locations import load_hourly_locations
from dwellgrid.sources.addresses import Inputs
from dwellgrid.sources.layers import read_layer

# Lengths below these thresholds are reported as 0.
MIN_DISTANCE_M = 0.001
MIN_AXIS_M = 1.0


def measure_dispersion(
    pings: DataFrame, skew_threshold: int = LONG_TRACE_PINGS
) -> DataFrame:
    """Compute the centre and standard distance of the raw pings in each subscriber-hour.

    Pings are weighted by dwell time, or equally if the hour has none (all pings in one second).
    To avoid oversized hourly groups, only skewed subscribers go through an extra shuffle, which
    pre-aggregates each second to one fix with its mean position and variance.
    """
    fixes, skewed_fixes = split_skewed_fixes(pings, skew_threshold)
    per_second_aggs = {"mean_x": F.avg("x"), "mean_y": F.avg("y")}
    per_second_aggs["scatter"] = F.var_pop("x") + F.var_pop("y")
    fixes = fixes.withColumns(
        dict.fromkeys(per_second_aggs, F.lit(None).cast("double"))
    )
    if skewed_fixes is not None:
        measures = (measure.alias(name) for name, measure in per_second_aggs.items())
        fixes = fixes.unionByName(last_fix_per_second(skewed_fixes, *measures))
    hour_window = Window.partitionBy("hour_start", "imsi")
    is_dwell_weighted = F.col("dwell_weighted")
    weight = F.col("weight")
    weighted_fixes = (
        with_dwell(fixes)
        .withColumn("dwell_weighted", F.max("duration").over(hour_window) > 0)
        .withColumns(
            {
                "weight": F.when(is_dwell_weighted, F.col("duration")).otherwise(
                    F.col("n_pings")
                ),
                "x": F.coalesce(F.when(~is_dwell_weighted, F.col("mean_x")), "x"),
                "y": F.coalesce(F.when(~is_dwell_weighted, F.col("mean_y")), "y"),
                "scatter": F.zeroifnull(F.when(~is_dwell_weighted, F.col("scatter"))),
            }
        )
        .withColumns(
            {f"c{axis}": weighted_mean(axis, weight, hour_window) for axis in "xy"}
        )
    )
    squared_distance = F.col("scatter") + Point.at("cx", "cy").squared_distance(
        Point.at("x", "y")
    )
    hourly_stats = weighted_fixes.groupBy(
        "hour_start", "imsi", "dwell_weighted", "cx", "cy"
    ).agg(
        F.sqrt(F.sum(weight * squared_distance) / F.sum(weight)).alias("spread"),
        F.sum("n_pings").alias("n_pings"),
    )
    return hourly_stats.select(
        "imsi",
        from_seconds("hour_start").alias("hour_ts"),
        "cx",
        "cy",
        zero_below("spread", MIN_DISTANCE_M).alias("standard_distance"),
        "n_pings",
        "dwell_weighted",
    )


def fit_ellipses(locations: DataFrame) -> DataFrame:
    """Compute each subscriber's weighted mean centre and covariance ellipse axes."""
    weight = F.col("sum_weight")
    window = Window.partitionBy("imsi")
    dx = F.col("cx") - F.col("mean_x")
    dy = F.col("cy") - F.col("mean_y")
    products = {"xx": dx * dx, "xy": dx * dy, "yy": dy * dy}
    moments = (
        locations.withColumns(
            {f"mean_{a}": weighted_mean(f"c{a}", weight, window) for a in "xy"}
        )
        .groupBy("imsi", "mean_x", "mean_y")
        .agg(
            F.count("*").alias("n_hours"),
            *(
                weighted_mean(term, weight).alias(name)
                for name, term in products.items()
            ),
        )
    )
    xx, xy, yy = map(F.col, products)
    mean_variance = (xx + yy) / 2
    half_eigengap = F.hypot((xx - yy) / 2, xy)
    major, minor = (
        zero_below(F.sqrt(F.greatest(eigenvalue, F.lit(0.0))), MIN_AXIS_M)
        for eigenvalue in (mean_variance + half_eigengap, mean_variance - half_eigengap)
    )
    angle = F.pmod(F.degrees(F.atan2(2 * xy, xx - yy)) / 2, F.lit(180))
    return moments.select(
        "imsi",
        "n_hours",
        F.col("mean_x").alias("cx"),
        F.col("mean_y").alias("cy"),
        major.alias("major_m"),
        minor.alias("minor_m"),
        F.when(major - minor >= MIN_AXIS_M, angle).alias("angle"),
    )


def measure_daily_travel(locations: DataFrame) -> DataFrame:
    """Compute path length, radius of gyration and span per subscriber-day (at most 24 centres)."""
    centre = F.struct("hour_ts", F.col("cx").alias("x"), F.col("cy").alias("y"))
    daily_tracks = locations.groupBy("imsi", F.to_date("hour_ts").alias("date")).agg(
        F.sort_array(F.collect_list(centre)).alias("centres"),
        F.sqrt(F.var_pop("cx") + F.var_pop("cy")).alias("gyration_m"),
    )

    def distance(point: Column, other: Column) -> Column:
        return Point.of(point).distance(Point.of(other))

    def max_distance_to_preceding(point: Column, index: Column) -> Column:
        preceding = F.slice("centres", 1, index + 1)
        return F.array_max(F.transform(preceding, lambda other: distance(point, other)))

    legs = F.array_compact(
        F.zip_with("centres", F.slice("centres", 2, F.size("centres")), distance)
    )
    lengths = daily_tracks.withColumns(
        {
            "path_m": F.aggregate(legs, F.lit(0.0), lambda acc, leg: acc + leg),
            "span_m": F.array_max(F.transform("centres", max_distance_to_preceding)),
        }
    )
    return lengths.select(
        "imsi",
        "date",
        F.size("centres").alias("n_hours"),
        *(
            zero_below(name, MIN_DISTANCE_M).alias(name)
            for name in ("path_m", "gyration_m", "span_m")
        ),
    )


def location_dispersion(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Measure spatial dispersion per subscriber-hour, including hours with no dwell time.

    ``standard_distance`` is the root mean squared distance of the hour's pings from its centre.
    """
    return measure_dispersion(read_layer(spark, inputs, "pings"))


def activity_ellipse(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Fit a standard deviational ellipse to each subscriber's activity space.

    ``angle`` is the direction of the major axis in degrees from the x axis, null for a circle.
    """
    return fit_ellipses(load_hourly_locations(spark, inputs))


def daily_travel_range(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Measure the daily path length and spatial extent of each subscriber's hourly locations."""
    return measure_daily_travel(load_hourly_locations(spark, inputs))


def subscriber_median_centre(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute the dwell-weighted geometric median of each subscriber's pings.

    Unlike the mean centre, it is robust to outlier fixes that are kilometres off.
    """
    weighted_fixes = compute_dwell_fixes(read_layer(spark, inputs, "pings")).filter(
        "duration > 0"
    )
    points = weighted_fixes.select("imsi", "x", "y", "duration").toDF(
        "key", "x", "y", "weight"
    )
    centres = compute_geometric_medians(points)
    return centres.toDF("imsi", "median_x", "median_y", "mean_distance_m", "sum_weight")
