"""Distinct subscribers per cell and per administrative area."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dwellgrid.functions.clock import format_date
from dwellgrid.operators.places import roll_up_places
from dwellgrid.plans.layers.directory import cell_directory
from dwellgrid.plans.movement.anchors import value_at_top_cell, is_home_hour
from dwellgrid.plans.movement.track import hourly_cell_track
from dwellgrid.sources.addresses import Inputs
from dwellgrid.sources.scratch import materialise_with_metric
from dwellgrid.sources.store import Table, TableStore

REACH_DAYS = 7

# A HyperLogLog sketch with 2^13 registers takes at most 8 KiB and has about 1 percent error.
SKETCH_BITS = 13

DAILY_SUMMARIES = Table(
    "daily_audience_summaries",
    "grid_id string, date date, device_hours bigint, audience binary",
    partition="date",
)


def count_visitors(track: DataFrame) -> DataFrame:
    """Count residents, first-time visitors and returning visitors per cell and date."""
    subscriber_cell_window = Window.partitionBy("imsi", "grid_id")
    home_cell = value_at_top_cell("grid_id", "home_hours").over(
        Window.partitionBy("imsi")
    )
    is_resident = F.col("is_resident")
    is_first_visit = F.col("date") == F.col("first_date")
    return (
        track.groupBy("imsi", "grid_id", F.to_date("hour_ts").alias("date"))
        .agg(F.count_if(is_home_hour()).alias("home_hours_today"))
        .withColumn(
            "home_hours", F.sum("home_hours_today").over(subscriber_cell_window)
        )
        .withColumn("first_date", F.min("date").over(subscriber_cell_window))
        .withColumn("is_resident", F.equal_null("grid_id", home_cell))
        .groupBy("grid_id", "date")
        .agg(
            F.count("*").alias("n_subscribers"),
            F.count_if(is_resident).alias("n_residents"),
            F.count_if(~is_resident & is_first_visit).alias("n_first_time"),
            F.count_if(~is_resident & ~is_first_visit).alias("n_returning"),
        )
    )


def roll_up_presence(track: DataFrame, cells: DataFrame) -> DataFrame:
    """Count subscriber-hours, subscribers and cells per day part at each administrative level."""
    presence = track.groupBy("imsi", "grid_id", "hour_class").count()
    return roll_up_places(
        presence.join(cells, "grid_id"),
        ["hour_class"],
        F.sum("count").alias("device_hours"),
        F.count_distinct("imsi").alias("n_subscribers"),
        F.count_distinct("grid_id").alias("n_cells"),
    )


def summarise_days(track: DataFrame) -> DataFrame:
    """Compute subscriber-hours and an HLL audience sketch (no raw IMSIs) per cell and date."""
    # Hash first, because the sketch ignores empty strings.
    return track.groupBy("grid_id", F.to_date("hour_ts").alias("date")).agg(
        F.count("*").alias("device_hours"),
        F.hll_sketch_agg(F.xxhash64("imsi"), SKETCH_BITS).alias("audience"),
    )


def estimate_reach(summaries: DataFrame, days: int) -> DataFrame:
    """Estimate reach by merging daily summaries over the trailing ``days`` calendar days."""
    window = (
        Window.partitionBy("grid_id")
        .orderBy(F.unix_date("date"))
        .rangeBetween(1 - days, 0)
    )
    return summaries.select(
        "grid_id",
        "date",
        F.sum("device_hours").over(window).alias("device_hours"),
        F.hll_sketch_estimate(F.hll_union_agg("audience").over(window)).alias("reach"),
    )


def cell_daily_visitors(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return daily counts of residents, first-time visitors and returning visitors per cell."""
    return count_visitors(hourly_cell_track(spark, inputs))


def admin_mobility_rollup(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Roll up presence per day part to village, district, regency and province level.

    Distinct counts are recomputed at each level, so a subscriber who visits two villages is not
    double-counted.
    """
    cells = cell_directory(spark, inputs)
    return roll_up_presence(hourly_cell_track(spark, inputs), cells)


def approx_rolling_reach(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    days: int = REACH_DAYS,
) -> DataFrame:
    """Estimate distinct subscribers per cell over a rolling window of ``days`` ending on each date.

    Estimates use only the stored daily sketches. Each run overwrites the date partitions in its
    input and keeps the rest, so earlier pings do not need to be reprocessed.
    """
    summaries, dates = materialise_with_metric(
        summarise_days(hourly_cell_track(spark, inputs)),
        F.collect_set(format_date("date")),
    )
    with TableStore(spark, output_dir).update() as update:
        update.replace(DAILY_SUMMARIES, summaries, dates)
    return estimate_reach(update.read(DAILY_SUMMARIES), days)
