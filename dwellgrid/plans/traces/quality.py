"""Data quality checks for invalid, duplicate, late, implausible and machine-generated pings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellgrid.functions.clock import (
    from_seconds,
    hour_start,
    subscriber_hour_key,
    to_seconds,
)
from dwellgrid.operators.pings import (
    REJECT_REASONS,
    PING_KEY,
    validate_pings,
    filter_valid_pings,
)
from dwellgrid.operators.traces import link_fixes
from dwellgrid.sources.addresses import Inputs
from dwellgrid.sources.layers import read_layer
from dwellgrid.sources.schemas import LAYER_SCHEMAS
from dwellgrid.sources.scratch import materialise
from dwellgrid.sources.store import Table, TableStore

QUARANTINE = Table("quarantined_pings", f"{LAYER_SCHEMAS['pings']}, reason string")

LATE_SECONDS = 3600
MIN_JUMP_DISTANCE_M = 2000.0
MIN_JUMP_M_PER_SECOND = 70.0
HEAVY_HITTER_SHARE = 0.002


def add_time_keys(valid_df: DataFrame) -> DataFrame:
    """Add the date, hour and subscriber-hour key derived from ``ping_time`` to valid pings."""
    hour_ts = hour_start("ping_time")
    return valid_df.select(
        "imsi",
        "ping_time",
        F.to_date("ping_time").alias("date"),
        F.hour("ping_time").alias("hour"),
        hour_ts.alias("hour_ts"),
        subscriber_hour_key("imsi", hour_ts).alias("imsi_date"),
        "x",
        "y",
        "received_at",
    )


def feed_quality_metrics(late_seconds: int) -> list[Column]:
    """Build aggregates for validated pings: total, rejected, valid and late counts, max delay."""
    is_valid = F.isnull("reason")
    delay = F.when(is_valid, to_seconds("received_at") - to_seconds("ping_time"))
    return [
        F.count("*").alias("n_rows"),
        *(
            F.count_if(F.col("reason") == reason).alias(f"n_{reason}")
            for reason in REJECT_REASONS
        ),
        F.count_if(is_valid).alias("n_valid"),
        F.count_if(delay > late_seconds).alias("n_late"),
        F.max(delay).alias("max_delay"),
    ]


def summarise_feed_quality(pings: DataFrame, late_seconds: int) -> DataFrame:
    """Count invalid, duplicate and late pings per arrival date.

    Scans ``pings`` twice and shuffles it once.
    """
    with_date = pings.withColumn("received_date", F.to_date("received_at"))
    daily_metrics = (
        validate_pings(with_date)
        .groupBy("received_date")
        .agg(*feed_quality_metrics(late_seconds))
    )
    unique_counts = (
        filter_valid_pings(with_date)
        .groupBy(*PING_KEY)
        .agg(F.min("received_date").alias("received_date"))
        .groupBy("received_date")
        .agg(F.count("*").alias("n_originals"))
    )
    delay_cols = ["n_late", "max_delay"]
    n_duplicates = F.col("n_valid") - F.zeroifnull("n_originals")
    return daily_metrics.join(unique_counts, "received_date", "left").select(
        *daily_metrics.drop(*delay_cols).columns,
        n_duplicates.alias("n_repeats"),
        *delay_cols,
    )


def find_jumps(
    linked_fixes: DataFrame, min_distance: float, min_speed: float
) -> DataFrame:
    """Return fixes whose distance and speed from the previous fix both exceed the thresholds."""
    step = F.col("step_m")
    jumps = linked_fixes.filter(
        (step > min_distance) & (step > min_speed * F.col("gap_seconds"))
    )
    ping_time = from_seconds("second").alias("ping_time")
    return jumps.select(
        "imsi", ping_time, "x", "y", step.alias("distance_m"), "gap_seconds"
    )


def find_heavy_subscribers(valid_df: DataFrame, min_share: float) -> DataFrame:
    """Return the subscribers with at least ``min_share`` of a date's pings.

    Partial aggregation before the shuffle leaves one small row per subscriber and day, so the
    exact count is cheap enough to use as the estimate.
    """
    counts = materialise(
        valid_df.groupBy(F.to_date("ping_time").alias("date"), "imsi").count()
    )
    daily_totals = materialise(
        counts.groupBy("date").agg(F.sum("count").alias("day_pings"))
    )
    heavy_hitters = counts.join(daily_totals, "date").filter(
        F.col("count") / F.col("day_pings") >= min_share
    )
    return heavy_hitters.withColumnRenamed("count", "estimated_pings")


def valid_pings(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Return valid pings with their time keys, and quarantine the rest with a rejection reason.

    A valid ping has a subscriber, a finite position and a parseable time. Duplicates are kept.
    """
    pings = read_layer(spark, inputs, "pings")
    with TableStore(spark, output_dir).update() as update:
        update.replace(QUARANTINE, validate_pings(pings).filter(F.isnotnull("reason")))
    return add_time_keys(filter_valid_pings(pings))


def ping_feed_quality(
    spark: SparkSession, inputs: Inputs, late_seconds: int = LATE_SECONDS
) -> DataFrame:
    """Report daily quality metrics for the ping feed, to help detect upstream failures.

    Duplicates are counted on their arrival date, even if the original arrived days earlier.
    """
    return summarise_feed_quality(read_layer(spark, inputs, "pings"), late_seconds)


def position_jumps(
    spark: SparkSession,
    inputs: Inputs,
    min_distance: float = MIN_JUMP_DISTANCE_M,
    min_speed: float = MIN_JUMP_M_PER_SECOND,
) -> DataFrame:
    """Detect faulty fixes that imply impossible travel from the previous ping."""
    return find_jumps(
        link_fixes(read_layer(spark, inputs, "pings")), min_distance, min_speed
    )


def approx_heavy_subscribers(
    spark: SparkSession, inputs: Inputs, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return heavy hitters: IMSIs whose share of daily pings is implausible for one person."""
    return find_heavy_subscribers(
        filter_valid_pings(read_layer(spark, inputs, "pings")), min_share
    )
