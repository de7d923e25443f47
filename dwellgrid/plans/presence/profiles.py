"""Baseline presence profiles and surge detection per cell."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellgrid.functions.clock import is_weekend
from dwellgrid.functions.dayparts import DAY_PARTS
from dwellgrid.functions.numbers import sum_if
from dwellgrid.functions.scoring import array_median
from dwellgrid.operators.totals import min_max_normalise, with_global_aggregates
from dwellgrid.plans.mobility.counts import COUNT_KEY, load_presence_counts
from dwellgrid.sources.addresses import Inputs
from dwellgrid.sources.scratch import materialise

MIN_SURGE_SCORE = 4.0


def sum_by_day_part(counts: DataFrame, *keys: str) -> DataFrame:
    """Sum ``sum_device`` by ``keys``, pivoted to one column per day part."""
    hour_class = F.col("hour_class")
    return counts.groupBy(*keys).agg(
        *(
            sum_if(hour_class == part.name, "sum_device").alias(part.column)
            for part in DAY_PARTS
        )
    )


def summarise_cell_presence(counts: DataFrame) -> DataFrame:
    """Compute raw and min-max normalised total presence, peak presence and active days per cell."""
    cells = counts.groupBy("grid_id").agg(
        F.sum("sum_device").alias("device_hours"),
        F.max("sum_device").alias("peak_device"),
        F.count_distinct("date").alias("active_days"),
    )
    output_names = {name: f"norm_{name}" for name in cells.drop("grid_id").columns}
    return min_max_normalise(materialise(cells), output_names)


def profile_day_parts(counts: DataFrame) -> DataFrame:
    """Compute mean hourly presence per cell and day part, for weekdays and weekends.

    Scans ``counts`` twice.
    """
    day_type = F.when(is_weekend("date"), "weekend").otherwise("weekday")
    with_day_type = counts.withColumn("day_type", day_type)
    date_counts = with_day_type.groupBy("day_type").agg(
        F.count_distinct("date").alias("n_dates")
    )
    n_dates = F.col("n_dates")
    means = [
        (F.col(part.column) / part.n_hours / n_dates).alias(part.column)
        for part in DAY_PARTS
    ]
    return (
        sum_by_day_part(with_day_type, "grid_id", "day_type")
        .join(F.broadcast(date_counts), "day_type")
        .select("grid_id", "day_type", *means)
        .withColumn("day_night_ratio", F.try_divide("working", "home_1"))
    )


def find_surges(counts: DataFrame, min_score: float) -> DataFrame:
    """Return counts far above their cell's median, scored in median absolute deviations.

    Each series is zero-filled to one value per distinct date in the table. Scans ``counts`` twice.
    """
    history = counts.groupBy("grid_id", "hour_class").agg(
        F.collect_list(F.struct("date", "sum_device")).alias("days")
    )
    baseline = F.col("usual")
    zeros = F.array_repeat(F.lit(0), F.col("n_dates") - F.size("days"))
    score = (F.col("sum_device") - baseline) / F.greatest("spread", F.lit(1.0))
    return (
        with_global_aggregates(
            history, counts, F.count_distinct("date").cast("int").alias("n_dates")
        )
        .withColumn("series", F.concat("days.sum_device", zeros))
        .withColumn("usual", array_median("series"))
        .withColumn(
            "deviations", F.transform("series", lambda value: F.abs(value - baseline))
        )
        .withColumn("spread", array_median("deviations"))
        .select("*", F.inline("days"))
        .select(*COUNT_KEY, "sum_device", "usual", "spread", score.alias("score"))
        .filter(F.col("score") >= min_score)
    )


def cell_measures_normalised(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return three normalised presence metrics per cell, for use in composite indexes."""
    return summarise_cell_presence(load_presence_counts(spark, inputs))


def cell_daypart_profile(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each cell's weekday and weekend profile, in mean subscribers present per hour.

    A ``day_night_ratio`` above 1 indicates a workplace area, and below 1 a residential area.
    """
    return profile_day_parts(materialise(load_presence_counts(spark, inputs)))


def crowd_surges(
    spark: SparkSession, inputs: Inputs, min_score: float = MIN_SURGE_SCORE
) -> DataFrame:
    """Detect unusually high presence in each cell, for example during events.

    Each count is compared with the same day part across all dates. Using the median prevents a
    surge from inflating its own baseline.
    """
    return find_surges(materialise(load_presence_counts(spark, inputs)), min_score)
