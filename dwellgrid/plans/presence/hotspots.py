"""Spatial clusters and outliers of observed presence, using local Moran statistics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellgrid.operators.totals import with_global_aggregates
from dwellgrid.plans.layers.directory import (
    cell_directory,
    join_touching_boxes,
    with_box,
)
from dwellgrid.plans.mobility.counts import load_cell_device_hours
from dwellgrid.sources.addresses import Inputs
from dwellgrid.sources.scratch import materialise

# Two-sided critical value of the normal distribution at the 10 percent significance level.
MIN_Z_SCORE = 1.645


def classify_hotspots(
    cells: DataFrame, device_hours: DataFrame, min_z_score: float
) -> DataFrame:
    """Classify each cell by comparing its neighbours' mean log presence with all other cells'.

    The z-score is exact for neighbours sampled without replacement from the other cells, so no
    permutation test is needed.
    """
    cell_values = materialise(
        with_box(cells)
        .join(device_hours, "grid_id", "left")
        .fillna({"device_hours": 0})
        .select(
            "grid_id", "box", "device_hours", F.log1p("device_hours").alias("value")
        )
    )
    k = F.col("n_neighbours")
    n_others = F.col("n_others")
    other_mean = F.col("other_mean")
    std_error = F.sqrt(
        F.try_divide(F.col("other_variance") * (n_others - k), k * (n_others - 1))
    )
    z_score = F.try_divide(F.col("neighbour_mean") - other_mean, std_error)
    label = F.concat_ws(
        "-", _high_or_low(F.col("value") > other_mean), _high_or_low(z_score > 0)
    )
    category = F.when(F.abs(z_score) >= min_z_score, label).otherwise("Insignificant")
    return (
        _add_leave_one_out_stats(cell_values)
        .join(_sum_neighbourhoods(cell_values), "box")
        .withColumn("n_neighbours", (F.col("n_around") - 1).cast("int"))
        .withColumn(
            "neighbour_mean", F.try_divide(F.col("sum_around") - F.col("value"), k)
        )
        .withColumns({"z_score": z_score, "category": category})
        .select(
            "grid_id",
            "device_hours",
            "n_neighbours",
            "neighbour_mean",
            "z_score",
            "category",
        )
    )


def _sum_neighbourhoods(cell_values: DataFrame) -> DataFrame:
    """Count the cells that share or touch each distinct bounding box, and sum their values."""
    by_box = cell_values.groupBy("box").agg(
        F.count("*").alias("n"), F.sum("value").alias("total")
    )
    return (
        join_touching_boxes(materialise(by_box))
        .groupBy("box")
        .agg(
            F.sum("other.n").alias("n_around"), F.sum("other.total").alias("sum_around")
        )
    )


def _add_leave_one_out_stats(cell_values: DataFrame) -> DataFrame:
    """Add the count, mean and variance of all other cells, derived from global aggregates."""
    with_stats = with_global_aggregates(
        cell_values,
        cell_values,
        F.count("*").alias("n"),
        F.avg("value").alias("mean"),
        F.var_pop("value").alias("variance"),
        F.sum("device_hours").alias("all_hours"),
        F.min("device_hours").alias("fewest_hours"),
        F.max("device_hours").alias("most_hours"),
    )
    n = F.col("n")
    delta = F.col("value") - F.col("mean")
    n_others = n - 1
    variance = F.try_divide(
        n * (F.col("variance") - F.try_divide(delta**2, n_others)), n_others
    )
    # Detect zero variance on integer counts, as floating-point error would leave a tiny residual.
    others_all_equal = (F.col("all_hours") - F.col("device_hours")).isin(
        n_others * F.col("fewest_hours"), n_others * F.col("most_hours")
    )
    return with_stats.withColumns(
        {
            "n_others": n_others,
            "other_mean": F.col("mean") - F.try_divide(delta, n_others),
            "other_variance": F.when(others_all_equal, 0.0).otherwise(
                F.greatest(variance, F.lit(0.0))
            ),
        }
    )


def _high_or_low(is_high: Column) -> Column:
    return F.when(is_high, "High").otherwise("Low")


def mobility_hotspots(
    spark: SparkSession, inputs: Inputs, min_z_score: float = MIN_Z_SCORE
) -> DataFrame:
    """Classify cells by observed presence into the demand model's five cluster types.

    For example, 'High-Low' is a high-presence cell with low-presence neighbours. Comparing
    ``category`` with the demand layer's class shows where the model differs from observations.
    """
    cells = cell_directory(spark, inputs)
    return classify_hotspots(cells, load_cell_device_hours(spark, inputs), min_z_score)
