"""Interpolate signal levels for cells where an operator has no measurements."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellgrid.functions.signal import is_measured
from dwellgrid.operators.centres import weighted_mean
from dwellgrid.operators.proximity import join_within_radius
from dwellgrid.plans.coverage.job import load_crowd_signal
from dwellgrid.plans.layers.directory import MIDPOINT, cell_directory
from dwellgrid.sources.addresses import Inputs
from dwellgrid.sources.scratch import materialise

SOURCE_RADIUS_M = 3000.0


def compute_mean_levels(signal: DataFrame) -> DataFrame:
    """Compute ``measured_dbm``, the mean of the valid signal levels per cell and operator."""
    valid_signal = signal.dropna(subset=["grid_id", "operator"]).filter(is_measured())
    return valid_signal.groupBy("grid_id", "operator").agg(
        F.avg("signal_strength_dbm").alias("measured_dbm")
    )


def interpolate_levels(
    cells: DataFrame, signal_levels: DataFrame, radius: float
) -> DataFrame:
    """Estimate levels for unmeasured cells by inverse squared distance weighting within ``radius``.

    Cells are grouped by midpoint before the join to avoid pairing co-located cells.
    """
    midpoints = materialise(cells.select("grid_id", *MIDPOINT))
    sources = materialise(
        signal_levels.join(midpoints, "grid_id")
        .groupBy(
            F.col("mid_x").alias("source_x"),
            F.col("mid_y").alias("source_y"),
            "operator",
        )
        .agg(F.count("*").alias("n_cells"), F.avg("measured_dbm").alias("measured_dbm"))
    )
    unique_midpoints = midpoints.select(*MIDPOINT).distinct()
    weight = F.col("n_cells") / F.greatest("squared_distance", F.lit(1.0))
    estimates = (
        join_within_radius(
            unique_midpoints, sources, MIDPOINT, ("source_x", "source_y"), radius
        )
        .groupBy(*MIDPOINT, "operator")
        .agg(
            F.sum("n_cells").cast("int").alias("n_sources"),
            weighted_mean("measured_dbm", weight).alias("estimated_dbm"),
        )
    )
    cell_estimates = midpoints.join(estimates, list(MIDPOINT)).drop(*MIDPOINT)
    return cell_estimates.join(signal_levels, ["grid_id", "operator"], "left_anti")


def signal_gap_interpolation(
    spark: SparkSession, inputs: Inputs, radius: float = SOURCE_RADIUS_M
) -> DataFrame:
    """Interpolate gaps in each operator's crowdsourced measurements from nearby measured cells.

    Cells with no measured cell within ``radius`` are omitted.
    """
    signal_levels = compute_mean_levels(load_crowd_signal(spark, inputs))
    return interpolate_levels(cell_directory(spark, inputs), signal_levels, radius)
